import glob
import random
import re
from collections import Counter

import numpy as np
import pytest

from farepath.llm.jaccard_join import least_shared, link_similar, part_signatures
from farepath.session import shared_dir


def expected(rows, percent=90, size=3):
    sets = []
    for _, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets.append(frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset())
    group = {s: s for s in sets}

    def top(s):
        while group[s] is not s:
            s = group[s]
        return s

    distinct = sorted((s for s in group if s), key=len)
    for i, a in enumerate(distinct):
        for b in distinct[i + 1:]:
            if percent * len(b) > 100 * len(a):
                break
            both = len(a & b)
            if 100 * both >= percent * (len(a) + len(b) - both) and top(a) is not top(b):
                group[top(a)] = top(b)
    lowest = {}
    for (doc, _), s in zip(rows, sets):
        if s and doc is not None:
            lowest[top(s)] = min(doc, lowest.get(top(s), doc))
    return Counter((doc, len(s), lowest.get(top(s)) if s else doc) for (doc, _), s in zip(rows, sets))


def got(df, **options):
    return Counter((r.doc_id, r.n_shingles, r.component_id) for r in link_similar(df, **options).collect())


def test_equals_all_pairs(sample_docs):
    for df, rows in sample_docs:
        assert got(df) == expected(rows)


def test_chains_and_borders_of_similarity(make_docs):
    rng = random.Random(5)
    rows = []
    for base in range(12):  # made-up families of texts whose members drift apart word by word
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([11, 30, 90, 300]))]
        for _ in range(14):
            rows.append((len(rows), " ".join(words)))
            words = list(words)
            for _ in range(max(1, len(words) // 70)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(4000)}"
    rng.shuffle(rows)
    assert got(make_docs(rows)) == expected(rows)
    assert got(make_docs(rows), percent=80, shingle_words=5) == expected(rows, 80, 5)


def test_many_copies_edited_apart(make_docs):
    rng = random.Random(8)
    words = [f"w{n}" for n in range(150)]
    rows = []
    for doc in range(240):  # made-up copies of one text, each with its own edits, some of them at favourite places
        own = list(words)
        for _ in range(rng.randrange(1, 9)):
            own[rng.choice([rng.randrange(150), 7 * rng.randrange(5)])] = f"x{rng.randrange(9)}"
        rows.append((doc, " ".join(own[rng.randrange(4) :])))
    assert got(make_docs(rows)) == expected(rows)
    assert len({group for _, _, group in expected(rows)}) > 20


def test_odd_rows(make_docs):
    rows = [(5, "a b"), (3, "A  b"), (4, None), (6, ""), (7, " \n"), (None, "a b"), (None, "only here"), (8, "x y z " * 20_000), (2, "x y z " * 9), (2, "one"), (2, "one")]
    assert got(make_docs(rows)) == expected(rows)
    assert got(make_docs([])) == Counter()


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_enough_parts(percent):
    rng = np.random.default_rng(3)
    for _ in range(400):
        size = int(np.exp(rng.uniform(1, 8)))
        one = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        most = (100 - percent) * len(one) // percent
        gone = int(rng.integers(0, most + 1))
        fresh = rng.integers(0, 1 << 63, most - gone).astype(np.uint64)
        other = np.unique(np.concatenate([rng.permutation(one)[gone:], fresh]))
        both = len(np.intersect1d(one, other))
        if 100 * both >= percent * (len(one) + len(other) - both) and len(one) != both:
            shared = len(np.intersect1d(part_signatures(one, percent), part_signatures(other, percent)))
            assert shared >= max(1, least_shared(one, percent), least_shared(other, percent))


def test_parts_of_sets_are_not_kept_on_disk(spark, make_docs):
    def tables():
        return set(glob.glob(shared_dir(spark).removeprefix("file:") + "/*"))

    before = tables()
    words = [f"w{n}" for n in range(200)]
    linked = link_similar(make_docs([(n, " ".join([*words, f"end{n}"])) for n in range(5)]))
    left = tables() - before
    assert left and not [t for t in left if "parts" in spark.read.parquet(t).columns]
    assert {r.component_id for r in linked.collect()} == {0}
