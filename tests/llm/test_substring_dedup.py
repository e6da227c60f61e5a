import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from farepath.llm.substring_dedup import remove_repeated_strings, stretches, suffix_array


def expected(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(hash(t[i:i + length]) for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc, _), t in zip(rows, texts):
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[hash(t[i:i + length])] > 1:
                gone[i:i + length] = b"\1" * length
        out.append((doc, len(t), sum(gone), len([1 for x in bytes(gone).split(b"\0") if x]), bytes(b for b, g in zip(t, gone) if not g)))
    return Counter(out)


def got(df, **options):
    return Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.remaining)) for r in remove_repeated_strings(df, **options).collect())


def test_equals_plain_search(sample_docs):
    for df, rows in sample_docs:
        assert got(df) == expected(rows, 200)


def test_odd_rows(make_docs):
    rng = random.Random(1)
    word = lambda n: "".join(rng.choice("abcé ") for _ in range(n))
    passage = word(300)
    rows = [(1, None), (2, ""), (3, word(50) + passage + word(70)), (4, passage[20:290]), (5, word(10) + passage), (6, "ab" * 3000), (7, passage[:100] + word(300) + passage[100:]), (None, word(150)), (8, "same"), (8, "same"), (9, word(400)), (9, word(5))]
    rows.append(rows[-2])
    for length in (200, 64):
        assert got(make_docs(rows), length=length) == expected(rows, length)
    assert got(make_docs([])) == Counter()


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=1, max_size=60))
def test_suffixes_are_sorted(text):
    text = text.encode()
    assert suffix_array(text, len(text)) == sorted(range(len(text)), key=lambda i: text[i:])


@settings(max_examples=300, deadline=None)
@given(st.text("abc", min_size=1, max_size=60), st.data())
def test_sorts_only_what_some_suffixes_need(text, data):
    starts = sorted(data.draw(st.sets(st.integers(0, len(text) - 1), min_size=1)))
    text = text.encode()
    found = suffix_array(text, len(text), np.array(starts))
    assert found == sorted(set(found), key=lambda i: text[i:]) and set(starts) <= set(found)
    beyond = set(found) - set(starts)
    assert all(i - 1 in found and text[i - 1:] > text[i:] for i in beyond)


def test_a_passage_in_many_texts_is_sorted_once():
    rng = random.Random(2)
    word = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n)).encode()
    passage = word(3000)
    found = [stretches(word(rng.randrange(300, 400)) + passage + word(300), 200) for _ in range(40)]
    alone = len(stretches(passage, 200)[0])
    shared = Counter(pair for anchor, stretch, *_ in found for pair in set(zip(anchor.tolist(), stretch.tolist())))
    assert sum(n == 40 for n in shared.values()) >= alone - 4
