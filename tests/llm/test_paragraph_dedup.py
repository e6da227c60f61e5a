import random
import re
from collections import Counter

import numpy as np

from farepath.llm.paragraph_dedup import band_hashes, drop_similar_paragraphs, tune_bands
from farepath.llm.shingles import shingle_set, shingle_sets


def shingles(line):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in line).encode().split()
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4)))


def split(text):
    return re.split(r"(?<=[.!?])(?=[ \t\n\v\f\r])|(?<=\n)", text or "")


def expected(rows, percent=80, least=8):
    """Paragraphs of each document that stay, from all pairs of paragraphs."""
    lines = sorted((i, n, x) for i, t in rows for n, x in enumerate(split(t)) if len(x.encode().split()) >= least)
    sets = [shingles(x) for *_, x in lines]
    group = list(range(len(lines)))
    inverted = {}
    for k, s in enumerate(sets):
        for other, both in Counter(j for x in s for j in inverted.get(x, ())).items():
            if 100 * both >= percent * (len(s) + len(sets[other]) - both) and group[k] != group[other]:
                low, high = sorted((group[k], group[other]))
                group = [low if g == high else g for g in group]
        for x in s:
            inverted.setdefault(x, []).append(k)
    gone = {lines[k][:2] for k, g in enumerate(group) if g != k}
    return {i: "".join(x for n, x in enumerate(split(t)) if (i, n) not in gone) for i, t in rows}


def test_equals_all_pairs(make_docs, sample_docs):
    df, rows = sample_docs[0]
    assert {r.doc_id: r.text for r in drop_similar_paragraphs(df).collect()} == expected(rows)
    rng = random.Random(2)
    made = []
    for n in range(40):  # made-up paragraphs, each in several versions that differ in a few words
        words = [f"w{rng.randrange(900)}" for _ in range(80)]
        for _ in range(4):
            own = list(words)
            own[rng.randrange(80)] = "changed"
            made.append((len(made), f"own {len(made)}\n" + " ".join(own) + "\nend"))
    assert {r.doc_id: r.text for r in drop_similar_paragraphs(make_docs(made)).collect()} == expected(made)


def test_odd_rows(make_docs):
    long = " ".join(f"w{i}" for i in range(30))
    rows = [(1, None), (2, ""), (3, "short\nshort"), (4, f"{long}\n{long.upper()}"), (5, f"x\n{long}"), (6, "a " * 40_000), (None, long)]
    got = {r.doc_id: (r.n_paragraphs, r.n_dropped, r.text) for r in drop_similar_paragraphs(make_docs(rows)).collect()}
    assert got == {1: (1, 0, ""), 2: (1, 0, ""), 3: (2, 0, "short\nshort"), 4: (2, 2, ""), 5: (2, 1, "x\n"), 6: (1, 0, "a " * 40_000), None: (1, 0, long)}
    assert drop_similar_paragraphs(make_docs([])).collect() == []


def test_a_passage_inside_a_line_is_dropped(make_docs):
    passage = "It was the best of times for the made up passage. It ran on for more than eight words here."
    got = {r.doc_id: r.text for r in drop_similar_paragraphs(make_docs([(1, f"One. {passage} End."), (2, f"Two other words. {passage} And so on")])).collect()}
    assert got == {1: f"One. {passage} End.", 2: "Two other words. And so on"}


def test_whole_passages_go_with_their_short_and_cut_off_sentences(make_docs):
    # A made-up passage, pasted into the middle of sentences.
    passage = "ends of the first sentence. So it was. It ran on for more than eight words in the made up passage. Yes! And then it was cut off"
    rows = [(1, f"One begins with {passage} in one. So it was."), (2, f"Two has other {passage} for two. So it was. The end."), (3, "So it was. Yes!")]
    got = {r.doc_id: r.text for r in drop_similar_paragraphs(make_docs(rows), whole_passages=True).collect()}
    assert got == {1: rows[0][1], 2: "Two has other for two. So it was. The end.", 3: rows[2][1]}


def test_bands_reach_their_recall():
    rng = np.random.default_rng(1)
    bands, rows = tune_bands(0.8)
    met = 0
    for _ in range(2000):
        pool = rng.integers(0, 2**63, 90).astype(np.uint64)
        met += bool((band_hashes(pool[:81], bands, rows) == band_hashes(pool[9:], bands, rows)).any())  # 72 of 90 shared
    assert met >= 0.99 * 2000


def test_short_repeats_stay_and_passages_go(make_docs):
    # Made-up texts: a lone sentence recurs, and so does a longer passage.
    sentence = "This one sentence of ten words recurs in many texts."
    passage = " ".join(f"Made up sentence {i} has eight words here." for i in range(6))
    rows = [(1, f"First. {sentence} {passage} End."), (2, f"Second. {sentence} Other words."), (3, f"Third text begins. {passage} It ends.")]
    got = {r.doc_id: (r.n_dropped, r.text) for r in drop_similar_paragraphs(make_docs(rows), whole_passages=True, passage_words=40).collect()}
    assert got == {1: (0, rows[0][1]), 2: (0, rows[1][1]), 3: (6, "Third text begins. It ends.")}


def test_sets_of_many_texts_equal_those_of_each():
    texts = [b"", b" ", b"a b", b"A b c d e f a b c d e f", b"x " * 40, b"one two three four five", b""]
    for size in (1, 3, 5):
        flat, cuts = shingle_sets(texts, size)
        assert [flat[a:b].tolist() for a, b in zip(cuts, cuts[1:])] == [shingle_set(t, size).tolist() for t in texts]
    assert shingle_sets([], 3)[0].size == 0 == shingle_sets([b""], 3)[0].size


def test_repeated_passages_are_found_across_blank_lines_and_told_where_they_stay(make_docs):
    # Made-up texts: a passage with blank lines, no part of which has 40 words.
    passage = "\n\n".join(f"Made up paragraph number {i} has " + " ".join(f"word{i}{j}" for j in range(10)) + "." for i in range(3))
    rows = [(1, f"First text.\n\n{passage}\n\nIt ends."), (2, f"Second text begins.\n\n{passage}\n\nAnd so on."), (3, "A third text that repeats nothing at all of the other two texts.")]
    got = {r.doc_id: (r.n_dropped, r.n_repeated, r.text.split()) for r in drop_similar_paragraphs(make_docs(rows), whole_passages=True, passage_words=40).collect()}
    assert got == {1: (0, 3, rows[0][1].split()), 2: (3, 3, "Second text begins. And so on.".split()), 3: (0, 0, rows[2][1].split())}
