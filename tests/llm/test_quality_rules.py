import random
import re
from collections import Counter

from farepath.llm.quality_rules import judge_documents, learn_rules, with_text_statistics

NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def statistics(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_plain_counts(sample_docs, make_docs):
    odd = [(1, None), (2, ""), (3, " \n\t"), (4, "a b c a b c"), (5, "a a a a"), (6, "a a a"), (7, "é\xa0x \x0b# <\nq\nq\n q\n\nq"), (None, "ab " * 30_000), (7, "x")]
    for df, rows in [*sample_docs, (make_docs(odd), odd), (make_docs([]), [])]:
        got = with_text_statistics(df.selectExpr("*", "'old' AS n_words")).collect()
        assert Counter((r.doc_id, *(r[n] for n in NAMES)) for r in got) == Counter((i, *statistics(t)) for i, t in rows)


def test_verdicts_on_unseen_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    known = {r.doc_id: r.quality for r in labels.collect()}
    rows = judge_documents(docs, labels.filter("doc_id % 2 = 0")).collect()
    assert len(rows) == docs.count()
    held_out = [(r.kept, known[r.doc_id]) for r in rows if r.doc_id % 2 and r.doc_id in known and not r.base_failed]
    assert sum(kept == (quality == 1) for kept, quality in held_out) >= 0.97 * len(held_out)
    assert not any(r.kept for r in rows if r.base_failed)


def test_nothing_is_learned_without_labels(spark, make_docs):
    labels = spark.createDataFrame([(1, None), (None, 0)], "doc_id bigint, quality int")
    words = " ".join(f"w{i}" for i in range(60))
    got = {r.doc_id: r.kept for r in judge_documents(make_docs([(1, words), (2, "short"), (3, None)]), labels).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_a_conjunction_is_learned_and_noise_is_not():
    rng = random.Random(3)
    make = lambda: {"mean_word_chars": rng.random(), "symbols_per_word": rng.random(), "repeated_lines_per_word": 0.0, "repeated_word_share": rng.random(), "words": 1.0}
    rows = [(r, r["mean_word_chars"] > 0.6 and r["symbols_per_word"] <= 0.4) for r in (make() for _ in range(1500))]
    rules = learn_rules(rows, 0.9)
    fires = lambda r: any(all(c.holds(r) for c in rule) for rule in rules)
    assert sum(fires(r) == bad for r, bad in rows) > 0.96 * len(rows)
    assert learn_rules([(make(), rng.random() < 0.3) for _ in range(900)]) == []
