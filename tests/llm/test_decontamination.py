import re
from collections import Counter

from farepath.llm.decontamination import mark_benchmark_text

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, size=10):
    tests = []
    for item, text in items:
        w = words(text)
        tests += [(tuple(w[i:i + size]), item) for i in range(max(1, len(w) - size + 1))] if w else []
    by_window = {}
    for w, item in tests:
        by_window.setdefault(w, set()).add(item)
    sizes = {len(w) for w in by_window}
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (own := by_window.get(tuple(w[i:i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= own
        out.append((doc, len(w), len(hit), tuple(sorted(str(i) for i in found if i is not None))))
    return Counter(out)


def got(df, benchmark):
    return Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in mark_benchmark_text(df, benchmark).collect())


def test_equals_direct_search(spark, data_root, sample_docs):
    items = spark.read.parquet(f"{data_root}/odd/benchmark.parquet")
    rows = [tuple(r) for r in items.collect()]
    for df, docs in sample_docs:
        assert got(df, items) == expected(docs, rows)


def test_odd_rows(spark, make_docs):
    # Made-up test items: one short, one without words, one without an id, one repeated.
    items = [(1, "Short one!"), (2, " -- "), (None, "à b c d e f g h i j k"), (3, "short ONE"), (4, None)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = [(1, "a short\none, short-one shorter one"), (2, None), (3, ""), (None, "x à b c d e f g h i j z"), (5, "x" * 50_000 + " short one")]
    assert got(make_docs(docs), benchmark) == expected(docs, items)
    assert got(make_docs(docs), benchmark.limit(0)) == expected(docs, [])
    assert got(make_docs([]), benchmark) == Counter()


def test_spans_point_into_the_original(spark, make_docs):
    benchmark = spark.createDataFrame([(1, "red fox"), (2, "fox é runs")], "item_id bigint, text string")
    text = "É — the RED,  Fox: é Runs; red fox"
    row = mark_benchmark_text(make_docs([(1, text)]), benchmark).collect()[0]
    assert [text[s.start:s.end] for s in row.spans] == ["RED,  Fox: é Runs; red fox"]
