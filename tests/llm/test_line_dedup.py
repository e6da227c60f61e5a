from collections import Counter

from farepath.llm.line_dedup import drop_repeated_lines

STRIPPED = " \t\n\v\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(STRIPPED))


def expected(rows, least):
    split = [(i, (t or "").split("\n")) for i, t in rows]
    seen = Counter(k for _, lines in split for k in {key(x) for x in lines})
    out = []
    for i, lines in split:
        kept = [x for x in lines if not key(x) or seen[key(x)] < least]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return Counter(out)


def got(df, **options):
    return Counter((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in drop_repeated_lines(df, **options).collect())


def test_equals_plain_count(sample_docs):
    for df, rows in sample_docs:
        for least in (2, 10):
            assert got(df, min_docs=least, keep_first=False) == expected(rows, least)


def test_full_filters_lose_nothing(sample_docs):
    df, rows = sample_docs[1]
    assert got(df, min_docs=3, keep_first=False, filter_bits=20) == expected(rows, 3)


def test_odd_rows(make_docs):
    rows = [(1, "Same\nown\nSAME \r"), (2, " same\t\n\n"), (3, None), (4, ""), (None, "same\nÀ"), (5, "à\n" + "x" * 100_000)]
    assert got(make_docs(rows), keep_first=False) == expected(rows, 2)
    assert got(make_docs([])) == Counter()


def test_first_occurrence_stays(make_docs):
    rows = [(1, "a\nsame\nsame"), (2, "same\nb"), (3, "same")]
    texts = {r.doc_id: r.text for r in drop_repeated_lines(make_docs(rows)).collect()}
    assert texts == {1: "a\nsame", 2: "b", 3: ""}


def test_other_columns_pass_and_named_ones_are_replaced(make_docs):
    df = make_docs([(1, "a")]).selectExpr("*", "'old' AS n_lines")
    row = drop_repeated_lines(df).collect()[0]
    assert (row.source, row.n_lines, row.n_dropped) == ("made", 1, 0)
