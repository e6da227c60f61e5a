import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farepath.llm.sharding import assign_shards, write_shards


def sized(df):
    return df.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("crc"))


def check(df, rows, shards, **options):
    got = assign_shards(sized(df), "size", shards, ["crc"], **options).collect()
    want = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r.doc_id, r.size, r.crc) for r in got) == want
    total, largest = sum(r.size for r in got), max([0, *(r.size for r in got)])
    for n in range(shards):
        own = [r for r in got if r.shard == n]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - total / shards) <= largest + 0.002 * total / shards
        along = [r.crc for r in sorted(own, key=lambda r: r.slot)]
        assert sum(a != b for a, b in zip(along, along[1:])) == max(0, len(set(along)) - 1)  # equal texts are neighbours
    assert {r.shard for r in got} <= set(range(shards))
    return got


@pytest.mark.parametrize("options", [{}, {"run_bytes": 5_000}])
def test_bytes_are_near_equal(sample_docs, options):
    for df, rows in sample_docs:
        check(df, rows, 8, **options)


def test_hot_text_odd_rows_and_no_rows(make_docs):
    rows = [(i, "same text") for i in range(400)] + [(7, "same row")] * 300 + [(i, f"text {i}") for i in range(300)] + [(None, None), (None, "")]
    got = check(make_docs(rows), rows, 8)
    parted = [len({r.shard for r in got if r.crc == c}) for c, n in Counter(r.crc for r in got).items() if n < 100]
    assert set(parted) == {1}
    check(make_docs(rows), rows, 8, run_bytes=200)
    check(make_docs([]), [], 8)
    check(make_docs([(1, "x" * 100_000)]), [(1, "x" * 100_000)], 3)


def test_whole_documents_are_written(spark, sample_docs, workdir):
    df, rows = sample_docs[1]
    write_shards(df, f"{workdir}/shards", 4)
    back = spark.read.parquet(f"{workdir}/shards")
    assert Counter((r.doc_id, r.text) for r in back.collect()) == Counter(rows)
    assert back.select("shard").distinct().count() == 4
