import pytest

FIELDS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs; lang, source and n_chars are made up for the test."""
    def make(pairs):
        return spark.createDataFrame([(i, t, None, "made", 1) for i, t in pairs], FIELDS).repartition(3)
    return make


@pytest.fixture(scope="session")
def sample_docs(spark, data_root):
    """(DataFrame, rows) of the small document table and of the one with nulls and repeats."""
    out = []
    for folder in ("sf0.001", "odd"):
        df = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
        out.append((df, [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]))
    return out
