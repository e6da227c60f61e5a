import os

import pytest

from corpus_pipeline import STAGES, one_of_near_copies, run


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_columns_and_clean_documents(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    docs = before = spark.read.parquet(f"{data}/documents.parquet")
    for _, stage in STAGES[:-1]:
        after = stage(spark, docs, data)
        assert after.columns == before.columns
        assert after.select("doc_id").exceptAll(docs.select("doc_id")).isEmpty()
        docs = after
    tokens = run(spark, data)
    assert tokens.columns == [*before.columns, "ids"]
    assert 0.3 * before.count() < tokens.count() < before.count()
    assert tokens.groupBy("text").count().filter("count > 1 AND text <> ''").isEmpty()


def test_a_copy_with_one_word_in_fifty_changed_goes(spark, make_docs):
    words = [f"w{i}" for i in range(200)]  # made-up texts
    copy = ["changed" if i % 50 == 25 else w for i, w in enumerate(words)]
    other = ["changed" if i % 20 == 10 else w for i, w in enumerate(words)]
    docs = make_docs([(1, " ".join(words)), (2, " ".join(copy)), (3, " ".join(other))])
    assert sorted(r.doc_id for r in one_of_near_copies(spark, docs, "").collect()) == [1, 3]
