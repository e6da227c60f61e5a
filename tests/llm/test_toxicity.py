import zlib

import numpy as np
import pytest

from farepath.llm import jobs
from farepath.llm.toxicity import FtrlProximal, features, learn_toxicity, with_toxicity


def test_features_are_words_beginnings_pairs_and_pairs_over_a_gap():
    hashes, rows = features(["One two three", "", "one", "ONE two"])
    assert np.bincount(rows, minlength=4).tolist() == [3 + 3 + 2 + 1, 0, 2, 2 + 2 + 1]
    first, last = (set(hashes[rows == i].tolist()) for i in (0, 3))
    assert len(first & last) == 5


def test_a_step_equals_the_plain_update():
    fast = FtrlProximal(4, rate=0.5, l1=0.1, l2=0.2)
    z, n = [0.0] * 4, [0.0] * 4

    def weight(i):
        if i and abs(z[i]) <= 0.1:
            return 0.0
        pull = z[i] - (np.sign(z[i]) * 0.1 if i else 0)
        return -pull / ((1 + n[i] ** 0.5) / 0.5 + (0.2 if i else 0))

    for at, label in [([0, 1], 1), ([0, 2, 3], 0), ([0, 1, 3], 1), ([0, 1], 0)] * 5:
        fast.learn(np.array(at), label)
        w = {i: weight(i) for i in at}
        error = 1 / (1 + np.exp(-sum(w.values()))) - label
        for i in at:
            z[i] += error - ((n[i] + error**2) ** 0.5 - n[i] ** 0.5) / 0.5 * w[i]
            n[i] += error**2
    assert fast.weights().tolist() == pytest.approx([weight(i) for i in range(4)])


def test_toxic_texts_are_told_from_others(spark, make_docs):
    # Made-up words stand for insults.
    rows = [(i, f"the cat number {i} sat on a {'grumbik' if i % 5 == 0 else 'mat'} today") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    odd = [(200, None), (201, ""), (202, "x" * 50_000), (203, "fine words " * 20_000 + "grumbik"), (203, "fine words " * 20_000 + "grumbik")]
    docs = make_docs(rows + odd).selectExpr("*", "'own' _text", "1 _toxic", "'a' toxicity")
    model = learn_toxicity(docs, labels)
    assert len(model.hashes) < 60
    scored = with_toxicity(docs, model).select("doc_id", "toxicity", "_text").collect()
    assert len(scored) == 205 and {r._text for r in scored} == {"own"}
    assert {r.doc_id for r in scored if r.toxicity >= 0.3} == {*range(0, 200, 5), 203}


def test_tables_without_rows_or_labels(make_docs, spark):
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    model = learn_toxicity(make_docs([(1, "a")]), none)
    assert with_toxicity(make_docs([(1, "a")]).limit(0), model).collect() == []
    assert with_toxicity(make_docs([(1, "a"), (2, None)]), model).filter("toxicity >= 0.3").collect() == []


def test_held_out_documents_are_judged_well(spark, data_root):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").collect()}
    rows = jobs.document_toxicity(spark, f"{data_root}/sf0.1").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and r.predicted == (r.score >= 0.3) for r in rows)
    told = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    toxic = [p for p, label in told if label]
    assert sum(toxic) >= 0.85 * len(toxic)
    assert sum(p for p, label in told if not label) <= 0.005 * len(told)
