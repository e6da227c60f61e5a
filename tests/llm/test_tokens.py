import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farepath.llm import elias_fano, jobs
from farepath.llm.bpe import PairIndexEncoder, WordEncoder, decode_ids, encode_texts, read_vocabulary
from farepath.llm.token_files import read_tokens, write_tokens

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR holds no word_bpe_49k.json")
ODD = [None, "", " \n", "aaaaaaa aaa", "a<|endoftext|>B <| <|startoftext|>", "ΑΣ étude İ 東京　x", "é\x1c\x85\xa0y", "don't we'll '' 's 12½", "x" * 30_000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(FILE)


def test_words_split_and_merge_as_in_the_library(library, vocabulary):
    texts = [f"x{chr(c)}Yz 1{chr(c)}2 {chr(c)}'s" for c in range(0x2100)]
    for kind in (WordEncoder, PairIndexEncoder):
        got = kind(vocabulary).encode(pa.array(texts)).to_pylist()
        assert got == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_words_met_before_are_not_encoded_again(vocabulary, monkeypatch):
    own, asked = WordEncoder(vocabulary), []
    encode = own.piece_ids
    monkeypatch.setattr(own, "piece_ids", lambda pieces: asked.append(len(pieces)) or encode(pieces))
    letters = [chr(c) for c in range(97, 123)]
    texts = pa.array([" ".join(f"{a}{b}{c}{d}" for b in letters for c in letters for d in letters[:8]) for a in letters])  # 140,608 words
    assert own.encode(texts).equals(own.encode(texts))
    assert sum(asked) == 140_608


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("abehnot'. é1<|>ſΣ"), max_size=30), max_size=8))
def test_any_text_encodes_as_in_the_library(texts):
    made = _encoders()
    for e in made[1:]:
        assert e.encode(pa.array(texts, pa.string())).to_pylist() == [made[0].encode(t, add_special_tokens=False).ids for t in texts]


def _encoders(made=[]):
    if not made:
        made += [Tokenizer.from_file(FILE), WordEncoder(read_vocabulary(FILE)), PairIndexEncoder(read_vocabulary(FILE))]
    return made


def test_tables_encode_and_decode(library, vocabulary, make_docs, sample_docs):
    for df, rows in [*sample_docs, (make_docs(list(enumerate(ODD))), list(enumerate(ODD))), (make_docs([]), [])]:
        got = decode_ids(encode_texts(df, vocabulary), vocabulary).collect()
        want = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t in rows]
        assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in got) == Counter((i, tuple(x), library.decode(x, skip_special_tokens=False)) for i, x in want)


def test_files_hold_all_documents_in_order(spark, library, vocabulary, make_docs, sample_docs, workdir):
    odd = [(i - 4, t) for i, t in enumerate(ODD)] + [(None, "no id"), (None, None), (2**62, "far"), (2, "again")]
    for n, (df, rows) in enumerate([*sample_docs, (make_docs(odd), odd), (make_docs([]), [])]):
        write_tokens(df, f"{workdir}/{n}", vocabulary, end_id=2, block_ids=5_000)
        got = sorted(read_tokens(spark, f"{workdir}/{n}").collect(), key=lambda r: r.start)
        assert Counter((r.doc_id, tuple(r.ids)) for r in got) == Counter((i, (*library.encode(t or "", add_special_tokens=False).ids, 2)) for i, t in rows)
        order = [(r.doc_id is not None, r.doc_id or 0) for r in got]
        assert order == sorted(order)
        at = 0
        for r in got:
            assert r.start == at
            at += len(r.ids)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2**63), max_size=700), st.sampled_from([0, 40, 60]))
def test_elias_fano_round_trip(values, less):
    values = sorted(v >> less for v in values)
    read = elias_fano.Reader(elias_fano.encode(np.array(values, np.uint64)))
    assert read.values.tolist() == values
    assert [read.select(i) for i in range(len(values))] == values


def test_reports_of_all_documents(spark, data_root, library):
    docs = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect())
    encoded = [e.ids for e in library.encode_batch([t for _, t in docs], add_special_tokens=False)]
    want, start = [], 0
    for (doc_id, _), ids in zip(docs, encoded, strict=True):
        raw = b"".join(i.to_bytes(4, "little") for i in [*ids, 2])
        want.append((doc_id, start, len(ids) + 1, zlib.crc32(raw)))
        start += len(ids) + 1
    assert sorted(map(tuple, jobs.token_files(spark, f"{data_root}/sf0.001").collect())) == want
    digests = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in jobs.bpe_round_trip(spark, f"{data_root}/sf0.001").collect()}
    assert digests == {doc_id: (len(ids), *(hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))))
                       for (doc_id, _), ids in zip(docs, encoded, strict=True)}
