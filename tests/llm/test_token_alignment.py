import base64
import hashlib
import os
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from farepath.llm import jobs
from farepath.llm.token_alignment import TokenizerFiles, align_tokenizers

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not os.path.exists(f"{FOLDER}/piece_bpe_32k.model"), reason="TOKENIZER_DIR holds no piece_bpe_32k.model")
# Made up for the test: marks that a piece vocabulary spells as spaces, special tokens as text, control characters, rare scripts.
ODD = [None, "", " ", "a", "a▁b", "x<|endoftext|>y </s> <s>", "tab\tand\r\nlines\n\n", "éà 東京 🚕🚕 ç", "nul\x00 \x1c\x85", "  two  spaces ", "word " * 3000, "z" * 5000, "a", "①ﬁ", "a ", "!\x1c! \n  b\u3000 c\n\n", "\n", "x\u2003\u2003y  \t z"]


@pytest.fixture(scope="module")
def files():
    return TokenizerFiles.read(f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain():
    """Alignment of a corpus by loops over tokens, from the libraries' own encoders."""
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    spelled = {int(i): base64.b64decode(t) for t, i in map(str.split, Path(f"{FOLDER}/byte_bpe_50k.tiktoken").read_text().splitlines())}

    def piece(i):
        return bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    def spans(ids, spell):
        out, at = [], 0
        for i in ids:
            out.append((at, at + len(spell(i)), i))
            at += len(spell(i))
        return out

    def align(text):
        sides = [(a.encode(" " + text, add_special_tokens=False).ids, spelled.get), (b.encode(text), piece)] if text else []
        if not text or any(b"".join(map(spell, ids)) != b" " + text.encode() for ids, spell in sides):
            return [], [], [], []
        one, two = (spans(*s) for s in sides)
        links, j = [], 0
        for start, end, i in one:
            while two[j][1] <= start:
                j += 1
            k = j
            while k < len(two) and two[k][0] < end:
                links.append((i, two[k][2]))
                k += 1
        groups, at = [], 0
        for cut in sorted({e for _, e, _ in one} & {e for _, e, _ in two}):
            groups.append("|".join(",".join(str(i) for s, e, i in side if at <= s and e <= cut) for side in (one, two)) if len(one) < 500 else None)
            at = cut
        return one, two, links, groups

    def corpus(texts):
        found = [align(t) for t in texts]
        counts = Counter(link for f in found for link in f[2])
        best = defaultdict(int)
        for (_, j), n in counts.items():
            best[j] = max(best[j], n)
        return [(len(one), len(two), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                 None if None in groups else ";".join(groups)) for one, two, links, groups in found]

    return corpus


@pytest.mark.parametrize("sent_pairs", [4_000_000, 50])
def test_links_equal_those_found_by_loops(make_docs, files, plain, sent_pairs):
    texts = ODD if sent_pairs == 50 else [*ODD, *(f"Ertion the {i} ouonandly, été {i * 7}." for i in range(60))]
    texts = texts[:10] if sent_pairs == 50 else texts
    rows = align_tokenizers(make_docs(enumerate(texts)), files, sent_pairs).orderBy("doc_id").collect()
    for row, want, text in zip(rows, plain(texts), texts, strict=True):
        got = (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum, row.groups)
        assert got[:6] == want[:6], text
        assert want[6] is None or got[6] == want[6], text


def test_empty_tables_and_columns_of_the_same_names(spark, make_docs, files):
    assert align_tokenizers(make_docs([]).limit(0), files).collect() == []
    own = align_tokenizers(make_docs([(1, "a b"), (1, "a b")]).selectExpr("*", "'x' pair", "'y' a_ids", "9 n_a", "7 end"), files).collect()
    assert [(r.pair, r.end, r.n_a, r.source) for r in own] == [("x", 7, 2, "made")] * 2


def test_report_of_all_documents(spark, data_root, plain):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    want = dict(zip(docs, plain(docs.values()), strict=True))
    for row in jobs.aligned_tokenizers(spark, f"{data_root}/sf0.001").collect():
        *numbers, groups = want[row.doc_id]
        assert [row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum] == numbers
        assert groups is None or row.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
