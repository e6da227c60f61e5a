import re
from collections import Counter, defaultdict

import pytest

from farepath.llm import jobs
from farepath.llm.collocations import find_collocations

# Made up for the test: marks, tabs, other white space, control characters and long runs of one word.
ODD = [("en", None), ("en", ""), (None, "Of the sea, of THE sea! of the\tsea"), ("en", "a" + " b" * 400), ("en", ". , ; \n\r"), ("en", "New\x1cYork  new\x85York\x0bnew york "),
       ("xx", "the  Red sea. " * 12), ("xx", "ÉTÉ été À la mode, à la mode; " * 11), ("xx", "red sea " * 7), ("en", "of the sea " * 30), ("en", "of the sea " * 30)]


def plain(rows, max_words=3, min_count=10, top=2000):
    """The same phrases by counting every one of them."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        own = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        around = Counter()
        for p, a in own.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    around[p[i : i + k]] = max(around[p[i : i + k]], a)
        found = []
        for p, a in own.items():
            if 100 * around[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def found(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("max_words", [2, 3, 4])
def test_phrases_equal_a_full_count(spark, max_words):
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in ODD], "lang string, text string, n int").repartition(3)
    want = plain(ODD, max_words, min_count=4, top=9)
    assert len(want) > 5
    assert found(find_collocations(docs, max_words, min_count=4, top=9)) == want


def test_a_table_without_phrases_gives_none(make_docs):
    assert found(find_collocations(make_docs([(1, "a b c")]))) == []
    assert found(find_collocations(make_docs([(1, "a")]).limit(0))) == []


def test_report_of_all_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("lang", "text").collect()
    assert found(jobs.usual_phrases(spark, f"{data_root}/sf0.01")) == plain(docs)
