"""Corpus jobs over a data folder: each reads whole tables and reports one row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farepath.llm.bpe import decode_ids, encode_texts, read_vocabulary
from farepath.llm.collocations import find_collocations
from farepath.llm.decontamination import mark_benchmark_text
from farepath.llm.jaccard_join import link_similar
from farepath.llm.licence_scan import known_licences, with_licence
from farepath.llm.line_dedup import drop_repeated_lines
from farepath.llm.paragraph_dedup import drop_similar_paragraphs
from farepath.llm.quality_rules import judge_documents
from farepath.llm.sharding import assign_shards
from farepath.llm.substring_dedup import remove_repeated_strings
from farepath.llm.token_alignment import TokenizerFiles, align_tokenizers
from farepath.llm.token_files import token_checksums, write_tokens
from farepath.llm.toxicity import learn_toxicity, with_toxicity
from farepath.session import new_output_dir


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines found in at least ten documents leave every document; counts and a digest of what stays."""
    kept = drop_repeated_lines(read_documents(spark, data_dir).select("doc_id", "text"), min_docs=10, keep_first=False)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats ten-word passages of the benchmark, and of which items."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    found = mark_benchmark_text(read_documents(spark, data_dir).select("doc_id", "text"), benchmark)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def word_vocabulary() -> str:
    """The 49k word vocabulary of the folder that TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corpus as token files and reports, from the files, where each document lies and a checksum."""
    path = new_output_dir(spark, "tokens")
    write_tokens(read_documents(spark, data_dir), path, word_vocabulary(), end_id=2)
    return token_checksums(spark, path)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of its ids and of the decoded text."""
    vocabulary = word_vocabulary()
    tokens = encode_texts(read_documents(spark, data_dir).select("doc_id", "text"), vocabulary).select("doc_id", "ids")
    return decode_ids(tokens, vocabulary).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document, with near-equal bytes in each shard and equal texts side by side."""
    text = F.coalesce("text", F.lit(""))
    rows = read_documents(spark, data_dir).select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, "size", shards, ["text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document, learned from the labelled ones."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    judged = judge_documents(read_documents(spark, data_dir).select("doc_id", "text"), labels)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the group of near copies that each belongs to, named by its lowest doc_id."""
    return link_similar(read_documents(spark, data_dir)).select("doc_id", "n_shingles", "component_id")


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages of 40 words or more that nearly repeat earlier ones: counts and a digest of what stays."""
    kept = drop_similar_paragraphs(read_documents(spark, data_dir).select("doc_id", "text"), whole_passages=True, passage_words=40)
    return kept.select("doc_id", "n_paragraphs", "n_dropped", F.sha2("text", 256).alias("kept_sha256"), "n_repeated")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known licence that each document is the text of, if any."""
    found = with_licence(read_documents(spark, data_dir).select("doc_id", "text"), known_licences(spark))
    return found.select("doc_id", "licence", "licence_digest")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What 200-byte strings that occur more than once take from each document."""
    left = remove_repeated_strings(read_documents(spark, data_dir).select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("remaining", 256).alias("kept_sha256"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece vocabulary cut every document, and how usual the token pairs are that they link."""
    folder = os.environ["TOKENIZER_DIR"]
    files = TokenizerFiles.read(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    found = align_tokenizers(read_documents(spark, data_dir).select("doc_id", "text"), files)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))


def usual_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep company most, with the counts behind them."""
    return find_collocations(read_documents(spark, data_dir))


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """A toxicity score for every document; a quarter of the labels is held out to measure the model by."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = with_toxicity(docs, learn_toxicity(docs, labels, learn_from=~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= threshold).cast("int").alias("predicted"))
