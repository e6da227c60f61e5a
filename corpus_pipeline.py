"""Preparing a text corpus for training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns what it keeps of ``docs``;
``data_dir`` holds the tables that a stage looks up. Between stages the
documents are written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farepath.llm.bpe import encode_texts
from farepath.llm.decontamination import mark_benchmark_text
from farepath.llm.frames import written
from farepath.llm.jaccard_join import link_similar
from farepath.llm.jobs import read_documents, word_vocabulary
from farepath.llm.line_dedup import drop_repeated_lines
from farepath.llm.quality_rules import judge_documents


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that neither a fixed nor a learned quality rule rejects."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return judge_documents(docs, labels).filter("kept").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that ten or more of them share, but for each line's first; those left without words go."""
    kept = drop_repeated_lines(docs, min_docs=10).filter("n_dropped = 0 OR text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]'")
    return kept.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the lowest doc_id of each group of near copies, and all documents without words."""
    linked = link_similar(docs, percent=80, shingle_words=5)
    copies = linked.filter("n_shingles > 0 AND component_id IS NOT NULL AND doc_id IS DISTINCT FROM component_id").select("doc_id", "text_hash").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    rest = docs.join(copies.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")), same, "left_anti")
    # Rows that repeat both id and text are one document.
    return rest.dropDuplicates(["doc_id", "text"])


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no ten-word passage of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return mark_benchmark_text(docs, benchmark).filter("n_hit = 0").select(*docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the token ids of their texts."""
    return encode_texts(docs, word_vocabulary())


STAGES = [
    ("quality rules", good_documents),
    ("line deduplication", without_repeated_lines),
    ("near copies", one_of_near_copies),
    ("benchmark decontamination", without_benchmark_text),
    ("byte-pair encoding", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages, with their token ids."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
