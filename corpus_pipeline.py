"""Prepares the documents of a corpus for training: keeps those in a known
language, one of each group of near-duplicates, and none that holds a benchmark
item, then encodes them.

Each stage takes ``(spark, docs, data_dir)``. Its result is written as Parquet
before the next stage reads it, so a stopped run has lost one stage at most.
Stages judge rows, not ids: null and repeated ids are fine, and columns besides
``text`` pass through untouched, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm import decontamination, language_id, near_duplicates, piece_codec
from repolens.llm.common import broadcast_if_small, materialise
from repolens.llm.queries import default_model
from repolens.storage import run_folder
from repolens.tables import load

#: One in so many texts is held out of training to learn which scores count.
HELD_OUT = 10


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a lasting number for each row, and that column's name."""
    row = "row"
    while row in docs.columns:
        row = f"_{row}"
    path = f"{run_folder(spark, 'numbered-documents')}/documents"
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), row


def _without(docs: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose numbers are in column ``row`` of ``dropped``."""
    return docs.join(broadcast_if_small(materialise(dropped.select(row).distinct())), row, "left_anti").drop(row)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents in a language that the labelled ones are in. Null texts,
    texts without a letter and those that the network does not recognise go.
    Without labelled documents, every text with a letter stays."""
    held_out = F.coalesce(F.pmod(F.xxhash64("text", F.lit(2)), F.lit(HELD_OUT)) == 0, F.lit(False))
    network = language_id.train_network(docs.filter(~held_out))
    if network is None:
        return docs.filter(language_id.has_letter("text"))
    known = language_id.recognised(docs.filter(held_out), network)
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    judged = language_id.identify_language(docs.select("text", others), network, keep_text=True)
    kept = judged.filter((F.col("lang_pred") != language_id.UNKNOWN) & known(F.col("text"), F.col("score")))
    return kept.select("others.*", "text").select(docs.columns)


def keep_one_of_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: that of smallest
    ``doc_id``. Null ids come last; of equal ones any may stay."""
    docs, row = _numbered(spark, docs)
    groups = near_duplicates.near_duplicate_groups(docs, row).select(F.col("doc_id").alias(row), "component_id")
    placed = materialise(groups.join(docs.select(row, F.struct(F.col("doc_id").isNull(), "doc_id", row).alias("place")), row))
    first = placed.groupBy("component_id").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    return _without(docs, row, placed.join(first, "component_id").filter(F.col("place") != F.col("first")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    docs, row = _numbered(spark, docs)
    leaks = decontamination.find_contained(docs, load(spark, data_dir, "benchmark"), row)
    return _without(docs, row, leaks.select(F.col("doc_id").alias(row)))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds ``token_ids``, each document's ids packed as unsigned 32-bit
    integers, and their number ``n_tokens``. Columns of these names are
    replaced."""
    encoded = piece_codec.encode_pieces(docs.drop("token_ids", "n_tokens"), default_model(), keep_text=True)
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages on the ``documents`` table. Results of the stages stay in
    the shared checkpoint folder."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
