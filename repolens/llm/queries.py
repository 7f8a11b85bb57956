"""Runnable jobs: each takes a SparkSession and a folder of ``<table>.parquet``
tables (``documents``, ``pages``, ``benchmark``, ``labels``) and returns one DataFrame.
Jobs with a vocabulary take its path; by default it lies in the folder that the
environment variable TOKENIZER_DIR names."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm import (
    decontamination, fill_in_middle, fingerprints, language_id, lattice_score, lexical_search, licenses, near_duplicates,
    piece_codec, quality_rules, token_counts, url_rules, warc,
)
from repolens.storage import run_folder
from repolens.tables import load

TOKEN_LIMIT = 4096
#: Documents of fewer words, or with more of them in repeated passages (per cent), are poor whatever the learned rules say.
LEAST_WORDS, MOST_REPEATED = 20, 30
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def default_model() -> str:
    """The path of the SentencePiece vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _part(parts: int) -> Column:
    """A number below ``parts`` for each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_token_counts(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds a
    context of TOKEN_LIMIT tokens."""
    docs = load(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts.count_tokens(sizes, model or default_model())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_token_ids(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Encodes and decodes every document; returns digests of both results, to
    compare runs and implementations."""
    model = model or default_model()
    encoded = piece_codec.encode_pieces(load(spark, data_dir, "documents").select("doc_id", "text"), model)
    return piece_codec.decode_pieces(encoded, model).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Scores every document with language models of nine tenths of them, one for
    each language among those."""
    return lattice_score.score_documents(load(spark, data_dir, "documents"), _part(10) == 0, model or default_model(), label="lang")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of URL_RULES on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(load(spark, data_dir, "pages"), rules)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page as WARC files in the shared checkpoint folder and
    lists the records read back from them."""
    folder = run_folder(spark, "warc")
    warc.write_warc(load(spark, data_dir, "pages"), folder)
    return warc.read_warc(spark, folder, payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licence texts and notices in documents."""
    return licenses.find_licenses(load(spark, data_dir, "documents"), licenses.known_licenses(spark))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, whose last
    quarter is replaced by the start of the next document; with the likeness of
    the document to both."""
    docs = load(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = fingerprints.with_fingerprint(docs, "text", "own")
    rows = fingerprints.with_next_row(own, "doc_id", ["text", "own"])
    chars = F.char_length("text").cast("long")
    cut = F.floor(chars / 4).cast("int")
    edited = F.concat(F.expr("substring(text, 1, n_chars - cut)"), F.expr("substring(next_text, 1, cut)"))
    rows = rows.withColumn("n_chars", chars).withColumn("cut", cut).withColumn("n_chars_int", F.col("n_chars").cast("int"))
    rows = rows.withColumn("near_next", fingerprints.likeness("own", "next_own")).withColumn("edited", edited)
    return fingerprints.with_fingerprint(rows.drop("text", "next_text", "next_own"), "edited", "changed").select(
        "doc_id",
        "n_chars",
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        fingerprints.fingerprint_text("own").alias("fingerprint"),
        fingerprints.fingerprint_text("changed").alias("edited_fingerprint"),
        fingerprints.likeness("own", "changed").alias("near_edited"),
        "near_next",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "lang", (_part(3) == 1).alias("held_out"))
    network = language_id.train_network(docs.filter("not held_out"))
    return language_id.identify_language(docs.drop("lang"), network)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one to keep of each."""
    return near_duplicates.near_duplicate_groups(load(spark, data_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    return decontamination.find_contained(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to train on, by fixed limits and by rules
    learned from the ``labels`` table."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    rules = quality_rules.learn_rules(docs, load(spark, data_dir, "labels"))
    judged = quality_rules.with_statistics(docs).drop("text")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (
        judged.select("doc_id", *[f"statistics.{c}" for c in counts], quality_rules.is_good(rules).alias("good"))
        .withColumn("base_failed", failed)
        .select("doc_id", *counts, "base_failed", (~F.col("base_failed") & F.col("good")).alias("kept"))
    )


def matched_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item."""
    return lexical_search.best_documents(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in fill-in-the-middle form and restored from it; returns
    digests of both, to compare runs and implementations."""
    rearranged = fill_in_middle.fill_in_middle(load(spark, data_dir, "documents").select("doc_id", "text"))
    restored = fill_in_middle.restore(F.col("text"), F.col("form"))
    return rearranged.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.encode("text", "UTF-8"), 256).alias("output_sha256"),
        F.sha2(F.encode(restored, "UTF-8"), 256).alias("restored_sha256"),
    )
