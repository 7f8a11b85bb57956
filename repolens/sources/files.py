"""File sources and sinks: JSON lines, text, Parquet, Avro and a spool folder.

Lines are split on LF only, so a CR inside a line stays part of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from repolens.functions.json import as_string, with_json_object
from repolens.schemas import AVRO_COMMIT, avro_schema_json
from repolens.sources.topics import Topic, apply_trigger, read_topic, refuse_fresh_checkpoint, run_until_caught_up, write_topic
from repolens.storage import file_sizes, list_names, move_into

LINE_SEPARATOR = "\n"
# Spark's built-in Avro source, addressed by class name so it resolves
# without the short-name registration.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
AVRO_COMPRESSION = "snappy"
#: The setting for how many tasks Spark starts to list many paths.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file (or folder of them), empty lines
    included; ``value`` is the line without its terminator."""
    return spark.read.option("lineSep", LINE_SEPARATOR).text(path)


def scan_json(spark: SparkSession, path: str, fields: Sequence[str] | None = ("commit", "tree", "subject")) -> DataFrame:
    """JSON lines read into rows: one row per non-empty line. A line that is
    exactly one JSON object gives its top-level string ``fields`` (NULL when
    absent or not strings) and ``corrupt = false``; any other line is kept
    with ``corrupt = true`` and NULL fields instead of failing the read.

    With ``fields=None`` the fields and their types are found by reading all lines
    first, nested ones included. A field whose values have types that don't go
    together is a VARIANT; one that is always null is a string."""
    lines = scan_text(spark, path).filter(F.col("value") != "")
    parsed = with_json_object(lines.select("value"), "value", "_doc", "corrupt")
    if fields is None:
        return _typed(parsed)
    return parsed.select(*[as_string(F.col("_doc"), f"$.{f}").alias(f) for f in fields], "corrupt")


def _typed(parsed: DataFrame) -> DataFrame:
    """The fields of VARIANT objects ``_doc`` as columns of the types they have."""
    merged = parsed.agg(F.schema_of_variant_agg("_doc")).first()[0]
    if not merged.startswith("OBJECT<"):  # no line is an object with fields
        return parsed.select("corrupt")
    # An object type reads as a struct; a field that is null throughout has type VOID.
    kind = re.sub(r"(`(?:[^`]|``)*`)|OBJECT<|\bVOID\b", lambda m: m[1] or {"OBJECT<": "STRUCT<", "VOID": "STRING"}[m[0]], merged)
    return parsed.select(F.try_variant_get("_doc", "$", kind).alias("_row"), "corrupt").select("_row.*", "corrupt")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The current state of a Parquet table. For a table written by a
    streaming sink, only files committed in its ``_spark_metadata`` log are
    read, so partial files of a failed batch never appear."""
    return spark.read.parquet(path)


#: Bytes of a clustered table's row groups, the parts that a reader can skip.
ROW_GROUP_BYTES = 16 * 2**20


def write_clustered(df: DataFrame, path: str, column: str) -> None:
    """Writes ``df`` as a new Parquet table in the order of string ``column``, so
    that a filter on one value reads few row groups: those whose range and Bloom
    filter admit it. A frequent value is spread over several files."""
    spread = F.xxhash64(*df.columns)
    (
        df.repartitionByRange(F.col(column), spread)
        .sortWithinPartitions(column)
        .write.option("parquet.block.size", ROW_GROUP_BYTES)
        .option(f"parquet.bloom.filter.enabled#{column}", True)
        .parquet(path)
    )


def append_json(df: DataFrame, path: str) -> None:
    """Appends rows as JSON lines to a folder; a rerun adds them again. NULL
    fields are left out of the lines and read back as NULL."""
    df.write.mode("append").option("compression", "none").json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON lines read with an explicit schema (no inference pass)."""
    return spark.read.schema(schema).json(path)


def export_avro(records: DataFrame, path: str, mode: str = "append") -> None:
    """Writes records as Snappy-compressed Avro files, declaring the commit
    record schema explicitly (people as records of five strings)."""
    (
        records.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in AVRO_COMMIT.fields])
        .write.mode(mode)
        .format(AVRO_FORMAT)
        .option("avroSchema", avro_schema_json(AVRO_COMMIT, "Commit"))
        .option("compression", AVRO_COMPRESSION)
        .save(path)
    )


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)


def spool_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines of every new file dropped into ``folder``, each
    tagged with its file's name (``value, source_file``). The file source
    remembers the files it has read in its checkpoint, so none is read twice.
    Names must not be used again; a file may have any age."""
    reader = spark.readStream.option("lineSep", LINE_SEPARATOR).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(folder)
    # Spark gives names as parts of a URI; in one, unlike in a form, a plus stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return lines.select("value", name.alias("source_file"))


def land_lines(lines: DataFrame, table: str, checkpoint: str, trigger: str | None = "availableNow") -> StreamingQuery:
    """Appends a stream of tagged lines to a Parquet table under a checkpoint."""
    refuse_fresh_checkpoint(lines.sparkSession, table, checkpoint)
    writer = (
        lines.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return apply_trigger(writer, trigger).start()


@contextmanager
def listing_by_core(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, Spark looks up the files of a batch with one task per core. By
    default it starts a task for each file, which takes longer than reading them."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def land_spool(spark: SparkSession, folder: str, table: str, checkpoint: str) -> None:
    """Appends the tagged lines of all new files in ``folder`` to a Parquet table,
    then stops. The next call on the same checkpoint goes on from there."""
    with listing_by_core(spark):
        run_until_caught_up(land_lines(spool_lines(spark, folder), table, checkpoint))


def publish_spool(spark: SparkSession, folder: str, topic: Topic, archive: str, checkpoint: str) -> None:
    """Publishes each line of the files in ``folder`` as one message, with a header
    that names its file, then moves these files to ``archive``.

    A file moves only after all its lines are published. When the job stops in
    between and is called again, the checkpoint knows the files that are done:
    they are moved without being read again."""
    waiting = [n for n in list_names(spark, folder) if not n.startswith(("_", "."))]
    if not waiting:
        return
    header = F.struct(F.lit("source_file").alias("key"), F.col("source_file").cast("binary").alias("value"))
    with listing_by_core(spark):
        run_until_caught_up(write_topic(spool_lines(spark, folder).select("value", F.array(header).alias("headers")), topic, checkpoint))
    move_into(spark, folder, waiting, archive)


def archived_files(spark: SparkSession, topic: Topic, archive: str) -> DataFrame:
    """One row per archived file: its name, its size in bytes, and the number of
    ``lines`` that the topic holds from it."""
    files = spark.createDataFrame(file_sizes(spark, archive), "source_file string, bytes long")
    sent = read_topic(spark, topic, stream=False, headers=True)
    counts = sent.groupBy(F.get("headers", F.lit(0))["value"].cast("string").alias("source_file")).agg(F.count(F.lit(1)).alias("lines"))
    return files.join(counts, "source_file", "left").select("source_file", "bytes", F.coalesce("lines", F.lit(0)).alias("lines"))
