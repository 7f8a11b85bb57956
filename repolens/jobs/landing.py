"""Jobs that write tables or topics and answer from what they wrote. Their output
goes to a new folder under the session's shared checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens import tables
from repolens.jobs import batch, streams
from repolens.operators.erasure import erase_people
from repolens.plans.former import TOPIC_VALUES, former_facts
from repolens.plans.window_report import window_report
from repolens.sources.topics import Topic, publish, read_topic
from repolens.sources.versions import read_current, replace_table, versions
from repolens.storage import run_folder
from repolens.streaming.backlog import catch_up


def former_fact_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the former installation's fact messages, each topic in its own fact
    table, and returns the three tables as one."""
    folder = run_folder(spark, "former_facts")
    facts = former_facts(tables.load(spark, data_dir, "fact_feed"))
    landed = None
    for topic, value in TOPIC_VALUES.items():
        rows = facts.filter(F.col("topic") == topic)
        rows.select("topic", "msg_partition", "msg_offset", "repo_name", value, "corrupt").write.mode("append").parquet(f"{folder}/{topic}")
        table = spark.read.parquet(f"{folder}/{topic}")
        landed = landed.unionByName(table, allowMissingColumns=True) if landed else table
    return landed.select(facts.columns)


def landed_window_report(
    spark: SparkSession, data_dir: str, repo: str | None = None, start: str = batch.DEFAULT_START, end: str = batch.DEFAULT_END
) -> DataFrame:
    """Lands the facts of the three feeds, then answers for one repository or all
    from the landed tables."""
    jobs = (streams.commit_feed_job, streams.content_feed_job, streams.language_feed_job)
    return window_report(*[job(spark, data_dir) for job in jobs], start, end, repo)


def answer_topics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the current answers on lines of code, most lines, most commits
    and file age, each on its own topic, and returns the messages of the topics."""
    folder = run_folder(spark, "answer_topics")
    answers = {
        "answerLoC": (batch.lines_of_code, ["repo_name", "lines"]),
        "answerHighestLoC": (batch.most_lines, ["repo_name", "lines"]),
        "answerMostCommits": (batch.most_commits, ["repo_name", "commits"]),
        "answerFileAge": (batch.file_age, ["repo_name", "path", "age_days"]),
    }
    published = None
    for name, (job, fields) in answers.items():
        topic = Topic.folder(f"{folder}/{name}")
        publish(job(spark, data_dir).select(F.to_json(F.struct(*fields)).alias("value")), topic)
        messages = read_topic(spark, topic, stream=False).select(F.lit(name).alias("topic"), F.col("value").cast("string").alias("value"))
        published = published.unionByName(messages) if published else messages
    return published


def backlog_catch_up(spark: SparkSession, data_dir: str, most: int = 10_000, run: str | None = None) -> DataFrame:
    """Lands all waiting commit messages unchanged, in batches of at most ``most``
    messages. Call it with the same ``run`` folder to continue a stopped job."""
    run = run or run_folder(spark, "backlog_catch_up")
    catch_up(spark, streams.feed_topic(spark, data_dir, "commit"), f"{run}/table", f"{run}/checkpoint", most)
    columns = ["msg_partition", "msg_offset", "value", F.col("batch").cast("long").alias("batch")]
    return spark.read.parquet(f"{run}/table").select(*columns)


#: People to remove from the landed commits, each a name and an e-mail address.
ERASURE_REQUESTS = [("Ilka Varnen", "ilka@orchardlabs.example")]


def author_erasure(spark: SparkSession, data_dir: str, people: list[tuple[str, str]] = ERASURE_REQUESTS, run: str | None = None) -> DataFrame:
    """Lands the decoded commits, removes ``people`` from the landed table and
    returns what it holds then. With the ``run`` folder of an earlier call the
    table is there already, and only the removal is done."""
    table = f"{run or run_folder(spark, 'author_erasure')}/commits"
    if not versions(spark, table):
        replace_table(tables.commits(spark, data_dir), table)
    replace_table(erase_people(read_current(spark, table), people), table)
    return read_current(spark, table).select(
        "msg_partition", "msg_offset", "commit", "repo_name", "author_name", "author_email", "committer_name", "commit_ts", "subject", "message"
    )


def commit_topic_union(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Publishes commits and squash merges on one topic, each message with a
    header that says where it came from, and returns the topic's messages."""
    topic = Topic.folder(f"{run or run_folder(spark, 'commit_topic_union')}/commits")
    for source, table in (("commit", "commit_feed"), ("merge", "merge_feed")):
        origin = {"source": F.lit(source), "partition": F.col("msg_partition"), "offset": F.col("msg_offset")}
        headers = F.array(*[F.struct(F.lit(k).alias("key"), v.cast("string").cast("binary").alias("value")) for k, v in origin.items()])
        messages = tables.load(spark, data_dir, table).withColumn("headers", headers)
        publish(messages, topic, name=source, order=["msg_partition", "msg_offset"])

    def header(position: int, kind: str):
        return F.get("headers", F.lit(position)).getField("value").cast("string").cast(kind)

    return read_topic(spark, topic, stream=False, headers=True).select(
        header(0, "string").alias("source"),
        header(1, "int").alias("source_partition"),
        header(2, "long").alias("source_offset"),
        "msg_partition",
        "msg_offset",
        "value",
    )
