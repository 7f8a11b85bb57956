"""The file feed: who changed which file when.

File messages say which commit touched a path, commit messages who made it. Both
arrive as streams, in either order and any distance apart, so each side waits in
the join's state for the other. Keep that state in RocksDB on large feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repolens.streaming.feeds import land_table

FACT = ["repo_name", "path", "commit"]


def land_file_changes(files: DataFrame, commits: DataFrame, table: str, checkpoint: str, trigger: str | None = "availableNow") -> StreamingQuery:
    """Joins a stream of file rows (``repo_name, path, commit``) with one of
    decoded commits and appends the pairs to ``table``. Rows without a repository
    or path are left out. Repeated messages land again; see :func:`file_facts`."""
    made = commits.select(
        "repo_name", "commit", F.struct("msg_partition", "msg_offset").alias("position"), F.struct("author_name", "commit_ts").alias("made")
    )
    pairs = files.select(*FACT).filter("repo_name IS NOT NULL AND path IS NOT NULL").join(made, ["repo_name", "commit"])
    return land_table(pairs, table, checkpoint, trigger)


def file_facts(landed: DataFrame) -> DataFrame:
    """One row per changed file and commit, with the author and time from the
    first message of that commit."""
    return landed.groupBy(*FACT).agg(F.min_by("made", "position").alias("made")).select(*FACT, "made.author_name", "made.commit_ts")
