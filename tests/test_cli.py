"""The command line lists the jobs and runs one into a new output folder."""

from __future__ import annotations

import os
import uuid

from repolens.__main__ import available_jobs, main


def test_lists_only_jobs(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(available_jobs())
    assert {"top_contributor", "commit_feed_job", "commit_avro_export"} <= listed
    assert "feed_topic" not in listed


def test_runs_a_job_into_a_new_folder(spark, small_dir, scratch):
    out = os.path.join(scratch, uuid.uuid4().hex)
    assert main(["most_commits", small_dir, "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].rank == 1
