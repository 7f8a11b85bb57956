"""Jobs that publish answers or land facts."""

from __future__ import annotations

import json
from collections import Counter

from repolens.jobs import batch, landing


def test_answer_topics_hold_the_current_answers(spark, data_dir):
    found = Counter((r.topic, r.value) for r in landing.answer_topics_refresh(spark, data_dir).collect())
    jobs = {
        "answerLoC": (batch.lines_of_code, ["repo_name", "lines"]),
        "answerHighestLoC": (batch.most_lines, ["repo_name", "lines"]),
        "answerMostCommits": (batch.most_commits, ["repo_name", "commits"]),
        "answerFileAge": (batch.file_age, ["repo_name", "path", "age_days"]),
    }
    expected = Counter(
        (topic, json.dumps({f: r[f] for f in fields}, ensure_ascii=False, separators=(",", ":")))
        for topic, (job, fields) in jobs.items()
        for r in job(spark, data_dir).collect()
    )
    assert found == expected


def test_report_for_one_repository_is_its_row_in_the_whole(spark, small_dir):
    whole = landing.landed_window_report(spark, small_dir).collect()
    row = max(whole, key=lambda r: r.commits)
    assert landing.landed_window_report(spark, small_dir, repo=row.repo_name).collect() == [row]
    assert landing.landed_window_report(spark, small_dir, repo="no/such").count() == 0
