"""Fields and types of values found in messages made up for this test."""

from __future__ import annotations

import datetime as dt

from repolens.plans import fields


def report(spark, messages):
    day = dt.datetime(2024, 1, 1)
    rows = [(0, i, day + dt.timedelta(days=i), m) for i, m in enumerate(messages)]
    raw = spark.createDataFrame(rows, "msg_partition int, msg_offset long, msg_ts timestamp, value binary")
    found = fields.field_report({"commit": raw}).collect()
    places = {(r.path, r.type): (r.messages, (r.first_ts - day).days, (r.last_ts - day).days) for r in found}
    assert len(places) == len(found)
    return places


def test_places_and_types(spark):
    deep = b'{"d":' + b"[" * 300 + b"]" * 300 + b"}"
    found = report(spark, [
        b'{"a":[{"b":"x"},{"b":1}]}',
        b'{"a":[{"b":2}],"n":1.0,"big":123456789012345678901234567890,"e":1e2,"t":true,"none":null}',
        b'{"":{"c":-0}}',
        b"not a message",
        None,
        b'{"a.[]":{},"half \\ud800":"y"}',
        deep,
    ])
    assert {k: v for k, v in found.items() if not k[0].startswith("d")} == {
        ("a", "array"): (2, 0, 1), ("a.[]", "object"): (3, 0, 5), ("a.[].b", "string"): (1, 0, 0), ("a.[].b", "integer"): (2, 0, 1),
        ("n", "fraction"): (1, 1, 1), ("big", "integer"): (1, 1, 1), ("e", "fraction"): (1, 1, 1), ("t", "boolean"): (1, 1, 1),
        ("none", "null"): (1, 1, 1), ("", "object"): (1, 2, 2), (".c", "integer"): (1, 2, 2), ("half ?", "string"): (1, 5, 5),
    }
    assert max(k[0].count("[]") for k in found if k[0].startswith("d")) == 299


def test_counts_add_up_when_tasks_hand_them_on_early(spark, monkeypatch):
    monkeypatch.setattr(fields, "FIELDS_HELD", 3)
    found = report(spark, [b'{"a":1,"b%d":2}' % (i % 5) for i in range(40)])
    assert found["a", "integer"] == (40, 0, 39)
    assert {found[f"b{i}", "integer"] for i in range(5)} == {(8, i, 35 + i) for i in range(5)}


def test_no_messages(spark):
    assert report(spark, []) == {}
