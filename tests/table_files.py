"""Reads the test tables without Spark, for comparison with its results."""

from __future__ import annotations

import os

import pyarrow.parquet as pq


def read_table(data_dir: str, name: str) -> dict:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pydict()
