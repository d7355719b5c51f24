"""Writable copies of the test tables as catalog tables, so that loading
jobs can append to and replace them without touching the inputs."""

from __future__ import annotations

import uuid

from pitchside.session import new_work_dir
from pitchside.sinks.tables import create_table_at
from pitchside.sources import tables


def copy_as_table(spark, folder: str, name: str) -> str:
    location = new_work_dir(spark, f"test-{name}") + "/v-initial"
    tables.read_table(spark, folder, name).write.parquet(location)
    table = f"{name}_{uuid.uuid4().hex[:10]}"
    create_table_at(spark, table, location)
    return table
