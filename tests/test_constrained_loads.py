"""Loads into a table that declares lengths and required columns, and rescue of
rejected rows, against plain-Python rules."""

from __future__ import annotations

import re

import pytest

from pitchside.operators import coerce
from pitchside.plans import jobs, salvage
from pitchside.session import new_table_name, new_work_dir
from pitchside.sources import tables
from tests import brute as B
from tests.compare import diff, rows
from tests.warehouse import copy_as_table

LIMITS = {"club": 20, "nationality": 3}
REQUIRED = ("id", "club")


@pytest.fixture
def declared(spark):
    name = new_table_name("declared")
    spark.sql(
        f"CREATE TABLE {name} (id BIGINT, club VARCHAR(20), nationality CHAR(3), matches_played INT, won INT, drawn INT, lost INT, "
        f"possession DOUBLE, passing_accuracy DOUBLE) USING parquet LOCATION '{new_work_dir(spark, 'declared')}' "
        "TBLPROPERTIES ('required_columns' = 'id, Club')"
    )
    spark.sql(f"INSERT INTO {name} VALUES (-1, 'earlier', 'ABC', 1, 1, 0, 0, 50.0, 50.0)")
    return name


def outcome(values: list) -> list:
    for name, kind, text in zip(B.TARGET, B.KINDS, values):
        value, failed = B.convert(text, kind)
        over = kind == "str" and text is not None and len(text) > LIMITS[name]
        reason = "type" if failed else "length" if over else "null" if value is None and name in REQUIRED else None
        if reason:
            return [None] * 9 + [name, reason]
    return B.coerce_row(values)[0] + [None, None]


def mapped(folder: str):
    table, _ = B.mapped_rows(B.raw_zone_read_set(B.load(folder, "bucket_objects")), B.load(folder, "object_lines"))
    return [(r.object_key, r.record_no, [getattr(r, c) for c in B.CANON]) for r in table.itertuples()]


def test_a_missing_table_is_an_error(spark):
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        coerce.declared_columns(spark, "no_such_table")


def repaired(values: list) -> list:
    out = []
    for name, text in zip(B.TARGET, values):
        if text is not None and name in ("possession", "passing_accuracy"):
            text = text[:-1] if re.search(r"[0-9]%$", text) else text
            text = text.replace(",", ".") if re.fullmatch(r"[+-]?[0-9]+,[0-9]+", text) else text
        elif text is not None and name not in ("club", "nationality"):
            text = re.sub(r"([0-9])\.0+$", r"\1", text)
        out.append(text)
    return out


@pytest.mark.parametrize("stopped", [False, True])
def test_rejected_rows_move_once(spark, small_folder, monkeypatch, stopped):
    quarantine, target = new_table_name("quarantine"), copy_as_table(spark, small_folder, "club_stats_target")
    jobs.quarantine_rejects(spark, small_folder, quarantine)
    n_bad, n_rows = spark.table(quarantine).count(), spark.table(target).count()
    content = tables.records(spark, small_folder)
    if stopped:
        with monkeypatch.context() as patch:
            patch.setattr(salvage, "replace_table", lambda *_: (_ for _ in ()).throw(InterruptedError()))
            with pytest.raises(InterruptedError):
                salvage.salvage_rejected_rows(spark, quarantine, content, target)
    got = rows(salvage.salvage_rejected_rows(spark, quarantine, content, target).collect())
    expected = []
    for key, number, values in mapped(small_folder):
        typed, error, _ = B.coerce_row(repaired(values))
        if B.coerce_row(values)[1] and error is None:
            expected.append([key, number, *typed])
    assert got == rows(expected) and expected, diff(got, rows(expected))
    for _ in range(2):
        assert spark.table(quarantine).count() == n_bad - len(expected)
        assert spark.table(target).count() == n_rows + len(expected)
        assert salvage.salvage_rejected_rows(spark, quarantine, content, target).count() == 0
