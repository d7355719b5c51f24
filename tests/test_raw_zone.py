"""The raw zone's content: what stays, what is replaced, and stops in between."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitchside.plans import jobs, loading, raw_zone
from pitchside.schema import LISTING_SCHEMA, RECORD_SCHEMA
from pitchside.session import new_work_dir
from pitchside.sinks import csv as csv_sink
from pitchside.sources import tables
from tests import brute as B
from tests.compare import diff, rows
from tests.warehouse import copy_as_table


def landed(folder: str, earlier: pd.DataFrame) -> pd.DataFrame:
    """Plain version: all records of the zone after a run."""
    winners = B.raw_zone_winners(B.load(folder, "bucket_objects"))
    lines = B.load(folder, "object_lines").merge(winners[["object_key", "file_name"]], on="object_key")
    kept = earlier[~earlier.file_name.isin(winners.file_name)]
    return pd.concat([lines.assign(copied=True), kept.assign(copied=False)])[["file_name", "record_no", "text", "copied"]]


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_content_after_a_run_and_a_rerun(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = rows(landed(folder, B.load(folder, "landed_file_lines")).itertuples(index=False))
    zone = new_work_dir(spark, "test-zone")
    for _ in range(2):
        got = rows(jobs.land_raw_content(spark, folder, zone).collect())
        assert got == expected, diff(got, expected)
    segments = spark.read.parquet(f"{zone}/records").groupBy("segment").count().collect()
    assert len(segments) == 1  # nothing was copied a second time


def test_an_empty_listing_and_a_stopped_run_change_nothing(spark, small_folder, monkeypatch):
    zone = new_work_dir(spark, "test-zone")
    listing, source = tables.listing(spark, small_folder), tables.records(spark, small_folder)
    raw_zone.land_content(spark, listing.where("object_key < 'incoming/north05'"), source, zone)

    def held():
        return rows(raw_zone.content(spark, zone).drop("copied").collect())

    before = held()
    assert before
    raw_zone.land_content(spark, listing.limit(0), source, zone)
    assert held() == before
    with monkeypatch.context() as patch:
        patch.setattr(raw_zone.versions, "publish", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            raw_zone.land_content(spark, listing, source, zone)
    assert held() == before
    raw_zone.land_content(spark, listing, source, zone)
    assert sum(held().values()) > sum(before.values())


HEADER = "ID,Club,Nationality,Matches played,Won,Drawn,Lost,Possesion (%),Passing accuracy (%)"


def store(spark, files: dict[str, list[str]]):
    """A listing and contents of invented deliveries."""
    stamp = pd.Timestamp("2025-05-01", tz="UTC").to_pydatetime()
    listing = [(k, sum(len(t) + 1 for t in v), stamp, str(hash(tuple(v))), "STANDARD") for k, v in files.items()]
    lines = [(k, n, t) for k, v in files.items() for n, t in enumerate(v, 1)]
    return spark.createDataFrame(listing, LISTING_SCHEMA), spark.createDataFrame(lines, RECORD_SCHEMA)


def accepted(folder: str) -> list:
    zone = landed(folder, B.load(folder, "landed_file_lines")).rename(columns={"file_name": "object_key"})
    files = pd.DataFrame({"object_key": [n for n in zone.object_key.unique() if not B.hidden(n)]})
    mapped, _ = B.mapped_rows(files, zone)
    typed = [(r.object_key, B.coerce_row([getattr(r, c) for c in B.CANON])) for r in mapped.itertuples()]
    return [[name, *values] for name, (values, error, _) in typed if error is None]


def test_rebuild_holds_every_file_once_and_survives_a_stop(spark, small_folder, monkeypatch):
    wh = loading.Warehouse(
        copy_as_table(spark, small_folder, "club_stats_target"), copy_as_table(spark, small_folder, "load_history"), new_work_dir(spark, "test-journal")
    )
    zone = new_work_dir(spark, "test-zone")
    jobs.land_raw_content(spark, small_folder, zone)
    before = rows(spark.table(wh.target).collect())
    with monkeypatch.context() as patch:
        patch.setattr(raw_zone, "replace_table", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            raw_zone.rebuild_target(spark, zone, wh)
    assert rows(spark.table(wh.target).collect()) == before
    expected = rows(accepted(small_folder))
    for _ in range(2):
        got = rows(raw_zone.rebuild_target(spark, zone, wh).collect())
        assert got == expected, diff(got, expected)
        assert spark.table(wh.target).count() == sum(expected.values())
    loads = spark.table(wh.history).where(F.col("loaded_at") > "2026-01-01").groupBy("object_key").count()
    assert loads.where("count != 2").count() == 0  # the stopped run's loads are gone


def test_an_export_replaces_the_earlier_one(spark, small_folder):
    root = new_work_dir(spark, "test-export")
    target = tables.target(spark, small_folder)
    assert csv_sink.read_export(spark, root, target.schema).count() == 0
    csv_sink.replace_csv(target, root)
    first = csv_sink.read_export(spark, root, target.schema)
    csv_sink.replace_csv(first.where("id = 0"), root)  # even from its own current content
    got = rows(csv_sink.read_export(spark, root, target.schema).collect())
    assert got == rows(target.where("id = 0").collect())
