"""Loading jobs that write: daily load and run, load-once runs with
restarts, backfills, repairs and upserts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchside.plans import loading
from pitchside.schema import TARGET_VALUE_COLUMNS
from pitchside.session import new_work_dir
from pitchside.sinks.tables import create_table_at
from pitchside.sources import tables
from tests import brute as B
from tests.compare import diff, rows
from tests.warehouse import copy_as_table


@pytest.fixture(scope="module")
def folder(small_folder):
    return small_folder


def _warehouse(spark, folder):
    return loading.Warehouse(
        target=copy_as_table(spark, folder, "club_stats_target"),
        history=copy_as_table(spark, folder, "load_history"),
        journal_dir=new_work_dir(spark, "test-journal"),
    )


def _accepted_raw_zone(folder):
    listing = B.load(folder, "bucket_objects")
    mapped, _ = B.mapped_rows(B.raw_zone_read_set(listing), B.load(folder, "object_lines"))
    out, bad = [], 0
    for r in mapped.itertuples():
        vals, err, _ = B.coerce_row([getattr(r, c) for c in B.CANON])
        if err is None:
            out.append(vals)
        else:
            bad += 1
    return out, bad


def _due_accepted(folder):
    listing = B.load(folder, "bucket_objects")
    hist = B.load(folder, "load_history")
    done = {
        (k, e)
        for k, e, s in zip(hist.object_key, hist.etag, hist.status)
        if s in ("LOADED", "PARTIALLY_LOADED") and e is not None
    }
    objs = B.in_place_read_set(listing)
    due = objs[[(k, e) not in done for k, e in zip(objs.object_key, objs.etag)]]
    mapped, info = B.mapped_rows(due, B.load(folder, "object_lines"))
    out = []
    for r in mapped.itertuples():
        vals, err, _ = B.coerce_row([getattr(r, c) for c in B.CANON])
        if err is None:
            out.append([r.object_key, *vals])
    return out, due, info


def test_incremental_load_once_and_nothing_due_after(spark, folder):
    wh = _warehouse(spark, folder)
    listing, content = tables.listing(spark, folder), tables.records(spark, folder)
    n0 = spark.table(wh.target).count()
    got = rows(loading.load_new_files(spark, listing, content, wh).collect())
    exp_rows, due, info = _due_accepted(folder)
    assert got == rows(exp_rows), diff(got, rows(exp_rows))
    hist = spark.table(wh.history)
    new_hist = hist.where(F.col("loaded_at") > F.lit(dt.datetime(2025, 12, 16)))
    assert new_hist.count() == len(due)
    failed = {r["object_key"] for r in new_hist.where("status = 'LOAD_FAILED'").collect()}
    assert failed == {k for k, v in info.items() if not v["mapped"]}
    again = loading.load_new_files(spark, listing, content, wh).collect()
    # Unmapped objects failed and are retried; they add no rows.
    assert again == []
    assert spark.table(wh.target).count() == n0 + len(exp_rows)


def test_incremental_restart_after_a_stop_loads_each_row_once(spark, folder):
    wh = _warehouse(spark, folder)
    listing, content = tables.listing(spark, folder), tables.records(spark, folder)
    n0 = spark.table(wh.target).count()
    # Stop a run after its rows reached the table but before its history did.
    due = loading.due_objects(listing, spark.table(wh.history))
    run_id = "stopped-run"
    planned = due.select(
        F.lit(run_id).alias("run_id"), loading._load_id(run_id).alias("load_id"), "object_key", "etag",
        F.lit("pending").alias("state"),
    )
    planned.write.mode("append").parquet(wh.journal_dir)
    ids = spark.read.parquet(wh.journal_dir).where(F.col("run_id") == run_id).select("object_key", "etag", "load_id")
    staged = loading.stage_rows(spark, content, ids, new_work_dir(spark, "test-stage"))
    from pitchside.sinks.tables import append_to_table

    append_to_table(
        staged.where(F.col("error").isNull()).select(*TARGET_VALUE_COLUMNS, "load_id", F.current_timestamp()),
        wh.target,
    )
    assert spark.table(wh.target).count() > n0
    got = rows(loading.load_new_files(spark, listing, content, wh).collect())
    exp_rows, _, _ = _due_accepted(folder)
    assert got == rows(exp_rows)
    assert spark.table(wh.target).count() == n0 + len(exp_rows)


def _stop_after(monkeypatch, wh, point):
    """Let the next run end with an error right after ``point``."""
    append, replace = loading.append_to_table, loading.replace_table

    def appended(df, table):
        half = point == "half the history" and table == wh.history
        append(df.where("load_id % 2 = 0") if half else df, table)
        if half or (point, table) in (("rows", wh.target), ("history", wh.history)):
            raise InterruptedError(point)

    def replaced(*args):
        replace(*args)
        raise InterruptedError(point)

    monkeypatch.setattr(loading, "append_to_table", appended)
    if point == "table":
        monkeypatch.setattr(loading, "replace_table", replaced)


@pytest.mark.parametrize("point", ["rows", "half the history", "history"])
def test_load_stopped_anywhere_ends_as_an_uninterrupted_one(spark, folder, monkeypatch, point):
    wh = _warehouse(spark, folder)
    listing, content = tables.listing(spark, folder), tables.records(spark, folder)
    n0, h0 = spark.table(wh.target).count(), spark.table(wh.history).count()
    expected, due, info = _due_accepted(folder)
    with monkeypatch.context() as patch:
        _stop_after(patch, wh, point)
        with pytest.raises(InterruptedError):
            loading.load_new_files(spark, listing, content, wh)
    loading.load_new_files(spark, listing, content, wh)
    assert spark.table(wh.target).count() == n0 + len(expected)
    failed = sum(not info[k]["mapped"] for k in due.object_key) if point == "history" else 0  # tried again
    assert spark.table(wh.history).count() == h0 + len(due) + failed


@pytest.mark.parametrize("point", ["half the history", "history", "table"])
def test_backfill_stopped_anywhere_loses_no_rows(spark, folder, monkeypatch, point):
    listing, content = tables.listing(spark, folder), tables.records(spark, folder)
    dates = dt.date(2025, 6, 1), dt.date(2025, 6, 30)
    ends = []
    for stopped in (False, True):
        wh = _warehouse(spark, folder)
        if stopped:
            with monkeypatch.context() as patch:
                _stop_after(patch, wh, point)
                with pytest.raises(InterruptedError):
                    loading.backfill_folder_dates(spark, listing, content, wh, *dates)
        if point == "table" and not stopped:
            loading.backfill_folder_dates(spark, listing, content, wh, *dates)
        loading.load_new_files(spark, listing, content, wh)
        ends.append(rows(spark.table(wh.target).select(*TARGET_VALUE_COLUMNS).collect()))
    assert ends[0] == ends[1]


def test_backfill_replaces_the_range_and_reruns_the_same(spark, folder):
    wh = _warehouse(spark, folder)
    listing, content = tables.listing(spark, folder), tables.records(spark, folder)
    first, last = dt.date(2025, 6, 1), dt.date(2025, 6, 30)
    got1 = loading.backfill_folder_dates(spark, listing, content, wh, first, last)
    target = B.load(folder, "club_stats_target")
    hist = B.load(folder, "load_history")
    def in_range(k):
        d = B.folder_date(k)
        return d is not None and first <= d <= last

    removed = {i for i, k in zip(hist.load_id, hist.object_key) if in_range(k)}
    kept = [[*[getattr(r, c) for c in B.TARGET], False] for r in target.astype(object).where(target.notna(), None).itertuples() if r.load_id not in removed]
    objs = B.in_place_read_set(B.load(folder, "bucket_objects"))
    objs = objs[objs.object_key.map(in_range)]
    mapped, _ = B.mapped_rows(objs, B.load(folder, "object_lines"))
    added = []
    for r in mapped.itertuples():
        vals, err, _ = B.coerce_row([getattr(r, c) for c in B.CANON])
        if err is None:
            added.append([*vals, True])
    exp = rows(kept + added)
    assert rows(got1.collect()) == exp, diff(rows(got1.collect()), exp)
    got2 = loading.backfill_folder_dates(spark, listing, content, wh, first, last)
    assert rows(got2.collect()) == exp


def test_repair_keeps_latest_loads_and_is_idempotent(spark, folder):
    wh = _warehouse(spark, folder)
    once = rows(loading.repair_repeated_appends(spark, wh).collect())
    twice = rows(loading.repair_repeated_appends(spark, wh).collect())
    assert once == twice
    assert sum(once.values()) <= B.load(folder, "club_stats_target").shape[0]


def test_upsert_replaces_newer_clubs_and_reruns_the_same(spark, folder):
    from pitchside.operators.target import latest_stats_per_club
    from pitchside.plans import reports

    current = latest_stats_per_club(tables.target(spark, folder)).select(*TARGET_VALUE_COLUMNS, F.lit("current").alias("source"))
    location = new_work_dir(spark, "test-current") + "/v-initial"
    current.write.parquet(location)
    create_table_at(spark, "club_current_test", location)
    cutoff = dt.datetime(2025, 12, 16, tzinfo=dt.timezone.utc)
    incoming = reports.accepted_in_place(spark, folder, keep=("object_key", "record_no", "last_modified")).where(
        F.col("last_modified") >= F.lit(cutoff)
    )
    cur_rows = {r["id"]: r for r in current.collect()}
    acc = B.accepted_in_place(folder)
    recent = acc.last_modified.map(lambda lm: lm >= cutoff).astype(bool)
    acc = acc[recent & acc.id.notna() & (acc.id != 0)]
    newest = {}
    for r in sorted(acc.itertuples(), key=lambda r: (r.last_modified, r.object_key.encode(), r.record_no)):
        newest[r.id] = [getattr(r, c) for c in B.TARGET] + ["incoming"]
    exp = [list(r) for i, r in cur_rows.items() if i not in newest] + list(newest.values())
    got1 = rows(loading.upsert_current(spark, "club_current_test", incoming).collect())
    assert got1 == rows(exp), diff(got1, rows(exp))
    got2 = rows(loading.upsert_current(spark, "club_current_test", incoming).collect())
    assert got2 == got1
