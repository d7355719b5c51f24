"""Streaming jobs fed with the listing as arrival files in two deliveries,
restarting from the checkpoint in between: results equal plain-Python
versions, with no row twice and none missing."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time
from collections import defaultdict

import pytest

from pitchside.session import new_table_name, new_work_dir
from pitchside.sources import tables
from pitchside.streaming import jobs
from tests import brute as B
from tests.compare import diff, rows


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def arrival_files(spark, folder: str, n_files: int = 6) -> list[str]:
    staged = local(new_work_dir(spark, "test-arrivals-staged"))
    tables.listing(spark, folder).repartitionByRange(n_files, "last_modified", "object_key").write.parquet(staged)
    return sorted(glob.glob(f"{staged}/part-*.parquet"))


def publish(files: list[str], watched: str, start: int) -> None:
    os.makedirs(watched, exist_ok=True)
    for i, f in enumerate(files):
        dest = f"{watched}/arrival-{start + i:05d}.parquet"
        os.link(f, dest)
        t = int(time.time()) + start + i
        os.utime(dest, (t, t))


def two_deliveries(spark, folder, run):
    files = arrival_files(spark, folder)
    watched = local(new_work_dir(spark, "test-arrivals"))
    half = len(files) // 2
    publish(files[:half], watched, 0)
    first = run(watched)
    publish(files[half:], watched, half)
    return first, run(watched)


@pytest.fixture(scope="module")
def folder(small_folder):
    return small_folder


@pytest.fixture(scope="module")
def ordered_accepted(folder):
    acc = B.accepted_in_place(folder)
    return sorted(acc.itertuples(), key=lambda r: (r.last_modified, r.object_key.encode(), r.record_no))


def test_stream_file_load_restarts_without_repeats(spark, folder, ordered_accepted):
    paths = jobs.StreamPaths(new_work_dir(spark, "test-stream-load"))
    content = tables.records(spark, folder)
    first, final = two_deliveries(
        spark, folder, lambda w: rows(jobs.stream_file_load(spark, w, content, paths, max_files_per_trigger=1).collect())
    )
    exp = rows([[r.object_key, *[getattr(r, c) for c in B.TARGET]] for r in ordered_accepted])
    assert final == exp, diff(final, exp)
    assert sum(first.values()) < sum(final.values())


def test_stream_latest_per_club(spark, folder, ordered_accepted):
    content = tables.records(spark, folder)
    paths = jobs.StreamPaths(new_work_dir(spark, "test-stream-latest"))
    table = new_table_name("test_club_current")
    _, final = two_deliveries(
        spark, folder,
        lambda w: rows(jobs.stream_latest_per_club(spark, w, content, paths, table, 1).collect()),
    )
    last = {}
    for r in ordered_accepted:
        if r.id is not None and r.id != 0:
            last[r.id] = [*[getattr(r, c) for c in B.TARGET], r.object_key]
    exp = rows(last.values())
    assert final == exp, diff(final, exp)


def test_stream_dedupe_rows(spark, folder, ordered_accepted):
    content = tables.records(spark, folder)
    paths = jobs.StreamPaths(new_work_dir(spark, "test-stream-dedupe"))
    table = new_table_name("test_distinct_rows")
    _, final = two_deliveries(
        spark, folder,
        lambda w: rows(jobs.stream_dedupe_rows(spark, w, content, paths, table, 1).collect()),
    )
    from tests.compare import norm

    first = {}
    for r in ordered_accepted:
        key = tuple(norm(getattr(r, c)) for c in B.TARGET)
        first.setdefault(key, [r.object_key, r.record_no, *[getattr(r, c) for c in B.TARGET]])
    exp = rows(first.values())
    assert final == exp, diff(final, exp)


def test_stream_delivery_counts(spark, folder):
    paths = jobs.StreamPaths(new_work_dir(spark, "test-stream-counts"))
    table = new_table_name("test_delivery_counts")
    _, final = two_deliveries(
        spark, folder, lambda w: rows(jobs.stream_delivery_counts(spark, w, paths, table, 1).collect())
    )
    listing = B.load(folder, "bucket_objects")
    agg = defaultdict(lambda: [0, 0])
    for k, size in zip(listing.object_key, listing.size_bytes):
        d = B.folder_date(k)
        if d is not None:
            a = agg[(k.split("/")[1], d)]
            a[0] += 1
            a[1] += int(size)
    exp = rows([[f, d, n, b] for (f, d), (n, b) in agg.items()])
    assert final == exp, diff(final, exp)


def test_stream_hourly_rejects(spark, folder):
    content = tables.records(spark, folder)
    paths = jobs.StreamPaths(new_work_dir(spark, "test-stream-hourly"))
    table = new_table_name("test_hourly")
    _, final = two_deliveries(
        spark, folder,
        lambda w: rows(jobs.stream_hourly_rejects(spark, w, content, paths, table, 1).collect()),
    )
    listing = B.load(folder, "bucket_objects")
    objs = B.in_place_read_set(listing)
    mapped, info = B.mapped_rows(objs, B.load(folder, "object_lines"))
    per_obj = defaultdict(lambda: [0, 0])
    for r in mapped.itertuples():
        _, err, _ = B.coerce_row([getattr(r, c) for c in B.CANON])
        per_obj[r.object_key][0 if err is None else 1] += 1
    agg = defaultdict(lambda: [0, 0, 0, 0])
    for k, lm in zip(objs.object_key, objs.last_modified):
        hour = lm.to_pydatetime().astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        a = agg[hour]
        a[0] += 1
        a[1] += 0 if info[k]["mapped"] else 1
        a[2] += per_obj[k][0]
        a[3] += per_obj[k][1]
    exp = rows([[h, *a] for h, a in agg.items()])
    assert final == exp, diff(final, exp)


@pytest.mark.parametrize("files_per_batch", [1, 6])
def test_late_deliveries_are_dropped_whatever_the_batch(spark, folder, files_per_batch):
    watched = local(new_work_dir(spark, "test-arrivals"))
    publish(arrival_files(spark, folder), watched, 0)
    paths = jobs.StreamPaths(new_work_dir(spark, "test-late"))
    got = jobs.stream_late_files_watermark(spark, watched, paths, new_table_name("late"), max_files_per_trigger=files_per_batch)
    expected = defaultdict(int)
    for r in B.load(folder, "bucket_objects").itertuples():
        day = B.folder_date(r.object_key)
        if day and r.last_modified.replace(tzinfo=None) <= dt.datetime.combine(day, dt.time()) + dt.timedelta(days=7):
            expected[day] += 1
    total = defaultdict(int)
    for r in got.collect():
        total[r["folder_date"]] += r["n_objects"]
    assert total == expected


def plain_changes(ordered_accepted) -> list:
    from tests.compare import norm

    last, out = {}, []
    for r in ordered_accepted:
        if r.id is None or r.id == 0:
            continue
        values = [getattr(r, c) for c in B.TARGET]
        number, before = last.get(r.id, (0, None))
        if norm(values) != before:
            last[r.id] = number + 1, norm(values)
            out.append([r.id, number + 1, r.object_key, r.record_no, *values[1:]])
    return out


@pytest.mark.parametrize("stopped", [False, True])
def test_stream_club_changes(spark, folder, ordered_accepted, monkeypatch, stopped):
    """Also when a batch was written but not committed, and with folds in between."""
    paths, table = jobs.StreamPaths(new_work_dir(spark, "test-stream-changes")), new_table_name("test_changes")
    log = jobs.ChangeLog(paths.sink, table, ("id",), jobs.CLUB_CHANGES_SCHEMA, order="change_no")
    content, write = tables.records(spark, folder), jobs.ChangeLog.write

    def run(watched):
        def stop_after_writing(self, changes, batch_id):
            write(self, changes, batch_id)
            if batch_id == 2:
                raise InterruptedError

        if stopped and not spark.catalog.tableExists(table):
            with monkeypatch.context() as patch:
                patch.setattr(jobs.ChangeLog, "write", stop_after_writing)
                with pytest.raises(Exception, match="InterruptedError"):
                    jobs.stream_club_changes(spark, watched, content, paths, table, 1)
            log.fold(spark)
        found = rows(jobs.stream_club_changes(spark, watched, content, paths, table, 1).collect())
        shown = rows(spark.table(table).collect())
        log.fold(spark)
        assert rows(spark.table(table).collect()) == shown == rows(log.current(spark).collect())
        return found

    _, final = two_deliveries(spark, folder, run)
    expected = plain_changes(ordered_accepted)
    assert final == rows(expected), diff(final, rows(expected))
    newest = {r[0]: r for r in expected}
    assert rows(spark.table(table).collect()) == rows(newest.values())


def test_growing_state_gets_a_partition_for_each_split(spark):
    assert jobs._state_partitions(spark, spark.range(0, 100, 1, 50)) == 50
    assert jobs._state_partitions(spark, spark.range(0, 100, 1, 1)) == spark.sparkContext.defaultParallelism
