"""Per-club analyses against plain-Python versions, and the statistical
jobs against their stated error bounds."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pitchside.operators import models
from pitchside.plans import reports
from pitchside.schema import LISTING_SCHEMA, SOURCE_NAMES
from pitchside.sources import tables
from tests import brute as B
from tests.compare import diff, norm, rows


@pytest.fixture(scope="module", params=["small_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def accepted(folder):
    return B.accepted_in_place(folder)


def check(got_df, expected):
    got, exp = rows(got_df.collect()), rows(expected)
    assert got == exp, diff(got, exp)


def _dated(accepted):
    df = accepted.copy()
    df["folder_date"] = df.object_key.map(B.folder_date)
    df = df[df.folder_date.notna()]
    return df[df.id.notna() & (df.id != 0)]


def test_club_first_last_seen(spark, folder, accepted):
    df = _dated(accepted)
    exp = [
        [int(i), g.folder_date.min(), g.folder_date.max(), g.object_key.nunique(), len(g)]
        for i, g in df.groupby("id")
    ]
    check(reports.club_first_last_seen(spark, folder), exp)


def test_matches_regressions(spark, folder, accepted):
    df = _dated(accepted)
    df = df[df.matches_played.notna()]
    exp = []
    for i, g in df.groupby("id"):
        g = g.sort_values(["folder_date", "last_modified", "object_key", "record_no"])
        prev = None
        for r in g.itertuples():
            if prev is not None and r.matches_played < prev.matches_played:
                exp.append([int(i), prev.folder_date, prev.object_key, int(prev.matches_played), r.folder_date, r.object_key, int(r.matches_played)])
            prev = r
    check(reports.matches_regressions(spark, folder), exp)


def test_dates_are_derived_per_file(spark, tmp_path):
    time = dt.datetime(2025, 1, 3)
    files = [(f"incoming/clubs/{day}/a.csv", 50, time, "e", "STANDARD") for day in ("2025/01/01", "2025/01/02", "2025/02/30")]
    lines = [(f[0], n, text) for k, f in enumerate(files) for n, text in ((1, ",".join(SOURCE_NAMES)), (2, f"7,A,ENG,{5 - k},1,1,1,50,80"))]
    spark.createDataFrame(files, LISTING_SCHEMA).write.parquet(f"{tmp_path}/bucket_objects.parquet")
    spark.createDataFrame(lines, "object_key string, record_no bigint, text string").write.parquet(f"{tmp_path}/object_lines.parquet")
    found = reports.matches_regressions(spark, str(tmp_path))
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    of_records = [step for step in plan if "Filter" in step and "(record_no" in step]
    assert of_records and not any("gettimestamp" in step for step in of_records)
    assert found.collect() == [(7, dt.date(2025, 1, 1), files[0][0], 5, dt.date(2025, 1, 2), files[1][0], 4)]


def test_reconcile_source_target(spark, folder, accepted):
    listing = B.load(folder, "bucket_objects")
    hist = B.load(folder, "load_history")
    target = B.load(folder, "club_stats_target")
    succ = hist[hist.status.isin(["LOADED", "PARTIALLY_LOADED"])]
    per_load = target.groupby("load_id").size().to_dict()
    per_obj = accepted.groupby("object_key").size().to_dict()
    listed = dict(zip(listing.object_key, listing.etag))
    exp = []
    for key, g in succ.groupby("object_key"):
        last = g.sort_values(["loaded_at", "load_id"]).iloc[-1]
        source = per_obj.get(key, 0) if key in listed else None
        le = listed.get(key)
        changed = le is None or last.etag is None or le != last.etag
        exp.append([key, int(last.load_id), per_load.get(last.load_id, 0), source, changed])
    check(reports.reconcile_source_target(spark, folder), exp)


def _name_forms(folder):
    target = B.load(folder, "club_stats_target")
    t = target[target.id.notna() & (target.id != 0) & target.club.notna()]
    forms = defaultdict(set)
    for i, c in zip(t.id, t.club):
        n = B.normal_name(c)
        if n:
            forms[int(i)].add(n)
    ids = {int(i) for i in target.id.dropna() if i != 0}
    return forms, ids


def test_club_name_conflicts(spark, folder):
    forms, _ = _name_forms(folder)
    exp = [[i, len(f), sorted(f, key=lambda s: s.encode("utf-8"))] for i, f in forms.items() if len(f) >= 2]
    check(reports.club_name_conflicts(spark, folder), exp)


def test_club_identity_resolution(spark, folder):
    forms, ids = _name_forms(folder)
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = defaultdict(list)
    for i, fs in forms.items():
        for f in fs:
            by_name[f].append(i)
    for members in by_name.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for i in ids:
        comps[find(i)].append(i)
    exp = [[i, min(c), len(c)] for c in comps.values() for i in c]
    check(reports.club_identity_resolution(spark, folder), exp)


def test_sample_rows_per_file(spark, folder, accepted):
    got = reports.sample_rows_per_file(spark, folder, seed=11).collect()
    again = reports.sample_rows_per_file(spark, folder, seed=11).collect()
    assert rows(got) == rows(again)
    per_obj = Counter(r["object_key"] for r in got)
    pool = defaultdict(Counter)
    for r in accepted.itertuples():
        pool[r.object_key][tuple(norm(getattr(r, c)) for c in B.TARGET)] += 1
    for key, n in pool.items():
        assert per_obj.get(key, 0) == min(5, sum(n.values()))
    drawn = defaultdict(Counter)
    for r in got:
        drawn[r["object_key"]][tuple(norm(r[c]) for c in B.TARGET)] += 1
    for key, sample in drawn.items():
        for values, k in sample.items():
            assert pool[key][values] >= k


def _coded_population(folder):
    target = B.load(folder, "club_stats_target")
    target["code"] = target.nationality.map(B.clean_code)
    return target


def test_possession_quantiles_within_rank_error(spark, folder):
    t = _coded_population(folder)
    t = t[t.possession.notna() & ~t.possession.map(lambda x: isinstance(x, float) and math.isnan(x))]
    t = t[(t.possession >= 0) & (t.possession <= 100)]
    groups = {k: sorted(g.possession) for k, g in t.groupby(t.code.fillna("<null>"))}
    for r in reports.possession_quantiles_approx(spark, folder).collect():
        vals = groups[r["code"] if r["code"] is not None else "<null>"]
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert v in vals
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_distinct_clubs_within_five_percent(spark, folder):
    t = _coded_population(folder)
    t = t[t.id.notna() & (t.id != 0)]
    exact = {k: (len(g), g.id.nunique()) for k, g in t.groupby(t.code.fillna("<null>"))}
    got = reports.distinct_clubs_approx(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        n_rows, n_ids = exact[r["code"] if r["code"] is not None else "<null>"]
        assert r["n_rows"] == n_rows
        assert abs(r["approx_clubs"] - n_ids) <= 0.05 * n_ids


def test_win_share_regression_quality(spark, folder):
    preds = reports.win_share_regression(spark, folder)
    q = models.holdout_quality(preds).first()
    assert q["n_holdout"] > 0
    assert q["rmse"] <= 0.07
    assert q["rmse"] <= 0.5 * q["baseline_rmse"]


def test_style_clusters_cover_every_valid_club(spark, folder):
    got = reports.style_clusters(spark, folder)
    latest = reports.latest_stats_per_club(spark, folder)
    valid = latest.where(
        F.col("possession").between(0, 100) & F.col("passing_accuracy").between(0, 100)
        & ~F.isnan("possession") & ~F.isnan("passing_accuracy")
    )
    assert got.count() == valid.count()
    assert got.select("id").distinct().count() == got.count()
    assert {r["cluster"] for r in got.select("cluster").distinct().collect()} <= set(range(4))


@pytest.mark.parametrize(("model", "kept"), [(models.win_share_regression, "examples"), (models.style_clusters, "styles")])
def test_models_find_the_current_rows_once(spark, small_folder, model, kept):
    files = model(tables.target(spark, small_folder)).inputFiles()
    assert files and all(f"/{kept}-" in f for f in files)
