"""Record-level jobs against the plain-Python rules in ``tests.brute``."""

from __future__ import annotations

import unicodedata

import pytest

from pitchside.operators import coerce
from pitchside.plans import jobs, reports
from pitchside.schema import CANONICAL_NAMES
from tests import brute as B
from tests.compare import diff, rows


@pytest.fixture(scope="module", params=["small_folder", "odd_folder"])
def case(request):
    folder = request.getfixturevalue(request.param)
    listing = B.load(folder, "bucket_objects")
    lines = B.load(folder, "object_lines")
    mapped, info = B.mapped_rows(B.raw_zone_read_set(listing), lines)
    return folder, listing, lines, mapped, info


def check(got_df, expected):
    got, exp = rows(got_df.collect()), rows(expected)
    assert got == exp, diff(got, exp)


def test_transform_rows(spark, case):
    folder, _, _, mapped, _ = case
    exp = [[r.object_key, r.record_no, *[getattr(r, c) for c in B.CANON]] for r in mapped.itertuples()]
    check(reports.transformed_rows(spark, folder).select("object_key", "record_no", *B.CANON), exp)


def test_transform_writes_and_reads_back_the_same_rows(spark, case):
    folder, _, _, mapped, _ = case
    exp = [[getattr(r, c) for c in B.CANON] for r in mapped.itertuples()]
    check(jobs.transform_club_files(spark, folder), exp)


def test_coerce_to_target(spark, case):
    folder, _, _, mapped, _ = case
    exp = []
    for r in mapped.itertuples():
        vals, err, _ = B.coerce_row([getattr(r, c) for c in B.CANON])
        exp.append([r.object_key, r.record_no, *vals, err])
    check(reports.coerce_to_target(spark, folder), exp)


def test_each_value_is_matched_once(spark):
    mapped = spark.createDataFrame([("k", 2, *"123456789")], ["object_key", "record_no", *CANONICAL_NAMES])
    accepted = coerce.coerce_to_target(mapped).where("error is null")
    assert accepted._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 9  # five counts, two forms of two decimals
    assert accepted.drop("error").collect() == [("k", 2, 1, "2", "3", 4, 5, 6, 7, 8.0, 9.0)]


def test_quarantine(spark, case):
    folder, _, _, mapped, _ = case
    exp = []
    for r in mapped.itertuples():
        _, err, bad = B.coerce_row([getattr(r, c) for c in B.CANON])
        if err:
            exp.append([r.object_key, r.record_no, err, bad, r.raw_text])
    table = f"quarantine_{abs(hash(folder)) % 10**8}"
    check(jobs.quarantine_rejects(spark, folder, table), exp)
    check(jobs.quarantine_rejects(spark, folder, table), exp)


def test_reject_reason_summary(spark, case):
    folder, _, _, mapped, _ = case
    groups: dict = {}
    for r in mapped.itertuples():
        _, err, bad = B.coerce_row([getattr(r, c) for c in B.CANON])
        if err:
            g = groups.setdefault(err, {"rows": 0, "files": set(), "values": {}})
            g["rows"] += 1
            g["files"].add(r.object_key)
            g["values"][bad] = g["values"].get(bad, 0) + 1
    exp = []
    for err, g in groups.items():
        top = min(g["values"].items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
        exp.append([err, g["rows"], len(g["files"]), top[0], top[1]])
    check(reports.reject_reason_summary(spark, folder), exp)


def test_load_report_per_file(spark, case):
    folder, _, _, mapped, info = case
    acc: dict = {}
    for r in mapped.itertuples():
        _, err, _ = B.coerce_row([getattr(r, c) for c in B.CANON])
        a = acc.setdefault(r.object_key, [0, 0])
        a[0 if err is None else 1] += 1
    exp = []
    for key, v in info.items():
        a = acc.get(key, [0, 0]) if v["mapped"] else [0, 0]
        exp.append([key, "mapped" if v["mapped"] else "unmapped", v["rows_read"], a[0], a[1], v["missing"]])
    check(reports.load_report_per_file(spark, folder), exp)


def test_read_prefix_rows(spark, case):
    folder, listing, lines, _, _ = case
    keep = listing.object_key.str.startswith("incoming/") & ~listing.object_key.str.endswith("/")
    objs = set(listing[keep & (listing.storage_class != "GLACIER")].object_key)
    sub = lines[lines.object_key.isin(objs) & (lines.record_no > 1) & (lines.text.map(B.strip_cr) != "")]
    exp = [[k, n, B.fields(B.strip_cr(t))] for k, n, t in zip(sub.object_key, sub.record_no, sub.text)]
    check(reports.read_prefix_rows(spark, folder), exp)


def _delivered(listing):
    m = listing.object_key.str.startswith("incoming/") & (listing.size_bytes > 0)
    return listing[m & ~listing.object_key.map(lambda k: B.hidden(B.basename(k)))]


def test_header_checks(spark, case):
    folder, listing, lines, _, _ = case
    heads, ragged, embedded = [], [], []
    known = [s.lower() for s in B.SOURCE] + ["coach"]
    for key in _delivered(listing).object_key:
        g = lines[lines.object_key == key].sort_values("record_no")
        h = g[g.record_no == 1].text
        if not len(h):
            heads.append([key, False, B.SOURCE, [], False, False])
            continue
        raw = B.strip_cr(h.iloc[0])
        bom = raw.startswith("\ufeff")
        head = raw[1:] if bom else raw
        names = B.fields(head)
        low = [n.lower() if n is not None else None for n in names]
        missing = [s for s in B.SOURCE if s.lower() not in low]
        extra = [n for n in names if n is not None and n.lower() not in known]
        present = [low.index(s.lower()) for s in B.SOURCE if s.lower() in low]
        exact = not bom and names in (B.SOURCE, B.SOURCE + ["Coach"])
        heads.append([key, bom, missing, extra, present != sorted(present), exact])
        expected = len(B.split_raw(head))
        for n, t in zip(g.record_no, g.text):
            if n <= 1:
                continue
            text = B.strip_cr(t)
            if text != "" and len(B.split_raw(text)) != expected:
                ragged.append([key, n, expected, len(B.split_raw(text))])
            if (text[1:] if text.startswith("\ufeff") else text).lower() == head.lower():
                embedded.append([key, n])
    check(reports.check_file_headers(spark, folder), heads)
    check(reports.ragged_records(spark, folder), ragged)
    check(reports.embedded_header_rows(spark, folder), embedded)


def test_multiline_and_encoding(spark, case):
    folder, _, lines, _, _ = case
    sub = lines[lines.object_key.str.startswith("incoming/")]
    multi, enc = [], []
    for k, n, t in zip(sub.object_key, sub.record_no, sub.text):
        text = B.strip_cr(t)
        if any(f.startswith('"') and ("\n" in f or "\r" in f) for f in B.split_raw(text)):
            multi.append([k, n, 1 + text.count("\n")])
        flags = [
            "\ufeff" in text,
            unicodedata.normalize("NFC", text) != text,
            "\u00a0" in text,
            any(ord(c) < 32 and c != "\n" for c in text),
        ]
        if any(flags):
            enc.append([k, n, *flags])
    check(reports.multiline_records(spark, folder), multi)
    check(reports.encoding_anomalies(spark, folder), enc)


def test_column_profile(spark, case):
    folder, _, _, mapped, _ = case
    exp = []
    for c, kind in zip(B.CANON, B.KINDS):
        col = list(mapped[c])
        vals = [v for v in col if v is not None]
        bad = sum(1 for v in vals if B.convert(v, kind)[1])
        exp.append([c, len(col), len(col) - len(vals), len(set(vals)), bad, max((len(v) for v in vals), default=0)])
    check(reports.column_profile(spark, folder), exp)


def test_preview_rows(spark, case):
    folder, _, _, mapped, _ = case
    first = mapped.sort_values(["object_key", "record_no"], key=lambda s: s.map(lambda v: v.encode() if isinstance(v, str) else v)).head(5)
    exp = [[r.object_key, r.record_no, *[getattr(r, c) for c in B.CANON]] for r in first.itertuples()]
    check(reports.preview_rows(spark, folder), exp)
