"""File-level operators on small CSV files written by the tests, including
odd rows: padded and quoted values, short and long records, blank lines,
a misspelt header kept by the feeds, and repeated rows."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions.csv_text import field_count, has_quoted_line_break, split_fields
from pitchside.functions.paths import file_basename
from pitchside.functions.values import convert, fails, trim_outer
from pitchside.operators.coerce import coerce_to_target, skip_bad_rows
from pitchside.operators.frames import preview, select_rename, trim_values
from pitchside.operators.landing import land_raw, skip_directory_markers
from pitchside.plans.files import FileSpec, map_files, run_pipeline
from pitchside.schema import COLUMN_MAPPING, TARGET_SCHEMA, TARGET_VALUE_COLUMNS
from pitchside.session import new_work_dir
from pitchside.sinks import csv as csv_sink
from pitchside.sinks.tables import append_to_table, create_table_at
from pitchside.sources.csv_files import (
    list_files,
    read_or_empty,
    read_prefix,
    scan_csv_glob,
    scan_csv_header,
    scan_csv_positional,
    union_files,
)

HEADER = "ID,Club,Nationality,Matches played,Won,Drawn,Lost,Possesion (%),Passing accuracy (%),Coach"
FIRST = (
    HEADER + "\n"
    "1,North Harbour,ENG,10,6,2,2,55.5,88.25,Avery\n"
    '2,"Riverside, FC",ESP,8,4,1,3,51.0,,Blake\n'
    "007,  Grünfeld  ,GER,6,1,2,3,44.5,79.0,Casey\n"
)
SECOND = (
    HEADER + "\n"
    "1,North Harbour,ENG,10,6,2,2,55.5,88.25,Avery\n"
    "\n"
    "4,Old Quarry,ITA,6\n"
    "5,Lakeside,FRA,6,2,2,2,48%,81.5,Drew,surplus\n"
)


def write(folder: str, name: str, text: str) -> str:
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
        fh.write(text)
    return f"{folder}/{name}"


@pytest.fixture()
def raw(spark):
    folder = new_work_dir(spark, "test-files")
    write(folder, "first.csv", FIRST)
    write(folder, "second.csv", SECOND)
    return folder


def _target_table(spark) -> str:
    location = new_work_dir(spark, "test-target") + "/v-initial"
    spark.createDataFrame([], TARGET_SCHEMA).write.parquet(location)
    name = "club_target_" + os.path.basename(os.path.dirname(location)).replace("-", "_")
    create_table_at(spark, name, location)
    return name


def test_split_fields_dialect(spark):
    records = [
        'a,"b,c",,"",d',
        '1,"x""y",  pad  ',
        '"two\nlines",z',
        "",
        "trailing,",
    ]
    df = spark.createDataFrame([(r,) for r in records], "text string")
    got = [r[0] for r in df.select(split_fields("text")).collect()]
    assert got == [
        ["a", "b,c", None, None, "d"],
        ["1", 'x"y', "  pad  "],
        ["two\nlines", "z"],
        [None],
        ["trailing", None],
    ]
    counts = [r[0] for r in df.select(field_count("text")).collect()]
    assert counts == [5, 3, 2, 1, 2]
    multi = [r[0] for r in df.select(has_quoted_line_break("text")).collect()]
    assert multi == [False, False, True, False, False]


def test_records_without_quotes_are_cut_at_commas_and_trimmed_only_where_needed(spark):
    cases = {"a,,b": ["a", None, "b"], ",": [None, None], '"a",,""': ["a", None, None], " a\t,\x00b,\u00a0c": ["a", "b", "\u00a0c"], "\x01 ,é ": ["", "é"]}
    df = spark.createDataFrame([(t,) for t in cases], "text string").select(F.transform(split_fields("text"), trim_outer).alias("fields"))
    assert [r[0] for r in df.collect()] == list(cases.values())
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "split(text" in plan and "CASE WHEN" in plan[: plan.index("trim(")]


def test_value_rules(spark):
    cases = [
        ("007", T.LongType(), 7, False),
        ("+12", T.IntegerType(), 12, False),
        ("12.0", T.IntegerType(), None, True),
        ("3000000000", T.IntegerType(), None, True),
        ("3000000000", T.LongType(), 3000000000, False),
        ("", T.IntegerType(), None, False),
        ("n/a", T.LongType(), None, True),
        ("48%", T.DoubleType(), None, True),
        ("50,5", T.DoubleType(), None, True),
        ("1e3", T.DoubleType(), 1000.0, False),
        ("-2.5", T.DoubleType(), -2.5, False),
        ("nan", T.DoubleType(), "nan", False),
        ("Infinity", T.DoubleType(), None, True),
        (None, T.DoubleType(), None, False),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "v string")
    for value, dtype, expected, failed in cases:
        row = df.where(F.col("v").eqNullSafe(F.lit(value))).select(convert("v", dtype).alias("x"), fails("v", dtype).alias("f")).first()
        if expected == "nan":
            assert row["x"] != row["x"]
        else:
            assert row["x"] == expected, value
        assert row["f"] == failed, value


def test_scan_map_trim_and_load(spark, raw):
    scanned = scan_csv_header(spark, raw)
    assert scanned.count() == 6
    assert len(scanned.columns) == 10
    mapped = map_files(spark, [f"{raw}/first.csv", f"{raw}/second.csv"])
    assert mapped.columns == [dst for _, dst in COLUMN_MAPPING]
    rows = {(r["ID"], r["CLUB"]) for r in mapped.collect()}
    assert ("007", "Grünfeld") in rows and ("2", "Riverside, FC") in rows
    short = mapped.where(F.col("ID") == "4").first()
    assert short["MATCHES_PLAYED"] == "6" and short["WON"] is None
    table = _target_table(spark)
    report = run_pipeline(spark, FileSpec(inputs=[f"{raw}/first.csv", f"{raw}/second.csv"], target_table=table, load_id=9))
    assert (report.rows_read, report.rows_loaded, report.rows_rejected) == (6, 5, 1)
    assert report.rejected.first()["error"] == "possession"
    loaded = spark.table(table)
    assert loaded.where(F.col("id") == 7).count() == 1
    assert loaded.where(F.col("id") == 1).count() == 2


def test_mapping_rejects_a_missing_column(spark):
    df = spark.createDataFrame([("1", "x")], "ID string, Club string")
    with pytest.raises(Exception):
        select_rename(df, COLUMN_MAPPING).collect()


def test_header_check_refuses_reordered_files(spark):
    folder = new_work_dir(spark, "test-swapped")
    write(folder, "a.csv", "ID,Won,Lost\n1,3,4\n")
    write(folder, "b.csv", "ID,Lost,Won\n2,5,6\n")
    with pytest.raises(Exception):
        union_files(spark, [f"{folder}/a.csv", f"{folder}/b.csv"], check_headers=True).collect()
    loose = union_files(spark, [f"{folder}/a.csv", f"{folder}/b.csv"], check_headers=False)
    assert loose.count() == 2


def test_glob_positional_and_empty(spark):
    folder = new_work_dir(spark, "test-glob")
    write(folder, "n.csv", "a,b\n1,x\n")
    write(folder, "decoy.txt", "a,b\n9,y\n")
    assert [r["a"] for r in scan_csv_glob(spark, folder).collect()] == ["1"]
    dirty = write(folder + "-dirty", "load.csv", 'a,b,c\n1,"The ""Reds"", FC",ENG\n5,Short\n6,Long,ENG,extra\n')
    got = scan_csv_positional(spark, dirty, ["id", "club", "nat"]).orderBy("id").collect()
    assert got[0]["club"] == 'The "Reds", FC' and got[0]["_corrupt_record"] is None
    assert got[1]["_corrupt_record"] is not None and got[2]["_corrupt_record"] is not None
    schema = T.StructType([T.StructField("a", T.StringType())])
    assert read_or_empty(spark, folder + "/nothing-here", schema).count() == 0
    with pytest.raises(AnalysisException):
        read_or_empty(spark, folder + "/mistyped/nothing-here", schema)
    blank = write(folder + "-blank", "load.csv", 'a,b\n"",\n')
    assert scan_csv_positional(spark, blank, ["a", "b"]).select("a", "b").first() == ("", None)


def test_listed_files_keep_their_names_and_share_uris_with_rows(spark):
    root = new_work_dir(spark, "test-names")
    for name in ("a+b.csv", "50% off.csv", "x y.csv"):
        write(root, f"in/{name}", "a\n1\n")
    listed = list_files(spark, root, "in/").collect()
    assert sorted(r["file_name"] for r in listed) == ["50% off.csv", "a+b.csv", "x y.csv"]
    assert {r["uri"] for r in listed} == {r["uri"] for r in read_prefix(spark, root, "in/").collect()}


def test_source_tree_listing_and_landing(spark):
    root = new_work_dir(spark, "test-tree")
    for key, rid in [
        ("incoming/a.csv", 1),
        ("incoming/2024/b.csv", 2),
        ("incoming/2025/b.csv", 3),
        ("incoming/late entry.txt", 4),
        ("other/c.csv", 5),
    ]:
        write(root, key, HEADER + f"\n{rid},Club {rid},ENG,1,1,0,0,50.0,80.0,Coach\n")
    manifest = list_files(spark, root, "incoming/")
    names = sorted(r["file_name"] for r in manifest.collect())
    assert names == ["a.csv", "b.csv", "b.csv", "late entry.txt"]
    rows = read_prefix(spark, root, "incoming/")
    assert sorted(r["ID"] for r in rows.collect()) == ["1", "2", "3", "4"]
    keys = spark.createDataFrame([("incoming/",), ("incoming/a.csv",)], "path string")
    assert [r["path"] for r in skip_directory_markers(keys).collect()] == ["incoming/a.csv"]
    existing = spark.createDataFrame([("a.csv", 1), ("b.csv", 3), ("gone.csv", 9)], "file_name string, id int")
    incoming = spark.createDataFrame([("b.csv", 6), ("d.csv", 7)], "file_name string, id int")
    zone = land_raw(existing, incoming, incoming.select("file_name"))
    assert sorted(r["id"] for r in zone.collect()) == [1, 6, 7, 9]
    paths = spark.createDataFrame([("s3://bucket/incoming/2025/x y.csv",)], "p string")
    assert paths.select(file_basename("p"), file_basename("p", "/raw")).first() == ("x y.csv", "/raw/x y.csv")


def test_interchange_round_trip_and_overlap_refused(spark):
    # Values made up for the test, chosen to stress the CSV dialect.
    rows = [
        (1, None, "", 1.5),
        (2, 'q"uo,te', "two\nlines", float("nan")),
        (3, "  pad  ", "\\N", None),
        (4, "x ", "é" * 3000, 0.0),
        (4, "x ", "é" * 3000, 0.0),
    ]
    df = spark.createDataFrame(rows, "id long, a string, b string, c double")
    out = new_work_dir(spark, "test-export")
    csv_sink.write_csv(df, out)
    back = csv_sink.read_csv(spark, out, df.schema)
    def norm(rs):
        return sorted((r[0], r[1], r[2], "NaN" if r[3] != r[3] else r[3]) for r in rs)

    assert norm(back.collect()) == norm(df.collect())
    with pytest.raises(ValueError):
        csv_sink.write_csv(back, out)


def test_trim_preview_and_split(spark):
    df = spark.createDataFrame([(" a\t", 1), ("b", 2), (None, 3)], "s string, n int")
    assert [r["s"] for r in trim_values(df).orderBy("n").collect()] == ["a", "b", None]
    assert [r["n"] for r in preview(df, 2, ["n"]).collect()] == [1, 2]
    mapped = spark.createDataFrame(
        [("1", "A", "ENG", "1", "1", "0", "0", "50", "80"), ("x", "B", "ENG", "1", "1", "0", "0", "50", "80")],
        ",".join(f"{c} string" for _, c in COLUMN_MAPPING),
    )
    accepted, rejected = skip_bad_rows(coerce_to_target(mapped, keep=()))
    assert accepted.count() + rejected.count() == 2
    assert rejected.first()["error"] == "id"


def test_append_binds_by_position(spark):
    table = _target_table(spark)
    cols = [f"c{i}" for i in range(11)]
    df = spark.createDataFrame(
        [(5, "Club", "ENG", 1, 1, 0, 0, 50.0, 80.0, 77, None)],
        "c0 long, c1 string, c2 string, c3 int, c4 int, c5 int, c6 int, c7 double, c8 double, c9 long, c10 timestamp",
    ).toDF(*cols)
    append_to_table(df, table)
    append_to_table(df, table)
    got = spark.table(table).select(*TARGET_VALUE_COLUMNS).collect()
    assert len(got) == 2 and got[0]["id"] == 5
    with pytest.raises(ValueError):
        append_to_table(df.drop("c10"), table)


def test_long_exports_are_many_files(spark, tmp_path):
    csv_sink.write_csv(spark.range(0, 600_000, 1, 1), f"{tmp_path}/out")
    back = csv_sink.read_csv(spark, f"{tmp_path}/out", spark.range(1).schema)
    assert len(back.inputFiles()) == 3 and back.count() == 600_000
