"""Readers and sinks: the statistics CSV export, single-file CSV output."""

import os

import pytest
from pyspark.sql import functions as F

from urbanheat.operators import composites, ingest
from urbanheat.sources import results, tables

# Two made-up export rows in the export's header layout; Range holds a comma.
EXPORT = """File Name,Dataset,aid,Date,Count,Minimum,Maximum,Range,Mean,Standard Deviation,Variance,Upper Quartile,Upper 1.5 IQR,Median,Lower 1.5 IQR,Lower Quartile
made_up_layer_2021033,NDVI_1km_16d,aid9001,2021-02-02,77.0,0.1,0.5,"(0.1,0.5)",0.25,0.125,0.015625,0.3,0.5,0.2,0.1,0.15
made_up_layer_2021049,NDVI_1km_16d,aid9001,2021-02-18,76.0,0.2,0.6,"(0.2,0.6)",0.375,,0.01,0.4,0.6,0.35,0.2,0.25
"""


def test_stats_csv_binds_columns_by_header_name(spark, scratch):
    path = os.path.join(scratch, "ndvi.csv")
    with open(path, "w") as f:
        f.write(EXPORT)
    df = tables.read_stats_csv(spark, path)
    assert df.columns == list(tables.STATS_COLUMNS)
    rows = df.orderBy("date").collect()
    assert rows[0]["range"] == "(0.1,0.5)" and rows[0]["mean"] == "0.25"
    assert rows[1]["standard_deviation"] is None and rows[0]["received_at"] is not None
    clean = ingest.clean_ndvi(composites.current_composites(df)).orderBy("date").collect()
    assert len(clean) == 2
    strict = ingest.clean_ndvi(composites.current_composites(df), require_std=True).collect()
    assert len(strict) == 1


def test_single_csv_file_keeps_order_and_replaces_older_file(spark, scratch):
    df = spark.range(0, 1000, numPartitions=7).select(F.col("id"), (F.col("id") % 13).alias("k"))
    path = os.path.join(scratch, "out.csv")
    results.write_csv_file(df.orderBy(F.col("k"), F.col("id").desc()), path)
    results.write_csv_file(df, path, ["k", F.col("id").desc()])
    lines = open(path).read().splitlines()
    assert lines[0] == "id,k" and len(lines) == 1001
    pairs = [tuple(map(int, line.split(","))) for line in lines[1:]]
    assert pairs == sorted(pairs, key=lambda p: (p[1], -p[0]))
    # Only the file remains (the local file system may keep its .crc beside it).
    assert [n for n in os.listdir(scratch) if not n.endswith(".crc")] == ["out.csv"]


def test_stats_csv_files_with_columns_in_other_orders(spark, scratch):
    """Fields keep commas, quotes, spaces and line breaks; empty text is not null."""
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    # Made-up rows that exercise the format.
    with open(os.path.join(folder, "a.csv"), "w", newline="") as f:
        f.write('File Name,aid,Dataset,Mean,received_at\n" one, ""two"" ",aid9001,LST_Day_1km,"",2021-01-01T00:00:00Z\n')
    with open(os.path.join(folder, "b.csv"), "w", newline="") as f:
        f.write('Dataset,Mean,File Name,aid\nLST_Night_1km,,"first\nsecond é",aid9002\n')
    rows = {r.aid: r for r in tables.read_stats_csv(spark, folder).collect()}
    assert set(rows) == {"aid9001", "aid9002"}
    one, two = rows["aid9001"], rows["aid9002"]
    assert (one.file_name, one.dataset, one["mean"], one.date) == (' one, "two" ', "LST_Day_1km", "", None)
    assert one.received_at.isoformat().startswith("2021-01-01")
    assert (two.file_name, two.dataset, two["mean"]) == ("first\nsecond é", "LST_Night_1km", None)
    assert two.received_at is not None


def test_single_writer_copies_rows_that_were_sorted_in_parallel(spark):
    totals = spark.range(1000).groupBy((F.col("id") % 70).alias("k")).count()
    one = results._single_part(totals, ["k"])
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "Coalesce 1" in plan and not any(step in plan for step in ("Sort", "Exchange", "Aggregate"))
    assert [r.k for r in one.collect()] == list(range(70))


def test_stats_csv_keeps_rows_that_hold_headings_as_text(spark, scratch):
    # Made-up rows whose fields read like headings.
    with open(os.path.join(scratch, "a.csv"), "w") as f:
        f.write("File Name,aid,Dataset,Mean\naid,aid9001,x,1\nDataset,aid,Mean,2\nMean,aid9003,aid,3\nFile Name,aid,Dataset,4\n")
    rows = tables.read_stats_csv(spark, scratch).collect()
    assert sorted((r["mean"], r.aid) for r in rows) == [("1", "aid9001"), ("2", "aid"), ("3", "aid9003"), ("4", "aid")]


def test_stats_csv_with_many_columns(spark, scratch):
    others = [f"other {i}" for i in range(300)]
    with open(os.path.join(scratch, "wide.csv"), "w") as f:
        f.write(",".join([*others[:68], "aid", *others[68:], "Mean"]) + "\n" + ",".join([*"x" * 68, "aid9001", *"x" * 232, "0.5"]) + "\n")
    with open(os.path.join(scratch, "narrow.csv"), "w") as f:
        f.write("Mean,aid\n0.25,aid9002\n")
    assert sorted((r.aid, r["mean"]) for r in tables.read_stats_csv(spark, scratch).collect()) == [("aid9001", "0.5"), ("aid9002", "0.25")]


def test_stats_csv_without_headings_is_an_error(spark, scratch):
    with open(os.path.join(scratch, "bare.csv"), "w") as f:
        f.write("one,aid9001,x,1\n")
    with pytest.raises(Exception, match="no heading line"):
        tables.read_stats_csv(spark, scratch).collect()


def test_csv_rows_are_read_only_as_wide_as_their_headings(spark, scratch):
    # Made-up pixels.
    path = os.path.join(scratch, "pixels.csv")
    with open(path, "w") as f:
        f.write("built_up,aid,is_urban\n12.5,a,1\n0.0,b,0,more\n")
    px = tables.read_optional_pixels_csv(spark, path)
    assert {(r.aid, r.built_up, r.is_urban, r.lon) for r in px.collect()} == {("a", 12.5, 1, None), ("b", 0.0, 0, None)}
    assert "_c5" not in px._jdf.queryExecution().executedPlan().toString()
