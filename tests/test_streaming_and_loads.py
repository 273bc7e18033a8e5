"""Restartable streams and all-or-nothing loads, on rows made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tubejoin.functions.text import csv_fields
from tubejoin.operators import tables
from tubejoin.operators.versions import read_version
from tubejoin.plans import publish
from tubejoin.plans.loads import load_feed
from tubejoin.schemas import BILL_SLOT_FIELDS, QUOTE_FIELDS
from tubejoin.sources.landed import csv_data_lines
from tubejoin.streaming import jobs

QUOTE_SCHEMA = ", ".join(f"{c} string" for c in QUOTE_FIELDS) + ", src_file string, src_line long, received_at timestamp"
T0 = dt.datetime(2016, 1, 1)


def quote(file, line, cost, day=0):
    return ("TA-1", "S-1", "2015-12-30", "1", "0", "No", "1", cost, file, line, T0 + dt.timedelta(days=day, microseconds=line))


def test_dedupe_stream_survives_restart(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    first = [quote("f1", 2, "1.0"), quote("f1", 3, "2.0"), quote("f1", 3, "2.0")]
    second = [quote("f1", 3, "2.0"), quote("f2", 2, "1.0", day=1), quote("f2", 3, "x", day=1)]
    for rows in (first, second):
        spark.createDataFrame(rows, QUOTE_SCHEMA).write.mode("append").parquet(landing)
        stream = jobs.landing_stream(spark, landing, spark.createDataFrame([], QUOTE_SCHEMA).schema)
        jobs.dedupe_quote_lines(stream, out, ckpt, {"availableNow": True}).awaitTermination()
    got = sorted((r.src_file, r.src_line) for r in spark.read.parquet(out).collect())
    assert got == [("f1", 2), ("f1", 3), ("f2", 2), ("f2", 3)]


def test_counts_stream_matches_batch_after_restarts(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    waves = [[quote("f1", 2, "1")], [quote("f2", 2, "1", day=3), quote("f2", 3, "1", day=3)]]
    schema = spark.createDataFrame([], QUOTE_SCHEMA).schema
    for rows in waves:
        spark.createDataFrame(rows, QUOTE_SCHEMA).write.mode("append").parquet(landing)
        jobs.quote_counts_by_day(jobs.landing_stream(spark, landing, schema), out, ckpt, {"availableNow": True}).awaitTermination()
    got = read_version(spark, out, jobs.COUNTS_SCHEMA).collect()
    assert [(r.quote_date, r.quote_rows) for r in got] == [(dt.date(2015, 12, 30), 3)]


def test_bill_upserts_keep_latest_and_ignore_late_rows(spark, scratch_dir):
    schema = "tube_assembly_id string, " + ", ".join(f"{c} string" for c in BILL_SLOT_FIELDS) + (
        ", src_file string, src_line long, received_at timestamp"
    )
    slots = ["NA"] * 16

    def bill(first, file, day):
        return ("TA-1", first, *slots[1:], file, 2, T0 + dt.timedelta(days=day))

    landing, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/ckpt"
    out = f"{scratch_dir}/out"
    for rows in ([bill("C-new", "b2", 5)], [bill("C-old", "b1", 1)], [bill("C-new", "b2", 5)]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)
        stream = jobs.landing_stream(spark, landing, spark.createDataFrame([], schema).schema)
        jobs.bill_upserts(stream, out, ckpt, {"availableNow": True}).awaitTermination()
    got = read_version(spark, out, spark.createDataFrame([], schema).schema).collect()
    assert len(got) == 1 and got[0].component_id_1 == "C-new"


def test_load_is_all_or_nothing(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS loadtest")
    header = ",".join(QUOTE_FIELDS)
    good = [header, "TA-1,S-1,2015-01-02,1,0,Yes,1,2.5", '"TA-2","S,2",2015-01-03,,0,no,5,1e2']
    bad = good + ["TA-3,S-3,2015-02-30,1,0,Yes,1,2.5", "", "TA-4,S-4,2015-01-02,1,0,Yes,1"]

    def lines(texts):
        rows = [("f", i + 1, "price_quote", t + "\r", T0) for i, t in enumerate(texts)]
        fl = spark.createDataFrame(rows, "src_file string, line_no long, feed string, line string, received_at timestamp")
        return csv_data_lines(fl, "price_quote")

    first = load_feed(lines(good), "price_quote", "loadtest.price_quote")
    assert first["status"] == "loaded" and first["rows_loaded"] == 2
    second = load_feed(lines(bad), "price_quote", "loadtest.price_quote")
    assert (second["status"], second["rows_read"], second["bad_rows"]) == ("rejected", 4, 2)
    kept = spark.table("loadtest.price_quote")
    assert kept.count() == 2
    assert kept.where(F.col("supplier") == "S,2").first().cost == 100.0
    third = load_feed(lines(bad), "price_quote", "loadtest.price_quote", max_bad_records=2)
    assert third["status"] == "loaded" and spark.table("loadtest.price_quote").count() == 2


def test_dedupe_stream_keeps_files_that_land_late(spark, scratch_dir):
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    late = [quote("late", 2, "1", day=5), quote("late", 3, "1", day=5)]
    for rows in ([quote("f", 2, "1", day=10)], [quote("g", 2, "1", day=11)], late, late + [quote("f", 2, "1", day=10)]):
        spark.createDataFrame(rows, QUOTE_SCHEMA).write.mode("append").parquet(landing)
        stream = jobs.landing_stream(spark, landing, spark.createDataFrame([], QUOTE_SCHEMA).schema)
        jobs.dedupe_quote_lines(stream, out, ckpt, {"availableNow": True}).awaitTermination()
    got = sorted((r.src_file, r.src_line) for r in spark.read.parquet(out).collect())
    assert got == [("f", 2), ("g", 2), ("late", 2), ("late", 3)]


BILL_SCHEMA = "tube_assembly_id string, " + ", ".join(f"{c} string" for c in BILL_SLOT_FIELDS) + ", received_at timestamp, src_file string, src_line long"


def bills(spark, rows):
    """Bills from (assembly, first component, day)."""
    return spark.createDataFrame([(a, c, *["NA"] * 15, T0 + dt.timedelta(days=d), f"f{d}", i) for i, (a, c, d) in enumerate(rows)], BILL_SCHEMA)


def test_failed_merge_leaves_the_stored_rows(spark, scratch_dir):
    publish.merge_latest(scratch_dir, 1, bills(spark, [("A", "x", 1), ("B", "x", 1)]), "tube_assembly_id", BILL_SLOT_FIELDS)
    broken = bills(spark, [("C", "y", 2)]).withColumn("component_id_1", F.raise_error(F.lit("made up")).cast("string"))
    with pytest.raises(Exception):
        publish.merge_latest(scratch_dir, 2, broken, "tube_assembly_id", BILL_SLOT_FIELDS)
    read = lambda: sorted(r.tube_assembly_id for r in read_version(spark, scratch_dir, broken.schema).collect())
    assert read() == ["A", "B"]
    publish.merge_latest(scratch_dir, 2, bills(spark, [("C", "y", 2)]), "tube_assembly_id", BILL_SLOT_FIELDS)
    assert read() == ["A", "B", "C"]


def test_merged_history_equals_history_built_at_once(spark, scratch_dir):
    rows = [("A", "x", 1), ("A", "x", 5), ("B", "x", 1), (None, "x", 1), ("A", "y", 9), ("A", "y", 3), ("C", "z", 2), (None, "y", 4)]
    lines = bills(spark, rows)
    for batch, days in enumerate(([1, 5], [9], [2, 3, 4], [2, 3, 4]), 1):
        merged = publish.merge_bill_history(scratch_dir, batch, lines.where(F.dayofyear("received_at").isin([d + 1 for d in days])))
    key = lambda r: (str(r[0]), r[1])
    whole = sorted((tuple(r) for r in publish.bill_versions(lines).collect()), key=key)
    assert sorted((tuple(r)[:-1] for r in merged.collect()), key=key) == whole
    assert not any(r.changed for r in merged.collect())  # the last batch came twice


def test_publish_stopped_between_its_steps_keeps_a_table(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS swaptest")
    name = "swaptest.numbers"
    tables.replace_table(spark.range(3), name)
    spark.sql(f"ALTER TABLE {name} RENAME TO {name}__previous")  # as a stop after the first rename leaves it
    tables.replace_table(spark.range(5), name, check=lambda got: False)
    assert spark.table(name).count() == 3
    tables.replace_table(spark.range(5), name)
    assert spark.table(name).count() == 5 and not spark.catalog.tableExists(f"{name}__previous")


def test_csv_fields_of_any_length(spark):
    long = "x" * 200_000
    got = spark.createDataFrame([(f'a,{long},"{long},b",',)], "line string").select(csv_fields("line").alias("f")).first().f
    assert got == ["a", long, f"{long},b", ""]


def test_quarantine_keeps_the_text_as_sent(spark, sf0001):
    spark.sql("CREATE DATABASE IF NOT EXISTS quarantinetest")
    publish.publish_price_bill_comp_table(spark, sf0001, "quarantinetest")
    bad = spark.table("quarantinetest.price_bill_comp_quarantine").where(F.array_contains("errors", "quote_date"))
    sent = spark.read.parquet(f"{sf0001}/price_quote.parquet").select("src_file", "src_line", "quote_date").distinct()
    assert bad.count() > 0 and bad.where("raw_quote_date is null").isEmpty()
    assert bad.join(sent, ["src_file", "src_line"]).where(F.col("raw_quote_date") != sent.quote_date).isEmpty()
