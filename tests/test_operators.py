"""Operator laws on small frames built here, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tubejoin.functions.casts import is_unparsable, to_boolean_word, to_date_strict, to_double_strict, to_long_strict
from tubejoin.functions.text import csv_fields, dict_record, naive_fields, strip_final_cr
from tubejoin.operators.joins import left_join_first
from tubejoin.operators.keyed import latest_per_key
from tubejoin.operators.observe import tap, tap_report
from tubejoin.operators.parse import filter_by_key, parse_positional
from tubejoin.operators.tables import replace_table


def test_strict_casts(spark):
    df = spark.createDataFrame(
        [("2013-02-28", "12", "1.2e3", "yes"), ("2013-02-30", "1.5", "1d", "maybe"), ("2013", " 7", "-.5", "N"),
         ("2013-07-07 junk", "-0", "NA", "TRUE"), (None, "", "", ""), ("07/07/2013", "99999999999999999999", "1.", "0")],
        "d string, i string, c string, b string",
    )
    got = df.select(
        to_date_strict("d").alias("d"), to_long_strict("i").alias("i"), to_double_strict("c").alias("c"),
        to_boolean_word("b").alias("b"), is_unparsable("i", T.LongType()).alias("bad_i"),
    ).collect()
    assert [r.d for r in got] == [dt.date(2013, 2, 28), None, None, None, None, None]
    assert [r.i for r in got] == [12, None, None, 0, None, None]
    assert [r.c for r in got] == [1200.0, None, -0.5, None, None, 1.0]
    assert [r.b for r in got] == [True, None, False, True, None, False]
    assert [r.bad_i for r in got] == [False, True, True, False, False, True]


def test_csv_and_naive_split(spark):
    lines = ['a,"b,c",d', ",a", "", "a,", '"x""y",z', '"abc,d', "trail\r"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = df.select(csv_fields("line").alias("c"), naive_fields("line").alias("n"), strip_final_cr("line").alias("s")).collect()
    assert [r.c for r in got] == [["a", "b,c", "d"], ["", "a"], [""], ["a", ""], ['x"y', "z"], ['"abc,d'], ["trail\r"]]
    assert [len(r.n) for r in got] == [4, 2, 1, 2, 2, 2, 1]
    assert got[-1].s == "trail"


def test_dict_record_escapes(spark):
    df = spark.createDataFrame([("it's", None, "a\\b")], "x string, y string, z string")
    line = df.select(dict_record(["x", "y", "z"]).alias("l")).first().l
    assert line == "{'x': 'it\\'s', 'z': 'a\\\\b'}"


@pytest.fixture()
def left(spark):
    return spark.createDataFrame(
        [("k1", "a"), ("k1", "a"), ("k2", "b"), ("", "c"), (None, "d"), ("k3", "e")], "key string, v string"
    )


@pytest.fixture()
def right(spark):
    return spark.createDataFrame(
        [("k1", "x1", "r1"), ("k1", "x2", "r2"), ("", "empty", None), (None, "nullkey", "n"), ("k9", "z", "z")],
        "key string, w string, v string",
    )


def test_left_join_first_laws(spark, left, right):
    out = left_join_first(left, right, on="key")
    rows = out.collect()
    assert out.columns == ["key", "v", "w"]
    assert len(rows) == left.count()
    k1 = {(r.v, r.w) for r in rows if r.key == "k1"}
    assert len(k1) == 1 and k1.pop() in {("r1", "x1"), ("r2", "x2")}
    empty = [r for r in rows if r.key == ""][0]
    assert empty.w == "empty" and empty.v is None
    assert [r.w for r in rows if r.key is None] == [None]
    assert [r.v for r in rows if r.key == "k3"] == ["e"]
    assert out.repartition(5).count() == len(rows)


def test_left_join_first_equals_plain_join_for_unique_keys(spark, left):
    right = spark.createDataFrame([("k1", "x"), ("k2", "y")], "key string, w string")
    ours = sorted(map(tuple, left_join_first(left, right, on="key").collect()), key=repr)
    plain = sorted(map(tuple, left.join(right, "key", "left").select("key", "v", "w").collect()), key=repr)
    assert ours == plain


def test_latest_per_key(spark):
    ts = dt.datetime(2016, 1, 1)
    df = spark.createDataFrame(
        [("a", "old", ts, "f1", 1), ("a", "new", ts.replace(year=2017), "f0", 1), ("a", "tie", ts.replace(year=2017), "f0", 2)],
        "k string, v string, received_at timestamp, src_file string, src_line long",
    )
    assert latest_per_key(df, "k", columns=["v"]).first().v == "tie"


def test_parse_positional_and_filter(spark):
    lines = spark.createDataFrame([("a,b,c,d",), ("a,b",), ("",)], "line string")
    out = parse_positional(lines, ["x", "y", "z"], keep=())
    assert [tuple(r) for r in out.collect()] == [(4, "a", "b", "c"), (2, "a", "b", None), (1, "", None, None)]
    with pytest.raises(Exception):
        parse_positional(lines, ["x", "y", "z"], keep=(), fail_short=True).collect()
    with pytest.raises(ValueError):
        filter_by_key(out, "nope", "a")
    assert filter_by_key(out, "y", "b").count() == 2


def test_tap_reads_once_and_samples_input_rows(spark):
    df = spark.range(100).withColumn("s", F.col("id").cast("string"))
    passed, obs = tap(df, "lbl", 3)
    assert passed.count() == 100
    report = tap_report(obs, "lbl", 3)
    assert report["row_count"] == 100
    assert 1 <= len(report["sample"]) <= 3
    assert all(s.startswith("lbl === {") for s in report["sample"])


def test_replace_table_keeps_old_on_failed_check(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS optest")
    replace_table(spark.range(3), "optest.t")
    got = replace_table(spark.range(10), "optest.t", check=lambda m: False)
    assert got["replaced"] is False
    assert spark.table("optest.t").count() == 3
    replace_table(spark.range(10), "optest.t")
    assert spark.table("optest.t").count() == 10


def test_flagship_plan_stays_in_the_jvm_and_prunes_columns(spark, sf0001):
    from tubejoin.plans.denormalise import denormalise_all_slots

    plan = denormalise_all_slots(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "src_file" not in plan.split("price_quote.parquet")[0].rsplit("FileScan", 1)[-1]
