"""Deliveries of CSV files into tables that are replaced together. The files are made up for the test."""

import datetime as dt
import pathlib

import pytest

from helpers import assert_matches_sql
from tubejoin.operators import table_sets
from tubejoin.plans import delivery
from tubejoin.schemas import BILL_FIELDS, COMPONENT_FIELDS, FEEDS, QUOTE_FIELDS


def bill(assembly, component):
    return ",".join([assembly, component, "1"] + ["NA"] * 14)


def land(folder, feed, name, *lines):
    path = pathlib.Path(folder, feed)
    path.mkdir(parents=True, exist_ok=True)
    (path / name).write_bytes("\n".join([",".join(FEEDS[feed]), *lines, ""]).encode())


@pytest.fixture()
def landing(scratch_dir):
    folder = f"{scratch_dir}/landing"
    land(folder, "price_quote", "a.csv", 'TA-1,"S, ""one""",2016-02-29,5,0,YES,1,1.5e1\r', "", "TA-1,,,,,n,,.5", "TA-9,S-2,2016-01-01,-1,0,No,2,3")
    land(folder, "price_quote", "b.csv", "TA-1,S-1,2016-01-01,5,0,Yes,1,2", "TA-1,S-1,2015-02-29,5,0,Yes,1,2")
    land(folder, "price_quote", "empty.csv")
    land(folder, "bill_of_materials", "2.csv", bill("TA-1", "C-2"))
    land(folder, "bill_of_materials", "1.csv", bill("TA-1", "C-1"), bill("TA-1", "C-0"))
    land(folder, "bill_of_materials", "0.csv", bill("TA-1", "C-9"), bill("TA-9", ""))
    land(folder, "comp_boss", "c.csv", ",".join(["C-1"] + [""] * 14))
    return folder


def test_good_files_are_loaded_and_bad_ones_refused(spark, landing, scratch_dir):
    store = f"{scratch_dir}/tables"
    report = delivery.load_delivery(delivery.file_lines(spark, landing), store, "quotes_with_bills")
    assert report.rows_loaded == {"price_quote": 3, "bill_of_materials": 3, "comp_boss": 1, "quotes_with_bills": 3}
    assert {(r.feed, r.src_file.rsplit("/")[-1], r.lines, r.bad_lines) for r in report.refused.collect()} == {("price_quote", "b.csv", 2, 1), ("bill_of_materials", "0.csv", 2, 1)}
    rows = table_sets.read_member(spark, store, "quotes_with_bills").orderBy("cost").collect()
    slots = ("C-1", "1") + ("NA",) * 14
    assert [tuple(r) for r in rows] == [
        ("TA-1", None, None, None, None, False, None, 0.5, *slots),
        ("TA-9", "S-2", dt.date(2016, 1, 1), -1, 0, False, 2, 3.0, *(None,) * 16),
        ("TA-1", 'S, "one"', dt.date(2016, 2, 29), 5, 0, True, 1, 15.0, *slots),
    ]
    assert table_sets.read_member(spark, store, "comp_boss").first()["weight"] is None
    assert all(f.metadata == {"comment": "required"} for f in table_sets.read_member(spark, store, "bill_of_materials").schema)


def test_a_stop_between_tables_leaves_the_old_set(spark, landing, scratch_dir, monkeypatch):
    store, write = f"{scratch_dir}/tables", delivery.write_member
    delivery.load_delivery(delivery.file_lines(spark, landing), store)
    before = {name: table_sets.read_member(spark, store, name).collect() for name in (*FEEDS, "price_bill_comp")}

    def stopped(df, folder, name):
        if name == "comp_boss":
            raise InterruptedError
        return write(df, folder, name)

    land(landing, "price_quote", "new.csv", "TA-1,S-1,2016-01-01,5,0,Yes,1,2")
    monkeypatch.setattr(delivery, "write_member", stopped)
    with pytest.raises(InterruptedError):
        delivery.load_delivery(delivery.file_lines(spark, landing), store)
    assert before == {name: table_sets.read_member(spark, store, name).collect() for name in before}
    monkeypatch.setattr(delivery, "write_member", write)
    assert delivery.load_delivery(delivery.file_lines(spark, landing), store).rows_loaded["price_bill_comp"] == 4


def test_empty_tables_without_loading(spark, landing, scratch_dir):
    store, database = f"{scratch_dir}/tables", "deliveries_test"
    delivery.load_delivery(delivery.file_lines(spark, landing), store, database=database)
    assert spark.table(f"{database}.price_bill_comp").count() == spark.table(f"{database}.price_quote").count() == 3
    report = delivery.load_delivery(None, store, database=database, spark=spark)
    assert report.rows_loaded == dict.fromkeys(FEEDS, 0) and report.refused.count() == 0
    for feed, fields in (("price_quote", QUOTE_FIELDS), ("bill_of_materials", BILL_FIELDS), ("comp_boss", COMPONENT_FIELDS)):
        table = spark.table(f"{database}.{feed}")
        assert tuple(table.columns) == fields and table.count() == 0
    assert dict(spark.table(f"{database}.price_quote").dtypes)["quote_date"] == "date"
    assert spark.table(f"{database}.price_bill_comp").count() == 3


def test_only_one_of_two_runs_at_once_takes_effect(spark, scratch_dir):
    entry, _ = table_sets.write_member(spark.range(3), scratch_dir, "t")
    start, _ = table_sets.last_commit(spark, scratch_dir)
    table_sets.commit(spark, scratch_dir, {"t": entry}, start)
    with pytest.raises(RuntimeError):
        table_sets.commit(spark, scratch_dir, {"t": entry}, start)
    assert table_sets.last_commit(spark, scratch_dir)[0] == 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(delivery.load_and_publish_delivery(spark, data_dir), delivery.LOAD_AND_PUBLISH_DELIVERY_SQL, data_dir)
