"""Differences between a delivery and the stored tables. The lines are made up for the test."""

import datetime as dt

import pytest

from helpers import assert_matches_sql
from tubejoin.plans import delivery_changes
from tubejoin.plans.delivery import table_lines
from tubejoin.schemas import BILL_FIELDS, LINEAGE


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(delivery_changes.delivery_changes(spark, data_dir), delivery_changes.DELIVERY_CHANGES_SQL, data_dir)


def test_added_changed_removed_and_refused(spark):
    day = lambda n: dt.datetime(2020, 1, n)
    rest = ["NA"] * 14
    lines = [("bill_of_materials", file, at, n, ",".join([*start, *rest])) for file, at, n, *start in [
        ("a.csv", day(2), 1, "header"), ("a.csv", day(2), 2, "same", "C-1", "1"), ("a.csv", day(2), 3, "other", "C-2", "5"), ("a.csv", day(2), 4, "new", "C-1", "1"),
        ("old.csv", day(1), 2, "same", "C-9", "9"), ("bad.csv", day(3), 2, "same", "C-9"), ("bad.csv", day(3), 3, "lost", "C-1", "1"),
    ]]
    table = spark.createDataFrame(lines, "feed string, src_file string, received_at timestamp, line_no long, line string")
    lineage = {"src_file": "s.csv", "src_line": 1, "received_at": day(1)}
    stored = [(name, *slot, *rest, *[lineage[c] for c in LINEAGE]) for name, *slot in [("same", "C-1", "1"), ("other", "C-1", "1"), ("lost", "C-1", "1"), ("", "C-1", "1")]]
    kinds = {"src_line": "long", "received_at": "timestamp"}
    bills = spark.createDataFrame(stored, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in (*BILL_FIELDS, *LINEAGE)))
    found = delivery_changes.compare_delivery(table_lines(table), {"bill_of_materials": bills})
    assert {tuple(r)[1:3] + (tuple(r.changed_columns),) for r in found.changes.collect()} == {
        ("new", "added", ()), ("lost", "removed", ()), ("other", "changed", ("component_id_1", "quantity_1")),
    }
    assert [(r.src_file, r.lines, r.bad_lines) for r in found.refused.collect()] == [("bad.csv", 2, 1)]
