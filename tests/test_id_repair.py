"""Repair of mistyped assembly ids. The ids are made up for the test."""

import random

import pytest

from helpers import assert_matches_sql
from tubejoin.plans import id_repair


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_near_ids_equal_brute_force(spark):
    draw = random.Random(3)
    make = lambda n: sorted({"".join(draw.choices("TAta-1é", k=draw.randint(0, 5))) for _ in range(n)})
    faulty, known = make(120), make(150)
    expected, fold = set(), lambda s: "".join(c.lower() if "A" <= c <= "Z" else c for c in s)
    for a in faulty:
        away = {b: edits(fold(a), fold(b)) for b in known}
        expected |= {(a, b) for b, d in away.items() if d == min(away.values()) and d <= 1}
    table = lambda ids: spark.createDataFrame([(i,) for i in [*ids, *ids[:5], None]], "id string")
    assert {tuple(r) for r in id_repair.near_ids(table(faulty), table(known)).collect()} == expected


def test_a_line_of_the_same_quote_decides(spark):
    quote = lambda assembly, file, supplier="S": (assembly, file, supplier, "2016-01-01")
    quotes = [quote("TA-1x", "f1"), quote("TA-1x", "f1"), quote("TA-10", "f1"), quote("TA-11", "f2"), quote("ta-20", "f3"), quote("TA-3", "f4"), quote("zz", "f1"), quote("TA-1y", "f5", None), quote("TA-10", "f5", None)]
    bills = [("TA-10",), ("TA-11",), ("TA-20",), ("TA-21",), ("TA-30",)]
    found = id_repair.repair_ids(spark.createDataFrame(quotes, "tube_assembly_id string, src_file string, supplier string, quote_date string"), spark.createDataFrame(bills, "tube_assembly_id string"))
    assert {tuple(r) for r in found.collect()} == {("TA-1x", 2, 2, 1, "TA-10"), ("ta-20", 1, 1, 0, "TA-20"), ("TA-3", 1, 1, 0, "TA-30"), ("zz", 1, 0, 0, None), ("TA-1y", 1, 2, 0, None)}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(id_repair.repair_assembly_ids(spark, data_dir), id_repair.REPAIR_ASSEMBLY_IDS_SQL, data_dir)


def test_shortened_ids_are_never_sent_whole_to_every_task(spark):
    ids = lambda *found: spark.createDataFrame([(i,) for i in found], "id string")
    near = id_repair.near_ids(ids("ta-12", "TA-9"), ids("TA-12", "TA-13", "TA-123"))
    assert [tuple(r) for r in near.collect()] == [("ta-12", "TA-12")]
    joins = [line for line in near._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line and "form" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
