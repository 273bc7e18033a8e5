"""As-of joins and co-groups against brute force, the reference SQL and the plain join. All rows are made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql, normalise_rows
from tubejoin.operators.asof import asof_join
from tubejoin.operators.cogroup import cogroup, unnest_cogroup
from tubejoin.operators.joins import left_join_first
from tubejoin.plans import bill_matches
from tubejoin.plans.denormalise import enrich
from tubejoin.schemas import BILL_SLOT_FIELDS, COMPONENT_ATTRIBUTES, SLOTS, slot_attributes


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query", ["quotes_with_bill_in_force", "unnest_quote_groups"])
def test_matches_reference_sql(spark, request, folder, query):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(getattr(bill_matches, query)(spark, data_dir), getattr(bill_matches, f"{query.upper()}_SQL"), data_dir)


def test_asof_join_equals_brute_force(spark):
    draw, start = random.Random(4), dt.datetime(2020, 1, 1)
    moment = lambda: start + dt.timedelta(hours=draw.randint(0, 200))
    left = [(draw.choice(["a", "a", "a", "b", "c", None]), moment(), i) for i in range(300)] + [("a", None, 999)]
    right = [(draw.choice(["a", "b", None]), moment(), draw.randint(0, 3), i) for i in range(80)]
    lefts = spark.createDataFrame(left, "key string, received_at timestamp, id int")
    rights = spark.createDataFrame(right, "key string, received_at timestamp, line int, value int")
    found = {r.id: r.value for r in asof_join(lefts, rights, "key", ["value"], order=("received_at", "line", "value")).collect()}
    for key, at, i in left:
        before = [r[1:] for r in right if key and at and r[0] == key and r[1] <= at]
        assert found.pop(i) == (max(before)[-1] if before else None)
    assert not found
    with pytest.raises(ValueError):
        asof_join(lefts, rights.withColumn("id", F.lit(1)), "key", ["id"])


def rows_of(spark, n, keys, name, seed):
    draw = random.Random(seed)
    rows = [(draw.choice(keys), draw.choice([None, "x", "y"]), draw.randint(0, 5)) for _ in range(n)]
    return spark.createDataFrame(rows, f"key string, shared string, {name} int")


def test_groups_are_stored_in_bounded_chunks(spark):
    source, other = rows_of(spark, 3000, ["hot"] * 20 + ["a", "b", None], "n", 1), rows_of(spark, 50, ["hot", "a", "only here"], "m", 2)
    groups = cogroup({"left": source, "right": other}, "key", most=100)
    sizes = groups.select("key", (F.size("left") + F.size("right")).alias("rows")).collect()
    assert sum(r.rows for r in sizes) == source.where("key is not null").count() + 50
    assert max(r.rows for r in sizes) <= 150 and sum(r.key == "hot" for r in sizes) > 20
    assert {r.key for r in sizes} == {"hot", "a", "b", "only here"}


def test_one_other_input_gives_the_plain_join(spark):
    source, other = rows_of(spark, 500, ["hot", "a", "b"], "n", 3), rows_of(spark, 30, ["hot", "a", "c"], "m", 4)
    merged = unnest_cogroup(cogroup({"left": source, "right": other}, "key", most=20), "left", "key")
    plain = left_join_first(source, other, "key")
    assert merged.columns == plain.columns and normalise_rows(merged.collect()) == normalise_rows(plain.collect())
    alone = unnest_cogroup(cogroup({"left": source}, "key"), "left", "key")
    assert normalise_rows(alone.collect()) == normalise_rows(source.collect())


def test_all_slots_are_looked_up_in_one_join(spark):
    quotes = spark.createDataFrame([("T1",), ("T2",), ("T3",), (None,)], "tube_assembly_id string")
    slots = ", ".join(f"{c} string" for c in BILL_SLOT_FIELDS)
    empty = [None] * (len(BILL_SLOT_FIELDS) - 4)
    bills = spark.createDataFrame([("T1", "C1", "1", "C2", "1", *empty), ("T2", "NA", "x", "C1", "2", *empty)], f"tube_assembly_id string, {slots}")
    attributes = ", ".join(f"{c} string" for c in COMPONENT_ATTRIBUTES)
    rest = [None] * (len(COMPONENT_ATTRIBUTES) - 1)
    components = spark.createDataFrame([("C1", "one", *rest), ("C2", "two", *rest), ("NA", "none", *rest)], f"component_id string, {attributes}")
    found = enrich(quotes, bills, components, SLOTS)
    first = [slot_attributes(n)[0] for n in (1, 2, 3)]
    assert {tuple(r) for r in found.select("tube_assembly_id", *first).collect()} == {("T1", "one", "two", None), ("T2", "none", "one", None), ("T3", None, None, None), (None, None, None, None)}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") <= 3
