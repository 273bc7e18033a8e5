"""Repeated quote contents are counted with one shuffle of the rows."""

from __future__ import annotations

from tubejoin.plans.quote_reports import repeated_quote_rows
from tubejoin.schemas import QUOTE_FIELDS


def test_rows_are_shuffled_once(spark, scratch_dir):
    content = ["A1", "S1", None, "0", "0", "Yes", "1", "2.5"]
    once = ["A2", "S1", None, "0", "0", "Yes", "1", "2.5"]
    lines = [("f1", 2), ("f1", 2), ("f1", 3), ("f2", 2), ("f3", None), (None, 4)]
    rows = [(*content, *line) for line in lines] + [(*once, "f1", 9)]
    schema = ", ".join(f"{c} string" for c in QUOTE_FIELDS) + ", src_file string, src_line long"
    quotes = spark.createDataFrame(rows, schema).selectExpr("*", "timestamp'2020-01-01' AS received_at")
    quotes.write.parquet(f"{scratch_dir}/price_quote.parquet")
    found = repeated_quote_rows(spark, scratch_dir)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in found.collect()] == [(*content, 6, 3, 3)]
