"""De-duplicated quote lines are stored in few files."""

from __future__ import annotations

import os

from tubejoin.streaming import jobs


def test_a_day_is_one_file(spark, scratch_dir):
    lines = spark.range(400).selectExpr("'f' AS src_file", "id % 200 AS src_line", "timestamp_seconds(86400 * (id % 4)) AS received_at")
    lines.write.parquet(f"{scratch_dir}/landing")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        landed = jobs.landing_stream(spark, f"{scratch_dir}/landing", lines.schema)
        jobs.dedupe_quote_lines(landed, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", {"availableNow": True}).awaitTermination()
    finally:
        spark.conf.set(setting, before)
    files = [f for _, _, names in os.walk(f"{scratch_dir}/out") for f in names if f.endswith(".parquet")]
    assert len(files) == 4
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 200
