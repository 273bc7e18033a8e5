"""Record files are compressed, and read back as the same lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from tubejoin.plans import publish
from tubejoin.sinks.files import open_writers, read_manifest, write_json_records, write_manifest, write_text_records


@pytest.mark.parametrize("write, line", [(write_text_records, "{'a': 'x'}"), (write_json_records, '{"a":"x"}')])
def test_records_take_little_space(spark, scratch_dir, write, line):
    folder = f"{scratch_dir}/records"
    write(spark.range(20_000).selectExpr("'x' AS a", "CAST(NULL AS string) AS b").coalesce(1), folder)
    assert {tuple(r) for r in spark.read.text(folder).collect()} == {(line,)}
    assert spark.read.text(folder).count() == 20_000
    assert sum(f.stat().st_size for f in os.scandir(folder)) < 20_000


def test_manifest_lists_compressed_files(spark, scratch_dir):
    write_text_records(spark.range(10).selectExpr("CAST(id AS string) AS a"), f"{scratch_dir}/text")
    write_manifest(spark, f"{scratch_dir}/text", f"{scratch_dir}/records.json")
    paths = [r.path for r in read_manifest(spark, f"{scratch_dir}/records.json").collect()]
    assert all(p.endswith(".gz") for p in paths)
    assert spark.read.text(paths).count() == 10


def test_rows_are_not_sorted_to_part_them(spark):
    spark.sql("CREATE TABLE parted (a BIGINT, b BOOLEAN) USING parquet PARTITIONED BY (b)")
    plan = lambda: spark.sql("EXPLAIN INSERT INTO parted SELECT id, id > 5 FROM range(10)").first()[0]
    assert "Sort" in plan()
    with open_writers(spark, 2):
        assert "Sort" not in plan()
    assert "Sort" in plan()


@pytest.mark.parametrize("job", [publish.publish_price_bill_comp_wide, publish.publish_price_bill_comp])
def test_published_rows_are_written_as_they_come(spark, sf0001, monkeypatch, job):
    open_files, write = [], DataFrameWriter.parquet

    def noted(self, *args, **kwargs):
        open_files.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    assert job(spark, sf0001).count() > 0
    assert open_files == [2]
