"""Two-sided streaming match with different batch sizes, stops and failures, against the reference SQL."""

import pytest
from pyspark.sql import functions as F

from helpers import duckdb_rows, normalise_rows
from tubejoin.sources.tables import read_bills, read_quotes
from tubejoin.streaming import jobs, matching

DRAIN = {"availableNow": True}


def landed_slices(spark, data_dir, n):
    """Rows of both feeds in n slices of landing time."""
    rows = matching.landed_rows(read_quotes(spark, data_dir), read_bills(spark, data_dir)).cache()
    cuts = rows.select(F.percentile_approx(F.unix_micros("received_at"), [i / n for i in range(1, n)]).alias("c")).first()["c"] if n > 1 else []
    at, edges = F.unix_micros("received_at"), [-(2**62), *cuts, 2**62]
    return rows, [rows.where((at > a) & (at <= b)) for a, b in zip(edges, edges[1:])]


@pytest.mark.parametrize("slices,stop_every", [(1, 1), (4, 1), (7, 3)])
def test_batches_and_stops_make_no_difference(spark, sf0001, scratch_dir, slices, stop_every, monkeypatch):
    rows, parts = landed_slices(spark, sf0001, slices)
    landing, failed = f"{scratch_dir}/landing", []
    write = matching.write_version

    def fails_once(df, folder, version):
        if folder.endswith("/quotes") and slices == 4 and version == 2 and not failed:
            failed.append(version)
            raise InterruptedError
        write(df, folder, version)

    monkeypatch.setattr(matching, "write_version", fails_once)
    for i, part in enumerate(parts, 1):
        part.coalesce(1).write.mode("append").parquet(landing)
        if i % stop_every and i < len(parts):
            continue
        for _ in range(2):
            stream = jobs.landing_stream(spark, landing, rows.schema, max_files_per_trigger=1)
            query = matching.match_quotes_to_bills(stream, scratch_dir + "/out", scratch_dir + "/checkpoint", DRAIN)
            try:
                query.awaitTermination()
                break
            except Exception:
                assert failed == [2]
    assert failed == ([2] if slices == 4 else [])
    found = matching.matched_quotes(spark, scratch_dir + "/out", rows.schema)
    assert normalise_rows(found.collect()) == normalise_rows(duckdb_rows(matching.MATCHED_QUOTES_SQL, sf0001))
