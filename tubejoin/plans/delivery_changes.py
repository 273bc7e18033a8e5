"""What a delivery would change in the stored bills and components, worked out before it replaces them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubejoin.operators.keyed import LANDING_ORDER, latest_per_key
from tubejoin.plans.delivery import accepted_lines, table_lines
from tubejoin.plans.landed_files import csv_lines_sql
from tubejoin.schemas import FEEDS
from tubejoin.sources.tables import read_feed, read_table

COMPARED = ("bill_of_materials", "comp_boss")


class DeliveryChanges(NamedTuple):
    """Ids that differ (feed, id, change, changed_columns), and the refused files (feed, src_file, lines, bad_lines)."""

    changes: DataFrame
    refused: DataFrame


def compare_delivery(lines: DataFrame, stored: dict[str, DataFrame]) -> DeliveryChanges:
    """Compare the current row of every id in a delivery with that in the ``stored`` tables, by feed. Nothing is written to these.

    ``lines`` (feed, src_file, place, received_at, line) come without headers. A file with a bad line doesn't count and is reported.
    Values compare as text, and empty ones equal NULL.
    """
    good, refused = accepted_lines(lines.where(F.col("feed").isin(*stored)))
    changes = None
    for feed, table in stored.items():
        key, *columns = FEEDS[feed]
        values = F.struct(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in columns])
        fields = good.where(F.col("feed") == feed).select("received_at", "src_file", "place", *[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(FEEDS[feed])])
        new = latest_per_key(fields.where(F.col(key) != ""), key, ("received_at", "src_file", "place")).select(F.col(key).alias("id"), values.alias("new"))
        old = latest_per_key(table.where(F.col(key) != ""), key, LANDING_ORDER).select(F.col(key).alias("id"), values.alias("old"))
        differing = F.array_compact(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), c) for c in columns]))
        change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
        both = new.join(old, "id", "full").where("not (new <=> old)").select(F.lit(feed).alias("feed"), "id", change.alias("change"), differing.alias("differing"))
        own = both.select("feed", "id", "change", F.when(F.col("change") == "changed", F.col("differing")).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
        changes = own if changes is None else changes.unionByName(own)
    return DeliveryChanges(changes, refused)


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that the delivery in ``delivery_lines`` would make to the stored bills and components; refused files are printed."""
    found = compare_delivery(table_lines(read_table(spark, data_dir, "delivery_lines")), {feed: read_feed(spark, data_dir, feed) for feed in COMPARED})
    found.refused.show(truncate=False)
    return found.changes


def _changes_sql(feed: str) -> str:
    key, *columns = FEEDS[feed]
    new = ", ".join(f"nullif(c[{i}], '') AS {name}" for i, name in enumerate(columns, 2))
    old = ", ".join(f"nullif({name}, '') AS {name}" for name in columns)
    changed = ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in columns)
    return f"""
SELECT '{feed}' AS feed, coalesce(n.id, o.id) AS id, CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN o.id IS NULL OR n.id IS NULL THEN [] ELSE list_filter([{changed}], lambda x: x IS NOT NULL) END AS changed_columns
FROM (SELECT c[1] AS id, {new} FROM good WHERE feed = '{feed}' AND c[1] <> ''
    QUALIFY row_number() OVER (PARTITION BY c[1] ORDER BY received_at DESC, src_file DESC, line_no DESC) = 1) n
FULL JOIN (SELECT {key} AS id, {old} FROM {feed} WHERE {key} <> ''
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY received_at DESC, src_file DESC, src_line DESC) = 1) o ON n.id = o.id
WHERE n.id IS NULL OR o.id IS NULL OR len(list_filter([{changed}], lambda x: x IS NOT NULL)) > 0"""


DELIVERY_CHANGES_SQL = f"""
WITH judged AS ({csv_lines_sql('delivery_lines')}),
good AS (SELECT * FROM judged WHERE src_file NOT IN (SELECT src_file FROM judged WHERE bad))
{' UNION ALL '.join(_changes_sql(feed) for feed in COMPARED)}
"""
