"""Enrichment joins that never multiply rows.

``left_join_first`` is the join of the denormalising jobs: every left row
yields exactly one output row, carrying one whole right row of its key or
NULLs. The right side is first reduced to one row per key (a top-1 per key that
Spark limits map-side before the shuffle), so the join itself sees unique
right keys. Spark then
chooses the physical join: adaptive execution broadcasts the reduced side when
its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise plans a sort-merge join. Both sides are then shuffled for the join (see
``keyed``), so that Spark splits the left rows of a hot key between tasks.
No broadcast is forced, because bills grow with the quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubejoin.operators.keyed import in_parts, top_one_per_key

_KEY = "__join_key"
_MATCHED = "__join_matched"


def _right_name(i: int) -> str:
    return f"__join_r{i}"


def one_per_key(
    right: DataFrame,
    right_on: str,
    attach,
    order_by=None,
    latest: bool = False,
) -> DataFrame:
    """Reduce ``right`` to one row per non-NULL key, columns renamed for a join.

    The kept row has the least (or, with ``latest``, greatest) ``order_by``
    tuple; by default the ordering is the attached values themselves.
    """
    order = list(order_by) if order_by else list(attach)
    one = top_one_per_key(in_parts(right.where(F.col(right_on).isNotNull()), right_on), right_on, order, list(attach), latest)
    return one.select(
        F.col(right_on).alias(_KEY),
        F.lit(True).alias(_MATCHED),
        *[F.col(c).alias(_right_name(i)) for i, c in enumerate(attach)],
    )


def left_join_first(
    left: DataFrame,
    right: DataFrame,
    on: str,
    right_on: str | None = None,
    attach=None,
    order_by=None,
    latest: bool = False,
    on_unmatched: str = "keep",
    right_unique: bool = False,
) -> DataFrame:
    """Left join attaching at most one right row per key.

    * Each left row yields exactly one row, repeats included; right-only keys
      vanish.
    * Keys match as exact text; NULL matches nothing.
    * ``attach`` lists the right columns to bring (default: all but the key).
      A right column named like a left column replaces the left value on a
      match, even with NULL, and keeps the left position; the others follow
      the left columns in order.
    * Which right row a key gets is decided by ``order_by`` (least first, or
      greatest with ``latest``); all left rows of a key get the same row.
    * ``on_unmatched='error'`` fails the job on a left row with no match.
    * ``right_unique`` declares that ``right`` already has one row per key
      (for example a table reduced once and looked up for several slots), so
      no reduction is planned.
    """
    right_on = right_on or on
    attach = list(attach) if attach is not None else [c for c in right.columns if c != right_on]
    if right_unique:
        reduced = right.where(F.col(right_on).isNotNull()).select(
            F.col(right_on).alias(_KEY),
            F.lit(True).alias(_MATCHED),
            *[F.col(c).alias(_right_name(i)) for i, c in enumerate(attach)],
        )
    else:
        reduced = one_per_key(right, right_on, attach, order_by, latest)
    joined = left.join(reduced, F.col(on) == F.col(_KEY), "left")
    if on_unmatched == "error":
        joined = joined.where(
            F.assert_true(F.col(_MATCHED).isNotNull(), F.lit(f"left row with no match on {on}")).isNull()
        )
    elif on_unmatched != "keep":
        raise ValueError("on_unmatched must be 'keep' or 'error'")
    index = {c: i for i, c in enumerate(attach)}
    out = []
    for c in left.columns:
        if c in index:
            rc = F.col(_right_name(index[c]))
            out.append(F.when(F.col(_MATCHED), rc).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    out += [F.col(_right_name(i)).alias(c) for c, i in index.items() if c not in left.columns]
    return joined.select(*out)
