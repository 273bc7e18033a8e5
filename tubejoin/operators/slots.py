"""Bill slots: from eight wide (component, quantity) pairs to one row per slot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubejoin.schemas import SLOTS, slot_key

# Text of an unused slot in the bill files.
UNUSED_SLOT = "NA"


def slot_used(n: int, placeholder: str = UNUSED_SLOT) -> Column:
    """Slot ``n`` is used when its component id is neither NULL nor the placeholder."""
    c = F.col(slot_key(n))
    return c.isNotNull() & (c != F.lit(placeholder))


def used_slot_count(placeholder: str = UNUSED_SLOT) -> Column:
    return sum((slot_used(n, placeholder).cast("int") for n in SLOTS), F.lit(0))


def has_slot_gap(placeholder: str = UNUSED_SLOT) -> Column:
    """True when some unused slot comes before a used one."""
    terms = []
    for n in SLOTS[1:]:
        earlier_unused = F.lit(False)
        for m in range(1, n):
            earlier_unused = earlier_unused | ~slot_used(m, placeholder)
        terms.append(slot_used(n, placeholder) & earlier_unused)
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def used_component_set(placeholder: str = UNUSED_SLOT) -> Column:
    """Sorted distinct component ids of the used slots."""
    ids = F.array(*[F.when(slot_used(n, placeholder), F.col(slot_key(n))) for n in SLOTS])
    return F.array_sort(F.array_distinct(F.array_compact(ids)))


def bill_slots_long(bills: DataFrame, keep, placeholder: str = UNUSED_SLOT) -> DataFrame:
    """One row per bill row and used slot: ``keep`` columns, slot, component_id, quantity."""
    keep = list(keep)
    slots = F.array(
        *[
            F.struct(
                F.lit(n).alias("slot"),
                F.col(slot_key(n)).alias("component_id"),
                F.col(f"quantity_{n}").alias("quantity"),
            )
            for n in SLOTS
        ]
    )
    return (
        bills.select(*keep, F.inline(slots))
        .where(F.col("component_id").isNotNull() & (F.col("component_id") != F.lit(placeholder)))
    )
