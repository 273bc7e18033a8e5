"""Column layouts of the three supplier feeds and the declared output table.

Every feed is comma-separated text with one header line, bound by position.
The join jobs keep every field as text; the loaders type quotes as declared.
"""

from __future__ import annotations

import json
from importlib import resources

from pyspark.sql import types as T

# Quote fields, in file order.
QUOTE_FIELDS = (
    "tube_assembly_id",
    "supplier",
    "quote_date",
    "annual_usage",
    "min_order_quantity",
    "bracket_pricing",
    "quantity",
    "cost",
)

SLOTS = tuple(range(1, 9))

# Bill fields, in file order: the assembly, then eight (component, quantity) slots.
BILL_SLOT_FIELDS = tuple(
    name for n in SLOTS for name in (f"component_id_{n}", f"quantity_{n}")
)
BILL_FIELDS = ("tube_assembly_id",) + BILL_SLOT_FIELDS

# Component fields, in file order: the id, then fourteen attributes.
COMPONENT_ATTRIBUTES = (
    "component_type_id",
    "type",
    "connection_type_id",
    "outside_shape",
    "base_type",
    "height_over_tube",
    "bolt_pattern_long",
    "bolt_pattern_wide",
    "groove",
    "base_diameter",
    "shoulder_diameter",
    "unique_feature",
    "orientation",
    "weight",
)
COMPONENT_FIELDS = ("component_id",) + COMPONENT_ATTRIBUTES

# Lineage columns the landed tables carry next to the source fields.
LINEAGE = ("src_file", "src_line", "received_at")

FEEDS = {
    "price_quote": QUOTE_FIELDS,
    "bill_of_materials": BILL_FIELDS,
    "comp_boss": COMPONENT_FIELDS,
}

# Declared types of the typed quote table; fields not listed are text.
QUOTE_TYPES = {
    "tube_assembly_id": T.StringType(),
    "supplier": T.StringType(),
    "quote_date": T.DateType(),
    "annual_usage": T.LongType(),
    "min_order_quantity": T.LongType(),
    "bracket_pricing": T.BooleanType(),
    "quantity": T.LongType(),
    "cost": T.DoubleType(),
}


def slot_key(n: int) -> str:
    """Name of the component key column of bill slot ``n``."""
    return f"component_id_{n}"


def slot_attributes(n: int) -> list[str]:
    """Names the component attributes take when looked up for slot ``n``."""
    return [f"comp{n}_{a}" for a in COMPONENT_ATTRIBUTES]


def slot_lookup_names(n: int) -> list[str]:
    """Key plus prefixed attributes: a component row renamed for slot ``n``."""
    return [slot_key(n)] + slot_attributes(n)


def text_schema(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def typed_quote_schema() -> T.StructType:
    return T.StructType([T.StructField(n, QUOTE_TYPES[n], True) for n in QUOTE_FIELDS])


_DOC_TYPES = {
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "INTEGER": T.LongType(),
    "BOOLEAN": T.BooleanType(),
    "FLOAT": T.DoubleType(),
}


def load_schema_document(text: str) -> T.StructType:
    """Parse a schema document: a JSON array of ``name``, ``type`` and optional
    ``mode`` and ``description`` entries, into a Spark schema."""
    fields = []
    for f in json.loads(text):
        meta = {"comment": f["description"]} if f.get("description") else {}
        fields.append(
            T.StructField(
                f["name"],
                _DOC_TYPES[f["type"].upper()],
                f.get("mode", "NULLABLE").upper() != "REQUIRED",
                meta,
            )
        )
    return T.StructType(fields)


def price_bill_comp_schema() -> T.StructType:
    """The declared 24-column output table: typed quote fields, slot text."""
    text = resources.files("tubejoin").joinpath("price_bill_comp.json").read_text()
    return load_schema_document(text)
