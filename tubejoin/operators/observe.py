"""Observation of data in flight: counts and a bounded sample, read once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tubejoin.functions.text import json_record


def tap(df: DataFrame, label: str = "?????", sample_size: int = 5):
    """Attach a labelled row count and a small sample to ``df`` without a second scan.

    Returns ``(passed_on, observation)``. ``passed_on`` is ``df`` unchanged;
    once an action has run on it, ``tap_report(observation, label)`` gives the
    count and up to ``sample_size`` rows rendered as ``label === {json}``.
    Each sample slot keeps the row with the least hash under its own seed: a
    bounded aggregate, so no group or partition is gathered anywhere.
    """
    obs = Observation(f"tap_{label}")
    rendered = json_record(df.columns)
    metrics = [F.count(F.lit(1)).alias("row_count")]
    for i in range(sample_size):
        metrics.append(
            F.min(F.struct(F.xxhash64(F.lit(i), rendered).alias("h"), rendered.alias("r"))).alias(f"s{i}")
        )
    return df.observe(obs, *metrics), obs


def tap_report(observation: Observation, label: str = "?????", sample_size: int = 5) -> dict:
    """The tap's result after an action: label, row_count and distinct samples."""
    got = observation.get
    seen, sample = set(), []
    for i in range(sample_size):
        s = got.get(f"s{i}")
        if s is None:
            continue
        r = s["r"] if isinstance(s, dict) else s.r
        if r not in seen:
            seen.add(r)
            sample.append(f"{label} === {r}")
    return {"label": label, "row_count": int(got.get("row_count", 0)), "sample": sample}
