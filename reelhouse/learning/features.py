"""Shared model helpers for the holdout split and clamping predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, lit

HOLDOUT_MODULUS = 5


def is_holdout_film() -> Column:
    """Flag the 20% of films held out for evaluation. They are scored but excluded from training."""
    return (col("id_filme") % HOLDOUT_MODULUS == 0).alias("held_out")


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp the value to the range ``[low, high]``."""
    return least(greatest(value, lit(float(low))), lit(float(high)))
