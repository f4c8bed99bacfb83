"""Bounded samples that do not depend on how rows are spread over partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 30


def bounded_sample(rows: DataFrame, id_column: str, most: int) -> DataFrame:
    """About ``most`` rows at the utmost, chosen by a hash of their id; all rows if there are no more."""
    total = rows.count()
    if total <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(id_column), F.lit(STEPS)) < int(STEPS * most / total)).limit(2 * most)
