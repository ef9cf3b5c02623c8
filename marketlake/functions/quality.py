"""Row-level cleaning: validity flag, exact money, exact-repeat removal."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.specs import MONEY


def all_present(columns: Iterable[str]) -> Column:
    """True when every named column is non-NULL (blank strings count as present)."""
    checks = [F.col(c).isNotNull() for c in columns]
    if not checks:
        return F.lit(True)
    return reduce(lambda a, b: a & b, checks)


def flag_valid(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Append ``is_valid``: true when all required columns are non-NULL.

    Rows are flagged, never dropped; out-of-range values and empty strings
    still count as present.
    """
    return df.withColumn("is_valid", all_present(required))


def money(column: str | Column) -> Column:
    """A floating-point amount as an exact ``decimal(27,9)``; NaN becomes NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(F.isnan(c), F.lit(None).cast(MONEY)).otherwise(c.cast(MONEY))


def to_money(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the given money columns to exact decimals, in place."""
    cols = set(columns)
    return df.select(
        *[money(c).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def distinct_batch(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column (batch stamp included, NULL equal to NULL).

    Rows equal in all columns but landed in different batches differ in their
    batch stamp and are both kept.
    """
    return df.distinct()
