"""Property matching helpers for node and edge filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def truthy(col: Column, dtype: T.DataType) -> Column:
    """False for NULL, '', 0, NaN and false; true otherwise (the string '0' is truthy)."""
    if isinstance(dtype, T.StringType):
        return col.isNotNull() & (col != F.lit(""))
    if isinstance(dtype, T.BooleanType):
        return F.coalesce(col, F.lit(False))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return col.isNotNull() & (col != F.lit(0)) & ~F.isnan(col)
    if isinstance(dtype, T.NumericType):
        return col.isNotNull() & (col != F.lit(0))
    return col.isNotNull()


def cast_values(values: Sequence[str], dtype: T.DataType) -> list[Column]:
    """The given text values cast to ``dtype``; values that do not parse become NULL."""
    return [F.lit(str(v)).try_cast(dtype) for v in values]
