"""Edge templates: turning rows of a spec into input and output ratio edges.

An edge is (direction, technology, fuel, mode_of_operation, value), where
direction 'IAR' means the technology consumes the fuel and 'OAR' that it
produces it.  Templates are evaluated per input row with ``inline`` of an
array of structs -- one pass, no join -- and edges are repeated for every
model year only at the end, after zero ratios are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.operators.relational import years_frame
from gridloom.settings import GLOBAL_REGION, HORIZON

def edge(direction: str, technology: Column, fuel: Column, mode, value=1.0) -> Column:
    """One edge template: direction, technology, fuel, mode and ratio as a struct."""
    mode_col = mode if isinstance(mode, Column) else F.lit(mode)
    value_col = value if isinstance(value, Column) else F.lit(float(value))
    return F.struct(
        F.lit(direction).alias("direction"),
        technology.alias("technology"),
        fuel.alias("fuel"),
        mode_col.cast("int").alias("mode_of_operation"),
        value_col.cast("double").alias("value"),
    )


def emit(df: DataFrame, templates: Sequence[Column], keep: Sequence[str] = ()) -> DataFrame:
    """One edge per input row and template; a template whose technology is null is skipped."""
    out = df.select(*keep, F.inline(F.array(*templates)))
    return out.filter(F.col("technology").isNotNull())


def per_year(edges: DataFrame, horizon: tuple[int, int] = HORIZON, region: str = GLOBAL_REGION) -> DataFrame:
    """Repeat year-free edges for every model year (the year table is fixed and small)."""
    years = F.broadcast(years_frame(edges.sparkSession, horizon))
    return edges.crossJoin(years).select(
        "direction", F.lit(region).alias("region"), "technology", "fuel", "mode_of_operation", "year", "value")


def drop_zero(edges: DataFrame) -> DataFrame:
    """Remove edges whose ratio is 0 (all of them, however they are ordered)."""
    return edges.filter(F.col("value").isNull() | (F.col("value") != 0))
