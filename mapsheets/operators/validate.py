"""Checks of an area layer before cutting: missing or repeated ids, missing geometry.

Repeated ids are found by aggregating the id column alone and stored, so Spark plans the
join back from their real size: it broadcasts the few there usually are, and geometry never
moves for this check. Too many to broadcast are joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapsheets.sources.sinks import stored

REASONS = ("null_id", "repeated_id", "null_geom", "empty_geom")


def repeated_ids(df: DataFrame, id_col: str = "perimeter_id") -> DataFrame:
    """Ids found on more than one row, stored by this call."""
    return stored(df.select(id_col).where(F.col(id_col).isNotNull())
                  .groupBy(id_col).count().where(F.col("count") > 1).select(id_col), "repeated_ids")


def accepted(df: DataFrame, id_col: str = "perimeter_id", geom_col: str = "geom",
             universe: DataFrame | None = None) -> DataFrame:
    """Rows that can be cut: a non-null id found once in ``universe`` (default ``df``)
    and a non-empty geometry."""
    ok = df.where(F.col(id_col).isNotNull() & F.col(geom_col).isNotNull() & (F.size(geom_col) > 0))
    return ok.join(repeated_ids(df if universe is None else universe, id_col), id_col, "left_anti")


def with_reason(df: DataFrame, id_col: str = "perimeter_id", geom_col: str = "geom") -> DataFrame:
    """Adds ``reason``: the first of null_id, repeated_id, null_geom, empty_geom, or null."""
    rep = repeated_ids(df, id_col).withColumn("_repeated", F.lit(True))
    g = F.col(geom_col)
    reason = (F.when(F.col(id_col).isNull(), "null_id")
              .when(F.col("_repeated"), "repeated_id")
              .when(g.isNull(), "null_geom")
              .when(F.size(g) == 0, "empty_geom"))
    return df.join(rep, id_col, "left").withColumn("reason", reason).drop("_repeated")


def set_aside(df: DataFrame, id_col: str = "perimeter_id", geom_col: str = "geom") -> DataFrame:
    """The rows that cannot be cut, with their reason."""
    return with_reason(df, id_col, geom_col).where(F.col("reason").isNotNull())
