"""Readers of the atlas tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapsheets.schema import TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``<folder>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Lambert-93, the planar metric projection of the area layers.
DEFAULT_SRID = 2154


def as_perimeters(df: DataFrame, id_col: str, name_col: str | None = None, geom_col: str = "geom",
                  extra: tuple = (), srid: int = DEFAULT_SRID) -> DataFrame:
    """Renames an area layer to the grid's columns: ``perimeter_id``, ``name``, ``geom``.

    Ids stay strings: they are fixed-width codes, never numbers. The geometry is tagged
    with its projection (``srid`` in the column metadata). ``extra`` columns are carried
    along unchanged.
    """
    cols = [F.col(id_col).cast("string").alias("perimeter_id")]
    cols.append((F.col(name_col) if name_col else F.lit(None).cast("string")).alias("name"))
    cols.append(F.col(geom_col).alias("geom", metadata={"srid": srid}))
    cols.extend(F.col(c) for c in extra)
    return df.select(*cols)


def read_perimeters(spark: SparkSession, path: str, id_col: str, name_col: str | None = None,
                    geom_col: str = "geom", where: str | None = None, extra: tuple = (),
                    srid: int = DEFAULT_SRID) -> DataFrame:
    """Reads any Parquet area layer as perimeters, keeping the rows ``where`` selects.

    The filter is applied before the columns are renamed, so it reaches the scan (for
    example ``"insee_reg = '28'"``); only the needed columns are read.
    """
    df = spark.read.parquet(path)
    if where:
        df = df.where(where)
    return as_perimeters(df, id_col, name_col, geom_col, extra, srid)


def communes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "communes")
