"""Summaries over grids and area layers: sizing, budgets, distributions, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapsheets.functions import geometry as G
from mapsheets.layout import DEFAULT, Layout


def cut_extremes(sized: DataFrame, layout: Layout = DEFAULT) -> DataFrame:
    """Largest cut over oversized areas: most rows, widest area + 10, most columns."""
    over = sized.where("oversized")
    return over.agg(
        F.max("n_rows").cast("int").alias("max_rows"),
        F.max(F.col("width") + 10).alias("max_width"),
        F.max(F.floor(F.col("width") / F.lit(layout.step_w)) + 1).cast("int").alias("max_cols"),
    )


def geometry_profile(df: DataFrame, key: str = "gid", geom: str = "geom") -> DataFrame:
    return df.select(
        key,
        G.n_polygons(geom).alias("n_polygons"),
        G.n_rings(geom).alias("n_rings"),
        G.n_holes(geom).cast("int").alias("n_holes"),
        G.n_points(geom).alias("n_points"),
        G.repeated_points(geom).cast("int").alias("repeated_points"),
        G.clockwise_shells(geom).cast("int").alias("clockwise_shells"),
        G.area(geom).alias("area"),
    )


def single_sheet_scale(perimeters: DataFrame, layout: Layout = DEFAULT) -> DataFrame:
    """Smallest scale denominator at which the area's bbox fits one frame less overlap."""
    df = perimeters.withColumns(G.bbox("geom"))
    width = F.col("xmax") - F.col("xmin")
    height = F.col("ymax") - F.col("ymin")
    usable_w = layout.frame_width_mm - layout.overlap_mm
    usable_h = layout.frame_height_mm - layout.overlap_mm
    return df.select("perimeter_id", width.alias("width"), height.alias("height"),
                     (F.lit(1000.0) * F.greatest(width / F.lit(usable_w), height / F.lit(usable_h))).alias("min_scale"))


def histogram(counts: DataFrame) -> DataFrame:
    return counts.groupBy("sheets").agg(F.count("*").alias("n_areas"))


def largest(counts: DataFrame, n: int = 20) -> DataFrame:
    """The n areas with the most sheets, ties by id; a top-k report."""
    top = counts.orderBy(F.col("sheets").desc(), F.col("perimeter_id").asc()).limit(n)
    w = Window.orderBy(F.col("sheets").desc(), F.col("perimeter_id").asc())
    return top.withColumn("rank", F.row_number().over(w))


def quantiles(counts: DataFrame, region: str = "insee_reg", accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sheets per area, per region."""
    q = F.percentile_approx("sheets", [0.5, 0.9, 0.99], accuracy)
    return (counts.groupBy(region).agg(F.count("*").alias("n_areas"), q.alias("_q"))
            .select(region, "n_areas", *(F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(("q50", "q90", "q99")))))
