"""National summaries: budgets and distributions of sheets over every region.

Each job measures the sheets of every accepted area in one read of the layer; areas
without any sheet (no area) are counted too where the summary is over areas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapsheets.layout import DEFAULT, PER_ROW
from mapsheets.operators import grid as G
from mapsheets.operators import reports as R
from mapsheets.operators.validate import accepted
from mapsheets.plans.grids import region_perimeters, usable_layouts
from mapsheets.sources.tables import as_perimeters, read_table


def _area_rows(spark, folder, keep=("insee_reg",)):
    """Every accepted commune with its sheets at the default layout and ``keep`` columns."""
    extra = tuple(c for c in dict.fromkeys(("insee_reg",) + tuple(keep)) if c != "name")
    return G.area_sheets(region_perimeters(spark, folder, None, extra), DEFAULT, keep=keep)


def _in_grid(rows):
    """Areas that have sheets, as the national grid holds them."""
    return rows.where(F.col("sheets") > 0)


def region_sheet_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: accepted areas, sheets, areas cut in two or more and the most sheets of one area."""
    rows = _area_rows(spark, folder)
    return rows.groupBy("insee_reg").agg(
        F.count("*").alias("n_areas"),
        F.sum("sheets").cast("long").alias("n_sheets"),
        F.count(F.when(F.col("sheets") >= 2, 1)).alias("n_cut"),
        F.max("sheets").alias("max_sheets"))


def sheet_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many areas need each number of sheets, nationally."""
    return R.histogram(_in_grid(_area_rows(spark, folder)))


def largest_atlases(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty areas that need the most sheets nationally; a top-k report."""
    rows = _in_grid(_area_rows(spark, folder, ("name", "insee_reg")))
    return R.largest(rows, 20).select(
        F.col("rank").cast("int"), "perimeter_id", F.col("name").alias("nom_com"), "insee_reg", "sheets")


def approx_sheet_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, approximate median, 90th and 99th percentile of sheets per area."""
    return R.quantiles(_in_grid(_area_rows(spark, folder)))


def _layout_rows(spark, folder):
    """Sheets per (layout, accepted commune) for every usable layout, in one pass."""
    return G.area_sheets(region_perimeters(spark, folder, None), PER_ROW, keep=("scale", "insee_reg"),
                         keys=("perimeter_id", "layout_id"), layouts=usable_layouts(spark, folder))


def layout_sheet_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per usable layout and region with an accepted area: sheets and areas cut."""
    return _layout_rows(spark, folder).groupBy("layout_id", "insee_reg").agg(
        F.sum("sheets").cast("long").alias("n_sheets"), F.count(F.when(F.col("sheets") >= 2, 1)).alias("n_cut"))


def layout_region_grid_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per area layer, usable layout and region: areas, their sheets, the areas without any and the most of one area."""
    layouts = usable_layouts(spark, folder)
    sizes = []
    for layer, id_col in (("communes", "insee_com"), ("study_areas", "area_id")):
        areas = accepted(as_perimeters(read_table(spark, folder, layer), id_col, extra=("insee_reg",)))
        rows = G.area_sheets(areas, PER_ROW, keep=("insee_reg",), keys=("perimeter_id", "layout_id"), layouts=layouts)
        sizes.append(rows.groupBy(F.lit(layer).alias("layer"), "layout_id", "insee_reg").agg(
            F.count("*").alias("n_areas"), F.sum("sheets").cast("long").alias("n_sheets"),
            F.count(F.when(F.col("sheets") == 0, 1)).alias("n_without"), F.max("sheets").alias("max_sheets")))
    return sizes[0].unionByName(sizes[1])


def best_layout_per_perimeter(spark: SparkSession, folder: str) -> DataFrame:
    """Per area, the usable layout with the fewest sheets; ties to the most detailed
    scale, then the smallest layout id."""
    best = _layout_rows(spark, folder).groupBy("perimeter_id").agg(
        F.min(F.struct("sheets", "scale", "layout_id")).alias("b"))
    return best.select("perimeter_id", F.col("b")["layout_id"].alias("layout_id"), F.col("b")["sheets"].alias("sheets"))


def _layer_sheets(spark, folder, table, id_col, name_col):
    layer = accepted(as_perimeters(read_table(spark, folder, table), id_col, name_col))
    return G.area_sheets(layer, DEFAULT)


def departement_sheet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: commune-by-commune sheets against one atlas of the department."""
    deps = read_table(spark, folder, "departements").select("insee_dep")
    communes = _area_rows(spark, folder, ("insee_dep",)).groupBy("insee_dep").agg(
        F.count("*").alias("n_communes"), F.sum("sheets").cast("long").alias("commune_sheets"))
    dep_sheets = _layer_sheets(spark, folder, "departements", "insee_dep", "nom_dep").select(
        F.col("perimeter_id").alias("insee_dep"), F.col("sheets").alias("dep_sheets"))
    return (deps.join(communes, "insee_dep", "left").join(dep_sheets, "insee_dep", "left")
            .select("insee_dep", *(F.coalesce(c, F.lit(0).cast("long")).alias(c)
                                   for c in ("n_communes", "commune_sheets", "dep_sheets"))))


def epci_vs_commune_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted inter-municipal body: its own atlas against its communes' atlases."""
    bodies = _layer_sheets(spark, folder, "epci", "siren_epci", "nom_epci").select(
        F.col("perimeter_id").alias("siren_epci"), F.col("sheets").alias("epci_sheets"))
    communes = _area_rows(spark, folder, ("siren_epci",)).groupBy("siren_epci").agg(
        F.count("*").alias("n_communes"), F.sum("sheets").cast("long").alias("commune_sheets"))
    return bodies.join(communes, "siren_epci", "left").select(
        "siren_epci", "epci_sheets",
        *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_communes", "commune_sheets")))
