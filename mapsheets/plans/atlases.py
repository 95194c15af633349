"""Atlases set by their users, place indexes, layers for map tools and updates to a new edition."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapsheets.functions import geometry as Geo
from mapsheets.layout import DEFAULT
from mapsheets.operators import annotate as A
from mapsheets.operators import grid as G
from mapsheets.operators.ground import covers_same, showing
from mapsheets.operators.validate import accepted
from mapsheets.operators.wkb import from_wkb, to_wkb
from mapsheets.plans.grids import REGION, usable_layouts
from mapsheets.sources.sinks import write_table
from mapsheets.sources.tables import as_perimeters, read_table


@dataclass(frozen=True)
class Atlas:
    """What a user sets before a run: the layer and its columns, which rows, the page and the theme."""

    name: str
    layer: str
    id_column: str
    name_column: str
    where: str | None = None
    layout_id: str = "a4_paysage_25k"
    theme: str = "Territoire"


EXAMPLES = (
    Atlas("communes_10k", "communes", "insee_com", "nom_com", "insee_reg = '12'", "a4_paysage_10k"),
    Atlas("epci_50k", "epci", "siren_epci", "nom_epci", None, "a3_paysage_50k", "ZNS"),
    Atlas("departements_portrait", "departements", "insee_dep", "nom_dep", "insee_reg = '28'", "a4_portrait_25k"),
)


def custom_atlases(spark: SparkSession, folder: str, atlases: tuple[Atlas, ...] = EXAMPLES) -> DataFrame:
    """The annotated sheets of several atlases, each stored as a table of its own.

    Ids are judged over the whole layer, before the atlas's filter. An atlas whose layout is
    missing or unusable has no sheets.
    """
    layouts = dict(usable_layouts(spark, folder))
    tables = []
    for atlas in atlases:
        layer = read_table(spark, folder, atlas.layer)
        chosen = layer.where(atlas.where) if atlas.where else layer
        if atlas.layout_id not in layouts:
            chosen = chosen.where(F.lit(False))
        layout = layouts.get(atlas.layout_id, DEFAULT)
        areas = accepted(as_perimeters(chosen, atlas.id_column, atlas.name_column),
                         universe=as_perimeters(layer, atlas.id_column))
        sheets = G.sheet_grid(areas, layout, keep=("name",), gid=False, geometry=False, counts=True)
        printed = A.with_footprint(sheets, layout).select(
            F.lit(atlas.name).alias("atlas"), "perimeter_id", "num", "sheet_count", F.col("name").alias("title"),
            A.file_name().alias("file_name"), F.concat("perimeter_id", F.lit(atlas.theme + ".pdf")).alias("document_name"),
            "fxmin", "fymin", "fxmax", "fymax")
        tables.append(write_table(printed, f"atlases/{atlas.name}"))
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out


def atlas_place_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of each department's atlas: every accepted commune with the sheets that show part of it.

    A department's footprints are gathered in one short row, so each commune meets them once.
    """
    departments = accepted(as_perimeters(read_table(spark, folder, "departements"), "insee_dep", "nom_dep"))
    sheets = G.sheet_grid(departments, DEFAULT, gid=False, geometry=False)
    box = F.struct("num", *(F.col("f" + c).alias(c) for c in ("xmin", "ymin", "xmax", "ymax")))
    shown = write_table(A.with_footprint(sheets).groupBy(F.col("perimeter_id").alias("insee_dep")).agg(
        F.sort_array(F.collect_list(box)).alias("boxes")), "department_footprints")
    known = read_table(spark, folder, "departements").select("insee_dep").distinct().join(shown, "insee_dep", "left")
    communes = accepted(as_perimeters(read_table(spark, folder, "communes"), "insee_com", "nom_com",
                                      extra=("insee_dep",))).withColumns(Geo.bbox("geom"))
    near = F.filter("boxes", lambda b: (b["xmin"] < F.col("xmax")) & (b["xmax"] > F.col("xmin"))
                    & (b["ymin"] < F.col("ymax")) & (b["ymax"] > F.col("ymin")))
    return communes.join(known, "insee_dep").select(
        "insee_dep", "perimeter_id", F.col("name").alias("nom_com"), showing("geom", near).alias("sheets"))


def desktop_layer_grid(layer: DataFrame, region: str = REGION) -> DataFrame:
    """The sheet grid of a boundary layer whose ``geom`` is well-known binary, stored in that form too.

    Columns carry the attribute names that the desktop project's formulas use.
    """
    shapes = layer.withColumn("geom", from_wkb("geom"))
    codes = layer.select(F.col("insee_com").alias("perimeter_id"))
    areas = accepted(as_perimeters(shapes.where(F.col("insee_reg") == region), "insee_com", "nom_com"), universe=codes)
    grid = G.sheet_grid(areas, DEFAULT)
    return write_table(grid.select("gid", F.col("perimeter_id").alias("id_perimetre"), "num", to_wkb("geom").alias("geom")),
                       "desktop_layer_grid")


def boundary_update_plan(old: DataFrame, new: DataFrame) -> DataFrame:
    """The sheets to export again, and the exported files to delete, when ``new`` communes replace ``old`` ones.

    A sheet is exported again if its title, its area's number of sheets or the ground it
    covers has changed. Each edition sets aside its own missing and repeated codes.
    """
    def edition(communes: DataFrame, prefix: str) -> DataFrame:
        sheets = G.sheet_grid(accepted(as_perimeters(communes, "insee_com", "nom_com")), DEFAULT, keep=("name",),
                              gid=False, counts=True)
        return sheets.select("perimeter_id", "num", *(F.col(c).alias(f"{prefix}_{c}") for c in (
            "name", "sheet_count", "xmin", "ymin", "xmax", "ymax", "area", "geom")))

    both = edition(old, "old").join(edition(new, "new"), ["perimeter_id", "num"], "full")
    same = (F.col("old_name").eqNullSafe(F.col("new_name")) & (F.col("old_sheet_count") == F.col("new_sheet_count"))
            & covers_same("old", "new"))
    action = (F.when(F.col("new_sheet_count").isNull(), "delete")
              .when(F.col("old_sheet_count").isNull() | ~same, "export"))
    return both.select("perimeter_id", "num", A.file_name().alias("file_name"), action.alias("action")).where(
        "action IS NOT NULL")
