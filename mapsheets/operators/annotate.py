"""What a renderer prints on each sheet: title, "n of N" mark, file name, footprint.

Each formula of the desktop atlas becomes a column over all sheets at once.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapsheets.functions import geometry as G
from mapsheets.layout import DEFAULT, Layout


def with_label(sheets: DataFrame) -> DataFrame:
    """Adds ``label`` = "title (num/N)" (null without a title) and ``file_name``."""
    label = F.concat(F.col("title"), F.lit(" ("), F.col("num").cast("string"), F.lit("/"),
                     F.col("sheet_count").cast("string"), F.lit(")"))
    return sheets.withColumns({"label": label, "file_name": file_name()})


def file_name(id_col: str = "perimeter_id", num_col: str = "num"):
    """Export file name of a sheet: ``<id>_<num>.pdf``."""
    return F.concat(F.col(id_col), F.lit("_"), F.col(num_col).cast("string"), F.lit(".pdf"))


def with_footprint(sheets: DataFrame, layout: Layout = DEFAULT, ring: bool = False) -> DataFrame:
    """Adds the frame-sized footprint ``fxmin .. fymax`` centred on each piece's bbox,
    and its closed ring ``footprint`` (SW, NW, NE, SE, SW) when ``ring``."""
    df = sheets.withColumns(G.footprint_box(half_w=layout.foot_w / 2, half_h=layout.foot_h / 2))
    if ring:
        df = df.withColumn("footprint", G.box_ring())
    return df


def locator(sheets: DataFrame, layout: Layout = DEFAULT) -> DataFrame:
    """For each sheet, the footprints of every sheet of its area, itself included.

    A self equi-join on the area id over slim rows (no geometry); its output has N*N
    rows per area by definition, and adaptive execution splits a skewed area's
    partition.
    """
    slim = with_footprint(sheets.select("perimeter_id", "num", "xmin", "ymin", "xmax", "ymax"), layout)
    me = slim.select("perimeter_id", "num")
    other = slim.select("perimeter_id", F.col("num").alias("other_num"),
                        *(F.col(c).alias("o" + c) for c in ("fxmin", "fymin", "fxmax", "fymax")))
    return (me.join(other, "perimeter_id")
            .select("perimeter_id", "num", "other_num", (F.col("num") == F.col("other_num")).alias("is_current"),
                    "ofxmin", "ofymin", "ofxmax", "ofymax"))


def neighbours(sheets: DataFrame, layout: Layout = DEFAULT) -> DataFrame:
    """The adjoining sheets of each sheet, with the ``side`` they lie on.

    A sheet stands for its whole band cell. The columns of a row are centred on the row's own
    box, and its outermost columns are never empty, so a row's sheets give its first edge.
    The few cells that a sheet can meet to its north follow from that edge, and each is
    looked up by its place, so the sheets of an area are never paired with one another.
    """
    step = layout.step_w
    left = (F.min("xmin") + F.max("xmax")) / 2 - F.max("band_col") / 2 * step
    rows = sheets.groupBy("perimeter_id", "band_row").agg(left.alias("left"))
    above = rows.select("perimeter_id", (F.col("band_row") - 1).alias("band_row"), F.col("left").alias("above"))
    x = F.col("left") + (F.col("band_col") - 1) * step
    first = F.floor((x - F.col("above")) / step).cast("int")
    met = F.filter(F.sequence(first, first + 3),
                   lambda col: step - F.abs(x - F.col("above") - (col - 1) * step) > 0.001)
    north = F.transform(met, lambda col: F.struct((F.col("band_row") + 1).alias("band_row"), col.alias("band_col"),
                                                  F.lit("north").alias("side"), F.lit("south").alias("back")))
    east = F.array(F.struct("band_row", (F.col("band_col") + 1).alias("band_col"),
                            F.lit("east").alias("side"), F.lit("west").alias("back")))
    cells = (sheets.join(rows, ["perimeter_id", "band_row"]).join(above, ["perimeter_id", "band_row"], "left")
             .select("perimeter_id", "num", F.explode(F.when(F.col("above").isNull(), east)
                                                      .otherwise(F.concat(east, north))).alias("cell"))
             .select("perimeter_id", "num", "cell.*"))
    others = sheets.select("perimeter_id", "band_row", "band_col", F.col("num").alias("other"))
    both_ways = F.array(F.struct("num", F.col("other").alias("neighbour_num"), "side"),
                        F.struct(F.col("other").alias("num"), F.col("num").alias("neighbour_num"), F.col("back").alias("side")))
    return (cells.join(others, ["perimeter_id", "band_row", "band_col"])
            .select("perimeter_id", F.explode(both_ways).alias("pair")).select("perimeter_id", "pair.*"))


def work_orders(sheets: DataFrame, theme: str, layout: Layout = DEFAULT) -> DataFrame:
    """One row per area with all that an outside renderer needs to draw its atlas.

    ``sheets`` has ``title``, ``sheet_count``, the band indices and the boxes. ``sheets`` of the result
    lists them in order: number, file name, label, footprint and the neighbours on each side.
    The footprints of an area's list make up the locator inset of each of its sheets.
    """
    sides = ("north", "south", "east", "west")
    beside = neighbours(sheets.select("perimeter_id", "num", "band_row", "band_col", "xmin", "xmax"), layout).groupBy("perimeter_id", "num").agg(
        *(F.array_sort(F.collect_list(F.when(F.col("side") == s, F.col("neighbour_num")))).alias(s) for s in sides))
    none = F.array().cast("array<bigint>")
    each = with_footprint(with_label(sheets), layout).join(beside, ["perimeter_id", "num"], "left").select(
        "perimeter_id", "title", "sheet_count", "fxmin", "fymin", "fxmax", "fymax", F.struct(
            "num", "file_name", "label", "fxmin", "fymin", "fxmax", "fymax", *(F.coalesce(s, none).alias(s) for s in sides)).alias("sheet"))
    return each.groupBy("perimeter_id").agg(
        F.first("title").alias("title"), F.first("sheet_count").alias("sheet_count"),
        F.min("fxmin").alias("exmin"), F.min("fymin").alias("eymin"), F.max("fxmax").alias("exmax"), F.max("fymax").alias("eymax"),
        F.array_sort(F.collect_list("sheet")).alias("sheets")).select(
        "perimeter_id", "title", "sheet_count", F.concat("perimeter_id", F.lit(theme + ".pdf")).alias("document_name"),
        "exmin", "eymin", "exmax", "eymax", "sheets")


_WKB_HEADER = bytes([1]) + np.array([3, 1, 5], dtype="<u4").tobytes()


@F.pandas_udf(T.BinaryType())
def _box_wkb(xmin: pd.Series, ymin: pd.Series, xmax: pd.Series, ymax: pd.Series) -> pd.Series:
    pts = np.column_stack([xmin, ymin, xmin, ymax, xmax, ymax, xmax, ymin, xmin, ymin]).astype("<f8")
    return pd.Series([_WKB_HEADER + row.tobytes() for row in pts])


def box_wkb(xmin="fxmin", ymin="fymin", xmax="fxmax", ymax="fymax"):
    """A box as a 93-byte little-endian well-known-binary polygon, SW-NW-NE-SE-SW."""
    return _box_wkb(F.col(xmin), F.col(ymin), F.col(xmax), F.col(ymax))


@F.pandas_udf(T.StringType())
def _normalise_title(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip())


def normalised_title(col: str = "title"):
    """Unicode NFC with outer white space removed; case is kept."""
    return _normalise_title(F.col(col))


def ambiguous_titles(titled: DataFrame) -> DataFrame:
    """Normalised titles shared by two or more areas, with those areas' ids."""
    areas = (titled.where(F.col("title").isNotNull()).select("perimeter_id", "title").dropDuplicates(["perimeter_id"])
             .withColumn("title", normalised_title("title")))
    return (areas.groupBy("title")
            .agg(F.count("*").alias("n_areas"), F.array_sort(F.collect_list("perimeter_id")).alias("perimeter_ids"))
            .where(F.col("n_areas") >= 2))
