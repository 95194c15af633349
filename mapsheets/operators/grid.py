"""The sheet grid: cut each area into page-sized pieces and number them.

For an area with bounding box width ``w``, height ``h`` and centre ``(cx, cy)`` at ground
steps ``W`` by ``H``: an area with ``w <= W`` and ``h <= H`` is one sheet, untouched.
Otherwise it is cut into ``n = floor(h / H) + 1`` rows of height ``H`` centred on
``cy``, south to north. Each row piece wider than ``W`` is cut again into
``m = floor(w' / W) + 1`` columns centred on its own bounding box, west to east, so the
rows are staggered like brickwork. Empty pieces vanish, and the pieces of an area are
numbered 1..N in (row, column) order.

Shapes are range-partitioned by area id once, before anything else moves: that
shuffle spreads the clip over tasks by the sheets they expect and leaves every partition
holding a range of ids, so numbering needs no window and the dense ``gid`` no second
shuffle. Fitting shapes never reach Python code; oversized shapes are cut, and their
pieces numbered, by one Python call each, or by one for each strip of a very large area.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapsheets.functions import geometry as G
from mapsheets.layout import DEFAULT, PER_ROW, Layout, RowSteps, layouts_column, step_columns
from mapsheets.operators.cut import cut, cut_sheets
from mapsheets.session import cut_lineage

GRID_COLUMNS = ["gid", "perimeter_id", "num", "band_row", "band_col",
                "xmin", "ymin", "xmax", "ymax", "area", "geom"]


def with_bbox(df: DataFrame, geom: str = "geom") -> DataFrame:
    return df.withColumns(G.bbox(geom))


def size_up(perimeters: DataFrame, layout: Layout = DEFAULT) -> DataFrame:
    """Adds bbox (unless present), ``width``, ``height``, ``oversized`` and ``n_rows``."""
    df = perimeters if "xmin" in perimeters.columns else with_bbox(perimeters)
    w, h = step_columns(layout)
    width = F.col("xmax") - F.col("xmin")
    height = F.col("ymax") - F.col("ymin")
    oversized = (width > w) | (height > h)
    return df.withColumns({
        "width": width,
        "height": height,
        "oversized": oversized,
        "n_rows": F.when(oversized, F.floor(height / h) + 1).otherwise(1).cast("int"),
    })


def band_edge(center: Column, k: Column, n: Column, step) -> Column:
    """Edge k (0..n) of n bands of size ``step`` centred on ``center``."""
    return center + (k - n / 2) * (step if isinstance(step, Column) else F.lit(step))


def _edges(center: Column, n: Column, step) -> Column:
    return F.transform(F.sequence(F.lit(0), n), lambda k: band_edge(center, k, n, step))


def row_bands(sized: DataFrame, layout: Layout = DEFAULT) -> DataFrame:
    """One row band per (oversized area, row): its y range and the area's x range."""
    _, h = step_columns(layout)
    cy = (F.col("ymin") + F.col("ymax")) / 2
    n = F.col("n_rows")
    return (sized.where("oversized")
            .select("perimeter_id", "xmin", "xmax", cy.alias("_cy"), n, h.alias("_h"),
                    F.explode(F.sequence(F.lit(1), n)).alias("band_row"))
            .select("perimeter_id", F.col("band_row").cast("int"),
                    band_edge(F.col("_cy"), F.col("band_row") - 1, n, F.col("_h")).alias("ymin"),
                    band_edge(F.col("_cy"), F.col("band_row"), n, F.col("_h")).alias("ymax"),
                    F.col("xmin").alias("bxmin"), F.col("xmax").alias("bxmax")))


def _step_keep(layout) -> list:
    return ["step_w", "step_h"] if isinstance(layout, RowSteps) else []


def cut_rows(sized: DataFrame, layout: Layout = DEFAULT, keep: tuple = ()) -> DataFrame:
    """Row pieces of the oversized areas, flagged ``wide`` with their column count."""
    w, h = step_columns(layout)
    cy = (F.col("ymin") + F.col("ymax")) / 2
    over = sized.where("oversized").select(
        "perimeter_id", *keep, *_step_keep(layout), "geom", _edges(cy, F.col("n_rows"), h).alias("edges"))
    rows = cut(over, axis=1, band_col="band_row")
    width = F.col("xmax") - F.col("xmin")
    wide = width > w
    return rows.withColumns({
        "wide": wide,
        "n_cols": F.when(wide, F.floor(width / w) + 1).otherwise(1).cast("int"),
    })


def column_bands(rows: DataFrame, layout: Layout = DEFAULT) -> DataFrame:
    """One column band per (wide row piece, column), centred on the row's own bbox."""
    w, _ = step_columns(layout)
    cx = (F.col("xmin") + F.col("xmax")) / 2
    m = F.col("n_cols")
    return (rows.where("wide")
            .select("perimeter_id", "band_row", "ymin", "ymax", cx.alias("_cx"), m, w.alias("_w"),
                    F.explode(F.sequence(F.lit(1), m)).alias("band_col"))
            .select("perimeter_id", "band_row", F.col("band_col").cast("int"),
                    band_edge(F.col("_cx"), F.col("band_col") - 1, m, F.col("_w")).alias("xmin"),
                    band_edge(F.col("_cx"), F.col("band_col"), m, F.col("_w")).alias("xmax"),
                    F.col("ymin").alias("bymin"), F.col("ymax").alias("bymax")))


def cut_columns(rows: DataFrame, layout: Layout = DEFAULT, keep: tuple = (), narrow: bool = False) -> DataFrame:
    """Cells of the wide row pieces; with ``narrow``, rows that need no column cut pass
    through as column 1 in the same step, so the row cut is evaluated once."""
    w, _ = step_columns(layout)
    cx = (F.col("xmin") + F.col("xmax")) / 2
    edges = F.when(F.col("wide"), _edges(cx, F.col("n_cols"), w))
    src = rows if narrow else rows.where("wide")
    return cut(src.select("perimeter_id", *keep, *_step_keep(layout), "band_row", "geom", edges.alias("edges"),
                          "xmin", "ymin", "xmax", "ymax", "area"), axis=0, band_col="band_col")


PIECE_COLUMNS = ["band_row", "band_col", "xmin", "ymin", "xmax", "ymax", "area", "geom"]


LAYOUT_COLUMNS = ("layout_id", "scale", "step_w", "step_h")


# Sheets that an area is expected to have at most before it is dealt out in strips.
STRIP = 256


def _expected(layout) -> Column:
    """Cells of a shape's bounding box under a layout: about the work it takes to cut it."""
    w, h = step_columns(layout)
    width, height = F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")
    cells = (F.floor(width / w) + 1) * (F.floor(height / h) + 1)
    return F.coalesce(F.when((width > w) | (height > h), cells), F.lit(1)).cast("double")


def in_strips(sized: DataFrame, layout: Layout = DEFAULT, most: int = STRIP) -> DataFrame:
    """Areas of many expected sheets as several rows, so that many tasks can cut one area.

    Each row has the whole shape and a strip of its row bands: ``strip_rows`` of them, after the
    first ``strip``. ``strips`` is how many rows an area has. Every band is still cut from the
    whole shape, so its pieces are the same as without strips.
    """
    cells = _expected(layout)
    rows = F.coalesce("n_rows", F.lit(1))
    bands = F.greatest(F.lit(1), F.floor(most * rows / cells)).cast("int")
    starts = F.when(cells > most, F.sequence(F.lit(0), rows - 1, bands)).otherwise(F.array(F.lit(0)))
    return (sized.withColumns({"strips": F.size(starts), "_bands": F.when(cells > most, bands).otherwise(rows), "strip": F.explode(starts)})
            .withColumn("strip_rows", F.least("_bands", rows - F.col("strip"))).drop("_bands"))


def work_bounds(shapes: DataFrame, n: int, seed: int = 17) -> list:
    """About ``n - 1`` ascending bounds ``(perimeter_id, strip)`` between ranges of equal ``work``.

    They come from a sample of at most ``32 n`` rows, drawn in proportion to their work: those of
    the highest ``work / random``. Each stands for its own work, or for that of the last rank if
    that is more.
    """
    ranked = (shapes.where(F.col("perimeter_id").isNotNull())
              .select("perimeter_id", "strip", "work", (F.col("work") / (1 - F.rand(seed))).alias("rank")))
    drawn = ranked.orderBy(F.desc("rank")).limit(32 * n + 1).collect()
    least = drawn.pop()["rank"] if len(drawn) > 32 * n else 0.0
    drawn = sorted((r["perimeter_id"], r["strip"], max(r["work"], least)) for r in drawn)
    share = sum(work for *_, work in drawn) / n
    bounds, seen, full = [], 0.0, share
    for key, strip, work in drawn:
        # a row goes where its middle lies, so that none is pushed behind a bound for a trifle
        if seen + work / 2 >= full:
            bounds.append((key, strip))
            full = ((seen + work / 2) // share + 1) * share
        seen += work
    return bounds


def _bucket(bounds: list) -> Column:
    """Number of bounds at or below the row's place: a binary search over the bounds."""
    arr = F.array(*[F.struct(F.lit(k).alias("perimeter_id"), F.lit(s).alias("strip")) for k, s in bounds])
    key = F.struct("perimeter_id", "strip")
    steps = max(1, len(bounds)).bit_length() + 1

    def step(acc, _):
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi) / 2).cast("int")
        right = (lo < hi) & (F.element_at(arr, mid + 1) <= key)
        left = (lo < hi) & ~(F.element_at(arr, mid + 1) <= key)
        return F.struct(F.when(right, mid + 1).otherwise(lo).alias("lo"), F.when(left, mid).otherwise(hi).alias("hi"))

    init = F.struct(F.lit(0).alias("lo"), F.lit(len(bounds)).alias("hi"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step)["lo"]


def range_by_work(shapes: DataFrame, n: int) -> DataFrame:
    """Deals out rows to ``n`` partitions of about equal ``work``, each a range of (``perimeter_id``, ``strip``)."""
    bounds = work_bounds(shapes, n)
    part = _bucket(bounds) if bounds else F.lit(0)
    return shapes.withColumn("_part", part).repartitionById(n, "_part").drop("_part", "work")


def under_layouts(shapes: DataFrame, layouts: list) -> DataFrame:
    """Each shape once per layout, with ``layout_id``, ``scale``, ``step_w`` and
    ``step_h``; the bbox and area are computed once, before the rows multiply."""
    boxed = shapes if "xmin" in shapes.columns else with_bbox(shapes)
    measured = boxed.withColumn("area", G.area("geom"))
    return (measured.withColumn("_layout", F.explode(layouts_column(layouts)))
            .select("*", "_layout.*").drop("_layout"))


def ranged_shapes(perimeters: DataFrame, layout: Layout = DEFAULT, keep: tuple = (), partitions: int | None = None,
                  layouts: list | None = None, strips: bool = False) -> DataFrame:
    """Shapes sized for ``layout`` and dealt out by area id, every partition with about the same work.

    This is the grid's one shuffle: it spreads the clip over tasks and leaves each partition
    holding a range of ids, ready for a dense ``gid``. The ranges follow from the boxes, for
    which the layer is read once more. With ``layouts`` (a short list of ``(layout_id, Layout)``)
    each shape is multiplied over the layouts after the shuffle, so its geometry moves once.
    With ``strips`` a large area is spread over several rows and tasks.
    """
    n = partitions or int(perimeters.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = [c for c in ("xmin", "ymin", "xmax", "ymax", "area") if c in perimeters.columns]
    if layouts is not None:
        base = [c for c in keep if c not in LAYOUT_COLUMNS]
        work = sum((_expected(lay) for _, lay in layouts), F.lit(0.0))
        shapes = with_bbox(perimeters.select("perimeter_id", *base, "geom"))
        ranged = range_by_work(shapes.withColumns({"strip": F.lit(0), "work": work}), n).drop("strip")
        return size_up(under_layouts(ranged, layouts), PER_ROW)
    sized = size_up(perimeters.select("perimeter_id", *keep, *_step_keep(layout), "geom", *known), layout)
    if strips:
        sized = in_strips(sized, layout)
        return range_by_work(sized.withColumn("work", _expected(layout) / F.col("strips")), n)
    return range_by_work(sized.withColumns({"strip": F.lit(0), "work": _expected(layout)}), n).drop("strip")


def cut_shapes(sized: DataFrame, layout: Layout = DEFAULT, keep: tuple = (), geometry: bool = True,
               empty: bool = False) -> DataFrame:
    """The non-empty pieces of sized shapes, numbered 1..N per area.

    A shape that fits passes whole as Arrow data (even if it encloses no ground);
    others are cut into rows and columns by one Python call that also numbers the
    pieces. Without ``geometry`` the pieces are only measured (band indices, bbox,
    area), and fitting shapes send no geometry at all. With ``empty`` an area without
    any sheet keeps one row with ``num`` 0. Of an area in strips, each strip is numbered
    alone, and the pieces keep ``strip`` and ``strips``.
    """
    w, h = step_columns(layout)
    over = F.col("oversized")
    cy = (F.col("ymin") + F.col("ymax")) / 2
    area = F.col("area") if "area" in sized.columns else F.when(~over, G.area("geom"))
    geom = F.col("geom") if geometry else F.when(over, F.col("geom"))
    in_parts = "strips" in sized.columns
    n = F.col("n_rows")
    edges = F.transform(F.sequence("strip", F.col("strip") + F.col("strip_rows")), lambda k: band_edge(cy, k, n, h)) \
        if in_parts else _edges(cy, n, h)
    ready = sized.select("perimeter_id", *keep, *(["strip", "strips"] if in_parts else []), geom.alias("geom"),
                         F.when(over, edges).alias("edges"), w.alias("step_w"),
                         "xmin", "ymin", "xmax", "ymax", area.alias("area"))
    pieces = cut_sheets(ready, geometry, empty)
    return pieces.withColumn("band_row", F.col("band_row") + F.col("strip")) if in_parts else pieces


def area_sheets(perimeters: DataFrame, layout: Layout = DEFAULT, keep: tuple = (),
                keys: tuple = ("perimeter_id",), layouts: list | None = None, geometry: bool = False) -> DataFrame:
    """One row per accepted area (and group ``keys``): its ``sheets`` (0 when none) and
    the summed area of its sheets, with ``keep`` columns, from one read of the layer.
    With ``geometry`` the pieces are built as for the grid, and their own areas summed."""
    carried = [k for k in keys if k != "perimeter_id"] + [c for c in keep if c not in keys]
    shapes = ranged_shapes(perimeters, layout, carried, None, layouts, strips=layouts is None)
    pieces = cut_shapes(shapes, layout, carried, geometry=geometry, empty=True)
    real = F.col("num") > 0
    area = G.area("geom") if geometry else F.col("area")
    return pieces.groupBy(*keys, *[c for c in keep if c not in keys]).agg(
        F.count(F.when(real, 1)).alias("sheets"),
        F.coalesce(F.sum(F.when(real, area)), F.lit(0.0)).alias("area_sheets"))


def sheet_pieces(perimeters: DataFrame, layout: Layout = DEFAULT, keep: tuple = (),
                 geometry: bool = True, partitions: int | None = None, layouts: list | None = None,
                 strips: bool = False) -> DataFrame:
    """The non-empty pieces of accepted perimeters, numbered 1..N per area (per strip with ``strips``)."""
    keep = list(keep)
    shapes = ranged_shapes(perimeters, layout, keep, partitions, layouts, strips)
    return cut_shapes(shapes, PER_ROW if layouts is not None else layout, keep, geometry)


_LOW33 = (1 << 33) - 1


def with_gid(numbered: DataFrame, group: str | None = None) -> DataFrame:
    """Adds ``gid`` 1..total in (perimeter_id, num) order, dense across the whole table
    (or within each value of ``group``). Rows must be range-partitioned by area id
    (then group), so that each group's ids ascend from partition to partition.

    Rows are sorted inside their range partitions and materialised in the checkpoint
    folder, so partition ids and positions are stable; the per-partition counts (one
    row per partition and group) give each partition its offset. Areas in strips get their
    ``num`` and ``sheet_count`` here too, from the first and the last of their ``gid``.
    """
    in_parts = "strips" in numbered.columns
    order = ([group] if group else []) + ["perimeter_id"] + (["strip"] if in_parts else []) + ["num"]
    rid = F.monotonically_increasing_id()
    placed = cut_lineage(numbered.sortWithinPartitions(*order).withColumn("_rid", rid))
    part = F.shiftright("_rid", 33)
    g = F.col(group) if group else F.lit("")
    large = F.when(F.col("strips") > 1, F.col("perimeter_id")) if in_parts else F.lit(None)
    rows = placed.groupBy(part.alias("p"), g.alias("g"), large.alias("area")).agg(
        F.count("*").alias("n"), F.min("_rid").alias("first")).collect()
    totals = {}
    offsets = {}
    spread = {}  # the first gid and the number of sheets of each area in strips
    for (group_value, p), own in groupby(sorted(rows, key=lambda r: (r["g"], r["p"])), key=lambda r: (r["g"], r["p"])):
        own = list(own)
        # a group's rows in partition p sit after its rows in earlier partitions
        of_group = offsets.setdefault(group_value, [])
        of_group.extend([0] * (p + 1 - len(of_group)))
        of_group[p] = totals.get(group_value, 0) - (min(r["first"] for r in own) & _LOW33)
        totals[group_value] = totals.get(group_value, 0) + sum(r["n"] for r in own)
        for r in own:
            if r["area"] is not None:
                first, n = spread.get(r["area"], (of_group[p] + (r["first"] & _LOW33) + 1, 0))
                spread[r["area"]] = first, n + r["n"]
    offset = F.lit(0).cast("long")
    if offsets:
        # one array per group, indexed by partition
        table = F.create_map(*[x for gv, of_group in offsets.items() for x in (
            F.lit(gv), F.array(*[F.lit(o).cast("long") for o in of_group]))])
        offset = F.get(table[g], part.cast("int"))
    gid = offset + F.col("_rid").bitwiseAND(F.lit(_LOW33)) + 1
    placed = placed.withColumn("gid", gid).drop("_rid", "strip", "strips")
    if not spread:
        return placed
    # one row for each area of over STRIP expected sheets
    areas = placed.sparkSession.createDataFrame([(a, *s) for a, s in spread.items()], "_area string, _first long, _n long")
    return placed.join(F.broadcast(areas), F.col("perimeter_id") == F.col("_area"), "left").withColumns({
        "num": F.coalesce(F.col("gid") - F.col("_first") + 1, "num"),
        "sheet_count": F.coalesce("_n", "sheet_count")}).drop("_area", "_first", "_n")


def sheet_grid(perimeters: DataFrame, layout: Layout = DEFAULT, keep: tuple = (),
               partitions: int | None = None, gid: bool = True, geometry: bool = True,
               group: str | None = None, counts: bool = False, layouts: list | None = None) -> DataFrame:
    """Numbered sheets of accepted perimeters: gid, perimeter_id, num, band indices,
    bbox, area and the piece geometry, plus ``keep`` columns (and ``sheet_count`` with
    ``counts``). Rows come range-partitioned and sorted by (perimeter_id, num), the
    stored order of the grid. Without ``geometry`` the pieces are measured but not
    built, and ``geom`` is left out. With ``group`` (a ``keep`` column such as a layout
    id) areas are told apart by group too, and ``gid`` restarts in each group. With
    ``layouts``, every shape is cut under each listed layout, grouped by ``layout_id``."""
    # without gid the pieces are numbered inside the cut alone, which sees whole areas only
    pieces = sheet_pieces(perimeters, layout, keep, geometry, partitions, layouts, strips=gid and group is None)
    if gid:
        pieces = with_gid(pieces, group)
    cols = [c for c in GRID_COLUMNS if (gid or c != "gid") and (geometry or c != "geom")]
    out = pieces.select(*cols[:2], *keep, *cols[2:], *(["sheet_count"] if counts else []))
    srid = perimeters.schema["geom"].metadata.get("srid")
    if geometry and srid is not None:
        # pieces stay in the projection of the shapes they were cut from
        out = out.withMetadata("geom", {"srid": srid})
    return out
