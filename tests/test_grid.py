import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapsheets.layout import DEFAULT, Layout
from mapsheets.operators import grid as G
from mapsheets.operators.validate import accepted, set_aside
from mapsheets.schema import GEOM
from tests.jobs import job
from tests.shapes import CASES, as_rows, box, reversed_rings, shifted

SCHEMA = T.StructType([T.StructField("perimeter_id", T.StringType()), T.StructField("name", T.StringType()),
                       T.StructField("geom", GEOM)])


@pytest.fixture(scope="module")
def hand(spark):
    rows = []
    for i, (name, (mp, _, _)) in enumerate(sorted(CASES.items())):
        rows.append((f"{i:05d}", name, as_rows(mp)))
        rows.append((f"S{i:04d}", name, as_rows(reversed_rings(shifted(mp)))))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def hand_grid(hand):
    return G.sheet_grid(hand, DEFAULT, keep=("name",)).drop("geom").toPandas()


def test_cells_and_areas(hand_grid):
    for name, (_, cells, area) in CASES.items():
        for prefix in ("0", "S"):
            part = hand_grid[(hand_grid.name == name) & hand_grid.perimeter_id.str.startswith(prefix)]
            part = part.sort_values("num")
            assert list(zip(part.band_row, part.band_col)) == cells, name
            assert list(part.num) == list(range(1, len(cells) + 1))
            assert part.area.sum() == pytest.approx(area, rel=1e-9)


def test_gid_is_dense_in_id_then_num_order(hand_grid):
    ordered = hand_grid.sort_values(["perimeter_id", "num"])
    assert list(ordered.gid) == list(range(1, len(hand_grid) + 1))


def test_gid_does_not_depend_on_partitioning(spark, hand):
    a = G.sheet_grid(hand, DEFAULT, partitions=1).select("gid", "perimeter_id", "num").toPandas()
    b = G.sheet_grid(hand.repartition(5), DEFAULT, partitions=7).select("gid", "perimeter_id", "num").toPandas()
    key = ["perimeter_id", "num"]
    assert a.sort_values(key).values.tolist() == b.sort_values(key).values.tolist()


def test_fitting_area_is_untouched(spark, hand):
    small = hand.where((F.col("name") == "small") & F.col("perimeter_id").startswith("0"))
    got = G.sheet_grid(small, DEFAULT).collect()
    src = small.collect()[0]
    assert len(got) == 1 and got[0]["geom"] == src["geom"]


def test_fractional_layout_uses_true_division(spark):
    layout = Layout(227, 173.125, 10, 2500)
    assert layout.step_w == 542.5 and layout.step_h == 407.8125
    df = spark.createDataFrame([("a", None, as_rows([[box(0, 0, 1000, 300)]]))], SCHEMA)
    got = G.sheet_grid(df, layout).orderBy("num").collect()
    # two columns of 542.5 m centred on x = 500: the cut falls at x = 500
    assert [(r["xmin"], r["xmax"]) for r in got] == [(0.0, 500.0), (500.0, 1000.0)]


def test_unusable_layout_is_rejected():
    with pytest.raises(ValueError):
        Layout(227, 173.125, 227, 25000)
    with pytest.raises(ValueError):
        Layout(227, 173.125, 10, 0)


def test_set_aside_reasons(spark):
    good = as_rows([[box(0, 0, 10, 10)]])
    rows = [(1, "a", good), (2, "b", good), (3, "b", good), (4, None, good), (5, "c", None), (6, "d", []),
            (7, "B", good)]
    df = spark.createDataFrame(rows, "gid long, perimeter_id string, geom " + GEOM.simpleString())
    reasons = {r["gid"]: r["reason"] for r in set_aside(df).collect()}
    assert reasons == {2: "repeated_id", 3: "repeated_id", 4: "null_id", 5: "null_geom", 6: "empty_geom"}
    assert sorted(r["gid"] for r in accepted(df).collect()) == [1, 7]


def test_bands_share_their_edges(spark, hand):
    sized = G.size_up(hand, DEFAULT)
    bands = G.row_bands(sized, DEFAULT).toPandas().sort_values(["perimeter_id", "band_row"])
    for _, g in bands.groupby("perimeter_id"):
        assert list(g.ymax)[:-1] == list(g.ymin)[1:]
        assert (g.ymax - g.ymin).round(9).eq(DEFAULT.step_h).all()


def test_plan_has_one_shuffle_and_no_row_udf(hand):
    plan = G.sheet_grid(hand, DEFAULT, gid=False)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    assert plan.count("Exchange ") == 1
    # the layer is read once: fitting and cut shapes go down one chain, with no union
    assert "Union" not in plan
    assert plan.count("Scan ExistingRDD") + plan.count("LocalTableScan") == 1
    # the range partitioning of the shapes is the only shuffle; pieces never move again
    assert "Exchange hashpartitioning" not in plan
    assert "Window" not in plan


def test_projection_is_carried_to_the_pieces(spark):
    from mapsheets.sources.tables import as_perimeters

    df = spark.createDataFrame([("a", "A", as_rows(CASES["wide"][0]))], SCHEMA)
    per = as_perimeters(df, "perimeter_id", "name")
    assert per.schema["geom"].metadata["srid"] == 2154
    assert G.sheet_grid(per, DEFAULT).schema["geom"].metadata["srid"] == 2154


def test_area_sheets_counts_areas_without_sheets(spark):
    # a flat ring (three collinear points) has no area and so no sheet
    flat = [[[{"x": 0.0, "y": 0.0}, {"x": 9000.0, "y": 0.0}, {"x": 18000.0, "y": 0.0}, {"x": 0.0, "y": 0.0}]]]
    rows = [("a", "A", as_rows(CASES["fifteen"][0])), ("b", "B", as_rows(CASES["small"][0])), ("c", "C", flat),
            ("d", "D", as_rows(CASES["islands"][0]))]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["perimeter_id"]: (r["sheets"], r["area_sheets"]) for r in G.area_sheets(df, DEFAULT).collect()}
    assert got == {"a": (15, 216e6), "b": (1, 6e6), "c": (0, 0.0), "d": (2, 2e6)}
    assert G.sheet_grid(df, DEFAULT).count() == 18


def test_read_perimeters_pushes_its_filter(spark, data_dir):
    from mapsheets.sources.tables import read_perimeters

    per = read_perimeters(spark, f"{data_dir}/sf0.01/communes.parquet", "insee_com", "nom_com",
                          where="insee_reg = '28'", extra=("insee_reg",))
    assert per.columns == ["perimeter_id", "name", "geom", "insee_reg"]
    assert {r["insee_reg"] for r in per.select("insee_reg").distinct().collect()} == {"28"}
    plan = per._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(insee_reg,28)" in plan


def test_ranges_hold_equal_work_in_order(spark):
    # made-up ids, with a repeated prefix and mixed lengths; the first tenth makes half of the work
    ids = [f"{i:05d}" for i in range(0, 30_000, 7)] + ["2A004", "2B001", "97109", "200000001"]
    df = spark.createDataFrame([(k, 0, 9.0 if i < len(ids) // 10 else 1.0) for i, k in enumerate(ids)],
                               "perimeter_id string, strip int, work double")
    parts = G.range_by_work(df, 8).select("perimeter_id", F.spark_partition_id().alias("p")).collect()
    assert sorted(r["perimeter_id"] for r in parts) == sorted(ids)
    work, by_part = dict(df.select("perimeter_id", "work").collect()), {}
    for r in parts:
        by_part.setdefault(r["p"], []).append(r["perimeter_id"])
    spans = [(min(v), max(v)) for _, v in sorted(by_part.items())]
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    loads = sorted(sum(work[k] for k in v) for v in by_part.values())
    assert len(loads) == 8 and loads[-1] <= 2 * loads[4]


def test_one_large_area_is_cut_by_many_tasks(spark):
    """A made-up star of about 4,000 sheets and two small squares: the same sheets, spread over all partitions."""
    turn = np.linspace(0, 2 * np.pi, 721)[:-1]
    far = np.where(np.arange(720) % 2, 250_000.0, 120_000.0)
    star = [(float(600_000 + r * np.cos(a)), float(6_500_000 + r * np.sin(a))) for r, a in zip(far.tolist(), turn.tolist())]
    square = [(0.0, 0.0), (9_000.0, 0.0), (9_000.0, 9_000.0), (0.0, 9_000.0)]
    rows = [("b", [[star + star[:1]]], "x"), ("a", [[square + square[:1]]], "x"), ("c", [[square + square[:1]]], "x")]
    areas = spark.createDataFrame(rows, T.StructType([T.StructField("perimeter_id", T.StringType()), T.StructField("geom", GEOM),
                                                      T.StructField("name", T.StringType())]))
    columns = ["perimeter_id", "band_row", "band_col", "num", "sheet_count", "xmin", "ymin", "xmax", "ymax", "area", "geom"]
    whole = G.sheet_grid(areas, gid=False, counts=True).select(columns).orderBy("perimeter_id", "num").collect()
    spread = G.sheet_grid(areas, counts=True, partitions=8)
    assert spread.orderBy("gid").select(columns).collect() == whole and len(whole) > 2000
    assert [r.gid for r in spread.select("gid").orderBy("gid").collect()] == list(range(1, len(whole) + 1))
    shapes = G.cut_shapes(G.ranged_shapes(areas, partitions=8, strips=True), geometry=False)
    loads = sorted(r["count"] for r in shapes.groupBy(F.spark_partition_id()).count().collect())
    assert len(loads) == 8 and loads[-1] <= 2 * loads[4]
    sums = {r.perimeter_id: r.sheets for r in G.area_sheets(areas).collect()}
    assert sums == {"a": 6, "b": len(whole) - 12, "c": 6}



def test_setting_rows_aside_moves_no_geometry(spark, data_dir):
    for name in ("oversize_split", "row_bands", "single_sheet_scale"):
        plan = job(name)(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and "SortMergeJoin" not in plan
