"""Laws the job results obey on the real tables, whatever the data."""

import pytest
from pyspark.sql import functions as F

from tests.jobs import job

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/{SCALE}"


@pytest.fixture(scope="module")
def grid(spark, folder):
    return job("sheet_grid")(spark, folder).drop("geom").toPandas()


def test_grid_numbers_are_dense(grid):
    assert sorted(grid.gid) == list(range(1, len(grid) + 1))
    ordered = grid.sort_values(["perimeter_id", "num"])
    assert list(ordered.gid) == list(range(1, len(grid) + 1))
    for _, g in grid.groupby("perimeter_id"):
        assert sorted(g.num) == list(range(1, len(g) + 1))
        rc = g.sort_values("num")[["band_row", "band_col"]].values.tolist()
        assert rc == sorted(rc)


def test_pieces_fit_their_step(grid):
    assert ((grid.xmax - grid.xmin) <= 5425 + 1e-6).all()
    assert ((grid.ymax - grid.ymin) <= 4078.125 + 1e-6).all()
    assert (grid.area > 0).all()


def test_area_is_conserved(spark, folder):
    rows = job("area_conservation_check")(spark, folder).toPandas()
    cut = rows[rows.sheets > 0]
    assert ((cut.area_sheets - cut.area_in).abs() <= 1e-9 * cut.area_in).all()


def test_ground_lost_in_built_pieces_shows(spark, folder, monkeypatch):
    from mapsheets.operators import grid as G

    whole = G.cut_shapes

    def lossy(sized, layout, keep, geometry=True, empty=False):
        pieces = whole(sized, layout, keep, geometry, empty)
        # the first built piece of each area loses all its ground
        return pieces.withColumn("geom", F.when(F.col("num") != 1, F.col("geom"))) if geometry else pieces

    monkeypatch.setattr(G, "cut_shapes", lossy)
    rows = job("area_conservation_check")(spark, folder).where("sheets > 0 and area_in > 0").toPandas()
    assert len(rows) and (rows.area_sheets < rows.area_in * (1 - 1e-9)).all()


def test_plan_totals_agree(spark, folder, grid):
    plan = job("region_sheet_plan")(spark, folder).toPandas()
    assert plan.sheets.sum() == len(grid)
    national = job("national_sheet_grid")(spark, folder).count()
    assert job("region_sheet_totals")(spark, folder).agg(F.sum("n_sheets")).first()[0] == national
    hist = job("sheet_count_histogram")(spark, folder).toPandas()
    assert (hist.sheets * hist.n_areas).sum() == national


def test_footprints_contain_pieces(spark, folder, grid):
    fp = job("sheet_footprints")(spark, folder).toPandas().merge(grid, on=["perimeter_id", "num"])
    assert ((fp.xmin - fp.fxmin) >= 125 - 1e-6).all() and ((fp.fxmax - fp.xmax) >= 125 - 1e-6).all()
    assert ((fp.ymin - fp.fymin) >= 125 - 1e-6).all() and ((fp.fymax - fp.ymax) >= 125 - 1e-6).all()


def test_clean_pieces_law(spark, folder):
    c = job("clean_pieces")(spark, folder).toPandas()
    bands = job("column_bands")(spark, folder).groupBy("perimeter_id").count().toPandas()
    c = c.merge(bands, on="perimeter_id", how="left").fillna({"count": 0})
    assert (c.sheets == (c.n_rows - c.empty_rows - c.wide_rows) + (c["count"] - c.empty_cells)).all()


def test_locator_marks_one_current_sheet(spark, folder, grid):
    loc = job("sheet_locator")(spark, folder)
    n = grid.groupby("perimeter_id").size()
    assert loc.count() == int((n * n).sum())
    assert loc.where("is_current").count() == len(grid)


def test_labels_match_counts(spark, folder):
    labels = job("sheet_labels")(spark, folder).toPandas()
    counts = job("sheet_counts")(spark, folder).toPandas()
    titles = job("sheet_titles")(spark, folder).toPandas()
    t = labels.merge(counts, on=["perimeter_id", "num"]).merge(titles, on=["perimeter_id", "num"])
    named = t[t.title.notna()]
    assert (named.label == named.title + " (" + named.num.astype(str) + "/" + named.sheet_count.astype(str) + ")").all()
    assert t[t.title.isna()].label.isna().all()
    assert (t.file_name == t.perimeter_id + "_" + t.num.astype(str) + ".pdf").all()


def test_quantiles_are_values_of_their_region(spark, folder):
    rows = job("national_sheet_grid")(spark, folder).groupBy("insee_reg", "perimeter_id").count().toPandas()
    q = job("approx_sheet_quantiles")(spark, folder).toPandas()
    for r in q.itertuples():
        vals = sorted(rows[rows.insee_reg == r.insee_reg]["count"])
        n = len(vals)
        assert r.n_areas == n
        for qq, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - qq * n) <= 0.01 * n + 1 for k in ranks)


def test_stored_grid_reads_back_bit_identical(spark, folder):
    back = job("grid_roundtrip")(spark, folder)
    again = job("sheet_grid")(spark, folder)
    a = sorted((tuple(r) for r in back.collect()), key=lambda t: (t[1], t[2]))
    b = sorted((tuple(r) for r in again.collect()), key=lambda t: (t[1], t[2]))
    assert back.columns == again.columns
    assert a == b


def test_grid_is_stored_in_area_row_column_order(spark, folder):
    import glob

    import pyarrow.parquet as pq

    from mapsheets.session import local_path
    from mapsheets.sources.sinks import current_version

    job("sheet_grid")(spark, folder)
    files = sorted(glob.glob(local_path(current_version(spark, "sheet_grid")) + "/part-*.parquet"))
    keys = []
    for f in files:
        t = pq.read_table(f, columns=["perimeter_id", "band_row", "band_col"])
        keys.extend(zip(*(t.column(c).to_pylist() for c in ("perimeter_id", "band_row", "band_col"))))
    assert keys and keys == sorted(keys, key=lambda k: (k[0].encode(), k[1], k[2]))
