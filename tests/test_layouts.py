from pyspark.sql import functions as F

from mapsheets.plans.grids import layouts_grid, region_grid, usable_layouts
from tests.compare import same_rows

COLS = ["perimeter_id", "num", "band_row", "band_col", "xmin", "ymin", "xmax", "ymax", "area"]


def test_usable_layouts_are_checked(spark, data_dir):
    ids = [lid for lid, _ in usable_layouts(spark, f"{data_dir}/sf0.01")]
    assert "a4_paysage_25k" in ids and "a4_paysage_2500" in ids
    # a full overlap, a negative overlap and a missing or zero scale are refused
    assert not {"recouvrement_total", "recouvrement_negatif", "echelle_absente", "echelle_nulle"} & set(ids)


def test_one_pass_over_layouts_equals_one_grid_per_layout(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    together = layouts_grid(spark, folder, "28").cache()
    for layout_id, layout in usable_layouts(spark, folder):
        alone = region_grid(spark, folder, "28", layout=layout, gid=True).select("gid", *COLS)
        mine = together.where(F.col("layout_id") == layout_id).select("gid", *COLS)
        ok, why = same_rows([tuple(r) for r in mine.collect()], [tuple(r) for r in alone.collect()])
        assert ok, (layout_id, why)
    together.unpersist()
