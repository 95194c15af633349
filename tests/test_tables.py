import pytest
from pyspark.sql import functions as F

from mapsheets.sources.sinks import current_version, read_grid, replace_table


def test_readers_keep_the_old_table_until_the_new_one_is_complete(spark):
    old = replace_table(spark.range(5), "test_replaced")
    broken = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        replace_table(broken, "test_replaced")
    assert read_grid(spark, "test_replaced").count() == 5
    before = current_version(spark, "test_replaced")
    assert replace_table(read_grid(spark, "test_replaced").where("id < 3"), "test_replaced").count() == 3
    assert read_grid(spark, "test_replaced").count() == 3 and current_version(spark, "test_replaced") != before
    assert old.count() == 5  # whoever reads the old one goes on
