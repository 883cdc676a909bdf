"""Tables by name and by folder: re-pointed names, heavy days, warmed tables."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from encore.operators.layout import warm_cache
from encore.sources.tables import register_table, write_partitioned


def test_a_registered_name_is_pointed_at_new_files(spark, tmp_path):
    name = f"repointed_{tmp_path.name.replace('-', '_')}"
    spark.range(3).write.parquet(str(tmp_path / "a"))
    spark.range(5).write.parquet(str(tmp_path / "b"))
    spark.range(7).select(F.col("id").cast("string").alias("text")).write.parquet(str(tmp_path / "c"))
    register_table(spark, name, str(tmp_path / "a"), comment="first", properties={"quality": "silver"})
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('kept' = 'yes')")
    assert spark.table(name).count() == 3
    register_table(spark, name, str(tmp_path / "b"), comment="reader's", properties={"quality": "gold"})
    assert spark.table(name).count() == 5
    about = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    assert about["kept"] == "yes" and about["quality"] == "gold"  # the table was never dropped
    assert spark.catalog.getTable(name).description == "reader's"
    register_table(spark, name, str(tmp_path / "c"))
    assert spark.table(name).columns == ["text"] and spark.table(name).count() == 7


def test_a_managed_table_is_not_replaced(spark, tmp_path):
    name = f"managed_{tmp_path.name.replace('-', '_')}"
    spark.range(3).write.parquet(str(tmp_path / "a"))
    spark.range(2).write.saveAsTable(name)
    with pytest.raises(ValueError, match="managed"):
        register_table(spark, name, str(tmp_path / "a"))
    assert spark.table(name).count() == 2


def test_a_heavy_day_is_written_by_several_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "200k")
    try:
        rows = spark.range(0, 300_000, 1, 8).select(
            F.when(F.col("id") % 100 == 0, F.lit(None)).when(F.col("id") % 10 == 0, "2017-01-02").otherwise("2017-01-01")
            .cast("date").alias("day"), F.xxhash64("id").alias("value"))
        path = write_partitioned(rows, str(tmp_path / "days"), ["day"])
    finally:
        spark.conf.set(size, before)
    assert len(glob.glob(f"{path}/day=2017-01-01/*.parquet")) > 3
    assert len(glob.glob(f"{path}/day=__HIVE_DEFAULT_PARTITION__/*.parquet")) == 1
    assert spark.read.parquet(path).select("day", "value").exceptAll(rows).isEmpty()
    assert spark.read.parquet(path).count() == 300_000


def test_warmed_tables_are_cached_and_counted(spark):
    spark.range(4).createOrReplaceTempView("warmed_rows")
    try:
        assert [tuple(r) for r in warm_cache(spark, ["warmed_rows"]).collect()] == [("warmed_rows", 4, True)]
    finally:
        spark.catalog.uncacheTable("warmed_rows")
