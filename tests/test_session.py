from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from gridspark.session import shared_dir, prepare


def test_a_cluster_has_to_name_the_shared_folder():
    spark = MagicMock()
    spark.conf.get.return_value = spark.sparkContext.getConf.return_value.get.return_value = None
    spark.sparkContext.master = "spark://host:7077"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(spark)


def test_wide_rows_reach_python_in_small_batches(spark):
    rows = spark.range(0, 100, 1, 1).selectExpr("array_repeat(1.0d, 50000) v")
    sizes = rows.mapInPandas(lambda batches: (b.assign(n=len(b))[["n"]].head(1) for b in batches), "n long").collect()
    assert sum(r.n for r in sizes) == 100
    assert max(r.n for r in sizes) < 60


def test_tasks_are_small_unless_the_session_says_otherwise(spark):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    assert spark.conf.get(key) == "8m"
    spark.conf.set(key, "32m")
    prepare(spark)
    assert spark.conf.get(key) == "32m"
    spark.conf.set(key, "8m")


def test_tasks_do_not_grow_with_the_input(spark):
    rows = spark.range(6_000_000).selectExpr("id", "xxhash64(id) a", "xxhash64(id, 1) b").repartition("id")
    tasks = rows.groupBy(F.spark_partition_id()).agg(F.max("id"), F.max("a"), F.max("b")).collect()
    assert len(tasks) > int(spark.conf.get("spark.sql.shuffle.partitions"))
