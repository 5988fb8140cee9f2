import pytest


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Small inputs keep all their shuffle partitions, as large ones do, so that steps that carry
    state from one partition to the next are tested."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)
