"""Training and scoring rows of day-ahead models fit together."""

import os

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from gridspark.plans import ingest


def test_a_model_fitted_on_training_rows_scores_the_next_day(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    training, ahead = ingest.training_table(spark, data_dir).cache(), ingest.forecast_table(spark, data_dir).cache()
    assert ahead.columns == [c for c in training.columns if c != "demand_mw"]
    hours = {r.hour for r in training.select("hour").distinct().collect()}
    assert hours == set(range(24))
    last = {r.series_id: r.last for r in ingest.demand_hourly(spark, data_dir).groupBy("series_id").agg(F.max("ts").alias("last")).collect()}
    for row in ahead.groupBy("site_id").agg(F.count("*").alias("n"), F.min("ts").alias("first")).collect():
        assert row.n == 24 and (row.first - last[row.site_id]).total_seconds() == 3600
    inputs = VectorAssembler(inputCols=[c for c in ahead.columns if c not in ("site_id", "ts")], outputCol="inputs", handleInvalid="skip")
    model = LinearRegression(featuresCol="inputs", labelCol="demand_mw", regParam=0.1).fit(inputs.transform(training))
    scored = model.transform(inputs.transform(ahead))
    assert scored.count() > 0 and scored.where(F.isnan("prediction")).count() == 0
    day_before = training.agg(F.sqrt(F.avg((F.col("demand_mw") - F.col("demand_lag_24h")) ** 2))).first()[0]
    assert model.summary.rootMeanSquaredError < day_before
