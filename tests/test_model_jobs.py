"""The forecasting jobs over the landed tables: what they return, store and report."""

import os

import numpy as np
import pytest

from gridspark.plans import models

KEYS = ["site_id", "origin", "step"]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def multiscale(spark, folder):
    return models.multiscale_forecast(spark, folder).toPandas()


def test_scaled_predictions_map_back_to_the_forecast(spark, folder, multiscale):
    back = models.inverse_scale(spark, folder).toPandas().merge(multiscale, on=KEYS)
    assert len(back) == len(multiscale) > 0
    assert np.allclose(back.predicted_mw_x, back.predicted_mw_y)
    assert back.scaled_prediction.abs().median() < 3


def test_stored_model_scores_all_windows_as_the_fitted_one(spark, folder, multiscale):
    stored = models.model_store(spark, folder).toPandas()
    assert set(stored["scale"]) == {1, 2, 4, 8, 24} and set(stored.step) == set(range(1, 25)) and (stored.input_length == 168).all()
    out = models.batch_predict(spark, folder).toPandas()
    both = out[out.method == "model"].merge(multiscale, on=KEYS)
    assert len(both) == len(multiscale) and np.allclose(both.predicted_mw_x, both.predicted_mw_y)
    latest = models.batch_predict(spark, folder, "latest").toPandas()
    assert set(latest.site_id) == set(out.site_id) and (latest.groupby("site_id").size() == 24).all()


def test_losses_and_metrics_follow_from_the_forecasts(spark, folder, multiscale):
    loss = models.validation_losses(spark, folder).toPandas().iloc[0]
    assert np.isclose(loss.rmse**2, loss.mse) and loss.mae <= loss.rmse and loss.r2 < 1 and loss.train_huber > 0
    metrics = models.train_and_evaluate(spark, folder).toPandas()
    assert set(metrics.model) == {"multiscale", "multivariate", "ensemble"}
    mae = (multiscale.predicted_mw - multiscale.actual_mw).abs().groupby(multiscale.site_id).mean()
    reported = metrics[metrics.model == "multiscale"].set_index("series_id").mae
    assert np.allclose(reported.sort_index(), mae.sort_index())
    assert metrics.ensemble_weight.between(0, 1).all()


def test_hybrid_blends_both_stages(spark, folder):
    out = models.hybrid_forecast(spark, folder).toPandas()
    weight = models.HYBRID_FIRST_STAGE_WEIGHT
    assert np.allclose(out.predicted_mw, weight * out.first_stage_mw + (1 - weight) * out.second_stage_mw)
    first = models.multivariate_forecast(spark, folder).toPandas().merge(out, on=KEYS)
    assert len(first) == len(out) and np.allclose(first.predicted_mw_x, first.first_stage_mw)


def test_importance_shares(spark, folder):
    out = models.driver_importance(spark, folder).toPandas()
    assert set(out.variable) == {"demand", "temperature_2m", "relative_humidity", "wind_speed_10m"}
    assert np.isclose(out.importance.sum(), 1) and (out.importance >= 0).all()
    assert list(out["rank"]) == [1, 2, 3, 4] and out.importance.is_monotonic_decreasing


def test_weather_forecasts_beat_the_day_before(spark, data_root):
    # The smallest tables have some seven test origins, too few to compare errors.
    folder = os.path.join(data_root, "sf0.01")
    out = models.weather_forecast_model(spark, folder).toPandas()
    assert np.isfinite(out.predicted).all() and not out.duplicated(["measure", *KEYS]).any()
    hours = models.weather_first_per_hour(spark, folder).toPandas().sort_values(["site_id", "ts"])
    hours["row"] = hours.groupby("site_id").cumcount()
    rows = out.merge(hours[["site_id", "ts", "row"]], left_on=["site_id", "origin"], right_on=["site_id", "ts"])
    rows["row"] += rows.step - 24
    for measure, part in rows.groupby("measure"):
        both = part.merge(hours[["site_id", "row", measure]], on=["site_id", "row"])
        assert len(both) == len(part)
        assert (both.predicted - both.actual).abs().mean() < (both[measure] - both.actual).abs().mean()
