"""Streaming jobs resume from their checkpoint and apply late and corrected rows across restarts."""

import os
import tempfile

import duckdb
import pyarrow.parquet as pq

from gridspark.plans.sql import load
from gridspark.streaming.forecast_accuracy import forecast_accuracy_stream
from tests.compare import assert_same_rows


def _land_in_two_parts(src_dir: str, dest: str, table: str, order: str) -> tuple[str, str]:
    """Split a landed table by arrival order into two files under ``dest/table.parquet/``."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet")).sort_by(order)
    folder = os.path.join(dest, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    cut = int(t.num_rows * 0.6)
    first, second = os.path.join(folder, "part-0.parquet"), os.path.join(folder, "part-1.parquet")
    pq.write_table(t.slice(0, cut), first)
    return second, t.slice(cut)


def _duck(dest: str):
    con = duckdb.connect()
    for t in ("demand_readings", "submitted_forecasts"):
        if os.path.isdir(os.path.join(dest, f"{t}.parquet")):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{dest}/{t}.parquet/*.parquet')")
    return con


def test_accuracy_stream_resumes(spark, data_root):
    dest = tempfile.mkdtemp(prefix="landed-")
    src = os.path.join(data_root, "odd")
    second_r, rest_r = _land_in_two_parts(src, dest, "demand_readings", "received_at")
    second_f, rest_f = _land_in_two_parts(src, dest, "submitted_forecasts", "issued_at")
    forecast_accuracy_stream(spark, dest).count()
    pq.write_table(rest_r, second_r)
    pq.write_table(rest_f, second_f)
    result = forecast_accuracy_stream(spark, dest).toPandas()
    expected = _duck(dest).execute(load("forecast_metrics")).df()
    assert_same_rows(result, expected, ["series_id", "model"])
