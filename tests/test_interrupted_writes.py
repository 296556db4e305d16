"""A stop at any point of a refresh loses no lines once the batch runs again."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from panelcast.plans import incremental
from panelcast.plans.master import build_master
from panelcast.streaming import monthly_totals


def _inputs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lines = spark.read.parquet(f"{folder}/slaughter_rows.parquet")
    return (lines, spark.read.parquet(f"{folder}/establishments.parquet"),
            spark.read.parquet(f"{folder}/fertilizer_registry.parquet"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("lose_months", [False, True])
def test_refresh_resumes_after_a_stop(spark, monkeypatch, lose_months):
    lines, est, fert = _inputs(spark)
    store = tempfile.mkdtemp(prefix="refresh-")
    cut = F.lit("2020-01-01").cast("timestamp_ntz")
    incremental.initialise(spark, store, lines.where(F.col("loaded_at") < cut), est, fert)
    batch = lines.where(F.col("loaded_at") >= cut)

    def stop(df, path, column):
        if lose_months:  # old months deleted, new ones not yet in place
            for (month,) in df.select(column).distinct().collect():
                shutil.rmtree(f"{path}/{column}={month}", ignore_errors=True)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(incremental, "replace_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.refresh(spark, store, batch, est, fert)
    expected = _rows(build_master(lines, est, fert))
    assert _rows(incremental.refresh(spark, store, batch, est, fert)) == expected
    assert _rows(incremental.refresh(spark, store, batch, est, fert)) == expected


def test_refresh_rewrites_only_the_months_of_the_batch(spark):
    lines, est, fert = _inputs(spark)
    store = tempfile.mkdtemp(prefix="refresh-")
    incremental.initialise(spark, store, lines, est, fert)
    before = {d: sorted(os.listdir(f"{store}/panel/{d}")) for d in os.listdir(f"{store}/panel")
              if d.startswith("data=")}
    one = lines.where(F.col("line_id") == lines.agg(F.min("line_id")).first()[0])
    incremental.refresh(spark, store, one, est, fert)
    changed = [d for d, files in before.items() if sorted(os.listdir(f"{store}/panel/{d}")) != files]
    assert len(changed) <= 1
    with pytest.raises(ValueError, match="already holds"):
        incremental.initialise(spark, store, one, est, fert)


def test_stream_batch_replayed_after_a_stop_counts_once(spark, monkeypatch):
    lines, _, _ = _inputs(spark)
    parts = [lines.where(F.col("line_id") % 2 == i) for i in (0, 1)]
    whole, stopped = (tempfile.mkdtemp(prefix="stream-") for _ in range(2))
    monthly_totals.apply_batch(spark, lines, whole)
    monthly_totals.apply_batch(spark, parts[0], stopped)

    def stop(df, path, column):
        shutil.rmtree(path)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(monthly_totals, "replace_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            monthly_totals.apply_batch(spark, parts[1], stopped)
    for part in (parts[1], parts[0]):
        monthly_totals.apply_batch(spark, part, stopped)
    assert _rows(monthly_totals.read_totals(spark, stopped)) == \
        _rows(monthly_totals.read_totals(spark, whole))
