"""Results do not depend on input partitioning or order."""

import os

from pyspark.sql import functions as F

from panelcast.operators import features as ft
from panelcast.operators import splits as sp
from panelcast.operators.clean import current_report_lines
from panelcast.plans.master import build_master


def _odd(spark, name):
    root = os.environ["TEST_DATA_DIR"]
    odd = os.path.join(root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(root, "sf0.001")
    return spark.read.parquet(os.path.join(odd, f"{name}.parquet"))


def _rows(df):
    return sorted(df.collect(), key=lambda r: tuple(str(v) for v in r))


def test_master_and_features_ignore_partitioning(spark):
    lines = _odd(spark, "slaughter_rows")
    est, fert = _odd(spark, "establishments"), _odd(spark, "fertilizer_registry")
    a = build_master(lines, est, fert)
    b = build_master(lines.repartition(7).orderBy(F.rand(3)), est.repartition(3), fert.repartition(5))
    assert _rows(a) == _rows(b)
    assert _rows(ft.feature_table(a)) == _rows(ft.feature_table(b.repartition(11)))
    assert _rows(sp.split_by_fraction(a.select("uf", "especie_normalizada", "data"))) == \
        _rows(sp.split_by_fraction(b.select("uf", "especie_normalizada", "data").repartition(4)))


def test_current_lines_ignore_batch_order(spark):
    lines = _odd(spark, "slaughter_rows")
    first, second = lines.where("line_id % 2 = 0"), lines.where("line_id % 2 = 1")
    forward = current_report_lines(current_report_lines(first).unionByName(second))
    backward = current_report_lines(current_report_lines(second).unionByName(first))
    assert _rows(forward) == _rows(backward) == _rows(current_report_lines(lines))
