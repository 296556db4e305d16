"""Trees exported from stored MLlib models score exactly like the JVM models."""

import os
import tempfile

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from panelcast.models import trees as tr


def _data(spark, n=200, seed=0):
    import datetime as dt

    rng = np.random.default_rng(seed)
    rows = [("S", "C", dt.date(2000, 1, 1) + dt.timedelta(days=i), float(a), float(b),
             float(3 * a - b + rng.normal()))
            for i, (a, b) in enumerate(rng.normal(size=(n, 2)))]
    return spark.createDataFrame(rows, "uf string, especie_normalizada string, data date, "
                                       "a double, b double, quantidade_cabecas double")


def test_gbt_export_matches_transform(spark):
    df = _data(spark)
    va = VectorAssembler(inputCols=["a", "b"], outputCol="features")
    model = Pipeline(stages=[va, GBTRegressor(labelCol="quantidade_cabecas", maxIter=5,
                                              maxDepth=3, seed=1)]).fit(df)
    path = os.path.join(tempfile.mkdtemp(prefix="gbt-"), "m")
    model.stages[-1].write().overwrite().save(path)
    trees, weights = tr.load_ensemble(spark, path)
    rows = model.transform(df).select("a", "b", "prediction").collect()
    X = np.array([[r["a"], r["b"]] for r in rows])
    got = tr.predict_ensemble(trees, weights, X)
    assert np.allclose(got, [r["prediction"] for r in rows], rtol=0, atol=1e-9)
