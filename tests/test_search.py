"""Candidate scoring agrees with the leaderboard on the shared candidates; generations only add."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltcast.operators.prepare import read_prepared_series


@pytest.fixture(scope="module")
def prepared(spark, sf_small):
    return read_prepared_series(spark, sf_small).cache()


def test_pearson_is_null_for_constant_forecasts(spark):
    from voltcast.functions import metrics as M
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "a double, p double")
    assert df.agg(M.pearson(F.col("a"), F.col("p")).alias("r")).first().r is None
    df2 = spark.createDataFrame([(1.0, 2.0), (2.0, 4.5), (3.0, 5.0), (None, 1.0)], "a double, p double")
    want = np.corrcoef([1.0, 2.0, 3.0], [2.0, 4.5, 5.0])[0, 1]
    assert math.isclose(df2.agg(M.pearson(F.col("a"), F.col("p")).alias("r")).first().r, want, rel_tol=1e-12)
