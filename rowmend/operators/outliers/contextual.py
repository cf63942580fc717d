"""Contextual outlier detection using the residuals of a least squares regression."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmend.functions.columns import column, quoted
from rowmend.scaling.scratch import checkpoint


def contextual_outliers(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    num_std_devs: float = 3.0,
    min_threshold: float = 1.0,
) -> DataFrame:
    """Add the ``expected`` target value and a ``verdict``: low, high or normal.

    A row is low or high if its absolute residual exceeds both ``num_std_devs`` times the RMSE
    and ``min_threshold``. The regression is fitted from means and covariances alone.
    """
    df = checkpoint(df)
    columns = [quoted(name) for name in (*features, target)]
    cov_expr = F.array(
        *[F.array(*[F.covar_pop(a, b) for b in columns]) for a in columns]
    )
    moments = df.agg(F.array(*map(F.avg, columns)), cov_expr).first()
    means, cov = (np.nan_to_num(np.array(moment, dtype=float)) for moment in moments)
    # The minimum-norm solution gives correct fitted values even for constant or collinear columns.
    coefficients = np.linalg.lstsq(cov[:-1, :-1], cov[:-1, -1], rcond=1e-12)[0]
    threshold = max(
        num_std_devs * math.sqrt(max(cov[-1, -1] - coefficients @ cov[:-1, -1], 0)),
        min_threshold,
    )

    expected = F.lit(float(means[-1]))
    for name, mean, coefficient in zip(features, means.tolist(), coefficients.tolist()):
        expected += (column(name) - mean) * coefficient
    residual = column(target) - F.col("expected")
    verdict = (
        F.when(residual < -threshold, "low")
        .when(residual > threshold, "high")
        .otherwise("normal")
    )
    return df.withColumn("expected", expected).withColumn("verdict", verdict)
