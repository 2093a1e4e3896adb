"""Linear regression model for forecasting a sensor's next temperature.

The features are the previous temperature (``x``) and the three-reading mean minus that temperature
(``z``). The target is the change to the next temperature (``y``). These are far less correlated
than the raw temperatures, which keeps the normal equations well conditioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.functions.times import DAY_S, MICROS_PER_SECOND
from thermolake.operators.timeline import Timeline, in_event_order, drop_context_rows

# Floating-point tolerances for detecting a constant feature (variance relative to the mean squared
# temperature) and collinear features (fraction of variance unexplained by the other feature).
NOISE_VARIANCE = 1e-26
NOISE_SHARE = 1e-10


def next_temperature_model(
    readings: DataFrame, test_period_s: int = DAY_S
) -> DataFrame:
    """Fit ``next = intercept + weight_last * last + weight_avg * mean of the last three``.

    Readings that arrived in the final ``test_period_s`` are held out to compare the RMSE with a
    naive baseline that repeats the last temperature. The fit and both errors are derived from
    means and covariances, so the examples are aggregated once and never stored. Returns one row;
    the coefficients are null if there is no unique least-squares solution.
    """
    arrived_us = F.unix_micros("arrived_at")
    row_count, last_arrival_us = readings.agg(F.count("*"), F.max(arrived_us)).first()
    is_held_out = (
        arrived_us > (last_arrival_us or 0) - test_period_s * MICROS_PER_SECOND
    )
    moments = (
        _build_examples(in_event_order(readings, row_count))
        .groupBy(is_held_out.alias("held_out"))
        .agg(_moments_struct().alias("moments"))
        .agg(
            F.max(F.when(~F.col("held_out"), F.col("moments"))).alias("train"),
            F.max(F.when(F.col("held_out"), F.col("moments"))).alias("test"),
        )
    )
    return _evaluate_fit(_fit_least_squares(moments))


def _build_examples(timeline: Timeline) -> DataFrame:
    slices = timeline.cut(lookback=3)
    lag1, lag2, lag3 = (
        F.lag("temperature", offset).over(slices.window) for offset in (1, 2, 3)
    )
    features = {
        "x": lag1,
        "z": ((lag2 - lag1) + (lag3 - lag1)) / 3,
        "y": F.col("temperature") - lag1,
    }
    return drop_context_rows(slices.rows.withColumns(features)).where(F.isnotnull("z"))


def _moments_struct() -> Column:
    """Build a struct of the example count, variable means and pairwise covariances."""
    means = (F.avg(name).alias(name) for name in "xzy")
    covariances = (
        F.covar_pop(*pair).alias(pair) for pair in ("xx", "zz", "yy", "xz", "xy", "zy")
    )
    return F.struct(F.count("*").alias("n"), *means, *covariances)


def _fit_least_squares(moments: DataFrame) -> DataFrame:
    """Add the least-squares fit ``y = intercept + a * x + b * z`` from the training moments."""
    train = F.col("train")
    determinant = train.xx * train.zz - train.xz**2
    has_variance = F.least(train.xx, train.zz) > NOISE_VARIANCE * (
        train.x**2 + train.xx
    )
    is_full_rank = has_variance & (determinant > NOISE_SHARE * train.xx * train.zz)
    slopes = {
        "a": F.when(
            is_full_rank, (train.xy * train.zz - train.zy * train.xz) / determinant
        ),
        "b": F.when(
            is_full_rank, (train.zy * train.xx - train.xy * train.xz) / determinant
        ),
    }
    intercept = train.y - F.col("a") * train.x - F.col("b") * train.z
    return moments.withColumns(slopes).withColumn("intercept", intercept)


def _evaluate_fit(fit: DataFrame) -> DataFrame:
    """Return the example counts, coefficients and test RMSE of the model and the naive baseline.

    The mean squared error is computed as the error variance plus the squared mean error.
    """
    test, a, b = F.col("test"), F.col("a"), F.col("b")
    mean_error = test.y - F.col("intercept") - a * test.x - b * test.z
    fitted_variance = a**2 * test.xx + b**2 * test.zz + 2 * a * b * test.xz
    error_variance = test.yy + fitted_variance - 2 * (a * test.xy + b * test.zy)
    return fit.select(
        F.coalesce("train.n", F.lit(0)).alias("train_count"),
        F.coalesce("test.n", F.lit(0)).alias("test_count"),
        "intercept",
        (1 + a - b).alias("weight_last"),
        b.alias("weight_avg"),
        F.sqrt(F.abs(error_variance) + mean_error**2).alias("test_rmse"),
        F.sqrt(test.yy + test.y**2).alias("naive_rmse"),
    )
