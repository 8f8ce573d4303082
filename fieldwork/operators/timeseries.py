"""Per-series operators: spatial reduction, lag features, ordered splits and ridge fits.

Every series is keyed (for grids, by area), so windows partition by the key
and never run over one global partition. A series holds one row per time step
after the spatial reduction, so a key's window is small even when the grid
below it is large.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILL_VALUE = -32767.0
KELVIN_OFFSET = 273.15

# 20 ridge penalties, log-spaced over [e^-5, e^2].
RIDGE_ALPHAS = [math.exp(-5 + 7 * k / 19) for k in range(20)]


def kelvin_to_celsius(c: F.Column | str) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return c - F.lit(KELVIN_OFFSET)


def mask_fill(c: F.Column | str, fill: float = FILL_VALUE) -> F.Column:
    """Null, NaN and the fill value all become null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c) & (c != F.lit(fill)), c)


def latest_download(df: DataFrame, keys: list[str], value: str, loaded: str) -> DataFrame:
    """One row per key with the value and time of its latest download.

    Each key's candidate rows are compared as ``(loaded, value)`` structs, so
    the pick is a plain partial-plus-final aggregate with no sort.
    """
    best = F.max(F.struct(F.col(loaded).alias("at"), F.col(value).alias("v")))
    return df.groupBy(*keys).agg(best.alias("_b"), F.count(F.lit(1)).alias("_copies")).select(
        *keys, F.col("_b.v").alias(value), F.col("_b.at").alias(loaded), "_copies"
    )


def spatial_mean(cells: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Plain mean and count of the non-null values per key (no latitude weighting)."""
    return cells.groupBy(*keys).agg(F.avg(value).alias(value), F.count(value).alias("n_cells"))


def lag_split(series: DataFrame, key: str, order: str, value: str, test: float = 0.3, val: float = 0.25) -> DataFrame:
    """Add ``lag1`` (previous row, whatever the gap) and ``split`` per series.

    The first row of each series is dropped. Of n lagged rows the last
    ``ceil(test n)`` are test; of the m before them the last ``ceil(val m)``
    are validation; the rest train.
    """
    w = Window.partitionBy(key).orderBy(order)
    lagged = series.withColumn("lag1", F.lag(value).over(w)).withColumn("_rn", F.row_number().over(w))
    lagged = lagged.where(F.col("_rn") > 1)
    whole = Window.partitionBy(key)
    n = F.count(F.lit(1)).over(whole)
    pos = F.row_number().over(w)
    staged = lagged.withColumn("_n", n).withColumn("_pos", pos)
    n_test = F.ceil(F.col("_n") * F.lit(test))
    m = F.col("_n") - n_test
    n_val = F.ceil(m * F.lit(val))
    split = F.when(F.col("_pos") > m, "test").when(F.col("_pos") > m - n_val, "validation").otherwise("train")
    return staged.withColumn("split", split).drop("_rn", "_n", "_pos")


def line_sums(x: F.Column, y: F.Column) -> F.Column:
    """What a straight line through points needs to know of them: count, means and central second moments."""
    return F.struct(
        F.count(x).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"), F.covar_pop(x, y).alias("vxy"),
    )


def ridge_line(sums: F.Column, alpha: F.Column) -> F.Column:
    """Slope and intercept of the ridge line with a free intercept, from :func:`line_sums`.

    Minimises ``SSE + alpha * slope^2``, so any number of penalties costs no further pass over the points.
    """
    slope = sums["n"] * sums["vxy"] / (sums["n"] * sums["vx"] + alpha)
    return F.struct(slope.alias("slope"), (sums["my"] - slope * sums["mx"]).alias("intercept"))


def line_error(sums: F.Column, line: F.Column) -> F.Column:
    """Mean squared error of a line on the points behind ``sums``."""
    slope, off = line["slope"], sums["my"] - line["intercept"] - line["slope"] * sums["mx"]
    return sums["vy"] - 2 * slope * sums["vxy"] + slope * slope * sums["vx"] + off * off


def regression_metrics(pred: DataFrame, keys: list[str], y: str, yhat: str) -> DataFrame:
    """MSE, MAE and R-squared about the group's own mean (null when SST is 0)."""
    err = F.col(y) - F.col(yhat)
    agg = pred.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"), F.var_pop(y).alias("_vy"),
    )
    sst = F.col("_vy") * F.col("n_test")
    return agg.select(*keys, F.col("n_test").cast("bigint").alias("n_test"), "mse", "mae",
                      F.when(sst > 0, 1 - F.col("_sse") / sst).alias("r2"))
