"""Temperature grid jobs: ingest downloads, subset, reduce to series, forecast and gate.

The grid is reduced to one row per (area, time step) right after ingest; from
then on every step runs per area. Ingest and the spatial mean share one
shuffle: rows are hash-partitioned by (area, valid_time), which also clusters
every (area, valid_time, latitude, longitude) cell, so the latest-download pick
and the mean per time step run in the same stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import timeseries as ts
from ..session import work_dir
from ..sources.sinks import write_parquet
from ..sources.tables import read_table

CELL = ["area", "valid_time", "latitude", "longitude"]
STEP = ["area", "valid_time"]
MIN_STEPS, MIN_LAGGED, MIN_TRAIN, MIN_TEST = 20, 10, 5, 1
R2_GATE = 0.8
STEP_HOURS = 6


def latest_cells(raw: DataFrame) -> DataFrame:
    """One row per cell: the latest download's masked t2m, with Celsius and copy counts."""
    clustered = raw.repartition("area", "valid_time")
    latest = ts.latest_download(clustered, CELL, "t2m", "loaded_at")
    return latest.select(
        *CELL, ts.mask_fill("t2m").alias("t2m"), F.col("t2m").alias("_raw"), "loaded_at", "_copies"
    ).withColumn("t2m_celsius", ts.kelvin_to_celsius("t2m"))


def ingest_grid_readings(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest download per cell, null/NaN/fill masked, written partitioned by area.

    Also writes a one-row report: rows read, repeats dropped and values masked.
    """
    out_dir = out_dir or work_dir(spark, "ingest_grid_readings")
    cells = latest_cells(read_table(spark, sf_dir, "grid_readings"))
    written = write_parquet(
        cells.select(*CELL, "t2m", "t2m_celsius", "loaded_at", "_raw", "_copies"), f"{out_dir}/grid", partition_by=["area"]
    )
    report = written.agg(
        F.sum("_copies").cast("bigint").alias("rows_read"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeats_dropped"),
        F.count_if(F.col("t2m").isNull()).cast("bigint").alias("values_masked"),
    )
    write_parquet(report, f"{out_dir}/report")
    return written.select(*CELL, "t2m", "t2m_celsius", "loaded_at")


_LATEST_SQL = """
SELECT area, valid_time, latitude, longitude,
  CASE WHEN (CAST(t2m AS VARCHAR) IN ('nan', '-nan')) OR t2m = -32767 THEN NULL ELSE t2m END AS t2m, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY area, valid_time, latitude, longitude ORDER BY loaded_at DESC) rn
      FROM grid_readings) WHERE rn = 1
"""

INGEST_GRID_READINGS_SQL = f"""
SELECT area, valid_time, latitude, longitude, t2m, t2m - 273.15 AS t2m_celsius, loaded_at FROM ({_LATEST_SQL})
"""


def subset_grid(
    spark: SparkSession, sf_dir: str, north: float = 90.0, west: float = -180.0, south: float = -90.0,
    east: float = 180.0, dates: list | None = None, hours: list[int] | None = None,
) -> DataFrame:
    """Rows inside the inclusive box, on the listed dates and hours of day (all by default).

    The bounds become Parquet range filters pushed to the scan.
    """
    g = read_table(spark, sf_dir, "grid_readings")
    cond = F.col("latitude").between(south, north) & F.col("longitude").between(west, east)
    if dates is not None:
        cond = cond & F.to_date("valid_time").isin([F.lit(d) for d in dates])
    if hours is not None:
        cond = cond & F.hour("valid_time").isin(list(hours))
    return g.where(cond)


SUBSET_GRID_SQL = "SELECT * FROM grid_readings WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"


def flatten_grid(arrays: DataFrame, keys: list[str]) -> DataFrame:
    """Arrays of latitudes, longitudes and value rows per step to long rows.

    ``arrays`` holds ``keys``, ``latitudes``, ``longitudes`` and ``t2m`` (an
    array over latitudes of arrays over longitudes). Two ``posexplode`` steps
    give the indices; coordinates are looked up by index. Null cells are kept.
    """
    rows = arrays.select(*keys, "latitudes", "longitudes", F.posexplode("t2m").alias("_i", "_row"))
    cells = rows.select(*keys, "latitudes", "longitudes", "_i", F.posexplode("_row").alias("_j", "t2m"))
    return cells.select(
        *keys, F.element_at("latitudes", F.col("_i") + 1).alias("latitude"),
        F.element_at("longitudes", F.col("_j") + 1).alias("longitude"), "t2m",
    )


def step_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    cells = latest_cells(read_table(spark, sf_dir, "grid_readings"))
    means = ts.spatial_mean(cells, STEP, "t2m")
    return means.select(*STEP, "t2m", ts.kelvin_to_celsius("t2m").alias("t2m_celsius"), F.col("n_cells").cast("bigint"))


def spatial_mean_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One unweighted mean per (area, valid_time), in kelvin and Celsius, with its cell count."""
    return step_means(spark, sf_dir)


SPATIAL_MEAN_SERIES_SQL = f"""
SELECT area, valid_time, avg(t2m) AS t2m, avg(t2m) - 273.15 AS t2m_celsius, count(t2m)::BIGINT AS n_cells
FROM ({_LATEST_SQL}) GROUP BY area, valid_time
"""


def series_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per area: time steps, mean of the per-step means, first and last time."""
    s = step_means(spark, sf_dir)
    return s.groupBy("area").agg(
        F.count(F.lit(1)).alias("n_steps"), F.avg("t2m").alias("mean_t2m"),
        F.min("valid_time").alias("first_time"), F.max("valid_time").alias("last_time"),
    ).select("area", "n_steps", "mean_t2m", ts.kelvin_to_celsius("mean_t2m").alias("mean_celsius"), "first_time", "last_time")


SERIES_SUMMARY_SQL = f"""
SELECT area, count(*)::BIGINT AS n_steps, avg(t2m) AS mean_t2m, avg(t2m) - 273.15 AS mean_celsius,
  min(valid_time) AS first_time, max(valid_time) AS last_time
FROM ({SPATIAL_MEAN_SERIES_SQL}) GROUP BY area
"""


def lagged_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = step_means(spark, sf_dir).where(F.col("t2m").isNotNull())
    return ts.lag_split(s.select("area", "valid_time", "t2m_celsius"), "area", "valid_time", "t2m_celsius")


def temperature_lag_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per area: Celsius series, previous step as ``lag1``, and a train/validation/test label by time."""
    return lagged_series(spark, sf_dir).select("area", "valid_time", "t2m_celsius", "lag1", "split")


_LAGGED_SQL = f"""
WITH s AS (SELECT area, valid_time, t2m_celsius FROM ({SPATIAL_MEAN_SERIES_SQL}) WHERE t2m IS NOT NULL),
l AS (SELECT *, lag(t2m_celsius) OVER (PARTITION BY area ORDER BY valid_time) AS lag1,
             row_number() OVER (PARTITION BY area ORDER BY valid_time) AS rn FROM s),
k AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY valid_time) AS pos, count(*) OVER (PARTITION BY area) AS n
      FROM l WHERE rn > 1),
q AS (SELECT *, n - ceil(0.3 * n) AS m FROM k)
SELECT area, valid_time, t2m_celsius, lag1,
  CASE WHEN pos > m THEN 'test' WHEN pos > m - ceil(0.25 * m) THEN 'validation' ELSE 'train' END AS split
FROM q
"""

TEMPERATURE_LAG_SPLIT_SQL = _LAGGED_SQL


def _forecast_tables(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """Per-area fit table and the lagged rows it was fitted on."""
    steps = step_means(spark, sf_dir).where(F.col("t2m").isNotNull())
    n_steps = steps.groupBy("area").agg(F.count(F.lit(1)).alias("n_steps"))
    rows = ts.lag_split(steps.select("area", "valid_time", "t2m_celsius"), "area", "valid_time", "t2m_celsius")
    rows = rows.select("area", F.col("lag1").alias("x"), F.col("t2m_celsius").alias("y"), "split").cache()
    part = lambda *splits: ts.line_sums(*[F.when(F.col("split").isin(*splits), F.col(c)) for c in ("x", "y")])
    sums = rows.groupBy("area").agg(
        F.count(F.lit(1)).alias("n_lagged"), F.count_if(F.col("split") == "test").alias("n_test"),
        part("train").alias("train"), part("validation").alias("validation"), part("train", "validation").alias("known"),
    )
    gate = n_steps.join(sums, "area", "left").withColumn(
        "enough",
        (F.col("n_steps") >= MIN_STEPS) & (F.coalesce("n_lagged", F.lit(0)) >= MIN_LAGGED)
        & (F.coalesce("train.n", F.lit(0)) >= MIN_TRAIN) & (F.coalesce("n_test", F.lit(0)) >= MIN_TEST),
    )
    errors = F.transform(
        F.array(*map(F.lit, ts.RIDGE_ALPHAS)),
        lambda a: F.struct(ts.line_error(F.col("validation"), ts.ridge_line(F.col("train"), a)).alias("error"), a.alias("alpha")),
    )
    tuned = gate.withColumn("best_alpha", F.when(F.col("enough"), F.array_min(errors)["alpha"]))
    line = ts.ridge_line(F.col("known"), F.col("best_alpha"))
    fits = tuned.select("area", "n_steps", "enough", "best_alpha", line["slope"].alias("slope"), line["intercept"].alias("intercept"))
    test = rows.where(F.col("split") == "test").join(fits.where("enough"), "area")
    pred = test.withColumn("yhat", F.col("intercept") + F.col("slope") * F.col("x"))
    metrics = ts.regression_metrics(pred, ["area"], "y", "yhat")
    model = fits.join(metrics, "area", "left")
    return model, pred


def temperature_forecast(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per area: ridge on the previous step, penalty tuned on validation, refit, tested and gated.

    Areas too short to fit get status ``too_few_rows`` and nulls. Coefficients
    and metrics are written per area; a registry version is written per area,
    staged only when the R-squared gate passes.
    """
    out_dir = out_dir or work_dir(spark, "temperature_forecast")
    model, _ = _forecast_tables(spark, sf_dir)
    r2 = F.when(F.col("enough"), F.col("r2"))
    out = model.select(
        "area", F.col("n_steps").cast("bigint").alias("n_steps"),
        F.when(F.col("enough"), F.lit("ok")).otherwise(F.lit("too_few_rows")).alias("status"),
        *[F.when(F.col("enough"), F.col(c)).alias(c) for c in ("best_alpha", "slope", "intercept")],
        F.when(F.col("enough"), F.col("mse")).alias("test_mse"), F.when(F.col("enough"), F.col("mae")).alias("test_mae"),
        r2.alias("test_r2"), F.coalesce(r2 >= F.lit(R2_GATE), F.lit(False)).alias("passed"),
    )
    written = write_parquet(out, f"{out_dir}/models")
    versions = written.select(
        F.concat(F.lit("t2m_"), F.col("area")).alias("model"), F.lit(1).alias("version"),
        F.when(F.col("passed"), F.lit("Staging")).otherwise(F.lit("None")).alias("stage"),
        F.lit("READY").alias("status"), F.current_timestamp().cast("timestamp_ntz").alias("created_at"),
    )
    write_parquet(versions, f"{out_dir}/registry")
    return written


def next_temperature_forecast(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each area's mean temperature one step after its newest reading, by the area's fitted line; written per area."""
    out_dir = out_dir or work_dir(spark, "next_temperature_forecast")
    steps = step_means(spark, sf_dir).where(F.col("t2m").isNotNull())
    last = steps.groupBy("area").agg(F.max(F.struct("valid_time", "t2m_celsius")).alias("last"))
    areas = read_table(spark, sf_dir, "grid_readings").select("area").distinct()
    model = temperature_forecast(spark, sf_dir, f"{out_dir}/model")
    joined = areas.join(last, "area", "left").join(model, "area", "left")
    out = joined.select(
        "area", F.col("last.valid_time").alias("last_time"), F.col("last.t2m_celsius").alias("last_celsius"),
        (F.col("last.valid_time") + F.expr(f"INTERVAL {STEP_HOURS} HOURS")).alias("forecast_time"),
        (F.col("intercept") + F.col("slope") * F.col("last.t2m_celsius")).alias("forecast_celsius"),
        F.coalesce("status", F.lit("too_few_rows")).alias("status"), F.coalesce("passed", F.lit(False)).alias("passed"),
    )
    return write_parquet(out, f"{out_dir}/forecasts")


def regression_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test MSE, MAE and R-squared of each area's refitted ridge; areas without a model are skipped."""
    _, pred = _forecast_tables(spark, sf_dir)
    return ts.regression_metrics(pred, ["area"], "y", "yhat")


_FORECAST_SQL = f"""
WITH steps AS (SELECT area, valid_time, t2m_celsius FROM ({SPATIAL_MEAN_SERIES_SQL}) WHERE t2m IS NOT NULL),
ns AS (SELECT area, count(*) AS n_steps FROM steps GROUP BY area),
r AS (SELECT area, lag1 AS x, t2m_celsius AS y, split FROM ({_LAGGED_SQL})),
sz AS (SELECT area, count(*) nl, count(*) FILTER (WHERE split = 'train') ntr, count(*) FILTER (WHERE split = 'test') nte FROM r GROUP BY area),
g AS (SELECT ns.area, n_steps, n_steps >= 20 AND coalesce(nl, 0) >= 10 AND coalesce(ntr, 0) >= 5 AND coalesce(nte, 0) >= 1 AS enough
      FROM ns LEFT JOIN sz USING (area)),
ok AS (SELECT r.* FROM r JOIN g USING (area) WHERE enough),
a AS (SELECT exp(-5 + 7 * k / 19) AS alpha FROM range(20) t(k)),
mom AS (SELECT area, alpha, count(*) n, avg(x) mx, avg(y) my, sum(x * y) sxy, sum(x * x) sxx FROM ok, a WHERE split = 'train' GROUP BY ALL),
fit AS (SELECT area, alpha, (sxy - n * mx * my) / (sxx - n * mx * mx + alpha) AS slope, mx, my FROM mom),
fit2 AS (SELECT area, alpha, slope, my - slope * mx AS intercept FROM fit),
vm AS (SELECT area, alpha, avg((y - (intercept + slope * x)) ^ 2) AS mse FROM ok JOIN fit2 USING (area) WHERE split = 'validation' GROUP BY ALL),
best AS (SELECT area, arg_min(alpha, (mse, alpha)) AS best_alpha FROM vm GROUP BY area),
rm AS (SELECT area, best_alpha, count(*) n, avg(x) mx, avg(y) my, sum(x * y) sxy, sum(x * x) sxx
       FROM ok JOIN best USING (area) WHERE split <> 'test' GROUP BY ALL),
rf AS (SELECT area, best_alpha, (sxy - n * mx * my) / (sxx - n * mx * mx + best_alpha) AS slope, mx, my FROM rm),
model AS (SELECT area, best_alpha, slope, my - slope * mx AS intercept FROM rf),
pred AS (SELECT area, y, intercept + slope * x AS yhat FROM ok JOIN model USING (area) WHERE split = 'test'),
met AS (SELECT area, count(*)::BIGINT AS n_test, avg((y - yhat) ^ 2) AS mse, avg(abs(y - yhat)) AS mae,
          CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum((y - yhat) ^ 2) / (var_pop(y) * count(*)) END AS r2 FROM pred GROUP BY area)
"""

REGRESSION_METRICS_SQL = _FORECAST_SQL + "SELECT * FROM met"

TEMPERATURE_FORECAST_SQL = _FORECAST_SQL + """
SELECT g.area, g.n_steps::BIGINT AS n_steps, CASE WHEN enough THEN 'ok' ELSE 'too_few_rows' END AS status,
  CASE WHEN enough THEN best_alpha END AS best_alpha, CASE WHEN enough THEN slope END AS slope,
  CASE WHEN enough THEN intercept END AS intercept, CASE WHEN enough THEN mse END AS test_mse,
  CASE WHEN enough THEN mae END AS test_mae, CASE WHEN enough THEN r2 END AS test_r2,
  coalesce(CASE WHEN enough THEN r2 END >= 0.8, false) AS passed
FROM g LEFT JOIN model USING (area) LEFT JOIN met USING (area)
"""

NEXT_TEMPERATURE_FORECAST_SQL = _FORECAST_SQL + f"""
SELECT a.area, last_time, last_celsius, last_time + INTERVAL {STEP_HOURS} HOURS AS forecast_time,
  CASE WHEN enough THEN intercept + slope * last_celsius END AS forecast_celsius,
  CASE WHEN enough THEN 'ok' ELSE 'too_few_rows' END AS status, coalesce(enough AND r2 >= 0.8, false) AS passed
FROM (SELECT DISTINCT area FROM grid_readings) a
LEFT JOIN (SELECT area, max(valid_time) AS last_time, arg_max(t2m_celsius, valid_time) AS last_celsius FROM steps GROUP BY area) USING (area)
LEFT JOIN g USING (area) LEFT JOIN model USING (area) LEFT JOIN met USING (area)
"""

WITH_SQL = [
    "ingest_grid_readings", "subset_grid", "spatial_mean_series", "series_summary", "temperature_lag_split",
    "temperature_forecast", "regression_metrics", "next_temperature_forecast",
]
