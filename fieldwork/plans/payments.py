"""Payment feed jobs: ingest, quality checks, profiles, splits, samples and weights.

Every job reads the ``transactions`` table of a folder. The feed redelivers
some payments as identical copies, so most jobs first keep one row per
``txn_id`` (one shuffle on a near-unique key, so no skew) and labelled jobs
keep rows whose class is 0 or 1.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.cleaning import missing, nan_to_null
from ..functions.clock import clock_to_seconds, daytime_flag
from ..operators import cleaning, profiling, quality, sampling
from ..session import work_dir
from ..sources.sinks import write_parquet
from ..sources.tables import FEATURES, SCHEMAS, V_COLS, read_table
from ..sources.uploads import conform_batches, read_uploads
from . import food as food_plan


def sql_isnan(c: str) -> str:
    """DuckDB test for NaN that does not rely on Parquet statistics."""
    return f"(CAST({c} AS VARCHAR) IN ('nan', '-nan'))"


def is_labelled() -> F.Column:
    """Class is 0 or 1."""
    return F.col("class").isin(0, 1)


def payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per ``txn_id`` (redelivered copies are identical)."""
    return cleaning.one_per_key(read_table(spark, sf_dir, "transactions"), "txn_id")


def labelled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per ``txn_id`` whose class is 0 or 1.

    Redelivered copies are identical, so the class filter runs before the
    deduplication: it is pushed to the Parquet scan and unlabelled rows never
    reach the shuffle.
    """
    return cleaning.one_per_key(read_table(spark, sf_dir, "transactions").where(is_labelled()), "txn_id")


def with_splits(spark: SparkSession, sf_dir: str, seed: int = 42, test: float = 0.2) -> DataFrame:
    """Labelled payments with a stratified ``split`` in seeded hash order."""
    return sampling.stratified_split(labelled(spark, sf_dir), "txn_id", "class", seed=seed, test=test)


# ---------------------------------------------------------------- quality and ingest

def raw_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Named checks over the raw food, payment and grid tables, one row per check.

    Each table is scanned once; checks report and never stop the run.
    """
    food = cleaning.food_checks(cleaning.clean_food_tallies(read_table(spark, sf_dir, "food_counts")))
    txn = read_table(spark, sf_dir, "transactions")
    any_missing = F.lit(False)
    for c in FEATURES:
        any_missing = any_missing | F.col(c).isNull()
    txn_checks = quality.check_table(txn, "transactions", {
        "class_allowed": quality.not_allowed("class", [0, 1]),
        "amount_non_negative": (F.col("amount") < 0) | F.isnan("amount"),
        "features_not_null": any_missing,
    })
    grid = read_table(spark, sf_dir, "grid_readings")
    grid_checks = quality.check_table(grid, "grid_readings", {
        "t2m_not_null": missing("t2m"),
        "t2m_non_negative": nan_to_null("t2m") < 0,
    })
    return food.unionByName(txn_checks).unionByName(grid_checks)


RAW_QUALITY_REPORT_SQL = f"""
WITH clean AS ({food_plan.CLEAN_FOOD_COUNTS_SQL}),
f AS (SELECT count(*) n,
        count(*) FILTER (WHERE sale_date IS NULL) a,
        count(*) FILTER (WHERE food_item IS NULL OR NOT regexp_matches(food_item, '^\\pL+$')) b,
        count(*) FILTER (WHERE n_items < 0) c FROM clean),
t AS (SELECT count(*) n,
        count(*) FILTER (WHERE class IS NULL OR class NOT IN (0, 1)) a,
        count(*) FILTER (WHERE amount < 0 OR (CAST(amount AS VARCHAR) IN ('nan', '-nan'))) b,
        count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in FEATURES)}) c FROM transactions),
g AS (SELECT count(*) n,
        count(*) FILTER (WHERE t2m IS NULL OR (CAST(t2m AS VARCHAR) IN ('nan', '-nan'))) a,
        count(*) FILTER (WHERE t2m < 0 AND NOT (CAST(t2m AS VARCHAR) IN ('nan', '-nan'))) b FROM grid_readings)
SELECT * FROM (
  SELECT 'food_counts' table_name, 'sale_date_not_null' check_name, n, a v FROM f
  UNION ALL SELECT 'food_counts', 'food_item_alphabetic', n, b FROM f
  UNION ALL SELECT 'food_counts', 'n_items_non_negative', n, c FROM f
  UNION ALL SELECT 'transactions', 'class_allowed', n, a FROM t
  UNION ALL SELECT 'transactions', 'amount_non_negative', n, b FROM t
  UNION ALL SELECT 'transactions', 'features_not_null', n, c FROM t
  UNION ALL SELECT 'grid_readings', 't2m_not_null', n, a FROM g
  UNION ALL SELECT 'grid_readings', 't2m_non_negative', n, b FROM g)
  x(table_name, check_name, n_rows, violations)
"""
RAW_QUALITY_REPORT_SQL = f"""
SELECT table_name, check_name, n_rows::BIGINT n_rows, violations::BIGINT violations, violations = 0 AS passed
FROM ({RAW_QUALITY_REPORT_SQL})
"""


def quarantine_reason() -> F.Column:
    any_missing = F.lit(False)
    for c in V_COLS:
        any_missing = any_missing | F.col(c).isNull()
    return (
        F.when(F.col("class").isNull() | ~F.col("class").isin(0, 1), F.lit("bad_class"))
        .when(F.col("amount").isNull() | (F.col("amount") < 0), F.lit("bad_amount"))
        .when(any_missing, F.lit("missing_feature"))
    )


def ingest_transactions(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checked read, NaN to null, one row per ``txn_id``, quarantine rows a model cannot use.

    Clean and quarantined rows are written as two tables under ``out_dir``;
    rerunning with the same ``out_dir`` rewrites the same tables.
    """
    out_dir = out_dir or work_dir(spark, "ingest_transactions")
    raw = read_table(spark, sf_dir, "transactions")
    doubles = {f.name for f in raw.schema.fields if f.dataType.simpleString() == "double"}
    typed = raw.select(*[nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in raw.columns])
    kept = cleaning.one_per_key(typed, "txn_id")
    flagged = kept.withColumn("reason", quarantine_reason()).withColumn("quarantined", F.col("reason").isNotNull())
    written = write_parquet(flagged, f"{out_dir}/all")
    write_parquet(written.where(~F.col("quarantined")).drop("reason", "quarantined"), f"{out_dir}/clean")
    write_parquet(written.where(F.col("quarantined")), f"{out_dir}/quarantine")
    return written.select("txn_id", "card_id", "event_time", "amount", "class", "quarantined", "reason")


INGEST_TRANSACTIONS_SQL = f"""
SELECT DISTINCT ON (txn_id) txn_id, card_id, event_time,
  CASE WHEN (CAST(amount AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE amount END AS amount, class,
  reason IS NOT NULL AS quarantined, reason
FROM (SELECT *, CASE WHEN class IS NULL OR class NOT IN (0, 1) THEN 'bad_class'
                     WHEN amount IS NULL OR (CAST(amount AS VARCHAR) IN ('nan', '-nan')) OR amount < 0 THEN 'bad_amount'
                     WHEN {' OR '.join(f"{c} IS NULL OR {sql_isnan(c)}" for c in V_COLS)} THEN 'missing_feature' END AS reason
      FROM transactions)
"""


def clean_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingested payments that passed quarantine, NaN already null."""
    raw = read_table(spark, sf_dir, "transactions")
    doubles = {f.name for f in raw.schema.fields if f.dataType.simpleString() == "double"}
    typed = raw.select(*[nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in raw.columns])
    return cleaning.one_per_key(typed, "txn_id").where(quarantine_reason().isNull())


def table_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count, column count, and per column its position, type and nulls, for six raw tables."""
    names = ["transactions", "grid_readings", "food_counts", "ratings", "user_actions", "report_drafts"]
    return profiling.table_summary({n: read_table(spark, sf_dir, n) for n in names})


def dedupe_audit(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop exact duplicates, then incomplete rows; write the clean rows, return the counts."""
    out_dir = out_dir or work_dir(spark, "dedupe_audit")
    clean, audit = cleaning.dedupe_audit(read_table(spark, sf_dir, "transactions"))
    write_parquet(clean, f"{out_dir}/clean")
    return audit


def impute_features(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean-fill missing features per ``txn_id``; write the before/after missing report."""
    out_dir = out_dir or work_dir(spark, "impute_features")
    filled, report = cleaning.impute_mean(payments(spark, sf_dir), FEATURES, "txn_id")
    write_parquet(report, f"{out_dir}/missing_report")
    return filled


def standardize_features(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Z-scores with train-split means and population deviations; write the fitted statistics."""
    out_dir = out_dir or work_dir(spark, "standardize_features")
    split = with_splits(spark, sf_dir)
    train = split.where(F.col("split") == "train")
    stats = fit_standardizer(train, FEATURES)
    write_parquet(stats, f"{out_dir}/scaler")
    return apply_standardizer(split, stats, FEATURES, keep=["txn_id", "split"])


def fit_standardizer(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: ``mean_<c>`` and ``sd_<c>`` (population) of each column's present values."""
    return df.agg(*[x for c in cols for x in (F.avg(nan_to_null(c)).alias(f"mean_{c}"), F.stddev_pop(nan_to_null(c)).alias(f"sd_{c}"))])


def apply_standardizer(df: DataFrame, stats: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """``(x - mean) / sd``; 0 when sd is 0, null when x is missing. Stats are one broadcast row."""
    j = df.crossJoin(F.broadcast(stats))
    out = []
    for c in cols:
        x = nan_to_null(c)
        z = F.when(F.col(f"sd_{c}") == 0, F.lit(0.0)).otherwise((x - F.col(f"mean_{c}")) / F.col(f"sd_{c}"))
        out.append(F.when(x.isNotNull(), z).alias(c))
    return j.select(*keep, *out)


def transaction_time_of_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clock text to seconds after midnight, and daytime flags from clock and from ``time_s``."""
    p = payments(spark, sf_dir)
    secs = clock_to_seconds("clock")
    day = F.pmod(F.col("time_s"), F.lit(86400.0))
    return p.select(
        "txn_id", secs.alias("clock_seconds"), day.alias("day_seconds"),
        daytime_flag(day).alias("daytime"), daytime_flag(secs).alias("clock_daytime"),
    )


TRANSACTION_TIME_OF_DAY_SQL = """
WITH p AS (SELECT DISTINCT ON (txn_id) * FROM transactions),
c AS (SELECT txn_id, time_s, regexp_replace(clock, '^\\s+|\\s+$', '', 'g') AS t FROM p),
s AS (SELECT txn_id, time_s,
  CASE WHEN regexp_matches(t, '^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$')
       THEN (cast(split_part(t, ':', 1) AS INT) * 3600 + cast(split_part(t, ':', 2) AS INT) * 60
             + coalesce(try_cast(nullif(split_part(t, ':', 3), '') AS INT), 0))::INT END AS clock_seconds
  FROM c)
SELECT txn_id, clock_seconds, fmod(fmod(time_s, 86400) + 86400, 86400) AS day_seconds,
  CASE WHEN fmod(fmod(time_s, 86400) + 86400, 86400) BETWEEN 21600 AND 64800 THEN 1 ELSE 0 END AS daytime,
  CASE WHEN clock_seconds IS NULL THEN NULL WHEN clock_seconds BETWEEN 21600 AND 64800 THEN 1 ELSE 0 END AS clock_daytime
FROM s
"""


def row_feature_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per payment: count, mean, population sd, min and max over its present v1..v28."""
    return profiling.row_stats(payments(spark, sf_dir), V_COLS, "txn_id")


def column_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Min and max of every feature over rows as stored, long form."""
    return profiling.column_ranges(read_table(spark, sf_dir, "transactions"), FEATURES)


COLUMN_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, min(CASE WHEN (CAST({c} AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE {c} END) AS min_value, "
    f"max(CASE WHEN (CAST({c} AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE {c} END) AS max_value FROM transactions"
    for c in FEATURES
)


def describe_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, mean, sample sd, min, exact interpolated quartiles and max of each numeric column."""
    cols = ["time_s", *FEATURES, "class"]
    return profiling.describe_columns(read_table(spark, sf_dir, "transactions"), cols)


DESCRIBE_FEATURES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(x)::BIGINT AS n, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS sd, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max
    FROM (SELECT CASE WHEN (CAST({c}::DOUBLE AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE {c}::DOUBLE END AS x FROM transactions)"""
    for c in ["time_s", *FEATURES, "class"]
)


def persist_fraud_splits(spark: SparkSession, sf_dir: str, out_dir: str | None = None, seed: int = 42, test: float = 0.2) -> DataFrame:
    """Stratified train/test split by seeded hash order, written partitioned by split.

    Also writes the class counts per split.
    """
    out_dir = out_dir or work_dir(spark, "persist_fraud_splits")
    split = with_splits(spark, sf_dir, seed, test)
    written = write_parquet(split, f"{out_dir}/payments", partition_by=["split"])
    write_parquet(written.groupBy("split", "class").agg(F.count(F.lit(1)).alias("n")), f"{out_dir}/class_counts")
    return written.select("txn_id", "class", "split")


SPLIT_SQL = """
WITH l AS (SELECT DISTINCT ON (txn_id) txn_id, class FROM transactions WHERE class IN (0, 1)),
cnt AS (SELECT class, count(*) AS nc FROM l GROUP BY class),
tot AS (SELECT sum(nc) AS n, ceil(sum(nc) * 2 / 10) AS t FROM cnt),
q AS (SELECT class, nc, floor(t * nc / n) AS base, t * nc / n - floor(t * nc / n) AS rem, t FROM cnt, tot),
q2 AS (SELECT *, row_number() OVER (ORDER BY rem DESC, class DESC) AS ord,
              t - sum(base) OVER () AS leftover FROM q),
quota AS (SELECT class, base + CASE WHEN ord <= leftover THEN 1 ELSE 0 END AS k FROM q2),
r AS (SELECT txn_id, class, row_number() OVER (PARTITION BY class ORDER BY md5('42:' || txn_id::VARCHAR), txn_id) - 1 AS rk FROM l)
SELECT r.txn_id, r.class, CASE WHEN rk < k THEN 'test' ELSE 'train' END AS split
FROM r JOIN quota USING (class)
"""
PERSIST_FRAUD_SPLITS_SQL = SPLIT_SQL


def class_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and percentage per class overall (``all``) and per split; empty cells give 0."""
    split = with_splits(spark, sf_dir)
    counts = split.groupBy("split", "class").agg(F.count(F.lit(1)).alias("n")).cache()
    allc = counts.groupBy("class").agg(F.sum("n").alias("n")).withColumn("split", F.lit("all"))
    cells = spark.createDataFrame([(s, c) for s in ("all", "train", "test") for c in (0, 1)], "split string, class int")
    joined = cells.join(counts.unionByName(allc), ["split", "class"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    tot = Window.partitionBy("split")
    return joined.select("split", "class", "n", (100.0 * F.col("n") / F.nullif(F.sum("n").over(tot), F.lit(0))).alias("pct"))


CLASS_DISTRIBUTION_SQL = f"""
WITH s AS ({SPLIT_SQL}),
cells AS (SELECT * FROM (VALUES ('all'), ('train'), ('test')) a(split), (VALUES (0), (1)) b(class)),
c AS (SELECT split, class, count(*) n FROM s GROUP BY ALL UNION ALL SELECT 'all', class, count(*) FROM s GROUP BY ALL),
j AS (SELECT cells.split, cells.class, coalesce(c.n, 0)::BIGINT AS n FROM cells LEFT JOIN c USING (split, class))
SELECT split, class, n, 100.0 * n / nullif(sum(n) OVER (PARTITION BY split), 0) AS pct FROM j
"""


def feature_histograms(spark: SparkSession, sf_dir: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins of every feature per class, each class over its own range."""
    return profiling.histogram(labelled(spark, sf_dir), FEATURES, "class", bins)


def box_stats_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact quartiles, mean, whiskers and outliers of the amount per class."""
    return profiling.box_stats(labelled(spark, sf_dir), "amount", "class")


BOX_STATS_BY_CLASS_SQL = """
WITH l AS (SELECT DISTINCT ON (txn_id) class, amount FROM transactions WHERE class IN (0, 1)),
v AS (SELECT class, amount AS x FROM l WHERE amount IS NOT NULL AND NOT (CAST(amount AS VARCHAR) IN ('nan', '-nan'))),
q AS (SELECT class, count(*) n, quantile_cont(x, 0.25) q1, quantile_cont(x, 0.5) median, quantile_cont(x, 0.75) q3, avg(x) mean
      FROM v GROUP BY class)
SELECT q.class, n::BIGINT n, q1, median, q3, mean,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers
FROM q JOIN v USING (class) GROUP BY q.class, n, q1, median, q3, mean
"""


def top_variance_features(spark: SparkSession, sf_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` features with the largest sample variance."""
    return profiling.top_variance(payments(spark, sf_dir), FEATURES, k)


def feature_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of features and the label, pairwise-complete."""
    return profiling.correlation_matrix(payments(spark, sf_dir), [*FEATURES, "class"])


def split_balance_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fraud rates and odds of train and test must agree; both classes must be present."""
    s = with_splits(spark, sf_dir)
    agg = s.agg(
        *[F.count_if((F.col("split") == sp) & (F.col("class") == c)).alias(f"{sp}_{c}") for sp in ("train", "test") for c in (0, 1)]
    )
    rate = {sp: F.try_divide(F.col(f"{sp}_1"), F.col(f"{sp}_1") + F.col(f"{sp}_0")) for sp in ("train", "test")}
    odds = {sp: F.try_divide(F.col(f"{sp}_1"), F.nullif(F.col(f"{sp}_0"), F.lit(0))) for sp in ("train", "test")}
    both = (F.col("train_0") > 0) & (F.col("train_1") > 0) & (F.col("test_0") > 0) & (F.col("test_1") > 0)
    diff = F.abs(rate["train"] - rate["test"])
    rate_ok = F.coalesce(diff < 0.01, F.lit(False))
    odds_ok = both & F.coalesce(F.abs(odds["train"] - odds["test"]) < 0.1, F.lit(False))
    return agg.select(
        rate["train"].cast("double").alias("train_rate"), rate["test"].cast("double").alias("test_rate"),
        diff.cast("double").alias("rate_diff"), rate_ok.alias("rate_ok"), both.alias("both_classes"),
        odds_ok.alias("odds_ok"), (rate_ok & odds_ok).alias("passed"),
    )


def undersample_transactions(spark: SparkSession, sf_dir: str, seed: int = 42) -> DataFrame:
    """Every fraud payment and as many normal ones, first in seeded hash order."""
    return sampling.undersample(labelled(spark, sf_dir).select("txn_id", "class"), "txn_id", "class", seed)


UNDERSAMPLE_TRANSACTIONS_SQL = """
WITH l AS (SELECT DISTINCT ON (txn_id) txn_id, class FROM transactions WHERE class IN (0, 1)),
p AS (SELECT count(*) AS p FROM l WHERE class = 1),
r AS (SELECT txn_id, class, row_number() OVER (ORDER BY md5('42:' || txn_id::VARCHAR), txn_id) - 1 AS rk FROM l WHERE class = 0)
SELECT txn_id, class FROM l WHERE class = 1
UNION ALL SELECT txn_id, class FROM r, p WHERE rk < p.p
"""


def sample_to_size(spark: SparkSession, sf_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """All fraud payments topped up with normal ones in hash order to ``n`` rows."""
    return sampling.sample_to_size(labelled(spark, sf_dir).select("txn_id", "class"), "txn_id", "class", n, seed)


SAMPLE_TO_SIZE_SQL = """
WITH l AS (SELECT DISTINCT ON (txn_id) txn_id, class FROM transactions WHERE class IN (0, 1)),
p AS (SELECT greatest(1000 - count(*), 0) AS room FROM l WHERE class = 1),
r AS (SELECT txn_id, class, row_number() OVER (ORDER BY md5('42:' || txn_id::VARCHAR), txn_id) - 1 AS rk FROM l WHERE class = 0)
SELECT txn_id, class FROM l WHERE class = 1
UNION ALL SELECT txn_id, class FROM r, p WHERE rk < p.room
"""


def training_folds(spark: SparkSession, sf_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Train rows of the stratified split with a stratified ``fold``."""
    train = with_splits(spark, sf_dir, seed).where(F.col("split") == "train").drop("split")
    return sampling.assign_folds(train, "txn_id", "class", k, seed)


def assign_folds(spark: SparkSession, sf_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Stratified cross-validation folds of the training payments."""
    return training_folds(spark, sf_dir, k, seed).select("txn_id", "class", "fold")


ASSIGN_FOLDS_SQL = f"""
WITH s AS ({SPLIT_SQL}),
t AS (SELECT txn_id, class FROM s WHERE split = 'train'),
off AS (SELECT count(*) % 3 AS o FROM t WHERE class = 0),
r AS (SELECT txn_id, class, row_number() OVER (PARTITION BY class ORDER BY md5('42:' || txn_id::VARCHAR), txn_id) - 1 AS rk FROM t)
SELECT txn_id, class, ((rk + CASE WHEN class = 1 THEN o ELSE 0 END) % 3)::INT AS fold FROM r, off
"""


def balanced_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-row weights ``n / (2 n_c)`` so both classes weigh the same."""
    return sampling.balanced_weights(labelled(spark, sf_dir).select("txn_id", "class"), "class").select("txn_id", "class", "weight")


BALANCED_WEIGHTS_SQL = """
WITH l AS (SELECT DISTINCT ON (txn_id) txn_id, class FROM transactions WHERE class IN (0, 1))
SELECT txn_id, class, count(*) OVER () / (2.0 * count(*) OVER (PARTITION BY class)) AS weight FROM l
"""


def approx_amount_quantiles(spark: SparkSession, sf_dir: str, accuracy: int = 10000) -> DataFrame:
    """Sketch quartiles and 99th percentile of the amount per card and over all cards.

    ``percentile_approx`` keeps a bounded sketch per group with partial
    aggregation, so the hot card costs no more memory than any other; the
    overall row comes from the same sketches through a grouping set.
    """
    p = payments(spark, sf_dir).where(~missing("amount"))
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.99], accuracy)
    agg = p.rollup("card_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.grouping_id().alias("_g"))
    return agg.select(
        F.when(F.col("_g") == 0, F.col("card_id")).alias("card_id"), F.col("n").cast("bigint").alias("n"),
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), F.col("_q")[3].alias("q99"),
    )


def card_fraud_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per card: counts, fraud, amount totals, first and last payment and late-arrival share."""
    p = payments(spark, sf_dir)
    amt = nan_to_null("amount")
    late = F.col("ingested_at") > F.col("event_time") + F.expr("INTERVAL 1 HOUR")
    return p.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("class") == 1).alias("n_fraud"),
        F.count_if(F.col("class").isNull()).alias("n_unlabelled"), F.sum(amt).alias("amount_total"),
        F.max(amt).alias("amount_max"), F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"),
        F.count_if(late).alias("n_late"),
    ).withColumn("late_share", F.col("n_late") / F.col("n"))


CARD_FRAUD_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT ON (txn_id) * FROM transactions)
SELECT card_id, count(*)::BIGINT n, count(*) FILTER (WHERE class = 1)::BIGINT n_fraud,
  count(*) FILTER (WHERE class IS NULL)::BIGINT n_unlabelled,
  sum(CASE WHEN (CAST(amount AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE amount END) amount_total,
  max(CASE WHEN (CAST(amount AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE amount END) amount_max,
  min(event_time) first_time, max(event_time) last_time,
  count(*) FILTER (WHERE ingested_at > event_time + INTERVAL 1 HOUR)::BIGINT n_late,
  count(*) FILTER (WHERE ingested_at > event_time + INTERVAL 1 HOUR) / count(*) AS late_share
FROM p GROUP BY card_id
"""

ROW_FEATURE_STATS_SQL = f"""
WITH p AS (SELECT DISTINCT ON (txn_id) * FROM transactions),
l AS (SELECT txn_id, unnest([{', '.join(V_COLS)}]) AS x FROM p),
v AS (SELECT txn_id, CASE WHEN (CAST(x AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE x END AS x FROM l)
SELECT txn_id, count(x)::INT AS n_values, avg(x) AS mean, stddev_pop(x) AS sd, min(x) AS min, max(x) AS max
FROM v GROUP BY txn_id
"""

TOP_VARIANCE_FEATURES_SQL = f"""
WITH p AS (SELECT DISTINCT ON (txn_id) * FROM transactions),
v AS ({' UNION ALL '.join(f"SELECT '{c}' AS feature, var_samp(CASE WHEN (CAST({c} AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE {c} END) AS variance FROM p" for c in FEATURES)})
SELECT * FROM (SELECT row_number() OVER (ORDER BY variance DESC NULLS LAST, feature)::INT AS rank, feature, variance FROM v) WHERE rank <= 15
"""

def _nan_null(c: str) -> str:
    return f"CASE WHEN (CAST({c} AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE {c} END"


_SUMMARY_TABLES = ["transactions", "grid_readings", "food_counts", "ratings", "user_actions", "report_drafts"]

TABLE_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{f.name}' AS column_name, {i + 1}::INT AS position,
        '{f.dataType.simpleString()}' AS data_type, count(*)::BIGINT AS n_rows,
        {len(SCHEMAS[t].fields)}::INT AS n_columns, (count(*) - count("{f.name}"))::BIGINT AS n_null FROM {t}"""
    for t in _SUMMARY_TABLES
    for i, f in enumerate(SCHEMAS[t].fields)
)

FEATURE_HISTOGRAMS_SQL = f"""
WITH l AS (SELECT DISTINCT ON (txn_id) * FROM transactions WHERE class IN (0, 1)),
long AS (UNPIVOT (SELECT class, {', '.join(f'{c}::DOUBLE AS {c}' for c in FEATURES)} FROM l)
         ON {', '.join(FEATURES)} INTO NAME feature VALUE x),
v AS (SELECT feature, class, x FROM long WHERE x IS NOT NULL AND NOT (CAST(x AS VARCHAR) IN ('nan', '-nan'))),
r AS (SELECT feature, class, min(x) lo, max(x) hi FROM v GROUP BY ALL),
b AS (SELECT v.feature, v.class,
        CASE WHEN hi = lo THEN 1 ELSE least(floor((x - lo) / ((hi - lo) / 30))::INT + 1, 30) END AS bin
      FROM v JOIN r USING (feature, class)),
c AS (SELECT feature, class, bin, count(*) n FROM b GROUP BY ALL),
g AS (SELECT r.*, range::INT AS bin FROM r, range(1, 31))
SELECT g.feature, g.class, g.bin, lo + (g.bin - 1) * ((hi - lo) / 30) AS lower,
  CASE WHEN g.bin = 30 THEN hi ELSE lo + g.bin * ((hi - lo) / 30) END AS upper,
  coalesce(c.n, 0)::BIGINT AS n
FROM g LEFT JOIN c USING (feature, class, bin)
"""

_CORR_COLS = [*FEATURES, "class"]

FEATURE_CORRELATIONS_SQL = f"""
WITH p AS (SELECT DISTINCT ON (txn_id) {', '.join(f"{_nan_null(c + '::DOUBLE')} AS {c}" for c in _CORR_COLS)} FROM transactions),
pairs AS ({' UNION ALL '.join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"covar_samp({a}, {b}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS cv, "
    f"stddev_samp({a}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS sx, "
    f"stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS sy FROM p"
    for a in _CORR_COLS for b in _CORR_COLS)})
SELECT column_a, column_b, n::BIGINT AS n,
  CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN
    CASE WHEN column_a = column_b THEN 1.0 ELSE least(1.0, greatest(-1.0, cv / (sx * sy))) END END AS corr
FROM pairs
"""

_ALL_TXN_COLS = ["txn_id", "card_id", "event_time", "ingested_at", "time_s", "clock", *V_COLS, "amount", "class"]
_FLOAT_TXN_COLS = ["time_s", *V_COLS, "amount"]


def _cell_missing(c: str) -> str:
    return f"({c} IS NULL OR (CAST({c} AS VARCHAR) IN ('nan', '-nan')))" if c in _FLOAT_TXN_COLS else f"({c} IS NULL)"


DEDUPE_AUDIT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM transactions),
m AS (SELECT ({' + '.join(f"{_cell_missing(c)}::INT" for c in _ALL_TXN_COLS)}) AS k FROM d)
SELECT (SELECT count(*) FROM transactions)::BIGINT AS rows_in,
  ((SELECT count(*) FROM transactions) - count(*))::BIGINT AS duplicates,
  coalesce(sum(k), 0)::BIGINT AS missing_cells,
  count(*) FILTER (WHERE k > 0)::BIGINT AS incomplete,
  count(*) FILTER (WHERE k = 0)::BIGINT AS rows_out
FROM m
"""

IMPUTE_FEATURES_SQL = f"""
WITH p AS (SELECT DISTINCT ON (txn_id) txn_id, {', '.join(f"{_nan_null(c)} AS {c}" for c in FEATURES)} FROM transactions),
m AS (SELECT {', '.join(f"avg({c}) AS m_{c}" for c in FEATURES)} FROM p)
SELECT txn_id, {', '.join(f"coalesce({c}, m_{c}) AS {c}" for c in FEATURES)} FROM p, m
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH s AS ({SPLIT_SQL}),
p AS (SELECT DISTINCT ON (txn_id) txn_id, {', '.join(f"{_nan_null(c)} AS {c}" for c in FEATURES)} FROM transactions),
j AS (SELECT s.split, p.* FROM s JOIN p USING (txn_id)),
st AS (SELECT {', '.join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in FEATURES)} FROM j WHERE split = 'train')
SELECT txn_id, split, {', '.join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in FEATURES)}
FROM j, st
"""

SPLIT_BALANCE_CHECK_SQL = f"""
WITH s AS ({SPLIT_SQL}),
a AS (SELECT count(*) FILTER (WHERE split = 'train' AND class = 0) tr0, count(*) FILTER (WHERE split = 'train' AND class = 1) tr1,
             count(*) FILTER (WHERE split = 'test' AND class = 0) te0, count(*) FILTER (WHERE split = 'test' AND class = 1) te1 FROM s),
r AS (SELECT tr1 / nullif(tr1 + tr0, 0) AS train_rate, te1 / nullif(te1 + te0, 0) AS test_rate,
             tr1 / nullif(tr0, 0) AS train_odds, te1 / nullif(te0, 0) AS test_odds,
             tr0 > 0 AND tr1 > 0 AND te0 > 0 AND te1 > 0 AS both_classes FROM a)
SELECT train_rate::DOUBLE AS train_rate, test_rate::DOUBLE AS test_rate, abs(train_rate - test_rate)::DOUBLE AS rate_diff,
  coalesce(abs(train_rate - test_rate) < 0.01, false) AS rate_ok, both_classes,
  both_classes AND coalesce(abs(train_odds - test_odds) < 0.1, false) AS odds_ok,
  coalesce(abs(train_rate - test_rate) < 0.01, false) AND both_classes AND coalesce(abs(train_odds - test_odds) < 0.1, false) AS passed
FROM r
"""


def unpack_scoring_payloads_of(spark: SparkSession, payloads: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Typed rows from serving payloads (``payload_id, payload``); rejected payloads are written with reasons."""
    from ..sources.payloads import unpack_split_payloads

    out_dir = out_dir or work_dir(spark, "unpack_scoring_payloads")
    rows, rejected = unpack_split_payloads(payloads, "payload_id", "payload", FEATURES, "txn_id")
    write_parquet(rejected, f"{out_dir}/rejected")
    return rows


def load_scoring_upload_from(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Uploaded CSV and JSON batches in ``folder`` conformed to the scoring schema; a per-file report is written.

    Files with another extension and files missing a required column yield no
    rows and are reported with the reason; records that cannot be parsed are
    left out and counted.
    """
    out_dir = out_dir or work_dir(spark, "load_scoring_upload")
    records, files = read_uploads(spark, folder, "txn_id", FEATURES)
    parsed = write_parquet(records, f"{out_dir}/parsed")
    counts = parsed.groupBy("file_name").agg(
        F.count_if(F.col("corrupt").isNull()).alias("rows_read"), F.count_if(F.col("corrupt").isNotNull()).alias("corrupt_records")
    )
    report = files.join(counts, "file_name", "left").fillna(0, ["rows_read", "corrupt_records"])
    write_parquet(report, f"{out_dir}/report")
    return parsed.where(F.col("corrupt").isNull()).select("file_name", "txn_id", *FEATURES)


def conform_scoring_batches_of(spark: SparkSession, batches: Mapping[int, DataFrame], defaults: Mapping[str, float] | None = None,
                               out_dir: str | None = None) -> DataFrame:
    """Numbered payment batches with differing columns brought to the scoring schema, in single precision.

    A required column that a batch lacks is filled from ``defaults``; without a
    default the whole batch is rejected. The written report names the missing
    columns of each rejected batch, so that its sender can add them.
    """
    out_dir = out_dir or work_dir(spark, "conform_scoring_batches")
    rows, report = conform_batches(spark, batches, FEATURES, "txn_id", defaults=defaults)
    write_parquet(report, f"{out_dir}/report")
    return rows


def prepare_training_matrix(spark: SparkSession, sf_dir: str, fill: float = 0.0, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Complete numeric training rows in a seeded random order, written with a report of the values filled per column.

    One row per labelled ``txn_id``. Null and NaN features become ``fill``. Data
    with fewer than five rows or one class is refused before anything is written.
    """
    features = ["time_s", *FEATURES]
    known = labelled(spark, sf_dir)
    quality.require_min_rows(known.select("txn_id", "class"), 5, "class")
    out_dir = out_dir or work_dir(spark, "prepare_training_matrix")
    raw = sampling.shuffle_rows(known.select("txn_id", *features, "class"), "txn_id", f"{out_dir}/shuffled", seed)
    filled = [F.coalesce(nan_to_null(c), F.lit(fill)).alias(c) for c in features]
    matrix = write_parquet(raw.select("position", "txn_id", *filled, "class"), f"{out_dir}/matrix")
    counts = raw.agg(*[F.count_if(missing(c)).alias(c) for c in features])
    pairs = ", ".join(f"'{c}', {c}" for c in features)
    write_parquet(counts.selectExpr(f"stack({len(features)}, {pairs}) AS (column_name, filled)"), f"{out_dir}/filled")
    return matrix


PREPARE_TRAINING_MATRIX_SQL = f"""
WITH p AS (SELECT DISTINCT ON (txn_id) * FROM transactions WHERE class IN (0, 1))
SELECT row_number() OVER (ORDER BY md5('42:' || txn_id::VARCHAR), txn_id) AS position, txn_id,
  {', '.join(f"CASE WHEN {c} IS NULL OR {sql_isnan(c)} THEN 0 ELSE {c} END AS {c}" for c in ["time_s", *FEATURES])}, class
FROM p
"""
