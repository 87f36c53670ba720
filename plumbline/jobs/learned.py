"""Checks that are trained on historical readings and applied to new ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from plumbline.bounds import Bounds
from plumbline.functions.numbers import is_finite
from plumbline.jobs import sql_parts as sql
from plumbline.jobs.metering import (
    PHASES,
    is_historical,
    load_readings,
    split_history,
    table,
    usage_meets_forecast,
    is_voltage_in_range,
)
from plumbline.learning import limits
from plumbline.learning.faults import (
    DECISION_THRESHOLD,
    fault_score,
    ramp,
    train_fault_model,
)
from plumbline.learning.suggestions import suggest_items
from plumbline.learning.volume import check_hourly_volume, learn_hourly_volume
from plumbline.operators.duplicates import latest_per_key
from plumbline.operators.skew import join_lookup_table
from plumbline.sources.scratch import materialize, new_scratch_path
from plumbline.sources.tables import BatchTable

FEBRUARY = Bounds("2024020100", "2024022923")
MARCH = Bounds("2024030100", "2024033123")

# Readings outside this kWh range would distort the linear fit, so they are excluded from it.
PLAUSIBLE_USE = (0, 10)

PROFILED_TABLES = ["meter_reading", "meter", "daily_usage", "payment"]


def _store_learned_limits(
    limits_df: DataFrame, method_text: Column, store: str | None
) -> DataFrame:
    """Persist learned limits with the rule item that applies them, and return the stored limits.

    Existing limits are not overwritten, so later runs validate against the same values.
    """
    spark = limits_df.sparkSession
    items_df = limits_df.withColumn("method_text", method_text)
    limits_table = BatchTable(
        spark, store or new_scratch_path(spark, "learned-items"), items_df.schema
    )
    limits_table.append(items_df, "limits")
    return limits_table.read(["limits"]).drop("method_text")


def learned_range_limits(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Learn usage limits per tariff, store them as rule items, and validate new readings."""
    tariffs_df = table(spark, data_dir, "meter").select("meter_id", "tariff")
    readings_df = load_readings(spark, data_dir).select("meter_id", "loaded_at", "kwh")
    history_df, new_df = (
        join_lookup_table(df, tariffs_df, ["meter_id"])
        for df in split_history(readings_df)
    )
    query = "select reading_id, kwh from meter_reading join meter using (meter_id) where tariff = "
    rule_item = limits.constant_limit_item(
        concat(lit(query), limits.sql_literal("tariff")), "kwh"
    )
    limits_df = _store_learned_limits(
        limits.learn_constant_limits(history_df, "kwh", ["tariff"]), rule_item, store
    )
    assessment_df = limits.apply_constant_limits(new_df, "kwh", ["tariff"], limits_df)
    return assessment_df.drop("n_undecided", "ratio")


LEARNED_RANGE_LIMITS_SQL = f"""
WITH sample AS (SELECT tariff, loaded_at, kwh FROM meter_reading JOIN meter USING (meter_id)),
limits AS (
    SELECT tariff, count(*) AS n_train, {sql.quantile("kwh", 1, 50, "true")} AS lower_limit,
        {sql.quantile("kwh", 49, 50, "true")} AS upper_limit
    FROM sample WHERE {sql.IS_HISTORICAL} AND isfinite(kwh) AND tariff IS NOT NULL GROUP BY tariff
)
SELECT tariff, n_train, lower_limit, upper_limit, count(loaded_at) AS n_total,
    count(loaded_at) FILTER (NOT {sql.within("kwh", "lower_limit", "upper_limit")})
        AS n_unqualified,
    {sql.summary()} AS summary
FROM limits LEFT JOIN (SELECT * FROM sample WHERE NOT {sql.IS_HISTORICAL}) USING (tariff)
GROUP BY tariff, n_train, lower_limit, upper_limit
"""


def learned_relative_limits(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Regress usage on the forecast per station, store the limits as formulas, and apply them."""
    y = "kwh"
    x = "forecast_kwh"
    group_cols = ["station_id"]
    history_df, new_df = split_history(load_readings(spark, data_dir))
    training_df = history_df.filter(
        col(y).between(*PLAUSIBLE_USE) & col(x).between(*PLAUSIBLE_USE)
    )
    query = f"select reading_id, {y}, {x} from meter_reading where station_id = %d"
    rule_item = limits.linear_limit_item(format_string(query, "station_id"), y, x)
    limits_df = _store_learned_limits(
        limits.learn_linear_limits(training_df, y, x, group_cols), rule_item, store
    )
    assessment_df = limits.apply_linear_limits(new_df, y, x, group_cols, limits_df)
    return assessment_df.select(*limits_df.columns, "n_total", "n_unqualified")


LEARNED_RELATIVE_LIMITS_SQL = f"""
WITH training AS (
    SELECT station_id, kwh AS y, forecast_kwh AS x FROM meter_reading
    WHERE {sql.IS_HISTORICAL} AND y BETWEEN 0 AND 10 AND x BETWEEN 0 AND 10 AND NOT isnan(x + y)
), fits AS (
    SELECT station_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM training GROUP BY station_id HAVING count(*) >= 10 AND count(DISTINCT x) > 1
), lines AS (
    SELECT station_id, count(*) AS n_train, slope, intercept,
        greatest(3 * sqrt(avg((y - slope * x - intercept) ^ 2)), 0.001) AS margin
    FROM training JOIN fits USING (station_id) GROUP BY station_id, slope, intercept
), later AS (
    SELECT station_id, coalesce(kwh, 0) AS y, forecast_kwh AS x
    FROM meter_reading WHERE NOT {sql.IS_HISTORICAL}
)
SELECT station_id, n_train, slope, intercept, margin, count(y) AS n_total,
    count(x) FILTER (NOT (isfinite(x) AND isfinite(y) AND abs(y - slope * x - intercept) <= margin))
        AS n_unqualified
FROM lines LEFT JOIN later USING (station_id) GROUP BY ALL
"""


def learned_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn hourly row counts from February, and flag low- and high-volume hours in March."""
    readings_df = load_readings(spark, data_dir)
    baseline = learn_hourly_volume(readings_df, "read_at", FEBRUARY)
    checked_df = check_hourly_volume(
        readings_df, "read_at", MARCH, baseline, "y>=0.5*x", "y<=1.5*x"
    )
    date_tag = col("date_tag").cast("int").alias("date_tag")
    return checked_df.select(date_tag, "n_rows", "expected", "result")


def learned_fault_ranking(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Score new readings by the likelihood of a technician-confirmed fault."""
    readings_df = load_readings(spark, data_dir)
    reviews_df = table(spark, data_dir, "reading_review").filter(
        col("is_fault").isNotNull()
    )
    labels_df = latest_per_key(
        reviews_df, ["reading_id"], ["reviewed_at", "review_id", "is_fault"]
    )
    labels_df = materialize(labels_df.select("reading_id", "is_fault"))
    history_df, _ = split_history(readings_df)
    reviewed_df = join_lookup_table(history_df, labels_df, ["reading_id"], "inner")
    training_df = _get_earliest_readings(
        reviewed_df, "kwh", "forecast_kwh", *PHASES, "signal_dbm", "is_fault"
    )

    features = _fault_features()
    model_path = store or new_scratch_path(spark, "faults")
    is_trained = train_fault_model(training_df, features, "is_fault", model_path)
    score = fault_score(features, model_path) if is_trained else lit(DECISION_THRESHOLD)
    # Score before deduplicating, so the shuffle carries one score instead of all measurements.
    scored_df = readings_df.withColumn("score", when(~is_historical(), score))
    _, new_df = split_history(_get_earliest_readings(scored_df, "score"))
    return new_df.select(
        "reading_id", "score", (col("score") >= DECISION_THRESHOLD).alias("flagged")
    )


def _get_earliest_readings(df: DataFrame, *columns: str) -> DataFrame:
    earliest_record = F.min(struct("loaded_at", *columns)).alias("first")
    return df.groupBy("reading_id").agg(earliest_record).select("reading_id", "first.*")


def _fault_features() -> list[Column]:
    """Build features from row-level check results and usage, voltage and signal deviations."""
    usage_ratio = try_divide("kwh", "forecast_kwh")
    voltages = [when(is_finite(col(phase)), col(phase)) for phase in PHASES]
    min_voltage = least(*voltages)
    max_voltage = greatest(*voltages)
    signal = col("signal_dbm").cast("double")
    deviations = [
        ramp(usage_ratio, 0.9, 0.7),
        ramp(usage_ratio, 1.2, 2.0),
        ramp(min_voltage, 215, 200),
        ramp(max_voltage, 245, 260),
        ramp(max_voltage - min_voltage, 10, 25),
    ]
    return [
        ~usage_meets_forecast(),
        ~is_voltage_in_range(),
        col("kwh").isNull(),
        ~is_finite(col("kwh")),
        ~col("kwh").between(*PLAUSIBLE_USE),
        col("forecast_kwh").isNull(),
        *deviations,
        ramp(signal, -90, -100),
        ramp(signal, -100, -120),
    ]


def learned_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest unique key, not-null, range and date completeness rule items for the main tables."""
    return suggest_items(
        {name: table(spark, data_dir, name) for name in PROFILED_TABLES}
    )
