"""Outlier checks on meter readings."""

from pyspark.sql import DataFrame, SparkSession

from plumbline.jobs import sql_parts as sql
from plumbline.jobs.metering import load_readings
from plumbline.operators.outliers import assess_outliers, check_outliers
from plumbline.operators.trimming import trim_outliers

QUARTILE_RANK_ERROR = 0.01


def outlier_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag usage outliers with the IQR rule, using exact quartiles over all readings."""
    return check_outliers(
        load_readings(spark, data_dir).select("reading_id", "kwh"), "kwh"
    )


_IS_INSIDE = f"""if(kwh IS NULL OR q1 IS NULL, NULL,
    NOT ({sql.is_low_outlier("kwh")} OR {sql.is_high_outlier("kwh")}))"""
_VERDICT = sql.result_and_basis(
    _IS_INSIDE, "outlier", "not_outlier", "far from the quartiles"
)
OUTLIER_IQR_SQL = f"""
WITH quartiles AS (SELECT {sql.quartiles("kwh")} FROM meter_reading)
SELECT *, {_VERDICT}
FROM (
    SELECT reading_id, kwh, (SELECT q1 FROM quartiles) AS q1, (SELECT q3 FROM quartiles) AS q3
    FROM meter_reading
)
"""


def outlier_iqr_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag usage outliers using approximate quartiles, so only the quantile sketch is shuffled."""
    readings = load_readings(spark, data_dir).select("reading_id", "kwh")
    return check_outliers(readings, "kwh", relative_error=QUARTILE_RANK_ERROR)


def outlier_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each station for phase A voltage outliers, using per-station quartiles."""
    station_stats = assess_outliers(
        load_readings(spark, data_dir), "volt_a", ["station_id"]
    )
    return station_stats.select(
        "station_id",
        "n_total",
        "q1",
        "q3",
        "n_low",
        "n_high",
        "n_unqualified",
        "summary",
    )


OUTLIER_BY_STATION_SQL = f"""
WITH quartiles AS (SELECT station_id, {sql.quartiles("volt_a")} FROM meter_reading GROUP BY 1)
SELECT r.station_id, count(*) AS n_total, q1, q3,
    count(*) FILTER ({sql.is_low_outlier("volt_a")}) AS n_low,
    count(*) FILTER ({sql.is_high_outlier("volt_a")}) AS n_high,
    n_low + n_high AS n_unqualified, {sql.summary()} AS summary
FROM meter_reading r JOIN quartiles q ON r.station_id IS NOT DISTINCT FROM q.station_id
GROUP BY r.station_id, q1, q3
"""


def outlier_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag usage outliers using per-meter quartiles, regardless of meter size."""
    readings = load_readings(spark, data_dir).select("reading_id", "meter_id", "kwh")
    return check_outliers(readings, "kwh", by=["meter_id"])


OUTLIER_BY_METER_SQL = f"""
WITH quartiles AS (SELECT meter_id, {sql.quartiles("kwh")} FROM meter_reading GROUP BY meter_id)
SELECT reading_id, r.meter_id, kwh, q1, q3, {_VERDICT}
FROM meter_reading r JOIN quartiles q ON r.meter_id IS NOT DISTINCT FROM q.meter_id
"""


def outlier_repeated_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively trim usage outliers until none remain, reporting each iteration's IQR fences."""
    return trim_outliers(load_readings(spark, data_dir), "kwh")
