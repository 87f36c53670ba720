"""Monthly data-quality trend report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc_nulls_last,
    inline,
    lag,
    lit,
    struct,
    substring,
    try_divide,
    when,
)

from plumbline.functions.verdicts import FAILED, is_unqualified


def monthly_report(detail: DataFrame, overview: DataFrame) -> DataFrame:
    """Return monthly run and checked-row counts by rule, by check method and overall.

    ``share`` is the row failure rate, ``previous_share`` the rate in the group's previous reported
    month, and ``worst_rank`` its rank within the same month and ``level``. Detail is aggregated per
    run first, so the windows process one row per group and month regardless of the store's size.
    """
    run_counts = detail.groupBy("run_id").agg(
        count("*").alias("n_total"),
        count_if(is_unqualified("check_result")).alias("n_unqualified"),
    )
    runs = (
        overview.groupBy("run_id", "rule_name", "check_method", "run_date")
        .agg(bool_or(col("summary") == FAILED).alias("failed"))
        .join(run_counts, "run_id", "left")
        .fillna(0, ["n_total", "n_unqualified"])
    )
    levels = {
        "rule": col("rule_name"),
        "method": col("check_method"),
        "all": lit("all"),
    }
    group_structs = [
        struct(lit(level).alias("level"), name.alias("group_name"))
        for level, name in levels.items()
    ]
    monthly_stats = (
        runs.select("*", inline(array(*group_structs)))
        .groupBy(substring("run_date", 1, 6).alias("run_month"), "level", "group_name")
        .agg(
            count("*").alias("n_runs"),
            count_if("failed").alias("n_failed"),
            F.sum("n_total").alias("n_total"),
            F.sum("n_unqualified").alias("n_unqualified"),
        )
        .withColumn("share", try_divide("n_unqualified", "n_total"))
    )
    lag_window = Window.partitionBy("level", "group_name").orderBy("run_month")
    rank_window = Window.partitionBy("level", "run_month").orderBy(
        desc_nulls_last("share")
    )
    rank = when(col("share").isNotNull(), F.rank().over(rank_window)).cast("long")
    return monthly_stats.withColumns(
        {"previous_share": lag("share").over(lag_window), "worst_rank": rank}
    )
