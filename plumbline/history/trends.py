"""Track how each rule item's check results change across runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from plumbline.functions.verdicts import FAILED, is_unqualified
from plumbline.operators.duplicates import latest_per_key
from plumbline.operators.ranking import running_totals
from plumbline.session import shuffle_partitions
from plumbline.sources.scratch import materialize
from plumbline.sources.tables import KeyedTable

# Overview rows have no item ID, so these columns form the item's composite key.
ITEM_KEY = ["rule_name", "check_method", "check_scene", "check_content", "check_object"]

_LATEST_ORDER_COLUMNS = ["run_version", "run_id", "summary", "run_date"]
_RUN_PAIR_KEY = ["run_id", "previous_run_id"]

# Target number of rows per salt bucket when joining a run's failures.
_SLICE_ROWS = 100_000


class LatestStatus:
    """A persisted table holding the latest overview row for each item."""

    def __init__(self, spark: SparkSession, path: str):
        columns = [*ITEM_KEY, "run_id", "run_version", "run_date", "summary"]
        self._table = KeyedTable(
            spark, path, ", ".join(f"{c} string" for c in columns), ITEM_KEY
        )

    def merge(self, overview_df: DataFrame) -> None:
        """Upsert only rows newer than the stored ones, so batches can arrive out of order."""
        stored_df = self._table.read().withColumn("_stored", lit(True))
        incoming_df = overview_df.withColumn("_stored", lit(False)).select(
            *stored_df.columns
        )
        latest_df = latest_per_key(
            stored_df.union(incoming_df), ITEM_KEY, [*_LATEST_ORDER_COLUMNS, "_stored"]
        )
        self._table.upsert(latest_df.filter(~col("_stored")))

    def read(self) -> DataFrame:
        """Return the latest status, one row per item."""
        return self._table.read()


def failure_streaks(overview_df: DataFrame) -> DataFrame:
    """Return one row per item and streak of consecutive failed runs, with its recovery version.

    Uses gaps-and-islands grouping: the runs in a streak and the passing run that ends it share
    the same count of preceding passes.
    """
    pass_flag = (~bool_or(col("summary") == FAILED)).cast("long").alias("passes")
    runs_df = overview_df.groupBy(*ITEM_KEY, "run_version").agg(pass_flag)
    runs_df = running_totals(runs_df, ITEM_KEY, ["run_version"], ["passes"])

    is_failed = col("passes") == 0
    version = col("run_version")
    passes_before = (col("passes_through") - col("passes")).alias("passes_before")
    streaks_df = runs_df.groupBy(*ITEM_KEY, passes_before).agg(
        F.min(when(is_failed, version)).alias("first_version"),
        F.max(when(is_failed, version)).alias("last_version"),
        count_if(is_failed).alias("n_runs"),
        F.max(when(~is_failed, version)).alias("recovered_version"),
    )
    return streaks_df.filter(col("n_runs") > 0).drop("passes_before")


def diff_runs(detail_df: DataFrame, overview_df: DataFrame) -> DataFrame:
    """Count distinct new, fixed and persisting failures between each item's consecutive runs."""
    unqualified_df = detail_df.filter(is_unqualified("check_result"))
    failures_df = materialize(unqualified_df.select("run_id", "sample_json").distinct())
    failure_counts_df = failures_df.groupBy("run_id").count()
    run_pairs_df = materialize(
        _with_previous_run(overview_df)
        .join(failure_counts_df.toDF("run_id", "n_now"), "run_id", "left")
        .join(
            failure_counts_df.toDF("previous_run_id", "n_before"),
            "previous_run_id",
            "left",
        )
        .fillna(0, ["n_now", "n_before"])
    )
    n_persisting = coalesce("n_shared", lit(0))
    return run_pairs_df.join(
        _count_shared_failures(failures_df, run_pairs_df), _RUN_PAIR_KEY, "left"
    ).select(
        *ITEM_KEY,
        *_RUN_PAIR_KEY,
        (col("n_now") - n_persisting).alias("n_new"),
        (col("n_before") - n_persisting).alias("n_fixed"),
        n_persisting.alias("n_persisting"),
    )


def _with_previous_run(overview_df: DataFrame) -> DataFrame:
    runs_df = overview_df.groupBy(*ITEM_KEY, "run_id").agg(
        F.min("run_version").alias("run_version")
    )
    runs_df = runs_df.withColumn("runs", lit(1).cast("long"))
    runs_df = running_totals(runs_df, ITEM_KEY, ["run_version", "run_id"], ["runs"])
    current_df = runs_df.select(*ITEM_KEY, "runs_through", "run_id")
    previous_df = current_df.withColumn("runs_through", col("runs_through") + 1)
    previous_df = previous_df.withColumnRenamed("run_id", "previous_run_id")
    return current_df.join(previous_df, [*ITEM_KEY, "runs_through"]).drop(
        "runs_through"
    )


def _count_shared_failures(
    failures_df: DataFrame, run_pairs_df: DataFrame
) -> DataFrame:
    """Count the failures common to both runs in each pair.

    The smaller run's failures are semi-joined against the larger run's, so a large run that appears
    in many pairs isn't replicated for each one. To avoid skew, no join uses run ID as its only key.
    """
    runs_by_size = array_sort(
        array(
            _run_size_struct("n_now", "run_id"),
            _run_size_struct("n_before", "previous_run_id"),
        )
    )
    smaller_run = runs_by_size[0]
    larger_run = runs_by_size[1]
    ((max_probe_rows,),) = run_pairs_df.agg(F.max(smaller_run["size"])).collect()
    n_salt_buckets = min(
        (max_probe_rows or 0) // _SLICE_ROWS + 1,
        shuffle_partitions(run_pairs_df.sparkSession),
    )
    salted_pairs_df = (
        run_pairs_df.filter(smaller_run["size"] > 0)
        .select(
            *_RUN_PAIR_KEY,
            smaller_run["id"].alias("smaller"),
            larger_run["id"].alias("larger"),
        )
        .distinct()
        .withColumn("slice", explode(sequence(lit(0), lit(n_salt_buckets - 1))))
    )
    return (
        failures_df.withColumnRenamed("run_id", "smaller")
        .withColumn("slice", pmod(F.hash("sample_json"), n_salt_buckets))
        .join(salted_pairs_df, ["smaller", "slice"])
        .join(
            failures_df.withColumnRenamed("run_id", "larger"),
            ["larger", "sample_json"],
            "semi",
        )
        .groupBy(*_RUN_PAIR_KEY)
        .agg(count("*").alias("n_shared"))
    )


def _run_size_struct(size_col: str, run_id_col: str) -> Column:
    return struct(col(size_col).alias("size"), col(run_id_col).alias("id"))
