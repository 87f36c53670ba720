"""Incremental daily duplicate checks that handle late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count, lit, when
from pyspark.sql.types import StructType

from plumbline.operators.duplicates import assess_key_counts
from plumbline.operators.skew import join_lookup_table
from plumbline.sources.digests import NameConflictError, content_digest
from plumbline.sources.folders import Folder
from plumbline.sources.local import as_struct
from plumbline.sources.scratch import materialize
from plumbline.sources.tables import KeyedTable

_STATUS_FIELDS = """n_total bigint, n_unqualified bigint, summary string,
    last_change string, load_no bigint"""


class DuplicateStatus:
    """Stored duplicate check results per ``day`` and ``by`` group of an incrementally loaded table.

    ``schema`` is the checked table's schema. A load rechecks and upserts only the affected groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        day: str,
        by: Sequence[str] = (),
    ):
        self._day = day
        self._groups = [*by, day]
        self._keys = list(dict.fromkeys([*self._groups, *keys]))
        status_schema = StructType(
            [*[schema[name] for name in self._groups], *as_struct(_STATUS_FIELDS)]
        )
        self._status = KeyedTable(spark, path, status_schema, self._groups)
        self._receipts = Folder(spark, path) / "_loads"

    def apply(
        self, load_df: DataFrame, load_no: int, earlier: DataFrame | None
    ) -> None:
        """Update the results for a load. ``earlier`` holds the rows of all previous loads, if any.

        Load numbers must increase, and reapplying a load is a no-op. Using a past number with
        different rows raises ``NameConflictError``. If ``earlier`` is partitioned by day, only the
        partitions affected by the load are read.
        """
        load_marker = (
            self._receipts / f"{load_no}-{content_digest(load_df.select(*self._keys))}"
        )
        if load_no <= self._status.version:
            if not load_marker.exists():
                raise NameConflictError(f"load {load_no}")
            return
        load_marker.create()
        keys_df = load_df.select(*self._keys, lit(True).alias("_is_new"))
        if earlier is not None:
            affected_df = self._touched(earlier.select(*self._keys), load_df)
            keys_df = keys_df.unionByName(affected_df.withColumn("_is_new", lit(False)))

        all_new = bool_and("_is_new")
        counts_df = keys_df.groupBy(*self._keys).agg(
            count("*").alias("num"), all_new.alias("_is_new")
        )
        change_type = when(all_new, "inserted").otherwise("updated")
        results_df = assess_key_counts(counts_df, self._groups, last_change=change_type)
        self._status.upsert(
            results_df.withColumn("load_no", lit(load_no).cast("long")), load_no
        )

    def read(self) -> DataFrame:
        """Return the stored results.

        ``last_change`` indicates whether the latest load inserted, updated or kept each row.
        """
        is_from_last_load = col("load_no") == self._status.version
        last_change = when(is_from_last_load, col("last_change")).otherwise("kept")
        return (
            self._status.read().withColumn("last_change", last_change).drop("load_no")
        )

    def _touched(self, earlier: DataFrame, load_df: DataFrame) -> DataFrame:
        groups_df = materialize(load_df.select(*self._groups).distinct())
        # Distinct days are few enough to collect, and as literals they enable partition pruning.
        days = [day for (day,) in groups_df.select(self._day).distinct().collect()]
        day = col(self._day)
        pruned_df = earlier.filter(day.isin(days) | (day.isNull() & lit(None in days)))
        return join_lookup_table(pruned_df, groups_df, self._groups, "left_semi")
