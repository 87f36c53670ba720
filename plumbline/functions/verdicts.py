"""Check outcome labels: a result and reason per row, and a pass/fail summary per sample."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, elt, lit, try_divide, when

from plumbline.functions.columns import ColumnOrName, as_column

RESULT = "result"
BASIS = "basis"

PASSED = "passed"
FAILED = "failed"
# Summary status for an item that cannot run.
ERROR = "error"

# Maximum fraction of failing rows allowed in a passing sample.
TOLERANCE = 0.1


@dataclass(frozen=True)
class Verdict:
    """The fail and pass labels for a check type, and the reason reported on failure."""

    bad: str
    good: str
    reason: str

    def result(self, is_valid: Column) -> Column:
        """Return the pass or fail label; null (undetermined) where ``is_valid`` is null."""
        return elt(is_valid.cast("int") + 1, lit(self.bad), lit(self.good))

    def attach(self, df: DataFrame, is_valid: Column) -> DataFrame:
        """Append ``result`` and ``basis`` columns to ``df``, replacing any existing ones."""
        flagged_df = df.withColumn("_is_good", is_valid).drop(RESULT, BASIS)
        is_valid = col("_is_good")
        verdict = {
            RESULT: self.result(is_valid),
            BASIS: when(~is_valid, self.reason).otherwise(""),
        }
        return flagged_df.withColumns(verdict).drop("_is_good")


RANGE = Verdict("out_of_range", "in_range", "outside its limits")
NULL = Verdict("null", "not_null", "no value")
OUTLIER = Verdict("outlier", "not_outlier", "far from the quartiles")
DUPLICATE = Verdict("duplicate", "unique", "seen more than once")
MISSING = Verdict("missing", "present", "no rows for this date")
COMPARE = Verdict("different", "same", "on one side only")

VERDICTS = (RANGE, NULL, OUTLIER, DUPLICATE, MISSING, COMPARE)


def is_unqualified(result: ColumnOrName) -> Column:
    """Test whether a result is a fail label. Null (undetermined) results are not failures."""
    result = as_column(result)
    return result.isNotNull() & result.isin([verdict.bad for verdict in VERDICTS])


def summary(
    n_unqualified: ColumnOrName = "n_unqualified",
    n_total: ColumnOrName = "n_total",
    tolerance: float = TOLERANCE,
) -> Column:
    """Return ``passed`` if the row failure rate is at most ``tolerance``. An empty sample fails."""
    failure_rate = try_divide(as_column(n_unqualified), as_column(n_total))
    return when(failure_rate <= tolerance, PASSED).otherwise(FAILED)
