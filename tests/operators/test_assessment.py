import pytest
from pyspark.sql.functions import col

from plumbline.functions.verdicts import VERDICTS
from plumbline.operators import assess, assess_drawn, check_range
from tests.support.results import as_multiset


@pytest.mark.parametrize(
    "results, expected",
    [
        (["null"] + ["not_null"] * 9, (10, 0, 1, 0.1, "passed")),
        (["null"] + ["not_null"] * 7, (8, 0, 1, 0.125, "failed")),
        (["null"] + [None] * 9, (10, 9, 1, 0.1, "passed")),
        ([], (0, 0, 0, None, "failed")),
        (
            [label for v in VERDICTS for label in (v.bad, v.good)],
            (12, 0, 6, 0.5, "failed"),
        ),
    ],
)
def test_ten_percent_failure_rate_passes_and_empty_sample_fails(
    frame, results, expected
):
    assert assess(frame("result string", results)).first() == expected


def test_reports_exactly_the_expected_groups(frame):
    rows = [(None, "same", 3), (None, "different", 1), (9, "same", 1)]
    checked = frame("g int, result string, n bigint", rows)
    groups = frame("g int", [None, 1])
    assessed = assess(checked, ["g"], groups=groups, weight=col("n"), tolerance=0.25)
    assert as_multiset(assessed) == as_multiset(
        [(None, 4, 0, 1, 0.25, "passed"), (1, 0, 0, 0, None, "failed")]
    )


def test_sampling_is_independent_of_partitioning(spark):
    checked = check_range(spark.range(5_000), ["id"], 0, 3_999)
    first, second = (
        assess_drawn(checked.repartition(n), ["id"], 0.1).first() for n in (2, 7)
    )
    assert first == second
    assert (first.n_drawn, first.ratio) == pytest.approx((500, 0.2), rel=0.25)
