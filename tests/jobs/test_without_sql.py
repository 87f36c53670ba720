"""Test jobs with no SQL equivalent against brute force, error bounds or held-out data."""

import json
import math
from bisect import bisect_left, bisect_right

import pytest

from plumbline.jobs import comparisons, duplicates, learned, outliers, ranges, results
from plumbline.jobs.metering import table
from plumbline.sources import legacy
from tests.support import brute_force
from tests.support.results import as_multiset, connect_duckdb


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def read_kwh_values(data_dir):
    return [kwh for (kwh,) in query(data_dir, "SELECT kwh FROM meter_reading")]


def about(count):
    return pytest.approx(count, rel=0.03, abs=2 if count else 0)


def test_repeated_trim_matches_brute_force(spark, data_dir):
    expected = brute_force.trimming_passes(read_kwh_values(data_dir))
    assert len(expected) > 1
    assert as_multiset(outliers.outlier_repeated_trim(spark, data_dir)) == as_multiset(
        expected
    )


def test_approx_iqr_is_within_rank_error_and_classifies_every_row(spark, data_dir):
    values = read_kwh_values(data_dir)
    sorted_values = sorted(
        value for value in values if value is not None and not math.isnan(value)
    )
    rows = outliers.outlier_iqr_approx(spark, data_dir).collect()
    assert as_multiset(row.kwh for row in rows) == as_multiset(values)

    ((q1, q3),) = {(row.q1, row.q3) for row in rows}
    tolerance = 2 * outliers.QUARTILE_RANK_ERROR * len(sorted_values) + 1
    for quartile, fraction in [(q1, 0.25), (q3, 0.75)]:
        min_rank = bisect_left(sorted_values, quartile) + 1
        max_rank = bisect_right(sorted_values, quartile)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= fraction * len(sorted_values)
            <= max_rank + tolerance
        )
    lower = q1 - 1.5 * (q3 - q1)
    upper = q3 + 1.5 * (q3 - q1)
    for row in rows:
        assert (row.result is None) == (row.kwh is None)
        assert row.kwh is None or (row.result == "outlier") == (
            row.kwh < lower or row.kwh > upper
        )


def test_approx_duplicate_rate_is_within_tolerance(spark, data_dir):
    ((n_total,),) = query(data_dir, "SELECT count(*) FROM meter_reading")
    rows = duplicates.duplicate_rate_approx(spark, data_dir).collect()
    assert [row.key_name for row in rows] == [*duplicates.CANDIDATE_KEYS, "*"]
    for row in rows:
        distinct_keys = query(
            data_dir, f"SELECT DISTINCT {row.key_name} FROM meter_reading"
        )
        assert (row.n_total, row.n_distinct) == (n_total, about(len(distinct_keys)))
        assert row.surplus_ratio == (n_total - row.n_distinct) / n_total >= 0


def test_approx_overlap_is_within_tolerance(spark, data_dir):
    sql = """
        SELECT pay_date, count(DISTINCT r) FILTER (paid_at IS NOT NULL),
            count(DISTINCT r) FILTER (copied_at IS NOT NULL), count(DISTINCT r)
        FROM (SELECT *, row(payment_id, meter_id, amount, channel) AS r
            FROM (FROM payment UNION ALL BY NAME FROM payment_copy))
        GROUP BY pay_date"""
    expected = {day: tuple(map(about, counts)) for day, *counts in query(data_dir, sql)}
    rows = comparisons.compare_overlap_approx(spark, data_dir).collect()
    assert {
        row.pay_date: (row.n_source, row.n_copy, row.n_either) for row in rows
    } == expected
    for _, n_source, n_copy, n_either, n_different in rows:
        assert n_different == min(max(2 * n_either - n_source - n_copy, 0), n_either)


def test_sampled_assessment_uses_deterministic_unbiased_ten_percent_sample(
    spark, data_dir
):
    sql = """
        SELECT CAST(read_at AS DATE), count(*), avg(if(volt_a BETWEEN 207 AND 253
            AND volt_b BETWEEN 207 AND 253 AND volt_c BETWEEN 207 AND 253, 0, 1))
        FROM meter_reading GROUP BY 1"""
    expected = {
        day: (n_total, true_ratio) for day, n_total, true_ratio in query(data_dir, sql)
    }
    rows = ranges.assessment_sampled(spark, data_dir).collect()
    assert as_multiset(rows) == as_multiset(ranges.assessment_sampled(spark, data_dir))
    assert {row.read_day for row in rows} == expected.keys()
    for day, n_total, n_sampled, ratio, summary in rows:
        true_total, true_ratio = expected[day]
        assert n_total == true_total
        assert abs(n_sampled - n_total / 10) <= 2 * math.sqrt(n_total) + 2
        assert (summary == "passed") == (n_sampled > 0 and ratio <= 0.1)
        if n_sampled:
            assert (
                abs(ratio - true_ratio)
                <= 5 * math.sqrt(true_ratio * (1 - true_ratio) / n_sampled)
                + 5 / n_sampled
            )


def test_meters_cluster_by_serial_and_account(spark, odd_dir):
    def normalize_key(text):
        normalized = (text or "").strip(" ").upper()
        return None if normalized in ("", "UNKNOWN") else normalized

    meters = query(odd_dir, "SELECT meter_id, serial_no, account_no FROM meter")
    expected = brute_force.clusters(
        {meter_id: [normalize_key(a), normalize_key(b)] for meter_id, a, b in meters}
    )
    assert max(size for *_, size in expected) > 2
    assert as_multiset(duplicates.duplicate_clusters(spark, odd_dir)) == as_multiset(
        (*row, "unique" if row[-1] == 1 else "duplicate") for row in expected
    )


def test_legacy_export_round_trips(spark, odd_dir):
    exported_df = results.result_legacy_export(spark, odd_dir)
    assert exported_df.filter("dq_result = 'duplicate'").isEmpty()
    restored_df = legacy.from_layout(exported_df, legacy.Layout("dq").detail_columns)
    assert as_multiset(restored_df) == as_multiset(
        table(spark, odd_dir, "result_detail")
    )


def test_volume_baseline_outperforms_mean_on_held_out_hours(spark, medium_dir):
    sql = """SELECT CAST(strftime(read_at, '%Y%m%d%H') AS INT), count(*) FROM meter_reading
        WHERE read_at IS NOT NULL GROUP BY 1"""
    hourly_counts = dict(query(medium_dir, sql))
    february_counts = [
        count for hour, count in hourly_counts.items() if hour // 10_000 == 202402
    ]
    rows = learned.learned_volume_baseline(spark, medium_dir).collect()
    assert len(rows) == 31 * 24
    for hour, n_rows, expected, result in rows:
        assert n_rows == hourly_counts.get(hour, 0)
        assert (result == "in_range") == (0.5 * expected <= n_rows <= 1.5 * expected)

    nonempty_hours = [row for row in rows if row.n_rows]
    mean = sum(february_counts) / len(february_counts)
    absolute_error = sum(abs(row.n_rows - row.expected) for row in nonempty_hours)
    assert absolute_error <= 0.7 * sum(abs(row.n_rows - mean) for row in nonempty_hours)


def test_fault_ranking_meets_minimum_auc_on_held_out_readings(spark, medium_dir):
    sql = """SELECT DISTINCT ON (reading_id) reading_id, is_fault FROM reading_review
        WHERE is_fault IS NOT NULL ORDER BY reviewed_at DESC, review_id DESC"""
    labels = dict(query(medium_dir, sql))
    rows = learned.learned_fault_ranking(spark, medium_dir).collect()
    pos_scores = [row.score for row in rows if labels.get(row.reading_id)]
    neg_scores = sorted(
        row.score for row in rows if labels.get(row.reading_id) is False
    )
    u_statistic = (
        sum(
            bisect_left(neg_scores, score) + bisect_right(neg_scores, score)
            for score in pos_scores
        )
        / 2
    )
    assert u_statistic / (len(pos_scores) * len(neg_scores)) >= 0.85


def test_saved_model_scores_every_reading_after_training_period(
    spark, odd_dir, tmp_path
):
    sql = """SELECT reading_id FROM meter_reading GROUP BY reading_id
        HAVING min(loaded_at) >= '2024-03-01'"""
    rows = learned.learned_fault_ranking(spark, odd_dir, str(tmp_path)).collect()
    assert as_multiset([row.reading_id] for row in rows) == as_multiset(
        query(odd_dir, sql)
    )
    assert all(
        0 <= row.score <= 1 and row.flagged == (row.score >= 0.5) for row in rows
    )
    assert as_multiset(
        learned.learned_fault_ranking(spark, odd_dir, str(tmp_path))
    ) == as_multiset(rows)


def test_rule_suggestions_include_known_constraints(spark, small_dir):
    rows = learned.learned_rule_suggestions(spark, small_dir).collect()
    assert {(row.table_name, row.kind, row.check_object) for row in rows} >= {
        ("meter", "key", "meter_id"),
        ("payment", "key", "payment_id"),
        ("meter_reading", "required", "loaded_at"),
        ("meter_reading", "range", "volt_a"),
        ("daily_usage", "calendar", "day_text"),
    }
    assert all(
        json.loads(row.method_text)["object"] == row.check_object for row in rows
    )
