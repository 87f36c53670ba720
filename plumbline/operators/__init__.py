"""Data quality checks, implemented as DataFrame transformations.

``check_*`` and ``compare_*`` return the sample's rows with ``result`` and ``basis`` columns.
``assess*`` return one pass/fail result per sample or group.
"""

from plumbline.operators.assessment import assess, assess_drawn, scorecard
from plumbline.operators.clusters import check_duplicate_clusters
from plumbline.operators.compare import (
    compare_counts,
    compare_keyed,
    compare_rows,
    compare_totals,
)
from plumbline.operators.completeness import (
    assess_completeness,
    check_missing_dates,
    missing_spans,
)
from plumbline.operators.duplicates import (
    assess_duplicates,
    check_duplicates,
    classify_repeats,
)
from plumbline.operators.nulls import assess_foreign_key, check_nulls, profile_nulls
from plumbline.operators.outliers import assess_outliers, check_outliers
from plumbline.operators.ranges import NullPolicy, check_range, check_relative_range
from plumbline.operators.sketches import estimate_overlap, estimate_uniqueness
from plumbline.operators.trimming import trim_outliers
from plumbline.operators.waves import (
    assess_waves,
    check_volume_wave,
    check_wave,
    check_wave_values,
)

__all__ = [
    "NullPolicy",
    "assess",
    "assess_completeness",
    "assess_drawn",
    "assess_duplicates",
    "assess_foreign_key",
    "assess_outliers",
    "assess_waves",
    "check_duplicate_clusters",
    "check_duplicates",
    "check_missing_dates",
    "check_nulls",
    "check_outliers",
    "check_range",
    "check_relative_range",
    "check_volume_wave",
    "check_wave",
    "check_wave_values",
    "classify_repeats",
    "compare_counts",
    "compare_keyed",
    "compare_rows",
    "compare_totals",
    "estimate_overlap",
    "estimate_uniqueness",
    "missing_spans",
    "profile_nulls",
    "scorecard",
    "trim_outliers",
]
