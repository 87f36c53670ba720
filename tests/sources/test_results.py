import pytest

from plumbline.operators import check_nulls
from plumbline.operators.envelope import serialize_checked_rows
from plumbline.sources.legacy import Layout
from plumbline.sources.results import ResultStore
from tests.support.results import as_multiset

DAY = "20240410"
LABELS = {
    "run_id": "a",
    "run_version": "1",
    "run_date": DAY,
    "start_date": DAY,
    "end_date": DAY,
}


def parquet_size_bytes(directory):
    return sum(file.stat().st_size for file in directory.rglob("*.parquet"))


@pytest.mark.parametrize(
    "open_store", [ResultStore.in_folder, Layout("dq").store_in_folder]
)
def test_detail_storage_is_lossless_and_smaller_than_default_parquet(
    spark, tmp_path, open_store
):
    sample_df = spark.range(0, 20_000, numPartitions=1).selectExpr(
        "id", "hash(id) / 1000 AS kwh"
    )
    detail_df = serialize_checked_rows(check_nulls(sample_df, "kwh"))
    detail_df.write.parquet(str(tmp_path / "default"))

    store = open_store(spark, str(tmp_path / "store")).on(DAY)
    store.detail.append(detail_df, "a", LABELS)
    assert as_multiset(store.detail.read().select(*detail_df.columns)) == as_multiset(
        detail_df
    )
    assert parquet_size_bytes(tmp_path / "store") < 0.7 * parquet_size_bytes(
        tmp_path / "default"
    )
