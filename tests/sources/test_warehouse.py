from plumbline.sources.warehouse import Warehouse
from tests.support.results import get_physical_plan


def test_warehouses_are_isolated_and_do_not_leak_views(spark, small_dir, odd_dir):
    query = "SELECT count(*) FROM Station"
    small = Warehouse(spark, small_dir)
    edge_case = Warehouse(spark, odd_dir)
    counts = [
        warehouse.sql(query).first()[0] for warehouse in (small, edge_case, small)
    ]
    assert counts[0] == counts[2] != counts[1]
    assert not spark.catalog.tableExists("station")


def test_sql_preserves_literal_braces_and_ctes(spark, small_dir):
    query = (
        "WITH meter AS (SELECT '{station} {{}}' AS text) SELECT text FROM meter -- end"
    )
    assert Warehouse(spark, small_dir).sql(query).collect() == [("{station} {{}}",)]


def test_sql_applies_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(
        Warehouse(spark, small_dir).sql("SELECT kwh FROM meter_reading WHERE dt = '1'")
    )
    assert "EqualTo(dt,1)" in plan
    assert "ReadSchema: struct<dt:string,kwh:double>" in plan
