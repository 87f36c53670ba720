import pytest

from plumbline.bounds import Bounds
from plumbline.operators.envelope import serialize_checked_rows
from plumbline.plans import items
from plumbline.plans.routes import check_item
from plumbline.plans.validation import parse_item
from tests.support.items import item, limits
from tests.support.results import as_multiset

ONE_DAY = Bounds("20240301", "20240301")
EQUALITY_LIMITS = limits("y>=x", "y<=x")


@pytest.fixture
def detail(spark):
    def run_check(text, bounds=ONE_DAY):
        return as_multiset(
            serialize_checked_rows(
                check_item(parse_item(spark, text), bounds, spark.sql)
            ).drop("basis")
        )

    return run_check


def test_sample_columns_can_share_names_with_check_columns(detail):
    content = "select 7 as num, 'a' as result, 'b' as basis, 1 as c0, 2 as c0, 1.5 + 1"
    fields = '"num":7,"result":"a","basis":"b","c0":1,"c0":2,"(1.5 + 1)":2.5,"num":1'
    assert detail(item(items.DUPLICATE_ROWS, content)) == as_multiset(
        [(f"{{{fields}}}", "unique")]
    )


@pytest.mark.parametrize("target", ["V", " v ", "`v`", "s.inner"])
def test_check_object_follows_sql_name_resolution(detail, target):
    content = "select int(null) as v, named_struct('inner', int(null)) as s"
    assert detail(item(content=content, target=target)) == as_multiset(
        [('{"s":{}}', "null")]
    )


@pytest.mark.parametrize(
    "content",
    [
        "select 1 as v;\n",
        "select 1 as v -- why",
        "with t as (select 1 as v) select * from t",
    ],
)
def test_sample_query_supports_semicolons_comments_and_ctes(detail, content):
    assert detail(item(content=content)) == as_multiset([('{"v":1}', "not_null")])


def test_key_expressions_can_contain_commas(detail):
    text = item(
        items.DUPLICATE_KEYS, "values ('a,'), ('a')", "replace(col1, ',', ''), 1"
    )
    rows = ['{"col1":"a,","num":2}', '{"col1":"a","num":2}']
    assert detail(text) == as_multiset((row, "duplicate") for row in rows)


def test_wave_check_compares_with_previous_calendar_day(detail):
    content = "select v from values ('20240229', 5), ('20240301', 5) t(d, v) where d = ${startDate}"
    assert detail(item(items.WAVE, content, **EQUALITY_LIMITS)) == as_multiset(
        [('{"v":5,"rn":1}', "in_range")]
    )


def test_comparison_uses_side_aliases_and_matches_columns_by_name(detail):
    text = item(
        items.COMPARISON, "select 1 a, 2 b", "old new", content2="select 2 B, 1 a"
    )
    assert detail(text) == as_multiset(
        [('{"a":1,"b":2,"rn_old":[1],"rn_new":[1]}', "same")]
    )
