import random
from math import inf, nan

import pytest
from pyspark.sql.functions import col, lit

from plumbline.functions.formulas import (
    LimitError,
    linear_formula,
    parse_formula,
    parse_number,
)
from tests.support.brute_force import evaluate_formula
from tests.support.results import column, comparable


@pytest.fixture
def evaluate(frame):
    return lambda text, *xs: column(
        frame("x double", xs), parse_formula(text)(col("x"))
    )


@pytest.mark.parametrize(
    "text, x, expected",
    [
        ("  y<= -(1 - x) * 2 ", 4.0, 6.0),
        ("y =.5e1*x+1.", 2.0, 11.0),
        ("y>=7", None, None),
        ("y>=1/2", 0.0, 0.5),
        ("y>=x/0", -1.0, -inf),
        ("y>=1/x", -0.0, -inf),
        ("y>=x/x", 0.0, nan),
        ("y>=x%2", -5.5, -1.5),
        ("y>=x%0", 1.0, nan),
        ("y>=3%x", inf, 3.0),
        ("y>=Math.log(x)", 0.0, -inf),
        ("y>=Math.log(x)", -1.0, nan),
        ("y>=Math.sqrt(x)", -1.0, nan),
        ("y>=Math.exp(x)", 1000.0, inf),
        ("y>=Math.pow(1, x)", inf, nan),
        ("y>=Math.round(x)", 2.5, 3.0),
        ("y>=Math.round(x)", -2.5, -2.0),
        ("y>=Math.round(x)", 0.49999999999999994, 0.0),
        ("y>=Math.floor(x)", -1e300, -1e300),
        ("y>=1/Math.ceil(x)", -0.7, -inf),
        ("y>=Math.min(x, 1, 2)", nan, nan),
        ("y>=Math.min(x, 0)", inf, 0.0),
        ("y>=1/Math.min(x, 0)", -0.0, -inf),
        ("y>=1/Math.max(x, 0)", -0.0, inf),
    ],
)
def test_formulas_follow_javascript_semantics(evaluate, text, x, expected):
    assert comparable(evaluate(text, x)) == comparable([expected])


def test_literals_are_doubles_not_decimals(evaluate):
    assert evaluate("y>=0.1*0.2", 0.0) == [0.020000000000000004]


def random_formula(rng, depth):
    if depth == 0:
        return rng.choice(["x", "x", "0", "0.5", "2", "3.25"])
    a, b = (random_formula(rng, rng.randrange(depth)) for _ in range(2))
    unary = rng.choice(["abs", "sqrt", "floor", "ceil", "round", "log", "exp"])
    binary = rng.choice(["pow", "min", "max"])
    operator = rng.choice("+-*/")
    return rng.choice(
        [f"({a}{operator}{b})", f"(-Math.{unary}({a}))", f"Math.{binary}({a},{b})"]
    )


@pytest.mark.parametrize("seed", range(25))
def test_random_formulas_match_ieee_arithmetic(evaluate, seed):
    text = "y>=" + random_formula(random.Random(seed), 5)
    xs = [0.0, 1.0, -2.5, 0.3, 700.0, inf, -inf, nan]
    assert comparable(evaluate(text, *xs)) == comparable(
        [evaluate_formula(text, x) for x in xs]
    )


def test_deep_nesting_avoids_exponential_expression_growth(evaluate):
    assert evaluate("y>=" + "Math.round(" * 25 + "x" + ")" * 25, 1.5) == [2.0]


@pytest.mark.parametrize(
    "body",
    [
        "",
        "margin*x",
        "0.9*(x",
        "x**2",
        "x//2",
        "2x",
        "0x10",
        "x--1",
        "x,1",
        "x>1",
        "x(2)",
        "'1'",
    ]
    + [
        "Math.sin(x)",
        "Math.pow(x)",
        "Math.abs",
        "Math.PI",
        "__import__('os')",
        "(" * 500 + "x",
    ],
)
def test_parse_formula_rejects_invalid_expressions(body):
    with pytest.raises(LimitError):
        parse_formula(f"y>={body}")


def test_parse_number_accepts_only_decimal_notation():
    assert [parse_number(text) for text in (" 207 ", "-.5", "+1e3")] == [
        207,
        -0.5,
        1000,
    ]
    for text in ("253 V", "NaN", "inf", "1_000", "", "１"):
        with pytest.raises(LimitError):
            parse_number(text)


def test_linear_formula_round_trips_exactly(spark, evaluate):
    slope, intercept = -1 / 3e9, -2e30 / 7
    (text,) = column(spark.range(1), linear_formula("y>=", lit(slope), lit(intercept)))
    assert evaluate(text, 1e39) == [slope * 1e39 + intercept]
