"""Compile limit formulas into Column expressions.

A formula such as ``y>=0.9*x`` is a three-character prefix followed by arithmetic in ``x``:
numbers, ``+ - * / %``, signs, parentheses and the ``Math.`` functions listed below. Evaluation
follows JavaScript semantics, so no row can raise an error: ``1/0`` is infinity and
``Math.log(-1)`` is NaN. The text is never executed as code, and any other syntax is rejected.
"""

import ast
import math
import operator
import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    exp,
    format_string,
    lit,
    ln,
    rint,
    sqrt,
    transform,
    try_divide,
    try_mod,
    when,
)

Formula = Callable[[Column], Column]

_PREFIX_LENGTH = len("y>=")
_NUMBER = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_TOKENS = re.compile(
    rf"(?>(?>{_NUMBER})(?!x)|Math\.[a-z]+|\+(?!\+)|-(?!-)|[x*/%(), ])+"
)

# The guards below reference an operand several times, which would multiply the expression size
# at each nesting level. Longer operations bind their operands in a lambda instead of inlining.
_MAX_INLINE_LENGTH = 48


class LimitError(ValueError):
    """Raised when a limit is neither a valid number nor a valid formula."""


def parse_number(text: str) -> float:
    """Parse a decimal string into a constant limit."""
    if not re.fullmatch(rf"[+-]?{_NUMBER}", text.strip()):
        raise LimitError(f"{text!r} is not a decimal number")
    return float(text)


def parse_formula(text: str) -> Formula:
    """Compile a formula into a function of a double column ``x``. Null ``x`` gives a null limit."""
    body = " ".join(text.strip()[_PREFIX_LENGTH:].split())
    try:
        if not _TOKENS.fullmatch(body):
            raise SyntaxError("unknown name or symbol")
        formula = _compile_node(ast.parse(body, mode="eval").body)
    except (SyntaxError, RecursionError) as error:
        raise LimitError(
            f"{text!r} is not plain arithmetic in x: {error.args[0]}"
        ) from None
    return lambda x: when(x.isNotNull(), formula(x))


def linear_formula(prefix: str, slope: Column, intercept: Column) -> Column:
    """Format ``prefix`` followed by ``slope*x+(intercept)``, at full double precision."""
    return format_string(
        f"{prefix}%s*x+(%s)", slope.cast("string"), intercept.cast("string")
    )


def _reciprocal(value: Column) -> Column:
    return F.pow(value, -1.0)


def _divide(dividend: Column, divisor: Column) -> Column:
    return coalesce(try_divide(dividend, divisor), dividend * _reciprocal(divisor))


def _remainder(dividend: Column, divisor: Column) -> Column:
    return coalesce(try_mod(dividend, divisor), lit(math.nan))


def _log(value: Column) -> Column:
    return coalesce(ln(value), when(value == 0, -math.inf).otherwise(math.nan))


def _floor(value: Column) -> Column:
    # Spark's floor returns a bigint, which cannot represent NaN, infinity or large doubles.
    nearest = rint(value)
    return nearest - (nearest > value).cast("double")


def _round_half_up(value: Column) -> Column:
    nearest = rint(value)
    return when(value - nearest == 0.5, value + 0.5).otherwise(nearest)


def _max(*values: Column) -> Column:
    if len(values) == 1:
        return values[0]
    greatest = F.greatest(*values)
    # Spark treats 0.0 and -0.0 as equal, so use their reciprocals to distinguish them.
    has_positive = F.greatest(*map(_reciprocal, values)) > 0
    return when(greatest != 0, greatest).when(has_positive, 0.0).otherwise(-0.0)


_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mult: operator.mul,
    ast.Div: _divide,
    ast.Mod: _remainder,
    ast.USub: operator.neg,
    ast.UAdd: lambda value: value,
}

# Supported Math functions: name -> (arity, implementation). An arity of None means one or more.
_FUNCTIONS = {
    "Math.abs": (1, F.abs),
    "Math.pow": (2, F.pow),
    "Math.min": (None, lambda *values: -_max(*map(operator.neg, values))),
    "Math.max": (None, _max),
    "Math.sqrt": (1, sqrt),
    "Math.floor": (1, _floor),
    "Math.ceil": (1, lambda value: -_floor(-value)),
    "Math.round": (1, _round_half_up),
    "Math.log": (1, _log),
    "Math.exp": (1, exp),
}


def _compile_node(node: ast.expr) -> Formula:
    match node:
        case ast.Name(id="x"):
            return lambda x: x
        case ast.Constant(value=int() | float() as number):
            return lambda x: lit(float(str(number)))
        case ast.UnaryOp(op=op, operand=operand) if type(op) in _OPERATORS:
            return _compile_operation(node, _OPERATORS[type(op)], [operand])
        case ast.BinOp(left=left, op=op, right=right) if type(op) in _OPERATORS:
            return _compile_operation(node, _OPERATORS[type(op)], [left, right])
        case ast.Call(func=name, args=[_, *_] as args) if (
            ast.unparse(name) in _FUNCTIONS
        ):
            arity, function = _FUNCTIONS[ast.unparse(name)]
            if arity in (None, len(args)):
                return _compile_operation(node, function, args)
    raise SyntaxError(f"{ast.unparse(node)} is not allowed")


def _compile_operation(
    node: ast.expr, function: Callable[..., Column], args: list[ast.expr]
) -> Formula:
    operands = [_compile_node(arg) for arg in args]

    def apply_inline(x: Column) -> Column:
        return function(*[operand(x) for operand in operands])

    def apply_via_lambda(x: Column) -> Column:
        values = array(array(*[operand(x) for operand in operands]))
        return transform(
            values, lambda v: function(*[v[i] for i in range(len(operands))])
        )[0]

    return (
        apply_inline
        if node.end_col_offset - node.col_offset <= _MAX_INLINE_LENGTH
        else apply_via_lambda
    )
