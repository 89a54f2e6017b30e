"""Compile rule formulas on a metric value into column expressions that never raise."""

from __future__ import annotations

import ast
import operator
import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_FORMULA = re.compile(rf"(?:{_NUMBER}|value|[-+*/()<>=!\s])++", re.ASCII)
_UNARY_SIGNS = {ast.UAdd: 1.0, ast.USub: -1.0}
_ARITHMETIC = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mult: operator.mul,
    ast.Div: F.try_divide,
}
_COMPARISONS = {
    ast.Gt: operator.gt,
    ast.Lt: operator.lt,
    ast.GtE: operator.ge,
    ast.LtE: operator.le,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
}


def compile_comparison(formula: str, value: Column) -> Column | None:
    """Compile a formula such as ``100 / value > 30`` into a boolean column.

    A formula compares two expressions built from ``value``, numbers, ``+ - * /`` and parentheses,
    using double arithmetic. The column is null on division by zero. Returns None instead of a
    column if the formula is invalid.
    """
    divisors = []

    def compile_node(node: ast.expr) -> Column:
        match node:
            case ast.Name("value"):
                return value
            case ast.Constant(float(number)):
                return F.lit(number)
            case ast.UnaryOp(sign, operand) if type(sign) in _UNARY_SIGNS:
                return compile_node(operand) * _UNARY_SIGNS[type(sign)]
            case ast.BinOp(left, op, right) if type(op) in _ARITHMETIC:
                operands = compile_node(left), compile_node(right)
                divisors.extend(operands[1:] if isinstance(op, ast.Div) else ())
                return _ARITHMETIC[type(op)](*operands)
        raise SyntaxError(formula)

    if not _FORMULA.fullmatch(formula):
        return None
    normalized = re.sub(_NUMBER, lambda literal: f" {float(literal[0])!r} ", formula)
    try:
        match ast.parse(" ".join(normalized.split()), mode="eval").body:
            case ast.Compare(left, [op], [right]) if type(op) in _COMPARISONS:
                lhs, rhs = compile_node(left), compile_node(right)
            case _:
                return None
    except (SyntaxError, RecursionError, MemoryError):
        return None
    # Spark orders NaN above all numbers, whereas under IEEE 754 only != is true for NaN.
    nan_case = F.when(F.isnan(lhs) | F.isnan(rhs), isinstance(op, ast.NotEq))
    result = nan_case.otherwise(_COMPARISONS[type(op)](lhs, rhs))
    return F.when(
        reduce(operator.and_, (divisor != 0 for divisor in divisors), F.lit(True)),
        result,
    )
