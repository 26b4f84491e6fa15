"""Dense-vector expressions over ``array<double>`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_array(values: Sequence[float]) -> Column:
    """An ``array<double>`` literal."""
    return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")


def sql_double(v: float) -> str:
    """A Spark SQL double literal that parses back to exactly ``v``."""
    v = float(v)
    if v != v:
        return "CAST('NaN' AS DOUBLE)"
    if v in (float("inf"), float("-inf")):
        return f"CAST('{'-' if v < 0 else ''}Infinity' AS DOUBLE)"
    return f"({v!r}D)"


def dot_sql(features: str, weights: Sequence[float], inline: bool = True) -> str:
    """SQL text of ``features · weights`` summed left to right.

    ``inline=True`` writes a plain sum of products with the weights as
    literals: it compiles into the stage's generated code, the fast form
    for a pass over many rows.  ``inline=False`` keeps the weights in one
    array literal under ``zip_with`` / ``aggregate``: evaluated element by
    element, but its generated code does not change with the weights, so a
    loop that rebuilds the plan every step over few rows skips recompiling.
    Both add the products in the same order, so they give equal results.
    Built as text so that a plan is a single parse however many weights.
    """
    if not len(weights):
        return "0D"
    if inline:
        return "(" + " + ".join(f"{features}[{j}] * {sql_double(w)}" for j, w in enumerate(weights)) + ")"
    arr = "array(" + ", ".join(sql_double(w) for w in weights) + ")"
    return f"aggregate(zip_with({features}, {arr}, (a, b) -> a * b), 0D, (acc, v) -> acc + v)"


def sigmoid_sql(margin: str) -> str:
    return f"(1D / (1D + exp(-({margin}))))"
