"""Named quality rules: tag rows with the rules they break, split, quarantine."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERRORS = "_dq_errors"


@dataclass(frozen=True)
class Rule:
    """A quality rule: ``code`` is reported when ``breaks(df)`` is TRUE.

    A predicate that evaluates to NULL does not fire, so a comparison rule
    stays silent on NULL input and the matching NULL rule reports it.
    """

    code: str
    breaks: Callable[[], Column]


def is_null(column: str) -> Callable[[], Column]:
    return lambda: F.col(column).isNull()


def below(column: str, bound: float, inclusive: bool = False) -> Callable[[], Column]:
    if inclusive:
        return lambda: F.col(column) <= bound
    return lambda: F.col(column) < bound


def not_before(start: str, end: str) -> Callable[[], Column]:
    """Fires when ``start`` is at or after ``end``."""
    return lambda: F.col(start) >= F.col(end)


def violations(rules: Sequence[Rule]) -> Column:
    """Array of the codes of broken rules, in rule order, with no NULL elements."""
    if not rules:
        raise ValueError("at least one rule is needed")
    return F.array_compact(F.array(*[F.when(r.breaks(), F.lit(r.code)) for r in rules]))


def tag_rules(df: DataFrame, rules: Sequence[Rule], column: str = ERRORS) -> DataFrame:
    """Add ``column``: the list of rules each row breaks (empty when valid)."""
    return df.withColumn(column, violations(rules))


def any_broken(rules: Sequence[Rule]) -> Column:
    """TRUE when a row breaks at least one rule (cheaper than building the list)."""
    fired = [F.coalesce(r.breaks(), F.lit(False)) for r in rules]
    out = fired[0]
    for f in fired[1:]:
        out = out | f
    return out


def quarantine_rows(
    invalid: DataFrame, column: str = ERRORS, error_column: str = "error_type"
) -> DataFrame:
    """One row per invalid row and broken rule; identical input rows each keep theirs."""
    return invalid.withColumn(error_column, F.explode(column))
