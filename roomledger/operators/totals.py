"""Mergeable per-room aggregates, whose partial results can be combined across any partitioning of the students."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType

from roomledger.schema import BIGINT, UTC_TIME


class AggregateSpec(NamedTuple):
    """A per-student SQL expression (``of_student``) and the function that aggregates its values or partial results (``merge``)."""

    kind: DataType
    of_student: str
    merge: Callable[[Column | str], Column]


# Use birth years rather than ages so that the aggregates are valid for any as-of date.
AGGREGATE_SPECS = {
    "students_count": AggregateSpec(BIGINT, "1", F.sum),
    "known_ages": AggregateSpec(BIGINT, "int(birthday IS NOT NULL)", F.sum),
    "birth_year_sum": AggregateSpec(BIGINT, "year(birthday)", F.sum),
    "earliest_birthday": AggregateSpec(UTC_TIME, "birthday", F.min),
    "latest_birthday": AggregateSpec(UTC_TIME, "birthday", F.max),
}


def contribution_columns(names: Iterable[str]) -> list[Column]:
    """Return the per-student input column for each named aggregate."""
    return [expr(AGGREGATE_SPECS[name].of_student).alias(name) for name in names]


def merge_aggregates(names: Iterable[str]) -> list[Column]:
    """Return expressions that merge per-student inputs or partial results for the named aggregates."""
    return [AGGREGATE_SPECS[name].merge(name).alias(name) for name in names]


def build_student_aggregates() -> list[Column]:
    """Return expressions that compute all aggregates directly from student rows."""
    return [
        spec.merge(expr(spec.of_student)).alias(name)
        for name, spec in AGGREGATE_SPECS.items()
    ]
