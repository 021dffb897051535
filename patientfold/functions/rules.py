"""Helpers for rule evaluation, sort keys and controlling predicate pushdown."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_matching_rules(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions, in order. Null conditions are treated as false."""
    names = (
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return F.array_remove(F.array(*names), "")


def first_matching_rule(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, or `otherwise` if there is none."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items()),
        F.lit(otherwise),
    )


def nulls_last_sort_fields(*column_names: str) -> list[Column]:
    """Return struct fields that contain the given columns and sort by them in ascending order, nulls last."""
    return [
        field
        for name in column_names
        for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    ]


def with_pushdown_barrier(*columns: Column | str) -> Column:
    """Project expensive named columns so that a downstream filter does not recompute them.

    The optimizer pushes a filter below a projection by duplicating the expressions it references, but it
    does not push down filters on the output of a generator.
    """
    return F.inline(F.array(F.struct(*columns)))
