"""Column expressions that remain efficient on very large arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    length,
    lit,
    sequence,
    size,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if it is referenced per array element."""
    return transform(F.array(value), body)[0]


def running_sums(values: Column) -> Column:
    """Return the prefix sums of an integer array, doubling the summed window at each step."""

    def add_shifted(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda value, index: value + coalesce(get(acc, index - stride), lit(0))
        )

    def compute_prefix_sums(array: Column) -> Column:
        steps = sequence(lit(0), length(F.bin(size(array))) - 1)
        return aggregate(
            transform(steps, lambda step: F.pow(lit(2), step).cast("int")),
            array,
            add_shifted,
        )

    return let(values, compute_prefix_sums)
