"""Label rows by the first matching condition."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

OK = "ok"


def first_matching_label(conditions: Mapping[str, Column], default: str) -> Column:
    """Return the label of the first matching condition, or ``default`` if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items()),
        lit(default),
    )


def is_ok() -> Column:
    """Check whether the row's ``status`` is ``OK``."""
    return col("status") == OK


def add_status_check(label: str, condition: Column) -> Column:
    """Return ``label`` for ``OK`` rows matching ``condition``, else ``status``. Earlier failures take precedence."""
    return when(is_ok() & condition, label).otherwise(col("status"))
