"""Small column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The product categories the planning model knows, in lower case.
CATEGORIES = ("electronics", "consumables", "industrial")


def normalized_id(col: str | Column) -> Column:
    """Ids compare without surrounding blanks and case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def normalized_category(col: str | Column = "category") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def week_start(col: str | Column = "date") -> Column:
    """Monday of the Monday-to-Sunday week holding the date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("week", c).cast("date")


def day_of_week(col: str | Column = "date") -> Column:
    """Monday 0 to Sunday 6."""
    c = F.col(col) if isinstance(col, str) else col
    return F.weekday(c)


def product_code(col: str | Column = "product_id") -> Column:
    """First run of digits in the id, as a number (null when there is none, or none that fits a long)."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, r"(\d+)", 1)
    return F.when(digits == "", F.lit(None).cast("bigint")).otherwise(digits.try_cast("bigint"))


def pinball(level: float, actual: str | Column, pred: str | Column) -> Column:
    """Quantile (pinball) loss of one prediction at the given level."""
    y = F.col(actual) if isinstance(actual, str) else actual
    q = F.col(pred) if isinstance(pred, str) else pred
    return F.when(y >= q, F.lit(level) * (y - q)).otherwise(F.lit(1.0 - level) * (q - y))
