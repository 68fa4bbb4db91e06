"""Order-independent aggregates with fixed-size buffers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when


def total(count_col: Column | str, where: Column | None = None) -> Column:
    """Sum `count_col` over rows matching `where`, returning 0 instead of null if none match."""
    filtered_count = count_col if where is None else when(where, coalesce(count_col))
    return coalesce(F.sum(filtered_count), lit(0)).cast("bigint")


def first_by(*order: Column | str, where: Column | None = None) -> Column:
    """Return the minimum struct of the `order` columns among rows matching `where`.

    This selects each group's first row with map-side aggregation, whereas a ranking window would
    shuffle the whole group to one task. Negate a numeric column to sort it in descending order.
    """
    sort_key = struct(*order)
    return F.min(sort_key if where is None else when(where, sort_key))


def most_frequent(
    value_col: str, count_col: str, where: Column | None = None
) -> Column:
    """Return the non-null value with the highest count, breaking ties by smallest value."""
    is_eligible = (
        isnotnull(value_col) if where is None else isnotnull(value_col) & where
    )
    return first_by(-col(count_col), value_col, where=is_eligible)[value_col]


def preferred_min(value_col: str, is_preferred: Column) -> Column:
    """Return the minimum non-null value among preferred rows, falling back to all rows."""
    return coalesce(F.min(when(is_preferred, col(value_col))), F.min(value_col))
