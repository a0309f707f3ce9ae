"""Helpers for building column expressions from conditions and literals."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true."""
    (label, condition), *remaining = conditions.items()
    result = F.when(condition, label)
    for label, condition in remaining:
        result = result.when(condition, label)
    return result.otherwise(otherwise)


def item_at(constants: Iterable[object], index: ColumnOrName) -> Column:
    """Look up a constant by zero-based index."""
    return F.lit(list(constants))[as_column(index)]


def label_sort_key(label: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return the one-based position in ``labels`` as a sort key. Unknown labels sort last."""
    position = F.array_position(F.lit(list(labels)), as_column(label))
    return F.when(position > 0, position).otherwise(len(labels) + 1).cast("int")
