"""Small general-purpose expression builders."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def or_default(column: ColumnOrName, default: object) -> Column:
    return F.coalesce(column, F.lit(default))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return F.when(text != "", text)


def lookup(key: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Return the literal or column for ``key`` in ``mapping``, or null if the key is missing."""
    key = as_column(key)
    (first_key, first_value), *rest = mapping.items()
    result = F.when(key == first_key, first_value)
    for candidate, value in rest:
        result = result.when(key == candidate, value)
    return result


def sort_prefix(keys: Iterable[str]) -> Column:
    """Hash the keys for use as the leading sort key when Spark sorts only to group equal keys.

    Spark's sorter compares the first eight bytes of the first key before comparing full rows. Ids share
    prefixes longer than that, but their hashes do not.
    """
    return F.hash(*keys)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive parse or UDF expression so that downstream filters do not re-evaluate it.

    Spark pushes a filter through a projection by inlining the projected expression. A generator blocks this
    predicate pushdown, and exploding a single-element array leaves the rows unchanged.
    """
    return F.explode(F.array(expr))
