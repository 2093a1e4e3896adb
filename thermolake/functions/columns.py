"""Small helpers for building column expressions."""

import json
import math
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_as_false(condition: Column) -> Column:
    """Treat a null ``condition`` as false, e.g. a comparison with a missing adjacent row."""
    return condition.eqNullSafe(True)


def is_finite(col: ColumnOrName) -> Column:
    """Return whether ``col`` is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(col) < math.inf


def prevent_inlining(col: ColumnOrName) -> Column:
    """Wrap an expensive expression so that downstream steps reuse it instead of recomputing it.

    Catalyst inlines a regular column's expression into every filter that references it, but it
    does not inline the output of a generator.
    """
    return F.explode(F.array(col))


def array_literal(values: Sequence[object], element_type: DataType) -> Column:
    """Build an array literal that is sent to the JVM in one call. Pass structs as tuples."""
    if isinstance(element_type, StructType):
        values = [dict(zip(element_type.names, fields)) for fields in values]
    return F.from_json(F.lit(json.dumps(values)), ArrayType(element_type))


def is_one_of(col_name: str, values: Iterable[str | int]) -> Column:
    """Like ``Column.isin``, but with one JVM call regardless of the number of values."""
    literals = (
        quote_sql_string(value) if isinstance(value, str) else str(value)
        for value in values
    )
    return F.expr(f"{col_name} IN ({', '.join(sorted(literals))})")


def quote_sql_string(text: str) -> str:
    """Quote and escape ``text`` for use as a string literal in a SQL expression."""
    return "'" + re.sub(r"['\\{]", r"\\\g<0>", text) + "'"
