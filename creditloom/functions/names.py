"""Safe handling of column names that come from data, such as category values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Convert a literal column name to a Column, or return an existing Column unchanged."""
    return value if isinstance(value, Column) else col(quoted(value))


def alias_columns(expressions: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each expression by its key, ready for ``select`` or ``agg``."""
    return [column(expression).alias(name) for name, expression in expressions.items()]


def fold_case(name: str) -> str:
    """Normalize case so that names that could collide under Spark's case-insensitive resolution compare equal."""
    return name.upper().casefold().replace("\N{COMBINING DOT ABOVE}", "")


def make_unique_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Append ``~2``, ``~3``, ... to names that are empty or collide with ``taken`` or an earlier name.

    ``${`` is escaped as ``$~{``, since Hadoop would expand it as a variable while writing the schema.
    """
    used = {"", *map(fold_case, taken)}
    unique_names = []
    for name in (raw_name.replace("${", "$~{") for raw_name in names):
        candidates = chain([name], (f"{name}~{suffix}" for suffix in count(2)))
        unique_names.append(
            next(
                candidate
                for candidate in candidates
                if fold_case(candidate) not in used
            )
        )
        used.add(fold_case(unique_names[-1]))
    return unique_names
