"""Helpers for referencing columns and escaping SQL identifiers and literals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Accept a column or a column name, as Spark's own functions do."""
    return F.col(value) if isinstance(value, str) else value


def quoted(*parts: str) -> str:
    """Quote a multipart identifier whose parts may contain spaces, dots or backticks."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def sql_text(value: str) -> str:
    """Return ``value`` as an escaped Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap named columns for a ``select`` so that downstream filters do not recompute them.

    Predicate pushdown inlines a projected expression into the filter, once per reference. Spark
    does not do this for generator output, so the columns are emitted through a generator.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
