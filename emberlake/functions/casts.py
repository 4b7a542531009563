"""Lenient string casts: invalid values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

_NUMBER_PATTERN = r"^\s*[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_FRACTION_PATTERN = r"^[\p{Cntrl} ]*([+-]?)([0-9]*)\.[0-9]*[\p{Cntrl} ]*\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape and quote a string as a SQL literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sum_columns(*column_names: str) -> Column:
    """Sum integer columns row-wise as 64-bit values, treating null as 0."""
    return expr(" + ".join(f"coalesce({quoted(name)}, 0L)" for name in column_names))


def lenient_int(name: str) -> Column:
    """Cast a string column to a 32-bit integer, regardless of the session's ANSI mode.

    Padding and a sign are allowed and decimals are truncated, so ``' 3 '``, ``'2.9'`` and ``'.5'`` give 3, 2 and 0,
    while ``'NA'``, ``'1e3'`` and values that overflow 32 bits give null.
    """
    quoted_name = quoted(name)
    # Decimals are rare, so truncate them inside a lambda, which Spark excludes from codegen. Inlining a regex per
    # field would make the generated method for a full record too large for the JVM to compile.
    integer_part_sql = f"transform(array({quoted_name}), number -> regexp_replace(number, {sql_text(_FRACTION_PATTERN)}, '$10$2'))[0]"
    return expr(
        f"try_cast(if(contains({quoted_name}, '.'), {integer_part_sql}, {quoted_name}) AS int)"
    )


def finite_double(text: Column) -> Column:
    """Cast a string to a finite double. ``'NaN'``, ``'Infinity'`` and overflows become null."""
    number = when(text.rlike(_NUMBER_PATTERN), text.cast("double"))
    return when(F.abs(number) < float("inf"), number)


def blank_to_null(name: str) -> Column:
    """Replace empty strings in a column with null."""
    return expr(f"nullif({quoted(name)}, '')")
