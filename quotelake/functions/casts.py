"""Safe casts from strings to dates and numbers.

Feeds are dirty, and one bad value must not fail a load: surrounding whitespace is ignored and values that match
no accepted format become null.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StructType,
)

from quotelake.schemas import AMOUNT, DOUBLE, INT


def quoted(name: str) -> str:
    """Backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def build_cast_expression(name: str, data_type: DataType, lenient: bool = False) -> str:
    """Build the SQL expression that casts a string column to ``data_type``.

    - Dates are ``yyyy``, ``yyyy-m`` or ``yyyy-m-d``; a trailing time component is dropped.
    - Integers may have a fractional part, which is truncated, but no exponent.
    - Floats use decimal or scientific notation, or are NaN or infinite.
    - Decimals are rounded half away from zero.
    - Arrays, maps and structs are parsed as JSON.

    ``lenient`` also accepts the formats that Spark's casts allow outside ANSI mode: years with a sign or up to seven
    digits, integers with no digits before the decimal point, and hexadecimal floats.
    """
    expr = quoted(name)
    sql_type = data_type.simpleString()
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return f"from_json({expr}, '{sql_type}')"
    if isinstance(data_type, DateType) and not lenient:
        expr = rf"CASE WHEN {expr} RLIKE r'^\s*\d{{4}}(-|\s*\z)' THEN {expr} END"
    elif isinstance(data_type, IntegralType):
        integer_clause = rf"WHEN {expr} RLIKE r'^\s*+[+-]?\d++\.?\d*+\s*+\z' THEN substring_index({expr}, '.', 1)"
        fraction_only_clause = (
            rf"WHEN {expr} RLIKE r'^\s*+[+-]?\.\d*+\s*+\z' THEN '0'" if lenient else ""
        )
        expr = f"CASE {integer_clause} {fraction_only_clause} END"
    elif isinstance(data_type, (FloatType, DoubleType)) and not lenient:
        # The plain cast would also accept hexadecimal notation.
        expr = f"CASE WHEN NOT (contains({expr}, 'x') OR contains({expr}, 'X')) THEN {expr} END"
    return f"try_cast({expr} AS {sql_type})"


def cast_column(name: str, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``, keeping its name. See ``build_cast_expression`` for the rules."""
    return F.expr(f"{build_cast_expression(name, data_type)} AS {quoted(name)}")


def parse_int(name: str) -> Column:
    """Parse a string column as a 32-bit integer, truncating any fractional part."""
    return cast_column(name, INT)


def parse_double(name: str) -> Column:
    """Parse a string column as the nearest double."""
    return cast_column(name, DOUBLE)


def parse_amount(name: str) -> Column:
    """Parse a string column as an exact amount with two decimal places."""
    return cast_column(name, AMOUNT)


def normalize_name(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters so that inconsistently formatted names from users and feeds match."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)
