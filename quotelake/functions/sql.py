"""DuckDB equivalents of the string parsing rules.

Each package's ``sql`` module is a simple reference implementation of that package's queries, not intended to scale,
that the tests compare against. The statements expect each export to be registered as a view with the same name.
"""

from collections.abc import Iterable

_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def columns(names: Iterable[str]) -> str:
    """Build a select list of quoted column names."""
    return ", ".join(f'"{name}"' for name in names)


def as_date(text: str) -> str:
    """Parse a string as a date."""
    pattern = r"'(?s)^\s*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?\s*$'"
    year, month, day = (
        f"nullif(regexp_extract({text}, {pattern}, {group}), '')" for group in (1, 2, 3)
    )
    return f"try_cast({year} || '-' || coalesce({month}, '1') || '-' || coalesce({day}, '1') AS DATE)"


def as_int(text: str) -> str:
    """Parse a string as a 32-bit integer."""
    return (
        rf"try_cast(regexp_extract({text}, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER)"
    )


def as_float(text: str, sql_type: str = "FLOAT") -> str:
    """Parse a string as a float or a double."""
    pattern = rf"'(?is)^\s*(?:({_NUMBER})[fd]?|(nan|[+-]?inf(?:inity)?))\s*$|^.*$'"
    return rf"try_cast(regexp_replace({text}, {pattern}, '\1\4') AS {sql_type})"


def as_lenient_date(text: str) -> str:
    """Parse a string as a date, allowing years with a sign and up to seven digits."""
    pattern = r"'(?s)^\s*([+-]?\d{4,7})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?\s*$'"
    year, month, day = (
        f"try_cast(regexp_extract({text}, {pattern}, {group}) AS INTEGER)"
        for group in (1, 2, 3)
    )
    return f"try(make_date({year}, coalesce({month}, 1), coalesce({day}, 1)))"


def as_lenient_int(text: str) -> str:
    """Parse a string as a 32-bit integer; digits before the decimal point are optional."""
    return rf"if(regexp_full_match({text}, '\s*[+-]?\.\d*\s*'), 0, {as_int(text)})"


def as_lenient_float(text: str) -> str:
    """Parse a string as a float, allowing hexadecimal notation."""
    pattern = r"'(?i)^\s*([+-]?)0x([0-9a-f]*)\.?([0-9a-f]*)p([+-]?\d+)[fd]?\s*$'"
    sign, integer_part, fraction, exponent = (
        f"regexp_extract({text}, {pattern}, {group})" for group in (1, 2, 3, 4)
    )
    mantissa = f"try_cast('0x' || {integer_part} || {fraction} AS UBIGINT)"
    value = f"({sign} || '1')::DOUBLE * {mantissa} * 2 ** (try_cast({exponent} AS INTEGER) - 4 * len({fraction}))"
    return f"coalesce({as_float(text)}, try_cast({value} AS FLOAT))"


def as_amount(text: str) -> str:
    """Parse a string as a decimal with a scale of 2."""
    return (
        rf"try_cast(regexp_extract({text}, '^\s*({_NUMBER})\s*$', 1) AS DECIMAL(18, 2))"
    )


def finite(value: str) -> str:
    """Cast a value to double, replacing non-finite values with null."""
    return f"CASE WHEN isfinite({value}) THEN ({value})::DOUBLE END"


def utc(timestamp: str) -> str:
    """Convert a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def differing(left: str, right: str, names: Iterable[str]) -> str:
    """List the ``names`` whose values differ between two rows."""
    checks = (
        f"""CASE WHEN {left}."{name}" IS DISTINCT FROM {right}."{name}" THEN '{name}' END"""
        for name in names
    )
    return f"list_filter([{', '.join(checks)}], lambda name: name IS NOT NULL)"
