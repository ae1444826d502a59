"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.casts import quoted

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col(quoted(name))


def clean_text(name: str) -> Column:
    """Cast a column to string, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(f"{NOT_SPACE}+")).cast("long")


def first_words(text: Column, num_words: Column) -> Column:
    """Truncate text after ``num_words`` words, preserving the original whitespace."""
    return F.array_join(
        F.slice(
            F.split(text, f"(?<={NOT_SPACE})(?={SPACE})"), 1, num_words.cast("int")
        ),
        "",
    )


def in_fold(key: Column, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the key as a string, modulo ``num_folds``, equals ``fold``. False for null keys."""
    return F.coalesce(
        F.crc32(key.cast("string").cast("binary")) % num_folds == fold, F.lit(False)
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark skips subexpression elimination inside array lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate
