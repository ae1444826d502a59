"""Transformations between the raw, clean and curated layers, with no I/O."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.casts import parse_amount, parse_double, parse_int
from quotelake.functions.numbers import is_positive_finite
from quotelake.operators.conform import conform_to_schema, project
from quotelake.schemas import CLEAN_SCHEMA, QUOTE_COLUMNS


def cast_quotes(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast the raw string quote columns to the clean schema. Columns in ``keep`` are passed through and come first."""
    return conform_to_schema(raw_df, CLEAN_SCHEMA, keep, lenient=True)


def clean_quotes(raw_df: DataFrame) -> DataFrame:
    """Cast raw quotes to the clean schema and deduplicate them.

    Casting runs first, so ``1`` and ``1.0`` are equal as measures but not as volumes, which remain strings.
    """
    return cast_quotes(raw_df).distinct()


def curate_quotes(
    clean_df: DataFrame, fractional: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Return traded quotes with a decimal strike and the two spreads. Columns in ``keep`` come first."""
    return with_curated_values(
        project(clean_df, [*keep, *QUOTE_COLUMNS]).filter(is_traded(fractional))
    )


def with_curated_values(clean_df: DataFrame) -> DataFrame:
    """Cast ``strike`` to decimal and add ``price_diff`` and ``iv_spread``."""
    return clean_df.withColumns(
        {
            "strike": parse_amount("strike"),
            "price_diff": price_range(),
            "iv_spread": volatility_spread(),
        }
    )


def is_traded(fractional: bool = False) -> Column:
    """Return whether at least one whole contract was traded, or any positive volume if ``fractional`` is set.

    Null if the volume cannot be parsed.
    """
    if fractional:
        return is_positive_finite(parse_double("volume_contracts"))
    return parse_int("volume_contracts") > 0


def price_range() -> Column:
    """Return the hourly high minus low, in single precision."""
    return F.col("high") - F.col("low")


def volatility_spread() -> Column:
    """Return ask minus bid implied volatility, in single precision; negative on a crossed book."""
    return F.col("best_sell_iv") - F.col("best_buy_iv")
