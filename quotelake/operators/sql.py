"""DuckDB SQL equivalents of the transformations between layers."""

from quotelake.functions.sql import (
    as_amount,
    as_date,
    as_float,
    as_int,
    as_lenient_date,
    as_lenient_float,
    as_lenient_int,
    columns,
)
from quotelake.schemas import MEASURES, QUOTE_COLUMNS

QUOTE_SELECT_LIST = columns(QUOTE_COLUMNS)
IS_TRADED = f"{as_int('volume_contracts')} > 0"
_VOLUME = as_float("volume_contracts", "DOUBLE")
HAS_VOLUME = f"isfinite({_VOLUME}) AND {_VOLUME} > 0"
HAS_KEY = "date IS NOT NULL AND hour IS NOT NULL AND symbol IS NOT NULL"
HAS_HOUR = "date IS NOT NULL AND hour BETWEEN 0 AND 23"


def typed_sql(source: str, lenient: bool = True) -> str:
    """Build a subquery that casts raw string quotes to the clean schema, passing other columns through."""
    casts = (
        (as_lenient_date, as_lenient_int, as_lenient_float)
        if lenient
        else (as_date, as_int, as_float)
    )
    cast_date, cast_int, cast_float = casts
    measure_exprs = ", ".join(
        f'{cast_float(columns([name]))} AS "{name}"' for name in MEASURES
    )
    return f"(SELECT * REPLACE ({cast_date('date')} AS date, {cast_int('hour')} AS hour, {measure_exprs}) FROM {source})"


def curated_sql(source: str, condition: str = IS_TRADED) -> str:
    """Build a subquery that curates the clean quotes matching ``condition``, passing other columns through."""
    return f"""(SELECT * REPLACE ({as_amount("strike")} AS strike),
                       high - low AS price_diff, best_sell_iv - best_buy_iv AS iv_spread
                FROM {source} WHERE {condition})"""


def latest_per_key_sql(source: str, order_by: str, condition: str = HAS_KEY) -> str:
    """Build a subquery that filters quotes by ``condition``, then keeps the greatest ``order_by`` per key."""
    return f"""(SELECT * FROM {source} WHERE {condition}
                QUALIFY row_number() OVER (PARTITION BY date, hour, symbol ORDER BY {order_by} DESC) = 1)"""


TYPED_RAW = typed_sql("raw_quotes")
HISTORY_QUOTES = f"(SELECT {QUOTE_SELECT_LIST} FROM quote_history)"
CURRENT_QUOTES = f"""(SELECT *, date + to_hours(hour) AS hour_start, date + to_hours(hour + 1) AS hour_end
                      FROM {latest_per_key_sql("quote_history", "row_id", f"{HAS_KEY} AND {HAS_HOUR}")})"""

PROJECTED_QUOTES = f"SELECT {QUOTE_SELECT_LIST} FROM raw_quotes"
PARSED_DATES = f"SELECT record_id, r.date AS date_text, {as_date('r.date')} AS date FROM raw_quotes r"
PARSED_HOURS = f"SELECT record_id, r.hour AS hour_text, {as_int('r.hour')} AS hour FROM raw_quotes r"
PARSED_MEASURES = f"SELECT record_id, {columns(MEASURES)} FROM {TYPED_RAW}"
PARSED_STRIKES = f"SELECT row_id, h.strike AS strike_text, {as_amount('h.strike')} AS strike FROM quote_history h"
PRICE_RANGES = "SELECT row_id, high, low, high - low AS price_diff FROM quote_history"
VOLATILITY_SPREADS = """
SELECT row_id, best_buy_iv, best_sell_iv, best_sell_iv - best_buy_iv AS iv_spread FROM quote_history
"""
TRADED_ROWS = f"SELECT * FROM quote_history WHERE {IS_TRADED}"
CLEAN_LAYER = f"SELECT DISTINCT {QUOTE_SELECT_LIST} FROM {TYPED_RAW}"
CURATED_LAYER = f"SELECT * FROM {curated_sql(HISTORY_QUOTES)}"
NULLS_PER_COLUMN = f"""
SELECT column_name, count(*) AS row_count, count(*) FILTER (is_null) AS null_count
FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM ({CLEAN_LAYER})) ON COLUMNS(*) INTO NAME column_name VALUE is_null)
GROUP BY column_name
"""
