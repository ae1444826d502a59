"""DuckDB SQL for the expected output of each stream after all input has been processed."""

from quotelake.analytics.sql import USABLE_TICKS
from quotelake.functions.sql import as_amount, utc
from quotelake.monitoring.sql import JOB_OUTCOMES
from quotelake.operators.sql import (
    HAS_HOUR,
    HAS_KEY,
    QUOTE_SELECT_LIST,
    TYPED_RAW,
    curated_sql,
    latest_per_key_sql,
    typed_sql,
)
from quotelake.sources.sql import standard_records_sql

_RECORDS = f"""(
SELECT DISTINCT *, date + to_hours(hour) AS hour_start,
       {as_amount("volume_contracts")} AS contracts, {as_amount("volume_usdt")} AS money
FROM {TYPED_RAW} WHERE {HAS_HOUR})"""

_IS_ON_TIME = f"{HAS_KEY} AND {utc('landed_at')} <= hour_start + INTERVAL 25 HOUR"

CURRENT_DOCUMENTS = f"SELECT {QUOTE_SELECT_LIST}, price_diff, iv_spread FROM {curated_sql(latest_per_key_sql(TYPED_RAW, 'record_id'))}"

HOURLY_VOLUME_TOTALS = f"""
SELECT hour_start, underlying, count(*) AS quotes, count(*) FILTER (contracts > 0) AS traded_quotes,
       coalesce(sum(contracts) FILTER (contracts > 0), 0)::DECIMAL(28, 2) AS volume_contracts,
       coalesce(sum(money) FILTER (contracts > 0), 0)::DECIMAL(28, 2) AS volume_usdt
FROM {latest_per_key_sql(_RECORDS, "record_id", _IS_ON_TIME)} GROUP BY hour_start, underlying
"""

TRADING_SESSIONS = f"""
WITH active AS (
  SELECT symbol, hour_start, max(contracts) AS peak,
         hour_start > lag(hour_start) OVER (PARTITION BY symbol ORDER BY hour_start) + INTERVAL 2 HOUR AS after_pause
  FROM {_RECORDS} WHERE symbol IS NOT NULL AND contracts > 0 GROUP BY symbol, hour_start)
SELECT symbol, min(hour_start) AS session_start, max(hour_start) + INTERVAL 1 HOUR AS session_end,
       count(*) AS active_hours, max(peak) AS peak_volume
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY symbol ORDER BY hour_start) AS pauses FROM active)
GROUP BY symbol, pauses
"""

VOLATILITY_ALERTS = f"""
WITH accepted AS (
  SELECT * FROM {_RECORDS} WHERE symbol IS NOT NULL AND isfinite(mark_iv) AND mark_iv > 0
  QUALIFY (hour_start > max(hour_start) OVER (
    PARTITION BY symbol ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT FALSE)
SELECT record_id, symbol, hour_start, lag(mark_iv) OVER (PARTITION BY symbol ORDER BY record_id) AS previous_iv, mark_iv
FROM accepted QUALIFY greatest(mark_iv, previous_iv)::DOUBLE >= 1.5 * least(mark_iv, previous_iv)::DOUBLE
"""

QUOTES_WITH_TICK_RANGES = f"""
SELECT record_id, symbol, hour_start, count(price) AS ticks, min(price) AS index_low, max(price) AS index_high
FROM {_RECORDS} q
LEFT JOIN {USABLE_TICKS} t ON t.underlying = q.underlying AND date_trunc('hour', tick_time) = hour_start
GROUP BY record_id, symbol, hour_start
"""

FINAL_JOB_OUTCOMES = f"SELECT * EXCLUDE (completed_at) FROM {JOB_OUTCOMES}"

_DELIVERED_QUOTES = typed_sql(
    f"({standard_records_sql('.csv', 'landed_at, file_id, line_no')})"
)

LATEST_DELIVERY_DOCUMENTS = f"""
SELECT {QUOTE_SELECT_LIST}, price_diff, iv_spread, file_id
FROM {curated_sql(latest_per_key_sql(_DELIVERED_QUOTES, "(landed_at, file_id, line_no)"))}
"""
