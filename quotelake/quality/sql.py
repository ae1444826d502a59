"""DuckDB SQL equivalents of the data quality checks."""

from quotelake.functions.sql import (
    as_amount,
    as_date,
    as_float,
    as_int,
    columns,
    differing,
    finite,
    utc,
)
from quotelake.operators.sql import (
    CURRENT_QUOTES,
    HAS_HOUR,
    HAS_KEY,
    HAS_VOLUME,
    IS_TRADED,
    QUOTE_SELECT_LIST,
    TYPED_RAW,
    curated_sql,
    latest_per_key_sql,
)
from quotelake.schemas import MEASURES, VALUE_COLUMNS
from quotelake.sources.sql import (
    DELIMITED_FILES,
    FILE_RECORDS,
    JSON_OBJECTS,
    STANDARD_HEADER_LITERAL,
    TYPED_DOCUMENTS,
)

FILE_AUDIT = f"""
WITH counts AS (
  SELECT file_id, count(*) AS total, count(*) FILTER (len(fields) < len(header)) AS short,
         count(*) FILTER (len(fields) > len(header)) AS long
  FROM {FILE_RECORDS} GROUP BY file_id)
SELECT file_id,
       CASE WHEN content = '' THEN 'empty' WHEN header = {STANDARD_HEADER_LITERAL} THEN 'standard'
            WHEN list_sort(header) = list_sort({STANDARD_HEADER_LITERAL}) THEN 'reordered' ELSE 'different' END AS header_state,
       list_filter({STANDARD_HEADER_LITERAL}, lambda name: NOT list_contains(header, name)) AS missing_columns,
       coalesce(total, 0) AS records, coalesce(short, 0) AS short_records, coalesce(long, 0) AS long_records,
       nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
FROM {DELIMITED_FILES} LEFT JOIN counts USING (file_id)
"""

UNPARSEABLE_VALUES = f"""
SELECT DISTINCT record_id, column_name, raw_value
FROM raw_quotes UNPIVOT (raw_value FOR column_name IN (date, hour, strike, volume_contracts, {columns(MEASURES)}))
WHERE CASE WHEN column_name = 'date' THEN {as_date("raw_value")} IS NULL
           WHEN column_name = 'strike' THEN {as_amount("raw_value")} IS NULL
           WHEN column_name IN ('hour', 'volume_contracts') THEN {as_int("raw_value")} IS NULL
           ELSE {as_float("raw_value")} IS NULL END
"""

COLUMN_PROFILES = f"""
WITH cells AS (
  SELECT {utc("landed_at")}::DATE AS landed_date, column_name, cell,
         count(cell) OVER (PARTITION BY landed_date, column_name, cell) AS frequency
  FROM raw_quotes UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({QUOTE_SELECT_LIST})))
SELECT landed_date, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, max(length(cell))::INTEGER AS max_length,
       first(cell ORDER BY frequency DESC, cell) AS top_value, max(frequency) AS top_count
FROM cells GROUP BY landed_date, column_name
"""

PRECISION_LOSS = f"""
WITH readings AS (
  SELECT DISTINCT record_id, underlying, column_name, {as_float("cell", "DOUBLE")} AS wide, {as_float("cell")} AS narrow
  FROM raw_quotes UNPIVOT (cell FOR column_name IN ({columns(MEASURES)}))),
errors AS (SELECT *, abs(wide - narrow::DOUBLE) AS error FROM readings WHERE isfinite(wide) AND isfinite(narrow))
SELECT underlying, column_name, count(*) AS value_count, max(error) AS max_error, avg(error) AS mean_error,
       count(*) FILTER (error > 0.005) AS over_half_cent
FROM errors GROUP BY underlying, column_name
"""

LAYER_RECONCILIATION = f"""
SELECT date, sum(copies)::BIGINT AS raw_rows, sum(copies - 1)::BIGINT AS repeated_rows, count(*) AS clean_rows,
       count(*) FILTER ({IS_TRADED}) AS curated_rows,
       count(*) FILTER (({IS_TRADED}) IS NOT TRUE AND {HAS_VOLUME}) AS lost_trade_rows,
       count(*) FILTER (({HAS_VOLUME}) IS NOT TRUE) AS untraded_rows
FROM (SELECT {QUOTE_SELECT_LIST}, count(*) AS copies FROM {TYPED_RAW} GROUP BY ALL) GROUP BY date
"""

ARRIVAL_DELAYS = f"""
WITH delays AS (
  SELECT DISTINCT record_id, date, underlying,
         floor((epoch_us(landed_at) - epoch_us(date + to_hours(hour + 1))) / 1e6)::BIGINT AS delay
  FROM {TYPED_RAW} WHERE {HAS_HOUR}),
ranked AS (
  SELECT *, 100 * count(*) OVER (same ORDER BY delay) >= 95 * count(*) OVER same AS covers_most
  FROM delays WINDOW same AS (PARTITION BY date, underlying))
SELECT date, underlying, count(*) AS records, count(*) FILTER (delay > 3600) AS late_records,
       min(delay) FILTER (covers_most) AS p95_delay, max(delay) AS max_delay
FROM ranked GROUP BY date, underlying
"""

RULE_VIOLATIONS = f"""
WITH checks AS (
  SELECT row_id, NOT ({HAS_KEY}) AS missing_key, hour < 0 OR hour > 23 AS bad_hour,
         {" OR ".join(f'NOT isfinite("{name}")' for name in MEASURES)} AS not_finite,
         isfinite(high) AND isfinite(low) AND high < low AS high_below_low,
         isfinite(best_bid_price) AND isfinite(best_ask_price) AND best_ask_price > 0
           AND best_bid_price > best_ask_price AS crossed_book,
         {as_float("volume_contracts", "DOUBLE")} < 0 AS negative_volume,
         symbol IS NOT NULL AND listed_at IS NULL AS unlisted,
         listed_at IS NOT NULL AND (h.underlying IS DISTINCT FROM l.underlying OR h.type IS DISTINCT FROM l.type)
           AS listing_mismatch,
         CASE WHEN {HAS_HOUR} THEN date + to_hours(hour) < {utc("listed_at")}
                                   OR date + to_hours(hour) >= {utc("expires_at")} END AS outside_life
  FROM quote_history h LEFT JOIN option_listings l USING (symbol))
SELECT row_id, rule FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (row_id)) INTO NAME rule VALUE broken) WHERE broken
"""

LOAD_AUDIT = f"""
WITH classes AS (
  SELECT load_id, date,
         CASE WHEN row_id > min(row_id) OVER (PARTITION BY {QUOTE_SELECT_LIST}) THEN 'repeated'
              WHEN NOT ({HAS_KEY}) THEN 'keyless'
              WHEN row_id > min(row_id) OVER (PARTITION BY date, hour, symbol) THEN 'restated' ELSE 'new' END AS kind
  FROM quote_history)
SELECT load_id, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       count(*) FILTER (kind = 'repeated') AS repeated_rows, count(*) FILTER (kind = 'keyless') AS keyless_rows,
       count(*) FILTER (kind = 'restated') AS restated_rows, count(*) FILTER (kind = 'new') AS new_rows,
       bool_and(kind = 'repeated') AS is_rerun
FROM classes GROUP BY load_id
"""

DOCUMENT_DRIFT = f"""
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY date, hour, symbol) AS copies FROM ({TYPED_DOCUMENTS})),
compared AS (
  SELECT date, hour, symbol, doc_id, row_id, coalesce(copies, 0) AS documents,
         if(doc_id IS NULL OR row_id IS NULL, [], {differing("d", "e", VALUE_COLUMNS)}) AS differing_columns
  FROM {latest_per_key_sql("counted", "doc_id")} d
  FULL JOIN {curated_sql(latest_per_key_sql("quote_history", "row_id"))} e USING (date, hour, symbol))
SELECT date, hour, symbol,
       CASE WHEN doc_id IS NULL THEN 'missing' WHEN row_id IS NULL THEN 'orphan'
            WHEN len(differing_columns) > 0 THEN 'different' WHEN documents > 1 THEN 'doubled' END AS problem,
       documents, differing_columns
FROM compared WHERE problem IS NOT NULL
"""

FIELD_PROFILES = f"""
WITH objects AS MATERIALIZED {JSON_OBJECTS},
fields AS (SELECT doc_id, key, arg_min(type, id) AS type FROM objects, json_each(body) GROUP BY doc_id, key)
SELECT key AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_kind,
       count(*) AS documents, min(doc_id) AS first_doc_id, count(*) / (SELECT count(*) FROM objects) AS share
FROM fields GROUP BY field_name, json_kind
"""

SERIES_GAPS = f"""
SELECT symbol, hour_end AS gap_start, gap_end, date_diff('hour', hour_end, gap_end) AS gap_hours
FROM (SELECT *, lead(hour_start) OVER (PARTITION BY symbol ORDER BY hour_start) AS gap_end FROM {CURRENT_QUOTES})
WHERE gap_end > hour_end
"""

TICK_GAPS = f"""
SELECT underlying, date_trunc('hour', {utc("ticked_at")}) + INTERVAL 1 HOUR AS gap_start,
       date_trunc('hour', lead({utc("ticked_at")}) OVER (PARTITION BY underlying ORDER BY ticked_at)) AS gap_end,
       date_diff('hour', gap_start, gap_end) AS gap_hours
FROM index_ticks WHERE isfinite(price) AND price > 0 QUALIFY gap_hours > 0
"""

STALE_BOOKS = f"""
WITH books AS (
  SELECT *, [best_bid_price, best_ask_price, best_bid_qty, best_ask_qty] AS book FROM {CURRENT_QUOTES}
  WHERE len(list_filter(book, lambda side: isfinite(side) AND side > 0)) = 4),
steps AS (
  SELECT *, (lag(book) OVER in_time = book AND lag(hour_end) OVER in_time = hour_start) IS NOT TRUE AS moved
  FROM books WINDOW in_time AS (PARTITION BY symbol ORDER BY hour_start)),
runs AS (SELECT *, count(*) FILTER (moved) OVER (PARTITION BY symbol ORDER BY hour_start) AS run FROM steps)
SELECT symbol, min(hour_start) AS run_start, max(hour_start) AS run_end, count(*) AS hours,
       best_bid_price, best_ask_price
FROM runs GROUP BY symbol, run, best_bid_price, best_ask_price HAVING count(*) >= 3
"""

VOLATILITY_SPIKES = f"""
WITH marks AS (SELECT date, hour, symbol, {finite("mark_iv")} AS iv FROM {CURRENT_QUOTES} WHERE iv IS NOT NULL),
centres AS (SELECT date, symbol, median(iv) AS median_iv FROM marks GROUP BY ALL HAVING count(*) >= 8),
scales AS (
  SELECT date, symbol, median_iv, median(abs(iv - median_iv)) AS mad
  FROM marks JOIN centres USING (date, symbol) GROUP BY ALL)
SELECT date, hour, symbol, iv AS mark_iv, median_iv, mad, 0.6745 * (iv - median_iv) / mad AS score
FROM marks JOIN scales USING (date, symbol) WHERE mad > 0 AND abs(score) > 3.5
"""
