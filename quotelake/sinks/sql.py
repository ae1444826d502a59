"""DuckDB SQL equivalents of the sink queries."""

from quotelake.operators.sql import CLEAN_LAYER, HISTORY_QUOTES

ROWS_PER_SAVE_MODE = f"""
SELECT save_mode, date, count(*) AS row_count, save_mode = 'error' AS refused
FROM (SELECT unnest(['append', 'ignore', 'error']) AS save_mode, date FROM quote_history
      UNION ALL SELECT unnest(['append', 'overwrite']), date FROM ({CLEAN_LAYER}))
GROUP BY save_mode, date
"""

HISTORY_WITH_DATES_REPLACED = f"""
WITH batch AS ({CLEAN_LAYER})
SELECT * FROM batch
UNION ALL
SELECT * FROM {HISTORY_QUOTES} h WHERE NOT EXISTS (SELECT 1 FROM batch WHERE batch.date IS NOT DISTINCT FROM h.date)
"""

ROWS_PER_SINK = f"""
SELECT sink, date, count(*) AS row_count
FROM (SELECT unnest(['folder', 'table', 'collection']) AS sink, date FROM ({CLEAN_LAYER}))
GROUP BY sink, date
"""
