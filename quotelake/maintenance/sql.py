"""DuckDB SQL for the expected results of the maintenance jobs."""

import string

from quotelake.functions.sql import as_float, columns, differing, utc
from quotelake.maintenance.terms import TERM_COLUMNS
from quotelake.operators.sql import (
    CLEAN_LAYER,
    CURATED_LAYER,
    HAS_KEY,
    QUOTE_SELECT_LIST,
    TYPED_RAW,
    curated_sql,
    latest_per_key_sql,
)
from quotelake.quality.sql import LOAD_AUDIT
from quotelake.schemas import QUOTE_KEY, VALUE_COLUMNS
from quotelake.sources.sql import DOCUMENTS_WITH_SPREADS, JSON_OBJECTS, TYPED_DOCUMENTS

_UPSERT_JOIN_CONDITION = " AND ".join(
    f"batch.{name} IS NOT DISTINCT FROM target.{name}" for name in QUOTE_KEY
)

NEW_QUOTES = f"{CLEAN_LAYER} EXCEPT SELECT {QUOTE_SELECT_LIST} FROM quote_history"

UPSERTED_QUOTES = f"""
WITH target AS (SELECT {QUOTE_SELECT_LIST} FROM {latest_per_key_sql("quote_history", "row_id")}),
     batch AS (SELECT {QUOTE_SELECT_LIST} FROM {latest_per_key_sql(TYPED_RAW, "record_id")})
SELECT batch.*, CASE WHEN target.symbol IS NULL THEN 'inserted'
                     WHEN len({differing("batch", "target", VALUE_COLUMNS)}) = 0 THEN 'unchanged'
                     ELSE 'updated' END AS action
FROM batch LEFT JOIN target ON {_UPSERT_JOIN_CONDITION}
UNION ALL
SELECT *, 'kept' FROM target ANTI JOIN batch ON {_UPSERT_JOIN_CONDITION}
"""

MERGED_DOCUMENTS = f"""
WITH documents AS ({TYPED_DOCUMENTS}), target AS {latest_per_key_sql("documents", "doc_id", "true")},
     batch AS (SELECT {QUOTE_SELECT_LIST}, price_diff, iv_spread FROM {latest_per_key_sql(curated_sql("quote_history"), "row_id", "true")})
SELECT batch.*, desk_note, reviewed, tags, if(doc_id IS NULL, 'inserted', 'updated') AS action
FROM batch LEFT JOIN target ON {_UPSERT_JOIN_CONDITION}
UNION ALL
SELECT {QUOTE_SELECT_LIST}, NULL, NULL, desk_note, reviewed, tags, 'kept' FROM target ANTI JOIN batch ON {_UPSERT_JOIN_CONDITION}
"""

REFRESHED_CURATED_LAYER = f"""
SELECT {QUOTE_SELECT_LIST}, price_diff, iv_spread,
       EXISTS (SELECT 1 FROM quote_history h
               WHERE h.date = layer.date AND h.loaded_at = (SELECT max(loaded_at) FROM quote_history)) AS refreshed
FROM {curated_sql(latest_per_key_sql("quote_history", "row_id"))} layer
"""

COMPACTED_HISTORY = f"""
SELECT *, count(*) OVER equal AS copies FROM quote_history
WINDOW equal AS (PARTITION BY {QUOTE_SELECT_LIST}) QUALIFY row_id = min(row_id) OVER equal
"""

STORE_PER_ROW = f"""
SELECT row_id, symbol, if(expires_at <= (SELECT max(loaded_at) FROM quote_history), 'archive', 'live') AS store,
       {utc("expires_at")}::DATE AS expiry_date
FROM quote_history LEFT JOIN option_listings USING (symbol)
"""

VERSION_HISTORY = f"""
WITH keyed AS (SELECT *, struct_pack({columns(VALUE_COLUMNS)}) AS this FROM quote_history WHERE {HAS_KEY}),
paired AS (SELECT *, lag(this) OVER (PARTITION BY date, hour, symbol ORDER BY row_id) AS earlier FROM keyed),
compared AS (SELECT *, if(earlier IS NULL, [], {differing("this", "earlier", VALUE_COLUMNS)}) AS changes FROM paired)
SELECT date, hour, symbol, (row_number() OVER by_key)::INTEGER AS version_no, row_id, loaded_at AS valid_from,
       lead(loaded_at) OVER by_key AS valid_to, changes AS changed_columns
FROM compared WHERE earlier IS NULL OR len(changes) > 0
WINDOW by_key AS (PARTITION BY date, hour, symbol ORDER BY row_id)
"""

BACKFILLED_DOCUMENTS = f"""
SELECT doc_id, {as_float("body ->> 'high'")} - {as_float("body ->> 'low'")} AS price_diff,
       {as_float("body ->> 'best_sell_iv'")} - {as_float("body ->> 'best_buy_iv'")} AS iv_spread,
       list_sort(list_distinct([name FOR name IN json_keys(body) IF name NOT IN ('price_diff', 'iv_spread')]))
         AS other_fields,
       body ->> 'desk_note' AS desk_note
FROM {JSON_OBJECTS}
"""

_NORMALIZED_SYMBOL = (
    f"translate(trim(symbol), '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
)

REPAIRED_TERMS = f"""
WITH quotes AS (SELECT *, {_NORMALIZED_SYMBOL} AS loose FROM quote_history),
listed AS (SELECT *, {_NORMALIZED_SYMBOL} AS loose FROM option_listings QUALIFY count(*) OVER (PARTITION BY loose) = 1),
fixed AS (
  SELECT row_id, l.symbol, l.underlying, l.type,
         if(try_cast(q.strike AS DECIMAL(18, 4)) = l.strike, q.strike, rtrim(rtrim(l.strike::TEXT, '0'), '.')) AS strike
  FROM quotes q JOIN listed l USING (loose))
SELECT fixed.*, {differing("fixed", "quotes", TERM_COLUMNS)} AS repaired
FROM fixed JOIN quotes USING (row_id) WHERE len(repaired) > 0
"""

_LATE_TRADES = latest_per_key_sql(curated_sql(TYPED_RAW), "record_id", "true")
_MERGE_JOIN_CONDITION = " AND ".join(
    f"d.{name} IS NOT DISTINCT FROM b.{name}" for name in QUOTE_KEY
)

MERGED_CURATED_COLLECTION = f"""
WITH d AS (SELECT * EXCLUDE (doc_id) FROM {DOCUMENTS_WITH_SPREADS} UNION ALL BY NAME {CURATED_LAYER}),
b AS (SELECT {QUOTE_SELECT_LIST}, price_diff, iv_spread FROM {_LATE_TRADES})
SELECT d.* FROM d ANTI JOIN b ON {_MERGE_JOIN_CONDITION}
UNION ALL SELECT b.*, d.desk_note, d.reviewed, d.tags FROM b LEFT JOIN d ON {_MERGE_JOIN_CONDITION}
"""

MAINTAINED_STORES = f"""
SELECT if(expires_at <= (SELECT max(loaded_at) FROM quote_history), 'archive', 'live') AS store, quotes.*
FROM (SELECT {QUOTE_SELECT_LIST} FROM quote_history UNION {CLEAN_LAYER}) AS quotes LEFT JOIN option_listings USING (symbol)
"""

CURATED_WITHOUT_BAD_LOADS = f"""
WITH remaining AS (
  SELECT {QUOTE_SELECT_LIST} FROM quote_history
  WHERE load_id != (SELECT arg_max(load_id, row_id) FROM quote_history)
    AND load_id NOT IN (SELECT load_id FROM ({LOAD_AUDIT}) WHERE is_rerun))
SELECT * FROM {curated_sql("remaining")}
"""
