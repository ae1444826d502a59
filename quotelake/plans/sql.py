"""DuckDB SQL equivalents of the layer jobs' outputs."""

from quotelake.functions.sql import utc
from quotelake.operators.sql import (
    CLEAN_LAYER,
    HAS_VOLUME,
    HISTORY_QUOTES,
    IS_TRADED,
    QUOTE_SELECT_LIST,
    TYPED_RAW,
    curated_sql,
    typed_sql,
)
from quotelake.schemas import STANDARD_HEADER
from quotelake.sources.sql import CSV_RECORDS, FILE_RECORDS

_FIELDS_BY_NAME = ", ".join(
    f"""fields[list_position(names, '{name}')] AS "{name}" """
    for name in STANDARD_HEADER
)

RECORDS_BY_HEADER = f"""
SELECT file_id, {_FIELDS_BY_NAME}
FROM (SELECT *, list_transform(header, lambda name: lower(trim(name))) AS names FROM {FILE_RECORDS})
WHERE list_has_all(names, ['date', 'hour', 'symbol'])
"""

CURATED_WITH_FRACTIONS = f"""
SELECT *, ({IS_TRADED}) IS NOT TRUE AS recovered FROM {curated_sql(HISTORY_QUOTES, HAS_VOLUME)}
"""

DOCUMENTS_FROM_FILES = f"""
WITH landed AS ({CSV_RECORDS}), clean AS (SELECT DISTINCT {QUOTE_SELECT_LIST} FROM {typed_sql("landed")})
SELECT * FROM {curated_sql("clean")}
"""

ROWS_AFTER_RERUN = f"""
WITH clean AS ({CLEAN_LAYER})
SELECT 'clean_folder' AS sink, date, count(*) AS row_count FROM clean GROUP BY date
UNION ALL SELECT 'clean_table', date, 2 * count(*) FROM clean GROUP BY date
UNION ALL SELECT 'curated_folder', date, 2 * count(*) FROM clean WHERE {IS_TRADED} GROUP BY date
UNION ALL SELECT 'collection', date, 3 * count(*) FROM clean WHERE {IS_TRADED} GROUP BY date
"""

CLEAN_ROWS_PER_LANDING_DAY = f"SELECT DISTINCT {utc('landed_at')}::DATE AS load_date, {QUOTE_SELECT_LIST} FROM {TYPED_RAW}"
