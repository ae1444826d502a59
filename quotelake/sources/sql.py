"""DuckDB SQL equivalents of the source queries."""

from quotelake.functions.sql import as_amount, as_float, utc
from quotelake.operators.sql import QUOTE_SELECT_LIST, typed_sql
from quotelake.schemas import QUOTE_COLUMNS, STANDARD_HEADER

STANDARD_HEADER_LITERAL = str(list(STANDARD_HEADER))

DELIMITED_FILES = r"""(
SELECT *, if(path LIKE '%.csv', ',', chr(9)) AS separator,
       string_split(regexp_replace(content, '(?s)\r?\n.*', ''), separator) AS header,
       nullif(regexp_extract(path, '(?:^|/)drop_date=([^/]*)/', 1), '') AS drop_date,
       nullif(regexp_extract(path, '(?:^|/)drop_hour=([^/]*)/', 1), '') AS drop_hour
FROM quote_files WHERE path LIKE '%.csv' OR path LIKE '%.tsv')"""

_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]|\\.)*"'

_SPLIT_LINES = rf"""(
SELECT * EXCLUDE (record), list_transform(
         if(separator = ',', regexp_extract_all(',' || record, '(?s),({_QUOTED_FIELD_PATTERN}|[^,]*)', 1),
                             regexp_extract_all(chr(9) || record, '(?s)\t({_QUOTED_FIELD_PATTERN}|[^\t]*)', 1)),
         lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '\"', '"'), field), '')) AS fields,
       first(record) OVER (PARTITION BY file_id ORDER BY line_no) AS header_line
FROM (SELECT * EXCLUDE (content, lines), unnest(lines) AS record, generate_subscripts(lines, 1) AS line_no
      FROM (SELECT *, list_filter(regexp_extract_all(content, '(?s)((?:{_QUOTED_FIELD_PATTERN}|[^\n])*?)(?:\r?\n|$)', 1),
                                  lambda line: line != '') AS lines
            FROM {DELIMITED_FILES})))"""

FILE_RECORDS = f"(SELECT * FROM {_SPLIT_LINES} WHERE line_no > 1 OR header = [''])"


def standard_records_sql(
    suffix: str, extra_columns: str = "drop_date, drop_hour"
) -> str:
    """Build SQL that selects records, plus ``extra_columns``, from files with ``suffix`` and the standard header."""
    fields = ", ".join(
        f'fields[{position}] AS "{name}"'
        for position, name in enumerate(STANDARD_HEADER, start=1)
    )
    return f"SELECT {fields}, {extra_columns} FROM {FILE_RECORDS} WHERE path LIKE '%{suffix}' AND header = {STANDARD_HEADER_LITERAL}"


FEED_RECORDS = f"""
WITH lines AS (SELECT * FROM {_SPLIT_LINES} WHERE separator = ','),
feeds AS (
  SELECT header_line, min(file_id) AS feed_id, any_value(fields) AS names FROM lines WHERE line_no = 1 GROUP BY ALL)
SELECT feed_id,
       list_transform(names, lambda name, place: CASE WHEN name IS NULL THEN '_c' || (place - 1)
         WHEN list_position(list_transform(names, lambda other: lower(other)), lower(name)) < place
         THEN name || '_' || (place - 1) ELSE name END) AS column_names,
       list_resize(fields, len(names)) AS field_values, drop_date, drop_hour
FROM lines JOIN feeds USING (header_line) WHERE line_no > 1
"""

CSV_RECORDS = standard_records_sql(".csv")
TSV_RECORDS = standard_records_sql(".tsv")
RAW_LAYER = "SELECT * FROM raw_quotes"

BUSIEST_DAY_RECORDS = f"""
SELECT * FROM ({CSV_RECORDS}) WHERE drop_hour IS NOT NULL AND drop_date = (
  SELECT drop_date FROM {DELIMITED_FILES}
  WHERE path LIKE '%.csv' AND header = {STANDARD_HEADER_LITERAL} AND drop_date IS NOT NULL AND drop_hour IS NOT NULL
  GROUP BY drop_date ORDER BY count(*) DESC, drop_date DESC LIMIT 1)
"""

CLEAN_TABLE_ROWS = f"SELECT {QUOTE_SELECT_LIST} FROM quote_history"

LATEST_DAY_LOADS = f"""
SELECT * FROM quote_history WHERE {utc("loaded_at")}::DATE = (SELECT max({utc("loaded_at")})::DATE FROM quote_history)
"""

JSON_OBJECTS = "(SELECT * FROM quote_docs WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END)"

_FIELD_NAMES = (*QUOTE_COLUMNS, "price_diff", "iv_spread", "desk_note")
_EXTRACTED_FIELDS = f"""(
SELECT doc_id, {", ".join(f'''body ->> '{name}' AS "{name}"''' for name in _FIELD_NAMES)},
       try_cast(body -> 'reviewed' AS BOOLEAN) AS reviewed, try_cast(body -> 'tags' AS VARCHAR[]) AS tags
FROM {JSON_OBJECTS})"""

DOCUMENTS_WITH_SPREADS = f"""(
SELECT * REPLACE ({as_amount("strike")} AS strike, {as_float("price_diff")} AS price_diff,
                  {as_float("iv_spread")} AS iv_spread)
FROM {typed_sql(_EXTRACTED_FIELDS, lenient=False)})"""

TYPED_DOCUMENTS = (
    f"SELECT * EXCLUDE (price_diff, iv_spread) FROM {DOCUMENTS_WITH_SPREADS}"
)

EXPORTED_VALUES = rf"""
WITH members AS (
  SELECT doc_id, key AS field_name, value, value ->> '$' AS spelled,
         CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type)
              ELSE 'number' END AS kind
  FROM {JSON_OBJECTS}, json_each(body) WHERE type != 'NULL'),
described AS (
  SELECT *, if(count(DISTINCT kind) OVER (PARTITION BY field_name) = 1, kind, 'string') AS column_kind,
         regexp_full_match(spelled, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') AS is_number
  FROM members)
SELECT doc_id, field_name, column_kind, if(is_number, try_cast(spelled AS DOUBLE), NULL) AS number_value,
       if(is_number OR column_kind = 'array', NULL, spelled) AS text_value,
       if(column_kind = 'array', try_cast(value AS VARCHAR[]), NULL) AS list_value
FROM described
"""
