"""Backfill the two derived spread fields into documents that were stored without them.

Documents are edited as text rather than parsed and reserialized, so all other fields are preserved verbatim,
including fields unknown to this library.
"""

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.json_text import with_fields
from quotelake.operators.layers import price_range, volatility_spread
from quotelake.schemas import FLOAT, build_schema
from quotelake.sources.documents import parse_documents, quarantine_malformed
from quotelake.stores.versioned import VersionedFolder

SPREAD_COLUMNS = ("price_diff", "iv_spread")

_SPREAD_INPUT_SCHEMA = build_schema(
    high=FLOAT, low=FLOAT, best_sell_iv=FLOAT, best_buy_iv=FLOAT
)
# Matches the fields appended by a previous backfill. It cannot match inside a JSON string, where quotes are escaped.
_TRAILING_SPREADS_PATTERN = (
    r'(?:,|(?<=\{))"price_diff":[\w".+-]++,"iv_spread":[\w".+-]++\}\z'
)
_WHITESPACE_PATTERN = re.compile(r"\s*")


def backfill_spreads(collection: VersionedFolder, malformed_path: str) -> None:
    """Backfill a collection's spreads, quarantining bodies that are not JSON objects in ``malformed_path``."""
    documents = collection.read()
    quarantine_malformed(documents, malformed_path)
    collection.publish(with_spreads(documents))


def with_spreads(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``body`` for each JSON object, with recomputed spreads appended to the body."""
    parsed = parse_documents(documents, _SPREAD_INPUT_SCHEMA, keep=["doc_id", "body"])
    parsed = parsed.withColumn(
        "body", F.regexp_replace("body", _TRAILING_SPREADS_PATTERN, "}")
    )
    has_old_spreads = F.arrays_overlap(
        F.json_object_keys("body"), F.lit(list(SPREAD_COLUMNS))
    )

    @F.pandas_udf("string")
    def remove_spreads_udf(bodies: pd.Series) -> pd.Series:
        return bodies.map(_remove_spreads, na_action="ignore")

    # Only bodies that still contain old spread fields elsewhere are sent to the Python UDF.
    stripped_body = F.coalesce(
        remove_spreads_udf(F.when(has_old_spreads, F.col("body"))), "body"
    )
    spreads = F.struct(
        price_range().alias("price_diff"), volatility_spread().alias("iv_spread")
    )
    return parsed.select("doc_id", with_fields(stripped_body, spreads).alias("body"))


def _remove_spreads(body: str) -> str:
    decode_value = json.JSONDecoder(parse_int=str, parse_float=str).raw_decode

    def skip_whitespace(pos: int) -> int:
        return _WHITESPACE_PATTERN.match(body, pos).end()

    members, delimiter_pos = [], body.index("{")
    while body[delimiter_pos] != "}":
        start = delimiter_pos + 1
        name, end = decode_value(body, skip_whitespace(start))
        _, end = decode_value(body, skip_whitespace(body.index(":", end) + 1))
        delimiter_pos = skip_whitespace(end)
        if name not in SPREAD_COLUMNS:
            members.append(body[start:delimiter_pos])
    return "{" + ",".join(members) + "}"
