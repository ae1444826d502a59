"""Correction of quotes' contract terms against the listings.

A padded or lowercase symbol splits a contract's time series and drops the quote from every report that joins to the
listings. A mistyped underlying or type creates a spurious group in aggregations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.casts import normalize_name, cast_column
from quotelake.functions.labels import differing_fields
from quotelake.operators.salting import SaltedFacts
from quotelake.schemas import OPTION_LISTINGS_SCHEMA

TERM_COLUMNS = ("symbol", "underlying", "type", "strike")


def with_listed_terms(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Set each row's symbol, underlying, type and strike from its listing; ``repaired`` lists the changed columns.

    Symbols are matched ignoring padding and ASCII case. Rows that match zero or multiple listings are left unchanged,
    and a strike keeps its formatting if it already parses to the listed value.
    """
    normalized_symbol = normalize_name(F.col("symbol"))
    candidates = listings.groupBy(normalized_symbol.alias("_match")).agg(
        F.count("*").alias("_listings"),
        F.max(F.struct(*TERM_COLUMNS)).alias("_listing"),
    )
    strike_matches = cast_column(
        "strike", OPTION_LISTINGS_SCHEMA["strike"].dataType
    ) == F.col("_listing.strike")
    formatted_strike = F.regexp_replace(
        F.col("_listing.strike").cast("string"), "[.]?0*$", ""
    )
    strike = F.when(strike_matches, F.col("strike")).otherwise(formatted_strike)
    listed_terms = F.struct(
        "_listing.symbol",
        "_listing.underlying",
        "_listing.type",
        strike.alias("strike"),
    )
    return (
        SaltedFacts(
            history.withColumn("_match", normalized_symbol), ["_match"], "row_id"
        )
        .join(candidates.filter("_listings = 1"), "left")
        .withColumn("_before", F.struct(*TERM_COLUMNS))
        .withColumn(
            "_after",
            F.when(F.col("_listing").isNotNull(), listed_terms).otherwise(
                F.col("_before")
            ),
        )
        .withColumns({name: F.col(f"_after.{name}") for name in TERM_COLUMNS})
        .select(
            *history.columns,
            differing_fields("_before", "_after", TERM_COLUMNS).alias("repaired"),
        )
    )
