"""Code book lookups for call statuses and time zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialframe.errors import DataError
from dialframe.operators.joins import join_aggregate

STATUS, ZONE = "cause_code", "time_zone"

QUEUE = "QUEUE"
BLACK_LIST = "BLACK_LIST"
DONE = "DONE"

# Fallback for contacts with a missing or unknown time zone.
DEFAULT_ZONE = "MSK"
DEFAULT_OFFSET = "3"


def status_lookup(code_book: DataFrame) -> DataFrame:
    statuses = code_book.filter(F.col("kind") == STATUS)
    return statuses.select(
        F.col("id").alias("cause_codes_id"), F.col("code").alias("status")
    )


def zone_lookup(code_book: DataFrame) -> DataFrame:
    zones = code_book.filter(F.col("kind") == ZONE)
    return zones.select(
        F.col("id").alias("timezone_id"), F.col("code").alias("zone"), "utc_offset"
    )


def with_status(details: DataFrame, code_book: DataFrame) -> DataFrame:
    """Add the ``status`` code of each detail; null if it's unknown."""
    return details.join(status_lookup(code_book), "cause_codes_id", "left")


def with_zone(details: DataFrame, code_book: DataFrame) -> DataFrame:
    """Add the ``zone`` code and ``utc_offset`` of each detail; null if it's unknown."""
    return details.join(zone_lookup(code_book), "timezone_id", "left")


def offset_hours() -> Column:
    """Cast ``utc_offset`` to an integer, falling back to the default if it isn't a whole number of hours."""
    is_valid = F.col("utc_offset").rlike(r"\A[+-]?[0-9]{1,2}\z")
    return F.when(is_valid, F.col("utc_offset")).otherwise(DEFAULT_OFFSET).cast("int")


def status_ids(code_book: DataFrame, *codes: str) -> dict[str, Column]:
    """Map each status code to its id as a literal, or null if missing. Raise ``DataError`` on a duplicate code."""
    statuses = status_lookup(code_book).filter(F.col("status").isin(*codes))
    ids = dict.fromkeys(codes)
    # Fetching one extra row is enough to detect a duplicate.
    for status_id, code in statuses.coalesce(1).head(len(codes) + 1):
        if ids[code] is not None:
            raise DataError(f"The code book holds the status {code} more than once")
        ids[code] = status_id
    return {code: F.lit(status_id).cast("bigint") for code, status_id in ids.items()}


def zone_id(code_book: DataFrame, zone: str) -> Column:
    """Return the id of a zone code as a scalar subquery; null if it's missing."""
    return (
        zone_lookup(code_book)
        .filter(F.col("zone") == zone)
        .agg(F.min("timezone_id"))
        .scalar()
    )


def resolve_zones(
    df: DataFrame,
    code_book: DataFrame,
    default_zone: str = DEFAULT_ZONE,
    default_offset: str = DEFAULT_OFFSET,
) -> DataFrame:
    """Match each ``timezone`` value against zone offsets and codes; null matches the defaults.

    Adds the number of ``matches``, and the ``timezone_id`` and ``zone`` of the unique match, or of the default zone if
    there is no unique match.
    """
    zones = zone_lookup(code_book)
    aliases = F.array_distinct(F.array("zone", "utc_offset"))
    zone_aliases = zones.withColumn("timezone", F.explode(aliases)).dropna(
        subset="timezone"
    )
    defaults = zones.filter(
        (F.col("zone") == default_zone) | (F.col("utc_offset") == default_offset)
    )
    lookup = (
        zone_aliases.unionByName(defaults, allowMissingColumns=True)
        .groupBy("timezone")
        .agg(
            F.count("*").cast("int").alias("matches"),
            F.min("timezone_id").alias("timezone_id"),
            F.min("zone").alias("zone"),
        )
    )
    is_unique = F.col("matches") == 1
    return join_aggregate(df, lookup, ["timezone"], "left").withColumns(
        {
            "matches": F.zeroifnull("matches"),
            "timezone_id": F.when(is_unique, F.col("timezone_id")).otherwise(
                zone_id(code_book, default_zone)
            ),
            "zone": F.when(is_unique, F.col("zone")).otherwise(default_zone),
        }
    )


def with_zone_outcome(df: DataFrame, code_book: DataFrame) -> DataFrame:
    """Add ``matches``, ``outcome`` and ``zone``. An ``ambiguous`` value has a null zone and blocks an import."""
    matches = F.col("matches")
    outcome = (
        F.when(matches == 0, "default")
        .when(matches == 1, "matched")
        .otherwise("ambiguous")
    )
    zone = F.when(matches <= 1, F.col("zone"))
    return resolve_zones(df, code_book).select(
        *df.columns, matches, outcome.alias("outcome"), zone.alias("zone")
    )


def zone_report(staged: DataFrame, code_book: DataFrame) -> DataFrame:
    """Report how each job's time zone values resolve: ``matched``, ``default`` or ``ambiguous``."""
    return with_zone_outcome(
        staged.groupBy("dj_id", "timezone").agg(F.count("*").alias("staged_rows")),
        code_book,
    )
