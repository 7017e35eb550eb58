"""Column expressions for validating and normalizing phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialframe.functions.text import extract_digits


def is_valid_phone(phone: Column | str) -> Column:
    """Check whether a phone number consists of exactly eleven digits."""
    return F.regexp_like(phone, F.lit(r"\A[0-9]{11}\z"))


def canonical_phone(phone: Column | str) -> Column:
    """Normalize to '7' plus the ten national digits, ignoring punctuation and a 7 or 8 prefix; null if invalid."""
    national_number = F.regexp_extract(extract_digits(phone), "^[78]?([0-9]{10})$", 1)
    return F.concat(F.lit("7"), F.nullif(national_number, F.lit("")))
