"""Column expressions for parsing and escaping strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter for multi-choice answer tags and filter list items.
TOKEN_SEPARATOR = ";"

# JSON's two-character escapes for control characters; all others are written as \u00xx.
_SHORT_ESCAPES = {"\b": "\\b", "\t": "\\t", "\n": "\\n", "\f": "\\f", "\r": "\\r"}


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or all spaces. Tabs and non-breaking spaces don't count as blank."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def tokens(text: Column | str) -> Column:
    """Split a ';'-delimited string, preserving whitespace and empty tokens."""
    return F.split(text, TOKEN_SEPARATOR)


def nth_token(text: Column | str, index: int) -> Column:
    """Return the token at a zero-based index, or null if the index is out of bounds."""
    return F.get(tokens(text), index)


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9."""
    return F.regexp_replace(text, "[^0-9]", "")


def question_number(name: Column | str, strict: bool = False) -> Column:
    """Parse all digits in a question name as a single integer, so ``q1_2`` becomes 12.

    A null name returns -1. A name without a parsable number also returns -1, or raises an error if ``strict`` is set.
    """
    number = extract_digits(name).try_cast("int")
    if strict:
        parse_error = F.raise_error(
            F.concat(F.lit("No question number in the name "), name)
        )
        number = F.coalesce(number, F.when(F.isnotnull(name), parse_error))
    return F.coalesce(number, F.lit(-1))


def strip_quotes(text: Column | str, quote: str = "'") -> Column:
    """Remove every occurrence of ``quote`` from a string."""
    return F.replace(text, F.lit(quote), F.lit(""))


def json_quote(text: Column | str) -> Column:
    """Encode text as a JSON string. Unlike ``to_json``, this uses lowercase hex digits in escape sequences."""
    base_escaped = F.regexp_replace(text, r'["\\]', r"\\$0")
    escaped = base_escaped
    for code in range(0x20):
        escaped = F.replace(
            escaped,
            F.lit(chr(code)),
            F.lit(_SHORT_ESCAPES.get(chr(code), f"\\u{code:04x}")),
        )
    has_control_chars = F.regexp_like(text, F.lit(r"[\x00-\x1f]"))
    return F.concat(
        F.lit('"'),
        F.when(has_control_chars, escaped).otherwise(base_escaped),
        F.lit('"'),
    )
