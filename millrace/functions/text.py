"""String cleaning and normalization."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHARACTER = "\ufffd"


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid byte sequences.

    Spark replaces invalid sequences with U+FFFD. Any U+FFFD already in the payload is escaped first, so
    only those inserted by Spark are removed.
    """
    text = payload.cast("string")
    escaped = apply_replacements(text, ("~", "~0"), (REPLACEMENT_CHARACTER, "~1"))
    repaired = apply_replacements(
        F.make_valid_utf8(escaped),
        (REPLACEMENT_CHARACTER, ""),
        ("~1", REPLACEMENT_CHARACTER),
        ("~0", "~"),
    )
    return F.when(F.is_valid_utf8(text), text).otherwise(repaired)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is locale-independent."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def join_sorted(names: Column) -> Column:
    """Sort an array of names by code point and join them into a `|`-delimited string."""
    return F.array_join(F.sort_array(names), "|")


def apply_replacements(text: Column, *replacements: tuple[str, str]) -> Column:
    """Apply literal (old, new) replacements in order."""
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
