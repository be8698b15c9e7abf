"""String normalization. Codes are ASCII, so case conversion leaves non-ASCII characters unchanged."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    length,
    lit,
    lower,
    octet_length,
    replace,
    translate,
    upper,
    when,
)


def ascii_upper(text: Column | str) -> Column:
    return when(_is_ascii(text), upper(text)).otherwise(
        translate(text, ascii_lowercase, ascii_uppercase)
    )


def folded(text: Column | str, ignoring: str = "") -> Column:
    """Build a case-insensitive match key by lowercasing ASCII letters and removing the characters in `ignoring`."""
    translated = translate(text, ascii_uppercase + ignoring, ascii_lowercase)
    return (
        translated
        if ignoring
        else when(_is_ascii(text), lower(text)).otherwise(translated)
    )


def replace_substring(text: Column | str, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def remove_substring(text: Column | str, substring: str) -> Column:
    return replace(text, lit(substring))


def normalize_spelling(column: str, canonical: str) -> Column:
    """Normalize values that match `canonical`, ignoring ASCII case, to that spelling. Other values are unchanged."""
    return when(folded(column) == canonical.lower(), canonical).otherwise(col(column))


def is_non_empty(column: str) -> Column:
    """Return whether the string is neither null nor empty. The result is never null."""
    text = col(column)
    return text.isNotNull() & (text != "")


def _is_ascii(text: Column | str) -> Column:
    """Check for ASCII-only text, which Spark case-converts bytewise, avoiding the per-character map in `translate`."""
    return octet_length(text) == length(text)
