"""Byte and text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard base64 alphabet with padding, whole text only.
_BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"


def decode_utf8(b: Column) -> Column:
    """Bytes read as UTF-8; each invalid sequence becomes U+FFFD.

    Valid text passes through unchanged, NULL stays NULL and empty bytes give
    empty text. Never fails, whatever bytes arrive.
    """
    return F.make_valid_utf8(b.cast("string"))


def base64_text(b: Column) -> Column:
    """Standard padded base64 of bytes, NULL for NULL."""
    return F.base64(b)


def strict_unbase64(s: Column) -> Column:
    """Bytes of standard padded base64 text; NULL when the text is not base64."""
    return F.when(s.rlike(_BASE64), F.unbase64(s))


def strip_enclosing_quotes(s: Column) -> Column:
    """Remove one pair of enclosing double quotes; empty text becomes NULL."""
    stripped = F.when(
        (F.length(s) >= 2) & s.startswith('"') & s.endswith('"'),
        F.regexp_extract(s, r'(?s)^"(.*)"$', 1),
    ).otherwise(s)
    return F.when(stripped == "", F.lit(None).cast("string")).otherwise(stripped)
