"""Message payloads to and from text.

A topic carries its payload as bytes meant to be UTF-8. Decoding replaces each maximal
ill-formed subsequence (a stray byte or a cut multi-byte sequence) with one U+FFFD and
keeps valid bytes as they are; a null payload stays null. Encoding is plain UTF-8.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(payload: Column | str = "value") -> Column:
    """Decode payload bytes as UTF-8, substituting U+FFFD for malformed sequences."""
    return F.make_valid_utf8(_col(payload).cast("string"))


def text_payload(text: Column | str) -> Column:
    """Encode text as UTF-8 payload bytes."""
    return _col(text).cast("binary")
