"""Tokenizers and string measures, as JVM-side column expressions.

Two tokenizers exist because the jobs count words in two ways:

* ``whitespace_split`` splits a line at every single whitespace character, the way
  ``String.split("\\s")`` does on the JVM: empty words between adjacent separators and
  before a leading separator are kept, trailing empty words are dropped, an empty line
  yields one empty word and a line of only separators yields none.
* ``normalized_words`` lower-cases a line and keeps runs of ASCII letters, digits and
  underscores, the way ``toLowerCase().split("\\W+")`` followed by a non-empty filter
  does.

Both stay inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separators of the whitespace tokenizer: space, tab, LF, VT, FF and CR. These are
# exactly the characters of the JVM regex class \s without the Unicode flag; no-break
# space and other Unicode spaces are not separators.
WHITESPACE = " \t\n\u000b\f\r"
_SEPARATOR_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# A normalized word: a maximal run of ASCII lower-case letters, digits and underscore.
WORD_PATTERN = "[a-z0-9_]+"

# The characters with a single ASCII letter as lower-case form: A to Z and the Kelvin sign.
_UPPER = string.ascii_uppercase + "\u212a"
_LOWER = string.ascii_lowercase + "k"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_final_cr(line: Column | str) -> Column:
    """Remove one carriage return at the very end of a line (a CRLF file's line end)."""
    return F.regexp_replace(_col(line), "\r\\z", "")


def whitespace_split(line: Column | str) -> Column:
    """Split a line into words at each single whitespace character.

    Returns ``array<string>``; a null line gives null, which explodes to no words.
    """
    line = _col(line)
    trimmed = F.rtrim(line, F.lit(WHITESPACE))
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, _SEPARATOR_CLASS))
    )


def normalized_words(line: Column | str) -> Column:
    """Lower-case a line, then return its runs of ASCII ``a-z``, ``0-9`` and ``_``.

    Only characters whose lower-case form holds an ASCII letter are mapped, so the result
    doesn't depend on the JVM's locale. 'İ' becomes 'i' plus a combining dot, which
    separates; accented and non-Latin letters separate as well, so 'Café' gives 'caf'.
    """
    dotted = F.replace(_col(line), F.lit("\u0130"), F.lit("i\u0307"))
    return F.regexp_extract_all(F.translate(dotted, _UPPER, _LOWER), F.lit(WORD_PATTERN), 0)


def utf16_units(word: Column | str) -> Column:
    """Length of a string in UTF-16 code units: 2 for a character outside the BMP.

    This is the JVM's ``String.length()``, which the length routing compares. ``length``
    counts code points instead, so three emoji would be 3 rather than 6. ASCII strings
    take the cheap byte count; others are measured by their UTF-16 encoding.
    """
    word = _col(word)
    n_bytes = F.octet_length(word)
    return (
        F.when(n_bytes == F.length(word), n_bytes)
        .otherwise(F.octet_length(F.encode(word, "UTF-16BE")) / 2)
        .cast("int")
    )
