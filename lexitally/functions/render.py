"""Text renderings of a (word, count) record.

Three formats are in use: the console line ``word : 3``, the topic message ``word: 3``
and the tuple ``(word,3)``. Counts are plain decimals; ``concat`` keeps the rendering in
generated code, where ``format_string`` would go through a formatter per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def console_line(word: Column | str = "word", count: Column | str = "count") -> Column:
    """``word : count``, the console rendering."""
    return F.concat(_col(word), F.lit(" : "), _col(count).cast("string"))


def message_line(word: Column | str = "word", count: Column | str = "count") -> Column:
    """``word: count``, the rendering published as a topic message."""
    return F.concat(_col(word), F.lit(": "), _col(count).cast("string"))


def tuple_line(word: Column | str = "word", count: Column | str = "count") -> Column:
    """``(word,count)``, the tuple rendering written to text files."""
    return F.concat(F.lit("("), _col(word), F.lit(","), _col(count).cast("string"), F.lit(")"))
