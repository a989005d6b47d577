"""Column expressions: tokenizers, lengths, renderings, payload codecs, generators."""

from lexitally.functions.generator import generated_string
from lexitally.functions.payload import payload_text, text_payload
from lexitally.functions.render import console_line, message_line, tuple_line
from lexitally.functions.text import (
    WHITESPACE,
    WORD_PATTERN,
    normalized_words,
    strip_final_cr,
    utf16_units,
    whitespace_split,
)

__all__ = [
    "WHITESPACE",
    "WORD_PATTERN",
    "console_line",
    "generated_string",
    "message_line",
    "normalized_words",
    "payload_text",
    "strip_final_cr",
    "text_payload",
    "tuple_line",
    "utf16_units",
    "whitespace_split",
]
