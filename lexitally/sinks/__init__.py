"""Writers: text files, the console and message topics."""

from lexitally.sinks.text import print_lines, printed, write_text
from lexitally.sinks.topic import (
    MESSAGE_COLUMNS,
    publish_batch,
    publish_stream,
    read_published,
    record_id_header,
    to_messages,
)

__all__ = [
    "MESSAGE_COLUMNS",
    "print_lines",
    "printed",
    "publish_batch",
    "publish_stream",
    "read_published",
    "record_id_header",
    "to_messages",
    "write_text",
]
