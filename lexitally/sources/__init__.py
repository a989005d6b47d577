"""Readers: tables, text files, line feeds, topics and the seeded generator."""

from lexitally.sources.feed import read_line_feed
from lexitally.sources.generator import generated_rows, generated_strings_of, rate_stream
from lexitally.sources.tables import read_table
from lexitally.sources.text_files import read_text_files
from lexitally.sources.topic import TOPIC_SCHEMA, read_topic, read_topic_files, topic_text

__all__ = [
    "TOPIC_SCHEMA",
    "generated_rows",
    "generated_strings_of",
    "rate_stream",
    "read_line_feed",
    "read_table",
    "read_text_files",
    "read_topic",
    "read_topic_files",
    "topic_text",
]
