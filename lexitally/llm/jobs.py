"""Whole jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``.

They read ``documents``, ``pages``, ``labels`` and ``benchmark`` and apply one operator with
its production settings to every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.conversation_trie import conversation_trie
from lexitally.llm.decontamination import benchmark_matches
from lexitally.llm.line_dedup import drop_repeated_lines
from lexitally.llm.line_quality import THRESHOLD, fit_quality, held_out, score_quality
from lexitally.llm.main_text import extract_main_text
from lexitally.llm.near_duplicates import near_duplicate_groups
from lexitally.llm.ranked_search import search_documents
from lexitally.llm.repeated_windows import remove_repeated_windows
from lexitally.llm.segmentations import segment_texts
from lexitally.llm.token_counts import count_tokens
from lexitally.llm.url_rules import judge_urls
from lexitally.llm.warc import read_warc, write_warc
from lexitally.sources.tables import read_table
from lexitally.streaming.workspace import work_dir

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: Tokens that a training example can hold.
CONTEXT_TOKENS = 2048


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's near-duplicate group, and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two distinct random piece segmentations of each document, for subword regularization."""
    return segment_texts(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the crawl rules allow or block each page's address, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list the records that are read back."""
    folder = work_dir(spark, "archives")
    write_warc(read_table(spark, tables_dir, "pages"), folder)
    records = read_warc(spark, folder, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score, and whether its label was kept from training."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_quality(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text with only the first of every group of near-duplicate lines."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the rest."""
    cut = remove_repeated_windows(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark items, with the closest passage of each."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it is too long for one training example."""
    docs = count_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, to look for paraphrases and sources."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree of shared conversation beginnings, and what each part of it saves.

    Each conversation starts with up to five turns of the first conversation of its hundred.
    """
    conv = F.col("conv")
    tree = conversation_trie(read_table(spark, tables_dir, "conversations"), conv - F.pmod(conv, F.lit(100)), F.crc32(conv.cast("string").cast("binary")) % 6)
    return tree.withColumnRenamed("saved_chars", "saved_tokens")
