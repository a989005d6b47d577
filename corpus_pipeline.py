"""From raw documents to training pieces: filter, deduplicate, decontaminate, segment.

``STAGES`` names the steps in order. Each takes ``(spark, docs, tables_dir)`` and works on all
the documents its predecessor kept; ``run`` writes each result as Parquet in the shared
checkpoint folder and reads it back as the next step's input, so a lost executor costs at
most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.llm.decontamination import benchmark_matches
from lexitally.llm.line_dedup import drop_repeated_lines
from lexitally.llm.line_quality import fit_quality, keep_good
from lexitally.llm.near_duplicates import near_duplicate_groups
from lexitally.llm.segmentations import segment_texts
from lexitally.llm.staging import Staging
from lexitally.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the line-quality model accepts; it learns from the labelled originals."""
    originals = read_table(spark, tables_dir, "documents")
    return keep_good(docs, fit_quality(originals, read_table(spark, tables_dir, "labels")))


def distinct_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that nearly repeat earlier ones.

    A document goes only if it loses lines and no text is left.
    """
    shorter = drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return shorter.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, and one of each repeated row."""
    copies = near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id").distinct()
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    return docs.join(copies, "doc_id", "left_anti").withColumn("_copy", F.row_number().over(same)).where("_copy = 1").select(*docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_matches(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def training_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sampled piece segmentations of the remaining documents."""
    return segment_texts(docs)


STAGES = [
    ("quality", good_documents),
    ("line dedup", distinct_lines),
    ("near-duplicate documents", distinct_documents),
    ("decontamination", clean_documents),
    ("segmentation", training_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    staging = Staging(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = staging.save(stage(spark, docs, tables_dir))
    return docs
