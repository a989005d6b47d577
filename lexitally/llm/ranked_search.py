"""The highest-scoring documents for each of many query texts.

Documents are read once for the terms that any query holds; their counts are staged as an
index. Each task then searches its own documents in shards. A shard holds an impact list per
term: the documents with that term, those it speaks for most first. A search reads all lists
of a query from the top. For each document it meets, it looks up the document's place in the
other lists, which adds seen places there too. The best position of a list is the end of its
seen run from the top; an unseen document lies behind it in every list, so the impacts at the
best positions bound its score. The search ends when that bound is strictly below the k-th
best score, so documents that tie with the k-th are always found. The k-th score carries over
from one shard to the next.

Scores are whole numbers, so the result doesn't depend on how documents are dealt to tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexitally.llm.staging import Staging
from lexitally.llm.token_counts import text_words

#: Queries are searched in blocks with at most so many distinct terms (unless one query alone
#: has more), which bounds what goes to every worker.
BLOCK_TERMS = 1 << 14
#: Pairs of a document and a term that a shard's table for direct access has room for.
SHARD_PAIRS = 1 << 24
#: How much length counts against a document: 0 not at all, 100 in full.
LENGTH_PERCENT = 75
#: Places read from each list before the first look at the bound.
FIRST_READ = 8

#: Letters, digits and all bytes of non-ASCII characters form terms; only A-Z are lower-cased.
_TERM_BYTES = bytes(b + 32 * (65 <= b <= 90) if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Stands for a missing document id, which sorts last.
_NO_ID = np.iinfo(np.int64).max


def term_counts(text: bytes, numbers: dict[bytes, int] | None = None) -> tuple[int, Counter]:
    """How many terms a text has, and the occurrences of each (of each in ``numbers``, by number)."""
    size, counts = 0, Counter()
    for terms in text_words(text.translate(_TERM_BYTES)):
        size += len(terms)
        counts.update(terms if numbers is None else map(numbers.get, terms))
    counts.pop(None, 0)
    return size, counts


@dataclass
class QueryBlock:
    """Queries searched together: ids, and each one's term numbers and their occurrences."""

    ids: list
    terms: list[tuple[np.ndarray, np.ndarray]]
    numbers: dict[bytes, int]


def query_blocks(queries: DataFrame, most_terms: int = BLOCK_TERMS) -> Iterator[QueryBlock]:
    """Cut the queries ``(id, text)`` into blocks; queries without terms are left out."""
    block = QueryBlock([], [], {})
    for query_id, text in queries.toLocalIterator():
        _, counts = term_counts((text or "").encode())
        if not counts:
            continue
        if block.ids and len(block.numbers | counts) > most_terms:
            yield block
            block = QueryBlock([], [], {})
        terms = [block.numbers.setdefault(term, len(block.numbers)) for term in counts]
        block.ids.append(query_id)
        block.terms.append((np.array(terms), np.array(list(counts.values()))))
    if block.ids:
        yield block


def _indexer(numbers):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = numbers.value
        for batch in batches:
            sizes, terms, times, offsets = [], [], [], [0]
            for text in batch.column("text"):
                size, counts = term_counts(text.as_py(), known)
                found = sorted(counts)
                sizes.append(size)
                terms += found
                times += map(counts.get, found)
                offsets.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32())) for values in (terms, times)]
            yield pa.record_batch({"id": batch.column("id"), "size": pa.array(sizes, pa.int64()), "terms": lists[0], "times": lists[1]})

    return index


class Shard:
    """Impact lists of some documents, and each entry's place in its list."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        self.ids, self.docs, self.impacts = ids, docs, impacts
        self.entries = np.full((len(ids), n_terms), -1, np.int32)
        self.entries[docs, terms] = np.arange(len(terms))
        self.by_impact = np.lexsort((-impacts, terms))
        self.starts = np.searchsorted(terms[self.by_impact], np.arange(n_terms + 1))
        self.places = np.empty(len(terms), np.int64)
        self.places[self.by_impact] = np.arange(len(terms)) - self.starts[terms[self.by_impact]]

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Merge this shard's documents into ``best``, the ``(scores, ids)`` of the k best so far."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        used = (sizes > 0) & (weights > 0)
        terms, weights, sizes = terms[used], weights[used], sizes[used]
        starts = self.starts[terms]
        bases = np.cumsum(sizes) - sizes
        unseen = np.ones(int(sizes.sum()), bool)
        scored = np.zeros(len(self.ids), bool)
        position = np.zeros(len(terms), np.int64)
        upto, read = 0, FIRST_READ
        while len(terms) and (position < sizes).any():
            places = upto + np.arange(read)
            inside = places < sizes[:, None]
            docs = self.docs[self.by_impact[(starts[:, None] + places)[inside]]]
            upto, read = upto + read, read * 2
            docs = np.unique(docs[~scored[docs]])
            scored[docs] = True
            if len(docs):
                entry = self.entries[docs[:, None], terms]
                held = entry >= 0
                unseen[(bases + self.places[entry])[held]] = False
                best = _merged(best, ((self.impacts[entry] * held) @ weights, self.ids[docs]), k)
            bound = 0
            for i, (base, size) in enumerate(zip(bases, sizes)):
                if position[i] < size:
                    rest = unseen[base + position[i] : base + size]
                    step = rest.argmax()
                    position[i] = position[i] + step if rest[step] else size
                if position[i] < size:
                    # At least one place of every list is seen here.
                    bound += weights[i] * self.impacts[self.by_impact[starts[i] + position[i] - 1]]
            if len(best[0]) == k and bound < best[0][-1]:
                break
        return best


def _merged(best: tuple, found: tuple, k: int) -> tuple[np.ndarray, np.ndarray]:
    least = best[0][-1] if len(best[0]) == k else 1
    good = found[0] >= least
    if not good.any():
        return best
    scores, ids = (np.concatenate((a, b[good])) for a, b in zip(best, found))
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _shards(batches: Iterator[pa.RecordBatch], count: int, length: int, n_terms: int) -> Iterator[Shard]:
    step = max(SHARD_PAIRS // n_terms, 1)
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            terms, times = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            docs = np.repeat(np.arange(part.num_rows), np.diff(part.column("terms").offsets.to_numpy()))
            size = part.column("size").to_numpy()
            penalty = 100 - LENGTH_PERCENT + LENGTH_PERCENT * size * count // length
            impacts = 1_000_000_000 * times // (1000 * times + 8 * penalty[docs])
            yield Shard(part.column("id").fill_null(_NO_ID).to_numpy(), docs, terms, impacts, n_terms)


def _searcher(shared, count: int, length: int, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        best = [nothing] * len(queries)
        for shard in _shards(batches, count, length, len(weights)):
            for i, (terms, times) in enumerate(queries):
                best[i] = shard.search(terms, weights[terms] * times, k, best[i])
        scores, ids = (np.concatenate([b[i] for b in best]) for i in (0, 1))
        item = np.repeat(np.arange(len(queries)), [len(b[0]) for b in best])
        yield pa.record_batch({"item": pa.array(item, pa.int32()), "doc": pa.array(ids, mask=ids == _NO_ID), "score": pa.array(scores)})

    return search


def _block_results(spark: SparkSession, texts: DataFrame, block: QueryBlock, id_type: str, k: int) -> DataFrame | None:
    context = spark.sparkContext
    index = Staging(spark, "term-index").save(
        texts.mapInArrow(_indexer(context.broadcast(block.numbers)), "id long, size long, terms array<int>, times array<int>").where("size > 0")
    )
    count, length = index.agg(F.count("size"), F.sum("size")).first()
    if not count:
        return None
    weights = np.zeros(len(block.numbers), np.int64)
    for term, holders in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * count + 2) / (2 * holders + 1)))
    found = index.where("size(terms) > 0").mapInArrow(
        _searcher(context.broadcast((block.terms, weights)), count, length, k), "item int, doc long, score long"
    )
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(block.ids)), f"item int, query {id_type}")
    return ranked.join(F.broadcast(names), "item").select("query", "rank", "doc", "score")


def search_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text"
) -> DataFrame:
    """Rank all documents for each query: ``(query_id, rank, id_col, score)``, the ``k`` best each.

    A score adds up the query's terms, repeats included: rare terms weigh more, and further
    occurrences in a document, or occurrences in a longer one, count for less. Only scores above
    0 are returned; equal scores are ranked by ascending id, missing ids last. Null texts have
    no terms, and a query without terms has no rows. Repeated rows are documents, or queries, of
    their own. Ids are longs; other columns are ignored.

    The documents are read once for each block of queries, see ``BLOCK_TERMS``.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    asked = queries.select(query_id, F.col(query_text).cast("string"))
    id_type = asked.schema[0].dataType.simpleString()
    result = spark.createDataFrame([], f"query {id_type}, rank int, doc long, score long")
    for block in query_blocks(asked):
        found = _block_results(spark, texts, block, id_type, k)
        result = result if found is None else result.unionByName(found)
    return result.toDF(query_id, "rank", id_col, "score")
