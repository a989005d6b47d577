"""Token counts of texts, without moving their words between machines.

A tokenizer splits text at white space before anything else, so the tokens of a text are
the sum over its words, the runs between ASCII white space. Word frequencies are steep, and
two tiers of known lengths answer nearly all words where the text is read:

1. The table's most frequent words, with their lengths, go to every worker in one small
   table. To find them, each task sends only its own most frequent words.
2. Words not in it are encoded by the tokenizer library, a batch at a time, and stay in the
   worker's cache.

Neither tier affects the result: a word's length is always what the library gives.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words in the table that all workers get, and words that one task may propose for it.
FREQUENT, PROPOSED = 1 << 16, 1 << 14
#: Longer words are encoded wherever they stand and never kept, so both tiers have a size bound.
LONGEST = 64
#: Words a worker counts or keeps at a time.
ROOM = 1 << 20
#: Bytes of a text that are split into words at a time.
PIECE = 1 << 20

_BLANKS = b" \t\n\x0b\x0c\r"


def text_words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists that each cover about ``PIECE`` bytes."""
    at = 0
    while len(text) - at > PIECE:
        ends = [end for end in (text.find(blank, at + PIECE) for blank in map(bytes, zip(_BLANKS))) if end >= 0]
        end = min(ends, default=len(text))
        yield text[at:end].split()
        at = end
    yield (text[at:] if at else text).split()


def _common(counts: Counter, most: int) -> Counter:
    return Counter(dict(counts.most_common(most)))


def _proposals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            for words in text_words(text.as_py()):
                if words and max(map(len, words)) > LONGEST:
                    words = [w for w in words if len(w) <= LONGEST]
                counts.update(words)
                if len(counts) > ROOM:
                    counts = _common(counts, ROOM // 2)
    words, times = zip(*counts.most_common(PROPOSED)) if counts else ((), ())
    yield pa.record_batch({"word": pa.array(words, pa.binary()), "times": pa.array(times, pa.int64())})


def frequent_words(texts: DataFrame, most: int = FREQUENT) -> DataFrame:
    """The ``most`` frequent words of the single text column: ``word, times``.

    A word that is frequent in no task may be missing, and counts may be too low.
    """
    binary = texts.select(F.col(texts.columns[0]).cast("string").cast("binary").alias("text")).where("text is not null")
    proposed = binary.mapInArrow(_proposals, "word binary, times long")
    return proposed.groupBy("word").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "word").limit(most)


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_file: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _Lengths(dict):
    """Tokens per word: the frequent words, then those met so far."""

    def __init__(self, tokenizer_file: str, frequent: tuple[bytes, bytes]):
        words, lengths = frequent
        super().__init__(zip(words.split(), lengths))
        self.frequent = len(self)
        self.tokenizer_file = tokenizer_file

    def encoded(self, words: list[bytes]) -> list[int]:
        texts = [word.decode("utf-8", "replace") for word in words]
        return [len(found) for found in _tokenizer(self.tokenizer_file).encode_batch_fast(texts, add_special_tokens=False)]

    def total(self, text: bytes) -> int:
        tokens = 0
        for words in text_words(text):
            lengths = list(map(self.get, words))
            if None in lengths:
                missed = Counter(word for word, length in zip(words, lengths) if length is None)
                found = self.encoded(list(missed))
                tokens += sum(times * length for times, length in zip(missed.values(), found))
                if len(self) - self.frequent > ROOM:
                    for word in list(self)[self.frequent :]:
                        del self[word]
                self.update((word, length) for word, length in zip(missed, found) if len(word) <= LONGEST)
                lengths = filter(None, lengths)
            tokens += sum(lengths)
        return tokens


@lru_cache(maxsize=1)
def _known_lengths(tokenizer_file: str, frequent: tuple[bytes, bytes]) -> _Lengths:
    """The worker's own lengths; they outlive its tasks as long as the frequent words stay."""
    return _Lengths(tokenizer_file, frequent)


def _counter(tokenizer_file: str, table: Broadcast | None = None):
    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = _known_lengths(tokenizer_file, table.value if table else (b"", b""))
        for texts in columns:
            yield pa.array([lengths.total(text.as_py()) for text in texts], pa.int64())

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """Add ``count_col``, the number of tokens that the tokenizer makes of each text.

    The count is that of the library for the whole text: special strings inside a text count
    as the tokenizer file says, none are added, and nothing is cut off. Null and empty texts
    have 0. All other columns and repeated rows stay; a ``count_col`` that is there already is
    replaced.

    ``tokenizer_file`` is a tokenizer in the ``tokenizers`` library's JSON format that drops
    white space, readable on every executor; by default ``word_bpe_49k.json`` in the folder
    ``TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = docs.select(F.col(text_col))
    # At most FREQUENT words of LONGEST bytes: 4 MB.
    frequent = frequent_words(texts).select("word", _counter(tokenizer_file)("word").alias("length")).where("length < 256").toArrow()
    packed = b" ".join(frequent["word"].to_pylist()), bytes(frequent["length"].to_pylist())
    count = _counter(tokenizer_file, docs.sparkSession.sparkContext.broadcast(packed))
    return docs.withColumn(count_col, count(F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")))
