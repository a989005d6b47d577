"""SpotSigs fingerprints: chains of content words that follow common words.

Common words (articles, prepositions and the like) are spread evenly through running text
and rare in menus and captions. Each place where content follows a common word is a spot:
the common word and the next three content words. The distinct spots of a text are its
fingerprint, and two texts are as alike as their sets' Jaccard similarity. Sets whose
lengths differ too much can't be alike, so lengths are compared before elements.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexitally.llm.staging import bound

#: Common words of English, French, German and Spanish that open a spot.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with au aux dans de des du elle en est et il la le les "
    "ou par pas pour que qui sur un une als auf das dem den der die ein eine im ist mit nicht sich und von zu como con del el es los "
    "no para por se su y"
).split(" ")

_SPLIT = r"[^\p{L}\p{N}]+"


def spots(text: Column) -> Column:
    """The sorted distinct spot hashes of a text.

    A text in which no content follows a common word is one spot, the hash of all its words;
    null and word-less texts have none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _SPLIT), lambda w: w != "")
    return bound(words, _spots_of_words)


def _spots_of_words(words: Column) -> Column:
    # Each word with the one before it; the pair beyond the last word has a null word.
    pairs = F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before"))
    content = F.filter(pairs, lambda p: p["word"].isNotNull() & ~p["word"].isin(*ANCHORS))
    found = F.array_distinct(bound(content, _chains))
    whole = F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
    return bound(found, lambda f: F.when(F.size(f) > 0, F.sort_array(f)).otherwise(whole))


def _chains(content: Column) -> Column:
    word = lambda i: F.get(content, i)["word"]
    hashed = F.transform(
        content, lambda p, i: F.when(p["before"].isin(*ANCHORS), F.xxhash64(p["before"], p["word"], word(i + 1), word(i + 2)))
    )
    return F.filter(hashed, lambda h: h.isNotNull())


def printed(spots: Column) -> Column:
    """A fingerprint as text: the number of spots and a 128-bit digest of the set."""
    digits = lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")
    return F.concat(F.size(spots).cast("string"), F.lit("-"), digits(F.xxhash64(spots)), digits(F.xxhash64(F.lit(1), spots)))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two spot sets; 0 where it is below ``least``.

    The shorter set's share of the longer is an upper bound, so pairs under ``least`` by
    length alone are not compared. Two empty sets are alike, an empty and another are not.
    """
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    exact = shared / (F.size(a) + F.size(b) - shared)
    return (
        F.when(a == b, 1.0)
        .when((shorter == 0) | (shorter < least * longer), 0.0)
        .otherwise(F.when(exact >= least, exact).otherwise(0.0))
    )
