"""User functions: built-in column expressions first, Python as the fallback.

The jobs take five kinds of user function: one line to many words, one value to
another, a key selector, a binary combiner, and a multi-output routing rule. Each
operator here accepts a ``Column`` (which stays in generated JVM code) or a plain Python
function, which runs vectorized over Arrow batches:

* ``flat_map`` - a ``Column`` yielding an array, or ``str -> list[str]``;
* ``map_values`` - a ``Column``, or ``value -> value``;
* ``reduce_by_key`` - ``"sum"``, ``"min"``, ``"max"``, or an associative, commutative
  ``(a, b) -> a`` applied first within each task and then across tasks, so a hot key
  is combined in pieces;
* ``route`` - ordered ``(tag, predicate, transform)`` rules folded into ``CASE WHEN``, or
  ``value -> [(tag, value), ...]``, which may send a value to several outputs or to none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flat_map(
    df: DataFrame,
    fn: Column | Callable[[str], Sequence[str]],
    source: str = "line",
    out: str = "word",
    keep: Sequence[str] = (),
) -> DataFrame:
    """One output row per element that ``fn`` makes from ``source``."""
    if isinstance(fn, Column):
        words = fn
    else:
        python_fn = fn

        @F.pandas_udf("array<string>")
        def apply(values: pd.Series) -> pd.Series:
            return values.map(lambda v: None if v is None else list(python_fn(v)))

        words = apply(F.col(source))
    return df.select(*[F.col(c) for c in keep], F.explode(words).alias(out))


def map_values(
    df: DataFrame,
    fn: Column | Callable[[object], object],
    source: str,
    out: str,
    return_type: str = "string",
) -> DataFrame:
    """Add ``out`` = ``fn(source)``."""
    if isinstance(fn, Column):
        return df.withColumn(out, fn)
    python_fn = fn

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(python_fn)

    return df.withColumn(out, apply(F.col(source)))


_BUILT_IN = {"sum": F.sum, "min": F.min, "max": F.max}


def reduce_by_key(
    df: DataFrame,
    key: Column | str,
    value: str,
    combiner: str | Callable[[object, object], object],
    value_type: str = "bigint",
    key_name: str = "key",
) -> DataFrame:
    """Combine ``value`` per key: ``key_name, value``.

    A named combiner is a built-in aggregate. A Python combiner is applied within each
    Arrow batch of each task first (one partial per key per batch); the partials are
    then hash-partitioned and sorted by key, and folded per partition, carrying the last
    key of an Arrow batch over to the next. Python runs once per batch, never per key.
    """
    keyed = df.select(_as_column(key).alias(key_name), F.col(value))
    if isinstance(combiner, str):
        agg = _BUILT_IN[combiner](F.col(value)).cast(value_type).alias(value)
        return keyed.groupBy(key_name).agg(agg)
    combine = combiner
    schema = f"{key_name} {keyed.schema[key_name].dataType.simpleString()}, {value} {value_type}"

    def fold(values: pd.Series):
        return reduce(combine, values.tolist())

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                folded = pdf.groupby(key_name, sort=False, dropna=False)[value].agg(fold)
                yield folded.reset_index()

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if not len(pdf):
                continue
            folded = pdf.groupby(key_name, sort=False, dropna=False)[value].agg(fold).reset_index()
            carry = folded.iloc[-1:]
            if len(folded) > 1:
                yield folded.iloc[:-1]
        if carry is not None:
            yield carry

    partials = keyed.mapInPandas(partial, schema)
    grouped = partials.repartition(key_name).sortWithinPartitions(key_name)
    return grouped.mapInPandas(final, schema)


def route(
    df: DataFrame,
    rules: Sequence[tuple[str, Column, Column | None]] | Callable[[str], Sequence[tuple[str | None, str]]],
    default_tag: str,
    value: str = "word",
    tag: str = "route",
) -> DataFrame:
    """Tag every row with the first rule whose predicate holds, else ``default_tag``;
    a rule's transform (if any) replaces ``value`` on its rows.

    All rules are evaluated in one projection, so one pass serves every output. A Python
    function instead of rules gives the tagged values that each value becomes; a tag of
    ``None`` stands for ``default_tag``.
    """
    if callable(rules):
        python_fn = rules

        @F.pandas_udf("array<array<string>>")
        def apply(values: pd.Series) -> pd.Series:
            return values.map(lambda v: [list(pair) for pair in python_fn(v)])

        pairs = df.withColumn("_pair", F.explode(apply(F.col(value))))
        tagged = {tag: F.coalesce(F.col("_pair")[0], F.lit(default_tag)), value: F.col("_pair")[1]}
        return pairs.withColumns(tagged).drop("_pair")
    tag_expr = None
    value_expr = None
    for rule_tag, predicate, transform in rules:
        new_value = transform if transform is not None else F.col(value)
        if tag_expr is None:
            tag_expr = F.when(predicate, F.lit(rule_tag))
            value_expr = F.when(predicate, new_value)
        else:
            tag_expr = tag_expr.when(predicate, F.lit(rule_tag))
            value_expr = value_expr.when(predicate, new_value)
    if tag_expr is None:
        return df.withColumn(tag, F.lit(default_tag))
    return df.withColumns(
        {tag: tag_expr.otherwise(F.lit(default_tag)), value: value_expr.otherwise(F.col(value))}
    )
