"""Mixing sources to target weights by Pareto order sampling.

Each document is due a number of copies: its source's target over its source's size.
The whole copies are certain.  For the rest every document gets a rank, its random odds
divided by its odds of inclusion, and the lowest ranks of each source are taken until
its target is met.  Shorter documents are likelier to be included, so that a source's
words come from more documents and depend less on a few long ones.
"""

from __future__ import annotations

import re
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sensorlake.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]++"
# Ranks are cut into so many slices per source; only the slice where a target is met is sorted.
SLICES = 4096
# Words at which a document counts as half long.
HALF_LONG = 500
# Probabilities keep this distance from 0 and 1.
NO_ODDS = 1e-12
# Sources that may be broadcast; each is a name and a few numbers.
BROADCAST_ROWS = 100_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Each source's share of all words by weight, never above ``most`` times its size.

    ``sizes`` has one row per source: ``source, source_size``.  Weights repeat over the
    sources by name, null last.  What a source cannot take is shared among the others by
    weight.  That is one level L with targets ``min(most * size, weight * L)``: sources
    fill up in the order of ``size / weight``, so running sums give L.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    weighed = sizes.withColumn("weight", weight.cast("double")).withColumn("cap", F.col("source_size") * float(most))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # If this source were the first that is not full, the level would be:
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levelled = weighed.withColumn("level", level)
    final = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return levelled.withColumn("target", F.least("cap", F.coalesce(F.col("weight") * final, "cap"))).select(*sizes.columns, "target")


def length_of(size: Column) -> Column:
    """How long a document is, from 0 to below 1."""
    return size / (size + HALF_LONG)


def inclusion(share: Column, length: Column, source_length: Column) -> Column:
    """A document's probability of inclusion where its source is due ``share`` of its words.

    ``source_length`` is the source's mean length, weighted by words.  So the expected words
    are those due, and for a share between 0 and 1 every probability lies there too.
    """
    exact = share + share * (1 - share) * (source_length - length)
    # Rounding may reach the ends, where there are no odds.
    return F.greatest(F.lit(NO_ODDS), F.least(F.lit(1 - NO_ODDS), exact))


def uniform(seed: int, *columns: str) -> Column:
    """A number in (0, 1) that depends on the columns' values alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11).cast("double") + 0.5) / float(2**53)


def mix_sources(documents: DataFrame, *, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 17) -> DataFrame:
    """How many words of each of the ``documents`` (``doc_id, text, source``) a mix takes.

    Returns one row per input row: ``doc_id, size`` (words), ``source_size, target`` (of its
    source) and ``taken``, at most ``most`` times its size.  A document that is taken twice
    counts twice; the one at which a source meets its target is taken in part, so each
    source's words equal its target rounded.  A null text has no words, a null source is a
    source, and reruns choose alike.  Repeated rows are ranked apart by a running number.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = reliable_checkpoint(documents.select("doc_id", "source", size.alias("size"), F.monotonically_increasing_id().alias("at")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * length_of(F.col("size"))).alias("long_words"))
    targets = reliable_checkpoint(source_targets(sources, weights, most)).select(F.col("source").alias("s"), "source_size", "long_words", "target")
    if targets.count() <= BROADCAST_ROWS:
        targets = F.broadcast(targets)
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    share, odds = F.col("due") - F.col("whole"), F.col("u") / (1 - F.col("u"))
    included = inclusion(share, length_of(F.col("size")), F.col("long_words") / F.greatest("source_size", F.lit(1)))
    ranked = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("s")))
        .withColumn("due", due)
        .withColumn("whole", F.least(F.floor("due"), F.lit(most)))
        .withColumn("u", uniform(seed, "doc_id"))
        .withColumn("included", included)
        .withColumn("rank", F.when(share > 0, odds / (F.col("included") / (1 - F.col("included")))))
        # Maps the ranking to 0 to 1 in order, with the expected end of the selection in the middle.
        .withColumn("slice", F.coalesce(F.floor(F.col("rank") / (1 + F.col("rank")) * SLICES), F.lit(0)))
        .withColumn("open", F.round("target").cast("long") - F.col("whole") * F.col("source_size"))
        .select("doc_id", "at", "size", "s", "source_size", "target", "whole", "rank", "slice", "open")
    )
    running = Window.partitionBy("s").orderBy("slice")
    slices = ranked.groupBy("s", "slice").agg(F.sum("size").alias("words")).withColumn("through", F.sum("words").over(running))
    slices = slices.select(F.col("s").alias("s2"), F.col("slice").alias("slice2"), (F.col("through") - F.col("words")).alias("before"), "words")
    placed = ranked.join(slices, F.col("s").eqNullSafe(F.col("s2")) & (F.col("slice") == F.col("slice2")))
    left = F.col("open") - F.col("before")
    clear = (left <= 0) | (left >= F.col("words"))
    settled = placed.where(clear).withColumn("part", F.when(left > 0, F.col("size")).otherwise(0))
    order = Window.partitionBy("s").orderBy("rank", "doc_id", "at").rowsBetween(Window.unboundedPreceding, -1)
    cut = F.greatest(F.lit(0), F.least("size", left - F.coalesce(F.sum("size").over(order), F.lit(0))))
    split = placed.where(~clear).withColumn("part", cut)
    taken = (F.col("whole") * F.col("size") + F.col("part")).cast("long")
    return settled.unionByName(split).select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(documents: DataFrame, *, whole: bool = False, **options) -> DataFrame:
    """``documents`` as the mix takes them: whole copies as repeated rows, a part as its first words.

    With ``whole``, no text is cut: the document at which a source meets its target is taken
    whole or not at all, whichever lands nearer, so a source misses its target by at most half
    of that document.  Copies are spread over the result instead of following one another.
    Documents of which the mix takes nothing are left out.  ``doc_id`` has
    to be unique.
    """
    taken = mix_sources(documents, **options).where("taken > 0").select("doc_id", "size", "taken")
    if whole:
        nearest = F.round(F.col("taken") / F.col("size")).cast("long") * F.col("size")
        taken = taken.withColumn("taken", nearest).where("taken > 0")
    copies = F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))
    words = F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size"))
    text = F.col("d.text")
    if not whole:
        text = F.when(F.col("words") == F.col("size"), text).otherwise(first_words("d.text", "words"))
    # Inside a struct, no input column can clash with those of the mix.
    mixed = (
        documents.select(F.struct("*").alias("d"))
        .join(taken, F.col("d.doc_id") == taken.doc_id)
        .withColumn("copy", F.explode(copies))
        .repartition(F.xxhash64("d.doc_id", "copy"))
        .withColumn("words", words)
        .withColumn("new_text", text)
    )
    changed = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return mixed.select(*(changed.get(c, F.col(f"d.`{c}`")).alias(c) for c in documents.columns))


@F.pandas_udf(StringType())
def first_words(texts: pd.Series, words: pd.Series) -> pd.Series:
    """Each text up to the end of its so-many-th word."""

    def cut(text: str | None, n: int) -> str | None:
        last = next(islice(re.finditer(WORD, text), n - 1, None), None) if text else None
        return text[: last.end()] if last else text

    return pd.Series([cut(text, n) for text, n in zip(texts, words, strict=True)], dtype=object)
