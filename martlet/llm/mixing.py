"""Mix sources in given proportions, repeating small ones up to a bound.

Each source gets a target number of words by its weight. No source may be read more than ``max_passes``
times; what it can't give goes to the others by their weights, until none is above its bound. A target
means whole passes over the source and a last one over part of it. The last pass takes documents in the
order of a seeded draw and ends inside one document, so each source meets its target to the word.

A plan has one row per source and decides about every document by itself, so it is applied to tables of
any size, and to the texts, without sorting them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.arrays import chunks, words
from martlet.llm.storage import stored
from martlet.operators.ranking import with_row_number

MAX_PASSES = 2
SEED = 20240601
WORDS = "[^\\x20\\x09-\\x0D]+"

PLAN = ["source", "source_size", "target", "passes", "last_draw", "last_share"]


def _draw(seed: int) -> Column:
    """The place of a document in its source's last pass; equal rows share one."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _with_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in chunks(batch.column("text")):
            part = batch.slice(first, len(texts)).drop_columns("text")
            yield part.append_column("size", pa.array(words(texts).per_text()))


def measured(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """(doc_id, source, draw, size) of every document; ``size`` is its number of words, null texts have none."""
    drawn = documents.select("doc_id", "source", _draw(seed).alias("draw"), "text")
    kept = drawn.drop("text").schema.add("size", "long")
    return drawn.mapInArrow(_with_size, kept)


def cycled_weights(sizes: DataFrame, cycle: list[float]) -> DataFrame:
    """(source, weight) with the weights of ``cycle`` in turn, by the sources' code points, null last."""
    numbered = with_row_number(sizes.select("source").distinct(), [F.col("source").asc_nulls_last()], "number")
    weights = F.array(*[F.lit(float(weight)) for weight in cycle])
    return numbered.select("source", F.get(weights, ((F.col("number") - 1) % len(cycle)).cast("int")).alias("weight"))


def _with_source(rows: DataFrame, table: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row per source, null included."""
    table = table.withColumnRenamed("source", "_of")
    return rows.join(table, F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of")


def targets(sources: DataFrame, total: float, max_passes: float = MAX_PASSES) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``, the words wanted of each.

    Targets are proportional to the weights and add up to ``total``, or to all that the bound allows. A
    level is the number of words per unit of weight. Each round clamps the sources that it lifts above
    their bound and raises the level for the others; only three sums per round leave the tasks.
    """
    bound, level, clamped = F.col("source_size") * F.lit(float(max_passes)), 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) > bound
        count, given, weight = sources.agg(
            F.count_if(full), F.sum(F.when(full, bound)), F.sum(F.when(~full, F.col("weight")))).first()
        if count == clamped or not weight:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), bound) if weight else bound)
        clamped, level = count, max(level, (total - (given or 0.0)) / weight)


def plan_mix(sizes: DataFrame, weights: DataFrame, share: float, max_passes: float = MAX_PASSES) -> DataFrame:
    """One row per source: its size and target, the whole passes, and where the last pass ends.

    ``sizes`` comes from ``measured``, ``weights`` has one positive weight per source, and the mix gets
    ``share`` times the words of all sources. Documents whose draw is below ``last_draw`` are taken once
    more, and ``last_share`` of those at it. The end of the last pass is sought in slices of the draws:
    as many slices as each of them has documents, so neither the slices nor the documents of one slice
    make a large group.
    """
    sources = stored(_with_source(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")), weights))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = stored(targets(sources, share * total, max_passes)
                     .withColumn("passes", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
                     .withColumn("rest", F.round("target").cast("long") - F.col("passes") * F.col("source_size"))
                     .withColumn("slices", F.ceil(F.sqrt("rows"))))
    placed = (_with_source(sizes.where("size > 0"), sources.select("source", "rest", "slices"))
              .withColumn("slice", F.floor((F.col("draw") / F.lit(2.0 ** 64) + 0.5) * F.col("slices"))))
    slices = placed.groupBy("source", "slice", "rest").agg(F.sum("size").alias("size"))
    end = _reached(slices, "slice").select("source", F.col("slice").alias("end"), "before")
    draws = (_with_source(placed, end).where("slice = end")
             .groupBy("source", "draw", F.expr("rest - before").alias("rest")).agg(F.sum("size").alias("size")))
    last = _reached(draws, "draw").select(
        "source", F.col("draw").alias("last_draw"), F.expr("(rest - before) / size").alias("last_share"))
    return stored(_with_source(sources, last).select(*PLAN))


def _reached(parts: DataFrame, order: str) -> DataFrame:
    """Per source, the part in which its sizes, summed up in ``order``, reach ``rest``."""
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy(order))
    return (parts.withColumn("before", so_far - F.col("size"))
            .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("size"))))


def taken_words(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """``sizes`` with the plan's columns and ``taken``, the words that the mix takes of each document."""
    more = (F.when(F.col("draw") < F.col("last_draw"), F.col("size"))
            .when(F.col("draw") == F.col("last_draw"), F.round(F.col("size") * F.col("last_share")).cast("long"))
            .otherwise(0))
    return _with_source(sizes, plan).withColumn("taken", (F.col("passes") * F.col("size") + more).cast("long"))


def mixed(documents: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """The mix itself: ``documents`` with one row per use of each, numbered by ``pass`` from 0.

    The document in which a last pass ends is cut to its first words, joined by one space; all other
    texts stay as they are. Documents of sources that the plan doesn't know are left out. ``seed`` is that
    of ``measured``.
    """
    rows = documents.select("source", _draw(seed).alias("draw"), F.struct("*").alias("row"))
    used = (_with_source(rows, plan).where("passes is not null")
            .withColumn("pass", F.explode(F.expr("sequence(0, cast(passes as int))")))
            .where("pass < passes or draw <= last_draw"))
    found = F.regexp_extract_all("row.text", F.lit(WORDS), 0)
    cut = F.array_join(F.slice(found, 1, F.round(F.size(found) * F.col("last_share")).cast("int")), " ")
    text = F.when(F.expr("pass = passes and draw = last_draw and last_share < 1"), cut).otherwise(F.col("row.text"))
    return used.select(F.col("row").withField("text", text).alias("row"), "pass").select("row.*", "pass")
