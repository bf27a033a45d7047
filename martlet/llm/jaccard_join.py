"""Group documents whose sets of word n-grams have a Jaccard similarity above a bound.

The join indexes short prefixes of the sets and verifies candidates on whole sets:

1. Documents with equal sets form one class; only classes are compared.
2. A set's prefix is its ``PREFIX`` smallest shingles by hash. Two sets at the bound share
   each of the smallest shingles of their union with a chance of at least the bound, so with
   32 shingles at 0.75 the chance of missing a link is below 1e-9; smaller sets are indexed whole.
3. A shingle that few prefixes hold is indexed alone. For a frequent shingle, the prefix is
   read one step further and the combination with the next shingle is indexed instead, which
   keeps apart documents that merely share a common passage. A link whose shingles are all
   frequent is missed with a chance below 1e-7.
4. Every class is compared with the smallest class of each of its index entries. Entries held
   by few classes also yield all other pairs, but only those between components that are still
   apart, so a large group of copies costs a star and not all of its pairs.
5. Entries held by many classes are compared last, on whole sets and in pairs of blocks of about
   ``BLOCK`` classes. Only classes of different components are compared, and a block pair returns no more
   links than join its components. A class with few frequent shingles shares a rarer one with each of its
   links, so it is left out here.
6. Other candidates first pass a size bound and an estimate from the two prefixes, then an exact count on
   the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.arrays import chunks, mixed, windows, words
from martlet.llm.components import connected_components
from martlet.llm.storage import stored

WIDTH = 5
MIN_PERCENT = 75
PREFIX = 32
#: Prefixes that may hold a shingle before it counts as frequent, and an entry before it is compared in blocks.
FREQUENT = 48
BLOCK = 2048
#: Of ``PREFIX`` smallest shingles of a union, those that a linked pair shares at least.
LEAST_SHARED = 8


def _sets(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in chunks(batch.column("text")):
            found = words(texts)
            hashes, counts = found.hashes(fold=True), found.per_text()
            at, keys = windows(hashes, found.row, WIDTH)
            row, keys = [found.row[at]], [keys]
            for width in range(1, WIDTH):
                short = np.flatnonzero(counts[found.row] == width)
                at, key = windows(hashes[short], found.row[short], width)
                row.append(found.row[short][at])
                keys.append(mixed(key + np.uint64(width)))
            row, keys = np.concatenate(row), np.concatenate(keys).view(np.int64)
            order = np.lexsort((keys, row))
            row, keys = row[order], keys[order]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (keys[1:] != keys[:-1])
            row, keys = row[new], keys[new]
            size = np.bincount(row, minlength=len(texts))
            ends = np.cumsum(size)
            prints = []
            for values in (keys, mixed(keys.view(np.uint64)).view(np.int64)):
                total = np.concatenate([[0], np.cumsum(values)])
                prints.append(pa.array(total[ends] - total[ends - size]))
            if not whole:
                kept = np.arange(len(keys)) - np.repeat(ends - size, size) <= PREFIX
                keys, ends = keys[kept], np.cumsum(np.minimum(size, PREFIX + 1))
            shingles = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(keys))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(texts)), pa.array(size, pa.int64()), *prints, shingles],
                ["doc_id", "n_shingles", "print_a", "print_b", "shingles"])


def shingle_sets(documents: DataFrame, whole: bool = True) -> DataFrame:
    """Each document's set of hashed shingles in ascending order, its size and its fingerprint.

    With ``whole`` false only the ``PREFIX + 1`` smallest shingles are returned.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _sets(batches, whole),
        "doc_id long, n_shingles long, print_a long, print_b long, shingles array<long>")


def _sizes_fit() -> Column:
    low, high = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    return 100 * low >= MIN_PERCENT * high


def _index(classes: DataFrame) -> DataFrame:
    """(key, class, n, frequent): single rare shingles, and frequent ones combined with their successor."""
    entries = classes.select("class", F.col("n_shingles").alias("n"), F.inline(F.arrays_zip(
        F.slice("shingles", 1, PREFIX).alias("shingle"), F.slice("shingles", 2, PREFIX).alias("next"))))
    entries = entries.where("shingle is not null")
    frequent = entries.groupBy("shingle").count().where(F.col("count") > FREQUENT).select(
        "shingle", F.lit(True).alias("frequent"))
    return entries.join(frequent, "shingle", "left").select(
        F.when(F.col("frequent"), F.xxhash64("shingle", "next")).otherwise(F.col("shingle")).alias("key"), "class", "n",
        F.coalesce("frequent", F.lit(False)).alias("frequent"))


def _similar_prefixes(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs (a, b) whose prefixes leave the bound possible."""
    prefix = F.slice("shingles", 1, PREFIX)
    left = classes.select(F.col("class").alias("a"), prefix.alias("prefix_a"))
    right = classes.select(F.col("class").alias("b"), prefix.alias("prefix_b"))
    lowest = F.slice(F.array_sort(F.array_union("prefix_a", "prefix_b")), 1, PREFIX)
    shared = F.size(F.array_intersect(lowest, F.array_intersect("prefix_a", "prefix_b")))
    return pairs.join(left, "a").join(right, "b").where(
        shared * PREFIX >= F.lit(LEAST_SHARED) * F.size(lowest)).select("a", "b", "star")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose whole sets reach the bound."""
    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(left, "a").join(right, "b").where(
        100 * both >= MIN_PERCENT * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")


def _whole_sets(documents: DataFrame, classes: DataFrame, used: DataFrame) -> DataFrame:
    """(class, shingles) of the classes in ``used``, with whole sets."""
    wanted = classes.join(used, "class").select("class", "print_a", "print_b")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = texts.join(used, texts.doc_id == used["class"], "left_semi")
    sets = shingle_sets(texts).withColumnRenamed("doc_id", "class")
    return stored(sets.join(wanted, ["class", "print_a", "print_b"], "left_semi").select("class", "shingles"))


def _with_component(frame: DataFrame, node: str, joined: DataFrame, name: str) -> DataFrame:
    found = joined.select(F.col("node").alias(node), F.col("component").alias(name))
    return frame.join(found, node, "left").withColumn(name, F.coalesce(name, node))


def _blocks(index: DataFrame, entries: DataFrame, joined: DataFrame) -> DataFrame:
    """The classes of the entries held by many, once per pair of blocks (key, i, j) in which they are compared.

    Classes in the component of an entry's smallest class have blocks of their own, which are not compared
    with each other.
    """
    able = index.groupBy("class").agg(F.count_if("frequent").alias("frequent"), F.count("*").alias("all")).where(
        F.col("frequent") * PREFIX >= F.lit(LEAST_SHARED) * F.col("all")).select("class")
    many = index.join(entries.where(F.col("held") > FREQUENT).select("key", F.col("a").alias("lead")), "key").join(able, "class")
    many = _with_component(_with_component(many, "class", joined, "component"), "lead", joined, "main")
    many = stored(many.select("key", "class", "component", (F.col("component") == F.col("main")).alias("main")))
    parts = many.groupBy("key").agg(F.ceil(F.count_if(~F.col("main")) / BLOCK).alias("others"),
                                    F.ceil(F.count_if("main") / BLOCK).alias("mains")).where("others > 0")
    block = F.when(F.col("main"), F.col("others") + F.pmod(F.xxhash64("class"), F.greatest("mains", F.lit(1)))).otherwise(
        F.pmod(F.xxhash64("class"), "others"))
    last = F.when(F.col("main"), F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    return (many.join(parts, "key").withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
            .select("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                    "block", "class", "component"))


def _block_links(table: pa.Table) -> pa.Table:
    """Links (a, b) between the sets of a block pair, as many as join its components."""
    table = table.take(np.argsort(pc.list_value_length(table["shingles"]).to_numpy(), kind="stable"))
    names, component, block = (table[name].to_numpy().copy() for name in ("class", "component", "block"))
    inside = table["i"][0] == table["j"][0]
    size = pc.list_value_length(table["shingles"]).to_numpy().astype(np.int64)
    distinct, codes = np.unique(pc.list_flatten(table["shingles"]).to_numpy(), return_inverse=True)
    ends, held = np.cumsum(size), np.zeros(len(distinct), bool)
    starts, links = ends - size, []
    # Each set is compared with those before it that are large enough.
    for a, low in enumerate(np.searchsorted(100 * size, MIN_PERCENT * size)):
        wanted = component[low:a] != component[a]
        if not inside:
            wanted &= block[low:a] != block[a]
        if not wanted.any():
            continue
        own = codes[starts[a]:ends[a]]
        held[own] = True
        both = np.add.reduceat(held[codes[starts[low]:starts[a]]], starts[low:a] - starts[low], dtype=np.int64)
        held[own] = False
        linked = low + np.flatnonzero(wanted & (100 * both >= MIN_PERCENT * (size[a] + size[low:a] - both)))
        reached, first = np.unique(component[linked], return_index=True)
        links += [(names[a], names[b]) for b in linked[first]]
        component[np.isin(component, reached)] = component[a]
    found = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    ``component_id`` is the smallest doc_id that links reach. Null and empty texts have no
    shingles and stay alone; a text of fewer than ``WIDTH`` words is one shingle. Rows with a null
    doc_id link with nothing and have a null component. Repeated rows are kept. Only doc_id and
    text are read.
    """
    prefixes = stored(shingle_sets(documents, whole=False))
    same = ["n_shingles", "print_a", "print_b"]
    classes = stored(
        prefixes.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
        .agg(F.min(F.struct("doc_id", "shingles")).alias("first"))
        .select(*same, F.col("first.doc_id").alias("class"), "first.shingles"))

    index = stored(_index(classes))
    entries = index.groupBy("key").agg(F.min("class").alias("a"), F.count("*").alias("held")).where("held > 1")
    star = (index.join(entries, "key").where("a <> class")
            .select("a", F.col("class").alias("b"), F.lit(True).alias("star"), "n"))
    few = index.join(entries.where(F.col("held") <= FREQUENT).select("key", F.col("a").alias("lead")), "key")
    few = few.where("class <> lead").drop("lead")
    others = (few.select("key", F.col("class").alias("a"), F.col("n").alias("n_a"))
              .join(few.select("key", F.col("class").alias("b"), F.col("n").alias("n_b")), "key")
              .where("a < b").where(_sizes_fit()).select("a", "b", F.lit(False).alias("star")))
    sizes = classes.select(F.col("class").alias("a"), F.col("n_shingles").alias("n_a"))
    star = (star.distinct().withColumnRenamed("n", "n_b").join(sizes, "a").where(_sizes_fit()).select("a", "b", "star"))
    pairs = star.union(others).groupBy("a", "b").agg(F.max("star").alias("star"))
    pairs = stored(_similar_prefixes(pairs, classes))

    used = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()
    sets = _whole_sets(documents, classes, used.hint("shuffle_hash"))

    links = stored(_linked(pairs.where("star"), sets))
    joined = connected_components(links)
    apart = pairs.where("not star")
    for end in ("a", "b"):
        apart = apart.join(joined.select(F.col("node").alias(end), F.col("component").alias(f"in_{end}")), end, "left")
    apart = apart.where(~(F.coalesce("in_a", "a") == F.coalesce("in_b", "b"))).select("a", "b")
    links = stored(links.union(_linked(apart, sets)))
    joined = connected_components(links)

    blocks = stored(_blocks(index, entries, joined))
    if not blocks.isEmpty():
        sets = _whole_sets(documents, classes, blocks.select("class").distinct())
        found = blocks.join(sets, "class").groupBy("key", "i", "j").applyInArrow(_block_links, "a long, b long")
        joined = connected_components(stored(links.union(found)))

    members = prefixes.select("doc_id", *same).join(
        classes.select(*same, "class").join(joined, F.col("class") == F.col("node"), "left")
        .select(*same, F.coalesce("component", "class").alias("component")), same, "left")
    return members.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
                          .alias("component_id"))
