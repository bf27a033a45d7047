"""Deal documents into shards of equal size that keep linked documents together.

Documents are linked by the keys they share, such as equal texts. In each round, every key counts its
documents per shard and names the shard that holds most of them, and documents move there. A
shard takes in only as many as want to leave it and as its quota has room for. At the end the documents stand in the order of their shards and keys, and equal cuts through that order make the
shards exact; a group is cut only where it meets a shard's end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.storage import stored
from martlet.operators.ranking import POSITION, with_global_position

ROUNDS = 3
#: How far a shard may grow beyond its share while documents move.
SLACK = 0.05


def _round(nodes: DataFrame, shards: int, turn: int) -> DataFrame:
    """Move nodes (doc_id, keys, shard) towards their neighbours' shards, as many each way."""
    linked = nodes.select("node", "shard", F.explode("keys").alias("key"))
    held = linked.groupBy("key", "shard").count()
    best = (held.groupBy("key").agg(F.max(F.struct("count", F.xxhash64("key", "shard").alias("tie"), "shard")).alias("best"),
                                    F.sum("count").alias("all")).where(F.col("all") > 1))
    wishes = (linked.join(best, "key").groupBy("node")
              .agg(F.max(F.struct("best.count", "best.tie", "best.shard")).alias("best"))
              .select("node", F.col("best.shard").alias("wish")))
    wishes = stored(nodes.join(wishes, "node", "left"))
    # One row per shard: it takes in as many as want to leave it, and fills up to its quota.
    leaving = wishes.groupBy("shard").agg(F.count("*").alias("held"), F.count_if(F.col("wish") != F.col("shard")).alias("out"))
    coming = wishes.where("wish <> shard").groupBy("wish").agg(F.count("*").alias("asked"))
    quota = leaving.agg(F.sum("held")).first()[0] or 0
    room = F.greatest(F.lit((1 + SLACK) * quota / shards) - F.coalesce("held", F.lit(0)), F.lit(0.0)) + F.coalesce("out", F.lit(0))
    allowed = coming.join(leaving.withColumnRenamed("shard", "wish"), "wish", "left").select(
        "wish", (room / F.col("asked")).alias("share"))
    draw = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
    moved = wishes.join(F.broadcast(allowed), "wish", "left")
    return stored(moved.select("node", "keys", "payload", F.when((F.col("wish") != F.col("shard")) & (draw < F.col("share")), F.col("wish"))
                               .otherwise(F.col("shard")).alias("shard")))


def balanced_shards(nodes: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """``nodes`` (node, keys, payload) with ``shard`` and its gapless ``slot``.

    ``payload`` is carried along. Repeated nodes move together, and null nodes stay where they were put. ``keys`` lists what a node shares with others, the closest link first, and may be
    empty. Shards differ by one row at most. With fewer nodes than shards, some shards stay empty.
    """
    placed = stored(nodes.select("node", "keys", "payload", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard")))
    for turn in range(rounds):
        placed = _round(placed, shards, turn)
    total = placed.count()
    ordered = with_global_position(placed.withColumn("first_key", F.get("keys", F.lit(0))), ["shard", "first_key", "node"])
    shard = F.expr(f"cast({POSITION} * {shards} div {max(total, 1)} as int)")
    start = F.expr(f"(shard * cast({total} as bigint) + {shards - 1}) div {shards}")
    return (ordered.withColumn("shard", shard).withColumn("slot", F.col(POSITION) - start)
            .select("node", "keys", "payload", "shard", "slot"))
