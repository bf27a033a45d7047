"""Whole-table ordering windows that never gather the table into one task.

Spark runs a window without ``PARTITION BY`` (or with one hot partition key) in a
single task. The operators here compute the same values with the work spread
over many tasks:

1. ``sorted_blocks`` range-partitions the rows on the sort key into sorted blocks
   and checkpoints them to the shared folder, so block membership is fixed even if
   executors are lost and tasks rerun. A row's index inside its block comes from
   ``monotonically_increasing_id`` on the checkpointed, sorted block.
2. A block table (one row per block, bounded by the block count) gives each
   block's starting position; it is tiny and broadcast.
3. Global position = block start + index in block. Everything else derives from it:

   - ``with_row_number``: position + 1 (gap-free numbering);
   - ``with_group_row_number``: position minus the group's first position, for
     numbering inside groups that may hold a third of the table;
   - ``with_percent_rank``: ranks by value through the table of distinct values
     and their counts, so a hot value is aggregated, never gathered;
   - ``with_preceding_frame``: frames of the last *k* rows, by cutting positions
     into fixed-size frame blocks and copying each block's last *k - 1* rows into
     the next one.

A very common sort value still lands in one range block when it is the whole sort
key; callers add a unique tie-breaker to the order whenever one exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.sources.store import ensure_checkpointing

BLOCK = "_blk"
INDEX = "_idx"
POSITION = "_pos"
_START = "_blk_start"
_FRAME = "_frame"
_COPY = "_copy"

# Rows per frame block of ``with_preceding_frame``: bounds the rows one window task sorts.
FRAME_BLOCK_ROWS = 1 << 20


def _as_order(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def _block_count(df: DataFrame, blocks: int | None) -> int:
    if blocks:
        return int(blocks)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sorted_blocks(df: DataFrame, order: Sequence[Column | str],
                  blocks: int | None = None) -> DataFrame:
    """``df`` cut into range blocks in ``order``, with ``_blk`` and ``_idx`` columns.

    Blocks follow the sort order (every row of block b sorts before block b + 1)
    and each is sorted inside. The checkpoint fixes the split so later stages and
    task retries see the same blocks.
    """
    ensure_checkpointing(df.sparkSession)
    cols = _as_order(order)
    ranged = (df.repartitionByRange(_block_count(df, blocks), *cols)
              .sortWithinPartitions(*cols)
              .checkpoint(eager=True))
    block = F.spark_partition_id()
    return (ranged
            .withColumn(BLOCK, block)
            .withColumn(INDEX, F.monotonically_increasing_id()
                        - F.shiftleft(block.cast("long"), 33)))


def _block_starts(blocked: DataFrame, weight: str | None = None) -> DataFrame:
    """One row per block: its weight, the weight of all earlier blocks, and the total.

    Bounded by the block count, so the single-task window here is tiny.
    """
    w = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    sizes = blocked.groupBy(BLOCK).agg(F.sum(w).alias("_blk_weight"))
    earlier = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    return (sizes
            .withColumn(_START, F.coalesce(F.sum("_blk_weight").over(earlier), F.lit(0).cast("long")))
            .withColumn("_total", F.sum("_blk_weight").over(Window.partitionBy())))


def with_global_position(df: DataFrame, order: Sequence[Column | str],
                         blocks: int | None = None) -> DataFrame:
    """Add ``_pos``: the 0-based position of each row in ``order`` over the table.

    Ties in ``order`` are broken by the block layout; give a unique order for a
    reproducible numbering.
    """
    blocked = sorted_blocks(df, order, blocks)
    starts = F.broadcast(_block_starts(blocked).select(BLOCK, _START))
    return (blocked.join(starts, BLOCK)
            .withColumn(POSITION, F.col(_START) + F.col(INDEX))
            .drop(_START))


def with_row_number(df: DataFrame, order: Sequence[Column | str], out: str,
                    blocks: int | None = None) -> DataFrame:
    """``row_number() OVER (ORDER BY order)`` as a bigint, without one-task sorting."""
    positioned = with_global_position(df, order, blocks)
    return (positioned.withColumn(out, (F.col(POSITION) + 1).cast("long"))
            .drop(BLOCK, INDEX, POSITION))


def with_group_row_number(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                          out: str, blocks: int | None = None) -> DataFrame:
    """``row_number() OVER (PARTITION BY group ORDER BY order)`` for skewed groups.

    The table is ordered by (group, order) over the whole table, so a hot group
    spans many blocks. A row's number is its global position minus the first
    position of its group. The join that brings that first position back is keyed
    by (block, group), so even a group holding a third of the rows splits into
    block-sized pieces. Group columns must be non-null.
    """
    group = list(group)
    positioned = with_global_position(df, [F.col(g).asc() for g in group] + _as_order(order), blocks)
    per_block = positioned.groupBy(BLOCK, *group).agg(F.min(POSITION).alias("_first_in_blk"))
    per_group = per_block.groupBy(*group).agg(F.min("_first_in_blk").alias("_first"))
    firsts = per_block.join(per_group, group).select(BLOCK, *group, "_first")
    return (positioned.join(firsts, [BLOCK, *group])
            .withColumn(out, (F.col(POSITION) - F.col("_first") + 1).cast("int"))
            .drop(BLOCK, INDEX, POSITION, "_first"))


def with_percent_rank(df: DataFrame, value: str, out: str,
                      blocks: int | None = None, source: DataFrame | None = None) -> DataFrame:
    """``percent_rank() OVER (ORDER BY value)`` over the whole table.

    rank(v) = 1 + number of rows with a smaller value, so the result is a function
    of the value alone: (rank - 1) / (n - 1), or 0 when n = 1. It is computed on the
    table of distinct values with their row counts (partial aggregation absorbs hot
    values), prefix-summed across sorted blocks, and joined back by value.
    Rows with a NULL value get a NULL rank. ``source`` holds the same rows as
    ``df`` in a cheaper form (for example before later window columns were added)
    and supplies the value counts; it defaults to ``df``.
    """
    rows = df if source is None else source
    counts = rows.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    blocked = sorted_blocks(counts, [F.col(value).asc()], blocks)
    starts = F.broadcast(_block_starts(blocked, "_n").select(BLOCK, _START, "_total"))
    before_in_block = F.sum("_n").over(
        Window.partitionBy(BLOCK).orderBy(INDEX).rowsBetween(Window.unboundedPreceding, -1))
    ranked = (blocked.join(starts, BLOCK)
              .withColumn("_below", F.col(_START) + F.coalesce(before_in_block, F.lit(0).cast("long")))
              .select(value, F.when(F.col("_total") > 1,
                                    F.col("_below").cast("double") / (F.col("_total") - 1))
                      .otherwise(F.lit(0.0)).alias(out)))
    return df.join(ranked, value, "left")


def with_preceding_frame(positioned: DataFrame, rows: int,
                         columns: dict[str, Column], frame_rows: int | None = None) -> DataFrame:
    """Evaluate window ``columns`` over frames of the current and ``rows - 1`` earlier rows.

    ``positioned`` carries ``_pos`` from ``with_global_position``. The expressions
    in ``columns`` are window aggregates such as ``F.avg("x")``; each is evaluated
    ``OVER (ORDER BY _pos ROWS BETWEEN rows - 1 PRECEDING AND CURRENT ROW)``. Rows
    go to frame blocks of ``frame_rows`` consecutive positions; the last
    ``rows - 1`` rows of each block are copied into the next block, so each block
    holds every row its frames need, and the copies are dropped after.
    """
    if rows < 1:
        raise ValueError("a frame needs at least one row")
    size = max(frame_rows or FRAME_BLOCK_ROWS, rows)
    reach = rows - 1
    pos = F.col(POSITION)
    home = positioned.withColumn(_FRAME, F.floor(pos / size)).withColumn(_COPY, F.lit(False))
    framed = home
    if reach:
        tail = (positioned.where(F.pmod(pos, F.lit(size)) >= size - reach)
                .withColumn(_FRAME, F.floor(pos / size) + 1)
                .withColumn(_COPY, F.lit(True)))
        framed = home.unionByName(tail)
    frame = Window.partitionBy(_FRAME).orderBy(POSITION).rowsBetween(-reach, 0)
    for name, expr in columns.items():
        framed = framed.withColumn(name, expr.over(frame))
    return framed.where(~F.col(_COPY)).drop(_FRAME, _COPY)


def with_lag_in_group(positioned: DataFrame, group: Sequence[str], column: str, out: str,
                      frame_rows: int | None = None) -> DataFrame:
    """Value of ``column`` on the previous row of the same group, in ``_pos`` order.

    ``positioned`` must be ordered by the group first, so a group's rows are
    consecutive; the previous row belongs to the group unless the current row is
    the group's first.
    """
    group = list(group)
    spec = {f"_prev_{g}": F.first(F.col(g)) for g in group}
    spec["_prev_value"] = F.first(F.col(column))
    framed = with_preceding_frame(positioned, 2, spec, frame_rows)
    same = None
    for g in group:
        cond = F.col(f"_prev_{g}") == F.col(g)
        same = cond if same is None else same & cond
    # The 2-row frame's first row is the previous row, except on position 0.
    has_prev = F.col(POSITION) > 0
    return (framed
            .withColumn(out, F.when(has_prev & same, F.col("_prev_value")))
            .drop("_prev_value", *[f"_prev_{g}" for g in group]))
