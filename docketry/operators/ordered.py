"""Running values within groups of any size: forward fill, the previous row, and running sums.

A plain window sends a whole group to one task, which stalls when one file or vehicle holds a large share of
the rows. `scan` cuts such groups into blocks of consecutive rows instead. Each block is windowed by itself
and then combined with a one-row summary of the blocks before it. Ordinary groups remain a single block.

Cut points are estimated from a few rows, as in a range sort. They decide only how the work is divided: every
row is processed, and any choice of cuts gives the same result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.arrays import once
from docketry.operators.sizing import estimate_partition_count, shuffle_partitions

MIN_BLOCK_ROWS = 16_384
BLOCKS_PER_PARTITION = 4
SAMPLES_PER_BLOCK = 16


@dataclass(frozen=True)
class RunningAggregate:
    """How to `accumulate` a value over a window, `summarize` a block, and `combine` the two."""

    value: Column
    accumulate: Callable[[str], Column]
    summarize: Callable[[str, Column], Column]
    combine: Callable[[Column, Column], Column]
    includes_own_row: bool = True
    counts_repeats: bool = True


def latest(value: Column) -> RunningAggregate:
    """The last non-null value at or before the row."""
    return RunningAggregate(
        value,
        accumulate=lambda name: F.last(name, ignorenulls=True),
        summarize=lambda name, position: F.max_by(
            name, F.when(F.isnotnull(name), position)
        ),
        combine=F.coalesce,
        counts_repeats=False,
    )


def lag_columns(*columns: str) -> RunningAggregate:
    """A struct with these columns of the row before; null for a group's first row."""
    return replace(latest(F.struct(*columns)), includes_own_row=False)


def running_sum(value: Column) -> RunningAggregate:
    """The sum of the non-null values at or before the row."""
    return RunningAggregate(
        value,
        accumulate=F.sum,
        summarize=lambda name, _: F.sum(name),
        combine=lambda own, earlier: F.coalesce(own + earlier, own, earlier),
    )


def running_count() -> RunningAggregate:
    """The row's number within its group, from 1."""
    return running_sum(F.lit(1))


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    min_block_rows: int = MIN_BLOCK_ROWS,
    distinct: bool = False,
    keep_blocks: bool = False,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running `columns` over the rows of each group of `keys`, which `order` must sort without ties.

    With `distinct`, identical rows count once. `rows` is also read for the cuts and for the summaries, so a
    small result of a costly step is worth checkpointing first. With `keep_blocks`, the result has each row's
    `_block` and is partitioned by it and the keys, so that a grouping by both needs no shuffle.

    Dropping repeats holds whole rows in memory, so with `distinct` the numbers of tasks and of blocks follow the
    size of the rows. A large input is measured for that at once.
    """
    group = F.struct(*keys)
    position = F.struct(*order)
    tasks = estimate_partition_count(rows) if distinct else 0
    max_cuts = (
        BLOCKS_PER_PARTITION * max(tasks, shuffle_partitions(rows.sparkSession)) - 1
    )
    probes = _sample_positions(
        rows.select(group.alias("_group"), position.alias("position")), min_block_rows
    )
    if distinct:
        probes = probes.distinct()
    values = {f"_value_{name}": running.value for name, running in columns.items()}
    cut = rows.withColumns({**values, "_group": group}).join(
        F.broadcast(_cuts(probes, max_cuts)), "_group", "left"
    )
    blocked = _with_blocks(cut, position, max_cuts)

    earlier_blocks = (
        Window.partitionBy("_group")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summarized = blocked.filter("_is_cut")
    if distinct and any(running.counts_repeats for running in columns.values()):
        summarized = summarized.distinct()
    carried = (
        summarized.groupBy("_group", "_block")
        .agg(
            *(
                running.summarize(f"_value_{name}", position).alias(name)
                for name, running in columns.items()
            )
        )
        .select(
            "_group",
            "_block",
            *(
                running.accumulate(name).over(earlier_blocks).alias(f"_earlier_{name}")
                for name, running in columns.items()
            ),
        )
    )

    block = Window.partitionBy(*keys, "_block").orderBy(*order)

    def result(name: str, running: RunningAggregate) -> Column:
        frame = block.rowsBetween(
            Window.unboundedPreceding, 0 if running.includes_own_row else -1
        )
        own = running.accumulate(f"_value_{name}").over(frame)
        return running.combine(own, F.col(f"_earlier_{name}")).alias(name)

    if distinct:
        # Copies of a row share their block, so the window's own shuffle brings them together.
        blocked = (
            blocked.drop("_group")
            .repartition(tasks, *keys, "_block")
            .distinct()
            .withColumn("_group", group)
        )
    # At most two summaries per cut, and there are only a few cuts for each partition.
    joined = blocked.join(F.broadcast(carried), ["_group", "_block"], "left")
    kept = [*rows.columns, "_block"] if keep_blocks else rows.columns
    return joined.select(
        *kept, *(result(name, running) for name, running in columns.items())
    )


def _sample_positions(positions: DataFrame, min_block_rows: int) -> DataFrame:
    """The positions from which cuts are chosen. They are drawn by hash, so a retry finds the same ones."""
    drawn = positions.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("_group", "position"), 2)
    )
    return drawn.filter(
        F.col("draw") < (1 << 62) // max(min_block_rows // SAMPLES_PER_BLOCK, 1)
    )


def _cuts(probes: DataFrame, max_cuts: int) -> DataFrame:
    """The sorted `_cuts` of each large group: at most `max_cuts` over all groups together."""
    stratum = Window.partitionBy(F.pmod("draw", F.lit(max_cuts))).orderBy(
        "draw", "_group", "position"
    )
    chosen = probes.withColumn("rank", F.row_number().over(stratum)).filter(
        F.col("rank") <= SAMPLES_PER_BLOCK
    )
    in_order = F.sort_array(F.collect_list("position"))
    cuts = F.filter(in_order, lambda _, index: (index + 1) % SAMPLES_PER_BLOCK == 0)
    return (
        chosen.groupBy("_group")
        .agg(cuts.alias("_cuts"))
        .filter(F.array_size("_cuts") > 0)
    )


def _with_blocks(rows: DataFrame, position: Column, max_cuts: int) -> DataFrame:
    """Replace `_cuts` by `_block`, the number of them at or before the row, found by binary search.

    Each step is a plain projection, which generated code runs without copying the cuts. `once` keeps the
    optimizer from tracing `_block` back through the steps, whose expression triples with each of them.
    """
    block = F.col("_block")
    rows = rows.withColumn("_block", F.lit(0))
    for bit in reversed(range(max_cuts.bit_length())):
        ahead = block + (1 << bit)
        rows = rows.withColumn(
            "_block",
            F.when(F.try_element_at("_cuts", ahead) <= position, ahead).otherwise(
                block
            ),
        )
    return (
        rows.withColumn("_is_cut", F.isnotnull("_cuts"))
        .drop("_cuts")
        .withColumn("_block", once(block))
    )
