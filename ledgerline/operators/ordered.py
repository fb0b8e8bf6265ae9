"""Running values along an ordered log, computed in parallel.

A running value along a whole source partition (or a whole customer history)
would put that entire sequence into one task.  These helpers cut the order
column into blocks, aggregate each block in parallel, carry the result of all
earlier blocks into each block with a window over the small block table, and
finish with a window inside each block.  Every window therefore sees at most one
block of rows, however large one partition or one customer grows.  Sequences that
fit into one block are not cut and need nothing carried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Rows a block aims for; a block is the unit one window task sorts.
DEFAULT_BLOCK_ROWS = 1 << 20
# The column that numbers the records of each source partition.
OFFSET = "seq"


def _range_widths(df: DataFrame, keys: list[str], order_col: str, block_rows: int) -> DataFrame:
    """Start and width of the ranges that cut each group of more than ``block_rows`` rows."""
    stats = df.groupBy(*keys).agg(
        F.min(order_col).alias("_lo"),
        F.max(order_col).alias("_hi"),
        F.count(F.lit(1)).alias("_n"),
    )
    n_blocks = F.ceil(F.col("_n") / F.lit(block_rows))
    return stats.filter(F.col("_n") > block_rows).select(
        *keys,
        "_lo",
        F.greatest(F.lit(1), F.ceil((F.col("_hi") - F.col("_lo") + F.lit(1)) / n_blocks)).cast("long").alias("_width"),
    )


def _cut(col: str) -> F.Column:
    return F.floor((F.col(col) - F.col("_lo")) / F.col("_width")).cast("long")


def with_blocks(
    df: DataFrame,
    order_col: str = "seq",
    group_cols: list[str] | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add ``block``: consecutive ranges of the order column holding about
    ``block_rows`` rows each (per group when ``group_cols`` is given).

    Offsets are unique within a source partition, so ranges of ``block_rows``
    offsets hold no more rows than that of each partition, and need no statistics.

    Other columns take two levels, and only groups of more than ``block_rows`` rows are cut;
    ``block`` is null in the others.  The range is first cut into equal widths sized from the row
    count, then every coarse range that is still too large is cut again by its own row count, so a
    burst of rows inside one coarse range is split too.  ``block`` is a struct
    (coarse, fine) that orders like the order column.  The widths come from
    partial aggregates in the same query.  At most one group in ``block_rows`` rows has any, so
    they are broadcast and the rows stay where they are.
    """
    if order_col == OFFSET:
        return df.withColumn("block", F.floor(F.col(OFFSET) / F.lit(block_rows)))
    group_cols = group_cols or []
    widths = _range_widths(df, group_cols, order_col, block_rows)
    if group_cols:
        coarse = df.join(F.broadcast(widths), group_cols, "left")
    else:
        coarse = df.withColumns({"_lo": widths.select("_lo").scalar(), "_width": widths.select("_width").scalar()})
    coarse = coarse.withColumn("_coarse", _cut(order_col)).drop("_lo", "_width")
    cut = F.col("_coarse").isNotNull()
    fine_widths = _range_widths(coarse.filter(cut), [*group_cols, "_coarse"], order_col, block_rows)
    fine = F.coalesce(_cut(order_col), F.lit(0).cast("long"))
    return (
        coarse.join(F.broadcast(fine_widths), [*group_cols, "_coarse"], "left")
        .withColumn("block", F.when(cut, F.struct(F.col("_coarse").alias("coarse"), fine.alias("fine"))))
        .drop("_lo", "_width", "_coarse")
    )


def running_max_along(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: list[str],
    value_col: str,
    out_col: str,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """``out_col`` = max of ``value_col`` over rows of the same partition with an
    order key up to and including the row's own (first order column drives blocks)."""
    blocked = with_blocks(df, order_cols[0], partition_cols, block_rows)
    per_block = blocked.filter(F.col("block").isNotNull()).groupBy(*partition_cols, "block").agg(F.max(value_col).alias("_bmax"))
    before = Window.partitionBy(*partition_cols).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*partition_cols, "block", F.max("_bmax").over(before).alias("_carry"))
    within = (
        Window.partitionBy(*partition_cols, "block")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        blocked.join(carry, [*partition_cols, "block"], "left")
        .withColumn(out_col, F.greatest(F.max(value_col).over(within), F.col("_carry")))
        .drop("_carry", "block")
    )


def running_position(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: list[str],
    out_col: str = "position",
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """``out_col`` = 1-based rank of each row within its partition by the order columns.

    Blocks are ranges of the first order column, so a hot partition gets many.
    """
    blocked = with_blocks(df, order_cols[0], partition_cols, block_rows)
    per_block = blocked.filter(F.col("block").isNotNull()).groupBy(*partition_cols, "block").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(*partition_cols).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(
        *partition_cols, "block", F.sum("_bn").over(before).alias("_carry")
    )
    within = Window.partitionBy(*partition_cols, "block").orderBy(*order_cols)
    return (
        blocked.join(carry, [*partition_cols, "block"], "left")
        .withColumn(out_col, (F.row_number().over(within) + F.coalesce(F.col("_carry"), F.lit(0))).cast("long"))
        .drop("_carry", "block")
    )


def running_sums_along(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: list[str],
    values: dict[str, Column],
    block_rows: int = DEFAULT_BLOCK_ROWS,
    with_ties: bool = False,
) -> DataFrame:
    """For each ``name: value``, ``name`` = sum of ``value`` over rows of the same
    partition up to and including the row itself, or, ``with_ties``, every row with
    its order key.  All sums share one blocking pass (blocks are ranges of the first
    order column, so a hot partition gets many)."""
    tmp = {name: f"_v_{i}" for i, name in enumerate(values)}
    blocked = with_blocks(df.withColumns({tmp[n]: v for n, v in values.items()}), order_cols[0], partition_cols, block_rows)
    per_block = blocked.filter(F.col("block").isNotNull()).groupBy(*partition_cols, "block").agg(*[F.sum(t).alias(f"{t}_b") for t in tmp.values()])
    before = Window.partitionBy(*partition_cols).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(
        *partition_cols, "block", *[F.sum(f"{t}_b").over(before).alias(f"{t}_c") for t in tmp.values()]
    )
    ordered = Window.partitionBy(*partition_cols, "block").orderBy(*order_cols)
    frame = ordered.rangeBetween if with_ties else ordered.rowsBetween
    within = frame(Window.unboundedPreceding, Window.currentRow)
    out = blocked.join(carry, [*partition_cols, "block"], "left")
    for name, t in tmp.items():
        running = F.sum(t).over(within)
        out = out.withColumn(name, F.when(F.col(f"{t}_c").isNull(), running).otherwise(running + F.col(f"{t}_c")))
    return out.drop("block", *tmp.values(), *[f"{t}_c" for t in tmp.values()])


def running_sum_along(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: list[str],
    value: Column,
    out_col: str,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """``out_col`` = running sum of ``value`` (see ``running_sums_along``)."""
    return running_sums_along(df, partition_cols, order_cols, {out_col: value}, block_rows)
