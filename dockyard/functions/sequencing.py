"""Order-dependent helpers that stay parallel when one key is hot.

A window partitioned by a key puts every row of that key in one task, so a key
holding a third of the rows would serialize the job. The helpers split the
ordering column into blocks of about equally many rows: the heavy work runs per
(key, block), and only one aggregate row per (key, block) is ever ordered across
blocks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

# Rows that a block should hold.
ROWS_PER_BLOCK = 1 << 16
# Shares of the rows at which the ordering column is sampled; closer at both ends, where outliers lie.
_TAILS = (0.0001, 0.001, 0.005)
SAMPLED_SHARES = (*_TAILS, *(k / 64 for k in range(1, 64)), *(1 - p for p in reversed(_TAILS)))


@dataclass(frozen=True)
class Blocks:
    """Numbered ranges of an ordering column.

    From each of the rising ``starts`` on, blocks are ``widths`` wide and counted from ``numbers``.
    """

    starts: tuple[int, ...]
    widths: tuple[int, ...]
    numbers: tuple[int, ...]

    def scaled(self, factor: int) -> Blocks:
        """The blocks of a column that is ``factor`` times as large."""
        return Blocks(tuple(s * factor for s in self.starts), tuple(w * factor for w in self.widths), self.numbers)

    def of(self, order_col: str) -> Column:
        """Block number of a row, found by halving the list of starts."""
        value = F.col(order_col)

        def within(low: int, high: int) -> Column:
            if high - low == 1:
                return F.lit(self.numbers[low]) + F.floor((value - F.lit(self.starts[low])) / F.lit(self.widths[low]))
            middle = (low + high) // 2
            return F.when(value < F.lit(self.starts[middle]), within(low, middle)).otherwise(within(middle, high))

        return within(0, len(self.starts)).cast("long")


def equal_blocks(rows: DataFrame, order_col: str, rows_per_block: int | None = None) -> Blocks:
    """Blocks that each hold about ``rows_per_block`` rows, from one aggregate.

    The sampled boundaries follow the data, so neither gaps nor far outliers
    fill one block with the rest. Only where more blocks are needed than
    boundaries are sampled, the space between two of them is cut evenly.
    """
    target = rows_per_block or ROWS_PER_BLOCK
    n, low, high, sampled = rows.agg(
        F.count(F.lit(1)), F.min(order_col), F.max(order_col),
        F.percentile_approx(order_col, list(SAMPLED_SHARES), 100_000)).first()
    if not n or low is None:
        return Blocks((0,), (1,), (0,))
    starts, shares = [int(low)], [0.0]
    for share, value in zip(SAMPLED_SHARES, sampled):
        # A boundary is used once the block before it is about full, or where a sparse tail begins or ends.
        tail = share < 1 / 64 or share > 63 / 64
        enough = (share - shares[-1]) * n >= (target * 0.75 if not tail else target / 8)
        if enough and int(value) + 1 > starts[-1]:
            starts.append(int(value) + 1)
            shares.append(share)
    ends = [*starts[1:], int(high) + 1]
    counts = [max(1, round((b - a) * n / target)) for a, b in zip(shares, [*shares[1:], 1.0])]
    widths = [max(1, math.ceil((e - s) / c)) for s, e, c in zip(starts, ends, counts)]
    numbers = [sum(counts[:k]) for k in range(len(counts))]
    return Blocks(tuple(starts), tuple(widths), tuple(numbers))


def _blocks(rows: DataFrame, order_col: str, blocks: Blocks | int | None) -> Column:
    if blocks is None:
        blocks = equal_blocks(rows, order_col)
    elif isinstance(blocks, int):
        blocks = Blocks((0,), (blocks,), (0,))
    return blocks.of(order_col)


def assign_consecutive_ids(
    rows: DataFrame, order_col: str, start: Column | int, id_col: str = "new_id",
    blocks: Blocks | int | None = None,
) -> DataFrame:
    """Give ``rows`` ids ``start + 1, start + 2, ...`` following ``order_col`` exactly.

    ``order_col`` must be unique. Rows are numbered within their block; each
    block's offset is the running count of the blocks before it, computed over
    one row per block rather than over the data rows. ``blocks`` may name known
    blocks, or the width of equally wide ones.
    """
    blocked = rows.withColumn("_block", _blocks(rows, order_col, blocks))
    counts = blocked.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_block",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = blocked.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_block").orderBy(order_col))
    )
    return numbered.join(offsets, "_block").withColumn(
        id_col, (start_col + F.col("_offset") + F.col("_rn")).cast("long")
    ).drop("_block", "_rn", "_offset")


def running_aggregates(
    rows: DataFrame, keys: list[str], order_col: str,
    specs: list[tuple[str, str, str, bool]], blocks: Blocks | int | None = None,
    per_key: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order_col`` order.

    Each spec is ``(value_col, out_col, how, inclusive)`` with ``how`` 'sum' or
    'max'; ``inclusive=False`` covers the rows strictly before each row and
    gives NULL when there are none. ``order_col`` must be unique within a key.
    The result column keeps the type of ``value_col``. The columns of ``per_key``
    (at most one row per ``keys``) come along, NULL where it lacks the key; they
    are joined to the totals of the blocks, not to the rows.
    """
    aggs = {"sum": F.sum, "max": F.max}
    blocked = rows.withColumn("_block", _blocks(rows, order_col, blocks))
    # One shuffle on (keys, block): the in-block windows, the per-block totals
    # and the join back all reuse that partitioning.
    in_block = Window.partitionBy(*keys, "_block").orderBy(order_col)
    windowed = blocked
    for i, (value, _out, how, inclusive) in enumerate(specs):
        frame = in_block.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        windowed = windowed.withColumn(f"_within{i}", aggs[how](value).over(frame))
    per_block = windowed.groupBy(*keys, "_block").agg(
        *[aggs[how](value).alias(f"_blk{i}") for i, (value, _o, how, _inc) in enumerate(specs)]
    )
    earlier_blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_block.select(
        *keys, "_block",
        *[aggs[how](f"_blk{i}").over(earlier_blocks).alias(f"_prior{i}")
          for i, (_v, _o, how, _inc) in enumerate(specs)],
    )
    if per_key is not None:
        prior = prior.join(per_key, keys, "left")
    out = windowed.join(prior, [*keys, "_block"])
    for i, (value, out_col, how, _inc) in enumerate(specs):
        p, w = F.col(f"_prior{i}"), F.col(f"_within{i}")
        if how == "sum":
            combined = F.when(p.isNull() & w.isNull(), F.lit(None)).otherwise(
                F.coalesce(p, F.lit(0)) + F.coalesce(w, F.lit(0)))
        else:
            combined = F.greatest(p, w)
        out = out.withColumn(out_col, combined.cast(rows.schema[value].dataType))
    return out.drop("_block", *[f"_{k}{i}" for i in range(len(specs)) for k in ("within", "prior")])


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """Current maximum id (0 for an empty table): one aggregate over the id column."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def exact_percentiles(rows: DataFrame, keys: list[str], value_col: str, fractions: dict[str, float]) -> DataFrame:
    """Exact percentiles of a long column per ``keys``, interpolated linearly at rank ``p * (n - 1)`` from 0.

    ``fractions`` maps result columns to ``p``. Returns ``keys``, ``n`` and the
    results. Equal values are counted first; running counts over the distinct
    values then tell which of them stands at a rank, so no group is ever sorted
    or held in one task. NULL keys form groups; NULL values are left out.
    """
    # A running count joins on its keys, so NULL gets a marked value of its own.
    marks = [F.struct(F.col(k).isNull().alias("none"), F.coalesce(F.col(k).cast("string"), F.lit("")).alias("text"))
             for k in keys]
    counted = rows.filter(F.col(value_col).isNotNull()).groupBy(*keys, F.col(value_col).alias("_value")).agg(
        F.count(F.lit(1)).alias("_count")).withColumn("_group", F.struct(*[m.alias(f"k{i}") for i, m in enumerate(marks)]))
    upto = running_aggregates(counted, ["_group"], "_value", [("_count", "_upto", "sum", True)])
    sizes = counted.groupBy("_group").agg(F.sum("_count").alias("n"))
    ranked = upto.join(sizes, "_group")

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_upto") > rank) & (F.col("_upto") - F.col("_count") <= rank), F.col("_value")))

    picks = []
    for k, p in enumerate(fractions.values()):
        exact = F.lit(float(p)) * (F.col("n") - 1)
        picks += [at(F.floor(exact)).alias(f"_low{k}"), at(F.ceil(exact)).alias(f"_high{k}")]
    found = ranked.groupBy(*keys, "n").agg(*picks)
    out = []
    for k, (name, p) in enumerate(fractions.items()):
        exact = F.lit(float(p)) * (F.col("n") - 1)
        low, high = F.col(f"_low{k}"), F.col(f"_high{k}")
        out.append((low + (exact - F.floor(exact)) * (high - low)).alias(name))
    return found.select(*keys, "n", *out)
