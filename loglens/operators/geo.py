"""Locating client addresses through an address-range table.

The range table maps inclusive ``[ip_start, ip_end]`` intervals of unsigned
32-bit addresses to a city. A bare interval condition would make Spark plan a
nested-loop join, so each range is listed once per /16 block it touches and
the lookup becomes an equi-join on the block plus the interval test. For
disjoint ranges that adds at most one row per range boundary and block:
the listed table has at most ``2 * ranges + 65,536`` rows, which is the proven
bound the broadcast decision checks against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.parsing import ip_to_number
from loglens.workspace import checkpoint_root

BLOCK_BITS = 16
# Largest listed range table that is shipped to every task (rows).
BROADCAST_MAX_ROWS = 2_000_000


class OverlappingRangesError(ValueError):
    """Raised when two address ranges share an address."""


def bounded_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges with both bounds and ``ip_start <= ip_end``, with or without a city."""
    return ranges.where(F.col("ip_start") <= F.col("ip_end"))


def usable_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges with no null column and ``ip_start <= ip_end``."""
    return bounded_ranges(ranges).where(F.col("city").isNotNull())


def block_listed_ranges(ranges: DataFrame, bits: int = BLOCK_BITS) -> DataFrame:
    """One row per (range, address block it touches): ``block, ip_start,
    ip_end, city``."""
    r = usable_ranges(ranges)
    blocks = F.sequence(F.shiftright("ip_start", bits), F.shiftright("ip_end", bits))
    return r.select(F.explode(blocks).alias("block"), "ip_start", "ip_end", "city")


def fits_broadcast(ranges: DataFrame, broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether the block-listed range table is small enough to broadcast."""
    return block_listed_ranges(ranges).count() <= broadcast_max_rows


def lookup_range(
    df: DataFrame,
    ranges: DataFrame,
    ip_col: str = "ip",
    payload: tuple[str, ...] = ("city",),
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    broadcast: bool | None = None,
) -> DataFrame:
    """Add ``ip_num``, ``range_start`` and the ``payload`` columns of the
    range holding each row's address (nulls when none does).

    Every input row is kept exactly once provided the ranges are disjoint
    (check with :func:`assert_disjoint_ranges`). The block-listed range
    table is broadcast only after its row count is checked against
    ``broadcast_max_rows``; a larger table is joined by shuffling on the
    block, where adaptive execution splits skewed blocks. Callers that
    already know the answer (say, a loop over batches) pass ``broadcast``.
    """
    listed = block_listed_ranges(ranges).select(
        F.col("block").alias("_blk"),
        F.col("ip_start").alias("range_start"),
        F.col("ip_end").alias("_hi"),
        *[F.col(c).alias("_p_" + c) for c in payload],
    )
    if broadcast is None:
        broadcast = fits_broadcast(ranges, broadcast_max_rows)
    if broadcast:
        listed = F.broadcast(listed)
    base = df.withColumn("ip_num", ip_to_number(F.col(ip_col)))
    joined = base.join(
        listed,
        (F.shiftright("ip_num", BLOCK_BITS) == F.col("_blk"))
        & F.col("ip_num").between(F.col("range_start"), F.col("_hi")),
        "left",
    )
    return joined.select(
        *[F.col(c) for c in base.columns], "range_start", *[F.col("_p_" + c).alias(c) for c in payload]
    )


def enrich_ip_city(
    df: DataFrame,
    ranges: DataFrame,
    ip_col: str = "ip",
    default: str = "unknown",
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    broadcast: bool | None = None,
) -> DataFrame:
    """Add ``city``: the city of the range holding the address, else
    ``default`` (unmatched, malformed and IPv6 addresses). Any existing
    ``city`` column is replaced."""
    base = df.drop("city") if "city" in df.columns else df
    located = lookup_range(base, ranges, ip_col, ("city",), broadcast_max_rows, broadcast)
    return located.select(*base.columns, F.coalesce(F.col("city"), F.lit(default)).alias("city"))


def overlapping_pair_count(ranges: DataFrame) -> DataFrame:
    """One row, ``overlapping_pairs``: unordered pairs of distinct ranges, named
    or not, that share an address, counted without pairing ranges.

    A pair overlaps exactly when the later-starting range's first address
    lies inside the other one. So for every range start ``p`` it is enough
    to count the ranges with ``start < p <= end`` - a sweep over start and
    end events, run as a running sum per /16 block (ranges that began in an
    earlier block enter at the block's first address). Ranges with equal
    starts always overlap and are counted per start value.
    """
    r = bounded_ranges(ranges).select("ip_start", "ip_end")
    bits = BLOCK_BITS
    listed = r.select(
        "ip_start", "ip_end", F.explode(F.sequence(F.shiftright("ip_start", bits), F.shiftright("ip_end", bits))).alias("blk")
    )
    block_start = F.shiftleft(F.col("blk"), bits)
    enter = listed.select(
        "blk", F.greatest(F.col("ip_start") + 1, block_start).alias("pos"), F.lit(0).alias("kind"), F.lit(1).alias("delta")
    )
    leave = listed.where(F.shiftright(F.col("ip_end") + 1, bits) == F.col("blk")).select(
        "blk", (F.col("ip_end") + 1).alias("pos"), F.lit(0).alias("kind"), F.lit(-1).alias("delta")
    )
    points = r.select(
        F.shiftright("ip_start", bits).alias("blk"), F.col("ip_start").alias("pos"), F.lit(1).alias("kind"),
        F.lit(0).alias("delta"),
    )
    w = Window.partitionBy("blk").orderBy("pos", "kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = enter.unionByName(leave).unionByName(points).withColumn("active", F.sum("delta").over(w))
    containing = swept.where(F.col("kind") == 1).select(F.col("active").cast("bigint").alias("n"))
    ties = r.groupBy("ip_start").agg(F.count(F.lit(1)).alias("k")).select(
        (F.col("k") * (F.col("k") - 1) / 2).cast("bigint").alias("n")
    )
    return containing.unionByName(ties).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("overlapping_pairs"))


def validate_ip_ranges(ranges: DataFrame) -> DataFrame:
    """One-row health check of a range table.

    ``ranges`` rows; ``reversed`` rows with ``ip_start > ip_end``;
    ``overlapping_pairs`` unordered pairs of distinct other rows sharing an
    address (see :func:`overlapping_pair_count`); ``null_rows`` rows with a
    null column; ``covered`` addresses summed over rows that aren't reversed.
    """
    pairs = overlapping_pair_count(ranges)
    marks = ranges.select("ip_start", "ip_end", "city", F.lit(None).cast("bigint").alias("pairs")).unionByName(
        pairs.select(
            F.lit(None).cast("bigint").alias("ip_start"),
            F.lit(None).cast("bigint").alias("ip_end"),
            F.lit(None).cast("string").alias("city"),
            F.col("overlapping_pairs").alias("pairs"),
        )
    )
    row = F.col("pairs").isNull()
    any_null = F.col("ip_start").isNull() | F.col("ip_end").isNull() | F.col("city").isNull()
    bounded = row & (F.col("ip_start") <= F.col("ip_end"))
    return marks.agg(
        F.count_if(row).cast("bigint").alias("ranges"),
        F.count_if(row & (F.col("ip_start") > F.col("ip_end"))).cast("bigint").alias("reversed"),
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("overlapping_pairs"),
        F.count_if(row & any_null).cast("bigint").alias("null_rows"),
        F.coalesce(
            F.sum(F.when(bounded, F.col("ip_end") - F.col("ip_start") + 1)), F.lit(0)
        ).cast("bigint").alias("covered"),
    )


def assert_disjoint_ranges(ranges: DataFrame) -> None:
    """Raise :class:`OverlappingRangesError` when any two ranges overlap, so
    that no log row can match two cities."""
    row = validate_ip_ranges(ranges).select("overlapping_pairs").first()
    if row is not None and row[0] > 0:
        raise OverlappingRangesError(f"{row[0]} pairs of address ranges overlap")


def merge_adjacent_ranges(ranges: DataFrame) -> DataFrame:
    """Merge ranges of the same city whose bounds touch (``end + 1 ==
    start``) until no such pair is left.

    Each range points to its left neighbour of the same city; pointer
    jumping then finds every range's leftmost chain member in ``log2`` of the
    longest chain's length rounds of equi-joins, with no global ordering and
    no hot key; each round is checkpointed to cut the lineage. Output:
    ``ip_start, ip_end, city, parts``.
    """
    r = usable_ranges(ranges).select("ip_start", "ip_end", "city")
    left = r.select(
        (F.col("ip_end") + 1).alias("ip_start"), F.col("city"), F.col("ip_start").alias("left_start")
    )
    link = (
        r.join(left, ["ip_start", "city"], "left")
        .groupBy("ip_start", "ip_end", "city")
        .agg(F.min("left_start").alias("left_start"))
        .select("ip_start", "ip_end", "city", F.coalesce("left_start", "ip_start").alias("head"))
    )
    checkpoint_root(ranges.sparkSession)
    while True:
        hop = link.select(F.col("ip_start").alias("head"), F.col("head").alias("next_head"))
        stepped = link.join(hop, "head", "left").select(
            "ip_start", "ip_end", "city", "head", F.coalesce("next_head", "head").alias("next_head")
        )
        stepped = stepped.checkpoint()
        moved = stepped.where(F.col("next_head") != F.col("head")).limit(1).count()
        link = stepped.select("ip_start", "ip_end", "city", F.col("next_head").alias("head"))
        if moved == 0:
            break
    return link.groupBy("head", "city").agg(
        F.min("ip_start").alias("ip_start"),
        F.max("ip_end").alias("ip_end"),
        F.count(F.lit(1)).alias("parts"),
    ).select("ip_start", "ip_end", "city", "parts")


def range_hit_counts(clean: DataFrame, ranges: DataFrame) -> DataFrame:
    """Clean-log rows and distinct client texts falling in each range,
    including ranges nobody used (``hits`` 0). Overlapping ranges are an error."""
    assert_disjoint_ranges(ranges)
    located = lookup_range(clean.select("ip"), ranges, payload=())
    per_range = (
        located.where(F.col("range_start").isNotNull())
        .groupBy(F.col("range_start").alias("ip_start"))
        .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("clients"))
    )
    return (
        ranges.select("ip_start", "ip_end", "city")
        .join(per_range, "ip_start", "left")
        .select(
            "ip_start",
            "ip_end",
            "city",
            F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
            F.coalesce("clients", F.lit(0)).cast("bigint").alias("clients"),
        )
    )
