"""Shard assignment using a weighted hash tree, based on CRUSH (Weil, Brandt, Miller and Maltzahn, 2006).

Each row is routed from region to rack to shard. At each level, every child draws an exponential variate,
seeded by the row's key with the child's total weight as the rate, and the smallest is selected. Shards
therefore receive rows in proportion to their weight, no assignment table is needed, and rows never move
between two children whose weights are unchanged: all movement is into, out of or within changed subtrees.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.functions import quoted
from ludomart.llm.documents import with_struct_fields
from ludomart.operators.prefix import hash_range_expr, with_prefix_sum

LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    """A shard with its location and relative capacity. A weight of 0 drains the shard."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards numbered from 0, filling racks and regions sequentially.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    increases the region's weight, so rows also move to and between the region's other shards.
    """
    racks = [number // shards_per_rack for number in range(num_shards)]
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` columns, determined only by ``key`` and ``layout``, without a shuffle.

    Rows with the same key, including null, are assigned to the same shard.
    """
    active_shards = [shard for shard in layout if shard.weight > 0]
    if not active_shards or len({shard.number for shard in layout}) < len(layout):
        raise ValueError(
            "a layout needs distinct shard numbers and a shard of positive weight"
        )
    node = _build_tree_literal(active_shards, 0)
    for _ in LEVELS:
        uniform = (
            f"(shiftrightunsigned(xxhash64({key}, _child.name), 11) + 1) / {2**53}D"
        )
        child_scores = f"transform({node}, _child -> struct(-ln({uniform}) / _child.weight AS clock, _child.below))"
        node = f"array_min({child_scores}).below"
    return with_struct_fields(df, F.expr(node))


def _build_tree_literal(shards: Sequence[Shard], depth: int) -> str:
    """Build a SQL literal for the subtree of ``shards``: an array of children, or the shard's location at a leaf."""
    if depth == len(LEVELS):
        (shard,) = shards
        return f"struct({quoted(shard.region)} AS region, {quoted(shard.rack)} AS rack, {shard.number} AS shard)"
    level_key = attrgetter(LEVELS[depth])
    children = []
    for _, members in groupby(sorted(shards, key=level_key), level_key):
        members = list(members)
        name = "/".join(
            str(getattr(members[0], level)) for level in LEVELS[: depth + 1]
        )
        weight = float(sum(shard.weight for shard in members))
        children.append(
            f"struct({quoted(name)} AS name, {weight!r}D AS weight, {_build_tree_literal(members, depth + 1)} AS below)"
        )
    return f"array({', '.join(children)})"


def with_slots(
    sharded_df: DataFrame, key: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``slot``, a contiguous zero-based index within each ``shard``, in deterministic pseudorandom order.

    Rows with the same key get consecutive slots, ordered by ``ties``. No task holds an entire shard.
    """
    key_hash = f"xxhash64({key})"
    hash_range = hash_range_expr(sharded_df.sparkSession, key_hash)
    return with_prefix_sum(
        sharded_df,
        "slot",
        group=["shard"],
        stretch=hash_range,
        order=[key_hash, key, *ties],
    )


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new ``output_dir``, partitioned by region, rack and shard; each file holds a sorted slot range."""
    partition_cols = ["region", "rack", "shard"]
    sorted_df = df.repartitionByRange(*partition_cols, "slot").sortWithinPartitions(
        *partition_cols, "slot"
    )
    sorted_df.write.partitionBy(partition_cols).parquet(output_dir)
