"""Place documents on shards with a weighted hash tree of regions, racks and shards.

Every shard draws a number from a hash of the document's id and the shard's own
name, exponentially distributed with the shard's weight as its rate.  A rack's
draw is the smallest of its shards' draws and a region's the smallest of its
racks', so both are distributed by their total weight.  A document descends to
the region, rack and shard with the smallest draw.  A changed weight changes the
draws of that shard and of the nodes above it only: documents move into a shard
that gains weight or out of one that loses it, and nowhere else.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.running import bucket_count, hash_bucket, running_total


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree; ``weight`` is above 0."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, regions: int = 2, racks: int = 2) -> list[Shard]:
    """``shards`` equal leaves dealt in turn over regions and their racks."""
    return [Shard(n, f"region{n % regions}", f"rack{n // regions % racks}") for n in range(shards)]


def _draw(key: Column, shard: Shard) -> Column:
    """Exponential draw of one shard: minus the logarithm of a uniform hash in (0, 1], over the weight."""
    name = f"{shard.region}/{shard.rack}/{shard.number}"
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 1) / F.lit(2.0**53)
    return F.struct((-F.log(uniform) / shard.weight).alias("draw"), F.lit(shard.number).alias("shard"))


def _smallest(draws: list[Column]) -> Column:
    return F.least(*draws) if len(draws) > 1 else draws[0]


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """Number of the shard that ``key`` descends to."""
    regions: dict[str, dict[str, list[Column]]] = {}
    for shard in tree:
        regions.setdefault(shard.region, {}).setdefault(shard.rack, []).append(_draw(key, shard))
    return _smallest([_smallest([_smallest(rack) for rack in racks.values()]) for racks in regions.values()])["shard"]


def place_documents(docs: DataFrame, tree: Sequence[Shard], grown: Sequence[Shard]) -> DataFrame:
    """Shard and slot of each document, and its shard after the tree has ``grown``.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; NULL counts as empty),
    text_crc32, shard, slot (0, 1, ... without gaps in each shard) and
    grown_shard.  Copies of a text are placed by their own ids.  Rows that repeat
    a doc_id share its shard but not its slot.  An empty table gives an empty
    result.  Slots are counted in buckets of a hash of the id, so a shard never
    meets in one task.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    buckets = bucket_count(docs.count())
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grown).alias("grown_shard"),
        F.lit(1).alias("one"),
        hash_bucket(F.xxhash64("doc_id"), buckets).alias("bucket"),
    )
    return running_total(placed, "one", ["shard"], "bucket", ["doc_id", "text_crc32", "size"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).cast("long").alias("slot"), "grown_shard"
    )
