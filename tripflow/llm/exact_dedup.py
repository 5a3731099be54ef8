"""Exact deduplication that no group of copies can overload.

Copies are combined in three stages, and each compares the full text:

1. within an Arrow batch of a scan task, so a text leaves a batch once;
2. by (digest, salt): digests with very many copies are dealt over several salts;
3. over the salts of such a digest.

Only stage 2 shuffles texts; stage 3 moves the winners of salted digests alone.
Each row keeps the ids of the copies it stands for, those of one salt at most, and
hands them the winner at the end, so a hot text's copies never meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.plans.workspace import materialized

ROWS_PER_SALT = 100_000
MOST_HOT_DIGESTS = 10_000
LOCAL = "text string, copies array<bigint>"


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def _combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct text of a batch, with the ids that carry it."""
    for batch in batches:
        texts = pc.dictionary_encode(batch.column("text"))
        order = pc.sort_indices(texts.indices)
        ids = batch.column("doc_id").take(order).cast(pa.int64())
        counts = pc.value_counts(texts.indices.take(order)).field("counts")
        ends = pc.cumulative_sum(counts).cast(pa.int32())
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), ends])
        yield pa.RecordBatch.from_arrays([texts.dictionary, pa.ListArray.from_arrays(offsets, ids)], ["text", "copies"])


def merge_copies(docs: DataFrame, digest=sha256_hex, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Rows of ``docs`` (doc_id, text) with equal texts, merged per salt of their digest.

    Returns digest, salt, text, copies (ids) and salts, which is NULL where the digest
    has one salt only and the row stands for all copies.
    """
    rows_per_salt = max(rows_per_salt, docs.count() // MOST_HOT_DIGESTS)
    hot = (
        docs.groupBy(digest(F.col("text")).alias("digest")).count().where(F.col("count") > rows_per_salt)
        .select("digest", F.ceil(F.col("count") / rows_per_salt).cast("int").alias("salts"))
    )  # MOST_HOT_DIGESTS at most, so every task can have them
    salted = docs.mapInArrow(_combine_batches, LOCAL).withColumn("digest", digest(F.col("text"))).join(F.broadcast(hot), "digest", "left")
    salt = F.when(F.col("salts") > 1, F.pmod(F.xxhash64(F.col("copies")[0]), "salts")).otherwise(0)
    return salted.groupBy("digest", salt.alias("salt"), "text").agg(
        F.flatten(F.collect_list("copies")).alias("copies"), F.max("salts").alias("salts")
    )


def exact_duplicates(docs: DataFrame, digest=sha256_hex, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """For each document, which copy of its text stays.

    Returns doc_id, digest, keep_id (the largest doc_id with the same text),
    group_size and kept, which holds for one row of each group.  NULL counts as the
    empty text; texts are equal only when identical, whatever ``digest`` says.
    Rows that repeat a doc_id are returned and counted one by one.  An empty
    table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    shared_text = F.when(F.col("salts").isNotNull(), F.col("text"))  # other texts need not be compared again
    merged = merge_copies(docs, digest, rows_per_salt).select(
        "digest", "salt", "copies", F.array_max("copies").alias("winner"), F.size("copies").cast("long").alias("size"), shared_text.alias("shared_text")
    )
    merged = materialized(docs.sparkSession, merged, "merged-copies")
    # Over the salts only winners and sizes are combined: the ids stay where they are.
    group = Window.partitionBy("digest", "shared_text")
    winners = merged.where("shared_text is not null").select(
        "digest", "salt", "winner", F.max("winner").over(group).alias("keep_id"), F.sum("size").over(group).alias("group_size"),
        (F.row_number().over(group.orderBy(F.desc("winner"), "salt")) == 1).alias("wins"),
    )  # about one row per ``rows_per_salt`` documents, twice MOST_HOT_DIGESTS at most
    part = ["digest", "salt", "winner"]
    return (
        merged.drop("shared_text").join(F.broadcast(winners), part, "left")
        .select(
            "digest", F.coalesce("keep_id", "winner").alias("keep_id"), F.coalesce("group_size", "size").alias("group_size"),
            F.coalesce("wins", F.lit(True)).alias("wins"), F.posexplode(F.sort_array("copies", asc=False)).alias("place", "doc_id"),
        )
        .select("doc_id", "digest", "keep_id", "group_size", (F.col("wins") & (F.col("place") == 0)).alias("kept"))
    )
