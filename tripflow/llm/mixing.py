"""Mix sources to target weights by weighted fair queueing.

Every source sends its documents, shuffled, into one queue, up to
``max_repeats`` times over.  A document's virtual finish time is the words its
source has sent by then, divided by the source's target: sources with larger
targets move faster, and all reach time 1 with their targets met.  The queue is
sorted by finish time over all sources and cut where the word budget is spent.

All steps are DataFrame functions on narrow rows (id, source, size); texts never
take part.  Running totals are computed in buckets (:mod:`tripflow.llm.running`),
so a source may hold any share of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.running import bucket_count, hash_bucket, running_total
from tripflow.plans.workspace import materialized

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(rows: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """(source, weight): the sources in code-point order, NULL last, take ``weights`` in turn."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return rows.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")).cast("double").alias("weight")
    )


def source_targets(rows: DataFrame, weights: DataFrame, max_repeats: int = 3) -> DataFrame:
    """(source, source_id, source_size, target) for each source of ``rows``.

    Targets share the size of all rows by weight.  None exceeds ``max_repeats``
    times its source's size; what is cut off there goes to the others by weight.
    With sources ordered by limit over weight, the level at which the rest is
    shared out rises while limited sources are taken out and falls afterwards, so
    its maximum is the one that holds.  One row per source, so one task suffices.
    """
    limit, everything = F.col("source_size") * max_repeats, Window.partitionBy()
    line = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    limited = F.coalesce(F.sum(limit).over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(line.rowsBetween(0, Window.unboundedFollowing))
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    return (
        totals.alias("t").join(weights.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source")))
        .select("t.source", "source_size", "weight")
        .withColumn("level", (F.sum("source_size").over(everything) - limited) / open_weight)
        .withColumn("source_id", F.row_number().over(line))
        .select("source", "source_id", "source_size",
                F.least(limit.cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target"))
    )


def mix_sources(rows: DataFrame, weights: DataFrame, max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """Which documents a mix of all sources takes, and how often.

    ``rows`` has doc_id, source and size (words); it is read more than once, so pass
    a stored table.  ``weights`` has source and weight, above 0, for every source.
    Returns one row per document and repeat (``copy`` 0 to ``max_repeats`` - 1) with
    source_size, target, virtual ``finish`` time and ``taken``.  The mix is the taken
    rows in order of ``finish``: see :func:`in_mix_order`.

    The budget is the size of all rows, which the targets share out, so it is spent
    when every source reaches time 1, and there the queue is cut.  That leaves a
    source up to one document short; the waiting document whose size comes nearest
    to what is missing closes the gap.

    The order within a source is a hash of seed and doc_id, so reruns agree.
    Documents without words are never taken.  An empty table gives an empty result.
    """
    targets = source_targets(rows, weights, max_repeats)
    shuffled = (
        rows.select("doc_id", "source", "size").alias("r")
        .join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select("doc_id", "r.source", "size", "source_id", "source_size", "target",
                F.xxhash64(F.lit(seed), "doc_id").alias("place"))
        .withColumn("bucket", hash_bucket(F.col("place"), bucket_count(rows.count())))
    )
    sent = running_total(shuffled, "size", ["source_id"], "bucket", ["place", "doc_id", "size"], "sent")
    sent = materialized(rows.sparkSession, sent.drop("bucket", "place"), "mix-queue")
    queue = (
        sent.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .withColumn("sent", F.col("copy") * F.col("source_size") + F.col("sent"))
        .withColumn("finish", F.when(F.col("target") > 0, F.col("sent") / F.col("target")))
        .withColumn("in_time", (F.col("size") > 0) & (F.col("sent") <= F.col("target")))
    )
    return _close_gaps(queue).drop("in_time", "sent", "source_id")


def _close_gaps(queue: DataFrame) -> DataFrame:
    """``taken``: what is in time, and for each source the waiting document that best fills the words still missing."""
    missing = queue.groupBy("source_id").agg(
        (F.max("target") - F.sum(F.when(F.col("in_time"), F.col("size")).otherwise(0))).alias("missing")
    )
    off = F.abs(F.col("size") - F.col("missing"))
    closing = (
        queue.where(~F.col("in_time") & (F.col("size") > 0)).join(missing, "source_id").where(off < F.col("missing"))
        .groupBy("source_id").agg(F.min(F.struct(off.alias("off"), "sent"))["sent"].alias("closing"))
    )
    last = (F.col("sent") == F.col("closing")) & (F.col("size") > 0)
    return (
        queue.join(closing, "source_id", "left")
        .withColumn("taken", F.col("in_time") | F.coalesce(last, F.lit(False)))
        .drop("closing")
    )


def in_mix_order(docs: DataFrame, mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` as often as the mix takes them, sorted by range of virtual finish time.

    ``key`` names the column of ``docs`` that the mix knows as doc_id.
    """
    taken = mixed.where("taken").select("doc_id", "finish").alias("mix")
    return docs.alias("docs").join(taken, F.col(f"docs.{key}") == F.col("mix.doc_id")).orderBy("mix.finish", "mix.doc_id").select("docs.*")
