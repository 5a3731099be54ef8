"""Exact similarity join of documents on sets of word n-grams.

Two documents are linked when the Jaccard similarity of their n-gram sets reaches
a threshold.  Three steps find every link without comparing all pairs:

1. Documents with equal sets are one class; only its smallest id goes on.
2. *Blocking.*  Sets that similar differ in at most k elements, where k follows
   from their size.  All possible n-grams are dealt into more than k cells, so two
   linked documents agree completely in at least one of their k + 1 fullest cells.
   Documents that agree in a cell form a star around the smallest id among them.
   A passage that many documents share rarely fills a cell on its own, so it brings
   few of them together.
3. *T-occurrence search* within a star (:func:`links_in_block`): n-grams lead to
   the list of documents holding them, and partners are those that occur on
   enough of a document's lists.  Following DivideSkip, short lists are merged
   with a heap, long ones are only probed for the candidates found there.

Only links that connect documents not yet connected are returned.  Stars larger
than ``block_rows`` are split; parts that are still apart afterwards are compared
with all other parts, so splitting loses no link.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.components import components
from tripflow.plans.workspace import materialized, temporary_tables

BLOCK_ROWS = 1_000
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))
SHIFT = np.uint64(32)


def _scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    values = (values ^ (values >> SHIFT)) * MIX[0]
    values = (values ^ (values >> SHIFT)) * MIX[1]
    return values ^ (values >> SHIFT)


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Ascending 64-bit hashes of the distinct word n-grams.

    Words lie between ASCII white space and A-Z count as lower case, which is what
    ``bytes`` methods do.  Fewer than n words make one n-gram; none make none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(n, len(words))
    if not width:
        return hashed
    total = np.full(len(words) - width + 1, width, np.uint64)
    for ahead in range(width):
        total = _scramble(total + hashed[ahead : len(hashed) - width + 1 + ahead])
    return np.unique(total)


def cell_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which linked sets that are not equal share at least one.

    Sets are compared in the size class (powers of two) of the larger one, so a set
    is keyed for each class that its partners may lie in.  It differs from any of
    them in at most k elements, hence in at most k cells.  If either set fills more
    than k cells, the k + 1 foremost cells of both have one in common, in any order
    that depends on the cells alone.  Full cells go first, as they tell texts apart
    best.  Sets that fill no more than k cells are rare; these also use the
    ``|x| - t|x| + 1`` smallest n-grams, of which linked sets share one.
    """
    size, keys = len(shingles), []
    largest = size * 100 // percent
    for step in range(size.bit_length() - 1, largest.bit_length()) if size else ():
        high = 2 ** (step + 1) - 1
        k = (size + min(largest, high)) * (100 - percent) // (100 + percent)
        if k == 0:
            continue
        most = 2 * high * (100 - percent) // (100 + percent)
        cell = ((shingles >> SHIFT) * np.uint64(most + 2 + most // 8)) >> SHIFT
        starts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
        tag = _scramble(np.full(1, step, np.uint64))
        found = _scramble(np.add.reduceat(_scramble(shingles), starts) + _scramble(cell[starts] + tag))
        filled = np.diff(starts, append=size)
        keys.append(found[np.lexsort((found, -filled))[: k + 1]])
        if len(starts) <= k:
            keys.append(_scramble(shingles[: size - -(-size * percent // 100) + 1] + tag))
    return np.unique(np.concatenate(keys)).view(np.int64) if keys else np.empty(0, np.int64)


def links_in_block(ids: list[int], sets: list[np.ndarray], percent: int, searching: int | None = None) -> list[tuple[int, int]]:
    """Links that connect all linked documents of a block, each joining two parts.

    Only the first ``searching`` documents look for partners among all, by default
    all of them.
    """
    count = len(ids)
    owners = np.repeat(np.arange(count), [len(s) for s in sets])
    tokens = np.concatenate(sets) if count else np.empty(0, np.uint64)
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], owners[order]
    edges = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1], [True])))
    shared = np.flatnonzero(np.diff(edges) > 1)
    lists = {int(tokens[edges[i]]): owners[edges[i] : edges[i + 1]] for i in shared}
    part, links, parts = list(range(count)), [], count

    def root(x: int) -> int:
        while part[x] != x:
            part[x] = part[part[x]]
            x = part[x]
        return x

    for x in range(count if searching is None else searching):
        if parts == 1:
            break
        own = sorted((lists[t] for t in sets[x].tolist() if t in lists), key=len)
        least = -(-len(sets[x]) * percent // 100)
        if len(own) < least:
            continue
        long = own[len(own) - least + 1 :] if least > 1 else []
        short = own[: len(own) - len(long)]
        merged = ((y, sum(1 for _ in run)) for y, run in groupby(heapq.merge(*(one.tolist() for one in short))))
        found = [(y, hits) for y, hits in merged if root(y) != root(x)]
        if not found:
            continue
        others, hits = (np.array(c) for c in zip(*found, strict=True))
        for place, one in enumerate(long):
            at = np.minimum(np.searchsorted(one, others), len(one) - 1)
            hits = hits + (one[at] == others)
            able = hits + len(long) - place - 1 >= least
            others, hits = others[able], hits[able]
            if not len(others):
                break
        for y, overlap in zip(others.tolist(), hits.tolist(), strict=True):
            union = len(sets[x]) + len(sets[y]) - overlap
            if 100 * overlap >= percent * union and root(x) != root(y):
                part[root(y)] = root(x)
                links.append((ids[x], ids[y]))
                parts -= 1
    return links


def _set_rows(docs: DataFrame, n: int) -> DataFrame:
    """doc_id and shingles (binary 64-bit numbers) of each document."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                shingles = [shingle_set(text.as_py(), n).tobytes() for text in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(shingles, pa.binary())], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles binary")


def _signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, two sums that tell sets apart, and the cell keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "sum_a", "sum_b", "keys"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                shingles = shingle_set(text.as_py(), n)
                sums = [int(part.sum(dtype=np.uint64).view(np.int64)) for part in (_scramble(shingles), _scramble(shingles ^ MIX[2]))]
                rows.append((doc_id, len(shingles), *sums, cell_keys(shingles, percent)))
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True)], names)

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, sum_a long, sum_b long, keys array<long>")


def _cells_of(signed: DataFrame) -> DataFrame:
    """The cell keys of the documents, combined within each batch: key, doc_id, first, more.

    Of documents with equal sets only the first one's keys go on.  ``first`` marks
    the smallest id of a batch for a key, ``more`` that others share it there.
    """

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = batch.select(["n_shingles", "sum_a", "sum_b", "doc_id"]).to_pandas().sort_values("doc_id")
            rows = batch.take(pa.array(seen.drop_duplicates(["n_shingles", "sum_a", "sum_b"]).index.to_numpy()))
            lists = rows.column("keys")
            keys, ids = lists.flatten().to_numpy(), np.repeat(rows.column("doc_id").to_numpy(), lists.value_lengths().to_numpy())
            order = np.argsort(keys, kind="stable")
            keys, ids = keys[order], ids[order]
            first = np.ones(len(keys), bool)
            first[1:] = keys[1:] != keys[:-1]
            more = first & ~np.append(first[1:], True)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys, ids, first, more)], ["key", "doc_id", "first", "more"])

    return signed.select("doc_id", "n_shingles", "sum_a", "sum_b", "keys").where("n_shingles > 0").mapInArrow(
        combine, "key long, doc_id long, first boolean, more boolean"
    )


def _stars(signed: DataFrame) -> DataFrame:
    """(hub, doc_id): documents that share a cell with the smallest id among its holders.

    Each batch sends one row for a key, so a cell that a third of all documents
    share stays small where its key is settled; only the members of shared cells
    are looked up a second time.  The rows are stored first: another run could cut
    the documents into other batches, and ``first`` would mark other rows.
    """
    spark = signed.sparkSession
    cells = materialized(spark, _cells_of(signed), "cells")
    holders = Window.partitionBy("key")
    shared = (
        cells.where("first")
        .select("key", "doc_id", F.min("doc_id").over(holders).alias("hub"), (F.max("more").over(holders) | (F.count("*").over(holders) > 1)).alias("shared"))
        .where("shared").drop("shared")
    )
    shared = materialized(spark, shared, "shared-cells")
    # Both sides grow with the documents, so neither is ever broadcast.
    others = cells.where("NOT first").select("key", "doc_id").join(shared.select("key", "hub").distinct().hint("merge"), "key")
    return shared.select("hub", "doc_id").union(others.select("hub", "doc_id")).where("doc_id != hub").distinct()


def _search(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links found in blocks of (hub, part, doc_id, searches)."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["searches", "doc_id"], ascending=[False, True])
        shingles = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        found = links_in_block(rows["doc_id"].tolist(), shingles, percent, int(rows["searches"].sum()))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return blocks.join(sets, "doc_id").groupBy("hub", "part").applyInPandas(search, "a long, b long")


def _dealt(stars: DataFrame, block_rows: int) -> DataFrame:
    """Stars with parts of about ``block_rows`` members: hub, doc_id, part, parts."""
    sizes = stars.groupBy("hub").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("parts"))
    return stars.join(sizes, "hub").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))


def _connected(docs: DataFrame, signed: DataFrame, classes: DataFrame, n: int, percent: int, block_rows: int) -> DataFrame:
    """(node, component) of the first members of all classes that have links."""
    spark, same = docs.sparkSession, ["n_shingles", "sum_a", "sum_b"]
    # Equal sets share all cells, so each class can be stood for by its first member.
    # These sides grow with the documents, so they are never broadcast.
    first_ids = signed.select("doc_id", *same).join(classes.hint("merge"), same).groupBy("doc_id").agg(F.min("first_id").alias("first_id"))
    named = materialized(spark, first_ids, "first-ids")
    stars = (
        _stars(signed)
        .join(named.hint("merge"), "doc_id").select("hub", F.col("first_id").alias("member"))
        .join(named.withColumnRenamed("doc_id", "hub").hint("merge"), "hub")
        .select(F.col("first_id").alias("hub"), F.col("member").alias("doc_id"))
        .where("hub != doc_id").distinct()
    )
    stars = materialized(spark, stars, "stars")
    members = stars.select("doc_id").union(stars.select("hub")).distinct()
    sets = materialized(spark, _set_rows(docs.join(members.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"]), n), "shingle-sets")

    dealt = _dealt(stars, block_rows)
    every = F.lit(1).alias("searches")
    blocks = dealt.select("hub", "part", "doc_id", every).union(
        dealt.select("hub", "part", F.col("hub").alias("doc_id"), every).distinct()
    )
    links = materialized(spark, _search(blocks, sets, percent), "links")
    found = components(links)
    open_blocks = materialized(spark, _open_blocks(dealt.where("parts > 1"), found, block_rows), "open-blocks")
    if not open_blocks.isEmpty():
        found = components(links.union(_search(open_blocks, sets, percent)))
    return found


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Groups of documents connected by links of at least ``percent`` / 100 similarity.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable over
    links.  Documents without words (NULL, empty, only white space) are linked with
    nothing.  Rows that repeat a doc_id must repeat its text; each is returned.  An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialized(spark, _signatures(docs, n, percent), "shingle-keys")
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))

    with temporary_tables(spark):
        found = _connected(docs, signed, classes, n, percent, block_rows)
    first = classes.join(found.withColumnRenamed("node", "first_id"), "first_id", "left")
    return signed.drop("keys").join(first, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id")
    )


def _open_blocks(dealt: DataFrame, found: DataFrame, block_rows: int) -> DataFrame:
    """What remains to compare in stars that were split: members not connected with
    the hub search among the members of every part."""
    labelled = dealt.join(found.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    hub = found.select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
    apart = (
        labelled.join(hub, "hub", "left").where("component != coalesce(hub_component, hub)").select("hub", "doc_id", "parts")
    )
    teams = apart.groupBy("hub").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("teams"))
    team = F.pmod(F.xxhash64("doc_id", F.lit(1)), "teams").cast("int")
    searching = (
        apart.join(teams, "hub").withColumn("team", team)
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("hub", (F.col("team") * F.col("parts") + F.col("part")).alias("part"), "doc_id", F.lit(1).alias("searches"))
    )
    searched = (
        dealt.join(teams, "hub").withColumn("team", F.explode(F.sequence(F.lit(0), F.col("teams") - 1)))
        .select("hub", (F.col("team") * F.col("parts") + F.col("part")).alias("part"), "doc_id", F.lit(0).alias("searches"))
    )
    return searching.union(searched).groupBy("hub", "part", "doc_id").agg(F.max("searches").alias("searches"))
