"""Operators that compare or arrange documents and vectors, against brute force."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import by_id, documents, no_documents
from tripflow.llm import exact_dedup, jaccard_join, mixing, neighbours, packing


@pytest.mark.parametrize("digest", [exact_dedup.sha256_hex, lambda text: F.length(text).cast("string")])
@pytest.mark.parametrize("rows_per_salt", [4, 100_000])
def test_copies_are_equal_in_full_whatever_the_digest(spark, digest, rows_per_salt):
    texts = ["aa", "bb", None, "", "aa", "cc", "long " * 30_000] + ["hot"] * 30 + ["hut"] * 5
    got = by_id(exact_dedup.exact_duplicates(documents(spark, texts), digest, rows_per_salt))
    for n, text in enumerate(texts):
        same = [m for m, other in enumerate(texts) if (other or "") == (text or "")]
        assert (got[n].keep_id, got[n].group_size, got[n].kept) == (max(same), len(same), n == max(same))


def test_copies_of_a_hot_text_are_spread_over_tasks(spark):
    docs = spark.range(4_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).otherwise("hot").alias("text"))
    setting, batch = "spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(batch)
    try:
        spark.conf.set(setting, "false")
        spark.conf.set(batch, "50")
        merged = exact_dedup.merge_copies(docs.repartition(8), rows_per_salt=200).where("text = 'hot'")
        tasks = merged.select(F.spark_partition_id().alias("task"), F.size("copies").alias("copies")).groupBy("task").sum("copies").collect()
        rows = exact_dedup.exact_duplicates(docs, rows_per_salt=200).where("group_size > 1").agg(F.count("*"), F.min("keep_id"), F.max("keep_id"), F.sum(F.col("kept").cast("int"))).first()
    finally:
        spark.conf.unset(setting)
        spark.conf.set(batch, usual)
    assert len(tasks) > 3 and max(t[1] for t in tasks) < 2_000
    assert tuple(rows) == (3_600, 3_999, 3_999, 1)


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "doc_id long, text string")
    assert exact_dedup.exact_duplicates(docs).where("kept").count() == 2
    assert exact_dedup.exact_duplicates(no_documents(spark)).isEmpty()


def _near_copies():
    """Made-up texts: a family of near copies, chains, short texts and a shared passage."""
    rng = np.random.default_rng(3)
    words = [f"w{n}" for n in range(400)]
    base, passage = list(rng.choice(words, 120)), list(rng.choice(words, 60))
    texts = [" ".join(base), " ".join(base).upper(), None, "", "  \n", "a", "A", "a b", "a b c", "a b c d e f g h i j k l m"]
    for n in range(60):
        copy = list(base)
        copy[int(rng.integers(120))] = f"x{n % 9}"
        texts.append(" ".join(copy))
    for _ in range(30):
        texts.append(" ".join([*rng.choice(words, 40), *passage, *rng.choice(words, 40)]))
    for size in range(100, 120):
        texts.append(" ".join(passage + base[: size - 60]))
    return texts


@pytest.mark.parametrize(("n", "percent", "block_rows"), [(3, 90, 1_000), (5, 80, 1_000), (3, 90, 8)])
def test_groups_equal_those_of_all_pairs(spark, n, percent, block_rows):
    texts = _near_copies()
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = by_id(jaccard_join.similar_groups(documents(spark, texts), n, percent, block_rows))
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_groups_stay_whole_when_batches_change_between_jobs(spark, monkeypatch):
    setting, store = "spark.sql.execution.arrow.maxRecordsPerBatch", jaccard_join.materialized
    usual = spark.conf.get(setting)

    def stored(session, df, name):
        table = store(session, df, name)
        if name == "shared-cells":
            session.conf.set(setting, "1")
        return table

    monkeypatch.setattr(jaccard_join, "materialized", stored)
    words = [f"w{n}" for n in range(100)]
    texts = [" ".join([*words, f"end{n}"]) for n in range(12)]
    try:
        got = jaccard_join.similar_groups(documents(spark, texts).coalesce(1)).collect()
    finally:
        spark.conf.set(setting, usual)
    assert {row.component_id for row in got} == {0}


def test_no_documents_no_groups(spark):
    assert jaccard_join.similar_groups(no_documents(spark)).isEmpty()


def test_mix_meets_targets_within_repeats(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [None, "a", "b", "c"][i % 4], int(rng.integers(0, 200))) for i in range(2_000)]
    rows = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(rows, mixing.cycled_weights(rows, (5.0, 2.0, 1.0)))
    got = mixed.where("taken").groupBy("source").agg(F.sum("size").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size"))
    for row in got.collect():
        assert abs(row.taken - row.target) <= 100 and row.target <= 3 * row["size"]
    assert mixed.where("taken").groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    empty = rows.where("false")
    assert mixing.mix_sources(empty, mixing.cycled_weights(empty, (1.0,))).isEmpty()


def test_tokens_come_back_from_packed_sequences(spark):
    from tokenizers import Tokenizer

    texts = [None, "", "Hello  world\n\n it's 42!", "é ü 　 x y", "<|endoftext|>", "a <|endoftext|>b<|endoftext", "many words " * 3_000] + [f"w{n} " * (n + 1) for n in range(80)]
    folder = os.environ["TOKENIZER_DIR"]
    pieces = packing.tokenize(documents(spark, texts), packing.read_ranks(folder), 256).cache()
    packed = packing.pack(pieces.drop("ids"), 256, group_pieces=60)
    lines = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(pieces, packed).collect()}
    assert max(map(len, lines.values())) <= 256
    total = sum(map(len, lines.values()))
    assert len(lines) <= total / 256 + 6
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    found = packed.orderBy("doc_id", "piece").collect()
    for n, text in enumerate(texts):
        own = [lines[r.sequence_id][r.offset : r.offset + r.length] for r in found if r.doc_id == n]
        assert np.concatenate(own).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert packing.pack(pieces.drop("ids").where("false"), 256).isEmpty()


@pytest.mark.parametrize("lengths", ["equal", "unequal"])
def test_neighbours_are_found_and_ranked_exactly(spark, lengths):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(600, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if lengths == "unequal":
        vectors *= rng.uniform(0.5, 2, (600, 1))
    vectors[100:160] = vectors[100]
    odd = [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16), (904, [1.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(rows, F.col("vec_id") % 20 == 0, k=10, block_rows=150).toPandas()
    hits = 0
    for query, found in got.groupby("query_id"):
        exact = (vectors * vectors[query]).sum(axis=1)
        exact[query] = -np.inf
        best = np.lexsort((np.arange(600), -exact))[:10]
        hits += len(set(best) & set(found.vec_id))
        found = found.sort_values("rank")
        assert list(found["rank"]) == list(range(1, 11))
        assert np.allclose(found.score, exact[found.vec_id])
    assert hits >= 0.9 * 300
    assert neighbours.nearest(rows.where("false"), F.col("vec_id") % 20 == 0).isEmpty()


def _neighbours_and_recall(spark, vectors, k, **options):
    """Found rows per query, and the share of the true neighbours among them."""
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(rows, F.col("vec_id") % 10 == 0, k=k, **options).toPandas()
    hits, queries = 0, range(0, len(vectors), 10)
    for query in queries:
        exact = vectors @ vectors[query]
        exact[query] = -np.inf
        hits += len(set(np.argsort(-exact)[:k]) & set(got.vec_id[got.query_id == query]))
    return [int((got.query_id == query).sum()) for query in queries], hits / (k * len(queries))


def test_small_tables_give_all_candidates(spark):
    vectors = np.random.default_rng(1).normal(size=(15, 16))
    assert _neighbours_and_recall(spark, vectors, 14) == ([14, 14], 1.0)


def test_one_long_vector_hides_no_neighbours(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 16))
    vectors[5] *= 1_000
    found, recall = _neighbours_and_recall(spark, vectors, 10, block_rows=150)
    assert set(found) == {10} and recall >= 0.9


def test_queries_far_from_all_vectors_are_completed(spark):
    vectors = np.random.default_rng(3).normal(size=(400, 16)) * 0.01 + np.eye(16)[0]
    vectors[::100] *= -1
    found, _ = _neighbours_and_recall(spark, vectors, 10, block_rows=150)
    assert set(found) == {10}
