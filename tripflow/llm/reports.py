"""The corpus operators applied to a folder of tables.

Each function takes the session and the folder that holds ``documents.parquet``,
``labels.parquet`` and ``embeddings.parquet``, runs over whole tables and whole
texts, and returns one row per document (or per piece, or per neighbour).
"""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm import (
    conversation_repair,
    exact_dedup,
    jaccard_join,
    language_id,
    license_scan,
    mixing,
    neighbours,
    packing,
    secret_scan,
    sharding,
    token_counts,
    toxicity,
    whitening,
)
from tripflow.plans.workspace import materialized

MIX_WEIGHTS = (5.0, 2.0, 1.0)
SHARDS = 8
SEQUENCE_TOKENS = 2048
TOXICITY_FOLDS, LANGUAGE_FOLDS = 5, 4
TOKEN_LIMIT = 4096
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _fold(folds: int) -> Column:
    """Documents are dealt into folds by the CRC-32 of their id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; labels of every fifth document are held out from training."""
    docs, held_out = _documents(spark, tables_dir), _fold(TOXICITY_FOLDS) == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    model = toxicity.train(toxicity.draw_labelled(docs, labels))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the tokens of each document lie in the packed training sequences.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    ranks = packing.read_ranks(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pack_documents(spark, _documents(spark, tables_dir), ranks)


def pack_documents(spark: SparkSession, docs: DataFrame, ranks: bytes) -> DataFrame:
    """Layout of ``docs`` in sequences; each piece's tokens are given by their CRC-32."""
    pieces = packing.tokenize(docs, ranks, SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(materialized(spark, pieces, "pieces"), SEQUENCE_TOKENS)


def shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.similar_groups(_documents(spark, tables_dir), n=3, percent=90)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document; every fourth document is held out from training."""
    docs, held_out = _documents(spark, tables_dir), _fold(LANGUAGE_FOLDS) == 2
    found = language_id.identify(docs, language_id.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    docs = _documents(spark, tables_dir)
    rows = materialized(spark, docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "mix-sizes")
    mixed = mixing.mix_sources(rows, mixing.cycled_weights(rows, MIX_WEIGHTS))
    return mixed.groupBy("doc_id", "size", "source_size", "target").agg(
        F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).cast("long").alias("taken")
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: counts of the known forms, a digest of their spans, and all spans."""
    found = secret_scan.find_secrets(_documents(spark, tables_dir))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secret_scan.KNOWN_KINDS),
        F.sha2(secret_scan.spans_text(F.col("known")), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document, and where it lies with one shard more."""
    placed = sharding.place_documents(_documents(spark, tables_dir), sharding.even_tree(SHARDS), sharding.even_tree(SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of each document: places of the fixed phrases, and the labels of all rules."""
    found = license_scan.scan_licenses(_documents(spark, tables_dir))
    sure = F.array_max(F.concat(F.transform("detections", lambda d: d["confidence"]), F.transform("phrase_labels", lambda _: F.lit(0.5))))
    return found.select(
        "doc_id", "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.array_sort("phrase_labels"), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.coalesce(sure, F.lit(0.0)).alias("score"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy of each text stays: the row with the largest id."""
    return exact_dedup.exact_duplicates(_documents(spark, tables_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context of ``TOKEN_LIMIT`` tokens.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    vocabulary = token_counts.read_vocabulary(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    counts = token_counts.count_tokens(_documents(spark, tables_dir), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings along their four main directions, with measures of the fit.

    ``deviation`` is the exact squared distance from the mean, times the squared number
    of distinct vectors; NULL where it exceeds a long.
    """
    x = whitening.on_grid(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    model = whitening.fit(x)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    whole = lambda value: value.cast("decimal(38,0)")
    off = F.zip_with("x", F.lit([Decimal(s) for s in model.sums]), lambda c, s: (whole(c * F.lit(Decimal(model.count))) - s).cast("decimal(19,0)"))
    deviation = F.aggregate(off, whole(F.lit(0)), lambda total, d: whole(total + d * d))
    explained = F.lit([float(v / model.total_variance) for v in model.variances] or [0.0])
    return (
        whitening.whiten(x, model)
        .select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
            explained[F.col("place")].alias("explained"), F.lit(model.identity_error).alias("identity_error"),
        )
    )


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and repaired digest of every conversation.

    ``turns`` holds conv_id, turn, role and text; ``conversations`` the conv_ids to
    report.  One without turns gets zeros, no edits and the digest of the empty text.
    """
    ordered = conversation_repair.order_turns(turns)
    chunks = materialized(turns.sparkSession, conversation_repair.chunk_turns(ordered), "turn-chunks")
    edited = materialized(turns.sparkSession, conversation_repair.find_edits(chunks), "turn-edits")
    along = Window.partitionBy("conv_id").orderBy("chunk")
    initials = F.concat(F.coalesce(F.lag(F.right("initials", F.lit(1))).over(along), F.lit("")), "initials")
    illegal = F.char_length(initials) - 1 - F.regexp_count(initials, F.lit("(?=su|ua|au)"))
    count = lambda fault: F.char_length("faults") - F.char_length(F.replace("faults", F.lit(fault), F.lit("")))
    audit = F.translate("edits", "uaUA,", "IIRR")
    parts = edited.select(
        "conv_id", "cost", illegal.alias("illegal"), F.struct("chunk", audit.alias("audit")).alias("part"),
        *(count(letter).alias(name) for name, letter in (("blank", "b"), ("duplicate", "d"), ("truncated", "t"))),
    )
    faults = ("blank", "duplicate", "truncated", "illegal", "cost")
    repairs = parts.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in faults), F.array_join(F.array_sort(F.collect_list("part"))["audit"], "").alias("audit")
    )
    numbers = ordered.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps")
    )
    digests = conversation_repair.digests(conversation_repair.apply_edits(ordered, edited))
    found = conversations.select("conv_id").distinct().withColumn("_wanted", F.lit(True))
    for part in (repairs, numbers, digests):
        found = found.unionByName(part, allowMissingColumns=True)
    number = lambda name: F.coalesce(F.max(name), F.lit(0)).cast("long").alias(name)
    return found.groupBy("conv_id").agg(
        F.max("_wanted").alias("_wanted"), number("gaps"), *map(number, faults), F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    ).where("_wanted").drop("_wanted")
