"""Prepare a table of documents for training: the stages, in order.

Each stage is a function of (spark, docs, tables_dir) and works on all that the one
before it kept.  All but the last return the columns of ``docs``, which may have any
others beside doc_id, text, lang and source.

Odd rows have defined results in every stage.  A NULL text counts as empty.  Documents
whose id is NULL or occurs more than once are told apart by their texts; none is lost
for its id.  An empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import exact_dedup, jaccard_join, language_id, mixing, packing, reports
from tripflow.plans.workspace import materialized


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, or what it takes to differ from all columns."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for each document, and that column's name.

    It is the doc_id where that is there and occurs once, and else a negative hash of id and text.
    """
    name, id_column = _unused(docs, "number"), F.col("doc_id").cast("long")
    repeated = docs.groupBy(id_column.alias("id")).count().where("count > 1 or id is null").select("id")
    if repeated.isEmpty():
        return docs.withColumn(name, id_column), name
    repeated = repeated.withColumn("again", F.lit(True)).alias("repeated")
    hashed = -1 - F.pmod(F.xxhash64("docs.doc_id", "docs.text"), F.lit(1 << 62))
    joined = docs.alias("docs").join(repeated, F.col("docs.doc_id").cast("long").eqNullSafe(F.col("repeated.id")), "left")
    return joined.select("docs.*", F.when(F.col("repeated.again"), hashed).otherwise(F.col("docs.doc_id").cast("long")).alias(name)), name


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; the others get the one found.

    If no document has a lang to learn from, those with a letter stay as they are.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(language_id.has_letter(F.col("text")))
    found, sure = _unused(docs, "language_found"), _unused(docs, "language_score")
    labelled = language_id.label_rows(docs, model, found, sure).where(F.col(found) != language_id.UNKNOWN)
    return labelled.withColumn("lang", F.col(found)).select(*docs.columns)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of identical texts, keep the document with the largest id."""
    digest = _unused(docs, "text_digest")
    kept = exact_dedup.exact_duplicates(docs).where("kept").select("doc_id", "digest").alias("kept")
    rows = docs.withColumn(digest, exact_dedup.sha256_hex(F.coalesce("text", F.lit("")))).alias("docs")
    same = (F.col(f"docs.{digest}") == F.col("kept.digest")) & F.col("docs.doc_id").eqNullSafe(F.col("kept.doc_id"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", digest]).select(*docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents connected by shared five-word shingles, keep the one with the smallest id."""
    rows, number = _numbered(docs)
    groups = jaccard_join.similar_groups(rows.select(F.col(number).alias("doc_id"), "text"), n=5, percent=80)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(number))
    return rows.join(kept, number, "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and leave out documents until each source has its share of words, in training order.

    Documents without words are left out.
    """
    numbered, number = _numbered(docs)
    sizes = numbered.select(F.col(number).alias("doc_id"), "source", mixing.word_count(F.col("text")).alias("size"))
    rows = materialized(spark, sizes, "mix-sizes")
    mixed = mixing.mix_sources(rows, mixing.cycled_weights(rows, reports.MIX_WEIGHTS))
    return mixing.in_mix_order(numbered, mixed, number).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the documents' tokens out in training sequences."""
    return reports.pack_documents(spark, docs, packing.read_ranks(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", keep_one_exact_copy),
    ("near-duplicate join", keep_one_near_copy),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``; each result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialized(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
