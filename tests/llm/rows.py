"""Small made-up tables for the tests of the corpus operators."""

SCHEMA = "doc_id long, text string, lang string, source string, bucket string, digest int, size string"
EMPTY = "doc_id long, text string, lang string, source string"


def documents(spark, texts, lang="en", source="web"):
    """Documents 0, 1, ... with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, source, "x", 1, "y") for i, t in enumerate(texts)], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], EMPTY)


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
