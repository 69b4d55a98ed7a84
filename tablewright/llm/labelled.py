"""Training samples and holdout splits for supervised operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.rows import digest
from tablewright.llm.texts import text_bytes, text_or_empty

N_FOLDS = 5


def is_held_out() -> Column:
    """Return whether a document is in the 20% held out from training. False for a null id."""
    fold = F.crc32(F.col("doc_id").cast("string")) % N_FOLDS
    return fold.eqNullSafe(0)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``content`` bytes and a 0/1 ``label`` for up to ``max_rows`` labelled ids.

    Ids are sampled by hash. Null ids and labels are ignored. An id with multiple labels uses the
    maximum, and an id with multiple texts uses the first in byte order.
    """
    sampled_labels = (
        labels.select(
            "doc_id", (F.col(label_col).cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", text_bytes().alias("content"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("content").alias("content"))
    )


def sample_distinct_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample like :func:`sample_labelled_documents`, but deduplicate texts first.

    Identical texts use their minimum id and majority label, with ties resolving to 1. An id with
    multiple texts uses the one with the smallest digest.
    """
    texts = docs.select(
        "doc_id", digest(text_or_empty()).alias("digest"), text_bytes().alias("content")
    )
    sampled_labels = (
        labels.select(
            "doc_id", (F.col(label_col).cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .join(texts.drop("content"), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"), F.min("digest").alias("digest"))
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            (F.avg("label") >= 0.5).cast("int").alias("label"),
        )
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        texts.join(F.broadcast(sampled_labels), ["doc_id", "digest"])
        .groupBy("doc_id", "label")
        .agg(F.min("content").alias("content"))
    )


def build_score_report(
    scored_docs: DataFrame, score_col: str, threshold: float
) -> DataFrame:
    """Return each document's ``score``, ``predicted`` label and ``held_out`` flag."""
    return scored_docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col(score_col).alias("score"),
        (F.col(score_col) >= threshold).cast("int").alias("predicted"),
    )
