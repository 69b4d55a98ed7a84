"""Score document quality with weighted k-nearest neighbours in a latent semantic (LSA) space.

Each text is a bag of terms from four feature groups: hashed words, character-class trigrams, word
lengths and repetition counts. The IDF-weighted term matrix of a labelled sample is projected onto
its leading singular vectors. The sample's vectors are broadcast, and documents are compared with
all of them in blocks. A document's score is the mean label of its nearest neighbours, weighted by
cosine similarity.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.catalog import read_table
from tablewright.cluster import spread
from tablewright.llm.labelled import (
    is_held_out,
    sample_labelled_documents,
    build_score_report,
)
from tablewright.llm.shingles import distinct, hash_ngrams, hash_words
from tablewright.llm.steps import materialize_step
from tablewright.llm.texts import text_bytes

QUALITY_THRESHOLD = 0.3
NEUTRAL_SCORE = 0.5

# All other bytes, such as symbols and control characters, share one additional class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
    b"!?",
    bytes(range(128, 256)),
)
_N_CLASSES = len(_CHARACTER_CLASSES) + 1
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
            if byte in chars
        ),
        0,
    )
    for byte in range(256)
)
_N_WORD_BUCKETS = 256
_N_LENGTH_BUCKETS = 24
_N_TERMS = _N_WORD_BUCKETS + _N_CLASSES**3 + _N_LENGTH_BUCKETS + 4
_BLOCK_ROWS = 256


@dataclass(frozen=True)
class QualityModel:
    """The projection from terms to the latent space, and the training unit vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 8_000,
    n_dimensions: int = 48,
) -> QualityModel:
    """Fit on ``labels.quality``. ``max_training_rows`` caps both the sample and broadcast size."""
    sample = spread(
        materialize_step(
            sample_labelled_documents(docs, labels, "quality", max_training_rows)
        )
    )

    @F.arrow_udf("binary")
    def vectorize(batch: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in _build_term_matrix(batch)], pa.binary()
        )

    training = sample.select(
        "doc_id", "label", vectorize("content").alias("terms")
    ).toArrow()
    training = training.sort_by("doc_id")
    terms = np.frombuffer(b"".join(training["terms"].to_pylist()), np.float32).reshape(
        -1, _N_TERMS
    )
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    _, eigenvectors = np.linalg.eigh(terms.T @ terms * np.outer(idf, idf))
    projection = (idf[:, None] * eigenvectors[:, -n_dimensions:]).astype(np.float32)
    return QualityModel(
        projection, _normalize_rows(terms @ projection), training["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame, model: QualityModel, n_neighbours: int = 15
) -> DataFrame:
    """Add a ``quality`` score from 0 to 1 to every row. Identical texts get the same score.

    All labelled documents tied with the k-th nearest neighbour are included. Null texts and texts
    without words score 0. Texts with no similar labelled document score ``NEUTRAL_SCORE``.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = QualityModel(**broadcast_model.value)
        for batch in batches:
            blocks = (
                batch[i : i + _BLOCK_ROWS] for i in range(0, len(batch), _BLOCK_ROWS)
            )
            scores = [
                _predict_knn(_build_term_matrix(block), local_model, n_neighbours)
                for block in blocks
            ]
            yield pa.array(np.concatenate([[], *scores]))

    return docs.withColumn("quality", predict_quality(text_bytes()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, holding out 20% for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out())
    )
    return build_score_report(
        score_quality(spread(docs), model), "quality", QUALITY_THRESHOLD
    )


def _count_terms(content: bytes) -> list[np.ndarray]:
    """Return a text's term counts as one array per feature group."""
    words = content.lower().split()
    hashes = hash_words(words)
    class_bytes = (b" " + content + b" ").translate(_CLASS_OF_BYTE)
    classes = np.frombuffer(class_bytes, np.uint8).astype(np.int16)
    class_trigrams = (classes[:-2] * _N_CLASSES + classes[1:-1]) * _N_CLASSES + classes[
        2:
    ]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    shingles = hash_ngrams(hashes, 3)
    n_distinct_shingles = len(distinct(shingles))
    n_adjacent_repeats = np.count_nonzero(hashes[1:] == hashes[:-1])
    return [
        np.bincount(
            (hashes % _N_WORD_BUCKETS).astype(np.int64), minlength=_N_WORD_BUCKETS
        ),
        np.bincount(class_trigrams, minlength=_N_CLASSES**3),
        np.bincount(
            np.minimum(lengths, _N_LENGTH_BUCKETS - 1), minlength=_N_LENGTH_BUCKETS
        ),
        np.array(
            [
                len(distinct(hashes)),
                n_distinct_shingles,
                len(shingles) - n_distinct_shingles,
                n_adjacent_repeats,
            ]
        ),
    ]


def _build_term_matrix(contents: pa.Array) -> np.ndarray:
    """Return one row of square-root term frequencies per text.

    Counts are normalized within each feature group to remove the effect of text length.
    """
    matrix = np.zeros((len(contents), _N_TERMS), np.float32)
    for row, content in zip(matrix, contents.to_pylist()):
        if content.strip():
            row[:] = np.concatenate(
                [counts / counts.sum() for counts in _count_terms(content)]
            )
    return np.sqrt(matrix)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-12)


def _predict_knn(
    terms: np.ndarray, model: QualityModel, n_neighbours: int
) -> np.ndarray:
    scores = np.where(terms.any(axis=1), NEUTRAL_SCORE, 0.0)
    k = min(n_neighbours, len(model.labels))
    if not k:
        return scores
    similarities = _normalize_rows(terms @ model.projection) @ model.vectors.T
    kth_similarity = np.partition(similarities, -k, axis=1)[:, [-k]]
    doc, neighbour = np.divmod(
        np.flatnonzero(similarities >= kth_similarity.clip(1e-6)), len(model.labels)
    )
    weights = similarities[doc, neighbour]
    total_weight = np.bincount(doc, weights, len(terms))
    weighted_label_sum = np.bincount(doc, weights * model.labels[neighbour], len(terms))
    return np.divide(
        weighted_label_sum, total_weight, out=scores, where=total_weight > 0
    )
