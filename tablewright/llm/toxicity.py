"""Toxicity scoring with a weighted lexicon.

Text is normalized to map homoglyphs and leetspeak to plain letters. An Aho-Corasick automaton then
matches all terms and exception phrases in a single pass. The score is based on term density: the
total weight of matches outside exception phrases, divided by word count. Scoring needs no shuffle.

A lexicon can be written by hand or learned from labelled documents with :func:`learn_lexicon`.
"""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.catalog import read_table
from tablewright.cluster import create_local_df, spread
from tablewright.llm.labelled import (
    sample_distinct_texts,
    is_held_out,
    build_score_report,
)
from tablewright.llm.steps import materialize_step
from tablewright.llm.texts import text_bytes

TOXICITY_THRESHOLD = 0.5

# Allowlist of harmless phrases that contain an otherwise toxic word.
EXCEPTION_PHRASES = (
    "circus clown",
    "dumb waiter",
    "garbage collection",
    "garbage truck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "trash bag",
    "trash can",
)

# Maps Cyrillic and Greek homoglyphs to their Latin equivalents.
_HOMOGLYPHS = str.maketrans(
    "АВЕКМНОРСТУХЅІЈавекмнорстухѕіјԁһӏΑΒΕΖΗΙΚΜΝΟΡΤΥΧαεικνορτυχı",
    "ABEKMHOPCTYXSIJabekmhopctyxsijdhlABEZHIKMNOPTYXaeikvoptuxi",
)
# Maps leetspeak digits and symbols to the letters they replace inside a word.
_LEETSPEAK_MAP = str.maketrans("0134578@$!", "oieastbasi")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!]+")
_IGNORED_MARKS_PATTERN = re.compile("[\u00ad\u0300-\u036f\u200b-\u200f\u2060\ufeff]")
_ASCII_SEPARATOR_MAP = {code: " " for code in range(128) if not chr(code).isalnum()}
_ALPHANUMERIC_PATTERN = re.compile(r"[^\W_]+")

# Smoothing added to every word count, so one match does not give a short text an extreme score.
_PRIOR_WORDS = 50

_STEM_LENGTHS = range(4, 8)
_MAX_TERM_LENGTH = 40
_MIN_TOXIC_DOCUMENTS = 3
_FIT_STEPS = 60
# Regularization: each term is fitted as if it also occurred once in a clean text of this many words.
_PRIOR_CLEAN_WORDS = 500
_MIN_WEIGHT = 5.0
# Maximum hits collected to the driver for fitting. Above this, Spark computes the same sums.
_MAX_COLLECTED_HITS = 4_000_000


@dataclass(frozen=True)
class Lexicon:
    """Term weights, exception phrases, and the midpoint density that maps to a score of 0.5.

    A term is a word or a phrase. A leading or trailing ``*`` is a wildcard for the rest of a word.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    midpoint: float = 0.01


def normalize_words(text: str) -> list[str]:
    """Tokenize text, normalizing case, homoglyphs and leetspeak and removing invisible marks.

    ``1`` can mean ``i`` or ``l``, so all three map to ``i``. Plain numbers are preserved, as are
    accented letters, which distinguish words in many languages.
    """
    if not text.isascii():
        text = _IGNORED_MARKS_PATTERN.sub("", unicodedata.normalize("NFKC", text))
        text = text.translate(_HOMOGLYPHS)
    text = _LEETSPEAK_PATTERN.sub(_decode_leetspeak, text.casefold()).replace("l", "i")
    if text.isascii():
        return text.translate(_ASCII_SEPARATOR_MAP).split()
    return _ALPHANUMERIC_PATTERN.findall(text)


def toxicity(lexicon: Lexicon) -> Column:
    """Return the toxicity score of ``text`` in [0, 1). Null, empty and clean texts score 0."""
    density = _compute_density(text_bytes(), lexicon)
    return density / (density + lexicon.midpoint)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``toxicity`` column. Identical texts get the same score, and null texts score 0."""
    return docs.withColumn("toxicity", toxicity(lexicon))


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Filter to rows scoring below ``TOXICITY_THRESHOLD``. Null and empty texts are kept."""
    return docs.where(toxicity(lexicon) < TOXICITY_THRESHOLD)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
    max_training_rows: int = 20_000,
) -> Lexicon:
    """Learn terms, weights and midpoint from up to ``max_training_rows`` of ``labels.toxic``.

    The sample is deduplicated by text, and Spark counts all of its words and stems. A term is
    fitted if it occurs in at least three toxic texts and in more toxic texts than clean ones.
    If no term qualifies or there are no labels, the lexicon is empty and all scores are 0.
    """
    materialized_sample = materialize_step(
        sample_distinct_texts(docs, labels, "toxic", max_training_rows)
    )
    sample = spread(materialized_sample)
    occurrences = sample.select(
        "label", F.explode(_extract_terms(F.col("content"))).alias("term")
    )
    candidates = (
        occurrences.groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .where(
            (F.col("toxic") >= _MIN_TOXIC_DOCUMENTS) & (F.col("toxic") > F.col("clean"))
        )
    )
    terms = sorted(_prune_redundant_stems(candidates.collect()))
    if not terms:
        return Lexicon({}, tuple(exceptions))

    doc_labels = (
        materialized_sample.select("doc_id", "label").toArrow().sort_by("doc_id")
    )
    doc_indices = pa.table(
        {
            "doc_id": doc_labels["doc_id"],
            "doc": np.arange(len(doc_labels), dtype=np.int32),
        }
    )
    indexed_df = sample.join(
        F.broadcast(create_local_df(docs.sparkSession, doc_indices)), "doc_id"
    )
    hits = materialize_step(
        indexed_df.select(
            "doc", F.inline(_compute_term_frequencies(F.col("content"), terms))
        ),
        materialized_sample,
    )
    term_matrix = _SparseTermMatrix(hits, len(doc_labels), len(terms))
    targets = doc_labels["label"].to_numpy()
    weights = _fit_weights(term_matrix, targets)
    midpoint = _find_best_threshold(term_matrix.per_doc(weights), targets)
    term_weights = {
        terms[index]: float(weights[index]) for index in np.flatnonzero(weights)
    }
    return Lexicon(term_weights, tuple(exceptions), midpoint)


def learn_corpus_lexicon(docs: DataFrame, data_dir: str) -> Lexicon:
    """Learn a lexicon from the labels in ``data_dir``, excluding the held-out set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return learn_lexicon(docs, labels.where(~is_held_out()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label, holding out 20% for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(spread(docs), learn_corpus_lexicon(docs, data_dir))
    return build_score_report(scored_df, "toxicity", TOXICITY_THRESHOLD)


def _decode_leetspeak(run: re.Match) -> str:
    """Decode a run of digits and symbols that is part of a word. Trailing ``!`` is punctuation."""
    text, (start, end) = run.string, run.span()
    if text[end : end + 1].isalpha():
        return run[0].translate(_LEETSPEAK_MAP)
    suffix = run[0].rstrip("!")
    if text[start - 1 : start].isalpha() and len(suffix) <= 2:
        return suffix.translate(_LEETSPEAK_MAP)
    return run[0]


def _term_to_pattern(term: str) -> str:
    """Convert a term to a normalized search pattern, with spaces marking word boundaries."""
    prefix, suffix = ("" if char == "*" else " " for char in (term[0], term[-1]))
    return prefix + " ".join(normalize_words(term)) + suffix


def _build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Build an automaton mapping each pattern to its length and weight (``None`` for exceptions)."""
    automaton = ahocorasick.Automaton()
    for term, weight in (
        dict(lexicon.weights) | dict.fromkeys(lexicon.exceptions)
    ).items():
        if normalize_words(term):
            automaton.add_word(
                _term_to_pattern(term), (len(_term_to_pattern(term)), weight)
            )
    automaton.make_automaton()
    return automaton


def _weight_per_word(automaton: ahocorasick.Automaton, text: str) -> float:
    """Return the smoothed match weight per word, ignoring matches inside exception phrases."""
    words = normalize_words(text)
    matches = list(automaton.iter(f" {' '.join(words)} ")) if len(automaton) else []
    exception_ends = {}
    for end, (length, weight) in matches:
        if weight is None:
            exception_ends.update(dict.fromkeys(range(end - length, end), end))
    match_weights = (
        weight
        for end, (length, weight) in matches
        if weight is not None and exception_ends.get(end - length, -1) < end
    )
    return sum(match_weights) / (len(words) + _PRIOR_WORDS)


def _compute_density(content: Column, lexicon: Lexicon) -> Column:
    @F.arrow_udf("double")
    def lexicon_density(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton(lexicon)
        for batch in batches:
            yield pa.array(
                [_weight_per_word(automaton, text) for text in _decode_batch(batch)],
                pa.float64(),
            )

    return lexicon_density(content)


def _word_and_stems(word: str) -> list[str]:
    stems = [f"{word[:length]}*" for length in _STEM_LENGTHS if length <= len(word)]
    return [word, *stems] if len(word) <= _MAX_TERM_LENGTH else stems


def _prune_redundant_stems(candidates: Sequence[tuple[str, int, int]]) -> list[str]:
    """Return the terms, dropping stems that match no more documents than a longer term does."""
    redundant_stems = {
        (stem, *counts)
        for term, *counts in candidates
        for stem in _word_and_stems(term.rstrip("*"))
        if stem != term and stem.endswith("*")
    }
    return [
        term for term, *counts in candidates if (term, *counts) not in redundant_stems
    ]


def _extract_terms(content: Column) -> Column:
    """Return the distinct normalized words and stems of each text."""

    def extract_from_text(text: str) -> str | None:
        return (
            " ".join(set().union(*map(_word_and_stems, set(normalize_words(text)))))
            or None
        )

    @F.arrow_udf("string")
    def normalized_terms(batch: pa.Array) -> pa.Array:
        return pa.array(map(extract_from_text, _decode_batch(batch)), pa.string())

    return F.split(normalized_terms(content), " ")


def _compute_term_frequencies(content: Column, terms: Sequence[str]) -> Column:
    """Return the index and smoothed term frequency for each of ``terms`` found in a text."""
    term_to_index = {term: index for index, term in enumerate(terms)}

    def compute_for_text(text: str) -> list[tuple[int, float]]:
        words = normalize_words(text)
        frequencies = Counter()
        for word, count in Counter(words).items():
            for term in filter(term_to_index.__contains__, _word_and_stems(word)):
                frequencies[term_to_index[term]] += count / (len(words) + _PRIOR_WORDS)
        return list(frequencies.items())

    @F.arrow_udf("array<struct<term: int, rate: double>>")
    def term_frequencies(batch: pa.Array) -> pa.Array:
        entry_type = pa.struct({"term": pa.int32(), "rate": pa.float64()})
        return pa.array(
            map(compute_for_text, _decode_batch(batch)), pa.list_(entry_type)
        )

    return term_frequencies(content)


def _decode_batch(batch: pa.Array) -> Iterator[str]:
    return (content.as_py().decode(errors="replace") for content in batch)


class _SparseTermMatrix:
    """Matrix-vector products over materialized ``(doc, term, rate)`` entries."""

    def __init__(self, hits: DataFrame, n_docs: int, n_terms: int):
        self._hits = hits
        self._n_docs = n_docs
        self._n_terms = n_terms
        self._fetched = None
        if hits.count() <= _MAX_COLLECTED_HITS:
            self._fetched = hits.toArrow().sort_by(
                [("doc", "ascending"), ("term", "ascending")]
            )

    def per_doc(self, term_weights: np.ndarray) -> np.ndarray:
        return self._sums("doc", self._n_docs, "term", term_weights)

    def per_term(self, doc_weights: np.ndarray) -> np.ndarray:
        return self._sums("term", self._n_terms, "doc", doc_weights)

    def _sums(
        self, group_col: str, n_keys: int, weight_index_col: str, weights: np.ndarray
    ) -> np.ndarray:
        def sum_batch(hits: pa.Table | pa.RecordBatch) -> np.ndarray:
            keys, weight_indices, frequencies = (
                hits[name].to_numpy() for name in (group_col, weight_index_col, "rate")
            )
            return np.bincount(keys, frequencies * weights[weight_indices], n_keys)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = sum(map(sum_batch, batches), np.zeros(n_keys))
            keys = np.flatnonzero(sums)
            yield pa.record_batch({"key": keys, "part": sums[keys]})

        if self._fetched is not None:
            return sum_batch(self._fetched)
        partial_sums = self._hits.mapInArrow(sum_partition, "key long, part double")
        keys, sums = partial_sums.groupBy("key").sum("part").toArrow().columns
        return np.bincount(keys.to_numpy(), sums.to_numpy(), n_keys)


def _fit_weights(term_matrix: _SparseTermMatrix, targets: np.ndarray) -> np.ndarray:
    """Fit term weights for the model ``P(toxic) = 1 - exp(-density)``.

    A weight increases with toxic texts that no other term explains, and decreases with clean texts
    containing the term. Harmless words in a heavily duplicated toxic text therefore get weight 0.
    """
    clean_penalty = term_matrix.per_term(1 - targets) + 1 / _PRIOR_CLEAN_WORDS
    weights = term_matrix.per_term(targets) / clean_penalty
    for _ in range(_FIT_STEPS):
        density = term_matrix.per_doc(weights).clip(1e-3, 50)
        toxic_gradient = term_matrix.per_term(targets / np.expm1(density))
        weights *= np.sqrt(toxic_gradient / clean_penalty).clip(0.8, 1.25)
    return np.where(weights >= _MIN_WEIGHT, weights, 0.0)


def _find_best_threshold(density: np.ndarray, targets: np.ndarray) -> float:
    """Return the threshold with the fewest errors, as the geometric mean of adjacent densities."""
    unique_densities, inverse = np.unique(density[density > 0], return_inverse=True)
    if not len(unique_densities):
        return Lexicon.midpoint
    error_deltas = np.bincount(inverse, 2 * targets[density > 0] - 1)
    best_index = int(np.argmin(np.cumsum([0, *error_deltas])))
    edges = [unique_densities[0] / 4, *unique_densities, unique_densities[-1] * 4]
    return math.sqrt(edges[best_index] * edges[best_index + 1])
