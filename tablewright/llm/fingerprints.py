"""Document fingerprinting with closed syncmers.

A k-mer (``k`` consecutive words or characters) is a closed syncmer if its first or last s-mer has
the minimum hash of all its s-mers. Selection depends only on the k-mer, so a passage yields the
same anchors wherever it occurs. Any ``k - s`` consecutive k-mers contain a syncmer, so texts that
share ``2k - s - 1`` consecutive tokens always share an anchor.

Word tokens are too coarse for very short texts and for scripts without spaces. Very long words,
and all words in a very short text, therefore also yield character-level anchors.

An anchor is a 64-bit integer with the k-mer's digest in the high 32 bits and its token position in
the low bits. Everything here is a row-level Spark expression, with no shuffles or Python UDFs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.texts import let

_MAX_POSITION = (1 << 31) - 1
_LOW_32_BITS_MASK = (1 << 32) - 1
# Longer words are treated as unsegmented text, such as Chinese or code.
_MAX_WORD_LENGTH = 40


def extract_syncmer_anchors(
    text: Column, k: int = 5, s: int = 2, unit: str = "words"
) -> Column:
    """Extract a text's anchors, ordered by position. ``unit`` is "words" or "characters".

    If several s-mers tie for the minimum hash, the k-mer qualifies when one of them is first or
    last. Text too short to contain a syncmer, including null or empty text, gets a fallback anchor
    covering the whole text.

    Character-level anchors are added for very long words, and for the words of a text too short to
    guarantee a syncmer in each half. They take the position of their word, so that all positions
    and shifts use the same unit.
    """
    if not 0 < s < k:
        raise ValueError("s must be from 1 to k - 1")
    last_offset = k - s
    short_text_limit = 2 * (2 * k - s - 1)

    def select_anchors(smers: Column) -> Column:
        def is_closed_syncmer(start: Column) -> Column:
            boundary_min = F.least(smers[start], smers[start + last_offset])
            inner = [smers[start + offset] for offset in range(1, last_offset)]
            return (
                boundary_min <= F.least(*inner, F.lit(2**63 - 1))
                if inner
                else F.lit(True)
            )

        def build_anchor(start: Column) -> Column:
            covering = [
                smers[start + offset]
                for offset in [*range(0, last_offset, s), last_offset]
            ]
            return _encode_anchor(F.xxhash64(*covering), start)

        return F.transform(
            F.filter(_window_starts(smers, last_offset + 1), is_closed_syncmer),
            build_anchor,
        )

    def extract_with_fallback(tokens: Column) -> Column:
        def hash_smer(start: Column) -> Column:
            return F.xxhash64(*(tokens[start + offset] for offset in range(s)))

        syncmer_anchors = let(
            F.transform(_window_starts(tokens, s), hash_smer), select_anchors
        )
        fallback = F.array(_encode_anchor(F.xxhash64(tokens), F.lit(0)))
        return let(
            syncmer_anchors,
            lambda anchors: F.when(F.size(anchors) > 0, anchors).otherwise(fallback),
        )

    def extract_from_words(words: Column) -> Column:
        # Above short_text_limit, phase out character anchors by sampling words by hash. With a hard
        # cutoff, one extra word would change most of the fingerprint.
        def needs_char_anchors(word: Column) -> Column:
            excess = F.size(words) - short_text_limit
            is_sampled = (excess < short_text_limit) & (
                F.pmod(F.xxhash64(word), short_text_limit) >= excess
            )
            return is_sampled | (F.length(word) > _MAX_WORD_LENGTH)

        def extract_char_anchors(word: Column, position: Column) -> Column:
            anchors = let(_tokenize(word, "characters"), extract_with_fallback)
            repositioned = F.transform(
                anchors,
                lambda anchor: _encode_anchor(F.shiftright(anchor, 32), position),
            )
            return F.when(needs_char_anchors(word), repositioned).otherwise(F.array())

        def add_char_anchors(word_anchors: Column) -> Column:
            combined = F.concat(
                word_anchors, F.flatten(F.transform(words, extract_char_anchors))
            )
            return F.when(
                F.exists(words, needs_char_anchors), _sort_by_position(combined)
            ).otherwise(word_anchors)

        return let(extract_with_fallback(words), add_char_anchors)

    tokens = _tokenize(F.coalesce(text, F.lit("")), unit)
    return let(tokens, extract_from_words if unit == "words" else extract_with_fallback)


def format_anchors(anchors: Column) -> Column:
    """Format anchors as a fingerprint string of space-separated hexadecimal values."""
    return F.array_join(F.transform(anchors, lambda anchor: F.hex(anchor)), " ")


def match_anchors(left: Column, right: Column) -> Column:
    """Compare the anchors of two texts and return a struct with these fields:

    - ``likeness``: the Jaccard similarity of their digest sets, from 0 to 1;
    - ``shift``: the most common token offset (right minus left) between shared anchors. Ties
      resolve to the smallest offset, and it is null if no anchors are shared;
    - ``n_aligned``: the number of shared anchors with that shift.

    If a digest repeats within a text, only its first position is used.
    """
    # Invert the left positions and set bit 31 on the right ones. After sorting, the first left and
    # first right occurrences of each digest are then adjacent.
    merged = F.concat(
        F.transform(left, lambda anchor: anchor.bitwiseXOR(_MAX_POSITION)),
        F.transform(right, lambda anchor: anchor.bitwiseOR(_MAX_POSITION + 1)),
    )

    def compare(anchors: Column) -> Column:
        def compute_shift(anchor: Column, index: Column) -> Column:
            previous = F.get(anchors, index - 1)
            is_pair = F.shiftright(anchor.bitwiseXOR(previous), 31) == 1
            shift = anchor.bitwiseAND(_MAX_POSITION) + previous.bitwiseAND(
                _LOW_32_BITS_MASK
            )
            return F.when(is_pair, shift - _MAX_POSITION)

        def summarize(shifts: Column) -> Column:
            digests = F.array_distinct(
                F.transform(anchors, lambda anchor: F.shiftright(anchor, 32))
            )
            jaccard = F.size(shifts) / F.size(digests)
            return let(
                _most_common_shift(shifts),
                lambda best: best.withField("likeness", jaccard),
            )

        return let(
            F.sort_array(F.array_compact(F.transform(anchors, compute_shift))),
            summarize,
        )

    return let(F.sort_array(merged), compare)


def fingerprint_documents(
    docs: DataFrame, k: int = 5, s: int = 2, unit: str = "words"
) -> DataFrame:
    """Add ``anchors`` and ``fingerprint`` to every row, regardless of its id.

    Texts with identical tokens get identical results, and null text is treated as empty. A
    fingerprint covers the whole text, so its size grows with the text length.
    """
    with_anchors = docs.withColumn(
        "anchors", extract_syncmer_anchors(F.col("text"), k, s, unit)
    )
    return with_anchors.withColumn("fingerprint", format_anchors(F.col("anchors")))


def _tokenize(text: Column, unit: str) -> Column:
    separators = {"words": r"[\x20\x09-\x0D]", "characters": ""}
    if unit not in separators:
        raise ValueError(f"unit must be one of {list(separators)}")
    return F.array_remove(F.split(text, separators[unit]), "")


def _window_starts(items: Column, width: int) -> Column:
    """Return the start index of each sliding window of ``width`` items, or null if none fits."""
    return F.when(F.size(items) >= width, F.sequence(F.lit(0), F.size(items) - width))


def _encode_anchor(digest: Column, position: Column) -> Column:
    return F.shiftleft(digest, 32).bitwiseOR(position)


def _sort_by_position(anchors: Column) -> Column:
    def compare_positions(left: Column, right: Column) -> Column:
        return (left.bitwiseAND(_MAX_POSITION) - right.bitwiseAND(_MAX_POSITION)).cast(
            "int"
        )

    return F.array_sort(anchors, compare_positions)


def _most_common_shift(shifts: Column) -> Column:
    """Return the mode of a sorted array as ``shift`` and its count as ``n_aligned``."""

    def update_mode(acc: Column, index: Column) -> Column:
        candidate = F.struct(
            shifts[index].alias("shift"), (acc.n_aligned + 1).alias("n_aligned")
        )
        return F.when(
            shifts[index] == shifts[index - acc.n_aligned], candidate
        ).otherwise(acc)

    initial = F.struct(
        F.lit(None).cast("long").alias("shift"), F.lit(0).alias("n_aligned")
    )
    return F.coalesce(
        F.aggregate(_window_starts(shifts, 1), initial, update_mode), initial
    )
