import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablewright.llm.fingerprints import (
    fingerprint_documents,
    match_anchors,
    extract_syncmer_anchors,
)
from tests.llm.corpus import (
    assert_rows_preserved,
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support.compare import get_physical_plan, collect_values


def chained_xxhash64(symbols) -> int:
    """Reproduce Spark's xxhash64 of several strings: each hash seeds the next, starting with seed 42."""
    digest = 42
    for symbol in symbols:
        digest = xxh64_intdigest(symbol.encode(), digest)
    return digest - (digest >> 63 << 64)


def closed_syncmer_positions(symbols, k: int, s: int) -> list[int]:
    def is_closed(kmer) -> bool:
        smer_hashes = [
            chained_xxhash64(kmer[pos : pos + s]) for pos in range(k - s + 1)
        ]
        return min(smer_hashes) in (smer_hashes[0], smer_hashes[-1])

    return [
        pos for pos in range(len(symbols) - k + 1) if is_closed(symbols[pos : pos + k])
    ]


def first_positions(anchors) -> dict[int, int]:
    return {anchor >> 32: anchor % 2**32 for anchor in reversed(anchors)}


@pytest.mark.parametrize(
    "k, s, unit", [(5, 2, "words"), (3, 2, "words"), (12, 3, "characters")]
)
def test_anchors_are_closed_syncmers(spark, k, s, unit):
    texts = [
        random_text(seed, 60, vocab_size)
        for seed, vocab_size in enumerate([1, 2, 5, 50, 3_000])
    ]
    for row in fingerprint_documents(documents(spark, texts), k, s, unit).collect():
        symbols = tuple(row.text.split() if unit == "words" else row.text)
        positions = [anchor % 2**32 for anchor in row.anchors]
        assert positions == closed_syncmer_positions(symbols, k, s)
        assert max(b - a for a, b in zip(positions, positions[1:])) <= k - s
        kmer_hashes = {
            (symbols[pos : pos + k], anchor >> 32)
            for pos, anchor in zip(positions, row.anchors)
        }
        assert (
            len(kmer_hashes)
            == len(dict(kmer_hashes))
            == len(set(dict(kmer_hashes).values()))
        )


def test_match_anchors_reports_shift_of_moved_passage(table):
    passage = random_text(0, 100)
    pair_df = table(
        ours=[f"{random_text(1, 30)} {passage}"],
        theirs=[f"{random_text(2, 7)}\n{passage} the end"],
    )
    anchors = (extract_syncmer_anchors(F.col(name)) for name in pair_df.columns)
    (match,) = collect_values(pair_df, match_anchors(*anchors))
    assert match["shift"] == -23
    assert match["n_aligned"] == len(closed_syncmer_positions(passage.split(), 5, 2))


def test_match_anchors_agrees_with_set_based_reference(table):
    rng = random.Random(0)
    left_texts = [
        random_text(n, rng.randrange(5, 90), rng.choice([2, 3, 900])) for n in range(60)
    ]
    right_texts = [
        f"{random_text(n, n % 4)} {replace_random_words(text, n, n % 5)}"
        for n, text in enumerate(left_texts)
    ]
    pairs_df = table(
        ours=[*left_texts, *left_texts, None],
        theirs=[*right_texts, *right_texts[::-1], ""],
    )
    pairs_df = pairs_df.select(
        *(extract_syncmer_anchors(F.col(name)).alias(name) for name in pairs_df.columns)
    )
    for a, b, match in pairs_df.withColumn(
        "match", match_anchors(pairs_df.ours, pairs_df.theirs)
    ).collect():
        a, b = first_positions(a), first_positions(b)
        shifts = Counter(sorted(b[digest] - a[digest] for digest in a.keys() & b))
        assert match.likeness == shifts.total() / len(a | b)
        assert [(match.shift, match.n_aligned)] == (
            shifts.most_common(1) or [(None, 0)]
        )


def test_short_and_unspaced_texts_match_edited_versions(table):
    # Synthetic strings of random Chinese characters.
    rng = random.Random(0)
    text, unrelated = (
        "".join(map(chr, rng.choices(range(0x4E00, 0x9FFF), k=900))) for _ in range(2)
    )
    lines = "\n".join(text[pos : pos + 100] for pos in range(0, 900, 100))
    cases = [
        (text, text[:600] + unrelated[:300]),
        (text, f"{random_text(1, 40)} {text[:600]}"),
        (lines, lines.replace("\n", "。\n")),
        ("quarterly revenue report", "quarterly revenue sheet"),
        ("revenue report", "report revenue"),
        (text, unrelated),
        ("quarterly revenue report", "morning coffee"),
    ]
    pairs_df = table(
        ours=[left for left, _ in cases], theirs=[right for _, right in cases]
    )
    anchors = (extract_syncmer_anchors(F.col(name)) for name in pairs_df.columns)
    matches = collect_values(pairs_df, match_anchors(*anchors))
    assert [0.25 < match["likeness"] < 1 for match in matches[:5]] == [True] * 5
    assert [match["likeness"] for match in matches[5:]] == [0, 0]
    assert matches[1]["shift"] == 40


def test_anchors_overlap_after_truncating_or_appending_a_word(table):
    sizes = range(2, 40)
    texts_df = table(
        whole=[random_text(n, n) for n in sizes],
        start=[random_text(n, 2 * n // 3) for n in sizes],
        longer=[random_text(n, n + 1) for n in sizes],
    )
    anchors_df = texts_df.select(
        *(extract_syncmer_anchors(F.col(name)) for name in texts_df.columns)
    )
    for row in anchors_df.collect():
        original, prefix, extended = (
            first_positions(anchors).keys() for anchors in row
        )
        assert original & prefix
        assert len(original & extended) >= len(original | extended) / 3


def test_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    fingerprints_df = fingerprint_documents(docs)
    assert_rows_preserved(docs, fingerprints_df)
    pairs = {
        ((row.text or "").strip(), row.fingerprint) for row in fingerprints_df.collect()
    }
    assert (
        len(pairs) == len(dict(pairs)) == len(set(filter(None, dict(pairs).values())))
    )
    assert "Exchange" not in get_physical_plan(
        fingerprints_df
    ) and "Python" not in get_physical_plan(fingerprints_df)
    assert fingerprint_documents(documents(spark, [])).collect() == []
