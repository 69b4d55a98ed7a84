import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.collection_bwt import build_suffix_array
from tablewright.llm.repeats import document_repeats, deduplicate_substrings
from tests.llm.corpus import (
    assert_rows_preserved,
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, read_input_rows


def remove_repeated_spans(texts: list[str], length: int) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes, using a brute-force sliding window."""
    seen, results = set(), []
    for content in map(str.encode, texts):
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(content[start : start + length])
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(content, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\x00ab\xff"), max_size=12).map(bytes), min_size=1
    )
)
def test_suffix_array_matches_naive_suffix_sort(strings):
    suffixes, offset = [], 0
    for string in strings:
        for pos in range(len(string) + 1):
            suffixes.append(
                (string[pos:], offset + pos, string[pos - 1] + 1 if pos else 0)
            )
        offset += len(string)
    texts, starts, bwt = zip(*sorted(suffixes, key=lambda suffix: suffix[0]))
    lcp = (0, *(len(commonprefix(pair)) for pair in zip(texts, texts[1:])))

    lengths = np.array(list(map(len, strings)))
    actual = build_suffix_array(np.frombuffer(b"".join(strings), np.uint8), lengths)
    assert tuple(map(tuple, actual)) == (starts, bwt, lcp)


@pytest.mark.parametrize(
    "length, max_per_anchor", [(100, 20_000), (100, 3), (7, 50), (300, 999)]
)
def test_substring_deduplication_matches_brute_force(spark, length, max_per_anchor):
    passage = random_text(0, 200)
    texts = [replace_random_words(passage, n, n % 5) for n in range(20)]
    texts += [
        f"{random_text(n, n)}<{passage[n : n + 85 + n]}>{random_text(n + 50, 9)}"
        for n in range(1, 40)
    ]
    texts += ["a" * 99, "a" * 100, "a" * 101, "é" * 400, "abc" * 200]
    texts += [random_text(99, 40) * 3, "tiny", "tiny"]
    random.Random(0).shuffle(texts)

    deduplicated_df = deduplicate_substrings(
        documents(spark, texts), length, max_per_anchor
    ).orderBy("doc_id")
    actual = [
        (list(map(tuple, row.removed)), row.kept) for row in deduplicated_df.collect()
    ]
    assert actual == remove_repeated_spans(texts, length)


def test_document_repeats_matches_reference(spark, typical_dir):
    rows = sorted(
        read_input_rows(typical_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = []
    for row, (spans, remaining_bytes) in zip(
        rows, remove_repeated_spans([row["text"] for row in rows], 100)
    ):
        n_bytes = len(row["text"].encode())
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        expected.append(
            (row["doc_id"], n_bytes, n_bytes - len(remaining_bytes), len(spans), digest)
        )
    assert_same_rows(document_repeats(spark, typical_dir), expected)


def test_removes_repeats_within_long_document(spark):
    (row,) = (
        deduplicate_substrings(documents(spark, ["some words " * 300_000]))
        .drop("text")
        .collect()
    )
    assert row.kept == b"some words " and row.removed == [(11, 3_300_000)]


def test_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    deduplicated_df = deduplicate_substrings(docs)
    assert_rows_preserved(docs, deduplicated_df)
    changed_rows = [
        row
        for row in deduplicated_df.collect()
        if row.kept != (row.text or "").encode()
    ]
    assert {(row.doc_id, row.text, row.kept) for row in changed_rows} == {
        (2**62, random_text(2, 80), b""),
        (None, random_text(1, 60), b""),
    }


def test_empty_table(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []
