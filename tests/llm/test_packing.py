import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.llm import tokens
from tablewright.llm.packing import (
    assemble_sequences,
    document_packing,
    pack_documents,
    pack_lengths,
    pack_pieces,
)
from tests.llm.corpus import documents, edge_case_rows, with_clashing_columns
from tests.support.compare import assert_same_rows, collect_rows, read_input_rows

# A memory pool must outlive every array allocated from it.
COUNTING_POOL = pa.proxy_memory_pool(pa.default_memory_pool())


def read_tokenizer_definition(name: str = "word_bpe_49k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def expected_pieces(rows, capacity: int) -> list[tuple]:
    """Tokenize each full text and split it into ``(doc_id, piece, start, length, ids)`` tuples."""
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    pieces = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(chunk), chunk.tobytes()))
    return pieces


def sequence_token_counts(placements) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    return list(token_counts.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 30_000)
    parts = [
        *" \t\n\x0b\x0c\r\x1c\x85\xa0 \x01́'sSΣİ1.!é😀漢",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    encoder = tokens.CachingTokenizer(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    for excluded_part in ["\x01", "", "\x01", "\x01"]:
        allowed_parts = [part for part in parts if part != excluded_part]
        texts = [
            "".join(rng.choices(allowed_parts, k=rng.randrange(30))) for _ in range(300)
        ]
        ids, end_offsets = encoder.encode(pa.array(["cut off", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, end_offsets[:-1])] == expected


def test_short_text_peak_memory_is_bounded_relative_to_cache_size():
    encoder = tokens.CachingTokenizer(read_tokenizer_definition())
    original_pool = pa.default_memory_pool()
    encoder.encode(pa.array([" ".join(map(str, range(70_000)))]))
    cache_bytes = encoder._words.nbytes + encoder._ids.nbytes
    pa.set_memory_pool(COUNTING_POOL)
    try:
        encoder.encode(pa.array(["17 more words"]))
    finally:
        pa.set_memory_pool(original_pool)
    assert 0 < COUNTING_POOL.max_memory() <= 1.5 * cache_bytes


def test_large_items_pair_greedily_and_small_items_use_best_fit():
    bins, offsets = pack_lengths([60, 35, 40, 55, 70, 30, 8, 33], 100)
    assert bins == [1, 2, 1, 2, 0, 0, 2, 3]
    assert offsets == [0, 55, 60, 0, 0, 70, 90, 0]


@settings(max_examples=200)
@given(st.lists(st.integers(1, 30)))
def test_bins_never_overflow_and_at_most_one_is_half_empty(lengths):
    token_counts = sequence_token_counts(zip(*pack_lengths(lengths, 30), lengths))
    assert (
        all(count <= 30 for count in token_counts)
        and sum(count <= 15 for count in token_counts) <= 1
    )


@pytest.mark.parametrize("length", [0, 31, None])
def test_rejects_invalid_lengths(length):
    with pytest.raises(ValueError, match="from 1 to 30"):
        pack_lengths([5, length], 30)


def test_grouped_packing_is_efficient_and_independent_of_order_and_partitioning(table):
    lengths = random.Random(0).choices(range(1, 101), k=2_000) + [20] * 1_000
    first, second = (
        sorted(
            collect_rows(
                pack_pieces(pieces_df, 100, 1_000).select(
                    "sequence_id", "offset", "length"
                )
            )
        )
        for pieces_df in (
            table(length=lengths),
            table(length=lengths[::-1]).repartition(3),
        )
    )
    assert first == second and sorted(length for *_, length in first) == sorted(lengths)
    assert (
        max(sequence_token_counts(first)) <= 100
        and len(sequence_token_counts(first)) <= 1.03 * sum(lengths) / 100
    )


def test_document_packing_matches_reference(spark, typical_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_input_rows(typical_dir, "documents")
    ]
    packed_table = document_packing(spark, typical_dir).toArrow()
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(rows, 2048)
    ]
    assert_same_rows(packed_table.drop(["sequence_id", "offset"]), expected)
    token_counts = sequence_token_counts(
        collect_rows(packed_table.select(["sequence_id", "offset", "length"]))
    )
    assert (
        max(token_counts) <= 2048
        and len(token_counts) <= 1.01 * sum(token_counts) / 2048
    )


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    packed_df = pack_documents(
        with_clashing_columns(documents(spark, edge_case_rows())), capacity=64
    )
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 64])
    ]
    assert_same_rows(
        unpacked,
        [(piece[0], piece[-1]) for piece in expected_pieces(edge_case_rows(), 64)],
    )


def test_empty_table(spark):
    assert pack_documents(documents(spark, [])).collect() == []
