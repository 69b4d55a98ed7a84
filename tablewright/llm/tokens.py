"""Document tokenization and splitting into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tablewright.llm.texts import text_or_empty

TOKENIZER_FILE = "word_bpe_49k.json"

_CHUNK_BYTES = 6 << 20
_MAX_REMEMBERED_BYTES = 64 << 20
_WORDS_PER_CALL = 200
_WORD_SEPARATOR = "\x01"


def tokenize_into_pieces(
    docs: DataFrame, max_length: int, tokenizer_file: str | None = None, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of up to ``max_length`` ids.

    Returns only ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset, ``length``
    and ``ids`` as little-endian 32-bit integers. Only a document's last piece can be shorter than
    ``max_length``. A null or empty text yields one piece containing ``eos_id``, and duplicate rows
    yield duplicate pieces. The tokenizer defaults to ``TOKENIZER_FILE`` in the directory given by
    the ``TOKENIZER_DIR`` environment variable.
    """
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"json": Path(path).read_text("utf-8")}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so the word cache stored here is reused too.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = CachingTokenizer(tokenizer_bc.value["json"])
        for batch in batches:
            for chunk in _iter_chunks(batch):
                ids, end_offsets = tokenizer_bc.value["encoder"].encode(chunk["text"])
                yield _split_into_pieces(
                    chunk["doc_id"],
                    np.insert(ids, end_offsets, eos_id),
                    end_offsets,
                    max_length,
                )
                # Arrow keeps freed memory for reuse, even while the worker idles between stages.
                pa.default_memory_pool().release_unused()

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize, schema)


class CachingTokenizer:
    """A tokenizer wrapper that caches token ids per word when words are encoded independently.

    Caching requires a tokenizer that uses an end-of-word suffix and discards whitespace. Other
    tokenizers encode whole texts without caching.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        whitespace_ids, self._divider = self._encode_each(
            [" \t\n", _WORD_SEPARATOR]
        ).to_pylist()
        word_suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        self._is_wordwise = (
            bool(word_suffix) and not whitespace_ids and len(self._divider) == 1
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        if not self._is_wordwise:
            encoded = self._encode_each(_decode_texts(texts))
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:]
        if self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = word_lists.values.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        encoded = self._ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[word_lists.offsets.to_numpy()[1:]],
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, encoding and caching any misses.

        Cached words are looked up in the input rather than the reverse, because a hash table over
        the cache would use several times as much memory as the cached words themselves.
        """
        input_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1, np.int32)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        self._ids = pa.concat_arrays([self._ids, *self._encode_words(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return cache_indices

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), self._encode_each([])

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        return pa.array(ids, pa.list_(pa.uint32()))

    def _encode_words(self, words: pa.Array) -> Iterator[pa.ListArray]:
        """Encode words in separator-delimited batches to amortize the per-call overhead."""
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = _decode_texts(words[start : start + _WORDS_PER_CALL])
            ids = self._encode_each(
                [f" {_WORD_SEPARATOR} ".join([*batch, ""])]
            ).values.to_numpy()
            separator_indices = np.flatnonzero(ids == self._divider[0])
            if len(separator_indices) == len(batch):
                offsets = np.append(
                    0, separator_indices - np.arange(len(batch))
                ).astype(np.int32)
                yield pa.ListArray.from_arrays(
                    offsets, np.delete(ids, separator_indices)
                )
            else:
                yield self._encode_each(batch)


def _decode_texts(texts: pa.Array) -> list[str]:
    contents = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return [content.decode(errors="replace") for content in contents]


def _iter_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into chunks with about ``_CHUNK_BYTES`` of text."""
    chunk_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // _CHUNK_BYTES
    _, starts, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
    return map(batch.slice, starts, counts)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, end_offsets: np.ndarray, max_length: int
) -> pa.RecordBatch:
    """Split each document's EOS-terminated ``ids`` into pieces. ``end_offsets`` exclude EOS tokens."""
    doc_lengths = np.diff(end_offsets, prepend=0).astype(np.int64) + 1
    piece_counts = -(-doc_lengths // max_length)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = (
        np.arange(len(doc_idx)) - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
    )
    piece_lengths = np.minimum(
        max_length, doc_lengths[doc_idx] - piece_idx * max_length
    )
    pieces = np.split(ids.astype("<u4"), np.cumsum(piece_lengths)[:-1])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_length,
            "length": piece_lengths,
            "ids": pa.array([piece.tobytes() for piece in pieces], pa.binary()),
        }
    )
