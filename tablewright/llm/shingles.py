"""Word and shingle hashing helpers that run on executors."""

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, used to make combined hashes order-sensitive."""
    product = hashes * _ODD_MULTIPLIER
    return product ^ (product >> np.uint64(32))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return one hash per n-gram. Shorter input yields a single hash, and empty input none."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 1)
    ngram_hashes = hashes[:n_ngrams]
    for offset in range(1, min(ngram_size, len(hashes))):
        ngram_hashes = mix_hashes(ngram_hashes) + hashes[offset : offset + n_ngrams]
    return ngram_hashes


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def compute_shingle_set(content: bytes, ngram_size: int) -> np.ndarray:
    """Return a text's sorted, distinct shingle hashes. Words are split on ASCII whitespace only."""
    return distinct(hash_ngrams(hash_words(content.lower().split()), ngram_size))
