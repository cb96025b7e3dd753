"""64-bit hashing of words and shingles (word n-grams)."""

from collections.abc import Sequence

import numpy as np
import xxhash

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HALF_WIDTH_BITS = np.uint64(32)
# Translation table that lowercases ASCII letters and maps non-alphanumeric ASCII to spaces.
_WORD_BYTES = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()


def split_normalised_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words on non-alphanumeric ASCII characters, lowercasing A to Z."""
    return text.translate(_WORD_BYTES).split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each ``width``-word shingle in text order. Shorter inputs give an empty array."""
    n_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(width):
        hashes = mix_bits(hashes + word_hashes[offset : offset + n_shingles])
    return hashes


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned integers. The mapping is bijective, so it adds no collisions."""
    values = values * _GOLDEN_RATIO_64
    return values ^ (values >> _HALF_WIDTH_BITS)


def coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a mask of the positions covered by windows of ``width`` beginning at ``starts``."""
    start_counts = np.bincount(starts, minlength=length + 1)
    end_counts = np.bincount(starts + width, minlength=length + 1)
    return np.cumsum(start_counts - end_counts)[:length] > 0
