"""Extract fixed-length sparse feature vectors from text for linear models."""

import numpy as np

from spudcast.llm.shingles import hash_shingles, hash_words, split_normalised_words

FEATURES = 2**16

_BYTE_VALUES = 256
_FIRST_WORD_FEATURE = _BYTE_VALUES + 1


def text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of a UTF-8 text's length-normalised features.

    Values are the square roots of three kinds of relative frequency: byte values (which capture
    symbols and capitalisation), repeated word bigrams, and hashed words.
    """
    word_hashes = hash_words(split_normalised_words(text))
    bigrams = np.sort(hash_shingles(word_hashes, 2))
    dense_features = np.bincount(
        np.frombuffer(text, np.uint8), minlength=_FIRST_WORD_FEATURE
    )
    dense_features = dense_features / max(len(text), 1)
    dense_features[_BYTE_VALUES] = np.count_nonzero(bigrams[1:] == bigrams[:-1]) / max(
        len(bigrams), 1
    )
    nonzero = np.flatnonzero(dense_features)
    buckets = (word_hashes % np.uint64(FEATURES - _FIRST_WORD_FEATURE)).astype(np.intp)
    buckets, counts = np.unique(buckets, return_counts=True)
    indices = np.concatenate([nonzero, buckets + _FIRST_WORD_FEATURE])
    return indices, np.sqrt(
        np.concatenate([dense_features[nonzero], counts / max(len(word_hashes), 1)])
    )
