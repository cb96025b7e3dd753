"""A size-limited Bloom filter, built with Spark and probed with vectorised lookups on executors."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cap the filter at 16 MiB. Beyond a few million keys, only the false positive rate grows.
MAX_WORDS = 2**21

# Offsets of the 6-bit fields in a key. Each field selects a bit to set in the key's 64-bit word.
_PLACES = (32, 38, 44, 50)


def build_filter(keys_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter from a materialised column of well-mixed 64-bit hashes."""
    key = F.col(keys_df.columns[0])
    num_words = min(1 << keys_df.count().bit_length(), MAX_WORDS)
    mask = F.lit(0).cast("bigint")
    for shift in _PLACES:
        bit_index = F.shiftright(key, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
        )
    word_masks = (
        keys_df.groupBy(key.bitwiseAND(num_words - 1)).agg(F.bit_or(mask)).toArrow()
    )
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return bloom_filter


def might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key for membership. False positives are possible, but false negatives are not."""
    words = bloom_filter[keys & (len(bloom_filter) - 1)]
    all_bits_set = 1
    for shift in _PLACES:
        all_bits_set = all_bits_set & (words >> ((keys >> shift) & 63))
    return all_bits_set.astype(bool)
