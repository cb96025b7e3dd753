"""Pigeonhole partitioning for the Jaccard similarity join (Deng, Li, Wen and Feng, 2015).

Two similar sets differ in at most ``tolerance`` tokens. Tokens are hashed into segments, and a
probe budget of ``tolerance + 1`` units is allocated across them, at most two per segment. Some
segment must then have fewer differing tokens than units: either the two subsets are equal or, with
two units, they differ by one deleted token. The number of segments required depends on the set
sizes, so each pair is compared in the size band of its smaller set.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column

from spudcast.llm.shingles import mix_bits

SKETCH_WORDS = 8


@dataclass(frozen=True)
class Scheme:
    """Size bands and segments for a Jaccard threshold of ``shared / total``."""

    shared: int
    total: int

    @classmethod
    def of(cls, threshold: float) -> "Scheme":
        """Create a scheme, storing the threshold as a fraction so that comparisons are exact."""
        if not 0 < threshold <= 1:
            raise ValueError("The similarity threshold must be above 0 and at most 1")
        return cls(*Fraction(threshold).limit_denominator(10_000).as_integer_ratio())

    def allows(self, n_differing: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets with these sizes and symmetric difference meet the threshold."""
        scaled_tolerance = (size + other_size) * (self.total - self.shared)
        return (
            n_differing.cast("bigint") * (self.total + self.shared) <= scaled_tolerance
        )

    def tolerance(self, size: int, other_size: int) -> int:
        """Return the maximum number of tokens by which similar sets of these sizes can differ."""
        return (
            (size + other_size)
            * (self.total - self.shared)
            // (self.total + self.shared)
        )

    def tolerance_in(self, band: int, size: int) -> int:
        """Return the tolerance between a set and its largest possible match in a band."""
        return self.tolerance(
            size, size * self.total // self.shared if size <= band else band
        )

    def bands(self, size: int) -> list[int]:
        """Return the bands that can contain a set's smaller matches, ending with its own band.

        A band is identified by its maximum size, a power of two, and covers ``(band / 2, band]``.
        """
        min_size = -(-size * self.shared // self.total)
        min_power = (min_size - 1).bit_length()
        max_power = (size - 1).bit_length()
        return [1 << power for power in range(min_power, max_power + 1)]

    def segments(self, band: int) -> int:
        """Return the segment count: one per budget unit, plus extras to skip expensive ones."""
        min_segments = self.tolerance_in(band, band) + 1
        return min_segments + min_segments // 8 + 2

    def subsets(self, tokens: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's subset signature, even if empty, and each token's segment ID.

        Signatures are sums over the subset, so subtracting a token gives its deletion signature.
        """
        n_segments = self.segments(band)
        segment_ids = (tokens % np.uint64(n_segments)).astype(np.int32)
        signatures = mix_bits(
            mix_bits(np.arange(n_segments, dtype=np.uint64) + np.uint64(band << 32))
        )
        np.add.at(signatures, segment_ids, tokens)
        return signatures, segment_ids


def parity_sketch(tokens: np.ndarray) -> np.ndarray:
    """Build a bit sketch in which each token flips one bit.

    The Hamming distance between two sketches is a lower bound on the number of differing tokens.
    """
    n_bits = 64 * SKETCH_WORDS
    flip_counts = np.bincount(
        (tokens >> np.uint64(40)).astype(np.intp) % n_bits, minlength=n_bits
    )
    return np.packbits(flip_counts & 1).view(np.int64)
