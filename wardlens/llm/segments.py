"""Pigeonhole filter for Jaccard similarity (Deng et al., 2015), applied to one batch of sets.

Shingles are hash-partitioned into segments, with the segment count determined by a band of set
sizes. Two similar sets differ in fewer than ``n`` shingles, where ``n`` depends on the set size and
threshold. Each set allocates ``n`` probes: the first in a segment looks for an exact match, and the
second allows one difference. Every similar set must match at least one probe, meaning that the
segments are equal, or equal after one deletion on either side.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from wardlens.llm.arrays import (
    sizes_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    segment_sums,
)

# Maximum set size in each band.
_BAND_UPPER_BOUNDS = (8 * 1.4 ** np.arange(60)).astype(np.int64)


@dataclass(frozen=True)
class Segments:
    """Sets split into segments, once per band that can contain the set or a smaller similar set.

    Each (set, band) pair is a *segmentation*. Per segmentation, ``owners`` holds the set index,
    ``widths`` the segment count and ``needs`` the required probe count. Per segment, ``signatures``
    holds a hash of the band, position and content, and ``fills`` the shingle count. Per shingle of
    a segmentation, ``homes`` holds the segment index.
    """

    owners: np.ndarray
    widths: np.ndarray
    needs: np.ndarray
    signatures: np.ndarray
    fills: np.ndarray
    shingles: np.ndarray
    homes: np.ndarray

    @classmethod
    def of(
        cls, shingles: np.ndarray, sizes: np.ndarray, threshold: Fraction
    ) -> Segments:
        """Build segments from concatenated sets of hashed shingles, skipping empty sets."""
        numerator, denominator = threshold.as_integer_ratio()

        def count_required_probes(smaller_size: np.ndarray) -> np.ndarray:
            return smaller_size * (denominator - numerator) // numerator + 1

        min_bands = np.searchsorted(
            _BAND_UPPER_BOUNDS, -(-sizes * numerator // denominator)
        )
        n_bands = (np.searchsorted(_BAND_UPPER_BOUNDS, sizes) - min_bands + 1) * (
            sizes > 0
        )
        set_ids = parent_indices(n_bands)
        bands = concat_ranges(min_bands, n_bands)
        upper_bounds = _BAND_UPPER_BOUNDS[bands]
        set_sizes = sizes[set_ids]
        # Extra segments let a set skip high-frequency signatures, such as those of empty segments.
        n_segments = count_required_probes(upper_bounds) * 9 // 8 + 2

        band_shingles = shingles[
            concat_ranges(sizes_to_offsets(sizes)[set_ids], set_sizes)
        ]
        segment_ids = (band_shingles >> np.uint64(33)).view(np.int64) * np.repeat(
            n_segments, set_sizes
        ) >> 31
        segment_ids += np.repeat(sizes_to_offsets(n_segments)[:-1], set_sizes)
        signatures = mix64(concat_ranges((bands + 1) << 40, n_segments))
        np.add.at(signatures, segment_ids, band_shingles)
        segment_sizes = np.bincount(segment_ids, minlength=len(signatures))
        n_probes = count_required_probes(np.minimum(set_sizes, upper_bounds))
        return cls(
            set_ids,
            n_segments,
            n_probes,
            signatures,
            segment_sizes,
            band_shingles,
            segment_ids,
        )

    def deletions(self) -> np.ndarray:
        """Return, for each shingle, the signature of its segment with that shingle removed."""
        return self.signatures[self.homes] - self.shingles

    def cannot_avoid(self, is_shared: np.ndarray) -> np.ndarray:
        """Return indices of sets with fewer unshared segments than required probes in any band."""
        n_unshared = segment_sums((~is_shared).astype(np.int64), self.widths)
        return np.unique(self.owners[n_unshared < self.needs])

    def allocate(self, first_costs: np.ndarray, second_costs: np.ndarray) -> np.ndarray:
        """Select each segmentation's cheapest probes and return the count (0 to 2) per segment."""
        costs = np.concatenate([first_costs, np.maximum(first_costs, second_costs)])
        # The sort is stable, so a segment's second probe never precedes its first.
        order = np.lexsort((costs, np.tile(parent_indices(self.widths), 2)))
        selected = order[
            concat_ranges(2 * sizes_to_offsets(self.widths)[:-1], self.needs)
        ]
        return np.bincount(
            selected % len(self.signatures), minlength=len(self.signatures)
        )
