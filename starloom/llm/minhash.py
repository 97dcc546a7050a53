"""Word shingling, one-permutation MinHash with LSH banding, and exact Jaccard checks for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starloom.llm.arrays import lengths_to_offsets, ranges, splitmix64_mix

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings: two texts match if their word shingles have a Jaccard index of at least ``percent``.

    ``band_rows`` is the largest band size for which a pair exactly at the threshold shares no band
    with a probability of at most ``miss_probability``.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    miss_probability: float = 1e-5

    @property
    def band_rows(self) -> int:
        miss_probs = {
            rows: (1 - (self.percent / 100) ** rows) ** self.bands
            for rows in range(1, 17)
        }
        return max(
            (
                rows
                for rows, prob in miss_probs.items()
                if prob <= self.miss_probability
            ),
            default=1,
        )

    def holds(self, overlap, size, other_size):
        """Check the Jaccard threshold given the overlap and set sizes, as scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each non-null text.

    Texts are split on ASCII whitespace and only A to Z are lowercased. A text with fewer than
    ``width`` words yields a single shingle, or none if it has no words.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    word_counts = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(), minlength=len(texts)
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )

    # Zero-pad each text's words so that a short text still fills one shingle.
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[ranges(starts[:-1], word_counts)] = word_hashes[words.indices.to_numpy()]
    multipliers = splitmix64_mix(np.arange(1, width + 1, dtype=np.uint64)) | 1
    windows = sum(
        padded[offset : offset - width] * multipliers[offset] for offset in range(width)
    )
    n_windows = np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
    hashes = splitmix64_mix(windows[ranges(starts[:-1], n_windows)])

    sets = []
    for shingles in np.split(hashes, lengths_to_offsets(n_windows)[1:])[:-1]:
        shingles.sort()
        duplicate_indices = np.flatnonzero(shingles[1:] == shingles[:-1])
        sets.append(
            np.delete(shingles, duplicate_indices)
            if len(duplicate_indices)
            else shingles
        )
    return sets


class MinHashSketcher:
    """One-permutation hashing with optimal densification (Shrivastava, ICML 2017).

    Each shingle is assigned to one bin, which keeps its minimum hash. An empty bin copies the first
    non-empty bin in its own random probe sequence, which is the same for all texts.
    """

    def __init__(self, similarity: SimilarityConfig):
        self._bands = similarity.bands
        self._bins = similarity.bands * similarity.band_rows
        sort_keys = splitmix64_mix(
            np.arange(1, self._bins**2 + 1, dtype=np.uint64)
        ).reshape(self._bins, self._bins)
        self._probes = sort_keys.argsort(axis=0)

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per set. Two signatures agree in a bin with probability equal to the Jaccard index."""
        sizes = np.array([len(shingles) for shingles in sets])
        hashes = np.concatenate(sets)
        flat_indices = np.repeat(np.arange(len(sets)) * self._bins, sizes) + (
            hashes % self._bins
        ).astype(np.int64)
        min_hashes = np.full((len(sets), self._bins), _EMPTY_BIN)
        np.minimum.at(min_hashes.reshape(-1), flat_indices, hashes)
        densified = min_hashes.copy()
        rows, bins = np.nonzero((min_hashes == _EMPTY_BIN) & (sizes > 0)[:, None])
        for probes in self._probes:
            if not len(rows):
                break
            densified[rows, bins] = probed_hashes = min_hashes[rows, probes[bins]]
            rows = rows[probed_hashes == _EMPTY_BIN]
            bins = bins[probed_hashes == _EMPTY_BIN]
        return densified

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set, with a signed 64-bit LSH bucket key per band. Keys differ across bands."""
        salted_hashes = splitmix64_mix(
            self.signatures(sets) + np.arange(self._bins, dtype=np.uint64)
        )
        return (
            salted_hashes.reshape(len(sets), self._bands, -1).sum(axis=2).view(np.int64)
        )


def are_similar(
    left: np.ndarray, right: np.ndarray, similarity: SimilarityConfig
) -> bool:
    return similarity.holds(
        len(np.intersect1d(left, right, assume_unique=True)), len(left), len(right)
    )


def find_spanning_edges(
    centres: pa.Table, members: pa.Table, similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    """Return label pairs that connect all matching centres and members, without listing every match.

    Each row has a ``text``, its current component ``label``, and ``n_shared``, an upper bound on its
    overlap with any other row. Overlaps are counted using an inverted index of the members' shingles.
    """
    centre_sets, member_sets = (
        shingle_sets(table["text"].combine_chunks(), similarity.shingle_words)
        for table in (centres, members)
    )
    sizes = np.array([len(member_set) for member_set in member_sets])
    member_bounds = members["n_shared"].to_numpy()
    shingles = np.concatenate(member_sets)
    order = shingles.argsort()
    shingles = shingles[order]
    member_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    labels = np.concatenate([members["label"].to_numpy(), centres["label"].to_numpy()])
    member_labels, centre_labels = np.split(labels, [len(sizes)])
    edges = []
    for centre_index, (centre_set, centre_bound) in enumerate(
        zip(centre_sets, centres["n_shared"].to_numpy())
    ):
        label = centre_labels[centre_index]
        starts = shingles.searchsorted(centre_set, "left")
        ends = shingles.searchsorted(centre_set, "right")
        max_overlaps = np.minimum(
            member_bounds, min(centre_bound, np.count_nonzero(ends - starts))
        )
        is_candidate = (member_labels != label) & similarity.holds(
            max_overlaps, len(centre_set), sizes
        )
        if not is_candidate.any():
            continue
        overlaps = np.bincount(
            member_indices[ranges(starts, ends - starts)], minlength=len(sizes)
        )
        matched_labels = np.unique(
            member_labels[
                is_candidate & similarity.holds(overlaps, len(centre_set), sizes)
            ]
        )
        edges += [
            (int(label), matched_label) for matched_label in matched_labels.tolist()
        ]
        labels[np.isin(labels, matched_labels)] = label
    return edges
