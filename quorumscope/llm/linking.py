"""Near-duplicate detection within a task: filter candidates by estimate, then verify exactly."""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from quorumscope.llm import hyperminhash
from quorumscope.llm.batches import to_record_batch, iter_rows

LINK_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


class JaccardLinker:
    """Links sets with a Jaccard similarity of at least ``threshold``, with no false positives.

    A pair exactly at the threshold is missed with probability at most ``miss_rate``, split evenly
    between sharing no LSH band and a low estimate. More similar pairs are missed far less often.
    """

    def __init__(self, threshold: float, miss_rate: float) -> None:
        if not (0 < threshold <= 1 and 0 < miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._banding = hyperminhash.choose_bands(threshold, miss_rate / 2)
        self._lowest_estimate = hyperminhash.min_jaccard_estimate(
            threshold, miss_rate / 2
        )

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """Return the LSH bucket keys used to find candidate matches for a sketch."""
        return hyperminhash.band_keys(registers, *self._banding)

    def link_pairs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield links for similar pairs. Each row holds both sets' node, registers and shingles."""
        for batch in batches:
            links = []
            for a, a_registers, a_shingles, b, b_registers, b_shingles in iter_rows(
                [batch]
            ):
                registers, shingle_sets, sizes = _decode(
                    [a_registers, b_registers], [a_shingles, b_shingles]
                )
                is_candidate = len(self._likely(0, np.array([1]), registers, sizes))
                if is_candidate and self._is_similar(*shingle_sets):
                    links.append((a, b))
            yield to_record_batch(links, LINK_SCHEMA)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return enough links to connect similar sets across two blocks of a bucket, or within one.

        Skips pairs that are already connected, that share an earlier band, or that have too many
        shingles found in no other set of the tile to reach the threshold.
        """
        registers, shingle_sets, sizes = _decode(
            **tile.select(["registers", "shingles"]).to_pydict()
        )
        nodes = tile["node"].to_pylist()
        blocks = tile["block"].to_numpy()
        components = tile["component"].to_numpy().copy()
        keys = np.array([self.band_keys(sketch) for sketch in registers])
        earlier_keys = keys[:, keys[0] < tile["bucket"][0].as_py()]
        is_pending = blocks == tile["second_block"][0].as_py()
        max_overlap = _count_shared_shingles(shingle_sets, sizes)

        links = []
        for current in np.flatnonzero(blocks == tile["first_block"][0].as_py()):
            is_pending[current] = False
            can_meet_threshold = self._suffices(
                np.minimum(max_overlap, max_overlap[current]), sizes + sizes[current]
            )
            candidates = np.flatnonzero(
                is_pending & can_meet_threshold & (components != components[current])
            )
            candidates = candidates[
                (earlier_keys[candidates] != earlier_keys[current]).all(axis=1)
            ]
            for candidate in self._likely(current, candidates, registers, sizes):
                is_disconnected = components[candidate] != components[current]
                if is_disconnected and self._is_similar(
                    shingle_sets[current], shingle_sets[candidate]
                ):
                    links.append((nodes[current], nodes[candidate]))
                    components[components == components[candidate]] = components[
                        current
                    ]
        return pa.Table.from_batches([to_record_batch(links, LINK_SCHEMA)])

    def _likely(
        self,
        current: int,
        candidates: np.ndarray,
        registers: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return the ``candidates`` whose estimated similarity to ``current`` meets the cutoff."""
        if not len(candidates):
            return candidates
        estimates = hyperminhash.estimate_jaccard(
            registers[current], sizes[current], registers[candidates], sizes[candidates]
        )
        return candidates[estimates >= self._lowest_estimate]

    def _is_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return self._suffices(intersection_size, len(left) + len(right))

    def _suffices(
        self, intersection_size: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray:
        union_size = total_size - intersection_size
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )


def _count_shared_shingles(
    shingle_sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Count the shingles in each set that also occur in another set."""
    _, inverse, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    return np.add.reduceat(
        counts[inverse] > 1, np.cumsum(sizes) - sizes, dtype=np.int64
    )


def _decode(
    registers: Sequence[bytes], shingles: Sequence[bytes]
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Deserialize binary values into a register matrix, shingle sets and set sizes."""
    shingle_sets = [np.frombuffer(buffer, np.uint64) for buffer in shingles]
    register_matrix = np.frombuffer(b"".join(registers), np.uint16).reshape(
        len(shingle_sets), -1
    )
    return (
        register_matrix,
        shingle_sets,
        np.array([len(shingle_set) for shingle_set in shingle_sets]),
    )
