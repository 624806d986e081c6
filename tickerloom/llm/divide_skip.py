"""T-occurrence search in one shard's inverted lists (Li, Lu and Lu, ICDE 2008)."""

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from tickerloom.llm.arrays import sizes_to_offsets, factorize_rows, sizes_to_group_ids

# Cost of a binary search relative to a merge step; determines how many lists are treated as long.
_PROBE_COST = 0.0085
_SIGNATURE_BITS = 2048


class InvertedIndex:
    """Maps each token to a sorted posting list of the ids of the sets that contain it.

    ``tokens`` holds the concatenated 64-bit tokens of all sets, and ``sizes`` the size of each set.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        self.sizes = sizes
        self.bounds = sizes_to_offsets(sizes)
        self.lists, _ = factorize_rows(tokens)
        self._lengths = np.bincount(self.lists)
        self._starts = sizes_to_offsets(self._lengths)
        set_ids = sizes_to_group_ids(sizes)
        self._postings = np.sort(self.lists * len(sizes) + set_ids)
        self._members = memoryview(self._postings % len(sizes))
        bits = np.zeros(len(sizes) * _SIGNATURE_BITS, np.uint8)
        np.add.at(
            bits, set_ids * _SIGNATURE_BITS + self.lists % _SIGNATURE_BITS, np.uint8(1)
        )
        self._signatures = np.packbits(bits & 1).view(np.uint64).reshape(len(sizes), -1)

    def search(
        self, query_id: int, min_overlap: np.ndarray, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, overlap) for candidates whose overlap with the query is >= ``min_overlap``.

        The query's short posting lists are merged with a heap, and only sets that occur often
        enough there are looked up in the long lists. The caller may clear entries of
        ``candidate_mask`` during iteration; the merge then skips those sets.
        """
        self._rule_out(query_id, min_overlap, candidate_mask)
        if not candidate_mask.any():
            return
        list_ids = self.lists[self.bounds[query_id] : self.bounds[query_id + 1]]
        list_ids = list_ids[np.argsort(self._lengths[list_ids], kind="stable")]
        threshold = int(min_overlap[candidate_mask].min())
        max_length = self._lengths[list_ids[-1]]
        n_long = min(
            threshold - 1, int(threshold / (_PROBE_COST * math.log2(max_length) + 1))
        )
        short_lists, long_lists = np.split(list_ids, [len(list_ids) - n_long])
        for set_id, overlap in self._merge_skip(
            short_lists, threshold - n_long, candidate_mask
        ):
            if overlap + n_long >= min_overlap[set_id]:
                overlap += self._probe(long_lists, set_id)
                if overlap >= min_overlap[set_id]:
                    yield set_id, overlap

    def _rule_out(
        self, query_id: int, min_overlap: np.ndarray, candidate_mask: np.ndarray
    ) -> None:
        """Prune ``candidate_mask`` in place using set sizes and parity signatures.

        The Hamming distance between two signatures is a lower bound on the number of tokens in
        which their sets differ.
        """
        candidate_mask &= np.minimum(self.sizes, self.sizes[query_id]) >= min_overlap
        candidate_ids = np.flatnonzero(candidate_mask)
        differing_bits = np.bitwise_count(
            self._signatures[candidate_ids] ^ self._signatures[query_id]
        )
        max_overlap = (
            self.sizes[candidate_ids]
            + self.sizes[query_id]
            - differing_bits.sum(1, np.int64)
        ) // 2
        candidate_mask[candidate_ids] = max_overlap >= min_overlap[candidate_ids]

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        set_ids = self._members
        cursors = zip(
            self._starts[list_ids].tolist(), self._starts[list_ids + 1].tolist()
        )
        heap = [(set_ids[pos], pos, end) for pos, end in cursors]
        heapify(heap)
        while len(heap) >= threshold:
            top_id, popped = heap[0][0], []
            while heap and heap[0][0] == top_id:
                popped.append(heappop(heap))
            if len(popped) >= threshold:
                if candidate_mask[top_id]:
                    yield top_id, len(popped)
                target_id = top_id + 1
            else:
                # Skip ahead: ids below the threshold-th smallest list head are in too few lists.
                popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
                target_id = heap[0][0]
            if not candidate_mask[target_id:].any():
                return
            target_id += int(candidate_mask[target_id:].argmax())
            for _, pos, end in popped:
                pos = bisect_left(set_ids, target_id, pos, end)
                if pos < end:
                    heappush(heap, (set_ids[pos], pos, end))

    def _probe(self, list_ids: np.ndarray, set_id: int) -> int:
        search_keys = list_ids * len(self.sizes) + set_id
        found_keys = self._postings.take(
            np.searchsorted(self._postings, search_keys), mode="clip"
        )
        return int(np.count_nonzero(found_keys == search_keys))
