"""Threshold search in an inverted index with block-max WAND.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). All
queries in a batch advance in lockstep, using vectorised operations on a single cursor array.
"""

from __future__ import annotations

import numpy as np

from estatehub.llm.texts import sizes_to_offsets

BLOCK_SIZE = 8


class BlockMaxIndex:
    """An inverted index of distinct ``(term, item)`` postings. Integer impacts keep scores exact.

    Term and item ids are zero-based. Each posting list is sorted by item and ends with a
    sentinel. Each block of postings stores its maximum impact and its last item.
    """

    def __init__(self, term: np.ndarray, item: np.ndarray, impact: np.ndarray):
        num_terms = int(term.max(initial=-1)) + 1
        self.end = int(item.max(initial=-1)) + 1
        keys = np.concatenate(
            [self._key(term, item), self._key(np.arange(num_terms), self.end)]
        )
        order = np.argsort(keys)
        self.keys = keys[order]
        self.term, self.item = np.divmod(self.keys, self.end + 1)
        self.impact = np.concatenate([impact, np.zeros(num_terms, np.int64)])[order]
        self.first = np.searchsorted(self.term, np.arange(num_terms))
        self.term_max = np.maximum.reduceat(self.impact, self.first)
        is_block_start = (
            np.arange(len(keys)) - self.first[self.term]
        ) % BLOCK_SIZE == 0
        self.block = np.cumsum(is_block_start) - 1
        self.block_max = np.maximum.reduceat(
            self.impact, np.flatnonzero(is_block_start)
        )
        self.block_last = np.maximum.reduceat(self.item, np.flatnonzero(is_block_start))

    def _key(self, term: np.ndarray, item: np.ndarray | int) -> np.ndarray:
        return term.astype(np.int64) * (self.end + 1) + item

    def _seek(self, cursor: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Return the position of each cursor's first posting at or after `item`."""
        return np.searchsorted(
            self.keys, self._key(self.term[cursor], np.minimum(item, self.end))
        )

    def search(self, query: np.ndarray, term: np.ndarray, threshold: int) -> np.ndarray:
        """Return a ``(query, item, score)`` row for every item scoring at least `threshold`.

        `query` and `term` are parallel arrays of distinct (query id, term id) pairs.
        """
        hits = [np.empty((0, 3), np.int64)]
        cursor = self.first[term]
        while len(cursor):
            order = np.argsort(self._key(query, self.item[cursor]), kind="stable")
            query, cursor = query[order], cursor[order]
            item = self.item[cursor]
            is_query_start = np.diff(query, prepend=-1) != 0
            starts = np.flatnonzero(is_query_start)
            query_idx = np.cumsum(is_query_start) - 1

            # The pivot is the first item whose cumulative term upper bound reaches the threshold.
            upper_bounds = sizes_to_offsets(self.term_max[self.term[cursor]])
            can_reach_threshold = (
                upper_bounds[1:] - upper_bounds[starts][query_idx] >= threshold
            )
            pivots = np.minimum.reduceat(
                np.where(can_reach_threshold, item, self.end), starts
            )
            pivot = pivots[query_idx]
            up_to_pivot = (item <= pivot) & (pivot < self.end)
            before_pivot = up_to_pivot & (item < pivot)
            cursor[before_pivot] = self._seek(cursor[before_pivot], pivot[before_pivot])

            # Score the pivot only if its block-max upper bound also reaches the threshold.
            block = self.block[cursor]
            is_candidate = (
                np.add.reduceat(self.block_max[block] * up_to_pivot, starts)
                >= threshold
            )
            to_score = np.flatnonzero(
                is_candidate[query_idx] & (self.item[cursor] == pivot)
            )
            scores = np.zeros(len(starts), np.int64)
            np.add.at(scores, query_idx[to_score], self.impact[cursor[to_score]])
            hits.append(
                np.column_stack([query[starts], pivots, scores])[scores >= threshold]
            )

            # Otherwise skip ahead: no item can qualify until one of the current blocks ends or
            # another term starts contributing.
            next_candidates = np.where(up_to_pivot, self.block_last[block] + 1, item)
            target = np.where(
                is_candidate, pivots + 1, np.minimum.reduceat(next_candidates, starts)
            )[query_idx]
            to_advance = up_to_pivot & (self.item[cursor] < target)
            cursor[to_advance] = self._seek(cursor[to_advance], target[to_advance])
            is_active = (pivot < self.end) & (self.item[cursor] < self.end)
            query = query[is_active]
            cursor = cursor[is_active]
        return np.concatenate(hits)
