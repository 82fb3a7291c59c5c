"""T-occurrence search over an inverted index of one task's sets, using DivideSkip (Li, Lu and Lu, ICDE 2008).

Two sets meet a Jaccard threshold if and only if they share at least some number T of elements. A set's matches are
therefore the members (indexed sets) that occur in at least T of its posting lists. The short lists are merged with a
heap, skipping members that cannot reach T, and the remaining candidates are probed in the long lists by binary search.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np

# Cost of a probe relative to a merge step. Determines how many lists are treated as long.
_PROBE_COST = 0.0085
# A posting list that is longer than this and contains most members is stored as its complement.
_LONG_LIST_THRESHOLD = 64


class _DisjointSets:
    """Union-find structure that can also skip runs of consecutive members in the same component."""

    def __init__(self, labels: Sequence[int]):
        root_by_label = {}
        self._parents = [
            root_by_label.setdefault(label, member)
            for member, label in enumerate(labels)
        ]
        self._run_ends = list(range(1, len(labels) + 1))

    def of(self, member: int) -> int:
        parents = self._parents
        while parents[member] != member:
            parents[member] = parents[parents[member]]
            member = parents[member]
        return member

    def join(self, one: int, other: int) -> None:
        self._parents[self.of(one)] = self.of(other)

    def next_outsider(self, member: int, start: int) -> int:
        """Return the first member at or after ``start`` that is not in the same component as ``member``."""
        root, position = self.of(member), start
        while position < len(self._parents) and self.of(position) == root:
            position = self._run_ends[start] = self._run_ends[position]
        return position


def merge_skip(
    postings: Sequence[int],
    spans: Iterator[tuple[int, int]],
    wanted: Callable[[int], int],
    next_candidate: Callable[[int], int],
) -> Iterator[tuple[int, int]]:
    """Yield ``(member, count)`` for members in at least ``wanted(member)`` of the sorted, non-empty posting spans.

    ``wanted`` must be positive and non-decreasing.
    """
    heap = [(postings[start], start, stop) for start, stop in spans]
    heapify(heap)
    while heap and len(heap) >= (min_count := wanted(min_member := heap[0][0])):
        skip_to, popped = next_candidate(min_member), []
        while heap and heap[0][0] < max(skip_to, min_member + 1):
            popped.append(heappop(heap))
        if skip_to == min_member and len(popped) >= min_count:
            yield min_member, len(popped)
            skip_to = min_member + 1
        elif skip_to == min_member:
            # A member below the new heap top can only occur in the popped lists, which are too few to reach min_count.
            popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
            skip_to = heap[0][0]
        for _, start, stop in popped:
            if (start := bisect_left(postings, skip_to, start, stop)) < stop:
                heappush(heap, (postings[start], start, stop))


class InvertedIndex:
    """Inverted index over non-empty sets, with members numbered in ascending order of required overlap.

    In a large cluster of near-duplicates, almost every posting list would contain almost every member. Such a list is
    stored as its complement: the members missing the element. The overlap of two sets can be derived from the elements
    they are missing, so this only lowers their T.
    """

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction):
        self._count = len(sets)
        sizes = np.fromiter(map(len, sets), np.int64)
        set_ids = np.repeat(np.arange(self._count), sizes)
        _, list_ids, lengths = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_complemented = lengths > max(_LONG_LIST_THRESHOLD, self._count // 2)
        complemented_ids = np.flatnonzero(is_complemented)
        in_complemented = is_complemented[list_ids]
        is_missing = np.ones((self._count, len(complemented_ids)), bool)
        is_missing[
            set_ids[in_complemented],
            np.searchsorted(complemented_ids, list_ids[in_complemented]),
        ] = False

        self._unit = threshold.numerator + threshold.denominator
        self._turned = len(complemented_ids)
        overlap_requirements = (
            threshold.numerator * sizes + self._unit * is_missing.sum(axis=1)
        )
        self.order = np.argsort(overlap_requirements, kind="stable")
        self._needs = memoryview(overlap_requirements[self.order])

        is_shared, (missing_rows, missing_cols) = ~in_complemented & (
            lengths[list_ids] > 1
        ), np.nonzero(is_missing)
        members = np.argsort(self.order)[
            np.concatenate([set_ids[is_shared], missing_rows])
        ]
        # Posting keys sort by list and then by member, so all lists are stored in one sorted array.
        self._keys = np.sort(
            np.concatenate([list_ids[is_shared], complemented_ids[missing_cols]])
            * self._count
            + members
        )
        postings = self._keys % self._count
        self._postings = memoryview(postings)
        end_offsets = np.cumsum(np.bincount(postings, minlength=self._count))
        self._own_postings = np.split(
            np.argsort(postings, kind="stable"), end_offsets[:-1]
        )

    def required(self, one: int, other: int) -> int:
        """Return the number of posting lists two members must share to meet the threshold."""
        return -(-(self._needs[one] + self._needs[other]) // self._unit) - self._turned

    def partners(
        self, member: int, next_candidate: Callable[[int], int]
    ) -> Iterator[int]:
        """Yield earlier members that meet the threshold with ``member``, except those ``next_candidate`` skips."""
        first = min(
            member,
            bisect_right(self._needs, self._unit * self._turned - self._needs[member]),
        )
        guaranteed_match = next_candidate(0)
        while guaranteed_match < first:
            yield guaranteed_match
            guaranteed_match = next_candidate(guaranteed_match + 1)
        if (first := next_candidate(first)) < member:
            yield from self._search(member, first, next_candidate)

    def _spans(
        self, member: int, first: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each of a member's lists, return its base key (member 0) and its span from ``first`` up to ``member``."""
        stops = self._own_postings[member]
        base_keys = self._keys[stops] - member
        return base_keys, np.searchsorted(self._keys, base_keys + first), stops

    def _search(
        self, member: int, first: int, next_candidate: Callable[[int], int]
    ) -> Iterator[int]:
        base_keys, starts, stops = self._spans(member, first)
        lengths = stops - starts
        min_overlap = self.required(member, first)
        longest_first = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        if len(longest_first) < min_overlap:
            return
        num_long_lists = min(
            min_overlap - 1,
            int(min_overlap / (_PROBE_COST * math.log2(lengths.max()) + 1)),
        )
        long_base_keys = base_keys[longest_first[:num_long_lists]]
        short_lists = longest_first[num_long_lists:]
        for other, short_hits in merge_skip(
            self._postings,
            zip(starts[short_lists].tolist(), stops[short_lists].tolist()),
            lambda candidate: self.required(member, candidate) - num_long_lists,
            next_candidate,
        ):
            probe_keys = long_base_keys + other
            long_hits = np.count_nonzero(
                self._keys[np.searchsorted(self._keys, probe_keys)] == probe_keys
            )
            if short_hits + long_hits >= self.required(member, other):
                yield other


class ScanCountIndex(InvertedIndex):
    """Finds the same matches by counting over all of a member's lists at once. Faster when little can be skipped."""

    def _search(
        self, member: int, first: int, next_candidate: Callable[[int], int]
    ) -> Iterator[int]:
        _, starts, stops = self._spans(member, first)
        lengths = stops - starts
        if np.count_nonzero(lengths) < self.required(member, first):
            return
        occurrences = np.asarray(self._postings)[
            np.repeat(stops - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
        ]
        overlaps = np.bincount(occurrences, minlength=member) + self._turned
        matches = np.flatnonzero(
            self._unit * overlaps
            >= np.asarray(self._needs[:member]) + self._needs[member]
        )
        while (position := np.searchsorted(matches, first)) < len(matches):
            other = int(matches[position])
            if next_candidate(other) == other:
                yield other
            first = next_candidate(other + 1)


def find_spanning_pairs(
    index: InvertedIndex, labels: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield just enough index pairs of similar sets to give the same connected components as all similar pairs.

    Sets with equal ``labels`` are already connected, and each search skips members of the query set's own component.
    """
    order = index.order.tolist()
    components = _DisjointSets([labels[set_id] for set_id in order])
    for member in range(1, len(order)):
        for match in index.partners(
            member, lambda start, query=member: components.next_outsider(query, start)
        ):
            components.join(member, match)
            yield order[member], order[match]


def find_similar_pairs(
    index: InvertedIndex, labels: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield each index pair of similar sets with different ``labels`` exactly once."""
    order = index.order.tolist()
    for member in range(1, len(order)):
        for match in index.partners(member, lambda start: start):
            if labels[order[member]] != labels[order[match]]:
                yield order[member], order[match]
