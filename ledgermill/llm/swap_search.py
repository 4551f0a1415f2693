"""Swap-based local search for bin packing, over the bins held by a single task.

An *exchange* trades up to two items of one bin for one or two items of a bin that is no fuller: a
move, or a 1-for-1, 2-for-1 or 1-for-2 swap. The fuller bin always gains, so the sum of squared fill
levels increases with every exchange. This guarantees termination and concentrates the free space in
ever fewer bins until they are empty. Full bins cannot improve and are excluded from the search.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

ItemIndices = tuple[int, ...]


class SubsetSumIndex:
    """Maps each subset sum to the bins that can supply it, with a bitset of the available sums."""

    def __init__(self):
        self._by_total: dict[int, dict[int, ItemIndices]] = defaultdict(dict)
        self._totals = 0

    def add(self, bin_id: int, subsets: Iterable[tuple[int, ItemIndices]]) -> None:
        """Index a bin's item subsets by their total size."""
        for total, items in subsets:
            self._by_total[total][bin_id] = items
            self._totals |= 1 << total

    def remove(self, bin_id: int, subsets: Iterable[tuple[int, ItemIndices]]) -> None:
        """Remove a bin's item subsets from the index."""
        for total, _ in subsets:
            items_by_bin = self._by_total[total]
            if items_by_bin.pop(bin_id, None) and not items_by_bin:
                self._totals ^= 1 << total

    def largest(self, limit: int) -> int:
        """Return the largest indexed total that is at most ``limit``, or -1 if there is none."""
        return (self._totals & (2 << limit) - 1).bit_length() - 1

    def holder(self, total: int) -> tuple[int, ItemIndices]:
        """Return the bin most recently indexed under ``total``, and its matching items."""
        items_by_bin = self._by_total[total]
        bin_id, items = items_by_bin.popitem()
        items_by_bin[bin_id] = items
        return bin_id, items


class SwapSearch:
    """Local search that modifies ``bins`` in place. Each bin is a list of indices into ``sizes``."""

    def __init__(self, sizes: Sequence[int], bins: list[list[int]], capacity: int):
        self._sizes = sizes
        self._bins = bins
        self._capacity = capacity
        self._fills = [sum(sizes[item] for item in items) for items in bins]
        self._singles = SubsetSumIndex()
        self._pairs = SubsetSumIndex()

    def run(self) -> None:
        """Sweep over the bins until no improving exchange remains."""
        underfull, changed = range(len(self._bins)), True
        while changed:
            underfull = [
                bin_id
                for bin_id in underfull
                if 0 < self._fills[bin_id] < self._capacity
            ]
            changed = self._sweep(underfull)

    def _sweep(self, underfull: list[int]) -> bool:
        """Fill each bin, fullest first, from the pending bins. Return whether anything changed."""
        fills, changed = self._fills, False
        # Index from fullest to emptiest, so that a lookup returns the emptiest matching bin.
        queue = sorted((-fills[bin_id], bin_id) for bin_id in underfull)
        for _, bin_id in queue:
            self._list(bin_id)
        pending = set(underfull)
        while queue:
            neg_fill, receiver = heapq.heappop(queue)
            if receiver not in pending or -neg_fill != fills[receiver]:
                continue
            pending.remove(receiver)
            self._unlist(receiver)
            while exchange := self._best_exchange(receiver):
                outgoing, donor, incoming = exchange
                self._unlist(donor)
                self._shift(outgoing, receiver, donor)
                self._shift(incoming, donor, receiver)
                changed = True
                if fills[donor]:
                    self._list(donor)
                    heapq.heappush(queue, (-fills[donor], donor))
        return changed

    def _best_exchange(
        self, receiver: int
    ) -> tuple[ItemIndices, int, ItemIndices] | None:
        """Return the best-fit move if there is one, otherwise the swap with the largest gain."""
        free_space = self._capacity - self._fills[receiver]
        if not free_space:
            return None
        if (total := self._singles.largest(free_space)) > 0:
            return (), *self._singles.holder(total)
        best_gain, best = 0, None
        singles = self._singles_of(receiver)
        pairs = self._pairs_of(receiver)
        for subsets, index in (
            (singles, self._singles),
            (pairs, self._singles),
            (singles, self._pairs),
        ):
            for size, outgoing in subsets:
                if (gain := index.largest(size + free_space) - size) > best_gain:
                    best_gain = gain
                    best = (outgoing, *index.holder(size + gain))
                    if gain == free_space:
                        return best
        return best

    def _shift(self, items: ItemIndices, source: int, target: int) -> None:
        for item in items:
            self._bins[source].remove(item)
            self._bins[target].append(item)
            self._fills[source] -= self._sizes[item]
            self._fills[target] += self._sizes[item]

    def _list(self, bin_id: int) -> None:
        self._singles.add(bin_id, self._singles_of(bin_id))
        self._pairs.add(bin_id, self._pairs_of(bin_id))

    def _unlist(self, bin_id: int) -> None:
        self._singles.remove(bin_id, self._singles_of(bin_id))
        self._pairs.remove(bin_id, self._pairs_of(bin_id))

    def _singles_of(self, bin_id: int) -> Iterable[tuple[int, ItemIndices]]:
        return {self._sizes[item]: (item,) for item in self._bins[bin_id]}.items()

    def _pairs_of(self, bin_id: int) -> Iterator[tuple[int, ItemIndices]]:
        """Yield one item pair per size combination. Few distinct sizes fit a bin, so pairs are few."""
        items_by_size = defaultdict(list)
        for item in self._bins[bin_id]:
            items_by_size[self._sizes[item]].append(item)
        for size, items in items_by_size.items():
            if len(items) > 1:
                yield 2 * size, (items[0], items[1])
        for size, other_size in combinations(items_by_size, 2):
            yield size + other_size, (
                items_by_size[size][0],
                items_by_size[other_size][0],
            )
