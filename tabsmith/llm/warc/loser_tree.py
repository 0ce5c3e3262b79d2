"""K-way merge using a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


def merge_sorted(runs: Iterable[Iterable[bytes]]) -> Iterator[bytes]:
    """Merge sorted runs into one sorted stream, keeping one line per run in memory.

    Each internal node stores the run that lost the comparison there. When the winning run advances to its
    next line, only the path from its leaf to the root is replayed: one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)
    if not iterators:
        return

    def sorts_before(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    # Node n has children 2n and 2n + 1; the leaf for run r is at index num_runs + r.
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1]
    while (line := heads[winner]) is not None:
        yield line
        heads[winner] = next(iterators[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
