"""Sorted runs of suffixes: front coding for the shuffle, and a loser tree for the k-way merge.

Both track each suffix's longest common prefix (LCP) with its predecessor. See Bingmann, Sanders
and Schimek, "Communication-efficient string sorting", 2020.
"""

from __future__ import annotations

import marshal
from collections.abc import Iterable, Iterator, Sequence

import zstandard

# (LCP with the previous suffix, suffix, payload)
Entry = tuple[int, bytes, tuple]

_EXHAUSTED: Entry = (-1, b"", ())


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the common prefix length, assuming the first ``known`` bytes already match."""
    end = min(len(left), len(right))
    left, right = left[known:end], right[known:end]
    if left == right:
        return end
    return (
        end
        - (
            (int.from_bytes(left, "big") ^ int.from_bytes(right, "big")).bit_length()
            + 7
        )
        // 8
    )


def encode_run(suffixes: Iterable[tuple[bytes, tuple]]) -> bytes:
    """Sort, front-code and compress suffixes, storing only the bytes after each one's LCP."""
    entries, previous = [], b""
    for suffix, payload in sorted(suffixes):
        lcp = common_prefix(previous, suffix)
        entries.append((lcp, suffix[lcp:], payload))
        previous = suffix
    return zstandard.compress(marshal.dumps(entries), 1)


def decode_run(run: bytes) -> Iterator[Entry]:
    suffix = b""
    for lcp, remainder, payload in marshal.loads(zstandard.decompress(run)):
        suffix = suffix[:lcp] + remainder
        yield lcp, suffix, payload


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs into a single sorted stream with updated LCPs.

    Each tree node stores the loser of its last comparison and that loser's LCP with the winner.
    An incoming entry carries its LCP with the same winner, and the entry with the longer LCP sorts first.
    Bytes are compared only when the LCPs are equal, and only past the known prefix.
    """
    num_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    heads = [next(run, _EXHAUSTED) for run in runs] + [_EXHAUSTED] * (
        num_leaves - len(runs)
    )
    losers: list[int | None] = [None] * num_leaves
    loser_lcps = [0] * num_leaves

    def sift_up(winner: int) -> tuple[int, int]:
        winner_lcp = heads[winner][0]
        node = num_leaves + winner
        while node := node >> 1:
            opponent = losers[node]
            opponent_lcp = loser_lcps[node]
            if opponent is None:
                losers[node], loser_lcps[node] = winner, winner_lcp
                break
            if opponent_lcp > winner_lcp:
                losers[node], loser_lcps[node], winner, winner_lcp = (
                    winner,
                    winner_lcp,
                    opponent,
                    opponent_lcp,
                )
            elif opponent_lcp == winner_lcp >= 0:
                winner_suffix = heads[winner][1]
                opponent_suffix = heads[opponent][1]
                loser_lcps[node] = lcp = common_prefix(
                    winner_suffix, opponent_suffix, winner_lcp
                )
                if opponent_suffix[lcp : lcp + 1] < winner_suffix[lcp : lcp + 1]:
                    losers[node], winner = winner, opponent
        return winner, winner_lcp

    for leaf in range(num_leaves):
        winner, winner_lcp = sift_up(leaf)
    while winner_lcp >= 0:
        yield winner_lcp, *heads[winner][1:]
        heads[winner] = next(runs[winner], _EXHAUSTED)
        winner, winner_lcp = sift_up(winner)
