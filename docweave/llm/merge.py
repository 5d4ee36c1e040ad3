"""Merging of sorted runs of strings that never compares a known common prefix again."""

from __future__ import annotations

import struct
from collections.abc import Iterator


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share their first ``known`` bytes."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[known:size], "big") ^ int.from_bytes(b[known:size], "big")
    return size - (differing.bit_length() + 7) // 8


def front_coded(strings: list[bytes]) -> bytes:
    """A sorted run in which each string gives only what follows the prefix it shares with the one before."""
    parts, before = [], b""
    for string in strings:
        shared = common_prefix(before, string, 0)
        parts += (struct.pack("<HH", shared, len(string) - shared), string[shared:])
        before = string
    return b"".join(parts)


def decoded(run: bytes) -> Iterator[tuple[int, bytes]]:
    """The strings of a front-coded run, each with the prefix length it shares with the one before."""
    at, before = 0, b""
    while at < len(run):
        shared, size = struct.unpack_from("<HH", run, at)
        before = before[:shared] + run[at + 4:at + 4 + size]
        yield shared, before
        at += 4 + size


def merged(runs: list[bytes]) -> Iterator[tuple[int, int]]:
    """Merge front-coded runs with a loser tree.

    Yields the run each string comes from, in sorted order, and the length of
    the prefix it shares with the string before it.  Every string waiting in
    the tree knows how much it shares with the last winner that passed it: of
    two, the one that shares more is the smaller, and only where they share
    the same are their bytes compared, from there on.
    """
    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    streams = [decoded(run) for run in runs]
    heads: list[bytes | None] = [None] * leaves
    shares, losers = [-1] * leaves, [0] * leaves

    def advance(run: int) -> None:
        shares[run], heads[run] = next(streams[run], (-1, None))

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs."""
        if shares[a] != shares[b]:
            return (a, b) if shares[a] > shares[b] else (b, a)
        if heads[a] is None:
            return a, b
        left, right = heads[a], heads[b]
        shared = common_prefix(left, right, shares[a])
        first, second = (a, b) if left[shared:shared + 1] <= right[shared:shared + 1] else (b, a)
        shares[second] = shared
        return first, second

    for run in range(len(runs)):
        advance(run)
    winners = list(range(leaves))
    level = leaves // 2
    while level:
        pairs = [play(winners[2 * i], winners[2 * i + 1]) for i in range(level)]
        losers[level:2 * level] = [b for _, b in pairs]
        winners = [a for a, _ in pairs]
        level //= 2
    winner = winners[0]
    while heads[winner] is not None:
        yield winner, shares[winner]
        advance(winner)
        node = (winner + leaves) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
