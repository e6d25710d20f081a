"""Sorted suffix runs: front coding for the shuffle, and a loser tree merge that tracks longest common prefixes (LCPs).

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting", 2020.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

# Fields: suffix, LCP length with the previous suffix, left context in the document, and fixed-size packed location.
# Plain tuples keep construction cheap, since every suffix is turned into an entry twice.
SuffixEntry = tuple[bytes, int, bytes, bytes]

_EXHAUSTED: SuffixEntry = (b"", -1, b"", b"")


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the length of the longest common prefix, assuming that the first ``known`` bytes match."""
    end = min(len(one), len(other))
    for known in range(known, min(known + 6, end)):
        if one[known] != other[known]:
            return known
    diff_bits = int.from_bytes(one[known:end]) ^ int.from_bytes(other[known:end])
    return end - (diff_bits.bit_length() + 7) // 8


def encode_run(entries: Sequence[SuffixEntry]) -> bytes:
    """Front-code sorted entries by dropping the prefix each suffix shares with the previous one, then compress them."""
    suffixes, lcps, contexts, locations = zip(*entries, strict=True)
    sizes = np.array([lcps, list(map(len, suffixes)), list(map(len, contexts))], "<u2")
    payload = b"".join([context + suffix[lcp:] for suffix, lcp, context, _ in entries])
    header = np.array([len(entries), len(locations[0])], "<u4")
    return zstandard.compress(
        b"".join([header.tobytes(), sizes.tobytes(), *locations, payload])
    )


def decode_run(run: bytes) -> Iterator[SuffixEntry]:
    data = zstandard.decompress(run)
    count, location_size = np.frombuffer(data, "<u4", 2).tolist()
    location_offset = 8 + 6 * count
    cursor = location_offset + location_size * count
    suffix = b""
    for lcp, suffix_length, context_length in zip(
        *np.frombuffer(data, "<u2", 3 * count, 8).reshape(3, -1).tolist()
    ):
        tail_start = cursor + context_length
        context = data[cursor:tail_start]
        cursor = tail_start + suffix_length - lcp
        suffix = suffix[:lcp] + data[tail_start:cursor]
        yield suffix, lcp, context, data[
            location_offset : location_offset + location_size
        ]
        location_offset += location_size


def merge_runs(runs: Sequence[Iterator[SuffixEntry]]) -> Iterator[SuffixEntry]:
    """Merge sorted runs into a single run with updated LCP lengths.

    Each tree node stores the loser of its last comparison and that loser's LCP with the winner. Along the path of the
    most recently emitted entry, all LCPs are relative to that entry, as is the LCP of the next entry in its run. Of two
    such candidates, the one with the longer LCP sorts first. Bytes are compared only on a tie, starting from the end
    of the common prefix.
    """
    n_runs = len(runs)
    heads = [next(run, _EXHAUSTED) for run in runs]
    losers, loser_lcps = [-1] * n_runs, [0] * n_runs

    def sift_up(run: int) -> tuple[int, int]:
        """Replay comparisons from the leaf of ``run`` up to the root, or to the first empty node."""
        lcp, node = heads[run][1], (n_runs + run) >> 1
        while node:
            stored_run = losers[node]
            stored_lcp = loser_lcps[node]
            if stored_run < 0:
                losers[node], loser_lcps[node] = run, lcp
                break
            if stored_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    stored_run,
                    stored_lcp,
                )
            elif stored_lcp == lcp >= 0:
                current_suffix = heads[run][0]
                stored_suffix = heads[stored_run][0]
                loser_lcps[node] = prefix_end = common_prefix(
                    current_suffix, stored_suffix, lcp
                )
                if (
                    stored_suffix[prefix_end : prefix_end + 1]
                    < current_suffix[prefix_end : prefix_end + 1]
                ):
                    losers[node], run = run, stored_run
            node >>= 1
        return run, lcp

    winner, winner_lcp = 0, -1
    for run in range(n_runs):
        winner, winner_lcp = sift_up(run)
    while winner_lcp >= 0:
        suffix, _, context, location = heads[winner]
        yield suffix, winner_lcp, context, location
        heads[winner] = next(runs[winner], _EXHAUSTED)
        winner, winner_lcp = sift_up(winner)
