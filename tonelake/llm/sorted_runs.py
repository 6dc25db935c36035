"""Front coding and loser-tree merging for sorted runs of strings.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020). A run stores
each string as the length of its longest common prefix (LCP) with the previous string, plus the
remaining suffix. The LCP lengths reduce shuffle size, resolve most merge comparisons without
reading the strings, and are emitted as the LCP array of the merged output.
"""

from collections.abc import Iterable, Iterator, Sequence

# Sentinel LCP for an exhausted run, which loses every comparison.
_EXHAUSTED = -1


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, assuming the first `known` bytes match."""
    end = min(len(left), len(right))
    difference = int.from_bytes(left[known:end]) ^ int.from_bytes(right[known:end])
    return end - (difference.bit_length() + 7) // 8


def front_encode(entries: Iterable[tuple]) -> Iterator[tuple]:
    """Encode sorted `(string, *payload)` entries as `(lcp, suffix, *payload)`."""
    previous = b""
    for string, *payload in entries:
        lcp = common_prefix(previous, string)
        yield lcp, string[lcp:], *payload
        previous = string


def merge_runs(runs: Sequence[Iterator[tuple]]) -> Iterator[tuple[int, bytes, tuple]]:
    """Merge front-coded runs, yielding `(LCP with the previous string, string, payload)`.

    Each node stores the loser of its comparison and that loser's LCP with the winner. Along the
    path of the last emitted string, all LCPs are relative to that string, as is the LCP of the next
    entry in its run. The longer LCP therefore wins immediately. Strings are compared only when
    their LCPs are equal, starting at that offset.
    """
    n_runs = len(runs)
    heads, payloads = [b""] * n_runs, [()] * n_runs
    losers, lcps = [0] * n_runs, [0] * n_runs

    def advance(run: int) -> int:
        if (entry := next(runs[run], None)) is None:
            return _EXHAUSTED
        heads[run], payloads[run] = heads[run][: entry[0]] + entry[1], entry[2:]
        return entry[0]

    def update_node(node: int, run: int, lcp: int) -> tuple[int, int]:
        other_run, other_lcp = losers[node], lcps[node]
        if lcp > other_lcp or other_lcp == _EXHAUSTED:
            return run, lcp
        if lcp == other_lcp:
            lcp = lcps[node] = common_prefix(heads[run], heads[other_run], lcp)
            if heads[run][lcp : lcp + 1] <= heads[other_run][lcp : lcp + 1]:
                return run, other_lcp
        losers[node], lcps[node] = run, lcp
        return other_run, other_lcp

    def build_tree(node: int) -> tuple[int, int]:
        if node >= n_runs:
            return node - n_runs, advance(node - n_runs)
        losers[node], lcps[node] = build_tree(2 * node)
        return update_node(node, *build_tree(2 * node + 1))

    run, lcp = build_tree(1) if runs else (0, _EXHAUSTED)
    while lcp != _EXHAUSTED:
        yield lcp, heads[run], payloads[run]
        lcp, node = advance(run), (run + n_runs) >> 1
        while node:
            if lcp <= lcps[node]:
                run, lcp = update_node(node, run, lcp)
            node >>= 1
