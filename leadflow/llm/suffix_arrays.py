"""Suffix arrays by induced sorting, and permuted common prefixes, in numpy.

Induced sorting puts the leftmost-smaller (LMS) suffixes in order first and
derives the place of every other suffix from its right neighbour in one pass
over the array for larger-type and one for smaller-type suffixes. Those passes
are sequential by nature. Here each step takes the longest stretch of the
array whose derived entries all land behind it, so thousands of entries are
placed by a few array operations.
"""

from __future__ import annotations

import numpy as np

#: Up to this many LMS suffixes are put in order by doubling, which beats further recursion on short strings.
SHORT = 1 << 18


def _smaller_type(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one that starts a symbol later; the end mark counts as such."""
    n = len(text)
    rises = np.ones(n, dtype=bool)
    rises[:-1] = text[:-1] < text[1:]
    decided = np.ones(n, dtype=bool)
    decided[:-1] = text[:-1] != text[1:]
    # equal neighbours share their type: look it up at the end of the run
    last = np.where(decided, np.arange(n), n)
    last = np.minimum.accumulate(last[::-1])[::-1]
    return rises[last]


def _place(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stable order by symbol, rank of each ordered entry among its equals, and the ends of the groups."""
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    new = np.empty(len(ordered), dtype=bool)
    new[0] = True
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(ordered)))
    return order, np.arange(len(ordered)) - np.repeat(first, counts), first + counts - 1


def _pass(array: np.ndarray, text: np.ndarray, wanted: np.ndarray, edge: np.ndarray, sign: int) -> None:
    """One inducing pass over `array`: upwards (sign 1, from bucket heads) or downwards (sign -1, from tails)."""
    n = len(array)
    view = array if sign == 1 else array[::-1]
    place = edge if sign == 1 else n - 1 - edge  # next free cell of each bucket, counted in the direction of travel
    at, step = 0, 256
    while at < n:
        end = min(n, at + step)
        block = view[at:end]
        source = np.flatnonzero(block > 0)
        before = block[source] - 1
        use = wanted[before]
        source, before = source[use], before[use]
        if len(before):
            symbols = text[before]
            order, rank, last = _place(symbols)
            cells = place[symbols[order]] + rank
            nearest = int(cells.min())
            if nearest < end:
                end = nearest
                use = source[order] < end - at
                order, cells = order[use], cells[use]
                ordered = symbols[order]
                last = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True))
            view[cells] = before[order]
            place[symbols[order[last]]] = cells[last] + 1
            step = 2 * (end - at) if end < at + step else 2 * step
        else:
            step *= 2
        step = max(64, step)
        at = end


def _induce(text: np.ndarray, smaller: np.ndarray, lms: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All suffixes in order, given LMS suffixes in order (of their substrings, or fully)."""
    array = np.full(len(text), -1, dtype=np.int32)
    symbols = text[lms]
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    group_end = np.searchsorted(ordered, ordered, side="right")
    seeds = ends[ordered] - (group_end - np.arange(len(ordered)))
    array[seeds] = lms[order]
    _pass(array, text, ~smaller, starts.copy(), 1)
    array[seeds] = -1
    # the larger-type suffixes now stand at the heads; seeds return in their final place
    array[0] = len(text) - 1
    _pass(array, text, smaller, ends - 1, -1)
    return array


def _by_doubling(names: np.ndarray) -> np.ndarray:
    """Suffix array of a short string: ranks by the first 1, 2, 4, ... symbols, where ties remain."""
    n = len(names)
    rank = np.append(names.astype(np.uint64) + np.uint64(1), np.uint64(0))
    places, width, order = np.arange(n), 1, np.zeros(n, dtype=np.int64)
    while len(places):
        key = (rank[places] << np.uint64(32)) | rank[np.minimum(places + width, n)]
        by = np.argsort(key)
        places, key = places[by], key[by]
        new = np.append(True, key[1:] != key[:-1])
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        # a rank is one more than the number of smaller suffixes, so settled ranks never move
        head = np.append(True, (key[1:] >> np.uint64(32)) != (key[:-1] >> np.uint64(32)))
        start = np.maximum.accumulate(np.where(head, np.arange(len(places)), 0))
        rank[places] = (key >> np.uint64(32)) + (first[group] - start).astype(np.uint64)
        alone = np.diff(np.append(first, len(places)))[group] == 1
        order[rank[places[alone]].astype(np.int64) - 1] = places[alone]
        places = places[~alone]
        width *= 2
    return order.astype(np.int32)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order; `text` must end in a 0 that occurs nowhere else."""
    n = len(text)
    if n == 1:
        return np.zeros(1, dtype=np.int32)
    counts = np.bincount(text)
    ends = np.cumsum(counts)
    starts = ends - counts
    smaller = _smaller_type(text)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1
    array = _induce(text, smaller, lms, starts, ends)

    is_lms = np.zeros(n, dtype=bool)
    is_lms[lms] = True
    ordered = array[is_lms[array]]
    # neighbours get the same name where their substrings, up to the next LMS symbol, are equal
    length = np.ones(n, dtype=np.int32)
    length[lms[:-1]] = np.diff(lms) + 1
    left, right = ordered[:-1], ordered[1:]
    same = length[left] == length[right]
    open_ = np.flatnonzero(same)
    depth = 0
    while len(open_):
        equal = text[left[open_] + depth] == text[right[open_] + depth]
        same[open_[~equal]] = False
        depth += 1
        open_ = open_[equal & (length[left[open_]] > depth)]
    names = np.zeros(len(ordered), dtype=np.int32)
    np.cumsum(~same, out=names[1:])
    if names[-1] + 1 < len(names):
        reduced = np.zeros(n, dtype=np.int32)
        reduced[ordered] = names
        reduced = reduced[lms]
        if len(lms) > SHORT:
            ordered = lms[suffix_array(reduced)]
        else:  # names with gaps, so that a name is one more than the number of smaller ones
            smaller_names = np.cumsum(np.bincount(names)) - np.bincount(names)
            ordered = lms[_by_doubling(smaller_names[reduced])]
    return _induce(text, smaller, ordered, starts, ends)


def permuted_common_prefixes(text: np.ndarray, array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the suffix sorted just before its own (-1: none) and the length of their common prefix.

    In text order such a length falls by at most one a step, and by exactly one unless the symbols before
    both suffixes differ. So only those places are compared symbol by symbol, eight at a time.
    """
    n = len(text)
    before = np.full(n, -1, dtype=np.int64)
    before[array[1:]] = array[:-1]
    position = np.arange(n)
    known = before >= 0
    fresh = known.copy()
    inner = np.flatnonzero(known[1:] & (before[1:] > 0)) + 1
    fresh[inner] = text[inner - 1] != text[before[inner] - 1]
    start = np.flatnonzero(fresh)
    length = np.zeros(n, dtype=np.int64)
    if text.dtype == np.uint8:
        padded = np.concatenate([text, np.zeros(8, np.uint8)])
        words = np.ndarray((n + 1,), dtype="<u8", buffer=padded, strides=(1,))
        open_, depth = start, 0
        while len(open_):
            a, b = open_ + depth, before[open_] + depth
            differ = words[a] ^ words[b]
            some = differ != 0
            low = differ[some] & (~differ[some] + np.uint64(1))
            length[open_[some]] = depth + (np.log2(low.astype(np.float64)).astype(np.int64) >> 3)
            open_ = open_[~some]
            depth += 8
    else:
        open_, depth = start, 0
        while len(open_):
            equal = text[open_ + depth] == text[before[open_] + depth]
            length[open_[~equal]] = depth
            open_ = open_[equal]
            depth += 1
    # everywhere else the length follows from the nearest compared place on the left
    reach = np.where(fresh, length + position, 0)
    reach = np.maximum.accumulate(reach)
    return before, np.where(known, np.maximum(reach - position, 0), 0)
