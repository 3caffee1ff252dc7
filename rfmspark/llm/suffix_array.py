"""Suffix arrays by induced sorting, and permuted common prefixes, in numpy.

Both follow the linear-time algorithms; the scan over a bucket handles all
suffixes at once that are ready in it, instead of one after the other.
"""

from __future__ import annotations

import numpy as np


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the one after it."""
    n = len(text)
    smaller = np.zeros(n, bool)
    smaller[:-1] = text[:-1] < text[1:]
    differs = np.ones(n, bool)
    differs[:-1] = text[:-1] != text[1:]
    decides = np.where(differs, np.arange(n), n - 1)
    return smaller[np.minimum.accumulate(decides[::-1])[::-1]]


def _put(suffixes: np.ndarray, order: np.ndarray, text: np.ndarray, edge: np.ndarray, step: int) -> None:
    """Append suffixes to the front (step 1) or back (step -1) of their buckets."""
    symbols = text[suffixes]
    by = np.argsort(symbols, kind="stable")
    symbols, suffixes = symbols[by], suffixes[by]
    first = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
    counts = np.diff(np.r_[first, len(symbols)])
    shift = np.repeat(edge[symbols[first]] - step * first, counts)
    order[shift + step * np.arange(len(symbols))] = suffixes
    edge[symbols[first]] += step * counts


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Order of all suffixes, given that of the leftmost smaller ones."""
    n, ends = len(text), np.cumsum(sizes)
    heads = ends - sizes
    order = np.empty(n, np.int32)
    seeds = seeds.astype(np.int32)
    seed_symbols = text[seeds]
    seed_ends = np.searchsorted(seed_symbols, np.arange(len(sizes)), "right")
    front = heads.copy()
    _put(np.array([n - 1], np.int32), order, text, front, 1)
    used = np.flatnonzero(sizes)
    for symbol in used:
        done = heads[symbol]
        while done < front[symbol]:
            ready = order[done : front[symbol]]
            done = front[symbol]
            before = ready[ready > 0] - 1
            before = before[~smaller[before]]
            if len(before):
                _put(before, order, text, front, 1)
        before = seeds[seed_ends[symbol - 1] if symbol else 0 : seed_ends[symbol]] - 1
        if len(before):
            _put(before, order, text, front, 1)
    back = ends - 1
    for symbol in used[::-1]:
        done = ends[symbol] - 1
        while done > back[symbol]:
            ready = order[back[symbol] + 1 : done + 1][::-1]
            done = back[symbol]
            before = ready[ready > 0] - 1
            before = before[smaller[before]]
            if len(before):
                _put(before, order, text, back, -1)
        ready = order[heads[symbol] : front[symbol]][::-1]
        before = ready[ready > 0] - 1
        before = before[smaller[before]]
        if len(before):
            _put(before, order, text, back, -1)
    return order


def _sort_directly(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes by ranks of prefixes that double in length; settled suffixes drop out."""
    n, bits = len(text), int(text.max() + 1).bit_length()
    length = max(1, 62 // bits)
    padded = np.r_[text.astype(np.int64) + 1, np.zeros(length, np.int64)]
    key = padded[:n].copy()
    for k in range(1, length):
        key = (key << bits) | padded[k : n + k]
    order = np.argsort(key)
    places = np.arange(n)
    rank = np.zeros(n + 1, np.int64)
    items, key = order, key[order]
    while True:
        new = np.r_[True, key[1:] != key[:-1]]
        rank[items] = places[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))] + 1
        open_ = ~(new & np.r_[new[1:], True])
        places, items = places[open_], items[open_]
        if not len(places):
            return order
        key = (rank[items] << 32) | rank[np.minimum(items + length, n)]
        by = np.argsort(key)
        items, key = items[by], key[by]
        order[places] = items
        length *= 2


def suffix_array(text: np.ndarray, least_bucket: int = 2000) -> np.ndarray:
    """Starts of all suffixes of an array of small non-negative integers, in order.

    The recursion ends at a text whose buckets would hold fewer than
    ``least_bucket`` suffixes on average; that text, a fraction of the input,
    is sorted directly.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    sizes = np.bincount(text)
    smaller = _smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(leftmost):
        return _induce(text, smaller, leftmost, sizes)
    first = leftmost[np.argsort(text[leftmost], kind="stable")]
    order = _induce(text, smaller, first, sizes)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = order[is_leftmost[order]]
    names = np.empty(n, np.int32)
    names[order] = np.cumsum(np.r_[0, _substrings_differ(text, leftmost, order)])
    reduced = names[leftmost]
    if reduced.max() + 1 == len(reduced):
        seeds = order
    elif len(reduced) < least_bucket * (int(reduced.max()) + 1):
        seeds = leftmost[_sort_directly(reduced)]
    else:
        seeds = leftmost[suffix_array(reduced, least_bucket)]
    return _induce(text, smaller, seeds, sizes)


def _words(text: np.ndarray) -> np.ndarray:
    """The 8 bytes that follow each place of the text, zeros beyond its end; one entry more than symbols."""
    padded = np.r_[text, np.zeros(8, text.dtype)]
    return np.ndarray((len(text) + 1,), "<u8", padded, strides=(text.itemsize,))


def _substrings_differ(text: np.ndarray, leftmost: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each substring up to the next leftmost start differs from the one before it in order."""
    n, width = len(text), 8 * text.itemsize
    size = np.zeros(n, np.int32)
    size[leftmost] = np.diff(np.r_[leftmost, n])
    sizes = size[order]
    differ = sizes[1:] != sizes[:-1]
    last = np.flatnonzero(order == leftmost[-1])[0]
    differ[max(0, last - 1) : last + 1] = True
    words, active, step = _words(text), np.flatnonzero(~differ), 0
    while len(active):
        unlike = words[order[active] + step] ^ words[order[active + 1] + step]
        beyond = 64 - width * (sizes[active] + 1 - step)
        unlike <<= np.maximum(beyond, 0).astype(np.uint64)
        differ[active[unlike != 0]] = True
        active = active[(unlike == 0) & (beyond < 0)]
        step += 64 // width
    return differ


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length each suffix of a text of bytes shares with the one before it in order, by place in the text.

    Where the symbols before both suffixes agree, the value is one less than
    that of the place before, so only the other places are compared.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int32)
    text = text.astype(np.uint8, copy=False)
    previous = np.full(n, -1, np.int32)
    previous[order[1:]] = order[:-1]
    inherits = previous > 0
    inherits[0] = False
    inherits[1:] &= text[:-1] == text[previous[1:] - 1]
    own = np.flatnonzero(~inherits).astype(np.int32)
    shared = np.zeros(len(own), np.int32)
    active = np.flatnonzero(previous[own] >= 0)
    words = _words(text)
    while len(active):
        a, b = own[active] + shared[active], previous[own[active]] + shared[active]
        unlike = words[a] ^ words[b]
        low = unlike & (~unlike + np.uint64(1))
        equal = np.where(unlike == 0, 8, np.log2(np.maximum(low, 1).astype(np.float64)).astype(np.int32) // 8)
        room = n - np.maximum(a, b)
        shared[active] += np.minimum(equal, room)
        active = active[(equal == 8) & (room > 8)]
    return np.repeat(shared + own, np.diff(np.r_[own, n])) - np.arange(n, dtype=np.int32)
