"""Suffix arrays by induced sorting, vectorised over buckets."""

from __future__ import annotations

import numpy as np

from shopmetrics.llm import text_arrays as ta


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last symbol is the smallest."""
    change = np.flatnonzero(np.diff(text))
    rising = text[change + 1] > text[change]
    return np.r_[rising[np.searchsorted(change, np.arange(len(text) - 1))], True]


def _induce(text: np.ndarray, small: np.ndarray, sorted_starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the sorted ones that start a smaller run.

    Each bucket holds the suffixes of one first symbol. Going up the buckets,
    every suffix places the larger suffix just before it at the next free place;
    going down, the smaller ones are placed from the end. A bucket is worked off
    in waves, as it can add to itself.
    """
    order = np.full(len(text), -1, np.int64)
    symbols = len(bounds) - 1
    seeds = np.searchsorted(text[sorted_starts], np.arange(symbols + 1))

    def place(batch: np.ndarray, free: np.ndarray, up: bool) -> None:
        before = batch[batch > 0] - 1
        before = before[small[before] != up]
        if not len(before):
            return
        symbol = text[before]
        by_symbol = np.argsort(symbol, kind="stable")
        before, symbol = before[by_symbol], symbol[by_symbol]
        first = np.flatnonzero(np.r_[True, symbol[1:] != symbol[:-1]])
        count = np.diff(np.r_[first, len(symbol)])
        rank = np.arange(len(symbol)) - np.repeat(first, count)
        order[free[symbol] + rank if up else free[symbol] - 1 - rank] = before
        free[symbol[first]] += count if up else -count

    free = bounds[:-1].copy()
    for symbol in range(symbols):
        done = bounds[symbol]
        while done < free[symbol]:
            batch, done = order[done:free[symbol]], free[symbol]
            place(batch, free, True)
        place(sorted_starts[seeds[symbol]:seeds[symbol + 1]], free, True)
    larger_end, free = free, bounds[1:].copy()
    for symbol in range(symbols - 1, -1, -1):
        done = bounds[symbol + 1]
        while free[symbol] < done:
            batch, done = order[free[symbol]:done][::-1], free[symbol]
            place(batch, free, False)
        place(order[bounds[symbol]:larger_end[symbol]][::-1], free, False)
    order[0] = len(text) - 1
    return order


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``data`` (bytes), sorted.

    Suffixes that begin a run smaller than what precedes it ("leftmost smaller")
    are sorted first: their substrings up to the next such start by induction,
    then, by doubling the number of substrings compared, the suffixes
    themselves. One more induction sorts the rest.
    """
    text = np.r_[data.astype(np.int16) + 1, np.int16(0)]
    bounds = np.r_[0, np.cumsum(np.bincount(text, minlength=257))]
    small = _smaller_than_next(text)
    starts = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    by_symbol = starts[np.argsort(text[starts], kind="stable")]
    order = _induce(text, small, by_symbol, bounds)
    leftmost = np.zeros(len(text), bool)
    leftmost[starts] = True
    order = order[leftmost[order]]
    place = np.zeros(len(text), np.int64)
    place[starts] = np.arange(len(starts))
    ends = np.minimum(np.r_[starts[1:], len(text) - 1] + 1, len(text))
    substring = ta.span_hashes(text, starts, ends, ta.BYTE_BASE)[place[order]]
    rank = np.empty(len(starts), np.int64)
    rank[place[order]] = np.cumsum(np.r_[False, substring[1:] != substring[:-1]])
    reach = 1
    while rank.max(initial=0) + 1 < len(rank):
        key = rank * (len(rank) + 1)
        key[:-reach] += rank[reach:] + 1
        by_key = np.argsort(key, kind="stable")
        rank[by_key] = np.cumsum(np.r_[False, np.diff(key[by_key]) != 0])
        reach *= 2
    return _induce(text, small, starts[np.argsort(rank, kind="stable")], bounds)[1:]


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Permuted common prefixes: for each place in the text, the length that its
    suffix shares with the one sorted just before it, up to ``depth`` bytes.

    Moving one byte on in the text shortens this length by one at most, so most
    places start from the length found at an earlier one.
    """
    count, step = len(data), 16
    padded = np.r_[data, np.zeros(depth + step + 8, np.uint8)]
    eight = np.ndarray(count + depth + step + 1, "<u8", padded.data, strides=(1,))
    before = np.full(count, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(count, np.int64)

    def extend(places: np.ndarray, length: np.ndarray, limit: int) -> None:
        places, length = places[before[places] >= 0], length[before[places] >= 0]
        while len(places):
            differ = eight[places + length] ^ eight[before[places] + length]
            low = differ & (~differ + np.uint64(1))
            same = np.where(differ == 0, 8, np.log2(np.maximum(low, 1).astype(np.float64)).astype(np.int64) >> 3)
            length = np.minimum(length + same, limit)
            shared[places] = length
            on = (differ == 0) & (length < limit)
            places, length = places[on], length[on]

    marks = np.arange(0, count, step)
    extend(marks, np.zeros(len(marks), np.int64), depth + step)
    for ahead in range(1, step):
        places = marks[marks + ahead < count] + ahead
        extend(places, np.maximum(shared[places - ahead] - ahead, 0), depth + step)
    rest = count - np.arange(count)
    return np.minimum(shared, np.minimum(depth, np.minimum(rest, np.where(before >= 0, count - before, 0))))


def repeated_places(data: np.ndarray, length: int) -> np.ndarray:
    """Whether the string of ``length`` bytes at each place occurs at another place too."""
    found = np.zeros(len(data), bool)
    if len(data) > length:
        order = suffix_array(data)
        shared = common_prefixes(data, order, length)
        again = shared[order] >= length
        found[order[again]] = True
        found[order[np.flatnonzero(again) - 1]] = True
    return found
