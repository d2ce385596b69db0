"""Passages that repeat themselves, such as loops of a generator or padded pages.

A run is a stretch of words in which words ``period`` places apart are the same,
repeated twice at least. Runs are found on a grammar of the words: Re-Pair
replaces frequent neighbours by a new symbol until nothing repeats, and every
run crosses the boundary between the two halves of some symbol. Each symbol is
searched once, in one of its places, and its runs are carried over to all
others, so a passage that occurs often is searched only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm import text_arrays as ta

MIN_WORDS = 12
BLOCK = 1 << 20
RUN_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"

_PRIMES = (2147483647, 2147483629)
_BASES = (1103515245, 1566083941)


class _Hashes:
    """Hashes of all stretches of ``codes``, modulo two primes."""

    def __init__(self, codes: np.ndarray):
        self.tables = []
        for prime, base in zip(_PRIMES, _BASES):
            powers = np.ones(1, np.int64)
            while len(powers) <= len(codes):
                powers = np.concatenate([powers, powers * pow(base, len(powers), prime) % prime])
            sums = np.zeros(len(codes) + 1, np.int64)
            np.cumsum((codes + 1) % prime * powers[:len(codes)] % prime, out=sums[1:])
            self.tables.append((prime, powers, sums % prime))

    def equal(self, place: np.ndarray, shift: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the stretches at ``place`` and ``place + shift`` are the same."""
        same = np.ones(len(place), bool)
        for prime, powers, sums in self.tables:
            here = (sums[place + length] - sums[place]) % prime * powers[shift] % prime
            same &= here == (sums[place + shift + length] - sums[place + shift]) % prime
        return same


def _distinct(rows: np.ndarray) -> np.ndarray:
    """The different rows, in order of their first column, then the next."""
    rows = rows[np.lexsort(rows.T[::-1])]
    return rows[np.r_[True, (rows[1:] != rows[:-1]).any(axis=1)]] if len(rows) else rows


def _reach(hashes: _Hashes, place: np.ndarray, shift: np.ndarray, limit: np.ndarray, ahead: bool) -> np.ndarray:
    """How many words from ``place`` on, or before it, equal those ``shift`` places later."""
    found = np.zeros(len(place), np.int64)
    step = 1 << int(limit.max(initial=0)).bit_length()
    while step := step >> 1:
        fits = np.flatnonzero(found + step <= limit)
        start = place[fits] + found[fits] if ahead else place[fits] - found[fits] - step
        found[fits[hashes.equal(start, shift[fits], step)]] += step
    return found


def pair_rules(codes: np.ndarray, stretch: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Re-Pair in rounds: the places that each round replaces, as (rule, start, middle, end).

    ``stretch`` numbers the stretch that each code belongs to; pairs don't cross
    stretches. A round replaces every repeated pair that is more frequent than
    those it overlaps. When hardly any pair repeats, neighbours are joined two by
    two instead, until each stretch is one symbol.
    """
    symbols, start = codes.astype(np.int64), np.arange(len(codes))
    end, unused = start + 1, int(codes.max(initial=0)) + 1
    while True:
        places = np.flatnonzero(stretch[1:] == stretch[:-1])
        if not len(places):
            return
        _, kind, count = np.unique(symbols[places] * unused + symbols[places + 1], return_inverse=True, return_counts=True)
        rank = np.full(len(symbols) + 1, -1)
        rank[places + 1] = np.where(count[kind] > 1, count[kind] * len(count) + kind, -1)
        before, own, after = rank[:-2], rank[1:-1], rank[2:]
        streak = np.maximum.accumulate(np.where(own != before, np.arange(len(own)), 0))
        chosen = (own >= 0) & ((np.arange(len(own)) - streak) % 2 == 0) & (before <= own) & (after <= own)
        if 16 * chosen.sum() < len(symbols):
            first = np.searchsorted(stretch, stretch[:-1])
            chosen = (stretch[1:] == stretch[:-1]) & ((np.arange(len(own)) - first) % 2 == 0)
        chosen = np.flatnonzero(chosen)
        _, rule = np.unique(kind[np.searchsorted(places, chosen)], return_inverse=True)
        yield rule, start[chosen], end[chosen], end[chosen + 1]
        symbols[chosen] = unused + rule
        unused += int(rule.max()) + 1
        end[chosen] = end[chosen + 1]
        kept = np.ones(len(symbols), bool)
        kept[chosen + 1] = False
        symbols, start, end, stretch = symbols[kept], start[kept], end[kept], stretch[kept]


def _crossing(codes: np.ndarray, hashes: _Hashes, low: np.ndarray, middle: np.ndarray, high: np.ndarray,
              min_words: int) -> np.ndarray:
    """Runs inside [low, high) that cross ``middle``, as rows (rule, start, end, period)."""
    periods = (high - low) // 2
    upto = np.cumsum(periods)
    found = [np.empty((0, 4), np.int64)]
    for first in range(0, int(upto[-1]) if len(upto) else 0, BLOCK):
        flat = np.arange(first, min(first + BLOCK, int(upto[-1])))
        rule = np.searchsorted(upto, flat, side="right")
        period = flat - (upto - periods)[rule] + 1
        for place in (middle[rule] - 1, middle[rule] - period):
            inside = np.flatnonzero((place >= low[rule]) & (place + period < high[rule]))
            inside = inside[codes[place[inside]] == codes[place[inside] + period[inside]]]
            r, at, q = rule[inside], place[inside], period[inside]
            start = at - _reach(hashes, at, q, at - low[r], ahead=False)
            end = at + q + _reach(hashes, at, q, high[r] - q - at, ahead=True)
            long = end - start >= np.maximum(min_words, 2 * q)
            found.append(np.stack([r, start, end, q], axis=1)[long])
    return _distinct(np.concatenate(found))


def find_runs(codes: np.ndarray, stretch: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs of ``codes`` as rows (start, end, period), by start and period."""
    hashes = _Hashes(codes)
    found = [np.empty((0, 3), np.int64)]
    for rule, start, middle, end in pair_rules(codes, stretch):
        long = end - start >= min_words
        rule, start, middle, end = rule[long], start[long], middle[long], end[long]
        order = np.argsort(rule, kind="stable")
        rules, first, places = np.unique(rule[order], return_index=True, return_counts=True)
        shown = order[first]
        runs = _crossing(codes, hashes, start[shown], middle[shown], end[shown], min_words)
        times = places[runs[:, 0]]
        run = np.repeat(np.arange(len(runs)), times)
        nth = np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times)
        moved = start[order[first[runs[run, 0]] + nth]] - start[shown[runs[run, 0]]]
        found.append(np.stack([runs[run, 1] + moved, runs[run, 2] + moved, runs[run, 3]], axis=1))
    runs = _distinct(np.concatenate(found))
    # A symbol sees only its own part of a longer run; the whole one was found at a larger symbol.
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reach = runs[:, 2] * (len(codes) + 1) + runs[:, 1]
    whole = np.ones(len(runs), bool)
    whole[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    # The same stretch also repeats at multiples of its smallest period.
    runs = runs[whole]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeated_words(words: np.ndarray, rows: np.ndarray, gram: int) -> np.ndarray:
    """Marks words covered by ``gram`` words that occur twice in their text; no run has others."""
    first = ta.gram_starts(rows, gram)
    marks = np.zeros(len(words) + 1, np.int64)
    if len(first):
        hashes = ta.span_hashes(words, first, first + gram, ta.WORD_BASE) ^ ta.mix(ta.row_of(rows, first).astype(np.uint64))
        order = np.argsort(hashes)
        same = hashes[order][1:] == hashes[order][:-1]
        again = first[np.unique(np.concatenate([order[1:][same], order[:-1][same]]))]
        marks[again] += 1
        marks[again + gram] -= 1
    return np.cumsum(marks)[:-1] > 0


def _text_runs(min_words: int):
    def search(batches):
        for batch in ta.slices(batches, "text"):
            data, offsets = ta.text_bytes(batch["text"])
            starts, ends, rows = ta.word_spans(data, offsets)
            marked = _repeated_words(ta.word_hashes(data, starts, ends), rows, min_words // 2)
            places = np.flatnonzero(marked)
            row = ta.row_of(rows, places)
            raw, known = data.tobytes(), {}
            codes = np.array([known.setdefault(raw[s:e], len(known)) for s, e in
                              zip(starts[places].tolist(), ends[places].tolist())], np.int64)
            gaps = (np.diff(places, prepend=-2) != 1) | (np.diff(row, prepend=-1) != 0)
            runs = find_runs(codes, np.cumsum(gaps), min_words)
            owner, begin = row[runs[:, 0]], places[runs[:, 0]]
            length, period = runs[:, 1] - runs[:, 0], runs[:, 2]

            dropped = np.zeros(len(starts) + 1, np.int64)
            np.add.at(dropped, begin + period, 1)
            np.add.at(dropped, begin + length, -1)
            kept = np.cumsum(dropped)[:-1] == 0
            texts = _joined_words(data, starts[kept], ends[kept], np.r_[0, np.cumsum(kept)][rows])
            bounds = np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(
                [pa.array(begin - rows[owner]), pa.array(length), pa.array(period)], ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(np.diff(rows).astype(np.int64)), lists, texts],
                                             ["row", "n_words", "runs", "collapsed"])

    return search


def _joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> pa.Array:
    """The given words of each row, joined by one space."""
    last = np.zeros(len(starts), bool)
    last[rows[1:][np.diff(rows) > 0] - 1] = True
    spaced = np.append(data, np.uint8(0x20))
    spaced[ends[~last]] = 0x20
    marks = np.zeros(len(spaced) + 1, np.int8)
    marks[starts] += 1
    np.add.at(marks, ends + ~last, -1)
    sizes = np.r_[0, np.cumsum(ends - starts + ~last)]
    text = spaced[np.cumsum(marks[:-1], dtype=np.int8) > 0]
    return pa.Array.from_buffers(pa.large_string(), len(rows) - 1, [
        None, pa.py_buffer(sizes[rows].astype(np.int64)), pa.py_buffer(text)]).cast(pa.string())


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of every text, and the text with each run cut to its first period.

    ``docs`` has a column ``text``. Returns ``row`` (the columns of ``docs``),
    ``n_words``, ``runs`` (start, length and smallest period, counted in words
    from 0, by start and period) and ``collapsed`` (the remaining words joined by
    one space). Words are runs without ASCII white space, compared as they are.
    A run has ``min_words`` words (an even number) and two periods at least and
    can't be extended by a neighbouring word. Runs may overlap; a word goes if
    any run holds it after that run's first period. Null, empty and blank texts
    have no words and no runs; repeated rows are treated alike.

    Every text is searched whole in the task that reads it. Only words in
    repeated passages enter the grammar; memory is about 100 bytes for each byte
    of the longest text.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_text_runs(min_words), (
        f"row {rows.schema['row'].dataType.simpleString()}, n_words bigint, runs {RUN_TYPE}, collapsed string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The runs of each document in figures: their number, the longest one, and checksums.

    The longest run is that with the smallest start, then period, among equals;
    its four columns are null where a document has none.
    """
    longest = F.reduce("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), lambda best, run: F.when(
        best.isNull() | (run["length"] > best["length"]), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return (periodic_runs(docs).withColumn("longest", longest).select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"), "n_words"))
