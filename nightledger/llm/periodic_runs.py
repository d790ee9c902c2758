"""Stretches of a text in which the same words come round again and again.

A run is a stretch of words with a period: words that many places apart are the
same, at least twice round, and no neighbouring word extends it. Runs come from
generators that got stuck, from templates and from scraped tables.

Short periods are found by comparing all words with those a few places on.
Longer ones are found scale by scale with minimizers, the least of all hashes in
a window: windows one period apart in a run hold the same words, so their least
hashes stand one period apart too. Each such pair of equal minimizers is a seed
that is extended to both sides as far as the words repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from nightledger.llm.words import SPACED, Words, mix, pieces

#: Runs are at least this many words long.
LEAST_WORDS = 12
#: The window of the first scale. It finds periods from twice to four times its size, the next scale those twice as long.
FIRST_WINDOW = 8


def _stretches(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each group of consecutive numbers."""
    breaks = np.flatnonzero(np.diff(places) != 1)
    return places[np.append(0, breaks + 1)], places[np.append(breaks, len(places) - 1)]


def _short_periods(x: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    for period in range(1, min(2 * FIRST_WINDOW, len(x))):
        same = np.flatnonzero(x[period:] == x[:-period])
        if len(same):
            first, last = _stretches(same)
            size = last - first + 1 + period
            for k in np.flatnonzero(size >= max(least, 2 * period)).tolist():
                yield int(first[k]), int(first[k] + size[k]), period


def _minimizers(grams: np.ndarray, window: int) -> np.ndarray:
    """Places of the first least value of each window."""
    value, place, span = grams, np.arange(len(grams)), 1
    while span < window:
        later = value[span:] < value[:-span]
        place = np.where(later, place[span:], place[:-span])
        value = np.where(later, value[span:], value[:-span])
        span *= 2
    chosen = np.zeros(len(grams), bool)
    chosen[place] = True
    return np.flatnonzero(chosen)


def _seeds(grams: np.ndarray, window: int) -> np.ndarray:
    """(distance, place) of equal minimizers from two to four windows apart, in order.

    Occurrences at most half a window apart belong to a run of a shorter period.
    Among those only the outermost are paired with others: if two inner ones are
    a period apart, so are their neighbours, up to an end.
    """
    at = _minimizers(grams, window)
    order = np.lexsort((at, grams[at]))
    at, value = at[order], grams[at[order]]
    same = value[1:] == value[:-1]
    linked = same & (np.diff(at) <= window // 2)
    chain = np.append(0, np.cumsum(~linked))
    outer = np.flatnonzero(~(np.append(False, linked) & np.append(linked, False)))
    # Places of equal grams lie on a line of their own, far from those of others.
    line = np.append(0, np.cumsum(~same)) * (len(grams) + 4 * window) + at
    found = []
    for low, high in ((2 * window, 4 * window), (1 - 4 * window, 1 - 2 * window)):
        first, last = np.searchsorted(line, line[outer] + low), np.searchsorted(line, line[outer] + high)
        size = last - first
        one = np.repeat(outer, size)
        other = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        apart = chain[one] != chain[other]
        one, other = at[one[apart]], at[other[apart]]
        found.append(np.stack([np.abs(one - other), np.minimum(one, other)]))
    return np.unique(np.concatenate(found, axis=1), axis=1).T


def _reach(differs, limit: int) -> int:
    """How many places from 0 up to ``limit`` don't differ; ``differs(a, b)`` compares a range of them."""
    at, step = 0, 64
    while at < limit:
        other = np.flatnonzero(differs(at, min(at + step, limit)))
        if len(other):
            return at + int(other[0])
        at, step = at + step, 2 * step
    return limit


def _long_periods(x: np.ndarray, grams: np.ndarray, window: int) -> Iterator[tuple[int, int, int]]:
    done = (0, 0)
    for period, place in _seeds(grams, window).tolist():
        if done[0] == period and place < done[1]:
            continue
        later = x[period:]
        stop = place + _reach(lambda a, b: x[place + a : place + b] != later[place + a : place + b], len(later) - place)
        start = place - _reach(lambda a, b: (x[place - b : place] != later[place - b : place])[: b - a][::-1], place)
        done = (period, stop)
        if stop - start >= period:
            yield start, stop + period, period


def find_runs(x: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """(start, end, period) of all runs in a sequence of hashes, by start and period. The period is the smallest."""
    found = [*_short_periods(x, least)]
    grams = x
    for half in (1, 2, 4):
        grams = mix(grams[:-half] * np.uint64(0xA24BAED4963EE407) + grams[half:]) if len(grams) > half else grams[:0]
    window = FIRST_WINDOW
    while len(x) >= 4 * window and len(grams) >= window:
        found += _long_periods(x, grams, window)
        grams = mix(grams[:-window] * np.uint64(0xA24BAED4963EE407) + grams[window:])
        window *= 2
    # A stretch with one period also has its multiples.
    period: dict[tuple[int, int], int] = {}
    for start, end, p in found:
        period[start, end] = min(p, period.get((start, end), p))
    return np.array(sorted((start, end, p) for (start, end), p in period.items()), np.int64).reshape(-1, 3)


def _repeats(hashes: np.ndarray, text_of: np.ndarray, count: np.ndarray, least: int) -> np.ndarray:
    """Numbers of the texts that may hold runs: those where some words at a short distance, or some eight words, repeat."""
    size = FIRST_WINDOW
    may = np.zeros(len(count), bool)
    for period in range(1, min(2 * size, len(hashes))):
        same = (hashes[period:] == hashes[:-period]) & (text_of[period:] == text_of[:-period])
        places = np.flatnonzero(same)
        if len(places):
            first, last = _stretches(places)
            may[text_of[first[last - first + 1 >= max(least - period, period)]]] = True
    grams = hashes ^ mix(text_of.astype(np.uint64) + np.uint64(1))
    for half in (1, 2, 4):
        grams = mix(grams[:-half] * np.uint64(0xA24BAED4963EE407) + grams[half:]) if len(grams) > half else grams[:0]
    order = np.argsort(grams)
    may[text_of[order[1:][grams[order[1:]] == grams[order[:-1]]]]] = True
    return np.flatnonzero(may & (count >= least))


def mark_runs(docs: DataFrame, column: str = "text", runs: str = "runs", collapsed: str = "collapsed", least: int = LEAST_WORDS) -> DataFrame:
    """The table with the runs of each text, and the text without the repeats.

    Words stand between white space and are numbered from 0. ``runs`` holds
    (start, length, period) of each run, by start and period. ``collapsed`` is
    the text's words with single spaces, without those that any run holds after
    its first period. A null or empty text has no runs and an empty second text.
    The new columns must not have names in use.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    schema = docs.select("*").schema.add(runs, DataType.fromDDL("array<struct<start: bigint, length: bigint, period: bigint>>")).add(collapsed, "string")
    position = docs.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.rename_columns([str(k) for k in range(batch.num_columns)]), str(position)):
                texts = piece.column(position)
                words = Words(texts, SPACED)
                hashes = words.hashes()
                found: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
                shorter = [b" ".join((x or b"").split()) for x in texts.cast(pa.binary()).to_pylist()]
                for k in _repeats(hashes, words.text_of, words.count, least).tolist():
                    stays = np.ones(words.count[k], bool)
                    for start, end, period in find_runs(hashes[words.first[k] : words.first[k + 1]], least).tolist():
                        found[k].append({"start": start, "length": end - start, "period": period})
                        stays[start + period : end] = False
                    if found[k]:
                        parts = shorter[k].split(b" ")
                        shorter[k] = b" ".join([parts[i] for i in np.flatnonzero(stays).tolist()])
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(found, kind), pa.array(shorter, pa.binary()).cast(pa.string())], schema.fieldNames())

    return docs.mapInArrow(run, schema)
