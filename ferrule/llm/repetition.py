"""Periodic runs of words: stretches that repeat the same words three times or more.

The word ids of a batch of texts are compressed to a grammar by replacing
repeated pairs (Re-Pair).  A run lies across the border inside the smallest
grammar symbol that holds it, so runs are sought once for each symbol, there
only, and carried over to all places where the symbol stands.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 8         # a run of 24 words or more repeats each window of 8 of its words
MIN_WORDS = 24
MIN_PERIODS = 3
BATCH_WORDS = 400_000

RUN = T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])
RESULT = T.StructType([T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])


def _spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``first[i], first[i] + 1, ...``, ``count[i]`` of them for each ``i``, and the ``i`` of each."""
    owner = np.repeat(np.arange(len(first)), count)
    return np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + first[owner], owner


def _numbered(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


class Grammar:
    """Symbols of a text in several parts, each the join of two earlier ones.

    ``start``, ``middle`` and ``end`` give the first place of each symbol;
    ``places`` lists all places, sorted by symbol.
    """

    def __init__(self, words: np.ndarray, part: np.ndarray):
        symbol, start, part = _numbered(words), np.arange(len(words)), part.copy()
        end = start + 1
        known, nodes = int(symbol.max(initial=0)) + 1, []

        def join(at: np.ndarray, names: np.ndarray) -> None:
            """Replace the symbols at ``at`` and behind them by one with the given name."""
            nonlocal symbol, start, end, part
            nodes.append((names, start[at], end[at], end[at + 1]))
            symbol[at], end[at] = names, end[at + 1]
            keep = np.ones(len(symbol), dtype=bool)
            keep[at + 1] = False
            symbol, start, end, part = symbol[keep], start[keep], end[keep], part[keep]

        while len(symbol) > 1:  # repeated pairs; where pairs overlap, the more frequent one goes first
            inside = part[:-1] == part[1:]
            pair = np.where(inside, symbol[:-1] * known + symbol[1:], -1)
            kinds, kind, count = np.unique(pair, return_inverse=True, return_counts=True)
            count[kinds < 0] = 0
            order = np.empty(len(kinds), dtype=np.int64)
            order[np.lexsort((kinds, count))] = np.arange(1, len(kinds) + 1)
            weight = np.where(count[kind] > 1, order[kind], 0)
            around = np.concatenate([[0], weight, [0]])
            top = (weight > 0) & (weight >= around[:-2]) & (weight >= around[2:])
            index = np.arange(len(top))
            run_start = np.maximum.accumulate(np.where(top & ~np.append(False, top[:-1]), index, 0))
            at = np.flatnonzero(top & ((index - run_start) % 2 == 0))
            if not len(at):
                break
            names = _numbered(kind[at])
            join(at, known + names)
            known += int(names.max()) + 1
        while True:  # what is left of each part, joined two by two
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else part
            index = np.arange(len(part)) - np.repeat(first, np.diff(np.append(first, len(part))))
            at = np.flatnonzero((index[:-1] % 2 == 0) & (part[:-1] == part[1:]))
            if not len(at):
                break
            join(at, known + np.arange(len(at)))
            known += len(at)
        name, start, middle, end = (np.concatenate([n[i] for n in nodes] or [np.zeros(0, dtype=np.int64)]) for i in range(4))
        by_name = np.lexsort((start, name))
        self.places = start[by_name]
        self.first_place = np.flatnonzero(np.diff(name[by_name], prepend=-1))
        self.n_places = np.diff(np.append(self.first_place, len(name)))
        first = by_name[self.first_place]
        self.start, self.middle, self.end = start[first], middle[first], end[first]


class EqualStretches:
    """How far two places of a text agree, by exact names of all windows of 1, 2, 4, ... words."""

    def __init__(self, words: np.ndarray, longest: int):
        self.names = [_numbered(words)]
        while 2 << (len(self.names) - 1) <= longest:
            half, last = 1 << (len(self.names) - 1), self.names[-1]
            self.names.append(_numbered(last[:-half] * len(words) + last[half:]))

    def forward(self, a: np.ndarray, b: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Words that agree from ``a`` and from ``b > a`` on, before ``end``."""
        length = np.zeros(len(a), dtype=np.int64)
        for power in reversed(range(len(self.names))):
            names, step = self.names[power], 1 << power
            fits = b + length + step <= end
            last = len(names) - 1
            length += step * (fits & (names[np.minimum(a + length, last)] == names[np.minimum(b + length, last)]))
        return length

    def backward(self, a: np.ndarray, b: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Words that agree before ``a`` and before ``b > a``, not before ``start``."""
        length = np.zeros(len(a), dtype=np.int64)
        for power in reversed(range(len(self.names))):
            names, step = self.names[power], 1 << power
            fits = a - length - step >= start
            at_a, at_b = np.maximum(a - length - step, 0), np.maximum(b - length - step, 0)
            last = len(names) - 1
            length += step * (fits & (names[np.minimum(at_a, last)] == names[np.minimum(at_b, last)]))
        return length


def _runs_across(grammar: Grammar, words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Symbol, start, end and period of the runs over the border inside each symbol, within its first place.

    One of the two windows of 8 words beside the border lies in the run, and
    the run repeats it one period before or after.  So the periods to try are
    the distances to the same window, up to a third of the symbol's length.
    """
    size = grammar.end - grammar.start
    long = np.flatnonzero(size >= MIN_WORDS)
    equal = EqualStretches(words, int(size.max(initial=WINDOW)))
    window = equal.names[WINDOW.bit_length() - 1]
    by_window = np.lexsort((np.arange(len(window)), window))
    key = window[by_window] * len(words) + by_window
    found = []
    for at in np.array_split(long, 1 + len(long) // 20_000):
        start, middle, end = grammar.start[at], grammar.middle[at], grammar.end[at]
        reach = (end - start) // MIN_PERIODS
        tried = []
        for anchor in (middle, middle - WINDOW):
            use = np.flatnonzero((anchor >= start) & (anchor + WINDOW <= end))
            a = anchor[use]
            base = window[a] * len(words)
            low = np.searchsorted(key, base + np.maximum(a - reach[use], start[use]))
            high = np.searchsorted(key, base + np.minimum(a + reach[use], end[use] - WINDOW), side="right")
            places, owner = _spread(low, high - low)
            tried.append(use[owner] * len(words) + np.abs(by_window[places] - a[owner]))
        symbol, period = np.divmod(np.unique(np.concatenate(tried)), len(words))
        symbol, period = symbol[period > 0], period[period > 0]
        # Agreement of words one period apart: those at the border with later ones, then with earlier ones.
        for shift in (0, 1):
            left, border, right = start[symbol], middle[symbol] - shift * period, end[symbol]
            use = np.flatnonzero((border >= left) & (border + period <= right))
            a, b = border[use], border[use] + period[use]
            first, last = a - equal.backward(a, b, left[use]), b + equal.forward(a, b, right[use])
            run = ((last - first >= np.maximum(MIN_WORDS, MIN_PERIODS * period[use]))
                   & (first < middle[symbol[use]]) & (last > middle[symbol[use]]))
            found.append((at[symbol[use[run]]], first[run], last[run], period[use[run]]))
    symbol, first, last, period = (np.concatenate([f[i] for f in found]) for i in range(4))
    # The same stretch also repeats after two periods and more.
    order = np.lexsort((period, last, first, symbol))
    new = (np.diff(symbol[order], prepend=-1) != 0) | (np.diff(first[order], prepend=-1) != 0) | (np.diff(last[order], prepend=-1) != 0)
    order = order[new]
    return symbol[order], first[order], last[order], period[order]


def periodic_runs(words: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run within a part, by start and period.

    ``part`` numbers the parts in ascending order.
    """
    if len(words) < MIN_WORDS:
        return (np.zeros(0, dtype=np.int64),) * 3
    grammar = Grammar(words, part)
    symbol, first, last, period = _runs_across(grammar, words)
    place, owner = _spread(grammar.first_place[symbol], grammar.n_places[symbol])
    shift = grammar.places[place] - grammar.start[symbol[owner]]
    first, last, period = first[owner] + shift, last[owner] + shift, period[owner]
    # Symbols cut runs that go on beside them; the whole run was found in a larger symbol.
    order = np.lexsort((-last, first, period))
    first, last, period = first[order], last[order], period[order]
    reach = last + period * (len(words) + 1)  # starts anew with each period
    whole = reach > np.append(-1, np.maximum.accumulate(reach)[:-1])[:len(reach)]
    first, last, period = first[whole], last[whole], period[whole]
    order = np.lexsort((period, first))
    return first[order], last[order], period[order]


def _repeating(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window of 8 words that its text holds twice; no other word can be in a run."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return np.zeros(len(words), dtype=bool)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    code = text[:n].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for i in range(WINDOW):  # equal windows have equal codes; others that do only cost time
        code = code * np.uint64(0xBF58476D1CE4E5B9) + mixed[i:i + n]
    ordered = np.sort(code)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(words), dtype=bool)
    found = twice[np.minimum(np.searchsorted(twice, code), len(twice) - 1)] == code
    found &= text[:n] == text[WINDOW - 1:]
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    edge[:n] += found
    edge[WINDOW:] -= found
    return np.cumsum(edge)[:-1] > 0


def collapse_batch(texts: list[bytes]) -> list[tuple[list[tuple[int, int, int]], str]]:
    """The runs of each text, and its words without the repeats."""
    split = [t.split() for t in texts]
    sizes = np.array([len(w) for w in split], dtype=np.int64)
    ids: dict[bytes, int] = defaultdict(lambda: len(ids))
    words = np.fromiter(map(ids.__getitem__, chain.from_iterable(split)), dtype=np.int64, count=int(sizes.sum()))
    text = np.repeat(np.arange(len(texts)), sizes)
    kept = np.flatnonzero(_repeating(words, text))
    part = np.cumsum((np.diff(kept, prepend=-2) != 1) | (np.diff(text[kept], prepend=-1) != 0))
    start, end, period = periodic_runs(words[kept], part)
    start, end = kept[start], kept[end - 1] + 1
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edge, start + period, 1)
    np.add.at(edge, end, -1)
    stays = np.cumsum(edge)[:-1] == 0
    before = np.cumsum(sizes) - sizes
    runs: list[list] = [[] for _ in texts]
    for owner, s, e, p in zip(text[start].tolist(), start.tolist(), end.tolist(), period.tolist()):
        runs[owner].append((s - int(before[owner]), e - s, p))
    result = []
    for found, text_words, at in zip(runs, split, before.tolist()):
        if found:
            text_words = [text_words[i] for i in np.flatnonzero(stays[at:at + len(text_words)])]
        result.append((found, b" ".join(text_words).decode()))
    return result


@F.pandas_udf(RESULT)
def _collapse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows, held, size = [], [], 0
        for text in batch:
            held.append((text or "").encode())
            size += len(held[-1]) // 5
            if size >= BATCH_WORDS:
                rows += collapse_batch(held)
                held, size = [], 0
        rows += collapse_batch(held)
        yield pd.DataFrame({"runs": [[dict(zip(RUN.names, run)) for run in found] for found, _ in rows],
                            "collapsed": [text for _, text in rows]})


def collapse_repetition(text: Column | str) -> Column:
    """``runs`` and ``collapsed`` of each whole text.

    Words are separated by ASCII white space and numbered from 0.  A run is a
    longest stretch of 24 words or more in which each word equals the one
    ``period`` words before, three periods long or longer; ``period`` is the
    smallest such number.  ``collapsed`` has one space between words and keeps
    only the first period of each run.  A null or empty text has no runs and an
    empty ``collapsed``.
    """
    return _collapse(text)


def strongest_run(runs: Column | str) -> Column:
    """The run with the most periods; of equal ones the first, then that with the smallest period; null if none."""
    def better(a: Column, b: Column) -> Column:
        return F.when(a.isNull() | (b["length"] * a["period"] > a["length"] * b["period"]), b).otherwise(a)

    return F.reduce(runs, F.lit(None).cast(RUN), better)
