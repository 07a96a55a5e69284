"""Stretches of a text that repeat the same words over and over, found as runs.

A run is a stretch of words with a smallest period that no neighbouring word extends.
Every run contains a Lyndon word as long as its period which is the longest one to start
at its place, in the usual order of words or in the reverse order. So the runs of a text
follow from the two tables of longest Lyndon words: each entry is a candidate period, and
the equal words before and after it tell how far it goes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmend.llm.batches import slices
from tabmend.llm.word_windows import numbered, repeated_windows

# A run holds its period at least so many times, and has at least so many words.
LEAST_TIMES = 4
LEAST_WORDS = 6
WINDOW_WORDS = 3

FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place.

    This is the first phase of sorting suffixes by groups. A group holds the suffixes
    that start with the same Lyndon word as far as is known; at first, the same symbol.
    Groups are finished from the greatest down. Each member of a finished group extends
    the nearest unfinished suffix to its left, which moves up into a new group, just
    above its old one. Every suffix is finished once and extends one other, so the time
    grows with the length of the text.
    """
    left, right = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
    members: list[list[int]] = []
    places: dict[int, list[int]] = {}
    for at, symbol in enumerate(symbols):
        places.setdefault(symbol, []).append(at)
    group_of = [0] * len(symbols)
    for symbol in sorted(places):
        for at in places[symbol]:
            group_of[at] = len(members)
        members.append(places[symbol])
    length, below = [1] * len(members), list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    longest = [0] * len(symbols)
    group = len(members) - 1
    while group >= 0:
        extended = []
        for at in members[group]:
            if group_of[at] != group:
                continue  # moved up earlier
            longest[at] = length[group]
            before, after = left[at], right[at]
            if after < len(symbols):
                left[after] = before
            if before >= 0:
                right[before] = after
                extended.append(before)
        moves: dict[tuple[int, int], list[int]] = {}
        for at, times in groupby(extended):
            moves.setdefault((-len(list(times)), group_of[at]), []).append(at)
        # Suffixes extended more often are greater, so they are put above the others.
        for times, old in sorted(moves):
            new, higher = len(members), above[old]
            members.append(moves[times, old])
            length.append(length[old] - times * length[group])
            below.append(old)
            above.append(higher)
            above[old] = new
            below[higher] = new
            for at in members[new]:
                group_of[at] = new
        group = below[group]
    return longest


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many first items of two arrays are equal."""
    at, size, end = 0, 16, min(len(a), len(b))
    while at < end:
        differ = a[at : min(end, at + size)] != b[at : min(end, at + size)]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, 2 * size
    return end


def _stretches(numbers: np.ndarray, times: int, words: int) -> Iterator[tuple[int, int]]:
    """Start and end of the parts that can hold runs: every window of words inside a run recurs in it."""
    recurs = min(times - 1, max(times, words) - WINDOW_WORDS + 1)
    if recurs < 2 or len(numbers) < WINDOW_WORDS:
        yield 0, len(numbers)
        return
    alive = np.concatenate(([False], repeated_windows(numbers, WINDOW_WORDS, recurs), [False]))
    edges = np.flatnonzero(alive[1:] != alive[:-1])
    yield from zip(edges[::2].tolist(), (edges[1::2] + WINDOW_WORDS - 1).tolist())


def find_runs(numbers: np.ndarray, times: int = LEAST_TIMES, words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs, sorted, in a sequence of numbers.

    Runs shorter than ``words`` or than ``times`` (2 or more) periods are left out.
    """
    found = set()
    for first, end in _stretches(numbers, times, words):
        part = numbers[first:end]
        if len(part) < words:
            continue
        for symbols in (part, -part):
            periods = np.array(lyndon_lengths(symbols.tolist()))
            places = np.flatnonzero(np.arange(len(part)) + periods < len(part))
            places = places[part[places] == part[places + periods[places]]]
            reached: dict[int, int] = {}  # per period, where its last stretch ends
            for at, period in zip(places.tolist(), periods[places].tolist()):
                if at + period < reached.get(period, 0):
                    continue
                start = at - _common(part[:at][::-1], part[: at + period][::-1])
                stop = at + period + _common(part[at:], part[at + period :])
                reached[period] = stop
                if stop - start >= max(words, times * period):
                    found.add((first + start, stop - start, period))
    return sorted(found)


def with_runs(docs: DataFrame, times: int = LEAST_TIMES, words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with a column ``repetition``: the ``runs`` of every whole text and the text ``collapsed``.

    Words are separated by ASCII white space and numbered from 0. ``collapsed`` joins by
    one space the words that stay when each run is cut back to its first period; a word
    goes if any run would drop it. NULL and empty texts have no runs and collapse to an
    empty text. A column named ``repetition`` is replaced, all others are kept.
    """

    @F.pandas_udf(FOUND)
    def search(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in series:
            rows = []
            for text in (t for texts in slices(batch) for t in texts):
                split = text.encode("utf-8", "surrogatepass").split()
                runs = find_runs(numbered(split), times, words)
                kept = np.ones(len(split), bool)
                for start, length, period in runs:
                    kept[start + period : start + length] = False
                rest = [split[i] for i in np.flatnonzero(kept)] if runs else split
                fields = [{"start": s, "length": n, "period": p} for s, n, p in runs]
                rows.append((fields, b" ".join(rest).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    return docs.drop("repetition").withColumn("repetition", search(F.col("text").cast("string")))


def longest_run(runs: Column) -> Column:
    """The run with the greatest length; of several the first, then that with the smallest period. NULL without runs."""
    key = F.transform(runs, lambda r: F.struct((-r["length"]).alias("n"), r["start"].alias("s"), r["period"].alias("p")))
    least = F.array_min(key)
    return F.when(least.isNotNull(), F.struct(least["s"].alias("start"), (-least["n"]).alias("length"), least["p"].alias("period")))
