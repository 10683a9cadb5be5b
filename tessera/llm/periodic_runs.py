"""Finding stretches of text that repeat themselves, word for word, with some period.

Generated and scraped text gets stuck in loops: the same phrase over and over.
A run is a stretch whose words equal those a period earlier and that cannot be
made longer. They are found by internal pattern matching:

* A suffix array holds every place of a text in the order of what follows it,
  so the places where a block of words occurs lie side by side in it.
* The text is cut into blocks of 2, 4, 8, ... words. A run of at least four
  periods holds a whole block that is longer than its period, by at most two
  times, and occurs again one period before or after.
* A wavelet tree over the suffix array finds these next occurrences. Those
  within a block's length form a progression, so the nearest gives the period.
* Each candidate is extended in both directions as far as it goes.

The work grows almost in proportion to the text, however repetitive it is.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS_AT_ONCE = 1 << 18
# The blocks are chosen so that no run of this many periods is missed.
LEAST_PERIODS = 4
LEAST_WORDS = 6

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


class WaveletTree:
    """Order statistics over any slice of an array of whole numbers below 2 ** bits.

    One row per bit, the highest first. ``zeros[at]`` counts the numbers before
    ``at`` that lack the bit; those come first in the next row.
    """

    def __init__(self, values: np.ndarray, bits: int) -> None:
        self.rows = []
        for bit in range(bits - 1, -1, -1):
            lacking = (values >> bit) & 1 == 0
            zeros = np.zeros(len(values) + 1, dtype="int32")
            np.cumsum(lacking, out=zeros[1:])
            self.rows.append((bit, zeros))
            values = np.concatenate([values[lacking], values[~lacking]])

    def count_below(self, start: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many numbers of each slice are below its limit."""
        below = np.zeros(len(start), dtype="int64")
        for bit, zeros in self.rows:
            first, last = zeros[start], zeros[end]
            has = (limit >> bit) & 1 == 1
            below += np.where(has, last - first, 0)
            start = np.where(has, zeros[-1] + start - first, first)
            end = np.where(has, zeros[-1] + end - last, last)
        return below

    def in_order(self, start: np.ndarray, end: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The number at a place (from 0) of each slice in ascending order."""
        found = np.zeros(len(start), dtype="int64")
        for bit, zeros in self.rows:
            first, last = zeros[start], zeros[end]
            has = place >= last - first
            found |= has.astype("int64") << bit
            place = np.where(has, place - (last - first), place)
            start = np.where(has, zeros[-1] + start - first, first)
            end = np.where(has, zeros[-1] + end - last, last)
        return found


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """The suffix array, and for 2, 4, 8, ... words the blocks that occur more than once.

    A block is given by its place and the start and end of its occurrences in
    the suffix array. Suffixes are sorted by their first word, and then by twice
    as many words each time; only those that are still equal take part.
    """
    size = len(words)
    order = np.argsort(words, kind="stable")
    new = np.r_[True, np.diff(words[order]) != 0]
    slots = np.arange(size)
    rank = np.empty(size + 1, dtype="int64")
    rank[-1] = -1
    rank[order] = np.maximum.accumulate(np.where(new, slots, 0))
    levels, length = [], 1
    while True:
        # Slots whose group, the suffixes with equal beginnings, has more than one member.
        ends = np.r_[new[1:], True]
        open_slots = np.flatnonzero(~(new & ends)) if length == 1 else slots[~(new & ends)]
        if not len(open_slots):
            return order, levels
        places = order[open_slots]
        key = rank[places] * (size + 1) + rank[np.minimum(places + length, size)] + 1
        turn = np.argsort(key, kind="stable")
        places, key = places[turn], key[turn]
        order[open_slots] = places
        new, slots = np.r_[True, np.diff(key) != 0], open_slots
        starts = np.flatnonzero(new)
        sizes = np.diff(np.r_[starts, len(slots)])
        group_start = np.repeat(slots[starts], sizes)
        rank[places] = group_start
        length *= 2
        block = (places % length == 0) & (np.repeat(sizes, sizes) > 1)
        levels.append((places[block], group_start[block], (group_start + np.repeat(sizes, sizes))[block]))


def candidates(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """(place, period) of blocks that occur again at a distance between half their length and their length."""
    order, levels = sorted_suffixes(words)
    if not levels or not len(levels[0][0]):
        return
    tree = WaveletTree(order, len(words).bit_length())
    for level, (place, start, end) in enumerate(levels, start=1):
        rank = tree.count_below(start, end, place)
        for step in (-1, 1):
            there = (rank + step >= 0) & (rank + step < end - start)
            other = tree.in_order(start[there], end[there], rank[there] + step)
            distance = np.abs(other - place[there])
            near = (distance >= 1 << (level - 1)) & (distance < 1 << level)
            earlier = np.minimum(other, place[there])[near]
            at = np.argsort(earlier)
            yield from zip(earlier[at].tolist(), distance[near][at].tolist(), strict=True)


def agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many values two arrays have in common from their start."""
    size = min(len(left), len(right))
    at, step = 0, 32
    while at < size:
        end = min(size, at + step)
        differs = left[at:end] != right[at:end]
        if differs.any():
            return at + int(differs.argmax())
        at, step = end, step * 2
    return size


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least 6 words and 4 periods, by start, then period."""
    found = set()
    latest: dict[int, tuple[int, int]] = {}
    for place, period in candidates(words):
        start, end = latest.get(period, (0, 0))
        if start <= place and place + period < end:
            continue
        start = place - agreement(words[:place][::-1], words[: place + period][::-1])
        end = place + period + agreement(words[place:], words[place + period :])
        latest[period] = start, end
        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
            found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def runs_in_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words."""
    number: dict[bytes, int] = defaultdict(lambda: len(number))
    sizes = np.array([len(text) for text in texts], dtype="int64")
    words = np.fromiter((number[word] for text in texts for word in text), dtype="int64", count=sizes.sum())
    # Words of different texts never count as equal, so no run crosses from one to the next.
    words += np.repeat(np.arange(len(texts)), sizes) * len(number)
    starts = np.cumsum(sizes) - sizes
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in runs_of(words) if len(words) else []:
        text = int(np.searchsorted(starts, start, side="right")) - 1
        runs[text].append((start - int(starts[text]), length, period))
    return runs


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words, joined by one space, without what any run repeats after its first period."""
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = list(compress(words, kept))
    return b" ".join(words).decode("utf-8", "surrogatepass")


def repeated_runs(text: str | Column) -> Column:
    """struct(runs, collapsed) of a text column.

    ``runs`` lists (start, length, period), in words from 0, of every stretch of
    at least 6 words and 4 periods that equals itself shifted by its smallest
    period and that no neighbouring word extends; ordered by start, then period.
    ``collapsed`` is the text with only the first period of each run left and one
    space between words. Words are parted by the space and the controls 9 to 13.
    A null or empty text has no run and collapses to an empty text.
    """

    @F.arrow_udf(RESULT)
    def find(texts: pa.Array) -> pa.Array:
        runs: list[list[dict]] = []
        shorter: list[str] = []

        def settle(group: list[list[bytes]]) -> None:
            for words, found in zip(group, runs_in_texts(group), strict=True):
                runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found])
                shorter.append(collapsed(words, found))

        group, held = [], 0
        for text in texts:
            group.append((text.as_py() or "").encode("utf-8", "surrogatepass").split())
            held += len(group[-1])
            if held >= WORDS_AT_ONCE:
                settle(group)
                group, held = [], 0
        settle(group)
        return pa.StructArray.from_arrays([pa.array(runs, pa.list_(RUN)), pa.array(shorter)], ["runs", "collapsed"])

    # Spark repeats deterministic functions wherever their result is used.
    return find.asNondeterministic()(text)


def strongest(runs: str | Column) -> Column:
    """The run with the most periods; ties go to the earliest, then to the shortest period."""

    def compare(left: Column, right: Column) -> Column:
        # Fractions are compared by their products, which stay exact.
        more = right["length"] * left["period"] - left["length"] * right["period"]
        order = [more, left["start"] - right["start"], left["period"] - right["period"]]
        return F.signum(F.coalesce(*[F.nullif(part, F.lit(0)) for part in order], F.lit(0))).cast("int")

    return F.get(F.array_sort(runs, compare), 0)
