"""Language identification by cross-parsing entropy.

A text is cut greedily into the longest phrases that occur in a sample of a
language. The closer the two are, the longer the phrases and the fewer of them
are needed; the language that needs the fewest wins. The phrases of a sample
are the paths of its suffix automaton, kept as one table of transitions so
that thousands of text pieces are parsed side by side.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNKNOWN = "und"
# The automata read 64 symbols: one for all that is no letter, one for padding, one for each of
# the most frequent letters, and 62 digits that spell the other letters, three for each. The
# first digit is one of the symbols that no frequent letter has.
OTHER, PADDING, SPELLED = 0, 63, 255
DIGITS = 62
LAST_CHAR = 0xFFFF
FIRST_DIGITS = LAST_CHAR // DIGITS**2 + 1
LETTERS = DIGITS - FIRST_DIGITS
# Texts are parsed in pieces of this many characters; a cut costs at most one phrase.
PIECE = 256
CHARS_AT_ONCE = 1 << 21


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton whose paths from state 0 are all substrings."""
    steps: list[dict[int, int]] = [{}]
    longest, link, last = [0], [-1], 0
    for code in codes:
        new = len(steps)
        steps.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and code not in steps[state]:
            steps[state][code] = new
            state = link[state]
        if state >= 0:
            target = steps[state][code]
            if longest[target] != longest[state] + 1:
                copy = len(steps)
                steps.append(dict(steps[target]))
                longest.append(longest[state] + 1)
                link.append(link[target])
                link[target] = copy
                while state >= 0 and steps[state].get(code) == target:
                    steps[state][code] = copy
                    state = link[state]
                target = copy
            link[new] = target
        last = new
    return steps


@lru_cache(maxsize=1)
def spelled_letters() -> np.ndarray:
    """Per character whether it is a letter, and so to be spelled unless it is a frequent one."""
    letters = [chr(point).isalpha() for point in range(LAST_CHAR + 1)]
    return np.where(letters, SPELLED, OTHER).astype("uint8")


class PhraseCounter:
    """Counts, per language, the phrases that a text needs."""

    def __init__(self, samples: tuple[tuple[str, str], ...]) -> None:
        letters = Counter(char for _, sample in samples for char in sample.lower() if char.isalpha())
        self.codes = spelled_letters().copy()
        for code, (letter, _) in enumerate(letters.most_common(LETTERS), start=1):
            self.codes[min(ord(letter), LAST_CHAR)] = code
        self.languages = [language for language, _ in samples]
        self.tables = [self._table(self.encode(sample).tolist()) for _, sample in samples]

    def encode(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
        points = np.minimum(points, LAST_CHAR)
        codes = self.codes[points]
        spelled = codes == SPELLED
        if not spelled.any():
            return codes
        lengths = np.where(spelled, 3, 1)
        first = (np.cumsum(lengths) - lengths)[spelled]
        codes, letters = np.repeat(codes, lengths), points[spelled]
        codes[first] = 1 + LETTERS + letters // DIGITS**2
        codes[first + 1] = 1 + letters // DIGITS % DIGITS
        codes[first + 2] = 1 + letters % DIGITS
        return codes

    @staticmethod
    def _table(codes: list[int]) -> np.ndarray:
        """Per state and code: where the next state's row begins, doubled, plus 1 if a phrase begins.

        Without a transition the next phrase begins with this character. The
        last state stands for a phrase of one character that the sample lacks.
        """
        steps = suffix_automaton(codes)
        lacking = len(steps)
        begin = np.full(64, lacking * 128 + 1, dtype="int32")
        for code, state in steps[0].items():
            begin[code] = state * 128 + 1
        begin[PADDING] = lacking * 128
        table = np.tile(begin, (lacking + 1, 1))
        for state, following in enumerate(steps[1:], start=1):
            for code, target in following.items():
                table[state, code] = target * 128
        return table.ravel()

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases per text (row) and language (column)."""
        encoded = [self.encode(text) for text in texts]
        pieces = [-(-len(codes) // PIECE) for codes in encoded]
        padded = np.full((sum(pieces), PIECE), PADDING, dtype="uint8")
        flat, at = padded.reshape(-1), 0
        for codes, count in zip(encoded, pieces, strict=True):
            flat[at : at + len(codes)] = codes
            at += count * PIECE
        columns = np.ascontiguousarray(padded.T).astype("int32")
        owner = np.repeat(np.arange(len(texts)), pieces)
        counts = np.zeros((len(texts), len(self.tables)))
        for place, table in enumerate(self.tables):
            row = np.full(len(owner), len(table) - 64, dtype="int32")
            begun = np.zeros(len(owner), dtype="int32")
            for column in columns:
                step = table[row + column]
                begun += step & 1
                row = step >> 1
            counts[:, place] = np.bincount(owner, weights=begun, minlength=len(texts))
        return counts


@lru_cache(maxsize=1)
def _counter(samples: tuple[tuple[str, str], ...]) -> PhraseCounter:
    return PhraseCounter(samples)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def joined_samples(openings: list[tuple[str, str]]) -> tuple[tuple[str, str], ...]:
    """(language, its texts in one), sorted by language, from (language, text) pairs."""
    samples: dict[str, list[str]] = {}
    for language, text in sorted(openings):
        samples.setdefault(language, []).append(text)
    return tuple((language, "\n".join(texts)) for language, texts in samples.items())


def without_mislabelled(openings: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Leave out texts that the other half of the texts takes for another language.

    One foreign text in a sample would win every document that quotes it. A
    language that the other half does not know keeps its texts.
    """
    halves = openings[::2], openings[1::2]
    kept = []
    for half, other in (halves, halves[::-1]):
        if not half or not other:
            return openings
        counter = PhraseCounter(joined_samples(other))
        best = counter.phrases([text for _, text in half]).argmin(axis=1)
        kept += [
            (language, text)
            for (language, text), place in zip(half, best, strict=True)
            if language == counter.languages[place] or language not in counter.languages
        ]
    return kept


def training_samples(labelled: DataFrame, docs_each: int = 80, chars_each: int = 400) -> tuple[tuple[str, str], ...]:
    """(language, sample text) pairs, sorted, from documents with doc_id, text and lang.

    A bounded sample: the openings (``chars_each`` characters) of ``docs_each``
    documents per language, chosen by a hash of doc_id, less repeated and
    mislabelled ones.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "lang")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = [row.doc_id for row in known.withColumn("place", place).where(F.col("place") <= docs_each).collect()]
    openings = labelled.where(F.col("doc_id").isin(chosen) & F.col("lang").isNotNull()).select(
        "lang", F.substring("text", 1, chars_each).alias("opening")
    )
    texts = {(row.lang, row.opening) for row in openings.collect() if has_letter(row.opening)}
    return joined_samples(without_mislabelled(sorted(texts, key=lambda pair: pair[::-1])))


def identify(text: str | Column, samples: tuple[tuple[str, str], ...]) -> Column:
    """struct(lang, score) of a text column.

    ``score`` is the share of phrases that the winner saves against the runner-up,
    from 0 to 1, and 1 where one language is known. Ties go to the language that
    sorts first. A text that is null or has no letter is ``und`` with score 0,
    and so is every text if there are no samples.
    """

    @F.arrow_udf(StructType([StructField("lang", StringType()), StructField("score", DoubleType())]))
    def best_language(texts: pa.Array) -> pa.Array:
        counter = _counter(samples)
        languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)

        def settle(places: list[int], group: list[str]) -> None:
            if not group:
                return
            counts = counter.phrases(group)
            ranked = np.sort(counts, axis=1)
            saved = 1 - ranked[:, 0] / ranked[:, 1] if counts.shape[1] > 1 else np.ones(len(group))
            for place, winner, score in zip(places, counts.argmin(axis=1), saved.tolist(), strict=True):
                languages[place], scores[place] = counter.languages[winner], score

        places, group, held = [], [], 0
        for place, text in enumerate(texts):
            text = text.as_py()
            if samples and has_letter(text):
                places.append(place)
                group.append(text)
                held += len(text)
            if held >= CHARS_AT_ONCE:
                settle(places, group)
                places, group, held = [], [], 0
        settle(places, group)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    # Spark repeats deterministic functions wherever their result is used.
    return best_language.asNondeterministic()(text)
