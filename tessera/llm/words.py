"""Encoding long texts word by word, with the ids of words already met kept at hand.

Byte-level BPE first cuts a text by a split pattern and then merges inside each
match. No match reaches over a space that is followed by a visible character,
so a text can be cut there, and a word's ids never depend on its neighbours.
Natural text repeats most of its words, which makes a word table worth more
than a faster merge.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# The published split pattern of the byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SPLIT = regex.compile(SPLIT_PATTERN).findall
# Python's \s holds every character that the split pattern treats as white
# space, so each cut made here is also a boundary there.
BEFORE_WORD = re.compile(r" (?=\S)")
# A space that begins no word, in Arrow's syntax, whose \s knows fewer characters.
LOOSE_SPACE = r" (?:[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]|\z)"
LONGEST_KEPT = 40
# Texts are encoded together until they hold this many characters, or this many in new words.
CHARS_AT_ONCE = 1 << 23
NEW_CHARS_AT_ONCE = 1 << 20
# Texts whose words are numbered together hold about this many bytes.
BYTES_AT_ONCE = 1 << 24


def words_of(text: str) -> list[str]:
    """The words of a text, without the space before each.

    The first one has none to lose and gets one, which tells it apart.
    """
    words = BEFORE_WORD.split(text)
    words[0] = " " + words[0]
    return words


def pieces_of(word: str) -> list[str]:
    """A word cut by the split pattern.

    Most words are letters with at most some signs after them, which is told
    much faster than by the pattern.
    """
    letters = word.rstrip(string.punctuation)
    if letters.removeprefix(" ").isalpha():
        return [letters] if len(letters) == len(word) else [letters, word[len(letters) :]]
    return SPLIT(word)


class WordIds:
    """Encodes texts, keeping the ids of the words it has met.

    ``encode`` takes many texts and returns the ids of each, as little-endian
    unsigned 32-bit integers in one bytes object. At most ``limit`` words are
    kept; as frequent words turn up early, later ones are encoded anew in each
    group of texts at little cost.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 250_000):
        self.encode = encode
        self.limit = limit
        self.ids: dict[str, bytes] = {}

    def of_texts(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        packed: list[bytes] = []
        group: list[str] = []
        new: set[str] = set()
        chars = new_chars = 0
        for text in texts:
            group.append(text or "")
            met = set(words_of(group[-1])).difference(self.ids, new)
            new |= met
            chars += len(group[-1])
            new_chars += sum(map(len, met))
            if chars >= CHARS_AT_ONCE or new_chars >= NEW_CHARS_AT_ONCE:
                packed += self._group(group, list(new))
                group, new = [], set()
                chars = new_chars = 0
        return packed + self._group(group, list(new))

    def _group(self, texts: list[str], new: list[str]) -> list[bytes]:
        spelled = [word[1:] if word[0] == " " else " " + word for word in new]
        self.ids.update(zip(new, self.encode(spelled), strict=True))
        packed = [b"".join(map(self.ids.__getitem__, words_of(text))) for text in texts]
        for word in new:
            if len(self.ids) > self.limit or len(word) > LONGEST_KEPT:
                del self.ids[word]
        return packed


class WordByWord(dict[str, bytes]):
    """As ``WordIds``, for an encoder that gains nothing from many words at once.

    ``encode`` takes one word with the space before it. At most ``limit`` words
    are kept.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int) -> None:
        super().__init__()
        self.encode = encode
        self.limit = limit

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word[1:] if word[0] == " " else " " + word)
        if len(self) < self.limit and len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        """The ids of one text."""
        return b"".join(map(self.__getitem__, words_of(text)))

    def id_lists(self, texts: pa.Array, ending: bytes = b"") -> pa.ListArray:
        """The id list of each text, null counting as empty, each followed by ``ending``."""
        texts = texts.fill_null("")
        group = np.cumsum(pc.binary_length(texts).to_numpy()) // BYTES_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        return pa.concat_arrays([self._group(texts[start:end], ending) for start, end in zip(cuts, cuts[1:], strict=False)])

    def _group(self, texts: pa.Array, ending: bytes) -> pa.ListArray:
        """Look up each different word once, and put the ids together by its number.

        The first word of a text has no space before it and so a number of its
        own. A text with loose spaces is cut by ``words_of`` and then counts as
        one word.
        """
        loose = pc.match_substring_regex(texts, LOOSE_SPACE)
        words = pc.split_pattern(pc.if_else(loose, "", texts), " ")
        starts = words.offsets.to_numpy()
        later = np.ones(len(words.values), dtype=bool)
        later[starts[:-1]] = False
        opening = [self[" " + word] for word in words.values.filter(pa.array(~later)).to_pylist()]
        for place in np.flatnonzero(loose.to_numpy(zero_copy_only=False)).tolist():
            opening[place] = self.of_text(texts[place].as_py())
        coded = words.values.filter(pa.array(later)).dictionary_encode()
        # Far faster than to_pylist, which makes an Arrow scalar of every word.
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = [ending, *opening, *map(self.__getitem__, different)]
        numbers = np.empty(len(later), dtype="int32")
        numbers[~later] = np.arange(1, len(texts) + 1)
        numbers[later] = coded.indices.to_numpy() + (len(texts) + 1)
        numbers = np.insert(numbers, starts[1:], 0)
        found = _lists(ids).take(pa.array(numbers))
        ends = found.offsets.to_numpy()[starts + np.arange(len(starts))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.values)


def _lists(packed: list[bytes]) -> pa.ListArray:
    """Lists of ids from little-endian unsigned 32-bit integers."""
    starts = np.zeros(len(packed) + 1, dtype="int32")
    np.cumsum([len(ids) // 4 for ids in packed], out=starts[1:])
    values = np.frombuffer(b"".join(packed), dtype="<i4")
    return pa.ListArray.from_arrays(pa.array(starts), pa.array(values, type=pa.int32()))


def id_lists(words: WordIds, texts: pa.Array) -> pa.ListArray:
    """The id list of each text, null counting as empty."""
    return _lists(words.of_texts(text.as_py() for text in texts))
