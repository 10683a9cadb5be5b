"""Byte-level BPE encoding with a rank queue, and decoding.

Merges are found with a queue that files the positions of all mergeable pairs
under the pair's merge rank. A two-level bitmap marks the ranks in use, so
find-first-set gives the next rank, and all its pairs are joined at once. Many
words are merged side by side, and an unbroken run of a million characters
(base64, DNA, text without spaces) costs no more per character than a word.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.llm.words import WordIds, id_lists, pieces_of

NONE = -1


class RankQueue:
    """Merges the pairs of many text pieces in the order of their ranks.

    ``buckets`` holds the positions of the pairs of each merge rank. ``blocks``
    is a bitmap of the ranks in use, in blocks of 256, and ``used`` marks the
    blocks that hold any. All are empty again after each call of ``merge``.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        size = max(ranks.values()) + 1
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], dtype="int32")
        pairs = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self.pairs, pair_ranks = np.array(sorted(pairs), dtype="int64").reshape(-1, 2).T.copy()
        self.pair_ranks = pair_ranks.astype("int32")
        # The lowest rank that a pair with this token in it can have.
        lowest = np.full(size, size)
        np.minimum.at(lowest, self.pairs >> 32, self.pair_ranks)
        np.minimum.at(lowest, self.pairs & 0xFFFFFFFF, self.pair_ranks)
        self.settles = (lowest > np.arange(size)).tolist()
        self.buckets: list[list[np.ndarray]] = [[] for _ in range(size)]
        self.blocks = [0] * (size // 256 + 1)
        self.used = 0

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of tokens, or ``NONE``."""
        wanted = left.astype("int64") << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[place] == wanted, self.pair_ranks[place], np.int32(NONE))

    def _lower(self, rank: int, beside: np.ndarray, same_piece: np.ndarray, left: bool) -> np.ndarray:
        """Whether the token ``rank`` and the one beside it make a pair of a lower rank."""
        joined = np.full(len(beside), rank, dtype="int32")
        found = self._ranks_of(beside, joined) if left else self._ranks_of(joined, beside)
        return same_piece & (found != NONE) & (found < rank)

    def _file(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Put positions into the buckets of their ranks."""
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for at, rank in enumerate(ranks[starts[:-1]].tolist()):
            self.buckets[rank].append(positions[starts[at] : starts[at + 1]])
            self.blocks[rank >> 8] |= 1 << (rank & 255)
            self.used |= 1 << (rank >> 8)

    def _next(self) -> tuple[int, np.ndarray]:
        """Take the lowest rank in use and its positions, in text order, out of the queue."""
        block = (self.used & -self.used).bit_length() - 1
        bitmap = self.blocks[block]
        rank = (block << 8) + (bitmap & -bitmap).bit_length() - 1
        self.blocks[block] = bitmap & (bitmap - 1)
        if not self.blocks[block]:
            self.used &= self.used - 1
        filed, self.buckets[rank] = self.buckets[rank], []
        return rank, filed[0] if len(filed) == 1 else np.sort(np.concatenate(filed))

    def _joinable(
        self,
        rank: int,
        at: np.ndarray,
        token: np.ndarray,
        piece: np.ndarray,
        following: np.ndarray,
        preceding: np.ndarray,
    ) -> np.ndarray:
        """Those pairs of one rank that can be joined at once, as if from left to right.

        A pair that overlaps the one before is gone once that is joined. Where
        a join makes a pair of a lower rank, that pair goes first, so later ones
        of the same piece are filed again.
        """
        overlaps = np.append(False, at[1:] == following[at[:-1]])
        places = np.arange(len(at))
        begun = np.maximum.accumulate(np.where(overlaps, 0, places))
        joins = (places - begun) % 2 == 0
        if self.settles[rank]:
            return at[joins]
        chosen = at[joins]
        before, after = preceding[chosen], following[following[chosen]]
        beside = token[before]
        beside[1:][after[:-1] == chosen[1:]] = rank
        lower = self._lower(rank, beside, piece[before] == piece[chosen], left=True)
        lower |= self._lower(rank, token[after], piece[after] == piece[chosen], left=False)
        if not lower.any():
            return chosen
        stops = chosen[lower]
        held, first = np.unique(piece[stops], return_index=True)
        place = np.minimum(np.searchsorted(held, piece[at]), len(held) - 1)
        late = (held[place] == piece[at]) & (at > stops[first][place])
        if late.any():
            self._file(at[late], np.full(late.sum(), rank))
        return at[joins & ~late]

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, as little-endian unsigned 32-bit integers.

        In each piece, the leftmost pair of the lowest rank is joined until no
        pair has a rank. A token is known by the position of its first byte,
        and ``pair_rank`` holds the rank of a token joined with the next one. A
        queue entry that no longer agrees with it is stale and skipped.
        """
        data = np.frombuffer(b"".join(pieces), dtype="uint8")
        size = len(data)
        if not size:
            return [b""] * len(pieces)
        # The place after the last byte belongs to no piece and ends both ways.
        token = np.resize(self.byte_ids[data], size + 1)
        piece = np.full(size + 1, NONE, dtype="int32")
        piece[:size] = np.repeat(np.arange(len(pieces), dtype="int32"), [len(part) for part in pieces])
        following = np.minimum(np.arange(1, size + 2, dtype="int32"), size)
        preceding = np.arange(-1, size, dtype="int32")
        pair_rank = np.full(size + 1, NONE, dtype="int32")
        changed = np.arange(size, dtype="int32")
        while True:
            after = following[changed]
            found = self._ranks_of(token[changed], token[after])
            found[piece[changed] != piece[after]] = NONE
            pair_rank[changed] = found
            ranked = found != NONE
            if ranked.any():
                self._file(changed[ranked], found[ranked])
            changed = changed[:0]
            while self.used and not len(changed):
                rank, at = self._next()
                at = at[pair_rank[at] == rank]
                if len(at) > 1:
                    at = self._joinable(rank, at, token, piece, following, preceding)
                changed = at
            if not len(changed):
                break
            joined = following[at]
            end = following[joined]
            token[at], pair_rank[joined] = rank, NONE
            token[joined] = NONE
            following[at], preceding[end] = end, at
            left = preceding[at]
            # A neighbour that was joined just now is in ``at`` already.
            apart = np.append(True, left[1:] != at[:-1])
            apart[0] = left[0] >= 0
            changed = np.concatenate([at, left[apart]])
        token, piece = token[:size], piece[:size]
        begins = token != NONE
        ids = token[begins].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(piece[begins], minlength=len(pieces)))).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends, strict=False)]


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Token bytes and their rank from a file with one base64 token and rank a line."""
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoder(ranks_file: str) -> WordIds:
    ranks = read_ranks(ranks_file)
    queue = RankQueue(ranks)

    def encode(texts: list[str]) -> list[bytes]:
        cut = [pieces_of(text) for text in texts]
        ids = {piece: b"" for pieces in cut for piece in pieces}
        unranked = []
        for piece in ids:
            rank = ranks.get(piece.encode())
            if rank is None:
                unranked.append(piece)
            else:
                ids[piece] = rank.to_bytes(4, "little")
        ids.update(zip(unranked, queue.merge([piece.encode() for piece in unranked]), strict=True))
        return [b"".join(map(ids.__getitem__, pieces)) for pieces in cut]

    return WordIds(encode)


@lru_cache(maxsize=2)
def _token_bytes(ranks_file: str) -> list[bytes | None]:
    ranks = read_ranks(ranks_file)
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def encode(text: str | Column, ranks_file: str) -> Column:
    """Token ids (array of int) of a text column; null and empty texts give an empty array.

    ``ranks_file`` must be readable under the same path on every machine.
    """

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        return id_lists(_encoder(ranks_file), texts)

    # Spark repeats deterministic functions wherever their result is used.
    return token_ids.asNondeterministic()(text)


def bytes_of(lists: pa.ListArray, ranks_file: str) -> pa.Array:
    """The bytes that each list of token ids stands for; null stays null."""
    token = _token_bytes(ranks_file).__getitem__
    ids, starts = lists.values.to_numpy(), lists.offsets.to_pylist()
    rows = zip(starts, starts[1:], lists.is_valid().to_pylist(), strict=False)
    return pa.array(
        [b"".join(map(token, ids[start:end].tolist())) if valid else None for start, end, valid in rows],
        type=pa.binary(),
    )


def decode(ids: str | Column, ranks_file: str) -> Column:
    """The bytes (binary) that an array of token ids stands for; null gives null."""

    @F.arrow_udf("binary")
    def text_bytes(lists: pa.Array) -> pa.Array:
        return bytes_of(lists, ranks_file)

    return text_bytes(ids)


def encode_and_decode(text: str | Column, ranks_file: str) -> Column:
    """struct(ids, decoded): what ``encode`` gives, and what ``decode`` makes of that.

    For checking a vocabulary on a corpus. Both happen in one Python worker, which
    takes half the memory of two and sends the ids only once.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def both(texts: pa.Array) -> pa.Array:
        ids = id_lists(_encoder(ranks_file), texts)
        return pa.StructArray.from_arrays([ids, bytes_of(ids, ranks_file)], ["ids", "decoded"])

    return both.asNondeterministic()(text)
