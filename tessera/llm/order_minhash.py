"""Near-duplicate documents by Order MinHash, verified by banded alignment.

A document is the sequence of its five-word shingles, each labelled with how
often it has occurred before. A sketch takes the few labelled shingles with the
smallest hashes and keeps them in text order, so two documents share it when
they hold the same passages in the same order, which is what a small edit
distance means. Unlike a plain MinHash, it does not take a reshuffled text for
a copy.

Sketches find most pairs, and quickly. The pairs they leave are found by a prefix
join: of two similar documents, the few rarest shingles of one are bound to
occur among the rarest of the other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tessera.operators.components import connected_components, settled
from tessera.session import new_work_path

WORD = re.compile(r"\w+")
SHINGLE_WORDS = 5
# A pair at the threshold shares one sketch with probability 0.8 ** SAMPLED, about a third,
# and at least one of all with probability 0.9996.
SKETCHES = 20
SAMPLED = 5
SIMILARITY = 0.8
MIX = np.uint64(0x9E3779B97F4A7C15)
SEEDS = np.random.default_rng(5).integers(1, 2**63, SKETCHES, dtype="uint64") * np.uint64(2) + np.uint64(1)
HASHES_AT_ONCE = 1 << 20
# Shingles are ranked by how many of all texts hold one of the same slot. Any ranking finds the
# same pairs; a good one keeps widely shared passages out of the comparison.
SLOT_BITS = 20
SLOTS_AT_ONCE = 1 << 12
# Keeps rounding from dropping a pair that lies exactly at the threshold.
ROUNDING = 1e-6


def shingles(text: str | None) -> np.ndarray:
    """Hashes of all runs of five words, case and punctuation aside, in text order.

    A text of one to four words is a single shingle, one without words has none.
    """
    words = np.array([xxhash.xxh3_64_intdigest(word) for word in WORD.findall((text or "").lower())], dtype="uint64")
    size = min(len(words), SHINGLE_WORDS)
    runs = np.zeros(len(words) - size + 1 if size else 0, dtype="uint64")
    for place in range(size):
        runs = (runs ^ words[place : place + len(runs)]) * MIX
        runs ^= runs >> np.uint64(29)
    return runs


def labelled(runs: np.ndarray) -> np.ndarray:
    """The hashes again, with equal ones told apart by how often each occurred before."""
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    places = np.arange(len(runs))
    before = places - np.maximum.accumulate(np.where(new, places, 0))
    hashes = np.empty_like(runs)
    hashes[order] = (ranked + before.astype("uint64")) * MIX
    return hashes ^ (hashes >> np.uint64(32))


def order_sketches(hashes: np.ndarray) -> np.ndarray:
    """One hash per sketch: the smallest labelled shingles in text order; none without words."""
    if not len(hashes):
        return np.empty(0, dtype="int64")
    sampled = min(SAMPLED, len(hashes))
    found = []
    step = max(1, HASHES_AT_ONCE // len(hashes))
    for at in range(0, SKETCHES, step):
        mixed = hashes * SEEDS[at : at + step, None]
        places = np.sort(np.argpartition(mixed, sampled - 1, axis=1)[:, :sampled], axis=1)
        found.append(hashes[places])
    chosen = np.concatenate(found)
    sketch = np.arange(SKETCHES, dtype="uint64")
    for place in range(sampled):
        sketch = (sketch ^ chosen[:, place]) * MIX
        sketch ^= sketch >> np.uint64(29)
    return sketch.view("int64")


def slots(hashes: np.ndarray) -> np.ndarray:
    """The slots in which labelled shingles are counted."""
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype("int64")


def rarest(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The labelled shingles, rarest first, of which a similar text of any length has at least one.

    ``counts`` has the number of shingles in every slot, as from ``shingle_counts``.
    """
    if not len(hashes):
        return hashes.view("int64")
    order = np.lexsort((hashes, counts[slots(hashes)]))
    return hashes[order[: int(len(hashes) * (1 - SIMILARITY) + ROUNDING) + 1]].view("int64")


def aligned_similarity(left: np.ndarray, right: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that two documents share in the same order, as a share of all they hold.

    The longest common subsequence is found with one bit per place in ``right``.
    Two sequences as similar as ``least`` differ by few insertions and
    deletions, so only places within that distance of the diagonal are aligned.
    Pairs that cannot reach ``least`` may come out as any lower value.
    """
    both = len(left) + len(right)
    held = np.flatnonzero(np.isin(left, right))
    if not both or len(held) < least * (both - len(held)):
        return 0.0
    places: dict[int, list[int]] = {}
    for place, run in enumerate(right.tolist()):
        places.setdefault(run, []).append(place)

    @lru_cache(maxsize=64)
    def bits(run: int) -> int:
        return int.from_bytes(np.packbits(right == np.uint64(run), bitorder="little").tobytes(), "little")

    band = int(both * (1 - least) / (1 + least)) + 1
    near = (1 << (2 * band + 1)) - 1
    free = (1 << len(right)) - 1
    for row, run in zip(held.tolist(), left[held].tolist(), strict=True):
        found = places[run]
        if len(found) == 1:
            matches = 1 << found[0] if abs(found[0] - row) <= band else 0
        else:
            matches = bits(run) & (near << (row - band) if row > band else near >> (band - row))
        matches &= free
        free = (free + matches) | (free - matches)
    common = len(right) - (free & ((1 << len(right)) - 1)).bit_count()
    return common / (both - common)


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many labelled shingles of all texts fall into each slot.

    A text holds a labelled shingle once, so no shingle is in more texts than its slot says.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, dtype="int64")
        waiting, held = [], 0
        for batch in batches:
            for text in batch["text"]:
                waiting.append(slots(labelled(shingles(text.as_py()))))
                held += len(waiting[-1])
                if held >= HASHES_AT_ONCE:
                    counts += np.bincount(np.concatenate(waiting), minlength=len(counts))
                    waiting, held = [], 0
        if waiting:
            counts += np.bincount(np.concatenate(waiting), minlength=len(counts))
        for first in range(0, len(counts), SLOTS_AT_ONCE):
            part = counts[first : first + SLOTS_AT_ONCE]
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([part], pa.list_(pa.int64()))], ["first", "counts"])

    def summed(parts: pa.Table) -> pa.Table:
        counts = parts["counts"].combine_chunks().flatten().to_numpy().reshape(-1, SLOTS_AT_ONCE).sum(axis=0)
        return pa.table({"first": parts["first"][:1], "counts": pa.array([counts], pa.list_(pa.int64()))})

    schema = "first long, counts array<long>"
    found = texts.select("text").mapInArrow(counted, schema).groupBy("first").applyInArrow(summed, schema).toArrow()
    counts = np.zeros(1 << SLOT_BITS, dtype="int64")
    for first, part in zip(found["first"].to_pylist(), found["counts"], strict=True):
        counts[first : first + SLOTS_AT_ONCE] = part.values.to_numpy()
    return counts


def _sketched(text: str, counts: np.ndarray) -> Column:
    """struct(sketches, rarest, size) of a text column; ``size`` is its number of shingles."""
    hashes = pa.list_(pa.int64())
    kind = StructType(
        [StructField("sketches", ArrayType(LongType())), StructField("rarest", ArrayType(LongType())), StructField("size", LongType())]
    )

    @F.arrow_udf(kind)
    def sketch(texts: pa.Array) -> pa.Array:
        sketches, rare, sizes = [], [], []
        for text in texts:
            runs = labelled(shingles(text.as_py()))
            sketches.append(order_sketches(runs))
            rare.append(rarest(runs, counts))
            sizes.append(len(runs))
        columns = [pa.array(sketches, hashes), pa.array(rare, hashes), pa.array(sizes, pa.int64())]
        return pa.StructArray.from_arrays(columns, kind.names)

    # Spark repeats deterministic functions wherever their result is used.
    return sketch.asNondeterministic()(text)


@F.arrow_udf(DoubleType())
def _similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    known = lru_cache(maxsize=64)(shingles)
    pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
    return pa.array([aligned_similarity(known(a), known(b)) for a, b in pairs], type=pa.float64())


def candidate_pairs(sketched: DataFrame, leaders: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of documents that share a sketch, from (doc_id, sketches).

    Comparing all members of a large bucket would grow with its square. Each
    member is compared with the bucket's ``leaders`` instead, the documents
    that share most sketches with others: the original of a family of copies
    stands out there, and links through it join the family.
    """
    members = sketched.select("doc_id", F.explode("sketches").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("mates")).where("mates > 1")
    shared = settled(members.join(sizes, "bucket"))
    degrees = shared.groupBy("doc_id").agg(F.sum("mates").alias("degree"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("degree"), "doc_id"))
    leading = (
        shared.join(degrees, "doc_id")
        .withColumn("place", place)
        .where(F.col("place") <= leaders)
        .select("bucket", F.col("doc_id").alias("leader"))
    )
    return (
        shared.join(leading, "bucket")
        .where("doc_id != leader")
        .select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b"))
        .distinct()
    )


def _stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` as a Parquet table, whose true size lets Spark broadcast it when it is small."""
    path = new_work_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def remaining_pairs(texts: DataFrame) -> DataFrame:
    """All pairs (a, b), a < b, that may be similar and are in different components.

    ``texts`` has doc_id, component, rarest and size. Similar texts share at
    least SIMILARITY / (1 + SIMILARITY) of the shingles both hold together. So
    the first one they share, in the order of ``rarest``, leaves that many
    behind it in both, which in the shorter text is true of only a ninth.
    Pairs found so must also share enough of ``rarest``: what they share beyond
    it is at most the rest of one of them.
    """
    ranked = texts.select("doc_id", "component", "size", F.posexplode("rarest").alias("place", "shingle"))
    ends = ranked.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    meeting = _stored(ends.where("low < high").select("shingle"), "meeting-shingles")
    met = _stored(ranked.join(meeting, "shingle"), "meeting-texts")
    share = SIMILARITY / (1 + SIMILARITY)
    left = F.col("size") - F.col("place")
    short = met.where(left + ROUNDING >= 2 * share * F.col("size")).select(
        "shingle", F.col("doc_id").alias("a"), F.col("component").alias("of_a"), F.col("size").alias("size_a"), left.alias("left_a")
    )
    long = met.select(
        "shingle", F.col("doc_id").alias("b"), F.col("component").alias("of_b"), F.col("size").alias("size_b"), left.alias("left_b")
    )
    pairs = (
        short.join(long, "shingle")
        .where("of_a != of_b and size_a <= size_b")
        .where(F.least("left_a", "left_b") + ROUNDING >= share * (F.col("size_a") + F.col("size_b")))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    rest = F.col("size") - F.floor(F.col("size") * (1 - SIMILARITY) + ROUNDING) - 1
    held = met.groupBy("doc_id", "size").agg(F.collect_set("shingle").alias("met")).withColumn("rest", rest)
    of_a = held.select(F.col("doc_id").alias("a"), *(F.col(name).alias(f"{name}_a") for name in ("met", "size", "rest")))
    of_b = held.select(F.col("doc_id").alias("b"), *(F.col(name).alias(f"{name}_b") for name in ("met", "size", "rest")))
    most = F.size(F.array_intersect("met_a", "met_b")) + F.greatest("rest_a", "rest_b")
    enough = most + ROUNDING >= share * (F.col("size_a") + F.col("size_b"))
    return pairs.join(of_a, "a").join(of_b, "b").where(enough).select("a", "b")


def similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts, from (doc_id, text), reach ``SIMILARITY``."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(_similarity("left", "right") >= SIMILARITY).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id, kept, from doc_id and text.

    Exact copies, and texts whose aligned similarity reaches ``SIMILARITY``,
    are linked; linked documents form a class, named by its smallest doc_id,
    which is the one to keep. Texts without words are in a class of their own.
    Equal texts are collapsed first, so copies cost one comparison for all.
    Pairs that share a sketch are compared first; what these leave apart is
    compared wherever it can be similar at all, so no link is missed.
    """
    texts = docs.select("doc_id", "text")
    found = texts.select("doc_id", F.md5("text").alias("print"), _sketched("text", shingle_counts(texts)).alias("found"))
    sketched = settled(found.select("doc_id", "print", "found.*"))
    worded = sketched.where("size > 0")
    nameless = F.col("doc_id").isNull().alias("nameless")
    first = F.min(F.struct(nameless, "doc_id", "sketches", "rarest", "size")).alias("first")
    distinct = settled(worded.groupBy("print").agg(first).select("print", "first.*").drop("nameless"))
    links = settled(similar(candidate_pairs(distinct.select("doc_id", "sketches")), texts))

    def classed(links: DataFrame) -> DataFrame:
        joined = distinct.join(connected_components(links), F.col("doc_id") == F.col("node"), "left")
        return joined.withColumn("component", F.coalesce("component", "doc_id")).drop("node")

    left_out = similar(_stored(remaining_pairs(classed(links)), "remaining-pairs"), texts)
    named = classed(links.union(left_out)).select("print", F.col("component").alias("class_id"))
    return (
        sketched.select("doc_id", F.when(F.col("size") > 0, F.col("print")).alias("print"))
        .join(named, "print", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
    )
