"""Mixing document sources to target weights by Pareto order sampling.

Every step is a built-in DataFrame expression. Only ids, sources and sizes are
shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.components import settled

# Documents of one source are ranked in strata of about this many, so that a
# source of any size is spread over tasks.
STRATUM_DOCS = 20_000


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than space and the controls 9 to 13; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_level(total: Column, weight: Column, cap: Column, group: list[str]) -> Column:
    """The level L at which sum(least(cap, L * weight)) over a group is ``total``.

    Shares by weight stop at their cap and what is left over goes to the others
    by weight, until none is above its cap. In the order of cap / weight, the
    capped rows come first. The level that follows from taking the rows before
    a row as capped rises up to the true one and falls after it, so the true
    level is the largest.
    """
    order = Window.partitionBy(*group).orderBy(cap / weight)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (total - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))) / F.sum(weight).over(onward)


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Per source: source_size, docs, and the target that its weight gives it.

    Sources in code point order, null last, take the weights in turn, repeating.
    All targets together are ``share`` times the size of everything; none is
    above ``most`` times its source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*map(F.lit, map(float, weights))), place % len(weights))
    everything = Window.partitionBy()
    ranked = sources.withColumn("weight", weight).withColumn("cap", F.lit(float(most)) * F.col("source_size"))
    total = F.lit(float(share)) * F.sum("source_size").over(everything)
    filled = ranked.where("source_size > 0").withColumn(
        "level", capped_level(total, F.col("weight"), F.col("cap"), [])
    )
    return filled.select(
        "source",
        "source_size",
        "docs",
        F.least("cap", F.max("level").over(everything) * F.col("weight")).alias("target"),
    )


def mix(
    docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """Decide how often each document enters the mix.

    ``docs`` has doc_id, source and size. Returns them with source_size, target
    (of the document's source) and copies.

    A document's expected copies grow with the root of its size and stop at
    ``most``; they add up to the source's target. The whole part of them is
    certain. The rest is an inclusion probability p: documents are ranked by
    u / (1 - u) * (1 - p) / p, with u a uniform number hashed from doc_id, and
    the first are taken until they fill what is left of the target. So each
    source comes within about one document per stratum of its target, and a
    rerun takes the same documents. Documents of size 0 are never taken.
    """
    sizes = settled(docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")))
    targets = source_targets(sizes, weights, share, most)
    same_source = F.col("doc.source").eqNullSafe(F.col("target.source"))

    # Sizes repeat, so each source is levelled over its distinct sizes.
    size, count = F.col("size"), F.col("count")
    weight, cap = count * size * F.sqrt("size"), F.lit(float(most)) * count * size
    classes = sizes.where("size > 0").groupBy("source", "size").count()
    levels = (
        classes.alias("doc")
        .join(targets.alias("target"), same_source)
        .select("doc.*", "target.source_size", "target.docs", "target.target")
        .withColumn("level", capped_level(F.col("target"), weight, cap, ["source"]))
        .groupBy("source", "source_size", "docs", "target")
        .agg(F.max("level").alias("level"))
    )

    chance = F.abs(F.xxhash64(F.lit(seed), "doc_id") % (1 << 52)) / (1 << 52)
    strata = F.ceil(F.col("docs") / STRATUM_DOCS)
    joined = (
        sizes.alias("doc")
        .join(levels.alias("target"), same_source, "left")
        .select(
            "doc.*",
            F.coalesce("source_size", F.lit(0)).alias("source_size"),
            F.coalesce("target", F.lit(0.0)).alias("target"),
            F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), strata).alias("stratum"),
            F.least(F.lit(float(most)), F.coalesce(F.col("level") * F.sqrt("size"), F.lit(0.0))).alias("expected"),
            F.greatest(chance, F.lit(2.0**-53)).alias("u"),
        )
        .withColumn("whole", F.floor("expected"))
        .withColumn("p", F.col("expected") - F.col("whole"))
    )
    rank = F.col("u") / (1 - F.col("u")) * (1 - F.col("p")) / F.nullif("p", F.lit(0.0))
    stratum = Window.partitionBy("source", "stratum")
    first = stratum.orderBy(F.asc_nulls_last("rank"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    # A document is taken if more than half of it lies within what is left of the target.
    taken = F.sum(F.when(F.col("p") > 0, F.col("size"))).over(first) - F.col("size") / 2
    left = F.sum(F.col("p") * F.col("size")).over(stratum)
    return joined.withColumn("rank", rank).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("whole") + F.when((F.col("p") > 0) & (taken < left), 1).otherwise(0)).cast("int").alias("copies"),
    )
