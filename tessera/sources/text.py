"""Text feature sources: comma-separated measurements and LIBSVM lines.

Both take a DataFrame of raw lines (``line STRING``), so they work on text
files read with ``spark.read.text`` and on lines stored in a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
SURROUNDING_SPACE = r"^\s+|\s+\z"


def split_measure_lines(lines: DataFrame, n_features: int = 4) -> tuple[DataFrame, DataFrame]:
    """Split raw CSV lines into (features and label, rejected lines).

    A line is accepted when its first ``n_features`` comma-separated fields,
    trimmed, are all decimal numbers. The next field, trimmed, is its ``label``,
    null when missing or empty; later fields are ignored.
    """
    fields = F.split(F.col("line"), ",", n_features + 2)
    values = [F.regexp_replace(F.get(fields, k), SURROUNDING_SPACE, "") for k in range(n_features)]
    valid = F.size(fields) >= n_features
    for v in values:
        valid = valid & F.coalesce(v.rlike(DECIMAL), F.lit(False))
    marked = lines.select(
        "line",
        F.coalesce(valid, F.lit(False)).alias("_ok"),
        F.array(*[v.cast("double") for v in values]).alias("features"),
        F.nullif(F.regexp_replace(F.get(fields, n_features), SURROUNDING_SPACE, ""), F.lit("")).alias("label"),
    )
    accepted = marked.where("_ok").select("features", "label")
    rejected = marked.where(~F.col("_ok")).select("line")
    return accepted, rejected


def libsvm_vectors(lines: DataFrame) -> DataFrame:
    """Labelled sparse vectors from LIBSVM lines, indices shifted to 0-based.

    Empty lines and lines starting with ``#`` are skipped. Returns ``label,
    indices, values`` per line; see ``with_shared_size`` for the vector size.
    """
    text = F.trim(F.col("line"))
    data = lines.where(text.isNotNull() & (text != "") & ~text.startswith("#"))
    tokens = F.split(F.trim(F.col("line")), " +")
    pairs = F.transform(F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))), lambda t: F.split(t, ":", 2))
    return data.select(
        F.get(tokens, 0).cast("double").alias("label"),
        F.transform(pairs, lambda p: (F.get(p, 0).cast("int") - 1)).alias("indices"),
        F.transform(pairs, lambda p: F.get(p, 1).cast("double")).alias("values"),
    )


def with_shared_size(vectors: DataFrame, size: int) -> DataFrame:
    """Attach the vector size shared by every row."""
    return vectors.withColumn("size", F.lit(size).cast("int"))


def largest_index(vectors: DataFrame) -> int:
    """Largest 1-based index in the data (0 when there is none)."""
    top = vectors.agg(F.max(F.array_max("indices")).alias("m")).first()["m"]
    return 0 if top is None else int(top) + 1
