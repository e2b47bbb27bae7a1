"""Labelled rows for training, and the folds that stay out of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``; -1 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1)).cast("int")


def training_sample(rows: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, most: int) -> DataFrame:
    """At most ``most`` rows of ``rows`` with their ``label``, none of the held-out fold, as if drawn at random.

    Rows are taken by a hash of their id, so the sample doesn't depend on how the tables are stored.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("_of"), F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & (fold(F.col("_of"), folds) != held_out))
    return (rows.join(known, F.col("doc_id") == F.col("_of")).drop("_of")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
