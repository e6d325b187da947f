"""Bounded samples of labelled texts for training, and the documents held out from it."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Longer texts are not trained on, which bounds a sample's size; all texts are scored.
LONGEST = 20_000


def held_out() -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int) -> pd.DataFrame:
    """Up to ``per_label`` texts of each label, chosen by a hash of ``doc_id`` from those not held out.

    ``labels`` holds ``doc_id`` and ``label``.  Returns ``text`` and ``label`` on the driver: at most
    ``per_label`` times ``LONGEST`` characters for each label.
    """
    fit = docs.filter(~held_out() & F.col("text").isNotNull()).select("doc_id", "text")
    usable = labels.filter(~held_out() & F.col("label").isNotNull()).select("doc_id", "label").distinct()
    sizes = F.broadcast(usable.groupBy("label").agg(F.count("*").alias("size")))
    # About twice as many as needed pass by their hash alone, so that no large label is ranked whole.
    drawn = usable.join(sizes, "label").filter(F.pmod(F.xxhash64("doc_id"), F.col("size")) < 2 * per_label)
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    chosen = drawn.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_label).select("doc_id", "label")
    found = fit.join(F.broadcast(chosen), "doc_id").filter(F.length("text").between(1, LONGEST))
    return found.toPandas().sort_values("doc_id", ignore_index=True)[["text", "label"]]
