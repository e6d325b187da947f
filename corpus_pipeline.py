"""From raw documents to packed training sequences.

Each stage takes all documents that the one before kept and returns those it keeps, with all their
columns; the last returns the packed pieces.  ``run`` stores every stage's result under the shared
folder and reads it back for the next, so a lost executor costs no more than the current stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.config import read_table
from feedwright.llm import language_id, overlap_join, packing, toxicity
from feedwright.llm.storage import sent_if_small, stored
from feedwright.llm.tokens import tokenizer_file

#: A text is kept if some language reaches this mean probability, or if its positions, in whatever languages, reach
#: this mean of their highest one: passages in several languages are surely recognised, random characters are not.
LEAST_LANGUAGE, LEAST_SURE = 0.4, 0.9


def kept_by(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], added: list[str], condition: str | Column) -> DataFrame:
    """The rows of ``docs`` that meet ``condition`` on the columns ``added`` by ``judge``, with their own columns of such names."""
    own = {c: f"_own_{c}" for c in docs.columns if c.lower() in added}
    judged = judge(docs.withColumnsRenamed(own)).filter(condition).drop(*added)
    return judged.withColumnsRenamed({hidden: c for c, hidden in own.items()}).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents below the toxicity threshold, learned from the table ``labels``; null and empty texts are judged as empty."""
    model = toxicity.train_on(docs, read_table(spark, sf_dir, "labels"))
    return kept_by(docs, lambda d: toxicity.score_toxicity(d, model), ["toxicity"], f"toxicity < {toxicity.TOXIC}")


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one or more languages the network recognises; texts without a letter, null ones too, go."""
    model = language_id.train_on(docs)
    known = (F.col("lang_pred") != language_id.NO_LANGUAGE) & ((F.col("lang_score") >= LEAST_LANGUAGE) | (F.col("lang_sure") >= LEAST_SURE))
    return kept_by(docs, lambda d: language_id.predict_languages(d, model), ["lang_pred", "lang_score", "lang_sure"], known)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and every text without words."""
    copies = sent_if_small(overlap_join.near_duplicates(docs).filter("component_id <> doc_id").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
