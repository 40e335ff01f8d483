"""From raw documents to packed training sequences, in five stages.

Toxic documents and those in no recognisable language go, one document of each group of
near copies stays, documents that repeat benchmark passages go, and the rest is packed.
Every stage reads all that the one before it kept, from a table written in between.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.decontamination import mark_benchmark_words
from clientele.llm.language_id import UNKNOWN, identify_languages, learn_languages
from clientele.llm.packing import pack_documents
from clientele.llm.similarity_join import group_similar
from clientele.llm.tables import documents, labels
from clientele.llm.toxicity import learn_toxicity, score_toxicity
from clientele.session import stored
from clientele.sources.tables import read_table

#: Documents with at least this toxicity score go.
TOXIC = 0.3


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose `doc_id` isn't among the rejected."""
    return docs.join(stored(rejected.select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    scored = score_toxicity(docs, *learn_toxicity(docs, labels(spark, data_dir)))
    return without(docs, scored.where(F.col("score") >= TOXIC))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without texts that are null or have no letter."""
    model = learn_languages(docs)
    if not model.languages:  # texts with letters are unknown then, too
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return without(docs, identify_languages(docs, model).where(F.col("lang_pred") == UNKNOWN))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; rows that share an id count as one document."""
    kept = without(docs, group_similar(docs).where("doc_id != component_id"))
    repeated = stored(kept.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return without(kept, repeated).unionByName(once.select(*docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    marked = mark_benchmark_words(docs, read_table(spark, data_dir, "benchmark"))
    return without(docs, marked.where(F.size("places") > 0))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_each_group),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over `documents`; one row for each packed piece."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
