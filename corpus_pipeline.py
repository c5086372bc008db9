"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before kept. Texts of low quality go, then exact copies, then
all but one of each group of near copies; live secrets are blanked out, and what is left is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import dedup, ngram_join, packing, quality, secrets
from quarry.llm.graph import settled, small_side
from quarry.session import fresh_dir
from quarry.sources.tables import table_path


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``dropped``; only those ids are moved if they are few."""
    return docs.join(small_side(settled(dropped.select("doc_id").distinct())), "doc_id", "left_anti").select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that surprise the model of trusted texts in their language."""
    model = quality.fit(quality.trusted_texts(docs, spark.read.parquet(table_path(sf_dir, "labels"))))
    return _without(docs, quality.surprises(docs, model).filter("not keep"))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _without(docs, dedup.duplicate_groups(docs).filter("not kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group linked by a similarity of 0.8 over five-word shingles."""
    return _without(docs, ngram_join.similar_documents(docs).filter("component_id != doc_id"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blank out credentials that look live."""
    return secrets.redact(docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all texts into sequences of 4,096 tokens, ids included."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", good_quality),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("secrets", without_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, writing each result to the shared work folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_dir(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
