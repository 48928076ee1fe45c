"""The corpus pipeline: from raw documents to packed training windows.

Each stage is a function of (session, documents so far, source folder).  Its
result is written as Parquet and read again as the next stage's documents, so a
lost executor never sends work back past a stage.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from trialhouse.llm import decontaminate, minhash, packing, secrets, toxicity
from trialhouse.llm.graph import checkpoint_folder, read


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the labelled examples nearest to them do not mark as toxic."""
    return toxicity.without_toxic(docs, read(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return minhash.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_contaminated(docs, read(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars`` counted anew."""
    return secrets.without_secrets(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents in windows of 1024 tokens, with their token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each stage's table lies in the session's shared checkpoint folder."""
    base = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
