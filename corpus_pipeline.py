"""From raw documents to packed training sequences, in stages.

Each stage takes the session, the documents its predecessor kept and the
folder of all tables. All but the last return documents with unchanged
columns. ``run`` stores what each stage returns and hands on the stored table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tasador.llm.decontamination import drop_leaks
from tasador.llm.packing import pack_documents
from tasador.llm.quality_rules import evaluate_rules, passes
from tasador.llm.secret_scan import redact
from tasador.llm.similarity_join import drop_similar
from tasador.session import land, scratch_path
from tasador.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail no quality rule."""
    return evaluate_rules(docs).where(passes("full")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by at least 80 % common five-word shingles."""
    return drop_similar(docs, n=5, percent=80)


def keep_benchmarks_out(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    return redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("quality rules", keep_good_texts),
    ("similar documents", keep_one_of_similar),
    ("benchmark leaks", keep_benchmarks_out),
    ("secrets", blank_out_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, sf_dir), scratch_path(spark, name.replace(" ", "-")))
    return docs
