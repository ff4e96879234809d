"""From raw documents to training tokens in five stages.

Each stage works on everything the one before it kept. `run` writes each result as
Parquet below the session's shared folder and reads it back, so a lost executor never
repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetstats.llm import mixing, piece_encoding, quality_rules, repeated_passages, shingle_join
from fleetstats.llm.common import saved, table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Learn quality rules from the labelled documents; those the rules reject go."""
    return quality_rules.keep_good(docs, quality_rules.fit(docs, table(spark, data_dir, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates (five-word shingles, similarity 0.8), the smallest doc_id stays."""
    return shingle_join.drop_near_duplicates(docs, words=5, percent=80)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages of 20 words or more stay only where they occur first."""
    return repeated_passages.cut_repeats(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources come near their target shares; a document stands in the result once per copy."""
    return mixing.repeat_documents(docs, mixing.mix(saved(mixing.document_sizes(docs), "document_sizes")))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document with the vocabulary in the folder $TOKENIZER_DIR, and their decoded text."""
    return piece_encoding.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
