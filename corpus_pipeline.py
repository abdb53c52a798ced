"""From raw documents to packed training sequences, in five stages.

Each stage takes what the stage before it kept, as Parquet.  Every stage but
the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import language, mixing, near_duplicates, packing, toxicity
from tickloom.llm.queries import read
from tickloom.llm.storage import store
from tickloom.llm.tokens import tokenizer_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier learned from the labels finds toxic."""
    model = toxicity.train(docs, read(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be determined."""
    return language.keep_identified(docs, language.train(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its 5-word shingles."""
    return near_duplicates.keep_one_per_group(docs)


def mixed_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that rarer languages get a larger share of the tokens."""
    model = mixing.train(docs, domain="lang")
    rated = mixing.fit_rates(mixing.describe(docs, model), model, mixing.flattened_weights)
    return mixing.take_by_rate(rated)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2,048 with balanced cost."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", without_toxic),
    ("language", in_known_language),
    ("near duplicates", without_near_duplicates),
    ("mixing", mixed_languages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of a data folder; each result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
