"""The operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    alignment, exact_search, language, mixing, near_duplicates, near_vectors, neighbours, packing,
    ranked_search, sharding, token_files, toxicity,
)
from tickloom.llm.tokens import tokenizer_path
from tickloom.session import fresh_dir
from tickloom.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the data folder as it is stored."""
    return spark.read.parquet(table_path(root, name))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences; one row per piece with its checksum."""
    pieces = packing.pack_documents(read(spark, root, "documents"),
                                    tokenizer_path("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to ORC and describe them as read back."""
    path = fresh_dir(spark, "token-ids")
    token_files.write_token_files(read(spark, root, "documents"), path,
                                  tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return token_files.ids_checksum(token_files.read_token_files(spark, path))


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language with models that never saw the held-out quarter."""
    docs = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.filter(~held_out))
    return language.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"),
                                                          "lang_pred", "score")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's toxicity with a model that never saw the held-out fifth."""
    docs = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs.filter(~held_out), read(spark, root, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def shuffled_shards(spark: SparkSession, root: str, n_shards: int = 24) -> DataFrame:
    """Shuffle all documents into shards of equal row counts and describe them as read back."""
    path = fresh_dir(spark, "shards")
    sharding.write_shards(read(spark, root, "documents"), path, n_shards, seed=17)
    text = F.coalesce("text", F.lit(""))
    return spark.read.parquet(path).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def _embeddings(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "embeddings").select("vec_id", F.col("embedding").alias("vector"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding by inner product."""
    return neighbours.nearest_neighbours(_embeddings(spark, root), F.col("vec_id") % 20 == 0, k=20)


def best_integer_matches(spark: SparkSession, root: str) -> DataFrame:
    """The exact 10 best integer inner products of every hundredth embedding."""
    return exact_search.exact_top_k(_embeddings(spark, root), F.col("vec_id") % 100 == 0, k=10)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their 4-word shingles, directly or over others."""
    return near_duplicates.near_duplicates(read(spark, root, "documents"), percent=80, words_each=4).select(
        "doc_id", "n_shingles", "component_id", "kept")


def language_mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to repeat each document so that rarer languages get a larger share of the tokens."""
    docs = read(spark, root, "documents")
    model = mixing.train(docs, domain="lang")
    described = mixing.describe(docs, model).select("doc_id", "tokens", "posterior")
    return mixing.fit_rates(described, model, mixing.flattened_weights)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, directly or over others."""
    return near_vectors.near_vectors(_embeddings(spark, root), min_cosine=0.95)


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents that match each benchmark item best by its words."""
    return ranked_search.rank_documents(read(spark, root, "documents"), read(spark, root, "benchmark"), k=10)


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers' tokens match in every document."""
    return alignment.align_tokenizers(read(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"),
                                      tokenizer_path("piece_bpe_32k.model"))
