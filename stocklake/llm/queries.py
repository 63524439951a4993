"""The operators applied to whole tables: functions of (spark, tables_dir)."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklake.llm.alignment import align_texts
from stocklake.llm.encoding import decode_ids, encode_texts
from stocklake.llm.language import learn_languages
from stocklake.llm.mixing import mix_sources
from stocklake.llm.neighbours import link_embeddings
from stocklake.llm.ngram_join import join_by_shingles
from stocklake.llm.packing import read_packed, write_packed
from stocklake.llm.pseudonyms import pseudonymise, secret_key
from stocklake.llm.repeats import remove_repeats
from stocklake.llm.scoring import score_texts
from stocklake.llm.sharding import assign_shards, rendezvous_shard
from stocklake.llm.tokens import default_tokenizer
from stocklake.session import fresh_path, ship_package

SHARDS = 8
TOKENIZER = "word_bpe_49k.json"
BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
END_ID = 2


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    profiles = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), profiles.predict("text").alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times all documents takes from each."""
    mixed = mix_sources(documents(spark, tables_dir), weights=(5, 2, 1), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    keyed = documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    sharded = assign_shards(keyed, "doc_id", [1.0] * SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard")
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed token ids of all documents, written to the shared folder and read back."""
    path = fresh_path(spark, "packed")
    write_packed(documents(spark, tables_dir), path, default_tokenizer(TOKENIZER), END_ID)
    return read_packed(spark.read.parquet(path), lambda ids: (zlib.crc32(ids.tobytes()),), "ids_crc32 long")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    ship_package(spark)
    tokenizer = default_tokenizer(TOKENIZER)
    encoded = documents(spark, tables_dir).select("doc_id", encode_texts("text", tokenizer).alias("ids"))
    return encoded.withColumn("decoded", decode_ids("ids", tokenizer)).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudonymise_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with pseudonyms for personal data and secrets.

    The setting ``stocklake.pseudonyms.key`` holds the secret key; without it each run draws its own.
    """
    ship_package(spark)
    replaced = pseudonymise("text", secret_key(spark))
    return documents(spark, tables_dir).select("doc_id", replaced.alias("new")).select("doc_id", "new.text", "new.n_replaced")


def join_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents: nine tenths of their three-word shingles in common."""
    return join_by_shingles(documents(spark, tables_dir), words=3, percent=90)


def link_all_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all embeddings, whatever their labels."""
    return link_embeddings(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), least=0.9)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages of 400 bytes or more that also occur elsewhere."""
    return remove_repeats(documents(spark, tables_dir), span=400)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probabilities of all documents, by a model of nine tenths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    scores = score_texts(documents(spark, tables_dir), ~held_out)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def align_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a piece model meet in every document."""
    return align_texts(documents(spark, tables_dir), default_tokenizer(BYTE_LEVEL), default_tokenizer(PIECES))
