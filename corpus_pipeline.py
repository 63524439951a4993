"""From raw documents to token ids, in five stages.

Each stage is a function of (spark, docs, tables_dir) and returns the documents
it keeps, which are written as Parquet and read again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklake.llm.encoding import encode_texts
from stocklake.llm.language import UNKNOWN, learn_languages
from stocklake.llm.mixing import mix_sources
from stocklake.llm.ngram_join import join_by_shingles
from stocklake.llm.pseudonyms import pseudonymise, secret_key
from stocklake.llm.queries import TOKENIZER
from stocklake.llm.tokens import default_tokenizer
from stocklake.session import fresh_path, ship_package

#: Twice the spread that chance gives the cosine of unrelated texts in 1024 dimensions.
LEAST_SCORE = 0.06
#: At this many characters half of that is asked for, since short texts share less with any language.
HALF_LENGTH = 100


def row_key() -> Column:
    """Names a row by its content; equal rows may stand in for each other."""
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text", "source")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document gets the language its text is in; those without a letter or unlike every language are dropped.

    How alike a text must be rises with its length towards ``LEAST_SCORE``.  If no
    document has a language to learn from, all with a letter stay, as undetermined.
    Null texts have no letter; repeated rows are judged alike.
    """
    profiles = learn_languages(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", F.lit(UNKNOWN))
    # a filter is not moved below explode, where it would predict a second time
    found = docs.select(F.struct("*").alias("doc"), F.explode(F.array(profiles.predict("text"))).alias("found"))
    length = F.length("doc.text")
    known = (F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= LEAST_SCORE * length / (length + HALF_LENGTH))
    columns = [F.col("found.lang_pred").alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns]
    return found.where(known).select(*columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with four fifths of their five-word shingles in common, the one with the smallest doc_id stays.

    Of rows equal in doc_id, text and source one stays; a text without words is no copy of another.
    """
    named = docs.select(F.struct("doc_id", row_key().alias("row")).alias("doc_id"), "text")
    kept = join_by_shingles(named, words=5, percent=80).where("doc_id = component_id").select("doc_id.row").distinct()
    return docs.select(F.struct("*").alias("doc"), row_key().alias("row")).join(kept, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document stays, with pseudonyms for personal data and secrets."""
    ship_package(spark)
    text = pseudonymise("text", secret_key(spark))["text"]
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One and a half times as many words as before, with the sources in their target shares; a document comes twice at most."""
    copies = mix_sources(docs.select("text", "source", row_key().alias("row"))).groupBy("row").agg(F.sum("copies").alias("copies")).where("copies > 0")
    taken = docs.select(F.struct("*").alias("doc"), row_key().alias("row")).dropDuplicates(["row"]).join(copies, "row")
    return taken.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")


def encode_to_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, as little-endian unsigned 32-bit integers."""
    ship_package(spark)
    encoded = docs.select("doc_id", encode_texts("text", default_tokenizer(TOKENIZER)).alias("ids"))
    return encoded.select("doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("near copies", keep_one_of_each_group),
    ("personal data", replace_personal_data),
    ("source mix", mix_to_weights),
    ("token ids", encode_to_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_path(spark, f"stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
