"""From raw documents to tokens of a balanced corpus, in five stages.

Each stage takes (spark, docs, base): docs are the documents that the stage before
kept, base is the folder of all tables. All but the last return documents again,
with the columns COLUMNS; other columns are left behind. ``run`` applies the
stages in order and writes what each returns to the cluster's shared folder, so a
lost executor costs a stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import bpe, language, mixing, pii, simhash
from fleetpulse.session import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that are in no known language, and set ``lang`` to the language found.

    Languages are learnt from the documents that have one. Null and empty texts,
    and those without a letter, are dropped. Where no document has a language,
    the others stay with a null one.
    """
    found = language.identify(docs.select(*COLUMNS), language.fit(docs))
    known = F.when(F.col("lang_pred") != language.UNKNOWN, F.col("lang_pred"))
    return found.where(~F.col("lang_rejected")).withColumn("lang", known).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest doc_id.

    Null and blank texts are duplicates of each other. A repeated doc_id stays
    once; documents without one are dropped.
    """
    groups = simhash.near_duplicates(docs, shingle=3, distance=2)
    first = groups.where(F.col("doc_id") == F.col("component")).select("doc_id").distinct()
    return docs.select(*COLUMNS).join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def redact_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data, plain or in disguise, by its kind in angle brackets. A null text becomes empty."""
    found = pii.find_spans(docs.select(*COLUMNS))
    return found.withColumns({"text": F.col("pii_redacted"), "n_chars": F.length("pii_redacted").cast("long")}).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take from each source what its weight asks for: a document comes up to three times, whole or in part.

    Texts without words are left out.
    """
    docs = docs.select(*COLUMNS)
    _, parts = mixing.mix(docs)
    return mixing.mixed_texts(docs, parts).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every text, packed as little-endian unsigned 32-bit integers; none for a null or empty text."""
    encoded = bpe.encode(docs.select(*COLUMNS), bpe.share_ranks(spark, bpe.read_ranks()))
    return encoded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("identify_languages", identify_languages),
    ("drop_near_duplicates", drop_near_duplicates),
    ("redact_personal_data", redact_personal_data),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The tokens of all documents that the stages keep."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), name)
    return docs
