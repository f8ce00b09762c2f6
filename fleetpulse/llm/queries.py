"""Each operator applied to its whole table, reduced to identifiers, figures and digests.

Every function takes (spark, base), where base is the folder of the tables.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import bpe, language, lexical_search, manifest, mixing, neighbours, packing, pii, quality, simhash, suffix_dedup, url_filter, winnowing
from fleetpulse.session import materialize

URL_ENTRIES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{table}.parquet")


def _fold(key: str, folds: int) -> Column:
    """A row's fold for holding out, from its key as text; null keys are in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def judged_urls(spark: SparkSession, base: str) -> DataFrame:
    """The listed entry that decides each page's URL, and the verdict."""
    entries = spark.createDataFrame(URL_ENTRIES, "host string, path string, verdict string")
    return url_filter.judge(_read(spark, base, "pages").select("page_id", "url"), entries, ["page_id"])


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document, learnt from two thirds of those with one."""
    docs = _read(spark, base, "documents").select("doc_id", "text", "lang").withColumn("held_out", _fold("doc_id", 3) == 1)
    model = language.fit(docs.where(~F.col("held_out")))
    return language.identify(docs.drop("lang"), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected")
    )


def document_pii(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in each document: counts of plain identifiers, and all spans."""
    found = pii.find_spans(_read(spark, base, "documents").select("doc_id", "text"))
    counts = [F.regexp_count("pii_plain", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(F.col("pii_plain").cast("binary"), 256).alias("base_sha256"), F.col("pii_spans").alias("spans")
    )


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Byte-level BPE tokens of each document, and the text that they decode to."""
    ranks = bpe.share_ranks(spark, bpe.read_ranks())
    decoded = bpe.decode(bpe.encode(_read(spark, base, "documents").select("doc_id", "text"), ranks).drop("text"), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality of each document, learnt from four fifths of the labelled ones."""
    docs = _read(spark, base, "documents").select("doc_id", "text")
    trees = quality.fit(docs, _read(spark, base, "labels").where(_fold("doc_id", 5) != 0), "quality")
    return quality.score(docs, trees, out="score").select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprints of three-word shingles, and the groups that links of two bits or fewer make."""
    found = simhash.near_duplicates(_read(spark, base, "documents"), shingle=3, distance=2)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with weights 1, 2 and 3 in turn."""
    documents, parts = mixing.mix(_read(spark, base, "documents"))
    taken = parts.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return documents.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Each document's fingerprint beside that of an edited text, whose last quarter comes from the next document."""
    docs = _read(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    laid, following = winnowing.followed(docs, "doc_id", ["text"])
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    texts = laid.withColumn("next_text", F.coalesce(following("text"), F.lit(""))).select(
        "doc_id", "text", "range", "is_copy", n.cast("long").alias("n_chars"), edited.alias("edited")
    )
    kept = texts.withColumns({"kept": winnowing.winnow(F.col("text")), "edited_kept": winnowing.winnow(F.col("edited"))})
    hashes = kept.withColumns({"hashes": winnowing.kept_hashes(F.col("kept"))}).withColumn("next_hashes", following("hashes"))
    return hashes.where(~F.col("is_copy")).select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        winnowing.as_text(F.col("kept")).alias("fingerprint"),
        winnowing.as_text(F.col("edited_kept")).alias("edited_fingerprint"),
        winnowing.likeness(F.col("hashes"), winnowing.kept_hashes(F.col("edited_kept"))).alias("near_edited"),
        winnowing.likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
    )


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the strings of 400 bytes that occur more than once."""
    left = suffix_dedup.remove_repeats(_read(spark, base, "documents"), length=400)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return left.select(
        "doc_id",
        "n_bytes",
        gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    rows = _read(spark, base, "embeddings")
    return neighbours.search(rows, rows.where(F.col("vec_id") % 20 == 0), k=20)


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best by their words."""
    return lexical_search.search(_read(spark, base, "documents"), _read(spark, base, "benchmark"), k=20)


def document_manifest(spark: SparkSession, base: str) -> DataFrame:
    """A Merkle proof of each document, tried on a copy in which a third of the texts are lower-cased."""
    docs = _read(spark, base, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(_fold("doc_id", 3) == 0, lowered).otherwise(F.col("text"))
    leaves = docs.select(
        "doc_id", "lang", manifest.leaf(*map(F.col, fields)).alias("leaf"), manifest.leaf(*map(F.col, fields[:-1]), changed).alias("copy_leaf")
    )
    proven = manifest.manifest(leaves, group="lang", order=["doc_id"])
    folded = proven.withColumn("folded_root", manifest.fold(F.col("copy_leaf"), F.col("path")))
    return folded.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        manifest.digest(manifest.siblings(F.col("path"))).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 2,048 tokens."""
    vocabulary = packing.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pieces(_read(spark, base, "documents").select("doc_id", "text"), vocabulary, length=2048)
    sizes = materialize(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return packing.pack(sizes, length=2048)
