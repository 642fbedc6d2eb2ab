"""Jobs of (spark, data_dir) that apply the operators to the corpus tables.

``data_dir`` holds documents (doc_id, text, lang, source, n_chars), labels
(doc_id, quality, toxic), embeddings (vec_id, embedding, label) and pages (page_id, url, html).
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import (
    bpe,
    filter_audit,
    licenses,
    merkle,
    mixing,
    quality,
    secret_scan,
    simhash,
    token_counts,
    topk,
    toxicity,
    vectors,
    warc,
)
from shopfloor.llm.tables import read_table
from shopfloor.session import new_run_dir


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id among its near duplicates."""
    groups = simhash.near_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's number of near duplicates under its label and the smallest vec_id among them."""
    return vectors.near_vectors(read_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score, by a model that has not seen the held-out ones."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.REJECT_BELOW).cast("int"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices of each document."""
    found = licenses.with_licenses(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "license.*")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of tokens, and digests of its ids and of what they decode to."""
    docs = read_table(spark, data_dir, "documents")
    coded = docs.select("doc_id", bpe.round_trip(F.col("text"), bpe.read_vocabulary()).alias("coded")).select("doc_id", "coded.*")
    return coded.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of tokens under a unigram model of all documents."""
    docs, vocabulary = read_table(spark, data_dir, "documents"), bpe.read_vocabulary()
    chances = token_counts.log_chances(docs, vocabulary)
    return docs.select("doc_id", token_counts.token_count(F.col("text"), vocabulary, chances).alias("n_tokens"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vec_id, the 20 other vectors with the highest integer inner products."""
    return topk.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return mixing.mix(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages under the shared folder and list the records as they read back."""
    archives = warc.write_archives(read_table(spark, data_dir, "pages"), new_run_dir(spark, "warc"))
    page = lambda c: F.expr(f"try_cast(substring({c}, {len(warc.PAGE_ID) + 1}) AS BIGINT)")
    return warc.read_archives(archives, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "intact"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in each document, as kind:start:end in code points."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.with_secrets(docs, secret_scan.train(secret_scan.labelled_samples(docs)))
    kinds = F.array(*map(F.lit, secret_scan.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    fixed = F.filter("secrets", lambda s: s["kind"] < len(secret_scan.FORMS))
    return found.select(
        "doc_id",
        *(count(place).alias(f"n_{form.kind}") for place, form in enumerate(secret_scan.FORMS)),
        F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's leaf in a Merkle tree of all, and whether the document as it is shown still proves the root.

    One document in five, by the CRC-32 of its doc_id, is shown with its text in lower case,
    as a test that the manifest finds changed texts.
    """
    docs = read_table(spark, data_dir, "documents")
    leaf = lambda text: merkle.digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), F.when(changed, leaf(lowered)).alias("shown"))
    proven = merkle.with_proofs(leaves, "doc_id", "source", "leaf")
    return proven.select(
        "row.doc_id", "row.leaf", "subroot", "root",
        F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"),
        merkle.folded(F.coalesce("row.shown", "row.leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score, by a model that has not seen the held-out ones."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each text filter removes from each source, in every order of applying the filters."""
    counts = filter_audit.mask_counts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return filter_audit.audit(counts)
