"""Entry points that run the corpus operators with production settings over full tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from pawledger.llm import quality_rules
from pawledger.llm.conversations import compute_repair_edits, build_repair_report
from pawledger.llm.corpus import doc_id, held_out, read_table
from pawledger.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
)
from pawledger.llm.fixity import audit_replicas, build_tree
from pawledger.llm.identifiers import BASE_KINDS
from pawledger.llm.language import fit_prototypes, identify_language
from pawledger.llm.manifest import Manifest, proof_digest, write_manifest
from pawledger.llm.mixing import Mixture
from pawledger.llm.pii import detect_pii
from pawledger.llm.quality_model import KEEP_THRESHOLD, fit_quality_model, quality_score
from pawledger.llm.sharding import write_shards
from pawledger.llm.simhash import find_near_duplicate_groups
from pawledger.llm.token_store import write_token_store
from pawledger.llm.url_templates import build_template_tree
from pawledger.llm.urls import ALLOW, BLOCK, UrlRule, label_pages
from pawledger.session import run_concurrently, new_scratch_path

RULE_VERDICTS_SQL_FILE = Path(__file__).parent / "sql" / "rule_verdicts.sql"

# Manual allow/block rules by host and path. These override the learned templates.
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def token_checksums(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents as a token store, and read back each one's position, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    return write_token_store(
        docs, output or new_scratch_path(spark, "tokens")
    ).checksums()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: base span counts by kind, their digest, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pii_df = detect_pii(read_table(spark, data_dir, "documents")).documents
    return pii_df.withColumn("base", F.filter("spans", lambda span: span.base)).select(
        "key.doc_id",
        *map(count_base_spans, BASE_KINDS),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size("base")).cast("long").alias("n_discovered"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes fitted on the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(docs, fit_prototypes(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights 1, 2, 3 assigned round-robin."""
    return Mixture(read_table(spark, data_dir, "documents")).allocation()


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it contains."""
    docs = read_table(spark, data_dir, "documents")
    return build_contamination_report(
        docs, find_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    )


def shard_placement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents as shards, and read back each document's location."""
    return write_shards(
        read_table(spark, data_dir, "documents"),
        output or new_scratch_path(spark, "shards"),
    ).placement()


def replica_audit(spark: SparkSession, primary: str, replica: str) -> DataFrame:
    """Return the records that differ between two folders of web archives."""
    build_tasks = [
        partial(build_tree, spark, folder, new_scratch_path(spark, "tree"))
        for folder in (primary, replica)
    ]
    return audit_replicas(*run_concurrently(spark, build_tasks))


def quality_weights(spark: SparkSession, data_dir: str) -> np.ndarray:
    """Fit the quality classifier on the labels that are not held out, and return its weights."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's score and predicted label for each document."""
    score = quality_score(spark, quality_weights(spark, data_dir))
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select(doc_id(), held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= KEEP_THRESHOLD).cast("int"))


def rule_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the rule ledger, and return each document's main metrics and its verdict under the current policy."""
    ledger_path = output or new_scratch_path(spark, "ledger")
    quality_rules.build_rule_ledger(
        read_table(spark, data_dir, "documents")
    ).write.parquet(ledger_path)
    return quality_rules.apply_policy(spark.read.parquet(ledger_path)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality_rules.fails_any(quality_rules.BASE_RULES).alias("base_failed"),
        "kept",
        "failures",
        "policy",
    )


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each rule of each policy rejects, and what removing the rule would recover."""
    return quality_rules.compute_ablations(
        quality_rules.build_rule_ledger(read_table(spark, data_dir, "documents"))
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's violations and its minimum-cost repair."""
    return build_repair_report(
        compute_repair_edits(read_table(spark, data_dir, "conversations"))
    )


def document_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> Manifest:
    """Write a Merkle manifest of the current documents."""
    return write_manifest(
        read_table(spark, data_dir, "documents"),
        output or new_scratch_path(spark, "manifest"),
    )


def verification_report(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify each row against the manifest, replacing its proof with the proof's digest."""
    results = manifest.verify(docs).withColumn("proof", proof_digest(col("proof")))
    return results.withColumnRenamed("proof", "proof_sha256")


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[UrlRule] = URL_RULES
) -> DataFrame:
    """Allow or block each page's URL using the rules, falling back to templates learned from the fetched pages."""
    pages = read_table(spark, data_dir, "pages")
    verdicts = build_template_tree(label_pages(pages)).judge(
        pages.select("page_id", "url"), rules
    )
    return verdicts.select("row.page_id", *verdicts.drop("row").columns)
