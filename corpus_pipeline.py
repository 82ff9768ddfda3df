"""Corpus pipeline from raw documents to token shards: filter, deduplicate, decontaminate, mix and encode.

Each stage consumes the previous stage's output. Results are materialized to Parquet in the shared
folder, so losing an executor recomputes at most part of one stage. All stages accept nulls in any
column, duplicate rows, extra columns and empty input. Long texts are processed whole, so memory
usage grows with text length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawledger.llm.corpus import read_table
from pawledger.llm.decontamination import find_benchmark_matches, drop_contaminated
from pawledger.llm.mixing import Mixture
from pawledger.llm.plans import quality_weights
from pawledger.llm.quality_model import filter_by_quality_score
from pawledger.llm.simhash import drop_near_duplicates
from pawledger.llm.token_store import write_token_store
from pawledger.session import new_scratch_path, materialize_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier for ``sf_dir``. Null text is scored as an empty string."""
    return filter_by_quality_score(docs, quality_weights(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share, preserving ids. Texts with no words are dropped."""
    return Mixture(docs).documents()


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, as token ids and read back its position, length and checksum."""
    return write_token_store(
        docs, output or new_scratch_path(spark, "tokens")
    ).checksums()


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing the token store to ``output`` or the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_kwargs = {"output": output} if stage is encode_tokens else {}
        docs = materialize_to_parquet(stage(spark, docs, sf_dir, **stage_kwargs))
    return docs
