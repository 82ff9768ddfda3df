"""PII detection using fixed formats and context patterns bootstrapped from them.

Based on Riloff and Jones (AAAI 1999) and Agichtein and Gravano's Snowball (2000). Fixed-format identifiers
are the seeds. The words around each identifier-like string are its *patterns*, and patterns and distinct
*instances* form a bipartite graph over the corpus. A pattern is trusted when its instances are mostly known
to be of one kind. Its other instances then become known, which may in turn make more patterns trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from pawledger.llm.batches import (
    limit_batch_bytes,
    iter_chunk_slices,
    strings,
    texts_to_buffer,
)
from pawledger.llm.corpus import wrap_rows_in_struct, row_key, sanitize_text
from pawledger.llm.identifiers import BASE_KINDS, SeedMatcher, hash_identifier, mentions
from pawledger.llm.joins import salted_left_join
from pawledger.operators.frames import create_literal_df
from pawledger.session import materialize_to_parquet

# The weight of an unknown instance as evidence against a pattern (an instance of another kind weighs 1), and
# the smoothing term added to every pattern's denominator. Six seeds and nothing else give a confidence of 0.75.
UNKNOWN_WEIGHT = 0.25
CONFIDENCE_SMOOTHING = 2.0

# Custom seeds are broadcast to every task, so seed sets larger than this are rejected.
MAX_SEED_CHARS = 4 << 20

_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32(), "kind": pa.string()}
_MENTION_TYPE = pa.struct(
    _SPAN_FIELDS
    | {
        "instance": pa.int64(),
        "distinctive": pa.bool_(),
        "patterns": pa.list_(pa.string()),
    }
)
_SCAN_SCHEMA = """key struct<doc_id: long, text_hash: long>, mentions array<struct<
    start: int, end: int, kind: string, instance: long, distinctive: boolean, patterns: array<string>>>"""
_TEXT_CHUNK_BYTES = 1 << 20


class PiiFindings(NamedTuple):
    """The result of :func:`detect_pii`.

    ``documents`` has each input row's ``key`` and its ``spans``, sorted by start and kind. A span has ``start``
    and ``end`` offsets in code points, ``kind``, ``confidence``, and ``base``, which is true for fixed formats.
    ``patterns`` lists the trusted patterns with their ``kind``, ``confidence`` and ``instances``.
    ``converged`` is false if bootstrapping stopped at the iteration limit.
    """

    documents: DataFrame
    patterns: DataFrame
    converged: bool


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.75,
    iterations: int | None = None,
) -> PiiFindings:
    """Detect identifiers in each full text. ``seeds`` (``kind``, ``value``) adds examples of any kind and format.

    Texts are scanned once, in time and memory linear in their length. Iterations use only hashes and patterns,
    and continue until nothing new is found. Duplicate texts add no evidence, because pattern-instance edges are
    deduplicated. Seeds are reported wherever they occur, as are discovered instances too long to recur by
    chance; shorter instances are reported only within a trusted pattern. No span is reported over a base span.
    Ties between kinds for an instance or a pattern are broken alphabetically.

    Null and empty texts have no spans, duplicate rows get the same spans, and empty input gives empty output.
    Seeds containing a null are ignored, as are extra columns.
    """
    spark = docs.sparkSession
    limit_batch_bytes(spark)
    custom_seeds = [] if seeds is None else _collect_custom_seeds(seeds)
    seeds_bc = spark.sparkContext.broadcast([value for _, value in custom_seeds])
    texts = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
    scanned = materialize_to_parquet(
        texts.mapInArrow(partial(_scan, seeds=seeds_bc), _SCAN_SCHEMA)
    )
    mentions_df = scanned.select("key", inline("mentions"))
    edges = materialize_to_parquet(
        mentions_df.select("instance", explode("patterns").alias("pattern")).distinct()
    )

    custom_df = create_literal_df(
        spark,
        "instance long, kind string",
        [(hash_identifier(value), kind) for kind, value in custom_seeds],
    )
    all_seeds = (
        mentions_df.select("instance", "kind")
        .dropna()
        .union(custom_df)
        .groupBy("instance")
        .agg(F.min("kind").alias("kind"))
    )
    known = materialize_to_parquet(all_seeds.withColumn("confidence", lit(1.0)))
    for _ in islice(count(), iterations or None):
        patterns = materialize_to_parquet(
            _score_patterns(edges, known).filter(col("confidence") >= min_confidence)
        )
        if converged := patterns.isEmpty():
            break
        discovered = materialize_to_parquet(
            _score_instances(edges, patterns).join(known, "instance", "anti")
        )
        if converged := discovered.isEmpty():
            break
        known = known.unionByName(discovered)
    return PiiFindings(
        _combine_spans(
            scanned, _filter_accepted_mentions(mentions_df, known, patterns)
        ),
        patterns,
        converged,
    )


def redact(docs: DataFrame, findings: PiiFindings) -> DataFrame:
    """Replace each detected span in ``text`` with its kind in brackets. Overlapping spans are merged."""

    @arrow_udf("string")
    def mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                _mask_spans(text.as_py(), row_spans.as_py())
                for text, row_spans in zip(texts, spans)
            ],
            pa.string(),
        )

    docs_with_pii = findings.documents.filter(size("spans") > 0).dropDuplicates(["key"])
    rows = wrap_rows_in_struct(docs, key=row_key()).join(docs_with_pii, "key", "left")
    masked_text = mask_texts(
        when(isnotnull("spans"), sanitize_text("row.text")), col("spans")
    )
    return rows.select(
        col("row").withField("text", coalesce(masked_text, "row.text")).alias("row")
    ).select("row.*")


def _scan(
    batches: Iterator[pa.RecordBatch], seeds: Broadcast
) -> Iterator[pa.RecordBatch]:
    matcher = SeedMatcher(seeds.value)
    for batch in batches:
        for chunk in iter_chunk_slices(
            texts_to_buffer(batch["text"])[1], _TEXT_CHUNK_BYTES
        ):
            chunk_mentions = pa.array(
                [mentions(text, matcher) for text in strings(batch["text"][chunk])],
                pa.list_(_MENTION_TYPE),
            )
            yield pa.record_batch(
                {"key": batch["key"][chunk], "mentions": chunk_mentions}
            )


def _collect_custom_seeds(seeds: DataFrame) -> list[tuple[str, str]]:
    valid_seeds = (
        seeds.select("kind", sanitize_text("value").alias("value")).dropna().distinct()
    )
    if (
        valid_seeds.agg(
            zeroifnull(F.sum(length("kind") + length("value") + 1))
        ).first()[0]
        > MAX_SEED_CHARS
    ):
        raise ValueError(f"The seeds have more than {MAX_SEED_CHARS} characters")
    return [tuple(row) for row in valid_seeds.collect()]


def _score_patterns(edges: DataFrame, known: DataFrame) -> DataFrame:
    """Return each pattern's top kind, with that kind's smoothed share of the pattern's evidence as confidence."""
    evidence = coalesce("confidence", lit(UNKNOWN_WEIGHT)).cast("decimal(7, 6)")
    by_kind = (
        salted_left_join(edges, known, "instance", "pattern")
        .groupBy("pattern", "kind")
        .agg(F.sum(evidence).alias("evidence"), F.count("*").alias("instances"))
    )
    best = min_by(
        struct("evidence", "kind"),
        when(isnotnull("kind"), struct(-col("evidence"), "kind")),
    )
    return by_kind.groupBy("pattern").agg(
        best["kind"].alias("kind"),
        (best["evidence"] / (F.sum("evidence") + CONFIDENCE_SMOOTHING)).alias(
            "confidence"
        ),
        F.sum("instances").alias("instances"),
    )


def _score_instances(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """Label each instance of a trusted pattern with the kind and confidence of its highest-confidence pattern."""
    trusted_edges = salted_left_join(
        edges, patterns.drop("instances"), "pattern", "instance"
    ).dropna()
    best = min_by(struct("confidence", "kind"), struct(-col("confidence"), "kind"))
    return trusted_edges.groupBy("instance").agg(
        best["kind"].alias("kind"), best["confidence"].alias("confidence")
    )


def _filter_accepted_mentions(
    mentions_df: DataFrame, known: DataFrame, patterns: DataFrame
) -> DataFrame:
    """Return the mentions of known instances to report in addition to the base spans."""
    candidates = mentions_df.filter(isnull("kind")).drop("kind")
    known_mentions = salted_left_join(candidates, known, "instance", "key").filter(
        isnotnull("kind")
    )
    always_report = col("distinctive") | (col("confidence") == 1)
    if patterns.isEmpty():
        return known_mentions.filter(always_report)
    context_dependent = known_mentions.filter(~always_report).withColumn(
        "pattern", explode("patterns")
    )
    trusted_patterns = patterns.select("pattern", lit(True).alias("trusted"))
    context_matches = salted_left_join(
        context_dependent, trusted_patterns, "pattern", "key"
    ).filter("trusted")
    return known_mentions.filter(always_report).union(
        context_matches.select(*known_mentions.columns)
    )


def _combine_spans(scanned: DataFrame, accepted: DataFrame) -> DataFrame:
    def build_span(mention: Column, confidence: Column, is_base: bool) -> Column:
        return struct(
            mention["start"].alias("start"),
            array_position(lit(list(BASE_KINDS)), mention["kind"]).alias("order"),
            mention["end"].alias("end"),
            mention["kind"].alias("kind"),
            confidence.alias("confidence"),
            lit(is_base).alias("base"),
        )

    accepted_span = build_span(struct("start", "end", "kind"), col("confidence"), False)
    added_df = accepted.groupBy("key").agg(collect_set(accepted_span).alias("added"))
    base_mentions = F.filter("mentions", lambda mention: mention["kind"].isNotNull())
    base_df = scanned.select(
        "key",
        transform(
            base_mentions, lambda mention: build_span(mention, lit(1.0), True)
        ).alias("base"),
    )
    sorted_spans = sort_array(concat("base", coalesce("added", array())))
    return base_df.join(added_df, "key", "left").select(
        "key",
        transform(sorted_spans, lambda span: span.dropFields("order")).alias("spans"),
    )


def _mask_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, offset = [], 0
    for span in spans:
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"[{span['kind']}]"]
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]])
