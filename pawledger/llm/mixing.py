"""Mix sources to target weights using exact word budgets.

Every document has a deterministic, hash-based position within its source. A source is read in that order,
for multiple epochs if needed, until its word budget is exhausted. Prefix sums over the document sizes locate
that *cutoff*. With one cutoff per source, each document can be sampled independently, so the texts are never
sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_repeat,
    call_function,
    col,
    concat,
    count,
    create_map,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    split,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from pawledger.llm.corpus import (
    WORD_PATTERN,
    wrap_rows_in_struct,
    doc_id,
    row_key,
    sanitize_text,
)
from pawledger.llm.joins import join_side_table
from pawledger.llm.prefix_sums import with_prefix_sums
from pawledger.session import materialize_to_parquet

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


class Mixture:
    """A weighted mixture of ``docs`` (``doc_id``, ``text``, ``source``) with ``volume`` times their word count.

    ``weights`` is either a mapping from source to weight, which excludes unlisted sources, or a sequence
    assigned round-robin to the sources in code point order, nulls last. No source is read more than
    ``max_epochs`` times; any shortfall is redistributed among the other sources by weight.

    A null text has no words, and a null source is treated like any other. Duplicate rows each count, and if
    the cutoff falls on them they split its words equally, rounded down. Empty input gives empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights = (1, 2, 3),
        volume: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ):
        if (
            min(
                weights.values() if isinstance(weights, Mapping) else weights,
                default=-1,
            )
            < 0
        ):
            raise ValueError("Give at least one weight, and none below zero")
        self._docs = docs
        self._place = struct(
            xxhash64(lit(seed), row_key()).alias("lot"), row_key().alias("key")
        )
        num_words = regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long")
        self._sizes = materialize_to_parquet(
            docs.select(
                doc_id(),
                _source_group_key(),
                self._place.alias("place"),
                num_words.alias("size"),
            )
        )

        sources = materialize_to_parquet(
            self._sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
        )
        budgets = materialize_to_parquet(
            _allocate_budgets(
                materialize_to_parquet(_assign_weights(sources, weights)),
                volume,
                max_epochs,
            )
        )
        self._cuts = materialize_to_parquet(
            budgets.join(_cuts(self._sizes, budgets), "group", "left")
        )

    def allocation(self) -> DataFrame:
        """Return each input row's ``size`` and words ``taken``, with its source's ``source_size`` and ``target``."""
        sampled_words = col("size") * _num_full_copies() + _partial_copy_words()
        return join_side_table(self._sizes, self._cuts, "group", "place").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "group.source",
            "weight",
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset with the input's columns, one row per sampled copy of a document.

        The copy at each source's cutoff is truncated after its last budgeted word, and ``n_chars``, if
        present, is updated to match. Documents without words are dropped.
        """
        rows = wrap_rows_in_struct(
            self._docs.filter(sanitize_text().rlike(WORD_PATTERN)),
            group=_source_group_key(),
            place=self._place,
        )
        # One element per copy: null for the full text, otherwise the number of words to keep.
        full_copies = array_repeat(
            lit(None).cast("int"), _num_full_copies().cast("int")
        )
        word_limits = concat(
            full_copies, array_remove(array(_partial_copy_words().cast("int")), 0)
        )
        sampled = join_side_table(rows, self._cuts, "group", "place").select(
            "row", explode(word_limits).alias("words")
        )

        truncated_text = array_join(
            F.slice(split("row.text", _WORD_END_PATTERN), 1, col("words")), ""
        )
        truncated_row = col("row").withField("text", truncated_text)
        if "n_chars" in self._docs.columns:
            truncated_row = truncated_row.withField(
                "n_chars",
                length(truncated_text).cast(self._docs.schema["n_chars"].dataType),
            )
        return sampled.select(
            when(isnull("words"), col("row")).otherwise(truncated_row).alias("row")
        ).select("row.*")


def _source_group_key() -> Column:
    """Wrap the source in a non-null grouping key that sorts null sources last."""
    return struct(
        isnull("source").alias("missing"), col("source").cast("string").alias("source")
    ).alias("group")


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        pairs = (
            (lit(name), lit(float(weight)))
            for name, weight in weights.items()
            if name is not None
        )
        mapped_weight = try_element_at(
            create_map(*chain(*pairs)).cast("map<string, double>"), col("group.source")
        )
        weight = when(col("group.missing"), float(weights.get(None, 0))).otherwise(
            zeroifnull(mapped_weight)
        )
        return sources.withColumn("weight", weight)
    ranked = with_prefix_sums(
        sources.withColumn("one", lit(1)), ["group"], {"rank": "one"}
    )
    weight = lit([float(weight) for weight in weights])[
        (col("rank") % len(weights)).cast("int")
    ]
    return ranked.select("group", "source_size", weight.alias("weight"))


def _allocate_budgets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target``, also rounded to whole words and split into full ``epochs`` and a ``rest``.

    Uses water-filling: each target is a common level times the source's weight, capped at its supply.
    Sources are ordered by when they are exhausted, and each yields a candidate level that assumes only the
    earlier ones are capped. No candidate exceeds the true level and one equals it, so the maximum is used.
    """
    supply_df = sources.withColumn("supply", col("source_size") * max_epochs)
    total_size, total_weight = sources.agg(
        zeroifnull(F.sum("source_size")), zeroifnull(F.sum("weight"))
    ).first()
    cumulative = with_prefix_sums(
        supply_df.filter("weight > 0").withColumn(
            "runs_out", col("supply") / col("weight")
        ),
        ["runs_out", "group"],
        {"spent": "supply", "spent_weight": "weight"},
    )
    candidate_levels = try_divide(
        float(volume * total_size) - col("spent"), total_weight - col("spent_weight")
    )
    level = cumulative.agg(zeroifnull(F.max(candidate_levels))).first()[0]

    targets = supply_df.withColumn(
        "target", least(col("supply").cast("double"), level * col("weight"))
    )
    budget = F.round("target").cast("long")
    words_per_epoch = greatest("source_size", lit(1))
    return targets.withColumns(
        {
            "epochs": call_function("div", budget, words_per_epoch),
            "rest": budget % words_per_epoch,
        }
    )


def _cuts(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the position (``cut``) where each non-empty source's last epoch ends, and the ``cut_words`` kept there."""
    positions = sizes.groupBy("group", "place").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    cumulative = with_prefix_sums(
        positions, ["place"], {"before": "size"}, within=["group"]
    )
    remaining = col("rest") - col("before")
    return (
        join_side_table(cumulative, budgets.select("group", "rest"), "group", "place")
        .filter((remaining >= 0) & (remaining < col("size")))
        .select(
            "group",
            col("place").alias("cut"),
            call_function("div", remaining, col("rows")).alias("cut_words"),
        )
    )


def _num_full_copies() -> Column:
    return col("epochs") + when(col("place") < col("cut"), 1).otherwise(0)


def _partial_copy_words() -> Column:
    return when(col("place") == col("cut"), col("cut_words")).otherwise(0)
