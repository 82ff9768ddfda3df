"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Sliding windows from both sides, over words and over :mod:`templates`, are joined on their hash. Aligned template
windows form a passage, which matches only if its slots are filled consistently: a name or unit repeated in the item
must be repeated in the document, and distinct names in the item must stay distinct. Numbers are unconstrained.

Items often share wording, such as an instruction or an entire template. Joining them individually would pair each
one with every document containing that wording, so they are grouped into *equivalence classes*, built the same way
at any data size. An item has one *view* per frequency bucket (``commonness``) among its windows, containing the
windows in that bucket or a more frequent one. Items with the same view form a class, and only a view's rarest
windows generate candidate document pairs. All windows that a document shares with an item fall within the view of
the rarest shared window, so no match is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_min,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    explode,
    flatten,
    inline,
    isnotnull,
    least,
    length,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from pawledger.llm.corpus import wrap_rows_in_struct, row_key
from pawledger.llm.joins import MAX_BROADCAST_ROWS, join_side_table
from pawledger.llm.templates import (
    NAME,
    SLOTS,
    UNIT,
    fillers,
    first_words,
    extract_words_and_templates,
    windows,
)
from pawledger.operators.frames import union_by_name
from pawledger.operators.skew import with_group_aggregates
from pawledger.session import materialize_to_parquet

# A template window with fewer non-slot words than this also matches many unrelated sentences.
_MIN_INFORMATIVE_WORDS = 3
# Number of hashes that take up as much memory as one index row.
_HASHES_PER_ROW = 8
_POSTING_COLUMNS = [
    "as_template",
    "item_at",
    "first_word",
    "last_word",
    "hash",
    "width",
    "telling",
    "kind",
    "was",
]


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    leak_words: int = 13,
    min_item_words: int = 5,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return one row per document ``key`` and item class that share a window, with its ``item_ids`` and ``n_items``.

    ``matched_words`` counts the item's words covered by verbatim windows or consistent passages, and ``reworded``
    is true if any slot among them was changed. If the match covers ``leak_words`` words or the whole item, the class
    is flagged as ``leaked``, or only as ``suspected`` when the evidence is weak: the item has fewer than
    ``min_item_words`` words, or the match relies on template windows that are mostly slots. An item shorter than
    ``window`` must occur in full, and a window containing only slots must occur verbatim.

    Null and empty texts never match, duplicate rows count once, and extra columns are ignored. Either table
    may be empty. Texts are not truncated, so the row being processed needs about 30 bytes of memory per word.
    """
    classes_df = materialize_to_parquet(
        _build_equivalence_classes(_build_postings(benchmark, window, leak_words))
    )
    index_df = classes_df.select("class_id", "rarest", inline("windows"))
    index_df = materialize_to_parquet(
        index_df.select(
            "class_id",
            (col("commonness") == col("rarest")).alias("opens"),
            *_POSTING_COLUMNS,
        )
    )
    window_configs = index_df.agg(collect_set(struct("as_template", "width"))).first()[
        0
    ] or [(False, window)]
    configs_col = array(
        *(
            struct(lit(as_template).alias("as_template"), lit(width).alias("width"))
            for as_template, width in window_configs
        )
    )
    tokenized_df = extract_words_and_templates(docs, row_key().alias("key")).select(
        "*", inline(configs_col)
    )
    probes_df = windows(tokenized_df).select("hash", "key", "at", "values")
    hashes_df = materialize_to_parquet(index_df.select("hash").distinct())
    matched_probes_df = join_side_table(
        probes_df, hashes_df, "hash", "key", broadcast_rows * _HASHES_PER_ROW
    )
    doc_windows_df = materialize_to_parquet(
        matched_probes_df.select("hash", "key", "at", fillers().alias("now")).distinct()
    )

    def join_postings(
        df: DataFrame, postings_df: DataFrame, join_key: str
    ) -> DataFrame:
        return join_side_table(df, postings_df, join_key, "key", broadcast_rows)

    pair_key = ["key", "class_id"]
    candidates_df = join_postings(doc_windows_df, index_df.filter("opens"), "hash")
    remaining_postings_df = join_postings(
        candidates_df.select(*pair_key).distinct(),
        index_df.filter("NOT opens"),
        "class_id",
    )
    hits_df = union_by_name(
        [candidates_df, remaining_postings_df.join(doc_windows_df, ["key", "hash"])]
    )

    alignment_offset = when(col("as_template"), col("at") - col("item_at")).alias(
        "shift"
    )
    covered_positions = sequence("first_word", "last_word")
    passages_df = hits_df.groupBy(*pair_key, "as_template", alignment_offset).agg(
        _collect_distinct_elements(covered_positions).alias("covered"),
        _collect_distinct_elements(when(col("telling"), covered_positions)).alias(
            "telling"
        ),
        flatten(collect_set(_bound_slots(arrays_zip("kind", "was", "now")))).alias(
            "slots"
        ),
    )
    matches_df = (
        passages_df.filter(_slots_are_consistent(col("slots")))
        .groupBy(*pair_key)
        .agg(
            size(_collect_distinct_elements(col("covered"))).alias("matched_words"),
            size(_collect_distinct_elements(col("telling"))).alias("telling_words"),
            size(
                _collect_distinct_elements(when(~col("as_template"), col("covered")))
            ).alias("verbatim_words"),
        )
    )
    matched_words = col("matched_words")
    required_words = col("needed")
    is_leaked = (col("telling_words") >= required_words) & (
        required_words >= min(min_item_words, leak_words)
    )
    return (
        materialize_to_parquet(matches_df)
        .join(classes_df, "class_id")
        .select(
            *pair_key,
            "n_items",
            "item_ids",
            matched_words,
            (matched_words > col("verbatim_words")).alias("reworded"),
            is_leaked.alias("leaked"),
            ((matched_words >= required_words) & ~is_leaked).alias("suspected"),
        )
    )


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the ``doc_id``, a ``contaminated`` flag and the leaked ``item_ids`` for each input row.

    ``matched_words`` is the word count of the longest leak, and ``suspected_ids`` lists additional items with weak
    evidence. Null and empty texts are never contaminated, and neither is any row when the benchmark is empty.
    """

    def collect_item_ids(flag_col: str) -> Column:
        return sort_array(
            _collect_distinct_elements(when(col(flag_col), col("item_ids")))
        )

    leaks_df = (
        matches.filter("leaked OR suspected")
        .groupBy("key")
        .agg(
            collect_item_ids("leaked").alias("item_ids"),
            F.max(when(col("leaked"), col("matched_words")))
            .cast("long")
            .alias("matched_words"),
            array_except(
                collect_item_ids("suspected"), collect_item_ids("leaked")
            ).alias("suspected_ids"),
        )
    )
    return (
        docs.select(row_key().alias("key"))
        .join(leaks_df, "key", "left")
        .select(
            "key.doc_id",
            isnotnull("matched_words").alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            zeroifnull("matched_words").alias("matched_words"),
            coalesce("suspected_ids", array()).alias("suspected_ids"),
        )
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop rows that contain a leaked item. All other rows, including duplicates, are returned unchanged."""
    contaminated_keys_df = materialize_to_parquet(
        matches.filter("leaked").select("key").distinct()
    )
    return (
        wrap_rows_in_struct(docs, key=row_key())
        .join(contaminated_keys_df, "key", "anti")
        .select("row.*")
    )


def _build_postings(benchmark: DataFrame, window: int, leak_words: int) -> DataFrame:
    """Return each item's windows with their word ranges and ``commonness``, the bit length of the window's frequency."""
    as_template = col("as_template")
    window_start = col("at")
    width = col("width")
    tokenized_df = (
        extract_words_and_templates(
            benchmark,
            struct("item_id", xxhash64("text").alias("text_hash")).alias("item"),
        )
        .withColumns(
            {
                "needed": least(size("words"), lit(leak_words)),
                "first_words": first_words(),
            }
        )
        .withColumn("as_template", explode(lit([False, True])))
        .withColumn(
            "width",
            least(
                when(as_template, size("template")).otherwise(size("words")),
                lit(window),
            ),
        )
    )

    def to_word_position(position: Column) -> Column:
        return when(as_template, element_at("first_words", position)).otherwise(
            position
        )

    num_literal_words = size(F.filter("symbols", lambda symbol: ~symbol.isin(*SLOTS)))
    posting_cols = {
        "item_at": window_start,
        "first_word": to_word_position(window_start),
        "last_word": to_word_position(window_start + width) - 1,
        "telling": ~as_template | (num_literal_words >= _MIN_INFORMATIVE_WORDS),
        "kind": when(as_template, col("symbols")),
        "was": fillers(),
    }
    windows_df = windows(tokenized_df.filter(width > 0)).filter(
        ~as_template | num_literal_words.between(1, width - 1)
    )
    postings_df = materialize_to_parquet(
        windows_df.withColumns(posting_cols)
        .select("item", "needed", *_POSTING_COLUMNS)
        .distinct()
    )
    return with_group_aggregates(
        postings_df, "hash", "item", length(F.bin(count("*"))).alias("commonness")
    )


def _build_equivalence_classes(postings_df: DataFrame) -> DataFrame:
    """Group items by view and return each class with its members and the ``windows`` of its first member.

    Two views are equivalent if they have the same windows at the same relative offsets and repeat the same slots.
    Views that cover too few words to count as a leak are dropped.
    """
    all_windows = sort_array(collect_list(struct(*_POSTING_COLUMNS, "commonness")))
    views_df = (
        postings_df.groupBy("item", "needed")
        .agg(all_windows.alias("windows"), collect_set("commonness").alias("rarest"))
        .withColumn("rarest", explode("rarest"))
        .withColumn(
            "windows",
            F.filter("windows", lambda posting: posting.commonness >= col("rarest")),
        )
        .withColumn(
            "templated", F.filter("windows", lambda posting: posting.as_template)
        )
    )

    def hash_with_offsets(posting: Column) -> Column:
        word_offsets = posting.first_word - col("first_word"), posting.last_word - col(
            "first_word"
        )
        return xxhash64(
            posting.hash,
            *word_offsets,
            when(posting.as_template, posting.item_at - col("first_place")),
        )

    slots = arrays_zip(
        flatten("templated.kind").alias("kind"), flatten("templated.was").alias("was")
    )
    covered_positions = flatten(
        transform(
            "windows", lambda posting: sequence(posting.first_word, posting.last_word)
        )
    )
    view_cols = {
        "first_word": array_min("windows.first_word"),
        "first_place": array_min("templated.item_at"),
        "fillers": _bound_slots(slots)["was"],
    }
    repeat_pattern = transform(
        "fillers", lambda filler: array_position("fillers", filler)
    )
    return (
        views_df.filter(size(array_distinct(covered_positions)) >= col("needed"))
        .withColumns(view_cols)
        .groupBy(
            xxhash64(
                "needed", transform("windows", hash_with_offsets), repeat_pattern
            ).alias("class_id"),
            "needed",
            "rarest",
        )
        .agg(
            count("*").alias("n_items"),
            sort_array(collect_set("item.item_id")).alias("item_ids"),
            min_by("windows", "item").alias("windows"),
        )
    )


def _bound_slots(tokens: Column) -> Column:
    """Filter template tokens to the name and unit slots, whose values must be consistent."""
    return F.filter(tokens, lambda token: token["kind"].isin(NAME, UNIT))


def _collect_distinct_elements(arrays: Column) -> Column:
    """Aggregate the distinct elements of a group's arrays, bounded by one item's words or the benchmark's items."""
    return array_distinct(flatten(collect_set(arrays)))


def _slots_are_consistent(slots: Column) -> Column:
    def count_distinct(slot_array: Column, *fields: str) -> Column:
        return size(
            array_distinct(
                transform(
                    slot_array,
                    lambda slot: xxhash64(*(slot[field] for field in fields)),
                )
            )
        )

    name_slots = F.filter(slots, lambda slot: slot["kind"] == NAME)
    repeats_preserved = count_distinct(slots, "was", "now") == count_distinct(
        slots, "was"
    )
    return repeats_preserved & (
        count_distinct(name_slots, "now") == count_distinct(name_slots, "was")
    )
