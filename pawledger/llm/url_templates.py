"""URL filtering based on the labels of URLs with the same path pattern, so junk can be skipped before fetching.

Each host has a tree of path *templates*, built from labelled URLs one segment at a time:

- Numbers and ids become the wildcard ``#``, and segments with too few labels are pooled as ``*``.
- Siblings whose junk rate does not differ significantly from that of the largest mostly good sibling are merged
  with it into ``{good}``, and likewise for ``{junk}``. A single subtree is then built from their pooled labels.
- A template's *purity* is its junk rate, smoothed towards its parent's so that small samples carry little weight.

There is no depth limit: a branch is split as long as it has enough labels and they are mixed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    isnotnull,
    lit,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pawledger.llm.corpus import wrap_rows_in_struct
from pawledger.llm.joins import MAX_BROADCAST_ROWS, join_side_table
from pawledger.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    find_matching_rule,
    extract_host,
    extract_path,
    normalize_path_segments,
)
from pawledger.operators.frames import union_by_name
from pawledger.operators.skew import with_group_aggregates
from pawledger.session import materialize_to_parquet

REJECT_THRESHOLD = 0.75

_RARE_SEGMENT = "*"
# Sentinel segment that marks the end of a path.
_END_SEGMENT = ""


@dataclass(frozen=True)
class TemplateTree:
    """The output of :func:`build_template_tree`: a DataFrame of hosts, then one of branches for each depth.

    Levels with up to ``broadcast_rows`` rows are broadcast as hashed keys and statistics. Larger ones use a salted join.
    """

    levels: Sequence[DataFrame]
    broadcast_rows: int = MAX_BROADCAST_ROWS

    def templates(self) -> DataFrame:
        """Return each ``host``, ``template`` and last ``segment`` leading to it, with its label counts and purity."""
        return union_by_name(self.levels).select(
            "host", "template", "segment", "labelled", "junk", "purity"
        )

    def judge(
        self,
        pages: DataFrame,
        rules: Sequence[UrlRule] = (),
        reject_threshold: float = REJECT_THRESHOLD,
    ) -> DataFrame:
        """Return each input ``row`` with its URL's ``host``, ``path``, ``template``, ``purity``, ``rule`` and ``verdict``.

        The longest matching rule takes precedence. Otherwise, a URL is blocked if its deepest matching template has
        a purity of at least ``reject_threshold``. A host without labels has null purity and is allowed. A null or
        malformed URL has an empty host and path. Duplicate rows get the same verdict; empty input gives empty output.
        """
        urls_df = _assign_root_nodes(
            wrap_rows_in_struct(pages, host=extract_host(), path=extract_path()),
            self.levels[0],
            self.broadcast_rows,
        )
        for depth, branches in enumerate(self.levels[1:]):
            urls_df = _descend_one_level(urls_df, branches, depth, self.broadcast_rows)
        predicted_verdict = when(col("purity") >= reject_threshold, BLOCK).otherwise(
            ALLOW
        )
        return urls_df.withColumn(
            "rule", find_matching_rule(rules, col("host"), col("path"))
        ).select(
            "row",
            "host",
            "path",
            col("rule.name").alias("rule"),
            coalesce("rule.verdict", predicted_verdict).alias("verdict"),
            "template",
            "purity",
        )

    def allowed(
        self,
        pages: DataFrame,
        rules: Sequence[UrlRule] = (),
        reject_threshold: float = REJECT_THRESHOLD,
    ) -> DataFrame:
        """Return the rows that :meth:`judge` allows, unchanged. Input column names cannot collide with internal ones."""
        return (
            self.judge(pages, rules, reject_threshold)
            .filter(col("verdict") == ALLOW)
            .select("row.*")
        )


def build_template_tree(
    labels: DataFrame,
    min_labels: int = 5,
    smoothing: float = 4.0,
    critical_z: float = 1.96,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> TemplateTree:
    """Build a template tree for every host from ``labels`` (``url``, ``junk``).

    A segment needs ``min_labels`` labels to form a branch, and the parent's purity is a prior worth ``smoothing``
    labels. Branches are merged unless a two-proportion z-test exceeds ``critical_z``. Labels are deduplicated by
    host and path, which count as junk if at least half their labels do. Null labels are ignored, and the tree is
    empty if there are no labels. Counts are pre-aggregated before every shuffle to handle skewed hosts.
    """
    junk_label = (avg(col("junk").cast("int")) >= 0.5).cast("long").alias("junk")
    labels_by_url = labels.groupBy(
        extract_host().alias("host"), extract_path().alias("path")
    )
    examples = materialize_to_parquet(
        labels_by_url.agg(lit(1).alias("labelled"), junk_label).filter(
            isnotnull("junk")
        )
    )
    global_junk_rate = examples.agg(
        (zeroifnull(F.sum("junk")) + 1) / (count("*") + 2)
    ).first()[0]

    def materialize_level(branches: DataFrame, join_key: Column) -> DataFrame:
        label_count = col("labelled")
        junk_count = col("junk")
        purity = (junk_count + smoothing * col("purity")) / (label_count + smoothing)
        should_split = (
            (label_count >= 2 * min_labels)
            & junk_count.between(1, label_count - 1)
            & ~col("template").endswith("/")
        )
        return materialize_to_parquet(
            branches.withColumns(
                {"key": join_key, "purity": purity, "splits": should_split}
            )
        )

    hosts = _sum_label_counts(examples, "host").withColumns(
        {"template": lit(""), "purity": lit(global_junk_rate)}
    )
    levels = [
        materialize_level(
            hosts.withColumn("segment", lit(None).cast("string")), xxhash64("host")
        )
    ]
    examples = _assign_root_nodes(examples, levels[0], broadcast_rows)
    while not levels[-1].filter("splits").isEmpty():
        depth = len(levels) - 1
        examples = materialize_to_parquet(examples.filter("splits"))
        branches = _merge_branches(
            _count_branch_labels(examples, depth, min_labels), critical_z
        )
        levels.append(
            materialize_level(branches, xxhash64("host", "parent", "segment"))
        )
        examples = _descend_one_level(examples, levels[-1], depth, broadcast_rows)
    return TemplateTree(levels, broadcast_rows)


def _sum_label_counts(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.sum("labelled").alias("labelled"), F.sum("junk").alias("junk")
    )


def _segment_at_depth(depth: int) -> Column:
    return coalesce(get("shapes", depth), lit(_END_SEGMENT))


def _count_branch_labels(examples: DataFrame, depth: int, min_labels: int) -> DataFrame:
    """Count labels per template and next segment, pooling rare segments."""
    parent_cols = ["host", "template", "purity"]
    segment_counts = _sum_label_counts(
        examples, *parent_cols, _segment_at_depth(depth).alias("segment")
    )
    pooled_segment = when(col("labelled") >= min_labels, col("segment")).otherwise(
        _RARE_SEGMENT
    )
    return _sum_label_counts(
        segment_counts, *parent_cols, pooled_segment.alias("segment")
    )


def _merge_branches(branches: DataFrame, critical_z: float) -> DataFrame:
    """Merge similar siblings. Return each branch with its template, the template's label counts and any ``wildcard``."""
    label_count = col("labelled")
    junk_count = col("junk")
    majority_class = when(2 * junk_count >= label_count, "{junk}").otherwise("{good}")
    siblings = branches.withColumn(
        "side", struct("host", "template", majority_class.alias("name"))
    )
    with_largest_df = with_group_aggregates(
        siblings,
        "side",
        "segment",
        F.max(struct(label_count, junk_count)).alias("leader"),
    )

    largest_count = col("leader.labelled")
    largest_junk_count = col("leader.junk")
    pooled_rate = (junk_count + largest_junk_count) / (label_count + largest_count)
    std_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / label_count + 1 / largest_count)
    )
    compared_df = with_largest_df.withColumn(
        "similar",
        F.abs(junk_count / label_count - largest_junk_count / largest_count)
        <= critical_z * std_error,
    )
    sum_cols = {"branches": lit(1), "labelled": label_count, "junk": junk_count}
    pooled_counts = struct(
        *(
            F.sum(when(col("similar"), value)).alias(name)
            for name, value in sum_cols.items()
        )
    )

    should_merge = col("similar") & (col("pool.branches") > 1)
    wildcard = when(should_merge, col("side.name")).when(
        col("segment") == _RARE_SEGMENT, _RARE_SEGMENT
    )
    return with_group_aggregates(
        materialize_to_parquet(compared_df),
        "side",
        "segment",
        pooled_counts.alias("pool"),
    ).select(
        "host",
        col("template").alias("parent"),
        "segment",
        wildcard.alias("wildcard"),
        concat("template", lit("/"), coalesce(wildcard, "segment")).alias("template"),
        *(
            when(should_merge, col(f"pool.{name}")).otherwise(col(name)).alias(name)
            for name in ("labelled", "junk")
        ),
        "purity",
    )


def _assign_root_nodes(
    urls_df: DataFrame, hosts: DataFrame, broadcast_rows: int
) -> DataFrame:
    """Join each URL to the root node of its host's tree."""
    initial_cols = {
        "key": xxhash64("host"),
        "template": lit(""),
        "shapes": normalize_path_segments(col("path")),
    }
    roots = hosts.select("key", "purity", "splits")
    return join_side_table(
        urls_df.withColumns(initial_cols), roots, "key", "path", broadcast_rows, "left"
    )


def _descend_one_level(
    urls_df: DataFrame, branches: DataFrame, depth: int, broadcast_rows: int
) -> DataFrame:
    """Advance each URL to its next segment's branch, falling back to the rare branch. Unmatched URLs stop descending."""
    for name, segment in (
        ("own", _segment_at_depth(depth)),
        ("rare", lit(_RARE_SEGMENT)),
    ):
        join_key = when(col("splits"), xxhash64("host", "template", segment))
        lookup_df = branches.select(
            "key", struct("wildcard", "purity", "splits").alias(name)
        )
        urls_df = join_side_table(
            urls_df.withColumn("key", join_key),
            lookup_df,
            "key",
            "path",
            broadcast_rows,
            "left",
        )
    branch = coalesce("own", "rare")
    next_segment = when(
        branch.isNotNull(), coalesce(branch["wildcard"], _segment_at_depth(depth))
    )
    updated_cols = {
        "template": concat_ws("/", "template", next_segment),
        "purity": coalesce(branch["purity"], "purity"),
        "splits": branch["splits"],
    }
    return urls_df.withColumns(updated_cols).drop("own", "rare")
