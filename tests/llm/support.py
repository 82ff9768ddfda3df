"""Small test corpora and shared helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
import zlib
from contextlib import contextmanager
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import lit

from pawledger.operators.frames import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "group",
    "place",
    "size",
    "words",
    "hash",
    "shard",
    "score",
    "fingerprint",
    "turn",
    "spans",
    "start",
    "count",
    "quality",
    "failures",
    "kept",
    "weight",
    "_salt",
    "_range",
    "odd.name",
)


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None, "en", "web", None),
    (2, "", None, None, 0),
    (3, " \t\n\x0b\x0c\r", "en", "", 6),
    (4, "One", "en", "web", 3),
    (5, "two WORDS", "de", None, None),
    (6, "naïve Ünï   İß 日本語のテキスト 🙂🙂 \x00\x1c end\n\n", "fr", "é", 1),
    (7, generate_text(7, 60_000), "en", "books", None),
    (8, generate_text(8, 80), "en", "web", 1),
    (8, generate_text(8, 80), "en", "web", 1),
    (9, generate_text(8, 80), "en", "web", 1),
    (10, "x" * 100_000 + " " + "1" * 100_000, None, "web", 1),
    (-11, "12 34 ... !!!", "es", "web", 1),
    (None, generate_text("no id", 70), "en", "web", 1),
]


def documents(spark, rows) -> DataFrame:
    """Create a multi-partition DataFrame with the ``documents`` schema. Omitted trailing columns are null."""
    return create_literal_df(
        spark, DOCUMENT_SCHEMA, [(*row, *[None] * (5 - len(row))) for row in rows]
    ).repartition(3)


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in docs.columns
        ),
    )


def make_edge_case_documents(spark) -> DataFrame:
    return add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def stored(data_dir: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is None or zlib.crc32(b"%d" % doc_id) % 5 == 0


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


@contextmanager
def only_spark_functions():
    """Fail if a Parquet write in the block uses a Python UDF. Yield the same check for the block's result."""
    original_write = DataFrameWriter.parquet

    def assert_no_udf(df: DataFrame) -> DataFrame:
        assert not uses_python_udf(df)
        return df

    def checked_write(writer, *args, **kwargs):
        assert_no_udf(writer._df)
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", checked_write):
        yield assert_no_udf
