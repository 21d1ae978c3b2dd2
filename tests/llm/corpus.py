"""Small test corpora and helpers. All texts are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import data_dir
from viewlake.llm.statements import load_statement
from viewlake.sources.literals import create_local_dataframe

ODD_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words ",
    "it's 3.14, they'll say\n\n\nno\u00a0break\x1c\x85",
    "Ünïcödé 中文 😀🧬 \U0010ffff e\u0301 \x00 ▁ <|endoftext|> <s>",
    "a" * 5000,
    " " * 300 + "x",
]


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_local_dataframe(
        spark, list(enumerate(texts)), "doc_id long, text string"
    )


def words(count: int, seed: int, vocabulary: int = 50_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_random_words(
    original: Sequence[str], num_edits: int, seed: int
) -> list[str]:
    """Return a copy of ``original`` with ``num_edits`` randomly chosen words replaced."""
    edited = list(original)
    for position in random.Random(seed).sample(range(len(edited)), num_edits):
        edited[position] = f"edit{seed}x{position}"
    return edited


def min_reachable_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def load_document_texts(scale_factor: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir(scale_factor)}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def expected_sql_result(scale_factor: str, job_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(
                f"{data_dir(scale_factor)}/{table}.parquet"
            ).create_view(table)
        return connection.sql(load_statement(job_name)).to_arrow_table()


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(rows: DataFrame) -> bool:
    return any(
        keyword in get_executed_plan(rows) for keyword in ("Python", "Pandas", "Arrow")
    )
