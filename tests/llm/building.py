"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from rotorlens.llm import tasks

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count",
    "row",
    "doc",
    "spans",
    "fingerprint",
    "dropped_id",
    "keep_id",
    "kept",
    "ids",
    "start",
    "range",
    "seed",
    "score",
    "draw",
    "rank",
    "root",
    "size",
    "vector",
    "cell",
    "part",
    "chosen",
    "prediction",
    "_salt",
    "with.dot",
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi su te ra no vi pe du é ß"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_texts() -> dict[int, str | None]:
    """Return null, empty, blank, very long, periodic, unusual and duplicate texts; IDs include both int64 limits."""
    return {
        -(2**63): generate_text(1, 40),
        -5: None,
        0: "",
        1: " \t\n",
        2: "12345 !!!",
        3: "one",
        4: generate_text(2, 30_000),
        5: "ab" * 3_000,
        6: "Ünï cödé　 漢字かな 🙂🙂 \x00 <|endoftext|> it's  A\r\n\r\nB \n",
        7: generate_text(1, 40),
        8: generate_text(1, 40).replace(" ", " \n "),
        9: None,
        2**63 - 1: "x" + "ab" * 100 + generate_text(2, 500),
    }


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(create_map(lit(name), lit(1)).alias(name) for name in CONFLICTING_COLUMNS),
    )


def make_corpus(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    table = pa.Table.from_pylist(
        records, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Build a corpus from `make_edge_case_texts` with conflicting column names.

    It also has a row with a null ID, a duplicate row, and a duplicate ID whose text sorts before the original.
    """
    return with_conflicting_columns(
        make_corpus(
            spark,
            [*make_edge_case_texts().items(), (None, "nameless"), (3, "one"), (7, "a")],
        )
    )


def collect_by_doc_id(df: DataFrame, *column_names: str) -> dict:
    """Collect the given columns into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    table = df.select("doc_id", *column_names).toArrow()
    ids, *columns = (column.to_pylist() for column in table.columns)
    assert len(set(ids)) == len(ids)
    return dict(zip(ids, zip(*columns) if len(column_names) > 1 else columns[0]))


def capture_write_plans(module: str, monkeypatch) -> list[str]:
    """Return a list that captures the physical plan of each table the module writes, including temporary tables."""
    plans, original_stored = [], tasks.stored

    def capture_and_store(df: DataFrame, *args, **kwargs) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_stored(df, *args, **kwargs)

    monkeypatch.setattr(tasks, "stored", capture_and_store)
    monkeypatch.setattr(f"rotorlens.llm.{module}.stored", capture_and_store)
    return plans
