"""Small synthetic text corpora for the tests."""

import os
import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentlake.operators.lineage import materialize

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "1234 !?",
    "  two  spaces   and\ttabs\n\nend ",
    "naïve café\u00a0 crème  \u2003 voilà à la",
    "日本語のテキスト 😀 𒀀 Привет, мир",
    "nul\x00byte it's we'll <|endoftext|> <s> x<|endoftext|>y",
    "ab" * 700,
    " " * 50 + "indented" + "-" * 90,
]


def table(spark, rows, schema="doc_id long, text string"):
    """Materialize ``rows`` as a table stored in three files."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return materialize(spark.createDataFrame(arrow_table, spark_schema).repartition(3))


def with_clashing_columns(df):
    """Add columns whose names collide with the operators' temporary columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS))


CLASHING_COLUMNS = [
    "key",
    "row",
    "group",
    "count",
    "place",
    "names",
    "lines",
    "senior",
    "_salt",
    "a.b",
]


def assert_clashing_columns_survive(rows):
    assert {row[name] for row in rows for name in CLASHING_COLUMNS} == {"mine"}


def words(
    rng: random.Random,
    count,
    syllables=("ka", "lo", "mi", "ne", "su", "ta", "ri", "po", "ve", "du"),
):
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, count, *syllables):
    return " ".join(words(rng, count, *syllables))


def min_id_per_component(ids, edges):
    """Return, for each index in ``ids``, the minimum id in its connected component. ``edges`` are index pairs."""
    labels = list(range(len(ids)))
    for src, dst in edges:
        if labels[src] != labels[dst]:
            old_label, new_label = labels[src], labels[dst]
            labels = [new_label if label == old_label else label for label in labels]
    ids_by_component = {}
    for label, row_id in zip(labels, ids):
        ids_by_component.setdefault(label, set()).add(row_id)
    return [min(ids_by_component[label] - {None}, default=None) for label in labels]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
