"""Small synthetic corpora and helpers for testing the corpus operators."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Names that collide with the operators' intermediate and output columns, plus some that need quoting.
CONFLICTING_COLUMNS = [
    "count",
    "digest",
    "salt",
    "hot",
    "length",
    "given_0",
    "root",
    "copies",
    "spans",
    "pool",
    "a.b",
    "x y",
]


def generate_text(seed, word_count):
    """Generate text from synthetic words. Texts with different seeds have no phrases in common."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mé",
        "ru",
        "shi",
        "ten",
        "vo",
        "ün",
        "pra",
        "de",
        "ni",
        "gol",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )


def edit_words(text, positions, marker="changed"):
    words = text.split()
    for position in positions:
        words[position] = f"{marker}{position}"
    return " ".join(words)


def rows_to_arrow(rows, schema):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark, rows, partitions=3):
    return spark.createDataFrame(rows_to_arrow(rows, DOCUMENTS_SCHEMA)).repartition(
        partitions
    )


def with_conflicting_columns(docs, *extra_columns):
    return docs.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, *extra_columns]]
    )


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def to_multiset(rows, *columns):
    """Return the given columns of the collected rows as a multiset of tuples."""
    return Counter(tuple(row[name] for name in columns) for row in rows)


def read_parquet_rows(data_dir, table, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def assert_equals_sql(actual_df, data_dir, table, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
        expected = connection.execute(query)
        assert actual_df.columns == [column[0] for column in expected.description]
        assert Counter(map(tuple, actual_df.collect())) == Counter(expected.fetchall())
