"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from claimtally.definitions import definition

# Column names that collide with the operators' intermediate or output columns.
CLASHING_COLUMNS = [
    "doc",
    "row",
    "copies",
    "lines",
    "kept",
    "cut",
    "edges",
    "size",
    "label",
    "start",
    "a.b",
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text, lower=False):
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWER) if lower else text
    )


def generate_text(seed, num_words):
    """Generate random words whose n-grams are effectively unique within a text and across seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéfghiklmnoprstuß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_words(text, positions, prefix="changed"):
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}-{position}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "two words",
    "É é İ 😀 漢字 no break line end\u0085 nul\x00 unit\x1f",
    "\n\nsame line\nsame line\nsame line \n\n# 100% <b> | &\r\n",
    "echo " * 300,
    "x" * 5000,
    generate_text("long", 60_000),
]


def make_documents(spark, texts, ids=None, sources=None, clashing=False):
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(sources or ["web"] * len(texts), pa.string()),
    }
    if clashing:
        columns |= {
            name: pa.array(["mine"] * len(texts), pa.string())
            for name in CLASHING_COLUMNS
        }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def read_table_rows(data_dir, table_name="documents"):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_reference_query(data_dir, query_name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create("documents")
        return connection.sql(definition(query_name)).to_arrow_table()


def write_documents(docs, output_dir):
    pq.write_table(docs.toArrow(), f"{output_dir}/documents.parquet")
    return str(output_dir)
