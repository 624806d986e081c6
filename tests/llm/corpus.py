"""Builders for small test corpora. All texts, words and labels are synthetic."""

import re
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import DataType

from tests.building import make_arrow_table, make_df
from tickerloom.sources.inputs import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

# Two synthetic languages with overlapping alphabets.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne", "sa", "ri", "po"],
    "bb": ["schü", "ber", "keit", "ach", "ung", "ßen", "pfo", "stä"],
}

# Edge cases for null handling, whitespace, Unicode and word length.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "a b c\x00d \x1c e",
    "ÄÖ İß 商品 👩‍🔬 é ▁",
    "1234 5678 !!!",
    "w" * 5_000,
]


def prose(random: Random, n_words: int, lang: str = "aa") -> str:
    syllables = SYLLABLES[lang]
    words = (
        "".join(random.choices(syllables, k=random.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def mutate_text(random: Random, text: str, n_mutations: int) -> str:
    words = text.split()
    for _ in range(n_mutations):
        words[random.randrange(len(words))] = f"new{random.randrange(10**6)}"
    return " ".join(words)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_docs_df(spark, texts):
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, "doc_id long, text string", list(enumerate(texts)))


def collect_by_doc_id(df, *columns):
    """Collect columns ordered by ``doc_id``: tuples for several columns, scalars for one."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [tuple(row)[1:] if len(columns) > 1 else row[1] for row in rows]


def brute_force_components(node_ids, edges):
    parents = {node: node for node in node_ids}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right in edges:
        min_root, max_root = sorted((find_root(left), find_root(right)))
        parents[max_root] = min_root
    return {node: find_root(node) for node in node_ids}


def write_corpus(folder, **tables) -> str:
    """Write the corpus tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        table = make_arrow_table(DataType.fromDDL(ddl), tables.get(name, []))
        pq.write_table(table, table_path(str(folder), name))
    return str(folder)


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(conn.sql(query))
