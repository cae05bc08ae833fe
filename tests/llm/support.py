"""Synthetic corpus builders and reference implementations shared across tests."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq

from namepoll.llm.batches import ddl_to_arrow_schema
from tests.support import create_dataframe

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
    "benchmark": "item_id long, text string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\n",
    "...",
    "one",
    "ONE",
    "İß \xa0😀\0 x",
    "y" * 70_000,
]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(_LOWER))


def make_random_words(
    rng: Random, count: int, alphabet: str = ascii_lowercase
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(3, 11))) for _ in range(count)
    ]


def replace_random_words(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of `words` with `num_edits` random positions replaced by new words."""
    replacements = dict(
        zip(rng.sample(range(len(words)), num_edits), make_random_words(rng, num_edits))
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def make_documents_df(spark, texts):
    """Build a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return create_dataframe(
        spark, list(enumerate(texts)), "doc_id long, text string"
    ).repartition(3)


def write_corpus(output_dir, **tables) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = ddl_to_arrow_schema(ddl)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def find_component_roots(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
