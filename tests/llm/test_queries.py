"""Test the corpus queries on the supplied tables and on edge-case inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from namepoll.llm import queries
from namepoll.llm.definitions import load_corpus_sql
from tests.llm.support import EDGE_CASE_TEXTS, TABLE_SCHEMAS, write_corpus
from tests.support import assert_matches_sql

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "chunk count digest gone label line lost owner path place rank score unwanted".split()

# Expected row count for each query on the edge-case tables: one per input row or per distinct ID.
EVERY_ROW = 2 * len(EDGE_CASE_TEXTS) + 1
EVERY_ID = len(EDGE_CASE_TEXTS)
QUERIES = {
    queries.main_texts: EVERY_ROW,
    queries.document_languages: EVERY_ROW,
    queries.language_model_scores: EVERY_ROW,
    queries.near_duplicate_components: EVERY_ID,
    queries.deduplicated_lines: EVERY_ID,
    queries.archived_pages: EVERY_ID,
    queries.contaminated_documents: EVERY_ID,
    queries.document_secrets: EVERY_ID,
    queries.nearest_embeddings: EVERY_ID - 1,
    queries.packed_documents: EVERY_ID,
}


def row_counts(spark, data_dir, jobs):
    def count_rows(job):
        df = job(spark, data_dir)
        return len((df.filter("piece = 0") if "piece" in df.columns else df).collect())

    with ThreadPoolExecutor(4) as pool:
        return dict(zip(jobs, pool.map(count_rows, jobs)))


@pytest.mark.parametrize(
    "name", ["near_duplicate_components", "archived_pages", "nearest_embeddings"]
)
def test_query_matches_reference_sql(spark, supplied_dir, name):
    result_df = getattr(queries, name)(spark, supplied_dir)
    assert assert_matches_sql(result_df, supplied_dir, load_corpus_sql(name)) > 0


def test_queries_handle_nulls_duplicates_and_conflicting_columns(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS)] * 2 + [(None, "no id")]
    source_dir = write_corpus(
        tmp_path,
        documents=rows,
        benchmark=rows,
        pages=[(page_id, None, text) for page_id, text in rows],
        embeddings=[(vec_id, [1.0]) for vec_id, _ in rows],
    )
    for name in TABLE_SCHEMAS:
        df = queries.read_corpus_table(spark, source_dir, name)
        df = df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("taken")))
        df.write.parquet(f"{tmp_path}/clashing/{name}.parquet")
    assert row_counts(spark, f"{tmp_path}/clashing", QUERIES) == QUERIES
