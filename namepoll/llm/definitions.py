"""Reference DuckDB SQL definitions for the corpus queries that have exact results."""

from namepoll.definitions import load_sql_definition


def load_corpus_sql(name: str) -> str:
    """Load the statement in `sql/NAME.sql` with its subqueries inlined."""
    return load_sql_definition(name, [__package__])
