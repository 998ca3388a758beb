"""Reference implementations of the jobs in DuckDB SQL.

``JOB.sql`` reads the dataset's tables by name and may use the CTEs in ``shared/``. The queries favour readability
over scalability. They document the jobs, and the tests compare each job's output with its reference query.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent

# Listed in dependency order.
_SHARED_CTES = (
    "decoded_messages",
    "valid_messages",
    "checked_requests",
    "lookup_records",
    "ego_nodes",
    "mutual_totals",
    "history_links",
    "history_arcs",
    "history_degrees",
    "user_languages",
    "feature_versions",
    "node_matches",
    "edge_matches",
)


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(job_name: str) -> str:
    """Load a job's reference query, including the shared CTEs it needs to run."""
    return prepend_shared_ctes((_SQL_DIR / f"{job_name}.sql").read_text())


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that the query depends on, directly or transitively."""
    ctes: list[str] = []
    for name in reversed(_SHARED_CTES):
        if re.search(rf"\b{name}\b", "\n".join([query, *ctes])):
            ctes.insert(
                0, f"{name} AS (\n{(_SQL_DIR / 'shared' / f'{name}.sql').read_text()})"
            )
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query}\n)"
