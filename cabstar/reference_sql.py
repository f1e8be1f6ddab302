"""Reference SQL for queries whose result plain SQL can state.

Each ``<query>.sql`` file beside the code of its query answers the same
question over the raw tables (registered as views under their names), in
portable SQL that DuckDB runs. The tests compare each query with it.
"""

from __future__ import annotations

from importlib import resources

# Package that holds each query's reference SQL file.
LOCATIONS = ("cabstar.operators", "cabstar.plans", "cabstar.streaming")


def reference_sql(name: str) -> str | None:
    """The reference SQL of query ``name``, or None when it has none."""
    for pkg in LOCATIONS:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text()
    return None


def all_reference_sql() -> dict[str, str]:
    """Every query's reference SQL by query name."""
    out = {}
    for pkg in LOCATIONS:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql") and f.name != "enriched_view.sql":
                out[f.name[:-4]] = f.read_text()
    return out
