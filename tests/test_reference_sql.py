"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cabstar import runs
from cabstar.reference_sql import all_reference_sql
from tests.compare import duckdb_rows, same_rows

REFERENCE = all_reference_sql()


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, mid_dir, name):
    df = getattr(runs, name)(spark, mid_dir)
    cols, ref = duckdb_rows(REFERENCE[name], mid_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    problem = same_rows([tuple(r) for r in df.collect()], ref)
    assert problem is None, problem
