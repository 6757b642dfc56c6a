"""Tests that each query matches its reference SQL, where one exists, on sample, edge-case and empty datasets."""

from functools import partial

import pytest

from roadmart.catalog import QUERIES
from roadmart.session import run_concurrently
from roadmart.sql_text import has_sql, sql_for
from tests.support import assert_same_rows, connect_duckdb, plan_of

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}
_FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def compare(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(sql_for(name))
        assert result_df.columns == expected.columns
        assert [
            _DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in result_df.dtypes
        ] == list(map(str, expected.types))
        assert not [
            node for node in _FORBIDDEN_PLAN_NODES if node in plan_of(result_df)
        ]
        assert_same_rows(result_df, expected.fetchall(), context=data_dir)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(spark, name, sample_dir, awkward_dir, empty_dir):
    run_concurrently(
        spark,
        *(
            partial(compare, spark, name, data_dir)
            for data_dir in (sample_dir, awkward_dir, empty_dir)
        )
    )
