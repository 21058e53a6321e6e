"""Tests comparing every query that can be expressed in SQL with its reference SQL."""

import importlib

import pytest

from hazemill.cli import QUERY_PACKAGES
from tests.comparing import assert_tables_equal, run_sql, pair_queries_with_sql

REFERENCE_SQL = {
    name: query_and_sql
    for package in QUERY_PACKAGES
    if package != "models"
    for name, query_and_sql in pair_queries_with_sql(
        importlib.import_module(f"hazemill.{package}.queries"),
        importlib.import_module(f"hazemill.{package}.sql"),
    ).items()
}


@pytest.fixture
def explain_stored_plans(spark, monkeypatch):
    """Print the physical plan of every intermediate DataFrame a query writes or checkpoints."""
    df_class = type(spark.range(0))

    def with_explain(action):
        def wrapper(df, *args):
            df.explain()
            return action(df, *args)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", with_explain(df_class.checkpoint))
    monkeypatch.setattr(df_class, "write", property(with_explain(df_class.write.fget)))


@pytest.mark.usefixtures("explain_stored_plans")
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_without_cartesian_or_nested_loop_joins(
    spark, rough_tables, capsys, name
):
    query, sql = REFERENCE_SQL[name]
    actual = query(spark, rough_tables)
    expected = run_sql(sql, rough_tables)
    assert expected.num_rows > 0
    assert_tables_equal(actual, expected)
    actual.explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
