"""Tests that the query catalog, its documentation and the SQL files stay in sync."""

import inspect
import re
from pathlib import Path

import roadmart
from roadmart.catalog import QUERIES, get_query_summary


def test_every_query_requires_only_spark_and_data_dir():
    for name, query in QUERIES.items():
        parameters = inspect.signature(query).parameters.values()
        assert [p.name for p in parameters if p.default is p.empty] == [
            "spark",
            "data_dir",
        ], name


def test_docs_list_every_query_with_its_summary():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    documented_summaries = dict(
        re.findall(r"^\| `(\w+)` \| (.+?) \|", markdown, re.MULTILINE)
    )
    assert documented_summaries == {name: get_query_summary(name) for name in QUERIES}


def test_every_sql_file_is_a_query_or_included_fragment():
    sql_files = list(Path(roadmart.__file__).parent.rglob("*.sql"))
    names = [path.stem for path in sql_files]
    included = {
        name
        for path in sql_files
        for name in re.findall(r"\{\{(\w+)}}", path.read_text(encoding="utf-8"))
    }
    assert len(names) == len(set(names))
    assert set(names) <= set(QUERIES) | included
