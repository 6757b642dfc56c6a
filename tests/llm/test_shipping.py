"""Tests that task code is serialized with each task, so executors do not need the package installed."""

import os
import subprocess
import sys
from functools import partial
from pathlib import Path

from roadmart.llm import digests, queries
from roadmart.session import run_concurrently, session_builder


def run_queries(data_dir: str) -> None:
    conf = {"spark.checkpoint.dir": os.getcwd(), "spark.sql.shuffle.partitions": "2"}
    spark = session_builder().master("local[4]").config(map=conf).getOrCreate()
    query_names = "page_texts sampled_pieces repeated_passages stored_tokens toxicity_scores benchmark_leaks near_duplicates"
    results = run_concurrently(
        spark,
        *(
            partial(getattr(queries, name), spark, data_dir)
            for name in query_names.split()
        ),
    )
    results.append(
        digests.compute_conversation_digests(
            queries.formatted_conversations(spark, data_dir)
        )
    )
    assert all(run_concurrently(spark, *(df.collect for df in results)))


def test_operators_run_when_workers_cannot_import_package(sample_dir, tmp_path):
    script = f"import sys; sys.path.insert(0, sys.argv[1]); import {__name__} as test; test.run_queries(sys.argv[2])"
    command = [
        sys.executable,
        "-c",
        script,
        Path(__file__).parents[2],
        Path(sample_dir).with_name("sf0.001"),
    ]
    subprocess.run(
        command,
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        check=True,
        timeout=600,
    )
