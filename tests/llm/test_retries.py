"""Tests that operators with a shuffle return the same results when tasks fail midway and are retried."""

import pytest

from roadmart.llm import queries, repeats, simhash, token_files
from roadmart.sources.scratch import make_scratch_folder
from tests.llm.made_up import documents, make_edge_case_rows, generate_text
from tests.support import FORCE_SHUFFLE_CONF, assert_same_rows, settings
from tests.test_retries import with_task_failures


def through_token_files(docs):
    output_dir = make_scratch_folder(docs.sparkSession, "tokens")
    with settings(docs.sparkSession, FORCE_SHUFFLE_CONF):
        token_files.write_tokens(
            docs,
            output_dir,
            queries.tokenizer_path(queries.WORD_TOKENIZER),
            queries.END_ID,
        )
    return token_files.read_tokens(docs.sparkSession, output_dir)


@pytest.mark.parametrize(
    "operator",
    [repeats.mark_repeats, simhash.near_duplicate_classes, through_token_files],
)
def test_task_retries_do_not_change_results(spark, operator):
    docs = documents(
        spark,
        make_edge_case_rows()[:-1]
        + [
            (20 + seed, f"{generate_text(0, 300)} {generate_text(seed, 3)}")
            for seed in range(9)
        ],
    )
    assert_same_rows(operator(with_task_failures(docs)), operator(docs))
