"""Tests for quality metrics and filter rules on synthetic valid and low-quality text."""

from roadmart.llm import quality
from roadmart.llm.quality import QualityRule
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support import plan_of

LINES = [
    f"The {generate_text(seed, 6)} of {generate_text(-seed - 99, 6)}."
    for seed in range(10)
]
VALID_TEXT = "\n".join(LINES)


def collect_quality_results(spark, texts, **options) -> list:
    return (
        quality.apply_rules(documents(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    )


def test_counts_match_hand_computed_values(spark):
    texts = [
        "a b c d e x a b c d e",
        "a a a a a a",
        "a a a a a",
        "é#\n\né#\n \n \né#\r\n<|> x\x0by",
    ]
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    counts = [
        tuple(row[column] for column in columns)
        for row in collect_quality_results(spark, texts)
    ]
    assert counts == [
        (11, 11, 0, 0, 10),
        (6, 6, 0, 0, 6),
        (5, 5, 0, 0, 0),
        (5, 12, 6, 1, 0),
    ]


def test_each_rule_rejects_its_violation_and_accepts_valid_text(spark):
    invalid_text_by_rule = {
        "too_short": "Too few words here.",
        "repeated_phrases": " ".join(LINES[:2] * 3),
        "word_length": " ".join(line.replace(" ", "") for line in LINES),
        "symbols": VALID_TEXT.replace(" of ", " of ### "),
        "few_letters": " ".join(map(str, range(1_000, 1_020))),
        "shouting": LINES[0].upper(),
        "few_stop_words": generate_text(1, 80),
        "duplicate_lines": "\nmenu\nhome\n".join(LINES),
        "bullet_lines": "\n".join(f"- {line}" for line in LINES),
        "ellipsis_lines": VALID_TEXT.replace(".", "… "),
    }
    valid_row, *rejected_rows = collect_quality_results(
        spark, [VALID_TEXT, *invalid_text_by_rule.values()]
    )
    assert valid_row.kept and valid_row.failed == []
    assert [(row.failed, row.kept) for row in rejected_rows] == [
        ([rule.name], False) for rule in quality.RULES
    ]


def test_thresholds_are_inclusive(spark):
    rules = [
        QualityRule("symbols", "n_symbols", per="n_words", high=0.2),
        QualityRule("length", "n_words", low=5, high=15),
    ]
    rows = collect_quality_results(
        spark, ["# b c d e", "# b c d", "# b c d e " * 3, ""], rules=rules
    )
    assert [row.failed for row in rows] == [[], ["symbols", "length"], [], ["length"]]
    assert collect_quality_results(spark, [""], rules=[])[0].kept


def test_handles_edge_case_rows_without_python_udf_or_shuffle(spark, tmp_path):
    with_colliding_columns(documents(spark, make_edge_case_rows())).write.parquet(
        str(tmp_path / "docs")
    )
    result_df = quality.apply_rules(spark.read.parquet(str(tmp_path / "docs")))
    rows = result_df.collect()
    assert (
        len(rows) == len(make_edge_case_rows())
        and max(row.n_words for row in rows) == 50_000
    )
    assert {
        (row.n_words, row.n_lines, *row.failed)
        for row in rows
        if row.doc_id in (1, 2, 3)
    } == {(0, 0, "too_short")}
    assert not any(
        node in plan_of(result_df) for node in ("Python", "Arrow", "Exchange")
    )
    assert plan_of(result_df.filter("kept AND n_words > 3")).count("array_remove") == 1
    assert collect_quality_results(spark, []) == []
