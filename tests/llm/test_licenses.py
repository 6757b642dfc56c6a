"""Tests for license notice detection on synthetic documents."""

import pytest

from roadmart.llm import licenses
from roadmart.llm.license_templates import NOTICES, LicenseTemplate
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, plan_of


def collect_license_notices(spark, texts) -> list[list]:
    return [
        row.notices
        for row in licenses.scan_licenses(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]


def test_locates_every_template_regardless_of_case_and_layout(spark):
    texts = [
        f"{generate_text(1, 20)}\n# {notice.text.upper().replace(' ', '\n# ')} {generate_text(2, 9)}"
        for notice in NOTICES
    ]
    for template, notices in zip(
        NOTICES, collect_license_notices(spark, texts), strict=True
    ):
        assert (20, template.label, False, 1.0) in map(tuple, notices)


def test_fuzzy_match_requires_key_phrases_and_relative_positions(spark):
    reworded, other_version, scattered, lgpl = collect_license_notices(
        spark,
        [
            "Distributed under the terms: Apache License 2.0",
            "Licensed under the Apache License, Version 1.1",
            f"Licensed under the Apache License. {generate_text(1, 10)} Version 2.0",
            "Licensed under the GNU Lesser General Public License, version 3",
        ],
    )
    assert [notice.label for notice in reworded] == ["apache-2.0"] and 0.4 < reworded[
        0
    ].score < 1
    assert other_version == scattered == []
    assert [notice.label for notice in lgpl] == ["lgpl", "gpl"]


def test_plain_phrases_require_exact_match_and_report_every_occurrence(spark):
    repeated, near_misses = collect_license_notices(
        spark,
        ["CC-BY cc cc_by. All\nrights RESERVED", "cc x by, by cc, écc by, all rights"],
    )
    assert [(notice.start, notice.label) for notice in repeated] == [
        (0, "cc-by"),
        (3, "cc-by"),
        (5, "reserved"),
    ]
    assert near_misses == []


def test_handles_edge_case_rows_without_python_udf_or_shuffle(spark, tmp_path):
    rows = [*make_edge_case_rows(), (20, generate_text(1, 50_000) + " cc by")]
    with_colliding_columns(documents(spark, rows)).write.parquet(str(tmp_path / "docs"))
    scanned_df = licenses.scan_licenses(spark.read.parquet(str(tmp_path / "docs")))
    results = scanned_df.collect()
    assert len(results) == len(rows) and {
        row.n_words for row in results if row.doc_id in (1, 2, 3)
    } == {0}
    assert [(row.doc_id, row.notices[0].start) for row in results if row.notices] == [
        (20, 50_000)
    ]
    assert not any(
        node in plan_of(scanned_df) for node in ("Python", "Arrow", "Exchange")
    )
    assert licenses.scan_licenses(documents(spark, [])).collect() == []


def test_tokenizes_with_split_instead_of_regexp_extract_all(spark):
    plan = plan_of(licenses.scan_licenses(documents(spark, ["cc by"])))
    assert (
        "regexp_extract_all" not in plan
        and plan.count("split(") == plan.count("lower(") == 1
    )


def test_only_non_alphanumeric_ascii_characters_delimit_words(spark):
    chars = [*map(chr, range(256)), "\N{LINE SEPARATOR}", "\N{KELVIN SIGN}", "İ", "🙂"]
    rows = [
        *make_edge_case_rows(),
        *((ord(char), f"{char}CC{char}{char}By{char}") for char in chars),
    ]
    scanned_df = licenses.scan_licenses(documents(spark, rows)).select(
        "doc_id", "text", "n_words", "notices.start"
    )
    words_by_text = {text: licenses._tokenize(text or "") for _, text in rows}
    expected = [
        (
            doc_id,
            text,
            len(words_by_text[text]),
            [0] if words_by_text[text] == ["cc", "by"] else [],
        )
        for doc_id, text in rows
    ]
    assert_same_rows(scanned_df, expected)


@pytest.mark.parametrize("language", ["en", "tr"])
def test_non_ascii_letters_do_not_case_fold_to_ascii_in_any_locale(spark, language):
    texts = [
        "é MIT LICENSE",
        "\N{KELVIN SIGN} MIT LICENSE",
        "MİT LICENSE",
        "é KEEP OUT",
        "\N{KELVIN SIGN}EEP OUT",
    ]
    templates = [
        LicenseTemplate("mit", "mit license"),
        LicenseTemplate("own", "keep out"),
    ]
    locale_cls = spark._jvm.java.util.Locale
    original_locale = locale_cls.getDefault()
    locale_cls.setDefault(locale_cls.forLanguageTag(language))
    try:
        results = licenses.scan_licenses(documents(spark, texts), templates).collect()
    finally:
        locale_cls.setDefault(original_locale)
    assert {row.doc_id for row in results if row.notices} == {0, 1, 3}


def test_non_ascii_template_letters_are_case_sensitive(spark):
    docs = documents(spark, ["LICENCE ÉTALAB", "licence étalab", "licence Étalab"])
    results = licenses.scan_licenses(
        docs, [LicenseTemplate("own", "Licence Étalab")]
    ).collect()
    assert {row.doc_id for row in results if row.notices} == {0, 2}


def test_rejects_template_missing_its_key_phrase(spark):
    with pytest.raises(ValueError, match="lacks its key phrase"):
        licenses.scan_licenses(
            documents(spark, []),
            [LicenseTemplate("own", "some terms", ("other words",))],
        )
