"""Tests for repeated passage detection against a brute-force sliding-window comparison."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadmart.llm import repeats
from roadmart.llm.arrays import flatten_bytes
from roadmart.llm.minimizers import split_into_segments
from roadmart.llm.repeat_extension import extend_repeats
from roadmart.llm.suffix_array import find_repeats
from roadmart.sources.scratch import materialize
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)

few_letters = st.lists(
    st.text("ab\0", min_size=6, max_size=30).map(str.encode), min_size=1, max_size=5
)


def brute_force_repeated_spans(
    texts: list[bytes], min_bytes: int
) -> list[list[tuple[int, int]]]:
    window_counts = Counter(
        text[start : start + min_bytes]
        for text in texts
        for start in range(len(text) - min_bytes + 1)
    )
    result = []
    for text in texts:
        spans = []
        for start in (
            start
            for start in range(len(text))
            if window_counts[text[start : start + min_bytes]] > 1
        ):
            spans.append(
                (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start,
                    start + min_bytes,
                )
            )
        result.append(spans)
    return result


def assert_spans_match_brute_force(docs, min_bytes: int = 200) -> None:
    rows = repeats.mark_repeats(docs, min_bytes).collect()
    texts = [(row.text or "").encode() for row in rows]
    assert len(rows) == docs.count()
    for row, text, spans in zip(
        rows, texts, brute_force_repeated_spans(texts, min_bytes), strict=True
    ):
        assert list(map(tuple, row.spans)) == spans
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        assert row.kept == b"".join(
            text[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        )


@given(few_letters)
@settings(deadline=None, database=None)
def test_interval_tree_finds_all_occurrences_of_maximal_repeats(texts):
    text_counts = Counter(texts)
    occurrences = defaultdict(list)
    for text_idx, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + 4, len(text) + 1):
                context = text[start - 1 : start] if start else text_idx, text[
                    end : end + 1
                ] or text_idx
                occurrences[text[start:end]].append(
                    (list(text_counts).index(text), start, *context)
                )
    maximal_repeats = {
        substring: matches
        for substring, matches in occurrences.items()
        if all(len(set(neighbors)) > 1 for neighbors in list(zip(*matches))[2:])
    }
    expected = {
        (segment, start, len(substring))
        for substring, matches in maximal_repeats.items()
        for segment, start, _, _ in matches
    }
    actual = find_repeats(
        *flatten_bytes(pa.array(list(text_counts))),
        np.array(list(text_counts.values())),
        4,
        nested=True,
    )
    assert set(zip(*actual, strict=True)) == expected


@given(few_letters, st.integers(1, 6))
@settings(deadline=None, database=None, max_examples=300)
def test_segments_cover_each_window_once_and_equal_windows_share_a_bucket(
    texts, gram_size
):
    buckets_by_window, seen = defaultdict(set), []
    for text_idx, start, length, bucket, is_periodic in zip(
        *split_into_segments(*flatten_bytes(pa.array(texts)), 6, gram_size), strict=True
    ):
        windows = [
            texts[text_idx][pos : pos + 6] for pos in range(start, start + length - 5)
        ]
        assert is_periodic or len(set(windows)) == len(windows)
        seen += [(text_idx, pos) for pos in range(start, start + length - 5)]
        for window in windows:
            buckets_by_window[window].add(bucket)
    assert seen == [
        (i, pos) for i, text in enumerate(texts) for pos in range(len(text) - 5)
    ]
    assert all(len(buckets) == 1 for buckets in buckets_by_window.values())


def test_handles_owner_hash_collisions_between_texts_of_different_lengths(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "_owner", lambda: F.pmod(F.xxhash64("key"), F.lit(1)))
    assert_spans_match_brute_force(
        documents(
            spark,
            [
                f"{generate_text(30, 90)} and {generate_text(30, 90)}",
                generate_text(31, 60),
            ],
        )
    )


def test_handles_edge_case_rows_boundary_lengths_and_self_overlaps(spark):
    exact_text, short_text, split_text = (
        "".join(filter(str.isascii, generate_text(seed, 99)))[:200]
        for seed in (20, 21, 22)
    )
    texts = [
        f"<{exact_text}>",
        f"[{exact_text}]",
        f"<{short_text[1:]}>",
        f"[{short_text[1:]}]",
        split_text,
        split_text[:100],
        split_text[100:],
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "abc" * 70,
        generate_text(23, 12) * 4,
        f"{generate_text(24, 50)} and {generate_text(24, 50)}",
        "\0" * 900,
    ]
    texts += [generate_text(9, 50_000)[150_000:151_000]]
    assert_spans_match_brute_force(
        with_colliding_columns(documents(spark, make_edge_case_rows() + texts))
    )


def test_splitting_oversized_buckets_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_SEGMENTS", 3)
    texts = [
        f"{generate_text(seed, 30)} {generate_text(0, 45)} {generate_text(-seed - 1_000, 30)}"
        for seed in range(1, 40)
    ]
    assert_spans_match_brute_force(documents(spark, texts + texts[:3]))


def test_groups_are_maximal_across_buckets_and_list_every_occurrence(spark):
    # The inner passage is also nested in the outer one, and the last document is duplicated.
    inner = generate_text(1, 90)
    duplicate_text = generate_text(4, 50)
    outer = f"{generate_text(2, 200)}({inner}){generate_text(3, 200)}"
    rows = [
        (1, f"<{outer}>"),
        (2, outer),
        (3, f"[{inner}]{inner}"),
        (4, generate_text(5, 99)),
        (5, duplicate_text),
        (5, duplicate_text),
    ]
    groups = defaultdict(list)
    for row in repeats.find_repeat_groups(documents(spark, rows)).collect():
        groups[row.group_id].append((row.length, row.doc_id, row.start))

    def find_occurrences(passage: bytes) -> list[tuple]:
        matches = (
            (doc_id, match)
            for doc_id, text in rows
            for match in re.finditer(re.escape(passage), text.encode())
        )
        return [(len(passage), doc_id, match.start()) for doc_id, match in matches]

    assert sorted(map(sorted, groups.values())) == sorted(
        find_occurrences(text.encode()) for text in (inner, outer, duplicate_text)
    )


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    # In UTF-8, the characters just after the repeat share their first byte, and those just before it their last.
    docs = documents(
        spark,
        [
            "x¢ shared words éx",
            "yâ shared words èy",
            " shared words ",
            "",
            None,
            "alone",
        ],
    )
    deduplicated_df = repeats.remove_repeats(
        docs.selectExpr("*", "-1L AS size"), min_bytes=10, length_column="size"
    )
    unchanged = [(3, "", -1), (4, None, -1), (5, "alone", -1)]
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        (0, "xx", 2),
        (1, "yy", 2),
        *unchanged,
    ]


def test_handles_empty_input_and_rejects_non_positive_min_bytes(spark):
    assert repeats.mark_repeats(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        repeats.mark_repeats(documents(spark, []), min_bytes=0)


def test_extends_groups_to_maximal_match_length(spark):
    margins = [(0, 0), (3, 1_023), (1_024, 0), (5, 40_000)]
    texts, seed_matches, expected = [], [], set()
    for group_id, (left, right) in enumerate(margins):
        shared = generate_text(group_id, 9_000).encode()[: left + 200 + right]
        for key, prefix, suffix in (
            (f"{group_id}a", b"", b"!"),
            (f"{group_id}b", b"<<", b""),
        ):
            texts.append((key, prefix + shared + suffix))
            seed_matches.append((key, len(prefix) + left, 200, group_id))
            expected.add((key, len(prefix), len(shared)))
    seed_matches = spark.createDataFrame(
        seed_matches, "key string, start int, length int, group_id bigint"
    )
    extended_df = extend_repeats(
        seed_matches,
        spark.createDataFrame(texts, "key string, bytes binary"),
        materialize,
    )
    assert {row[:3] for row in extended_df.collect()} == expected
