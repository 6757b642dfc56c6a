"""SimHash fingerprints match a reference implementation, and clusters match a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from roadmart.llm import simhash
from roadmart.llm.anchor_code import GOLAY_23, HAMMING_7, HAMMING_15, AnchorCode
from roadmart.llm.components import LINK_SCHEMA, find_component_roots
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)
from tests.support import FORCE_SHUFFLE_CONF, settings


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(fingerprints):
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= 3
    ]


def flip_random_bits(rng: random.Random, value: int, num_bits: int) -> int:
    return (
        value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits)) ^ 2**63
    ) % 2**64 - 2**63


def test_fingerprints_match_reference_implementation():
    for text in [text for _, text in make_edge_case_rows()] + [
        "One",
        "ONE two",
        "a b c a b c",
        "É é",
        generate_text(1, 70_000),
    ]:
        assert simhash.fingerprint(
            (text or "").encode()
        ) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    "codes", [(GOLAY_23, GOLAY_23), (GOLAY_23, GOLAY_23, HAMMING_15), (HAMMING_7,)]
)
def test_near_duplicate_fingerprints_share_a_home_anchor(codes):
    rng, code = random.Random(1), AnchorCode(codes, 3)
    for _ in range(500):
        value = rng.getrandbits(64) - 2**63
        home_anchors, indices, anchors = code.anchors(
            np.array([value, flip_random_bits(rng, value, rng.randint(0, 3))])
        )
        assert len(home_anchors) == 2 and set(
            indices[anchors == home_anchors.max()]
        ) == {0, 1}


def test_tiling_skewed_anchors_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 8)
    rng = random.Random(2)
    fingerprints = {
        flip_random_bits(rng, centre, rng.randint(0, 5))
        for centre in (0, -1, 2**40 + 12345)
        for _ in range(150)
    }
    with settings(spark, FORCE_SHUFFLE_CONF):
        edges_df = simhash.link_fingerprints(
            spark.createDataFrame([[value] for value in fingerprints], ["fingerprint"]),
            3,
        )
        assert reference_connected_components(
            fingerprints, edges_df.collect()
        ) == reference_connected_components(
            fingerprints, find_near_duplicate_pairs(fingerprints)
        )


def test_finds_chain_and_star_components_across_partitions(spark):
    chain = random.Random(3).sample(range(-50, 50), 100)
    pairs = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(100, 300)),
    ]
    with settings(spark, FORCE_SHUFFLE_CONF):
        edges_df = spark.createDataFrame(
            [(max(pair), min(pair)) for pair in pairs], LINK_SCHEMA
        )
        roots = find_component_roots(edges_df).collect()
    expected = reference_connected_components(
        {node for pair in pairs for node in pair}, pairs
    )
    assert sorted(map(tuple, roots)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_clusters_match_brute_force_comparison(spark):
    near_duplicates = [
        (100 + i, f"{generate_text(30, 600)} {generate_text(i, 3)}") for i in range(25)
    ]
    rows = make_edge_case_rows() + near_duplicates
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    doc_roots = [
        (doc_id, roots[value])
        for (doc_id, _), value in zip(rows, fingerprints, strict=True)
        if doc_id is not None
    ]
    expected = [
        (
            doc_id,
            value,
            min(
                (other_id for other_id, root in doc_roots if root == roots[value]),
                default=None,
            ),
        )
        for (doc_id, _), value in zip(rows, fingerprints, strict=True)
    ]
    actual = simhash.near_duplicate_classes(
        with_colliding_columns(documents(spark, rows))
    ).collect()
    assert sorted(((a, b % 2**64, c) for a, b, c in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert len(set(fingerprints[-25:])) > len(
        {roots[value] for value in fingerprints[-25:]}
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = with_colliding_columns(documents(spark, make_edge_case_rows()))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=repr) == [
        1,
        6,
        6,
        7,
        8,
        9,
        None,
    ]


def test_empty_input_returns_no_clusters(spark):
    assert simhash.near_duplicate_classes(documents(spark, [])).collect() == []
