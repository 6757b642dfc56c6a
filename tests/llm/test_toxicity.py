"""Tests for lexicon lookup, context weighting and model training. All insults are synthetic test data."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadmart.llm import letters, toxicity, toxicity_training
from roadmart.llm.lexicon import ContextRule, Trie, edit_budget, find_hits
from roadmart.llm.toxicity import ToxicityModel
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_colliding_columns,
)

MODEL = ToxicityModel(
    dict.fromkeys(["nitwit", "blockheaded", "dunder*"], (1.0, 0.8, 0.6))
)
LABEL_SCHEMA = "doc_id bigint, toxic int"

spellings = st.text("abé", min_size=1, max_size=11)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@given(
    st.lists(spellings | spellings.map("{}*".format), unique=True),
    st.lists(spellings | st.just("ab" * 50 + "x")),
)
@settings(deadline=None, database=None, max_examples=300)
def test_trie_lookup_returns_exactly_the_terms_within_edit_budget(terms, words):
    words += [term[2:] + "x" for term in terms] + [f"x{term[1:]}" for term in terms]
    expected = []
    for word_index, word in enumerate(words):
        for term_index, term in enumerate(terms):
            edits = (
                int(not word[:-1].startswith(term[:-1]))
                if term.endswith("*")
                else edit_distance(word, term)
            )
            expected += [[word_index, term_index, edits]] * (edits <= edit_budget(term))
    assert (
        Trie(terms)
        .lookup(*letters.array_to_code_points(pa.array(words, pa.string())))
        .T.tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("text", "context"),
    [
        ("What a nitwit.", 1.0),
        ("You are a nitwit!", 2.0),
        ('The sign read "you are a nitwit" in red.', 0.15),
        ("On a lu « quel nitwit » sur le mur.", 0.15),
        ("The critic called the author a nitwit.", 0.5),
        ("Someone wrote “nitwit” there.", 0.075),
        ('"Fine" is one thing, nitwit, and "good" another.', 1.0),
        ("It's a nitwit, isn't it?", 1.0),
        (f'"{"far " * 30}nitwit {"away " * 30}"', 1.0),
    ],
)
def test_context_weight_distinguishes_quotes_from_abuse_within_document_boundaries(
    text, context
):
    hits = find_hits(
        pa.array(['you said "so', text, 'so" said you']),
        Trie(["nitwit"]),
        ContextRule(),
    )
    assert hits.text.tolist() == [1] and hits.context.tolist() == [context]


def test_flags_misspelled_abuse_but_not_quotes(spark):
    abusive_texts = ["you n1twit, you BLOKHEADD n!twit", "such dunderheads, all of you"]
    texts = [*abusive_texts, 'They said "you nitwit" once.', "knit it"]
    rows = (
        toxicity.score_toxicity(documents(spark, texts), MODEL)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in rows] == [True, True, False, False]
    assert [hit[:3] for hit in rows[0].hits] == [
        (1, "nitwit", 1),
        (3, "blockheaded", 2),
        (4, "nitwit", 1),
    ]


def test_edge_case_rows_are_scored_and_retained_and_long_texts_are_not_truncated(spark):
    docs_df = with_colliding_columns(
        documents(
            spark,
            [
                *make_edge_case_rows(),
                (20, generate_text(1, 50_000) + " you nitwit" * 9),
            ],
        )
    )
    scored_rows = toxicity.score_toxicity(docs_df, MODEL).collect()
    assert [row.doc_id for row in scored_rows if not 0 < row.score < 0.1] == [20]
    filtered_df = toxicity.drop_toxic(docs_df, MODEL)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == len(
        make_edge_case_rows()
    )
    assert toxicity.score_toxicity(documents(spark, []), MODEL).collect() == []


def test_training_learns_toxic_terms_without_flagging_similar_benign_words(spark):
    rng = random.Random(5)
    insults = ["nitwit", "dolt", "dunderhead", "dunderpate", "dunderwit"]
    suffixes = (
        " ".join(rng.sample(insults, 2)) if seed % 4 == 0 else "bolt"
        for seed in range(300)
    )
    texts = [
        f"{generate_text(seed, 40)} {suffix}" for seed, suffix in enumerate(suffixes)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(240)] + [
        (None, 1),
        (0, 0),
        (241, None),
        (999, 1),
    ]
    docs_df = with_colliding_columns(
        documents(spark, [*texts, (0, None), (None, "dolt")])
    )
    model = toxicity_training.fit(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_documents=200
    )
    assert model.terms["dolt"][:2] == (1.0, 0.0) and model.terms["nitwit"][1] > 0.7
    filtered_holdout_df = toxicity.drop_toxic(
        documents(spark, [*texts[240:], "nitwitt and nytwit", "a colt", "", None]),
        model,
    )
    assert {row.doc_id for row in filtered_holdout_df.collect()} == {
        i for i in range(60) if i % 4
    } | {61, 62, 63}


def test_training_without_labels_returns_only_seed_terms(spark):
    model = toxicity_training.fit(
        documents(spark, []),
        spark.createDataFrame([], LABEL_SCHEMA),
        seed_terms=["Nitwit"],
    )
    assert list(model.terms) == ["nitwit"]
    assert (
        toxicity.drop_toxic(
            documents(spark, ["nitwit", None]), ToxicityModel({})
        ).count()
        == 2
    )
