"""Score document toxicity using fuzzy lexicon matches weighted by context."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm.arrays import run_offsets
from roadmart.llm.batches import apply_arrow_udf, to_list_array, to_struct_array
from roadmart.llm.documents import null_to_empty
from roadmart.llm.lexicon import ContextRule, Trie, find_hits

THRESHOLD = 0.5

# Smoothing added to every text length, so that a weak hit in a very short text does not produce a high density.
_PADDING_CHARS = 500

_HITS_TYPE = "array<struct<word: bigint, term: string, edits: bigint, context: double, weight: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic regression coefficients, either learned by `toxicity_training.fit` or supplied directly.

    `terms` maps each lower-case word, or stem ending in `*`, to its weights at edit distances 0, 1 and 2. A document's
    evidence is the sum of its hit weights, each multiplied by its context score. `coefficients` holds the intercept
    and the weights for log(1 + evidence) and log(1 + evidence per thousand characters). Long texts therefore need more
    evidence than short ones, and all texts with no evidence get the same score.
    """

    terms: Mapping[str, tuple[float, float, float]]
    coefficients: tuple[float, float, float] = (-4.0, 2.0, 3.0)
    context: ContextRule = ContextRule()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` between 0 and 1 and the lexicon `hits` that contribute to it.

    Each hit has `word` (a zero-based index), `term`, `edits`, `context` and `weight`. Only `text` is read, without
    truncation, so identical texts get the same score. Null text is treated as empty and scores like any text with no
    hits. A word matching several terms counts once, for the highest-weighted term, with ties broken alphabetically.
    """
    hits_col = hits(docs, model)
    return docs.withColumns(
        {"score": _logistic_score(hits_col, model), "hits": hits_col}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, with their columns unchanged."""
    return docs.filter(_logistic_score(hits(docs, model), model) < threshold)


def hits(docs: DataFrame, model: ToxicityModel, all_terms: bool = False) -> Column:
    """Return each document's hits in text order: one per matched word, or one per word and term with `all_terms`."""
    terms = sorted(model.terms)
    trie = Trie(terms)
    names = pa.array(terms, pa.string())
    term_weights = np.array([model.terms[term] for term in terms], float).reshape(-1, 3)

    def match_terms(texts: pa.Array) -> pa.Array:
        matches = find_hits(texts, trie, model.context)
        hit_weights = term_weights[matches.term, matches.edits]
        indices = np.lexsort([-hit_weights, matches.word, matches.text])
        if not all_terms:
            indices = indices[
                np.union1d(run_offsets(matches.text), run_offsets(matches.word))[:-1]
            ]
            indices = indices[hit_weights[indices] > 0]
        fields = {
            "word": matches.word,
            "term": names.take(matches.term),
            "edits": matches.edits,
            "context": matches.context,
        }
        offsets = np.searchsorted(matches.text[indices], np.arange(len(texts) + 1))
        return to_list_array(
            to_struct_array(**fields, weight=hit_weights).take(indices), offsets
        )

    return apply_arrow_udf(docs, match_terms, _HITS_TYPE, null_to_empty())


def build_features(hits_col: Column, text_length: Column) -> list[Column]:
    """Build the feature columns in coefficient order: intercept, log evidence and log evidence density."""
    evidence = F.aggregate(
        hits_col, F.lit(0.0), lambda acc, hit: acc + hit["weight"] * hit["context"]
    )
    return [
        F.lit(1.0),
        F.log1p(evidence),
        F.log1p(1_000 * evidence / (text_length + _PADDING_CHARS)),
    ]


def _logistic_score(hits_col: Column, model: ToxicityModel) -> Column:
    terms = zip(
        model.coefficients,
        build_features(hits_col, F.length(null_to_empty())),
        strict=True,
    )
    return 1 / (
        1 + F.exp(-sum(coefficient * feature for coefficient, feature in terms))
    )
