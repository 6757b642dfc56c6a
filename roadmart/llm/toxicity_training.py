"""Train a toxicity model's lexicon, term weights and logistic regression coefficients on labelled documents."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm import toxicity
from roadmart.llm.documents import null_to_empty
from roadmart.llm.lexicon import MAX_TERM_LENGTH, STEM_WILDCARD, ContextRule
from roadmart.llm.toxicity import ToxicityModel
from roadmart.sources.scratch import materialize

MAX_DOCUMENTS = 10_000
MAX_CANDIDATES = 2_000

# Prior weights for hits at edit distances 0, 1 and 2, before any labels are observed.
_PRIOR_WEIGHTS = (1.0, 0.8, 0.6)

_STEM_LENGTHS = (3, 8)
_MIN_TOXIC_DOCUMENTS = 3
_MIN_RELIABILITY = 0.6
_MIN_GAIN = 2.0
_L2_PENALTY = 0.1
_NEWTON_STEPS = 100


def fit(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Iterable[str] = (),
    context: ContextRule = ToxicityModel.context,
    max_documents: int = MAX_DOCUMENTS,
) -> ToxicityModel:
    """Fit a model on the documents listed in `labels`, which has a `doc_id` and a `toxic` label of 0 or 1.

    At most `max_documents` labelled documents are sampled by a hash of their id, and the lexicon is selected from
    their `MAX_CANDIDATES` most predictive words and stems. `seed_terms`, such as a blocklist, are always included.
    Label rows containing a null are ignored, and a document with several labels is toxic if any is positive. Unless
    both classes are present, the model falls back to the seed terms and default coefficients.
    """
    seeds = {term.lower() for term in seed_terms}
    train_df = _build_training_set(docs, labels, max_documents)
    base_rate = train_df.agg(F.avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return ToxicityModel(dict.fromkeys(seeds, _PRIOR_WEIGHTS), context=context)

    model = ToxicityModel(
        dict.fromkeys(seeds | _mine_terms(train_df, base_rate), _PRIOR_WEIGHTS),
        context=context,
    )
    model = replace(model, terms=_compute_term_weights(train_df, model, base_rate))
    features = toxicity.build_features(toxicity.hits(train_df, model), F.length("text"))
    rows = np.array(sorted(train_df.select("toxic", *features).collect()), float)
    return replace(
        model,
        coefficients=_fit_logistic_regression(
            rows[:, 1:], rows[:, 0], np.array(model.coefficients)
        ),
    )


def _build_training_set(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Materialize at most `limit` training rows, each with a unique `doc_id`, its `text` and its `toxic` label."""
    valid_df = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    sample = (
        valid_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
    )
    labelled_df = docs.select("doc_id", null_to_empty().alias("text")).join(
        F.broadcast(materialize(sample)), "doc_id"
    )
    return materialize(
        labelled_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )


def _reliability(
    toxic_count: Column | float, total_count: Column | float, base_rate: float
) -> Column | float:
    """Rescale the fraction of toxic documents so that the base rate maps to 0 and 100% toxic maps to 1."""
    return (toxic_count / total_count - base_rate) / (1 - base_rate)


def _mine_terms(train_df: DataFrame, base_rate: float) -> set[str]:
    """Select words and stems that cover the toxic examples, plus the candidate words matching those stems."""
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    doc_words = train_df.select("doc_id", "toxic", F.explode(words).alias("word"))
    doc_words = doc_words.filter(
        F.length("word").between(_STEM_LENGTHS[0], MAX_TERM_LENGTH)
    )
    sizes = F.sequence(
        F.lit(_STEM_LENGTHS[0] - 1),
        F.least(F.length("word") - 1, F.lit(_STEM_LENGTHS[1])),
    )
    stem = F.concat(F.left("word", "size"), F.lit(STEM_WILDCARD))
    term = F.when(F.col("size") < _STEM_LENGTHS[0], F.col("word")).otherwise(stem)
    doc_terms = doc_words.withColumn("size", F.explode(sizes)).select(
        "doc_id", "toxic", term.alias("term")
    )

    counts = doc_terms.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("total")
    )
    reliability = _reliability(F.col("toxic"), F.col("total"), base_rate)
    predictive_terms = counts.filter(
        (F.col("toxic") >= _MIN_TOXIC_DOCUMENTS) & (reliability >= _MIN_RELIABILITY)
    )
    top_terms = predictive_terms.orderBy(
        F.desc(F.col("toxic") * reliability), "term"
    ).limit(MAX_CANDIDATES)
    candidates = materialize(top_terms.select("term", reliability.alias("reliability")))
    by_term = (
        doc_terms.filter(F.col("toxic") == 1)
        .join(F.broadcast(candidates), "term")
        .groupBy("term", "reliability")
    )
    rows = by_term.agg(F.collect_set("doc_id").alias("documents")).collect()

    selected = _greedy_cover(
        sorted(
            rows,
            key=lambda row: (
                row.term.endswith(STEM_WILDCARD),
                -len(row.term),
                row.term,
            ),
        )
    )
    stems = tuple(
        term.removesuffix(STEM_WILDCARD)
        for term in selected
        if term.endswith(STEM_WILDCARD)
    )
    return selected | {
        row.term
        for row in rows
        if row.term.startswith(stems) and not row.term.endswith(STEM_WILDCARD)
    }


def _greedy_cover(candidates: list) -> set[str]:
    """Greedily select the terms with the highest coverage gain, halving a document's weight each time it is covered.

    This excludes rare words that occur in toxic documents by chance, or in duplicates of one document, because other
    terms already cover those documents.
    """
    term_idx = np.repeat(
        np.arange(len(candidates)), [len(row.documents) for row in candidates]
    )
    doc_ids, doc_idx = np.unique(
        [doc_id for row in candidates for doc_id in row.documents], return_inverse=True
    )
    doc_weights = np.ones(len(doc_ids))
    term_weights = np.array([row.reliability**2 for row in candidates])
    selected = set()
    while (
        candidates
        and (gains := np.bincount(term_idx, doc_weights[doc_idx]) * term_weights).max()
        > _MIN_GAIN
    ):
        best_idx = gains.argmax()
        selected.add(candidates[best_idx].term)
        doc_weights[doc_idx[term_idx == best_idx]] /= 2
        term_weights[
            [_overlap(candidates[best_idx].term, row.term) for row in candidates]
        ] = 0
    return selected


def _overlap(term: str, other: str) -> bool:
    """Return whether a single word can match both terms."""
    pairs = ((term, other), (other, term))
    return term == other or any(
        stem.endswith(STEM_WILDCARD) and longer.startswith(stem[:-1])
        for stem, longer in pairs
    )


def _compute_term_weights(
    train_df: DataFrame, model: ToxicityModel, base_rate: float
) -> dict[str, tuple[float, ...]]:
    """Estimate a weight for each term and edit distance from the labels of the matching examples.

    The prior acts as one pseudo-observation, so an unseen misspelling keeps its prior weight, while one that is also a
    common non-toxic word loses it.
    """
    hits_df = train_df.select(
        "doc_id", "toxic", F.inline(toxicity.hits(train_df, model, all_terms=True))
    )
    context_weight = F.least(F.max("context"), F.lit(1))
    doc_hits = hits_df.groupBy("doc_id", "toxic", "term", "edits").agg(
        context_weight.alias("use")
    )
    sums = doc_hits.groupBy("term", "edits").agg(
        F.sum(F.col("use") * F.col("toxic")), F.sum("use")
    )
    stats = defaultdict(
        lambda: (0, 0),
        {(term, edits): (toxic, total) for term, edits, toxic, total in sums.collect()},
    )

    def get_weight(term: str, edits: int) -> float:
        toxic, total = stats[term, edits]
        prior = base_rate + _PRIOR_WEIGHTS[edits] * (1 - base_rate)
        reliability = _reliability(toxic + prior, total + 1, base_rate)
        return round(reliability, 6) if reliability >= _MIN_RELIABILITY / 2 else 0.0

    return {
        term: tuple(get_weight(term, edits) for edits in range(len(_PRIOR_WEIGHTS)))
        for term in sorted(model.terms)
    }


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with damped Newton steps. An L2 penalty towards `prior` lets separable data converge."""

    def loss(coefficients: np.ndarray) -> float:
        margins = (features @ coefficients) * (2 * labels - 1)
        return (
            np.logaddexp(0, -margins).sum()
            + _L2_PENALTY / 2 * ((coefficients - prior) ** 2).sum()
        )

    estimate = prior
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ estimate))
        hessian = (features.T * probs * (1 - probs)) @ features + _L2_PENALTY * np.eye(
            len(prior)
        )
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + _L2_PENALTY * (estimate - prior)
        )
        while loss(estimate - step) > loss(estimate):
            step /= 2
        estimate = estimate - step
        if np.abs(step).max() < 1e-7:
            return tuple(estimate.round(6).tolist())
    raise ArithmeticError(
        f"the logistic curve did not converge in {_NEWTON_STEPS} steps"
    )
