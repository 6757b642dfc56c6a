"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in Spark functions.

Most rules follow Rae et al., "Scaling language models: methods, analysis and insights from training Gopher" (2021).
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm.documents import bind_once, null_to_empty, with_struct_fields


class QualityRule(NamedTuple):
    """A document passes if its `count`, optionally divided by `per`, is between `low` and `high` inclusive.

    The rule is skipped if the denominator is zero or the document is too short to evaluate (under `from_words` words).
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    from_words: int = 0


RULES = (
    QualityRule("too_short", "n_words", low=10),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", high=0.2),
    QualityRule("word_length", "word_chars", per="n_words", low=3, high=12),
    QualityRule("symbols", "n_symbols", per="n_words", high=0.1),
    QualityRule("few_letters", "n_letters", per="word_chars", low=0.6),
    QualityRule("shouting", "n_capitals", per="n_letters", high=0.5),
    QualityRule(
        "few_stop_words", "n_stop_words", per="n_words", low=0.05, from_words=50
    ),
    QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", high=0.4),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3),
)

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for on was with as be this by are at from have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les un en du que une est pour dans qui au sur par pas avec
    el y los se del las por con una no para su es al lo""".split()

REPEAT_WINDOW = 5

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add text statistics, `failed` (names of violated rules, in rule order) and `kept` (true if all rules pass).

    Words are split on ASCII whitespace, and blank lines are ignored. `n_repeat_words` counts the words covered by
    repeated 5-grams, and `n_dup_lines` counts the lines that duplicate an earlier one. All counts are 0 for a null or
    empty text. Texts are never truncated, and duplicate rows are preserved.
    """

    def evaluate_rules(counts: Column) -> Column:
        violations = (F.when(_violates_rule(rule, counts), rule.name) for rule in rules)
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        return counts.withField("failed", failed).withField("kept", F.size(failed) == 0)

    text = null_to_empty()
    words = F.array_remove(F.split(text, f"[{_ASCII_WHITESPACE}]"), "")
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_ASCII_WHITESPACE)) != ""
    )
    stats = bind_once(
        words,
        lambda words_col: bind_once(
            lines, partial(_compute_text_stats, text, stop_words, words_col)
        ),
    )
    return with_struct_fields(docs, bind_once(stats, evaluate_rules))


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    value = (
        F.try_divide(counts[rule.count], counts[rule.per])
        if rule.per
        else counts[rule.count]
    )
    return (counts["n_words"] >= rule.from_words) & (
        (value < F.lit(rule.low)) | (value > F.lit(rule.high))
    )


def _compute_text_stats(
    text: Column, stop_words: Sequence[str], words: Column, lines: Column
) -> Column:
    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def ends_in_ellipsis(line: Column) -> Column:
        return F.rtrim(line, F.lit(_ASCII_WHITESPACE)).endswith("...") | F.rtrim(
            line, F.lit(_ASCII_WHITESPACE)
        ).endswith("…")

    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_letters": count_chars(r"\p{L}\p{M}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": F.size(F.filter(lines, ends_in_ellipsis)),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. The sort is skipped for texts that have none."""

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_repeated(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_repeated)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    def count_from_ngrams(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("window"), start.alias("start")),
        )
        n_repeated = bind_once(
            bind_once(F.sort_array(entries), find_repeat_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_repeated
        ).otherwise(0)

    ngram_starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    all_ngrams = F.transform(
        ngram_starts,
        lambda start: F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)),
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, bind_once(all_ngrams, count_from_ngrams)
    ).otherwise(0)
