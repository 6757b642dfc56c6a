"""Detect license notices with a positional index of rare words, using only built-in Spark functions.

A first pass computes the document frequency of each template word. The index then maps the words with the highest
inverse document frequency (IDF) to their postings: a template and the word's position in it. When a document contains
an indexed word, each posting yields a candidate start position. Key phrases are verified and the match is scored only
at starts shared by all of a template's rare words. The scan is a projection, so no text is shuffled.
"""

import json
import math
import re
from collections import ChainMap, defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import cycle
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadmart.llm.documents import bind_once, null_to_empty, with_struct_fields
from roadmart.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate

TEMPLATES = BASE_PHRASES + NOTICES
MIN_SCORE = 0.4

# After lowercasing A-Z, a word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Word separators, listed individually because Java's table lookup is several times faster than its range checks.
_SEPARATOR_PATTERN = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Maximum distance between a word's position in a notice and its position in the template.
_SLACK_WORDS = 2

# Number of words indexed per template.
_NUM_RARE_WORDS = 3

_TEMPLATES_TYPE = """array<struct<
    label: string, is_phrase: boolean, slack: int,
    key_phrases: array<string>, words: array<struct<word: string, share: double>>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `n_words` and `notices`, an array of matches (`start` word, `label`, `is_phrase`, `score`) in text order.

    A match must contain all key phrases of its template. Its score is the fraction of template words found at their
    expected positions, weighted by IDF over all of `docs`, so a phrase-only template always scores 1. Overlapping
    matches are all returned. Null or empty text has no words, long text is never truncated, and duplicate rows
    each get a result.
    """
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    idf = _compute_idf(docs, vocabulary)
    indexes = _build_indexes(templates, idf)
    templates_col = _typed_literal(
        [_serialize_template(template, idf) for template in templates], _TEMPLATES_TYPE
    )

    def scan(words: Column) -> Column:
        def find_candidates(
            positions: Column, index: Mapping[str, list[int]]
        ) -> Column:
            def get_candidates_at(pos: Column) -> Column:
                postings = F.coalesce(
                    _typed_literal(index, "map<string, array<bigint>>")[words[pos]],
                    F.array(),
                )
                return F.transform(
                    postings,
                    lambda posting: posting + pos.cast("bigint") * len(templates),
                )

            return F.flatten(F.transform(positions, get_candidates_at))

        def verify(candidate: Column) -> Column:
            return _match_template(
                words,
                F.floor(candidate / len(templates)),
                templates_col[F.pmod(candidate, len(templates))],
            )

        rare_positions = F.filter(
            F.sequence(F.lit(0), F.size(words)),
            lambda pos: F.get(words, pos).isin(*ChainMap(*indexes)),
        )
        candidates = bind_once(
            rare_positions,
            lambda positions: reduce(
                F.array_intersect,
                (find_candidates(positions, index) for index in indexes),
            ),
        )
        notices = F.filter(
            F.transform(candidates, verify), lambda match: match["score"] >= min_score
        )
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.sort_array(notices).alias("notices"),
        )

    return with_struct_fields(docs, bind_once(_words(vocabulary), scan))


def _words(vocabulary: Sequence[str]) -> Column:
    """Tokenize the text column for matching against `vocabulary`, ignoring ASCII case only."""
    text = null_to_empty()
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    if all(map(str.isascii, vocabulary)):
        # `lower` is several times faster. It also changes non-ASCII letters, but only the Kelvin sign maps to ASCII.
        # Without the collation it would use the JVM locale, and a Turkish locale lowercases I to a dotless i.
        unicode_lowered = F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")
        lowered = F.when(text.contains("\N{KELVIN SIGN}"), lowered).otherwise(
            unicode_lowered
        )
    return F.array_remove(F.split(lowered, _SEPARATOR_PATTERN), "")


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _compute_idf(docs: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each word. The empty string is a sentinel for the total document count."""
    matched_words = F.array_distinct(
        F.filter(_words(vocabulary), lambda word: word.isin(vocabulary))
    )
    counts = dict(
        docs.select(F.explode(F.array_append(matched_words, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def _typed_literal(value: list | Mapping, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _tokenize_key_phrases(template: LicenseTemplate) -> list[list[str]]:
    return [_tokenize(phrase) for phrase in template.key_phrases or [template.text]]


def _get_slack(template: LicenseTemplate) -> int:
    return _SLACK_WORDS if template.key_phrases else 0


def _build_indexes(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> list[dict[str, list[int]]]:
    """Build one inverted index for the rarest word of every template, another for the second rarest, and so on.

    Only key phrase words are indexed, so every match contains them. A posting is `template_id - pos * len(templates)`,
    which encodes a start position and its template as a single integer so candidates can be intersected.
    """
    indexes = [defaultdict(list) for _ in range(_NUM_RARE_WORDS)]
    for template_id, template in enumerate(templates):
        words = _tokenize(template.text)
        key_positions = (
            pos
            for phrase in _tokenize_key_phrases(template)
            for pos in _find_phrase_positions(phrase, words)
        )
        rarest_first = sorted((-idf[words[pos]], pos) for pos in key_positions)
        for index, (_, pos) in zip(indexes, cycle(rarest_first)):
            slack = 0 if index is indexes[0] else _get_slack(template)
            index[words[pos]] += (
                template_id - offset * len(templates)
                for offset in range(pos - slack, pos + slack + 1)
            )
    return indexes


def _serialize_template(template: LicenseTemplate, idf: Mapping[str, float]) -> dict:
    words = _tokenize(template.text)
    return {
        "label": template.label,
        "is_phrase": not template.key_phrases,
        "slack": _get_slack(template),
        "key_phrases": [
            f" {' '.join(phrase)} " for phrase in _tokenize_key_phrases(template)
        ],
        "words": [
            {"word": word, "share": idf[word] / sum(map(idf.get, words))}
            for word in words
        ],
    }


def _find_phrase_positions(phrase: list[str], words: list[str]) -> range:
    for start in range(len(words)):
        if phrase and words[start : start + len(phrase)] == phrase:
            return range(start, start + len(phrase))
    raise ValueError(
        f"the template {' '.join(words)!r} lacks its key phrase {' '.join(phrase)!r}"
    )


def _match_template(words: Column, start: Column, template: Column) -> Column:
    """Score a template against the words beginning at `start`. The score is null if any key phrase is missing."""
    slack = template["slack"]

    def slice_with_slack(offset: Column, size: Column | int) -> Column:
        lower_bound = F.greatest(offset - slack, F.lit(0))
        return F.slice(
            words,
            lower_bound + 1,
            F.greatest(offset + size + slack - lower_bound, F.lit(0)),
        )

    def score_word(expected: Column, pos: Column) -> Column:
        return F.when(
            F.array_contains(slice_with_slack(start + pos, 1), expected["word"]),
            expected["share"],
        ).otherwise(0.0)

    passage = F.concat_ws(
        " ", F.lit(""), slice_with_slack(start, F.size(template["words"])), F.lit("")
    )
    coverage = F.aggregate(
        F.transform(template["words"], score_word), F.lit(0.0), lambda acc, x: acc + x
    )
    score = F.when(
        F.forall(template["key_phrases"], lambda phrase: passage.contains(phrase)),
        F.round(coverage, 6),
    )
    clamped_start = F.greatest(start, F.lit(0))
    fields = {
        "start": clamped_start,
        "label": template["label"],
        "is_phrase": template["is_phrase"],
        "score": score,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))
