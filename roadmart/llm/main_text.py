"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with decreasing weight.
Container scores are discounted by link density. The highest-scoring container is selected, along with any siblings
that score well or look like prose. Pages are processed independently, so no shuffle is needed.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import accumulate, groupby, takewhile
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from roadmart.llm.batches import apply_arrow_udf
from roadmart.llm.documents import null_to_empty
from roadmart.llm.page_tree import HEADING_TAGS, Element, TextRun, parse_html

# Tags with no readable text, followed by the tags and ARIA roles that indicate boilerplate.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header menu nav".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)

# Keywords in class names and ids: boilerplate hints, article hints, and modifiers that cancel a hint (has-sidebar).
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disclaimer discussion disqus footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply respond share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset(
    "article blog body content entry main post story text".split()
)
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

# Boilerplate keywords that often also appear in the names of layout wrappers, such as content-sidebar-wrap.
_LAYOUT_WORDS = frozenset(["sidebar"])

_TAG_SCORES = {
    "article": 25,
    "main": 15,
    "div": 5,
    "section": 5,
    "td": 3,
    "blockquote": 3,
    "ol": -3,
    "ul": -3,
}
_ARTICLE_NAME_SCORE = 25
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
_TITLE_SCORE = 10
_THREAD_RATIO = 0.25
_BYLINE_CHARS = 60
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 8
_PROSE_CHARS = 80

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add `text`, the article extracted from `html_col`: one block per line in page order, with whitespace collapsed.

    Null or empty HTML and pages without an article yield an empty string. Pages are parsed in full regardless of
    length or depth, and duplicate rows each get a result. Score ties are resolved in favor of the first container.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_article(page.decode(errors="replace"))
                for page in batch.to_pylist()
            ],
            pa.string(),
        )

    return pages.withColumn(
        "text",
        apply_arrow_udf(
            pages, extract_batch, "string", null_to_empty(html_col).cast("binary")
        ),
    )


def extract_article(html: str) -> str:
    """Extract the article text from a single HTML page."""
    return "\n".join(_Page(*parse_html(html)).article())


class _Paragraph(NamedTuple):
    holder: Element
    text: str
    link_chars: int


class _Page:
    """A page's non-boilerplate paragraphs and the scores of their containers."""

    def __init__(self, elements: list[Element], runs: list[TextRun]):
        self._elements = elements
        self._paragraphs = list(_paragraphs(_remove_boilerplate(elements, runs)))
        self._chars = _SubtreeSums(
            elements, ((para.holder, len(para.text)) for para in self._paragraphs)
        )
        self._link_chars = _SubtreeSums(
            elements, ((para.holder, para.link_chars) for para in self._paragraphs)
        )
        self._scores = self._score_containers()

    def article(self) -> list[str]:
        if not self._paragraphs:
            return []
        best = self._best_container()
        score, root = self._scores[best], best
        while (
            root.parent
            and root.tag != "article"
            and self._chars[root.parent] == self._chars[root]
        ):
            root = root.parent
        siblings = (
            node
            for node in self._elements
            if node.parent is root.parent and self._chars[node]
        )
        selected = {
            node
            for node in siblings
            if node is root or self._belongs_beside(node, root, score)
        }
        content = _select_with_descendants(self._elements, selected.__contains__)
        link_lists = _select_with_descendants(
            self._elements,
            lambda node: node in content and self._is_link_list(node, best),
        )
        return [
            para.text
            for para in self._paragraphs
            if para.holder in content and para.holder not in link_lists
        ]

    def _score_containers(self) -> dict[Element, float]:
        scores = defaultdict(float)
        comment_elements = _select_with_descendants(
            self._elements, self._posts().__contains__
        )
        for block, text, _ in self._paragraphs:
            score = 1 + sum(map(text.count, ",،、，")) + min(len(text) // 100, 3)
            score *= min(1, len(text) / _FULL_PARAGRAPH_CHARS) * (
                _THREAD_RATIO if block in comment_elements else 1
            )
            if (
                block.tag == "h1"
                and self._chars[block.parent] > len(text) + _PROSE_CHARS
            ):
                score += _TITLE_SCORE
            ancestors = _iter_block_ancestors(
                block if _is_container(block) else block.parent
            )
            for weight, ancestor in zip(_ANCESTOR_WEIGHTS, ancestors, strict=False):
                scores[ancestor] += weight * score
        return {
            node: (total + _initial_score(node)) * (1 - self._link_density(node))
            for node, total in scores.items()
        }

    def _posts(self) -> set[Element]:
        """Detect comments by structure: siblings with the same tag and class, each with a short byline and a body."""
        first_paragraphs = {}
        for paragraph in self._paragraphs:
            for element in takewhile(
                lambda node: node not in first_paragraphs,
                _iter_block_ancestors(paragraph.holder),
            ):
                first_paragraphs[element] = paragraph
        group_keys = {
            element: (element.parent, element.tag, element.attributes.get("class"))
            for element, (block, text, _) in first_paragraphs.items()
            if element.tag in ("article", "div", "li")
            and block.tag not in ("h1", "h2", "h3")
            if len(text) < min(_BYLINE_CHARS, self._chars[element])
            and not text.endswith((".", "!", "?"))
        }
        counts = Counter(group_keys.values())
        return {element for element, key in group_keys.items() if counts[key] > 1}

    def _best_container(self) -> Element:
        """Return the highest-scoring container, or its enclosing `article` if it has one."""
        best = max(self._scores, key=lambda node: (self._scores[node], -node.number))
        container = next(
            (node for node in _iter_block_ancestors(best) if node.tag == "article"),
            best,
        )
        self._scores[container] = self._scores[best]
        return container

    def _belongs_beside(
        self, sibling: Element, root: Element, root_score: float
    ) -> bool:
        """Return whether to include a sibling. An `article` is self-contained: only titles and its other parts qualify."""
        density = self._link_density(sibling)
        class_name = sibling.attributes.get("class")
        if (
            sibling.tag == root.tag
            and class_name == root.attributes.get("class")
            and (class_name or root.tag == "section")
        ):
            return density < 0.25
        if root.tag == "article" or sibling.tag in HEADING_TAGS:
            return density == 0 and (sibling.tag == "h1" or root.tag != "article")
        if sibling.tag in ("p", "pre", "blockquote"):
            return density < 0.25 and (
                self._chars[sibling] > _PROSE_CHARS or root.parent.tag != "body"
            )
        content_score = self._scores.get(sibling, 0) - _TAG_SCORES.get(sibling.tag, 0)
        return content_score >= max(
            _MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * root_score
        )

    def _is_link_list(self, element: Element, best: Element) -> bool:
        """Return whether an element is mostly links. The threshold is higher for `best` and its ancestors."""
        if element.number <= best.number < element.stop:
            return self._link_density(element) > 0.9
        return (
            element.tag in ("div", "dl", "ol", "section", "table", "ul")
            and self._link_density(element) > 0.6
        )

    def _link_density(self, element: Element) -> float:
        return self._link_chars[element] / max(1, self._chars[element])


class _SubtreeSums:
    """Prefix sums for looking up the total value of any element's subtree."""

    def __init__(self, elements: list[Element], values: Iterator[tuple[Element, int]]):
        element_totals = [0] * len(elements)
        for element, value in values:
            element_totals[element.number] += value
        self._before = list(accumulate(element_totals, initial=0))

    def __getitem__(self, element: Element) -> int:
        return self._before[element.stop] - self._before[element.number]


def _remove_boilerplate(elements: list[Element], runs: list[TextRun]) -> list[TextRun]:
    """Drop text in menus, ads and other boilerplate. Wrappers of the main content are kept regardless of name."""
    ignored = _select_with_descendants(elements, _is_ignored)
    runs = [run for run in runs if run.element not in ignored]
    prose_chars = _SubtreeSums(
        elements,
        ((run.element, len(run.text)) for run in runs if run.element.block.tag == "p"),
    )
    main_counts = _SubtreeSums(
        elements,
        (
            (node, 1)
            for node in elements
            if "main" in (node.tag, node.attributes.get("role"))
        ),
    )
    title_counts = _SubtreeSums(
        elements, ((node, 1) for node in elements if node.tag == "h1")
    )
    # Inside code blocks, class names such as `comment` are syntax highlighting token types.
    code_elements = _select_with_descendants(
        elements, lambda node: bool(node.parent) and node.parent.tag in ("code", "pre")
    )

    def should_drop(element: Element) -> bool:
        if element in code_elements or not _is_boilerplate(element):
            return False
        has_title = element.tag in ("article", "div", "form") and title_counts[element]
        return not (
            main_counts[element]
            or (has_title and 2 * prose_chars[element] > prose_chars[elements[0]])
        )

    boilerplate = _select_with_descendants(elements, should_drop)
    if all(
        run.element in boilerplate or run.is_link or run.text.isspace() for run in runs
    ):
        wrappers = _find_article_wrappers(elements, boilerplate, prose_chars)
        boilerplate = _select_with_descendants(
            elements, lambda node: node not in wrappers and should_drop(node)
        )
    return [run for run in runs if run.element not in boilerplate]


def _find_article_wrappers(
    elements: list[Element], boilerplate: set[Element], prose_chars: _SubtreeSums
) -> set[Element]:
    """Find the form and layout wrappers of the longest article candidate on a page classified as all boilerplate.

    Return an empty set if an unrelated candidate is outside the boilerplate, since the page then has an empty article.
    """
    candidates = [
        node
        for node in elements
        if node.tag == "article" or _name_matches(node, _ARTICLE_WORDS)
    ]
    longest = max(reversed(candidates), key=prose_chars.__getitem__, default=None)
    ancestors = set(_iter_block_ancestors(longest))
    if not all(node in boilerplate or node in ancestors for node in candidates):
        return set()
    return {
        node
        for node in ancestors - {longest}
        if node.tag == "form" or _name_matches(node, _LAYOUT_WORDS)
    }


def _paragraphs(runs: list[TextRun]) -> Iterator[_Paragraph]:
    for _, group in groupby(runs, attrgetter("line")):
        line_runs = list(group)
        if text := " ".join("".join(run.text for run in line_runs).split()):
            link_text = " ".join(
                " ".join(run.text for run in line_runs if run.is_link).split()
            )
            yield _Paragraph(
                line_runs[0].element.block, text, min(len(link_text), len(text))
            )


def _is_ignored(element: Element) -> bool:
    attributes = element.attributes
    if (
        element.tag in _IGNORED_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    ):
        return True
    return "style" in attributes and bool(
        _HIDDEN_STYLE_PATTERN.search(attributes["style"] or "")
    )


def _is_boilerplate(element: Element) -> bool:
    if element.tag in _BOILERPLATE_TAGS:
        return not (element.tag == "header" and element.parent.tag == "article")
    if element.tag == "th" or (element.tag == "tr" and element.parent.tag == "thead"):
        return False
    return element.attributes.get("role") in _BOILERPLATE_ROLES or _name_matches(
        element, _BOILERPLATE_WORDS
    )


def _name_matches(element: Element, keywords: frozenset[str]) -> bool:
    if "class" not in element.attributes and "id" not in element.attributes:
        return False
    names = f"{element.attributes.get('class') or ''} {element.attributes.get('id') or ''}".split()
    tokenized_names = (
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)} for name in names
    )
    return any(
        words & keywords and not words & _MODIFIER_WORDS for words in tokenized_names
    )


def _is_container(element: Element) -> bool:
    """Return whether the element is a container of paragraphs rather than a paragraph itself."""
    if element.holds_blocks or element.tag in ("article", "body", "main", "td"):
        return True
    return element.tag in ("div", "section") and _name_matches(element, _ARTICLE_WORDS)


def _initial_score(element: Element) -> int:
    is_article = element.attributes.get("role") in ("main", "article") or _name_matches(
        element, _ARTICLE_WORDS
    )
    return (
        max(_TAG_SCORES.get(element.tag, 0), _ARTICLE_NAME_SCORE)
        if is_article
        else _TAG_SCORES.get(element.tag, 0)
    )


def _iter_block_ancestors(element: Element | None) -> Iterator[Element]:
    """Yield the element's own block, then each enclosing block up to the body."""
    while element:
        yield element.block
        element = element.block.parent


def _select_with_descendants(
    elements: list[Element], predicate: Callable[[Element], bool]
) -> set[Element]:
    selected = set()
    for element in elements:
        if element.parent in selected or predicate(element):
            selected.add(element)
    return selected
