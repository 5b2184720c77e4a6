"""Extract a page's main content by selecting the wrapper slots that contain its article.

A slot's weight is its average text length across the host's pages, excluding links and template
text. The article is the innermost element that contains all of the non-template prose.
"""

import re
from collections.abc import Iterator, Sequence

from faultlake.llm.html_tokens import HEADING_TAGS, tokenize_html
from faultlake.llm.wrappers import (
    GROUP,
    SLOT,
    Term,
    build_page_expression,
    generalise,
    walk_terms,
)

# Tags, roles and common class name keywords that mark the boilerplate around an article.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies dialog disqus footer form
    hidden masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split()
)
# Elements that make up an article's body, as opposed to layout containers.
_PROSE_TAGS = HEADING_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "ol",
    "p",
    "pre",
    "ul",
    GROUP,
    SLOT,
}
# Within an article, these count as content regardless of their text, unless they have a class.
_CONTENT_TAGS = frozenset(
    "article blockquote caption dd dt figcaption p pre td th".split()
)
# A slot is template text once it has occurred this many times without changing.
_MIN_TEMPLATE_OCCURRENCES = 3
# A heading with only these words, ignoring any numbers, marks a comment section.
_DISCUSSION_KEYWORDS = frozenset({"comments", "replies"})
# Words to ignore when matching a heading against boilerplate keywords.
_HEADING_STOPWORDS = frozenset(
    "a articles leave links our posts reader stories this to your".split()
)
_WORD_PATTERN = re.compile(r"[^\W\d_]+")


def extract_article_text(page: str, wrapper: Term) -> str:
    """Return the text blocks of a page's article, joined by blank lines.

    The page is aligned with the wrapper, so any part missing from the wrapper is preserved as an
    optional term and scored from this page alone.
    """
    expression, texts = build_page_expression(tokenize_html(page))
    body = _prune_to_page(generalise(wrapper, expression))
    body = body and _remove_boilerplate(body, _content_weight(body))
    if not body:
        return ""
    article = _find_article(body, texts)
    block_ids = _iter_content_blocks(
        article, parent=article, varies=_content_weight(article) > 0
    )
    return "\n\n".join(texts[block_id] for block_id in sorted(block_ids))


def _tag_name(term: Term) -> str:
    return term.label.partition(" ")[0]


def _contains_tag(term: Term, *tags: str) -> bool:
    return any(_tag_name(node) in tags for node in walk_terms(term))


def _is_template(slot: Term) -> bool:
    return (
        slot.fill.texts >= _MIN_TEMPLATE_OCCURRENCES
        and slot.fill.lowest == slot.fill.highest
    )


def _is_link_heavy(slot: Term) -> bool:
    return 10 * slot.fill.linked > 8 * slot.fill.chars


def _content_weight(term: Term) -> float:
    """Return the mean number of non-template, non-link characters per occurrence of a term."""
    slots = (node for node in walk_terms(term) if node.fill and not _is_template(node))
    return sum(slot.fill.chars - slot.fill.linked for slot in slots) / term.seen


def _prune_to_page(term: Term) -> Term | None:
    """Prune an aligned wrapper to the terms that contain text from the current page."""
    children = tuple(filter(None, map(_prune_to_page, term.children)))
    return term._replace(children=children) if children or term.blocks else None


def _remove_boilerplate(
    term: Term, page_weight: float, in_article: bool = False
) -> Term | None:
    """Drop elements labelled as boilerplate unless they wrap the article, as a form or layout can."""
    label_tokens = term.label.split()
    # A heading's id often just repeats its text, so it is not a reliable boilerplate signal.
    if term.label == SLOT or (
        label_tokens[0] in HEADING_TAGS and "hidden" not in label_tokens
    ):
        return term
    if "header" in label_tokens:
        headings = [
            node
            for node in walk_terms(term)
            if in_article and _tag_name(node) in HEADING_TAGS
        ]
        if not _wraps_article(term, page_weight):
            return term._replace(children=tuple(headings)) if headings else None
    if not _BOILERPLATE_KEYWORDS.isdisjoint(label_tokens) and not _wraps_article(
        term, page_weight
    ):
        return None
    child_in_article = in_article or label_tokens[0] in ("article", "main")
    cleaned = (
        _remove_boilerplate(child, page_weight, child_in_article)
        for child in term.children
    )
    children = tuple(filter(None, cleaned))
    return term._replace(children=children) if children else None


def _wraps_article(term: Term, page_weight: float) -> bool:
    return _contains_tag(term, "main") or (
        _contains_tag(term, "h1") and 2 * _content_weight(term) > page_weight
    )


def _find_article(term: Term, texts: Sequence[str]) -> Term:
    """Descend to an ``article`` element, or else the innermost term with all non-template prose."""
    if _tag_name(term) == "article":
        return term
    candidates = [
        child for child in term.children if _contains_tag(child, "article", "main")
    ]
    if candidates:
        return _find_article(
            max(
                candidates,
                key=lambda child: (_contains_tag(child, "h1"), _content_weight(child)),
            ),
            texts,
        )
    if any(
        _tag_name(child) == "h1" and _content_weight(child) for child in term.children
    ):
        return term
    prose_indices = [
        i
        for i, child in enumerate(term.children)
        if _has_prose(child) and not _has_boilerplate_heading(child, texts)
    ]
    if not prose_indices:
        return term
    first, last = prose_indices[0], prose_indices[-1]
    if first == last and _tag_name(term.children[first]) not in _PROSE_TAGS:
        return _find_article(term.children[first], texts)
    indexed = enumerate(term.children)
    selected = (
        child
        for i, child in indexed
        if first <= i <= last or _tag_name(child) in _PROSE_TAGS
    )
    return term._replace(children=tuple(selected))


def _has_prose(term: Term) -> bool:
    return any(
        node.fill and not (_is_template(node) or _is_link_heavy(node))
        for node in walk_terms(term)
    )


def _has_boilerplate_heading(term: Term, texts: Sequence[str]) -> bool:
    """Check if a container starts with a heading like "3 comments" or a static "Related posts"."""
    if _tag_name(term) in _PROSE_TAGS or term.repeated or _contains_tag(term, "h1"):
        return False
    while term.children[0].children:
        term = term.children[0]
    slot = term.children[0]
    if _tag_name(term) not in HEADING_TAGS:
        return False
    words = {
        word
        for block_id in slot.blocks
        for word in _WORD_PATTERN.findall(texts[block_id].lower())
    }
    keywords = words - _HEADING_STOPWORDS
    return bool(keywords) and keywords <= (
        _BOILERPLATE_KEYWORDS if _is_template(slot) else _DISCUSSION_KEYWORDS
    )


def _iter_content_blocks(term: Term, parent: Term, varies: bool) -> Iterator[int]:
    """Yield the article's block ids, skipping standalone template notices and link-heavy slots."""
    if term.label != SLOT:
        for child in term.children:
            yield from _iter_content_blocks(child, term, varies)
        return
    is_notice = varies and _is_template(term)
    if (
        parent.label in _CONTENT_TAGS
        or _tag_name(parent) in HEADING_TAGS
        or not (is_notice or _is_link_heavy(term))
    ):
        yield from term.blocks
