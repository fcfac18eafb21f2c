"""Main content extraction: select the wrapper slots that contain a page's article."""

from collections.abc import Iterator

from paysieve.llm.html_tokens import BOILERPLATE_SUFFIX, is_large_part
from paysieve.llm.wrappers import (
    PROSE_TAGS,
    RUN,
    MIN_TEMPLATE_ARTICLES,
    TEXT,
    Term,
    walk,
)

_MIN_TEMPLATE_PAGES = 3
_BODY_TEXT_TAGS = PROSE_TAGS - {"ol", "ul"} | {RUN}


def extract_article_blocks(page: Term) -> list[str]:
    """Return the article's text blocks in page order, given a wrapper into which the page has been merged.

    The body is the container whose slots hold the most non-link, non-template text per occurrence across the host.
    The article is the enclosing ``article`` element if there is one, otherwise the body and its headline.
    """
    content = _remove_boilerplate(page, page, page.occurrences, in_article=False)
    if content is None:
        return []
    path = max(_iter_container_paths((content,)), key=_score_container)
    body = path[-1]
    if not _prose_chars(body):
        return []
    if articles := [term for term in path if term.name == "article"]:
        parts = articles[-1:]
    elif len(path) > 1 and ("." in body.tag or body.tag == "section"):
        parts = [term for term in path[-2].children if term.tag == body.tag]
    else:
        parts = [body]

    blocks = sorted(block for part in parts for block in _blocks(part))
    headlines = [
        block for term in walk(content) if term.name == "h1" for block in _blocks(term)
    ]
    if not articles and set(headlines).isdisjoint(blocks):
        blocks[:0] = sorted(block for block in headlines if block < blocks[0])[-1:]
    return [text for _, text in blocks]


def _blocks(term: Term) -> Iterator[tuple[int, str]]:
    return (block for node in walk(term) for block in node.blocks)


def _is_template(text: Term, host_pages: int, layout_pages: int) -> bool:
    """Return whether a text repeats across different articles, on at least half the pages with its layout.

    Two articles may share a text by chance, so in that case the threshold is based on all of the host's pages and
    scaled by how often the text repeats within the page.
    """
    expected = (
        layout_pages
        if len(text.stories) >= MIN_TEMPLATE_ARTICLES
        else host_pages * len(text.blocks)
    )
    return len(text.stories) > 1 and text.occurrences >= max(
        _MIN_TEMPLATE_PAGES, expected / 2
    )


def _remove_boilerplate(
    term: Term, page: Term, layout_pages: int, in_article: bool
) -> Term | None:
    """Return the page's content under ``term``, without template text, link lists or elements marked as boilerplate.

    ``layout_pages`` is the number of pages that contain the optional groups enclosing the term.
    """
    if not term.own_chars:
        return None
    if term.optional or term.repeated:
        layout_pages = min(layout_pages, term.occurrences)
    if term.tag == TEXT:
        return None if _is_template(term, page.occurrences, layout_pages) else term

    children, is_header = term.children, "header" in term.tag.split(".")
    if is_header or term.tag.endswith(BOILERPLATE_SUFFIX):
        nodes_by_name = {node.name: node for node in walk(term) if node.own_chars}
        # A form around the whole page, or a class such as "with-sidebar", must not mark the article as boilerplate.
        is_large = not is_header and is_large_part(term.own_chars, page.own_chars)
        if not (
            "main" in nodes_by_name
            or ("h1" in nodes_by_name and ("article" in nodes_by_name or is_large))
        ):
            children = (
                [nodes_by_name["h1"]]
                if is_header and in_article and "h1" in nodes_by_name
                else []
            )
    in_article |= term.name in ("article", "main")
    content = [
        node
        for child in children
        if (node := _remove_boilerplate(child, page, layout_pages, in_article))
    ]
    counted_nodes = content + [
        child for child in children if term.tag == RUN and not child.own_chars
    ]
    chars = sum(node.chars for node in counted_nodes)
    link_chars = sum(node.link_chars for node in counted_nodes)
    is_link_list = term.name not in _BODY_TEXT_TAGS and link_chars > 0.8 * chars
    return (
        None
        if not content or is_link_list
        else term._replace(children=tuple(content), chars=chars, link_chars=link_chars)
    )


def _is_paragraph(term: Term) -> bool:
    return term.name in (TEXT, RUN, "h1") or (
        term.repeated and all(child.tag == TEXT for child in term.children)
    )


def _prose_chars(container: Term) -> int:
    return sum(
        term.chars - term.link_chars
        for term in container.children
        if _is_paragraph(term)
    )


def _iter_container_paths(path: tuple[Term, ...]) -> Iterator[tuple[Term, ...]]:
    yield path
    for term in path[-1].children:
        if not _is_paragraph(term):
            yield from _iter_container_paths((*path, term))


def _score_container(path: tuple[Term, ...]) -> tuple[bool, float]:
    """Return a sort key that prefers containers in an ``article`` with a headline, then more prose per occurrence."""
    has_headline = any(
        node.name == "h1"
        for term in path
        if term.name == "article"
        for node in walk(term)
    )
    return has_headline, _prose_chars(path[-1]) / path[-1].occurrences
