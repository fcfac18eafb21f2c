"""A lenient HTML parser that produces a well-nested stream of block tags and text, then builds an expression tree."""

import html
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from operator import indexOf

from paysieve.llm.wrappers import TEXT, Term, build_element

# Appended to the tag of an element whose markup identifies it as boilerplate.
BOILERPLATE_SUFFIX = ".!"
END = "/"

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?][^>]*+(?:>|\Z)
      | \Z""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_LABEL = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*|'[^']*|\S+)""", re.IGNORECASE
)
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"""\shidden(?=\s*$|=|\s+[\w-]+=)|aria-hidden=["']?true|display:\s*none""",
    re.IGNORECASE,
)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# HTML elements, grouped by their effect on text flow.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q s samp small source span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset("area base br col embed hr input link meta param track".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, "option": {"option"}}
_IGNORED_TAGS = frozenset({"html", "head", "body"})
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe label menu nav noscript object select svg template "
    "video".split()
)
# Words in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe".split()
)
_LANDMARKS = frozenset({"article", "h1", "main"})
# Expression trees are merged recursively, so pages that exceed this depth have their middle levels flattened.
_MAX_DEPTH = 100
_OUTER_LEVELS = 40

Token = tuple[str, str, int]


def tokens(page: str) -> Iterator[Token]:
    """Yield (tag, "", 0) for a block start, (END, "", 0) for a block end and (TEXT, text, link_chars) for text.

    A tag combines the element name with the first words of its class, id and role attributes. Inline markup,
    comments, scripts and styles emit no tokens. Two consecutive ``<br>`` tags end a text token.
    """
    open_tags = []
    fragments = []
    link_chars = 0
    position = 0
    in_link = False
    skipped_tag = None
    after_break = False
    open_counts = defaultdict(int)
    for markup in _MARKUP.finditer(page):
        if markup.start() > position and not skipped_tag:
            fragments.append(
                html.unescape(
                    _OVERLONG_REFERENCE.sub("�", page[position : markup.start()])
                )
            )
            link_chars += in_link * len(fragments[-1].strip())
            after_break &= fragments[-1].isspace()
        position = markup.end()
        name = (markup["name"] or "").lower()
        is_end_tag = bool(markup["slash"])
        if name in _INLINE_TAGS:
            in_link = not is_end_tag if name == "a" else in_link
            if is_end_tag and skipped_tag == name:
                skipped_tag = None
            elif name in ("a", "ins", "span") and _build_tag_key(
                name, markup["attributes"]
            ).endswith(BOILERPLATE_SUFFIX):
                skipped_tag = skipped_tag or name
            continue
        if name == "br" and not after_break:
            fragments.append(" ")
            after_break = True
            continue
        if markup[0] and (not name or name in _IGNORED_TAGS):
            continue

        if text := " ".join("".join(fragments).split()):
            yield TEXT, text, min(link_chars, len(text))
        fragments = []
        link_chars = 0
        skipped_tag = None
        in_link = in_link and not is_end_tag
        if is_end_tag and not open_counts[name]:
            continue
        for _ in range(
            _count_closed_elements(open_tags, name, is_end_tag)
            if name
            else len(open_tags)
        ):
            open_counts[open_tags.pop()] -= 1
            yield END, "", 0
        if (
            name
            and not is_end_tag
            and name not in _VOID_TAGS
            and not markup[0].endswith("/>")
        ):
            open_tags.append(name)
            open_counts[name] += 1
            yield _build_tag_key(name, markup["attributes"]), "", 0


def _count_closed_elements(open_tags: list[str], name: str, is_end_tag: bool) -> int:
    """Return the number of open elements that a tag closes, explicitly or implicitly."""
    if is_end_tag:
        return indexOf(reversed(open_tags), name) + 1
    implied_ends = _IMPLIED_END_TAGS.get(name, ())
    for count, open_tag in enumerate(reversed(open_tags)):
        if name in _VOID_TAGS or not (
            open_tag == "p" or open_tag in _HEADINGS or open_tag in implied_ends
        ):
            return count
    return len(open_tags)


def _build_tag_key(name: str, attributes: str) -> str:
    words = [
        word.lower()
        for word in _LABEL_WORD.findall(" ".join(_LABEL.findall(attributes)))
    ]
    is_boilerplate = (
        name in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(words)
        or _HIDDEN.search(attributes)
    )
    return ".".join([name, *words[:2]]) + (BOILERPLATE_SUFFIX if is_boilerplate else "")


def is_large_part(chars: int, page_chars: int) -> bool:
    return 3 * chars > page_chars


@dataclass
class _ElementStats:
    """Statistics for an element's subtree. Children without text are excluded."""

    landmarks: frozenset[str] = frozenset()
    chars: int = 0
    children: int = 0
    height: int = 0


def _iter_element_stats(stream: list[Token]) -> Iterator[_ElementStats]:
    """Iterate over the statistics for the whole page, then for each element in document order."""
    stats = [_ElementStats()]
    stack = stats.copy()
    for tag, text, _ in stream:
        if tag not in (TEXT, END):
            stats.append(_ElementStats(_LANDMARKS & {tag.partition(".")[0]}))
            stack.append(stats[-1])
        elif (
            child := stack.pop() if tag == END else _ElementStats(chars=len(text))
        ).chars:
            parent = stack[-1]
            parent.landmarks |= child.landmarks
            parent.chars += child.chars
            parent.children += 1
            parent.height = max(parent.height, child.height + 1)
    return iter(stats)


def _classification_key(
    tag: str, stats: _ElementStats, page_stats: _ElementStats
) -> tuple | None:
    """Return the features that classify an element's content as article or boilerplate.

    Returns None unless the element is a landmark, a header or boilerplate.
    """
    words = tag.split(".")
    features = (
        _LANDMARKS & {words[0]},
        "header" in words,
        tag.endswith(BOILERPLATE_SUFFIX),
    )
    return (
        (*features, stats.landmarks, is_large_part(stats.chars, page_stats.chars))
        if any(features)
        else None
    )


def _limit_depth(stream: list[Token]) -> Iterator[Token]:
    """Reduce the nesting depth of a page while preserving all text tokens.

    Single-child chains are collapsed first, then the middle levels. An element with a classification key is kept at
    any depth, unless an ancestor has the same key and therefore classifies its text the same way.
    """
    stats_iter = _iter_element_stats(stream)
    page_stats = next(stats_iter)
    stack, ancestor_keys = [(page_stats, True)], []
    for token in stream:
        if token[0] == TEXT:
            yield token
        elif token[0] != END:
            stats, (parent_stats, keep_parent) = next(stats_iter), stack[-1]
            within_limit = len(ancestor_keys) + stats.height <= _MAX_DEPTH
            in_chain = parent_stats.children == stats.children == 1 and stats.height > 1
            depth_allowed = (
                (within_limit and keep_parent)
                if in_chain
                else (within_limit or len(ancestor_keys) < _OUTER_LEVELS)
            )
            key = _classification_key(token[0], stats, page_stats)
            if keep_element := depth_allowed or (
                key is not None and key not in ancestor_keys
            ):
                ancestor_keys.append(key)
                yield token
            stack.append((stats, keep_element))
        elif stack.pop()[1]:
            ancestor_keys.pop()
            yield token


def parse_page(page: str | None, with_text: bool) -> Term:
    """Parse a page into an expression tree, retaining the text content only if ``with_text`` is true."""
    stream = list(tokens(page or ""))
    headlines = [
        text for (tag, _, _), (_, text, _) in pairwise(stream) if tag.startswith("h1")
    ]
    article_hash = zlib.crc32(
        "".join(
            [*headlines, max((text for _, text, _ in stream), key=len, default="")]
        ).encode()
    )
    if (
        max(
            accumulate(-1 if tag == END else 1 for tag, _, _ in stream if tag != TEXT),
            default=0,
        )
        > _MAX_DEPTH
    ):
        stream = _limit_depth(stream)
    stack = [("page", [])]
    for position, (tag, text, link_chars) in enumerate(stream):
        if tag == TEXT:
            term = Term(
                TEXT,
                chars=len(text),
                link_chars=link_chars,
                literal=zlib.crc32(text.encode()),
                stories=(article_hash,),
            )
            stack[-1][1].append(
                term._replace(own_chars=len(text), blocks=((position, text),))
                if with_text
                else term
            )
        elif tag != END:
            stack.append((tag, []))
        elif (closed_element := stack.pop())[1]:
            stack[-1][1].append(build_element(*closed_element))
    return build_element(*stack[0])
