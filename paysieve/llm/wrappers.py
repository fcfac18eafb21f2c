"""Union-free regular expressions over page tags and text nodes (based on Crescenzi, Mecca and Merialdo, 2001).

A page is an expression that matches only itself. Two expressions are generalised by aligning their token streams:
mismatched texts become a variable slot, and tokens present on only one side become a repeated group if they repeat
their neighbours, or optional otherwise. Each term also aggregates statistics about the text it has matched.
"""

import json
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import cache, reduce
from itertools import groupby
from typing import NamedTuple

TEXT = "#text"
# A repeated group of prose elements in any order, with one child per distinct tag.
RUN = "#run"
# HTML elements that contain body text.
PROSE_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
# Text shared by at least this many distinct articles is treated as template text rather than coincidence.
MIN_TEMPLATE_ARTICLES = 3
_MAX_GROUP_TERMS = 4
# Minimum repetitions needed to infer a list from a single page, without comparing it with another page.
_MIN_LIST_REPEATS = 6


class Term(NamedTuple):
    """An element with its children, or a text node. A ``joined`` term shares a repeated group with the previous term.

    ``literal`` is the text's checksum while all occurrences are identical, and None once it becomes a variable slot.
    ``stories`` holds the lowest ``MIN_TEMPLATE_ARTICLES`` checksums (headline and longest text) of a literal's pages.
    ``rank`` is the number of preceding siblings with the same tag in a page, or None if it varies across occurrences.
    ``own_chars`` and ``blocks``, the (position, text) pairs, apply only to the page being extracted and are not stored.
    """

    tag: str
    children: tuple["Term", ...] = ()
    optional: bool = False
    repeated: bool = False
    joined: bool = False
    occurrences: int = 1
    chars: int = 0
    link_chars: int = 0
    rank: int | None = 0
    literal: int | None = None
    stories: tuple[int, ...] = ()
    own_chars: int = 0
    blocks: tuple[tuple[int, str], ...] = ()

    @property
    def name(self) -> str:
        return self.tag.partition(".")[0]


def build_element(tag: str, children: Sequence[Term]) -> Term:
    """Build the term for a page element, eagerly collapsing prose runs and obvious lists to keep it compact."""
    terms = []
    for is_prose, run in groupby(
        children, lambda term: term.name in PROSE_TAGS and term.name != "h1"
    ):
        terms.extend([_wrap_terms(RUN, _merge_by_tag(run))] if is_prose else run)
    tag_counts = {}
    for index, term in enumerate(terms):
        if rank := tag_counts.get(term.tag, 0):
            terms[index] = term._replace(rank=rank)
        tag_counts[term.tag] = rank + 1
    return _wrap_terms(
        tag,
        _fold_tandem_repeats(
            terms, lambda run, period: len(run) >= _MIN_LIST_REPEATS * period
        ),
    )


def _wrap_terms(tag: str, terms: tuple[Term, ...]) -> Term:
    totals = {
        name: sum(getattr(term, name) for term in terms)
        for name in ("chars", "link_chars", "own_chars")
    }
    return Term(tag, terms, **totals)


def merge(left: Term, right: Term) -> Term:
    """Merge two expressions with the same tag into one that matches everything either of them matches."""
    if left.tag == RUN:
        children = _merge_by_tag(left.children + right.children)
    else:
        children = _merge_content(left.children, right.children)
    literal = left.literal if left.literal == right.literal else None
    return Term(
        left.tag,
        children,
        left.optional or right.optional,
        left.repeated or right.repeated,
        left.joined or right.joined,
        left.occurrences + right.occurrences,
        left.chars + right.chars,
        left.link_chars + right.link_chars,
        left.rank if left.rank == right.rank else None,
        literal,
        (
            ()
            if literal is None
            else tuple(sorted({*left.stories, *right.stories})[:MIN_TEMPLATE_ARTICLES])
        ),
        left.own_chars + right.own_chars,
        left.blocks + right.blocks,
    )


def merge_stream(terms: Iterable[Term]) -> Term:
    """Merge terms by pairwise tree reduction, to avoid realigning a growing expression for every small one."""
    stack = []
    for count, term in enumerate(terms, 1):
        while count % 2 == 0:
            term, count = merge(stack.pop(), term), count // 2
        stack.append(term)
    return reduce(merge, stack)


def pooled(term: Term) -> Term:
    """Return the expression with match statistics aggregated across all duplicates of each element.

    Duplicates arise when merging expressions that contain the same layouts in different orders.
    """
    keys = [
        (
            (_term_signature(child), child.rank)
            if child.rank is not None and child.tag not in (TEXT, RUN)
            else index
        )
        for index, child in enumerate(term.children)
    ]
    children_by_key = {}
    for key, child in zip(keys, term.children, strict=True):
        children_by_key.setdefault(key, []).append(child)
    merged_by_key = {
        key: pooled(_merge_all(duplicates))
        for key, duplicates in children_by_key.items()
    }
    children = [
        merged_by_key[key]._replace(
            optional=child.optional, repeated=child.repeated, joined=child.joined
        )
        for key, child in zip(keys, term.children, strict=True)
    ]
    return term._replace(children=tuple(children))


def make_page_merger(wrapper: Term) -> Callable[[Term], Term]:
    """Return a function that merges a page into ``wrapper``, skipping terms that the page cannot match."""
    prune = _make_pruner(wrapper)
    return lambda page: merge(prune({term.tag for term in walk(page)}), page)


def _make_pruner(term: Term) -> Callable[[set[str]], Term]:
    """Return a function that takes a set of tags and prunes each run of terms with other tags down to its two ends.

    Those terms cannot match a page with the given tags, and only the ones at the ends can share a group with a match.
    """
    if all(len(node.children) <= 2 * _MAX_GROUP_TERMS for node in walk(term)):
        return lambda tags: term
    children, indices_by_tag = term.children, {}
    for index, child in enumerate(children):
        indices_by_tag.setdefault(child.tag, []).append(index)
    radius = len(children) if term.tag == RUN else _MAX_GROUP_TERMS
    get_pruner = cache(lambda index: _make_pruner(children[index]))

    def prune(tags: set[str]) -> Term:
        matched = {
            index
            for tag in indices_by_tag.keys() & tags
            for index in indices_by_tag[tag]
        }
        neighbours = {
            index + offset
            for index in (-1, *matched, len(children))
            for offset in range(-radius, radius + 1)
        }
        retained = sorted(index for index in neighbours if 0 <= index < len(children))
        return term._replace(
            children=tuple(
                get_pruner(i)(tags) if i in matched else children[i] for i in retained
            )
        )

    return prune


def pattern(term: Term) -> str:
    """Render the expression in ``re`` syntax, over tokens such as ``<p>``, ``#text`` and ``</p>``."""
    if term.tag == TEXT:
        return TEXT
    if term.tag == RUN:
        return _loop_pattern(term.children)
    groups = []
    for child in term.children:
        if not (groups and child.joined):
            groups.append([])
        groups[-1].append(child)
    return f"<{term.tag}>{''.join(map(_group_pattern, groups))}</{term.name}>"


def _loop_pattern(group: Sequence[Term]) -> str:
    return f"({''.join(f'({pattern(term)})?' for term in group)})+"


def _group_pattern(group: list[Term]) -> str:
    if len(group) > 1:
        return _loop_pattern(group)
    quantifier = ("", "?", "+", "*")[group[0].optional + 2 * group[0].repeated]
    return f"({pattern(group[0])}){quantifier}" if quantifier else pattern(group[0])


def walk(term: Term) -> Iterator[Term]:
    yield term
    for child in term.children:
        yield from walk(child)


def serialise_term(term: Term) -> bytes:
    return zlib.compress(json.dumps(term).encode())


def load(payload: bytes) -> Term:
    def build_term(fields: list) -> Term:
        return Term(
            fields[0],
            tuple(map(build_term, fields[1])),
            *fields[2:-3],
            tuple(fields[-3]),
        )

    return build_term(json.loads(zlib.decompress(payload)))


def _tag(term: Term) -> str:
    return term.tag


def _term_signature(term: Term) -> tuple[str, ...]:
    """Return a key distinguishing a term from its siblings. For a container without a class, it includes child tags."""
    if "." in term.tag or term.tag == RUN:
        return (term.tag,)
    return term.tag, *dict.fromkeys(map(_tag, term.children))


def _merge_all(terms: Sequence[Term]) -> Term:
    mid = len(terms) // 2
    return merge(_merge_all(terms[:mid]), _merge_all(terms[mid:])) if mid else terms[0]


def _merge_by_tag(terms: Iterable[Term]) -> tuple[Term, ...]:
    return tuple(
        _merge_all(list(group)) for _, group in groupby(sorted(terms, key=_tag), _tag)
    )


def _merge_content(left: tuple[Term, ...], right: tuple[Term, ...]) -> tuple[Term, ...]:
    if list(map(_tag, left)) == list(map(_tag, right)):
        return tuple(map(merge, left, right))
    # Iterate in reverse so that a term aligned inside a group on the other side is added to that group.
    terms, group_is_open = [], [False, False]
    for pair in reversed(list(_align_terms(left, right, (_term_signature, _tag)))):
        group_is_open = [
            term.joined if term else is_open
            for term, is_open in zip(pair, group_is_open, strict=True)
        ]
        term = (
            merge(*pair) if all(pair) else (pair[0] or pair[1])._replace(optional=True)
        )
        terms.append(term._replace(joined=any(group_is_open)))
    return _fold_tandem_repeats(
        terms[::-1], lambda run, period: any(term.optional for term in run)
    )


def _align_terms(
    left: Sequence[Term], right: Sequence[Term], keys: Sequence[Callable]
) -> Iterator[tuple]:
    """Align two term sequences, trying the strictest of ``keys`` first. Unmatched terms are paired with None."""
    if not (keys and left and right):
        yield from ((term, None) for term in left)
        yield from ((None, term) for term in right)
        return
    matcher = SequenceMatcher(None, list(map(keys[0], left)), list(map(keys[0], right)))
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        segments = left[left_start:left_end], right[right_start:right_end]
        yield from (
            zip(*segments, strict=True)
            if opcode == "equal"
            else _align_terms(*segments, keys[1:])
        )


def _fold_tandem_repeats(
    terms: list[Term], is_list: Callable[[list[Term], int], bool]
) -> tuple[Term, ...]:
    """Collapse consecutive repeats of a short term sequence into a repeated group when ``is_list`` returns True."""
    for period in range(1, _MAX_GROUP_TERMS + 1):
        if len(terms) < 2 * period:
            break
        signatures = list(map(_term_signature, terms))
        folded = []
        start = 0
        while start < len(terms):
            end = start + period
            while end < len(terms) and signatures[end] == signatures[end - period]:
                end += 1
            run = terms[start:end]
            if len(run) < 2 * period or not is_list(run, period):
                folded.append(terms[start])
                start += 1
                continue
            optional = all(term.optional for term in run)
            for offset in range(period):
                member = _merge_all(run[offset::period])
                folded.append(
                    member._replace(
                        optional=optional,
                        repeated=True,
                        joined=offset > 0 or run[0].joined,
                    )
                )
            start = end
        terms = folded
    return tuple(terms)
