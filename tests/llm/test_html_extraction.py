"""Tests for wrapper inference and main text extraction on synthetic sites."""

import random
import re
from functools import reduce

import pytest

from paysieve.llm import wrappers
from paysieve.llm.html_extraction import extract_main_text, infer_wrappers
from paysieve.llm.html_tokens import parse_page
from paysieve.llm.main_text import extract_article_blocks
from paysieve.llm.queries import page_texts
from tests.helpers import assert_same_rows, collect_records, table, values
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    with_colliding_columns,
    words,
)

PAGE_SCHEMA = "url string, html string, expected string"

# Variants of the same page, with sections identified by semantic elements, by CSS classes, or not at all.
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1></header>{body}"
        "<aside>{other}</aside></article><section id='comments'>{comments}</section></main><footer>{other}</footer>",
        "<article><b>{}</b><p>{}</p></article>",
    ),
    "classes": (
        "<form><div class='page has-sidebar'><div id=topMenu>{menu}</div><div class=cookie-notice><p>{other}</div>"
        "<h1>{title}</h1><div class='entry post-{number}'>{body}<div class='ad'>{other}</div></div>"
        "<div class=sidebar><p>{other}</p></div>{comments}</div></form>",
        "<div class='comment'><p>{}</p><p>{}</p></div>",
    ),
    "opaque": (
        "<div class=k1>{menu}</div><div class=z><p>We use cookies. "
        + "Please agree. " * 90
        + "</p></div>"
        "<div class=q><h1>{title}</h1><div class=w>Share this story</div>{body}</div>"
        "<div class=r>{comments}</div><div class=s><p>{other}</p></div>",
        "<div class=t><div class=u>{}</div><p>{}</p></div>",
    ),
    "table": (
        "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{comments}<tr><td>All rights reserved.</table>",
        "<div><p>{}: {}</p></div>",
    ),
}


def make_site_page(layout, page_id):
    rng = random.Random(page_id)

    def make_sentence(min_words, max_words):
        return " ".join(words(rng.random(), rng.randint(min_words, max_words)))

    page_template, comment_template = LAYOUTS[layout]
    title = make_sentence(3, 6)
    blocks = [make_sentence(20, 60) for _ in range(rng.randint(1, 6))]
    block_templates = [
        "<p>{}</p>",
        "<p>{}</p>",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p><i>{}</i></blockquote>",
    ]
    html = page_template.format(
        number=page_id,
        title=title,
        body="".join(rng.choice(block_templates).format(block) for block in blocks),
        menu="<ul>"
        + "".join(
            f"<li><a href=/>{make_sentence(1, 2)}</a>" for _ in range(rng.randint(2, 7))
        )
        + "</ul>",
        other=make_sentence(5, 15),
        comments="".join(
            comment_template.format(make_sentence(1, 1), make_sentence(10, 60))
            for _ in range(rng.randint(0, 8))
        ),
    )
    return (
        f"https://{layout}.example.org/{page_id}",
        html,
        "\n\n".join([title, *blocks]),
    )


def infer_site_wrapper(pages):
    return reduce(wrappers.merge, (parse_page(page, with_text=False) for page in pages))


def make_widgets(seed, count):
    """Return HTML links wrapped in containers whose CSS classes vary with the seed."""
    return "".join(
        f"<div class='widget {word}'><a href=/>{word}</a></div>"
        for word in words(seed, count)
    )


def find_extraction_mismatches(pages, wrappers_df):
    return [
        row["url"]
        for row in collect_records(extract_main_text(pages, wrappers_df))
        if row["text"] != row["expected"]
    ]


def test_merge_generalises_mismatches_to_slots_optionals_and_repetitions():
    row = "<div class=k>a</div><div class=v>b</div>"
    wrapper = infer_site_wrapper(
        [
            f"<h1>One</h1>{row}<center>Bye</center>",
            f"<h1>Two</h1><nav>x</nav>{row * 3}<center>Bye",
        ]
    )
    assert wrappers.pattern(wrapper) == (
        "<page><h1>#text</h1>(<nav.!>#text</nav>)?((<div.k>#text</div>)?(<div.v>#text</div>)?)+"
        "<center>#text</center></page>"
    )
    assert (
        wrapper.children[0].children[0].literal is None
        and wrapper.children[-1].children[0].literal is not None
    )
    assert wrappers.load(wrappers.serialise_term(wrapper)) == wrapper


@pytest.mark.parametrize("seed", range(5))
def test_wrapper_matches_all_source_pages(seed):
    rng = random.Random(seed)

    def make_random_html(depth):
        tags = rng.choices(
            ["div", "section", "center", "blockquote", "figure"], k=rng.randint(1, 4)
        )
        bodies = (
            make_random_html(depth - 1) if depth and rng.random() < 0.4 else "#text"
            for _ in tags
        )
        return "".join(f"<{tag}>{body}</{tag}>" for tag, body in zip(tags, bodies))

    for _ in range(40):
        pages = [make_random_html(2) for _ in range(4)]
        pattern = wrappers.pattern(infer_site_wrapper(pages))
        assert "|" not in pattern and all(
            re.fullmatch(pattern, f"<page>{page}</page>") for page in pages
        )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a &amp;lt; &#233;&nbsp;\n <b>b</b>c<br>d<br> <br>e<p>f",
            ["a &lt; é bc d", "e", "f"],
        ),
        (
            "<title>t</title><script>'</p>'</script><P title='>'>1 < 2<!-- <p>x --><style>p{}</style>!",
            ["1 < 2!"],
        ),
        (
            "<p>kept <span class=ad>buy</span><div hidden>no</div><p>open <a href='",
            ["kept", "open"],
        ),
        ("<nav><a href=/>Home</a></nav><footer>Bye</footer>", []),
        ("<div>" * 5_000 + "deep", ["deep"]),
        ("no markup &#" + "9" * 5_000, ["no markup �"]),
    ],
    ids=["white space", "scripts", "hidden", "no article", "deep", "plain"],
)
def test_extracts_blocks_from_single_page(html, blocks):
    assert extract_article_blocks(parse_page(html, with_text=True)) == blocks


@pytest.mark.parametrize("depth", [99, 100, 150, 3_000])
@pytest.mark.parametrize(
    ("frame", "level"),
    [
        (
            "{open}<nav>Home</nav>{story}<div class=ad>Buy</div><footer>Bye</footer>",
            "<div>",
        ),
        ("{open}{story}<footer>Bye</footer>", "<div><div class=ad>Buy</div>"),
        (
            "{open}<form><article>{story}<aside>More</aside></article></form>",
            "<div class=has-sidebar><nav>Home</nav>",
        ),
        ("<div class=sidebar>{open}Links{close}More links</div>{story}", "<div>"),
        (
            "{open}<article>{story}<div id=comments>{open}Nice{close}Thanks</div>",
            "<div><nav>Home</nav>",
        ),
        ("<article>{story}{open}", "<div class=comment><p>Nice</p>"),
    ],
    ids=[
        "nested",
        "unclosed",
        "around the article",
        "closing tags",
        "in the middle",
        "thread",
    ],
)
def test_removes_boilerplate_at_any_nesting_depth(frame, level, depth):
    html = frame.format(
        open=level * depth,
        close="</div>" * depth,
        story="<h1>Title</h1><p>One</p><p>Two</p>",
    )
    page = parse_page(html, with_text=True)
    merger = wrappers.make_page_merger(
        wrappers.pooled(
            wrappers.load(wrappers.serialise_term(infer_site_wrapper([html, html])))
        )
    )
    assert (
        extract_article_blocks(page)
        == extract_article_blocks(merger(page))
        == ["Title", "One", "Two"]
    )


def test_extracts_articles_from_deeply_nested_layouts(spark):
    site = (
        make_site_page(layout, page_id) for layout in LAYOUTS for page_id in range(25)
    )
    pages = table(
        spark,
        [(url, "<div>" * 150 + html, expected) for url, html, expected in site],
        PAGE_SCHEMA,
    )
    assert find_extraction_mismatches(pages, infer_wrappers(pages)) == []


def test_extracts_complete_articles_from_every_layout(spark):
    rows = [
        make_site_page(layout, page_id) for layout in LAYOUTS for page_id in range(25)
    ]
    long_page_words = words(1, 30_000)
    rows.append(
        (
            "//long.example.org",
            "<article><p>" + "<p>".join(long_page_words),
            "\n\n".join(long_page_words),
        )
    )
    rows += [("http://copies.example.org", *rows[0][1:])] * 4
    rows += [
        (None, *rows[1][1:]),
        ("not a url", *rows[30][1:]),
        (rows[0][0], None, ""),
        (rows[0][0], "", ""),
    ]
    pages = with_colliding_columns(table(spark, rows, PAGE_SCHEMA))

    wrappers_df = infer_wrappers(pages.repartition(4))
    extracted = collect_records(extract_main_text(pages, wrappers_df))
    assert len(extracted) == len(rows)
    assert [row["url"] for row in extracted if row["text"] != row["expected"]] == []
    assert_colliding_columns_preserved(extracted)
    assert values(wrappers_df, "pages", "host") == [25, 4, 1, 25, 26, 25]
    assert_same_rows(infer_wrappers(pages.coalesce(1)), wrappers_df)


@pytest.mark.parametrize(
    ("count", "per_page"), [(150, 20), (6, 1_100)], ids=["varied pages", "large pages"]
)
def test_large_wrapper_includes_every_page(spark, count, per_page):
    site = (make_site_page("opaque", page_id) for page_id in range(count))
    rows = [
        (url, html + make_widgets(url, per_page), expected)
        for url, html, expected in site
    ]
    pages = table(spark, rows, PAGE_SCHEMA)

    wrappers_df = infer_wrappers(pages.repartition(4))
    assert (
        values(wrappers_df, "pages"),
        find_extraction_mismatches(pages, wrappers_df),
    ) == ([count], [])
    wrapper = wrappers.load(*values(wrappers_df, "wrapper"))
    reference = infer_site_wrapper(html for _, html, _ in rows)
    assert (
        len(list(wrappers.walk(wrapper))) > 2_000 and wrapper.chars == reference.chars
    )
    assert {term.tag for term in wrappers.walk(wrapper)} == {
        term.tag for term in wrappers.walk(reference)
    }
    assert_same_rows(infer_wrappers(pages.coalesce(1)), wrappers_df)


def test_skipping_unrelated_terms_preserves_page_statistics():
    def get_page_terms(merged):
        return [
            term._replace(children=())
            for term in wrappers.walk(merged)
            if term.own_chars
        ]

    sources = [
        make_site_page(layout, page_id) for layout in LAYOUTS for page_id in range(8)
    ]
    sources = [
        html.replace("<h1>", make_widgets(html, 9) + "<h1>") + make_widgets(url, 9)
        for url, html, _ in sources
    ]
    wrapper = infer_site_wrapper(sources)
    merger = wrappers.make_page_merger(wrapper)
    for page in (parse_page(source, with_text=True) for source in sources):
        assert get_page_terms(merger(page)) == get_page_terms(
            wrappers.merge(wrapper, page)
        )


def test_handles_multiple_layouts_per_host(spark):
    hosts = {
        "equal": {"opaque": 25, "semantic": 25, "classes": 25},
        "rare": {"opaque": 3, "semantic": 40, "table": 40},
        **{f"small{count}": dict.fromkeys(LAYOUTS, count) for count in range(3, 12)},
    }
    rows = [
        (
            f"//{host}.example.org/{layout}/{page_id}",
            *make_site_page(layout, page_id)[1:],
        )
        for host, layouts in hosts.items()
        for layout, count in layouts.items()
        for page_id in range(count)
    ]
    pages = table(spark, rows, PAGE_SCHEMA)
    assert find_extraction_mismatches(pages, infer_wrappers(pages)) == []


def test_layout_statistics_cover_all_pages_regardless_of_merge_order(spark):
    rows = []
    for page_id in range(144):
        url, html, expected = make_site_page("opaque", page_id)
        html = make_widgets(url, 2) + html.replace(
            "class=", f"class={'abc'[page_id % 3]}"
        )
        rows.append((f"//site{page_id // 18}.example.org/{page_id}", html, expected))
    pages = table(spark, rows, PAGE_SCHEMA)
    assert find_extraction_mismatches(pages, infer_wrappers(pages)) == []


@pytest.mark.parametrize(
    "numbers", [[0], [0, 1], [0] * 5], ids=["one story", "two stories", "copies"]
)
def test_text_shared_by_few_articles_is_not_boilerplate(numbers):
    def make_page(page_id, extra=""):
        return f"<article><h1>Story {page_id}</h1><p>What happened on day {page_id}.</p>{extra}</article>"

    shared_text_pages = [
        make_page(page_id, "<div class=verse>Refrain</div>" * 6) for page_id in numbers
    ]
    wrapper = infer_site_wrapper(
        shared_text_pages + [make_page(page_id) for page_id in range(10, 40)]
    )
    blocks = extract_article_blocks(
        wrappers.merge(wrapper, parse_page(shared_text_pages[0], with_text=True))
    )
    assert blocks == ["Story 0", "What happened on day 0.", *["Refrain"] * 6]


def test_handles_empty_input(spark):
    pages = table(spark, [], PAGE_SCHEMA)
    assert extract_main_text(pages, infer_wrappers(pages)).count() == 0


def test_query_removes_boilerplate_from_sample_sites(spark, small_data):
    rows = collect_records(page_texts(spark, small_data))
    assert all(
        row["n_chars"] == len(row["text"]) > 0
        and not re.search("©|track\\(", row["text"])
        for row in rows
    )
