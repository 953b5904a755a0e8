"""Tests for wrapper induction and main text extraction. All page content is synthetic."""

import html
import random
import re
from functools import reduce

import pytest
from pyspark.sql import functions as F

from millrace.llm.queries import page_texts
from millrace.llm.web.extraction import extract_main_text, infer_wrappers
from millrace.llm.web.main_text import Extractor
from millrace.llm.web.markup import TEXT_TAG, parse
from millrace.llm.web.wrappers import (
    GROUP,
    Term,
    build_page_expression,
    merge,
    trim_wrapper,
)
from millrace.operators import joins
from millrace.sources.tables import read_table
from tests.llm.corpus import generate_words
from tests.support import data_folder, make_df, rows

PAGE_SCHEMA = "page_id long, url string, html string"

LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header>
        <h1>{title}</h1><p>{noise}</p></header>{body}<aside>{noise}</aside><form>{noise}</form>
        <section id="comments">{comments}</section></article></main><footer>{noise}</footer>""",
    "named": """<div class="page has-sidebar"><div id="topMenu">{menu}</div><div class="post-17">
        <h1>{title}</h1><div class="entry">{body}<div class="ad-slot">{noise}</div></div></div>
        <div class="comment-list">{comments}</div><div class="cookie">{noise}</div></div>""",
    "meaningless names": """<div class="k1">{menu}</div><div class="q"><p>{noise}</p></div>
        <div class="w"><h1>{title}</h1>{body}<div class="z">Always the same plea.</div></div>
        <div class="v">{comments}</div><div class="y">All rights reserved.</div>""",
    "no names": """<div>{menu}</div><div><p>We always say this.</p></div><div><h1>{title}</h1>
        <div>{body}</div><div>{comments}</div></div><div><p>{noise}</p></div>""",
    "subheading": """<div>{menu}</div><div class="m"><h2>{title}</h2>
        <div class="t">{body}</div></div>""",
    "table": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{noise}</table></form>""",
}


def generate_page(layout, rng):
    def make_sentence(num_words):
        return " ".join(generate_words(rng, num_words))

    block_templates = ["<p>{}</p>"] * 5 + [
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</blockquote>",
    ]
    sampled_templates = block_templates[:2] + rng.choices(
        block_templates, k=rng.randrange(8)
    )
    title = make_sentence(4)
    blocks = [make_sentence(rng.randint(5, 60)) for _ in sampled_templates]
    body = "".join(map(str.format, sampled_templates, blocks))
    links = "".join(
        f'<li><a href="/">{make_sentence(1)}</a>' for _ in range(rng.randint(3, 7))
    )
    comment = "<div><div>{}</div><p>{}</p></div>"
    comments = "".join(
        comment.format(make_sentence(1), make_sentence(40))
        for _ in range(len(title) % 6)
    )
    boilerplate = {
        "menu": f"<ul>{links}</ul>",
        "noise": make_sentence(8),
        "comments": comments,
    }
    return layout.format(title=title, body=body, **boilerplate), "\n".join(
        [title, *blocks]
    )


def induce_wrapper(pages):
    return Term.from_json(
        reduce(merge, (build_page_expression(parse(page)) for page in pages)).to_json()
    )


def as_pattern(term):
    pattern = "".join(map(as_pattern, term.body))
    if not term.label.startswith(GROUP):
        pattern = rf"{re.escape(term.label)}\[{pattern}\]"
    return f"(?:{pattern})" + ("", "?", "+", "*")[term.optional + 2 * term.repeated]


def as_tokens(element):
    children = (
        [] if element.is_furniture or element.tag == TEXT_TAG else element.children
    )
    return f"{element.label}[{''.join(map(as_tokens, children))}]"


def test_mismatches_generalise_to_slots_optionals_and_repeats():
    pages = [
        "<h1>Books</h1><ul><li>One</ul>",
        "<h1>Books</h1><p>New</p><ul><li>Two<li>Three</ul>",
    ]
    assert (
        str(induce_wrapper(pages)) == "body[h1[#constant] p[#constant]? ul[li[#slot]+]]"
    )
    qa_pair = '<div class="q">{0}?</div><div class="a">{0}!</div>'
    pages = [qa_pair.format(1), qa_pair.format(2) + qa_pair.format(3)]
    assert str(induce_wrapper(pages)) == "body[(div.q[#slot] div.a[#slot])+]"


@pytest.mark.parametrize("name", LAYOUTS)
def test_wrapper_matches_training_pages_and_extracts_unseen_articles(name):
    rng = random.Random(12)
    pages = [generate_page(LAYOUTS[name], rng) for _ in range(60)]
    wrapper = induce_wrapper(page for page, _ in pages[:30])
    pattern = re.compile(as_pattern(wrapper))
    assert all(pattern.fullmatch(as_tokens(parse(page))) for page, _ in pages[:30])
    assert [Extractor(wrapper).main_text(page) for page, _ in pages] == [
        text for _, text in pages
    ]


def test_extracts_all_article_sections_without_interleaved_links():
    section = '<div class="p"><p>{} goes on.</p></div>'
    advert = '<div class="q"><a>Buy {}</a></div>'

    def make_page(*texts):
        return "".join(section.format(text) + advert.format(text) for text in texts)

    wrapper = induce_wrapper(
        [make_page("a"), make_page("b", "c"), make_page("d", "e", "f")]
    )
    assert Extractor(wrapper).main_text(make_page("g", "h")) == "g goes on.\nh goes on."


def test_detecting_template_text_requires_distinct_pages():
    page = '<div><h1>{0}</h1><p>About {0}.</p><div class="x">Tell a friend.</div><p>{0}!</p></div>'
    wrapper = induce_wrapper(map(page.format, "ABC"))
    assert Extractor(wrapper).main_text(page.format("D")) == "D\nAbout D.\nD!"
    for uninformative_wrapper in (
        None,
        induce_wrapper([page.format("D")] * 3),
        trim_wrapper(wrapper, 1),
    ):
        assert (
            Extractor(uninformative_wrapper).main_text(page.format("D"))
            == "D\nAbout D.\nTell a friend.\nD!"
        )


@pytest.mark.parametrize("copies", [2, 3, 40])
@pytest.mark.parametrize(
    "page",
    [
        "<article><h1>T</h1><p>{a}</p><p>{b}</p></article>",
        "<div>Visit {n}</div><article><h1>T</h1><h2>{a}</h2><p>{b}</p><aside>{n}</aside></article>",
        '<h1>T</h1><div class="p"><p>{a}</p></div><div class="p"><p>{b}</p></div>',
    ],
    ids=["same page", "other surroundings", "several parts"],
)
def test_duplicate_articles_are_not_treated_as_boilerplate(page, copies):
    pages = [page.format(a="It begins.", b="It ends.", n=i) for i in range(copies)]
    assert set(map(Extractor(induce_wrapper(pages)).main_text, pages)) == {
        "T\nIt begins.\nIt ends."
    }


def test_quote_shared_by_few_articles_is_not_treated_as_boilerplate():
    page = "<article><h1>T{0}</h1><p>a{0}</p>{1}</article>"
    quote = "<blockquote>q</blockquote>"
    pages = [page.format(i, quote * (i < 3)) for i in range(10)]
    assert Extractor(induce_wrapper(pages)).main_text(pages[0]) == "T0\na0\nq"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<article><h1>Diary</h1><p>Day {0}</p><div>Tell a friend.</div>",
            "Diary\nDay 1",
        ),
        ("<div><h1>Diary</h1><div><p>Day {0}</p></div></div>", "Diary\nDay 1"),
        (
            "<h1>Site</h1><div><h2>Entry {0}</h2><p>It was day {0}</p>",
            "Entry 1\nIt was day 1",
        ),
    ],
)
def test_keeps_shared_headline_unless_it_is_the_site_title(page, text):
    assert (
        Extractor(induce_wrapper(map(page.format, range(5)))).main_text(page.format(1))
        == text
    )


def test_duplicate_pages_count_once_across_partitions(spark):
    page = "<article><h1>T{0}</h1><p>a{0}</p>{1}<p>b</p><div>Tell a friend.</div></article>"
    duplicate_page = page.format("", "<h2>h</h2><blockquote>q</blockquote><pre>c</pre>")
    pages = [(duplicate_page, "T\na\nh\nq\nc\nb")] * 9
    pages += [(page.format(i, ""), f"T{i}\na{i}\nb") for i in range(4)]
    page_rows = [(i, "//site.example", markup) for i, (markup, _) in enumerate(pages)]
    pages_df = make_df(spark, PAGE_SCHEMA, page_rows).repartition(5)
    result_df = extract_main_text(pages_df, infer_wrappers(pages_df))
    assert rows(result_df, "page_id", "text") == [
        (i, text) for i, (_, text) in enumerate(pages)
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a \n\t b&nbsp;c &amp;amp; &#233;&lt;p&gt; </p><p> </p>",
            "a b c &amp; é<p>",
        ),
        (
            "<P title='>'>in<b>line</B> 1 < 2<br>next<!-- <p>x --><p>z",
            "inline 1 < 2\nnext\nz",
        ),
        (
            '<title>T</title><script>"</p>"</script><style>p{}</style>bare<script>cut',
            "bare",
        ),
        (
            '<p>a <span class="ad">b <span>c</span></span>d<button>e</button><p hidden>f',
            "a d",
        ),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        ("<div>" * 5000 + "deep" + "</span>" * 5000, "deep"),
    ],
    ids=["spaces", "broken", "scripts", "inline furniture", "no article", "deep"],
)
def test_extracts_clean_text_from_single_page(page, text):
    assert Extractor(induce_wrapper([page])).main_text(page) == text


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20], ids=["shuffled", "broadcast"])
def test_infers_wrappers_per_host_across_partitions(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(13)
    long_page_lines = [f"line {i}" for i in range(30_000)]
    pages = [
        (f"https://site{host}.example/{i}", *generate_page(layout, rng))
        for i in range(20)
        for host, layout in enumerate(LAYOUTS.values())
    ]
    pages += [
        pages[0],
        (pages[0][0], None, ""),
        (None, "<p>🦜", "🦜"),
        ("no url", "", ""),
    ]
    pages.append(
        (
            "//long.example",
            "<p>".join(["<article>", *long_page_lines]),
            "\n".join(long_page_lines),
        )
    )
    pages_df = make_df(
        spark, PAGE_SCHEMA, [(i, *page[:2]) for i, page in enumerate(pages)]
    )
    pages_df = pages_df.withColumns({"host": F.lit(1), "text": F.lit(2)}).repartition(5)
    result_df = extract_main_text(pages_df, infer_wrappers(pages_df))
    assert rows(result_df) == [
        (i, url, text, len(text)) for i, (url, _, text) in enumerate(pages)
    ]


def test_page_texts_job_extracts_every_article(spark, inputs):
    assert rows(page_texts(spark, inputs(pages=make_df(spark, PAGE_SCHEMA, [])))) == []
    data_dir = data_folder("sf0.01")
    pages_df = read_table(spark, data_dir, "pages")
    for row in page_texts(spark, data_dir).join(pages_df, "page_id", "full").collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert row.text == "\n".join(filter(None, blocks))
