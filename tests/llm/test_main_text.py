"""Tests for main text extraction. The pages, hosts and reader comments here are synthetic."""

import html
import random
import re

import pytest

from swapmeet.llm.jobs import read_corpus, run_main_text
from swapmeet.llm.pages.style_tree import extract_main_text
from tests.llm.support import collect_by_id, generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_texts(spark, pages, host=lambda page_id: "example.com"):
    rows = [(i, f"https://{host(i)}/{i}", page) for i, page in enumerate(pages)]
    extracted = extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)).orderBy(
        "page_id"
    )
    return [row.text for row in extracted.collect()]


def to_html_paragraphs(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


def test_learns_site_template_without_semantic_markup(spark):
    rng, pages, articles = random.Random(0), [], []
    for page_id in range(30):
        title, *body = [generate_text(rng.random(), 12) for _ in range(2 + page_id % 5)]
        links = "".join(
            f"<li><a href='/x'>{generate_text(rng.random(), 9)}</a>" for _ in range(9)
        )
        notice = (
            f"<div class='qwert'>{generate_text(1, 30)}</div>" if page_id % 3 else ""
        )
        pages.append(
            f"<div><h1>The Site</h1></div>{notice}<div><div><ul>{links}</ul></div>"
            f"<div><h1>{title}</h1><div>{to_html_paragraphs(body[:1])}"
            f"<div class='zxcvb'>Liked by {page_id} readers</div>{to_html_paragraphs(body[1:])}</div></div>"
            f"</div><div>{to_html_paragraphs([generate_text(2, 300)])}</div>"
        )
        articles.append("\n".join([title, *body]))
    assert extract_texts(spark, pages) == articles
    single_page_site_texts = extract_texts(
        spark, pages, host=lambda page_id: f"site{page_id}.example.com"
    )
    assert all(generate_text(2, 300) in text for text in single_page_site_texts)


def test_removes_marked_boilerplate_even_when_unique_per_page(spark):
    def make_page(seed):
        boilerplate = iter(generate_text(f"{seed} {part}", 20) for part in range(9))
        return (
            f"<div class='page with-sidebar'><header>{next(boilerplate)}</header><nav>{next(boilerplate)}</nav>"
            f"<article><header><h1><a href='/'>Title {generate_text(seed, 1)}</a></h1></header>"
            f"<p>{generate_text(seed, 30)}<div class='adSlot'>{next(boilerplate)}</div><p>All rights reserved."
            f"<section id='comments'><article>{next(boilerplate)}</article></section></article>"
            f"<aside>{next(boilerplate)}</aside><form>{next(boilerplate)}</form><footer>{next(boilerplate)}</footer></div>"
        )

    assert extract_texts(spark, map(make_page, range(6))) == [
        f"Title {generate_text(seed, 1)}\n{generate_text(seed, 30)}\nAll rights reserved."
        for seed in range(6)
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<div class='c71'>{title}{lead}{body}</div><div class='c72'>{comments}</div>",
        "<div>{title}<div>{lead}</div><div>{body}</div><div>{comments}</div></div>",
        "<main>{title}{lead}{body}<div class='kq'><h3>Voices</h3>{comments}</div></main>",
        "<table><tr><td>{comments}<td>{title}{lead}{body}</table>",
    ],
)
def test_removes_unmarked_comments_and_notices(spark, layout):
    pages, articles = [], []
    for page_id in range(12):
        title, lead, *body = [
            generate_text(f"{page_id} {part}", 25) for part in range(3 + page_id)
        ]
        comments = [
            generate_text(f"{page_id} voice {part}", 12) for part in range(page_id % 4)
        ]
        content = layout.format(
            title=f"<h1>{title}</h1>",
            lead=to_html_paragraphs([lead]),
            body=f"{to_html_paragraphs(body[:-1])}<ul><li>{body[-1]}</ul>",
            comments="".join(
                f"<div><b>Reader</b><p>{comment}</p></div>" for comment in comments
            ),
        )
        notice = f"<div>{generate_text(1, 20)}</div>" if page_id % 2 else ""
        pages.append(f"{notice}{content}<div>{generate_text(2, 20)}</div>")
        articles.append("\n".join([title, lead, *body]))
    assert extract_texts(spark, pages) == articles


def test_preserves_article_split_across_sibling_sections(spark):
    body = "<section class='body'>{body}</section>"
    end = "<section class='end'>{end}</section>"
    layouts = [
        "<main>{title}" + body + end + "</main><div>{other}</div>",
        "<main>{note}{title}"
        + body
        + end
        + "<div>{note}</div><div>{comments}</div></main>",
        "<main><div>{title}" + body + "</div>" + end + "<aside>{other}</aside></main>",
        "<div><div class='top'>{title}</div>" + body + end + "</div><div>{other}</div>",
        "<div><section class='body'>{title}{body}</section>" + end + "</div>",
        "<div>{heading}" + body + end + "</div><div>{note}</div>",
        "<main>{title}<div class='body'>{body_divs}</div><div class='end'>{end_divs}</div>"
        "<div class='kq'>{comments}</div></main>",
    ]
    pages, articles = [], []
    for page_id in range(12 * len(layouts)):
        title, unrelated_text, *comments = [
            generate_text(f"{page_id} short {part}", 5) for part in range(4)
        ]
        texts = [generate_text(f"{page_id} {part}", 25) for part in range(10)]
        content = layouts[page_id // 12].format(
            title=f"<h1>{title}</h1>",
            heading=f"<h2>{title}</h2>",
            body=to_html_paragraphs(texts[:8]),
            end=to_html_paragraphs(texts[8:]),
            body_divs="".join(f"<div class='para'>{text}</div>" for text in texts[:8]),
            end_divs="".join(f"<div class='para'>{text}</div>" for text in texts[8:]),
            note=to_html_paragraphs([generate_text(1, 20)]),
            other=unrelated_text,
            comments="".join(
                f"<div><b>Reader</b><p>{comment}</p></div>" for comment in comments
            ),
        )
        pages.append(content)
        articles.append("\n".join([title, *texts]))
    assert (
        extract_texts(spark, pages, host=lambda page_id: f"site{page_id // 12}.example")
        == articles
    )


@pytest.mark.parametrize("usual", ["<div class='more'><div>{}</div></div>", "{}"])
def test_repeated_containers_on_one_page_are_not_classified_as_comments(spark, usual):
    pages, articles = [], []
    for page_id in range(12):
        title, *texts = [generate_text(f"{page_id} {part}", 25) for part in range(9)]
        end = usual.format(to_html_paragraphs(texts[6:]))
        if page_id == 0:
            end = f"<div class='more'><div>{texts[6]}</div><div>{texts[7]}</div></div>"
        pages.append(
            f"<main><h1>{title}</h1>{to_html_paragraphs(texts[:6])}{end}</main>"
        )
        articles.append("\n".join([title, *texts]))
    assert extract_texts(spark, pages) == articles


def test_handles_markup_entities_and_whitespace(spark):
    long_text = generate_text(1, 100_000)
    cases = {
        None: "",
        "": "",
        "just  text": "just text",
        "<nav>menu</nav><footer>legal</footer>": "",
        "<p> a\n\t<b>b</b>c<br>d &amp;lt; &#x1F600; &eacute; 1 < 2": "a bc d &lt; 😀 é 1 < 2",
        "<title>t</title><style>p{}</style>a<script>x='</p>'</script>b<!-- <p>c --><p>d": "ab\nd",
        "<p>a<span hidden><span>x</span>y</span> b</p><![odd]></div><ul><li>c<li>d": "a b\nc\nd",
        "cut off <a href='": "cut off",
        "R&D <!-- cut off": "R&D",
        "AT&T": "AT&T",
        "&#" + "9" * 5000 + ";": "\ufffd",
        "<div>" * 3000 + "deep": "deep",
        to_html_paragraphs([long_text, "end"]): f"{long_text}\nend",
    }
    actual = extract_texts(
        spark, cases, host=lambda page_id: f"site{page_id}.example.com"
    )
    assert actual == list(cases.values())


def test_handles_edge_case_inputs(spark):
    page = "<nav>menu</nav><article><h1>Same 😀</h1><p>story</article>"
    rows = [(1, "http://example.com/a", page)] * 9 + [
        (None, None, page),
        (2, "not a url", page),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA), "text", "layout", "n_chars"
    )
    actual = extract_main_text(pages).select("text", "n_chars").collect()
    assert actual == [("Same 😀\nstory", 12)] * 11
    assert extract_main_text(pages.limit(0)).count() == 0


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    actual = collect_by_id(run_main_text(spark, sample_dir), "page_id")
    for page_id, _, page in read_corpus(spark, sample_dir, "pages").collect():
        blocks = re.split("<[^>]*>", re.search("<article>.*</article>", page, re.S)[0])
        expected = [" ".join(html.unescape(block).split()) for block in blocks]
        assert actual[page_id].text == "\n".join(filter(None, expected))
