"""Tests for article extraction from synthetic and sample HTML pages."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starcast.llm import jobs
from starcast.llm.main_text import find_max_subarray, count_tokens, extract_main_text
from starcast.llm.texts import read_corpus
from tests.llm.corpora import generate_text, make_df_with_colliding_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
FIRST, SECOND, ASIDE = (" ".join(generate_text(seed, 40).split()) for seed in range(3))
ARTICLE_HTML = (
    f"<h1>A &amp; B</h1>\n<p>{FIRST}<p title='a>b'>un<b>broken</b> &lt;i&gt;\n\t&#233;<br>1 < 2</p>"
    f"<div class='ad-slot'><p>{ASIDE}</div><script>x = '</p>'</script><!-- <p>no</p> -->"
    f"<ul><li>one<li>two <a href=/x>more</a></ul><P>{SECOND}</P><p>End.</p>"
)
EXPECTED_TEXT = f"A & B\n{FIRST}\nunbroken <i> é 1 < 2\none\ntwo more\n{SECOND}\nEnd."
NAV_LINKS_HTML = (
    "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>About us</a></li></ul>"
)
PAGE_TEMPLATES = [
    "<title>T</title><header><h1>Site</h1></header><nav>{links}</nav><article>{article}</article>"
    "<div><p>{aside}</p></div><footer>{aside}</footer>",
    "<body class='has-sidebar'><div id='cookieNotice'>{aside}</div><main>{article}"
    "<section class='comments'><article><p>{aside}</p></article></section>"
    "<form>{aside}</form></main>",
    "<div class='x1'>{links}</div><div><div>Site</div></div><div class='x2'>{article}</div>"
    "<div>{links}</div><div>All rights reserved</div>",
    "<form><div class='content-sidebar-wrap'><div class='post'>{article}</div>"
    "<div class='sidebar'>{aside}</div></div></form>",
    "<table><tr><td>{links}<td>{article}<td class='sidebar'>{aside}</table><p hidden>{aside}",
    "<main><article>{article}</article><article><p>{aside}</p></article></main>",
    "<article>{article}<article><b>Ann</b><p>{aside}</p></article></article>",
    "<div class='post'>{article}<h3>2 Comments</h3><p>{aside}</p></div>",
    "<div><p>" + "{aside} " * 20 + "</p></div><article>{article}</article>",
    "<article class='post comments-open'>{article}</article>",
    "<header><nav>{links}</nav><article>{article}</article>",
    "<table><tr><td>{article}<tr><td>&copy; Site, all rights reserved</table>",
]


def extract_texts(spark, pages, training_pages=None):
    def make_pages_df(html_pages):
        return make_df_with_colliding_columns(
            spark, [(None, None, page) for page in html_pages], PAGE_SCHEMA
        )

    token_counts = count_tokens(
        make_pages_df(pages if training_pages is None else training_pages)
    )
    return [
        row.text
        for row in extract_main_text(make_pages_df(pages), token_counts).collect()
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_subarray_matches_brute_force(scores):
    start, stop = find_max_subarray(scores)
    bounds = range(len(scores) + 1)
    assert sum(scores[start:stop]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


@pytest.mark.parametrize("training", [None, []])
def test_extracts_article_from_each_layout(spark, training):
    pages = [
        template.format(links=NAV_LINKS_HTML, article=ARTICLE_HTML, aside=ASIDE)
        for template in PAGE_TEMPLATES
    ]
    assert extract_texts(spark, pages, training) == [EXPECTED_TEXT] * len(pages)


def test_preserves_short_blocks_code_listings_and_wrapped_articles(spark):
    cases = {
        f"{NAV_LINKS_HTML}<div><h1>T</h1><div>{FIRST}</div><div>End.</div></div>": f"T\n{FIRST}\nEnd.",
        f"<form>{NAV_LINKS_HTML}<article><h2>T</h2><p>{FIRST}</p></article></form>": f"T\n{FIRST}",
        "<article><h2 id='related-work'>T</h2><pre>x <span class='comment'># y</span>": "T\nx # y",
    }
    assert extract_texts(spark, [*cases]) == [*cases.values()]


def test_max_subarray_ties_resolve_to_first_and_shortest(spark):
    assert find_max_subarray([0, 2, -2, 0, 2, -5, 2]) == (1, 2) and find_max_subarray(
        [0, -1]
    ) == (0, 0)
    assert extract_texts(
        spark, ["<div>one</div><div><div><div>two</div></div></div>"], []
    ) == ["one"]


@pytest.mark.parametrize(
    "frame", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>"]
)
def test_preserves_content_sections_that_resemble_boilerplate(spark, frame):
    section_ids = "related-work discussion side-effects binary-search post-processing ad-hoc-networks"
    fragments = {
        **{
            f"<section id={section_id}><h2>H</h2><p>{ASIDE}</p></section>": "H"
            for section_id in section_ids.split()
        },
        f"<div class=related-work><h2>H</h2><p>{ASIDE}</p></div>": "H",
        f"<section id=cookies><h2>Cookies</h2><p>{ASIDE}</p></section>": "Cookies",
        f"<h2><span id=Advertising>Advertising</span></h2><p>{ASIDE}</p>": "Advertising",
        f"<table><tr class=header><th><b class=menu>File</b></table><p>{ASIDE}</p>": "File",
        f"<p id=ad42>H</p><p class=css-1ad3x id=9c-ad7f>{ASIDE}</p>": "H",
        f"<h2>Names</h2><h2>Comments</h2><p>{ASIDE}</p>": "Names\nComments",
        f"<table><tr><td><a href=/p>Paris</a><td>2</table><p>{ASIDE}</p>": "Paris\n2",
        f"<ul><li><a href=/p>Paris</a></ul><p>{ASIDE}</p>": "Paris",
    }
    cases = {}
    for fragment, text in fragments.items():
        for suffix_html, suffix_text in {
            "": "",
            "<h2>Last</h2><p>End.</p>": "\nLast\nEnd.",
        }.items():
            page = NAV_LINKS_HTML + frame.format(
                f"<h1>T</h1><p>{FIRST}</p>{fragment}{suffix_html}"
            )
            cases[page] = f"T\n{FIRST}\n{text}\n{ASIDE}{suffix_text}"
    section = f"<section id=comments><h2>Comments</h2><div>{ASIDE}</div></section>"
    tutorial = f"<h1>T</h1>{section}<h2>Z</h2>"
    cases[NAV_LINKS_HTML + frame.format(tutorial)] = f"T\nComments\n{ASIDE}\nZ"
    assert extract_texts(spark, [*cases]) == [*cases.values()]


def test_handles_deep_nesting_cjk_text_and_non_english_comment_sections(spark):
    chinese = "这是一个没有空格的很长的段落。" * 12
    article = f"<h1>T</h1><p>{FIRST}</p>"
    cases = {
        "<div class='sidebar-wrap'><form>" * 50 + f"<article>{article}": f"T\n{FIRST}",
        f"{NAV_LINKS_HTML}<div><h1>标题</h1></div><div><div><p>{chinese}</p></div></div>": f"标题\n{chinese}",
        f"<main>{article}<div class=kommentare><p>{ASIDE}</p></div></main>": f"T\n{FIRST}",
        f"<article>{article}<h2>Comments</h2><div><b>Ann</b><p>{ASIDE}</div>": f"T\n{FIRST}",
        f"<article><div id=div-gpt-ad-1>Buy</div>{article}<p id=disqus_thread>Hi": f"T\n{FIRST}",
        f"<main>{article}<h2>Z</h2><div id=comments><h2>Comments</h2><p>Hi": f"T\n{FIRST}\nZ",
        f"<main>{article}{NAV_LINKS_HTML}<p>&copy; Site</p></main>": f"T\n{FIRST}",
    }
    assert extract_texts(spark, [*cases]) == [*cases.values()]


def test_learned_weights_outperform_priors_on_held_out_layouts(spark):
    def make_example(seed, template):
        rng = random.Random(seed)
        body = " ".join(generate_text(seed, 60).split())
        before, after = (
            f"<div class={css_class}><p>{generate_text(-seed - i, 50)}</p></div>"
            for i, css_class in enumerate(
                rng.sample(["reacties", "zijbalk", "voettekst"], 2)
            )
        )
        return (
            template.format(before, f"<h1>T</h1><p class=tekst>{body}</p>", after),
            f"T\n{body}",
        )

    labelled_templates = [
        "{}<article>{}</article>{}",
        "{}<main>{}</main>{}",
        "{}<div class=post>{}</div>{}",
    ]
    unlabelled_templates = [
        "{}<div>{}</div>{}",
        "{}{}{}",
        "<table><tr><td>{}<td>{}<td>{}</table>",
    ]
    training_pages = [
        make_example(seed, labelled_templates[seed % 3])[0] for seed in range(90)
    ]
    pages, texts = zip(
        *(
            make_example(seed, unlabelled_templates[seed % 3])
            for seed in range(100, 130)
        )
    )
    n_correct_prior, n_correct_learned = (
        sum(map(str.__eq__, extract_texts(spark, pages, training_set), texts))
        for training_set in ([], training_pages)
    )
    assert n_correct_prior < 10 and n_correct_learned == 30


def test_weights_learned_from_labelled_pages_apply_to_unlabelled_pages(spark):
    page = f"<div><p>{FIRST}</p></div><center>{ASIDE}</center>"
    labelled_pages = [
        f"<article><p>{SECOND}</p></article><center>{ASIDE}</center>"
    ] * 50
    assert extract_texts(spark, [page], []) == [f"{FIRST}\n{ASIDE}"]
    assert extract_texts(spark, [page], labelled_pages) == [FIRST]


def test_handles_null_empty_and_malformed_pages(spark):
    cases = {
        None: "",
        "": "",
        "<nav>only a menu": "",
        "bare  text": "bare text",
        "</div></p><p>cut <a href='": "cut",
        "<a " * 50_000: "",
        f"&#{'0' * 5000}65; &#{'7' * 5000};": "A \ufffd",
        "<article>" + "<div><p>word" * 20_000: "\n".join(["word"] * 20_000),
    }
    assert extract_texts(spark, [*cases, *cases]) == [*cases.values()] * 2


def test_extracts_exact_article_text_from_sample_pages(spark, medium_tables):
    pages_df = read_corpus(spark, medium_tables, "pages").select("page_id", "html")
    for row in (
        jobs.page_texts(spark, medium_tables).join(pages_df, "page_id").collect()
    ):
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (re.sub("<.*?>", "", block) for block in re.split("<p>", article))
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        assert row.text == "\n".join(filter(None, lines)) and row.n_chars == len(
            row.text
        )
