"""Tests for main text extraction. All pages are synthetic."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.extraction import (
    PRIOR_SHAPE_WEIGHTS,
    extract_main_text,
    fit_shape_weights,
    extract_page_text,
)
from forecourt.llm.min_cut import solve_min_cut
from tests.llm.corpus import (
    create_df,
    get_physical_plan,
    prose,
    add_conflicting_columns,
)

LINES = ["A headline", prose(1, 40), "Short.", prose(2, 70), "No full stop"]
BODY = f"<h1>{LINES[0]}</h1>" + "".join(f"<p>{line}</p>" for line in LINES[1:])
PARAGRAPHS = BODY.partition("</h1>")[2]
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>reader{n}</b><p>{prose(n + 9, 50)}</p></div>" for n in range(8)
)
BLURB = f"<p>{prose(3, 30)}</p>"
COOKIE_NOTICE = "<div><p>We use cookies to improve this site. By going on you accept them.</p></div>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{BLURB}</header><nav>{MENU}</nav><main><article>{BODY}"
    f"</article><aside>{BLURB}</aside><section>{COMMENTS}</section></main><footer>{BLURB}</footer>",
    "named": f'<div id="topMenu">{MENU}</div><div class="cookie-notice">{BLURB}</div>'
    f'<div class="page has-sidebar"><div class="post">{BODY}</div><div class="sidebar">{BLURB}'
    f'</div></div><div id="comments">{COMMENTS}</div>',
    "nameless": f"<div>{MENU}</div><div>{BLURB}</div><div><div>{BODY}</div><div><h3>8 replies</h3>"
    f"{COMMENTS}</div></div><div>All rights reserved.</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<tr><td>All rights reserved.</table>",
    "bare lines": f"<div>{MENU}</div><div>{'<br>'.join(LINES)}</div><div>Imprint</div>",
    "line per div": f"{MENU}<div>{''.join(f'<div>{line}</div>' for line in LINES)}</div>",
    "headline apart": f"{MENU}<h1>{LINES[0]}</h1><div class='story'>{PARAGRAPHS}</div><p>Imprint",
    "furniture inside": f"<article><header><h1>{LINES[0]}</h1></header><p>{LINES[1]}"
    f"<div class='ad'>{BLURB}</div><p>{LINES[2]}<span class='advert'>Buy</span>"
    f"<aside>{BLURB}</aside>"
    f"<p>{LINES[3]}<p hidden>Unseen.<p>{LINES[4]}{MENU}<form>{BLURB}<button>Send</button></form>"
    f"<section class='comments'><article>{BLURB}</article></section></article>",
    "sections": f"<article><section>{BODY.replace('</p>', '</p></section><section>')}</article>",
    "teasers": f"<article>{BODY}</article>"
    "<div><article><h2><a href='/'>More</a></h2></article></div>",
    "comments as articles": f"<div>{BODY}</div><div>{f'<article>{BLURB}</article>' * 5}</div>",
    "several articles": f"<main><article>{BODY}<article>{BLURB}</article></article>"
    f"<section>{f'<article>{BLURB}</article>' * 5}</section></main>",
    "header of a post": f"<header><h1>Site</h1></header><div class='post'><header><h1>{LINES[0]}"
    f"</h1></header><div>{PARAGRAPHS}</div></div><div>{COMMENTS}</div>",
    "stray name": f"<div>{BODY.replace('h1', 'h2')}</div><div class='content'>Imprint</div>",
    "wrapped in a form": f"<form>{MENU}<div>{BODY}</div></form>",
    "unclosed menu": f"<div class='nav'>{MENU}<article>{BODY}",
    "no frame": BODY,
    "sections of the main area": f"{MENU}<main><h1>{LINES[0]}</h1><section><p>{LINES[1]}"
    f"<p>{LINES[2]}</section><section><p>{LINES[3]}<p>{LINES[4]}</section></main>{BLURB}",
    "wrapped sections": f"<div>{BLURB}</div><div><h1>{LINES[0]}</h1><section><div><p>{LINES[1]}"
    f"<p>{LINES[2]}</div></section><section><div><p>{LINES[3]}<p>{LINES[4]}</div></section></div>",
    "parts around an advert": f"<div><h1>{LINES[0]}</h1><div class='text'><p>{LINES[1]}"
    f"<p>{LINES[2]}</div><div class='ad'>{BLURB}</div><div class='text'><p>{LINES[3]}"
    f"<p>{LINES[4]}</div></div><div class='text'>Imprint</div>",
    "boxes of one class": f"<div class='box'><h1>Site</h1></div><div class='box'>"
    f"{BODY.replace('h1', 'h2')}</div><div class='box'>{BLURB}</div>",
    "second-rank headline": f"{MENU}<div>{BODY.replace('h1', 'h2')}</div><div>{BLURB * 8}</div>",
    "discussion longer than the body": f"{MENU}<div><h1>{LINES[0]}</h1><div>{PARAGRAPHS}</div>"
    f"</div><div>{COMMENTS}</div>",
    "discussion under the headline": f"{MENU}<div>{BODY}<div>{COMMENTS}</div></div>",
    "bare parts": f"{MENU}<div><h1>{LINES[0]}</h1>"
    + "".join(f"<div><div><p>{line}</div></div>" for line in LINES[1:4])
    + f"<p>{LINES[4]}</div>",
    "lead in the header": f"<main><header><h1>{LINES[0]}</h1><p>{LINES[1]}</header><div>"
    f"<p>{LINES[2]}<p>{LINES[3]}<p>{LINES[4]}</div></main>",
    "stock phrases beside it": f"{MENU}{COOKIE_NOTICE}{BODY}<div>© 2020. All rights reserved.</div>",
    "advert label": f"<article>{BODY.replace('</p>', '</p><div>- Advertisement -</div>')}",
    "wrapper named after its sidebar": f"<div class='content-sidebar-wrap'><div>{BODY}</div>"
    f"<div class='sidebar'>{BLURB * 9}</div></div>",
    "article open to comments": f"{MENU}<article class='post comments-open'>{BODY}</article>",
    "announced comments": f"<article>{BODY}<h2>8 Comments</h2>{COMMENTS}</article>",
    "announced section": f"<article>{BODY}<section><h3>Comentarios (8)</h3>{COMMENTS}</section>",
    "notice with a headline": f"<div class='modal'><h1>Cookies</h1>{BLURB * 2}</div>"
    f"<div>{BODY.replace('h1', 'h2')}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<head><title>Title</title><style>p{}</style><script>x = "<p>no</p>"</script></head>'
    assert extract_page_text(
        f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}"
    ) == "\n".join(LINES)


def test_extraction_resumes_after_related_posts_section():
    html = f"<article>{BODY}<h2>Related posts</h2><p>A teaser.<h2>Outlook</h2><p>It goes on."
    assert extract_page_text(html) == "\n".join([*LINES, "Outlook", "It goes on."])


def test_keeps_comment_blocks_mid_article_or_when_page_has_no_article():
    assert (
        extract_page_text(f"<div>{BODY}<div>{COMMENTS}</div>{BLURB}</div>").count(
            "reader"
        )
        == 8
    )
    assert extract_page_text(f"{MENU}<div>{COMMENTS}</div>").count("reader") == 8


@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_article_containing_boilerplate_phrase(tag):
    html = f"{COOKIE_NOTICE}<{tag}>{BODY}<p>Copyright 2020 by its author. All rights reserved.</{tag}>"
    assert extract_page_text(html).split("\n")[:-1] == LINES


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_page_text(
            f"<div class='header'><h1>Site</h1>{BLURB}</div><nav>{MENU}</nav>"
        )
        == ""
    )


def test_decodes_html_entities_once_and_collapses_whitespace():
    html = "<article><p> a &amp;lt; b\n\t&#233;&#x1F600;<b>bo</b>ld <!-- no --> 1 < 2 </p><p>&nbsp;"
    assert extract_page_text(html) == "a &lt; b é😀bold 1 < 2"


def test_keeps_link_block_only_between_content_blocks():
    link = '<p><a href="/x">See the report</a></p>'
    assert "See the report" in extract_page_text(
        f"<article>{BLURB}{link}{BLURB}</article>"
    )
    assert "See the report" not in extract_page_text(
        f"<article>{BLURB * 2}<div>{link * 3}</div></article>"
    )


@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 9)), max_size=14
    ),
)
def test_min_cut_finds_minimum_cost_labelling(node_scores, edges):
    def cost(labels):
        unary_cost = sum(
            abs(x) for x, label in zip(node_scores, labels) if (x > 0) != label
        )
        return unary_cost + sum(c for a, b, c in edges if labels[a] != labels[b]), -sum(
            labels
        )

    assert cost(solve_min_cut(node_scores, edges)) == min(
        map(cost, product([False, True], repeat=7))
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <! <![ <? <!-- & &# &#x ; = " <p> </p> <a </a> <li> <h1> <main> <form> <br> '
            "<td> <tr> <svg> <b> </b> </div> <div> <script> class= href text 99999999999".split()
        )
    )
)
def test_malformed_html_produces_no_errors_or_blank_lines(fragments):
    assert "\n\n" not in extract_page_text("".join(fragments)) + extract_page_text(
        " ".join(fragments)
    )


@pytest.mark.parametrize(
    "unfinished", ["<a ", '<img alt="cut off', "<!-- a remark ", "</p ", "<?"]
)
@pytest.mark.parametrize("times", [1, 50_000])
def test_drops_unterminated_markup(unfinished, times):
    assert (
        extract_page_text(f"<!--><article><p>A line. {unfinished * times}") == "A line."
    )


def test_handles_large_pages_deep_nesting_and_oversized_entities():
    assert (
        extract_page_text("<article>" + "<p>A line.</p>" * 50_000).count("\n") == 49_999
    )
    assert (
        extract_page_text("<article>" + "<div>A line." * 20_000).count("\n") == 19_999
    )
    assert extract_page_text(f"<article><p>A &#{'9' * 5000}; line.") == "A \ufffd line."


def test_extracts_text_for_every_row_without_shuffle(spark):
    page = (1, "u", LAYOUTS["semantic"])
    rows = [page, page, (None, None, None), (2, "u", ""), (3, "u", "<p>😀 é.")]
    pages_df = add_conflicting_columns(
        create_df(spark, "pages", rows), "text", "n_chars", "blocks"
    )
    weights = fit_shape_weights(pages_df)
    assert weights != PRIOR_SHAPE_WEIGHTS
    result_df = extract_main_text(pages_df, weights)
    texts = ["\n".join(LINES), "\n".join(LINES), "", "", "😀 é."]
    assert [(row.text, row.n_chars) for row in result_df.collect()] == [
        (t, len(t)) for t in texts
    ]
    assert "Exchange" not in get_physical_plan(result_df)
