"""Tests for main text extraction. All pages are synthetic, and some are deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spudcast.llm.main_text import extract_main_text, main_text
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

ONE, TWO, THREE = (
    f"{generate_text(seed, 20)}, {generate_text(seed + 9, 25)}." for seed in range(3)
)
BOILERPLATE_PARAGRAPHS = (
    f"<p>{generate_text(7, 60)}, {generate_text(8, 60)}, indeed.</p>" * 5
)
LINKS = "".join(
    f'<li><a href="/{n}">{generate_text(n, 6)}, more</a>' for n in range(30)
)
PAGE_TEMPLATE = f"""<!DOCTYPE html><html><head><title>Tab</title><style>p {{}}</style>
<script>document.write("</p><p>never")</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><div class="x1"><ul>{LINKS}</ul></div>
<div id="cookieNotice"><p>We use cookies, biscuits, and crumbs.</p></div>%s
<aside>{BOILERPLATE_PARAGRAPHS}</aside><section id="comments"><article>{BOILERPLATE_PARAGRAPHS}</article></section>
<form><p>Sign up, today, for free.</p></form><footer>&copy; Nobody</footer></body></html>"""

LAYOUTS = {
    "article": f"<article><h1>Title</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p></article>",
    "unnamed divs": f"<div><h1>Title</h1><div>{ONE}</div><div>{TWO}</div><div>{THREE}</div></div>",
    "unclosed tags": f"<div><h1>Title</h1><p><b>{ONE}<br><p>{TWO}</i><p><a name=x>{THREE}</div>",
    "line breaks": f"<div><h2>Title</h2>{ONE}<br> <br/>{TWO}<br><br>{THREE}</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1><p>{ONE}<p>{TWO}<p>{THREE}</table>",
    "siblings": f"""<div><h1>Title</h1><div><p>{ONE}</p><p>{TWO}</p></div>
        <div class="ad-slot">Buy, buy, buy</div><div>Print</div><div><p>{THREE}</p></div></div>""",
    "sections": f"""<article><header><h1>Title</h1><p>By someone</p></header>
        <section><div><p>{ONE}</p><p>{TWO}</p></div></section><ul>{LINKS}</ul>
        <section><ul><li>{THREE}</ul></section><footer>Filed under</footer></article>""",
    "title outside": f"<main><h1>Title</h1><article><p>{ONE}<p>{TWO}<p>{THREE}</article></main>",
    "named parts": f"""<div><div class="post-header"><h1>Title</h1>Today</div>
        <div class="post-body"><p>{ONE}<p>{TWO}<p>{THREE}</div><div>Print</div></div>""",
    "blog names": f"""<div><h1>Title</h1><p>{ONE}</p><ins class="adsbygoogle">Buy</ins><p>{TWO}</p>
        <p>{THREE}</p><ol class="commentlist"><li>{BOILERPLATE_PARAGRAPHS}</ol><p class="copyright">Ours</div>""",
    "clutter inside": f"""<main><h1>Title</h1><p>{ONE}<span class="sponsored">Buy</span></p>
        <!-- <p>draft</p> --><p hidden>{ONE}</p><div style="display: none">{BOILERPLATE_PARAGRAPHS}</div>
        <blockquote>{TWO}</blockquote><button>Like</button><p>{THREE}</p></main>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_surrounded_by_longer_boilerplate(layout):
    assert main_text(PAGE_TEMPLATE % LAYOUTS[layout]).split("\n\n") == [
        "Title",
        ONE,
        TWO,
        THREE,
    ]


@pytest.mark.parametrize("wrapper", ["form", 'div class="layout sidebar-left"'])
def test_full_page_wrapper_is_not_treated_as_boilerplate(wrapper):
    page = f"<{wrapper}><nav>Home</nav><div><h1>Title</h1><p>{ONE}</p></div>"
    assert main_text(page) == f"Title\n\n{ONE}"


def test_untitled_form_is_treated_as_wrapper_only_when_long():
    page = "<form><nav>Home</nav><div><h2>News</h2>%s</div></form>"
    assert main_text(page % f"<p>{ONE}<p>{TWO}<p>{THREE}") == "\n\n".join(
        ["News", ONE, TWO, THREE]
    )
    assert main_text(page % "<p>Sign up, today, for free.") == ""


def test_prefers_titled_container_over_longer_unlabelled_comments():
    comments = f"<div><p>{TWO}</p></div>" * 3
    page = f"<div><div><h1>Title</h1><p>{ONE}</p></div>Tags</div><div>{comments}</div>"
    assert main_text(page) == f"Title\n\n{ONE}"


def test_ranks_containers_by_link_density_and_commas_then_page_order():
    def extract_from_sections(first: str, second: str) -> str:
        section = "<section><div>Label</div><div><p>{}</p></div></section>"
        return main_text(section.format(first) + section.format(second))

    plain = "aa bb cc dd ee ff gg hh ii jj"
    with_commas = "a, b, c, d, e, f, g, h, i, jj"
    assert extract_from_sections(plain, with_commas) == with_commas
    assert extract_from_sections(f'<a href="/">{with_commas}</a>.', plain) == plain
    assert extract_from_sections(plain, plain.upper()) == plain


def test_decodes_character_references_once_and_collapses_whitespace():
    page = "<p> Fish &amp;amp;\n\t<i>chi</i>ps&nbsp;&#x20AC;5 <a href=x>&lt;b&gt;</a> AT&T<br>now "
    assert main_text(page) == "Fish &amp; chips €5 <b> AT&T now"


def test_decodes_numeric_character_references_of_any_length():
    page = f'<p title="&#{"9" * 5000};">&#{"0" * 5000}65;&#{"9" * 5000};&#0;'
    assert main_text(page) == "A\ufffd\ufffd"


@pytest.mark.parametrize(
    "ending", ['<a href="cut', "<!-- <p>comment", "<a " * 50_000], ids=len
)
def test_ignores_unterminated_markup(ending):
    assert main_text(f"<p>{ONE}{ending}") == ONE


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert main_text(f"<p>{ONE}" * 20_000) == "\n\n".join([ONE] * 20_000)
    assert main_text("<div><span>" * 20_000 + ONE + "</b>" * 20_000) == ONE


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p>|</p>|<li>|<td>|<tr>|</div>|<div>|<article>|<header>|<h1>|<a href>|</a>|<br>|<svg>"
            "|</svg>|<b hidden>|<![x|<!--|-->|<|>|&#|&|word, | |</html>|<?".split("|")
        )
    )
)
def test_arbitrary_markup_yields_normalised_text(fragments):
    for text in filter(None, [main_text("".join(fragments))]):
        assert all(line == " ".join(line.split()) != "" for line in text.split("\n\n"))


def test_pages_without_content_yield_empty_text(spark):
    rows = [(1, None), (1, ""), (None, PAGE_TEMPLATE % ""), (2, "bare"), (2, "bare")]
    pages = with_conflicting_columns(
        documents(spark, rows, "page_id bigint, html string"), "text"
    )
    assert [row.text for row in extract_main_text(pages).collect()] == [
        "",
        "",
        "",
        "bare",
        "bare",
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
