import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from patronlens.llm.html_text.extraction import extract_text
from patronlens.llm.html_text.layout import render
from patronlens.llm.html_text.tree import parse
from tests.llm.corpora import EDGE_CASE_ROWS, make_edge_case_documents
from tests.support import collect_sorted_values


def text_of(markup: str) -> str:
    return render(parse(markup)[1])


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<h1>Head</h1><p>a\n  <b>b </b> c<p>d<br>e<div>f</div>",
            "Head\n\na b c\n\nd\ne\n\nf",
        ),
        (
            "a<div><div><p>b</p></div></div><nav><ul><li>c</ul></nav>d",
            "a\n\nb\n\n- c\n\nd",
        ),
        ("<div>a</div><div>b<div>c</div></div>d</p>e", "a\nb\nc\nd\n\ne"),
        ("<b>one<p>two</b>three</p>", "one\n\ntwothree"),
        ("a &lt; b &amp c&nbsp;d &#x41; 1 < 2", "a < b & c d A 1 < 2"),
        ("<pre>\n  a\n\n   <i>b</i></pre>c", "  a\n\n   b\n\nc"),
        (
            "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e</ul>",
            "- a\n  9. b\n     c\n  10. d\n- e",
        ),
        ("<ol reversed><li>a<li>b<li value=7>c</ol>", "3. a\n2. b\n7. c"),
        (
            "<ol type=a start=26><li>x<li>y<li type=I value=1994>z<li value=0>o",
            "z. x\naa. y\nMCMXCIV. z\n0. o",
        ),
        ("a<span style='display:block'>b</span>c", "a\nb\nc"),
        (
            "<dl><dt>term<dd>sense<dt>next</dl><blockquote>said</blockquote>",
            "term\n    sense\nnext\n\n    said",
        ),
        ("<a title='a > b' href=/x/>link</a>, <A HREF=\"y\">more", "link, more"),
    ],
)
def test_renders_blocks_lists_and_implied_tags(markup, text):
    assert text_of(markup) == text


@pytest.mark.parametrize(
    "hidden",
    [
        "<script>document.write('</p><p>x')</script>",
        "<STYLE>p { margin: 0 }</STYLE >",
        "<!-- <p>x</p> -->",
        "<span hidden><span>x</span>x</span>",
        "<div style='color: red; DISPLAY : none'><p>x<ul><li>x</div>",
        "<i style=visibility:hidden>x<b>x</b></i>",
        "<template><td>x</template>",
        "<noscript><p>x</noscript><dialog>x</dialog><input type=hidden value=x>",
        "<svg><title>x</title><path d='M0'/></svg>",
    ],
)
def test_excludes_hidden_content(hidden):
    assert text_of(f"before {hidden}after") == "before after"


def test_child_can_override_inherited_visibility():
    assert (
        text_of("<p style='visibility:hidden'>x<b style='visibility:visible'>seen</b>")
        == "seen"
    )


@pytest.mark.parametrize(
    ("css", "shown"),
    [
        (".tab { display: none }", "c"),
        (".tab.open { display: inline } .tab { display: none }", "b c"),
        ("#first, I { display: none } .tab { display: inline }", "b c"),
        ("i { display: none !important }", "a b"),
        (
            "@import 'x'; b { visibility: hidden } /* .open { display: none } */ .open { visibility: visible }",
            "b c",
        ),
        (
            "@media print { .tab { display: none } } nav .tab, .tab[x], .tab:empty, .TAB { display: none }",
            "a b c",
        ),
        (
            ".tab { display: none } @media (min-width: 9em) { .open { display: block } }",
            "b c",
        ),
        (".tab { display: none } p > #first, p:hover .open { display: block }", "a c"),
        ("} b { display: block", "a\nb\nc"),
    ],
)
def test_stylesheets_exclude_only_unambiguously_hidden_elements(css, shown):
    body = "<p><b id=first class=tab>a</b> <b class='open tab'>b</b> <i style='display:inline'>c</i></p>"
    assert (
        text_of(f"<style>{css}</style>{body}")
        == text_of(f"{body}<STYLE>{css}</STYLE>")
        == shown
    )


@pytest.mark.parametrize(
    "sheet",
    ["<style media=print>{}</style>", "<!--<style>{}--><noscript><style>{}</noscript>"],
)
def test_ignores_inactive_stylesheets(sheet):
    assert text_of(sheet.replace("{}", "p { display: none }") + "<p>seen") == "seen"


def test_selector_matching_scales_to_many_rules_and_elements():
    css = "".join(f".a.b{i} {{ display: none }}" for i in range(0, 20_000, 2))
    body = "".join(f"<p class='a b{i}'>x" for i in range(20_000))
    start_time = time.perf_counter()
    assert text_of(f"<style>{css}{'{ ' * 20_000}</style>{body}").count("x") == 10_000
    assert time.perf_counter() - start_time < 10


def test_aligns_table_cells_with_spans_and_wide_characters():
    markup = """<table><caption>Stock</caption>
        <thead><th>Item<th>Size<th>Left
        <tbody><tr><td rowspan=2>茶碗<td>small<td>12
        <tr><td>very<br>large<td>3
        <tr><td colspan=2>All together<td>15</table>after"""
    assert text_of(markup).split("\n") == [
        "Stock",
        "Item  Size    Left",
        "茶碗  small   12",
        "      very    3",
        "      large",
        "All together  15",
        "",
        "after",
    ]


def test_returns_title_separately_and_keeps_body_after_unclosed_head():
    title, content = parse(
        "<html><head><title> A &amp;\n<b> </title><meta charset=utf-8><p>body"
    )
    assert (title, render(content)) == ("A & <b>", "body")


TAGS = (
    "p div b a ul li dl dd table tbody tr td th caption pre h1 br select option".split()
)


@given(
    st.lists(
        st.sampled_from(
            ["x", *(f"<{tag}>" for tag in TAGS), *(f"</{tag}>" for tag in TAGS)]
        ),
        max_size=60,
    )
)
def test_malformed_html_preserves_text_and_reorders_only_in_tables(parts):
    tokens = [f"w{i}" if part == "x" else part for i, part in enumerate(parts)]
    rendered_words = [word for word in text_of(" ".join(tokens)).split() if word != "-"]
    source_words = [token for token in tokens if token.startswith("w")]
    assert sorted(rendered_words) == sorted(source_words)
    assert rendered_words == source_words or {"<tr>", "<td>", "<th>"} & set(parts)


@pytest.mark.parametrize(
    ("unit", "shown"),
    [
        ("<div>x", 1),
        ("<b>x", 1),
        ("<table><tr><td>x", 1),
        ("<td colspan=999>x", 1),
        ("<a b='", 0),
        ("<!--", 0),
    ],
)
def test_pathological_markup_is_fully_parsed_within_time_limit(unit, shown):
    start_time = time.perf_counter()
    assert text_of(unit * 10_000 + "&#" + "9" * 5000).count("x") == shown * 10_000
    assert time.perf_counter() - start_time < 10


def test_handles_edge_case_rows():
    extracted_df = extract_text(
        make_edge_case_documents().withColumnsRenamed(
            {"doc_id": "page_id", "text": "html"}
        )
    )
    assert collect_sorted_values(extracted_df, "text", "title") == sorted(
        ((text or "").strip(), None) for _, text in EDGE_CASE_ROWS
    )
