"""Tests for HTML parsing and CSS selectors. The malformed markup is synthetic test data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlframe.functions.markup import parse_html
from crawlframe.functions.selectors import Field, Selector, squish
from crawlframe.settings import ConfigError


def outline(node):
    if isinstance(node, str):
        return node
    inner = "".join(map(outline, node.children))
    return inner if node.tag in ("", "html") else f"{node.tag}({inner})"


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<P>1<p>2<div>3</DIV>", "p(1)p(2)div(3)"),
        ("<ul><li>1<ul><li>2</ul><li>3</ul>4", "ul(li(1ul(li(2)))li(3))4"),
        ("<h1>1<h2>2</h3>3", "h1(1)h2(2)3"),
        ("<a>1<a>2</a>3</a>", "a(1)a(2)3"),
        ("<p><b>1<p>2</b>3", "p(b(1))p(b(2)3)"),
        ("<b>1<i>2</b>3</i>4", "b(1i(2))i(3)4"),
        ("<a>1<div>2</a>3</div>", "a(1)div(a(2)3)"),
        ("<span>1<div>2</span>3</div>", "span(1div(23))"),
        (
            "<table><td><a>1<td>2<tr><td>3</table>4",
            "table(tbody(tr(td(a(1))td(2))tr(td(3))))4",
        ),
        (
            "0<table> <tr><td>1</td>2<a>3<td>4</table>",
            "02a(3)table( tbody(tr(td(1)td(4))))",
        ),
        ("1<template><td><a>2</template>3", "1template()3"),
        ("<plaintext><a>&lt;</plaintext>", "plaintext(<a>&lt;</plaintext>)"),
        ("1<br>2<img src=x>3<div/>4", "1br()2img()3div(4)"),
        ("<svg><path/><g></g></svg>", "svg(path()g())"),
        ("1<!-- <a>2</a> -->3<!-->4<!-- open", "134"),
        ("<script>'<a>&amp;</p>'</SCRIPT >1", "script('<a>&amp;</p>')1"),
        ("<title>a<b> &amp; c</title>", "title(a<b> & c)"),
        ("1 < 2 &lt;3 &copy; &#8594; </nothing>", "1 < 2 <3 © → "),
        ('1<a href="cut off>2', "1"),
        ("<p>1</body></html>2", "p(12)"),
    ],
)
def test_parser_error_recovery_matches_browsers(markup, expected):
    assert outline(parse_html(markup)) == expected


def test_attributes_are_decoded_and_duplicates_keep_first_value():
    markup = (
        """<A title="a > b" HREF='?a=1&amp;b=2&copy=3' href=second class=x/y hidden>"""
    )
    (link,) = parse_html(markup).descendants("a")
    actual = [
        link.attribute(name) for name in ("title", "href", "class", "hidden", "id")
    ]
    assert actual == ["a > b", "?a=1&b=2&copy=3", "x/y", "", None]


TAGS = "a b p div li td tr table template span script h1 html svg".split()
HTML_FRAGMENTS = (
    [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
    + list("<>=\"'&x ")
    + ["<!--"]
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_arbitrary_markup_parses_to_consistent_tree(markup):
    elements = parse_html(markup).descendants()
    assert len(set(map(id, elements))) == len(elements)
    assert all(element in element.parent.children for element in elements)


@pytest.mark.parametrize(
    "piece", ["<span>x", "<div>x</no>", "<a>x", "<p><b>x", "<table><td>x"]
)
def test_parses_many_unclosed_tags_without_truncation(piece):
    document = parse_html(piece * 20_000)
    assert document.text() == "x" * 20_000
    assert len(Selector("a:nth-of-type(2)").select(document)) == piece.count("<a>")


def test_deeply_nested_elements_preserve_content():
    document = parse_html("<main>" + "<div><a>link <b>text</b></a>" * 20_000)
    links = Selector("main div a").select(document)
    assert [link.text() for link in links] == ["link text"] * 20_000
    assert Selector("nav div div a").select(document) == []


PAGE = parse_html(
    """<ul class="menu wide" id=top><li>Star <a>one</a> <b><a>deep</a></b> <a rel="x y">two</a>
    <li>Fork <a>three</a></ul><a class=menus>four</a>"""
)


@pytest.mark.parametrize(
    ("selector", "expected"),
    [
        ("a", "one deep two three four"),
        ("ul a", "one deep two three"),
        (".menu > li>a", "one two three"),
        ("#top b > *", "deep"),
        ("ul[class=menu] a", ""),
        ("a[rel]", "two"),
        ('[REL="x y"]', "two"),
        ("li:contains(Star) > a:nth-of-type(2)", "two"),
    ],
)
def test_selectors(selector, expected):
    assert (
        " ".join(element.text() for element in Selector(selector).select(PAGE))
        == expected
    )


@pytest.mark.parametrize(
    "selector", ["", "a >", "a, b", "a + b", "a[href", "a:hover", ":nth-of-type(0)"]
)
def test_unsupported_selectors_are_rejected(selector):
    with pytest.raises(ConfigError):
        Field("field", selector)


def test_field_supports_first_all_and_list_modes():
    assert Field("f", "li > a").read(PAGE) == "one"
    assert Field("f", "li > a", take="all").read(PAGE) == "onetwothree"
    assert Field("f", "a", take="list", attribute="rel").read(PAGE) == [
        "",
        "",
        "x y",
        "",
        "",
    ]
    assert Field("f", "h1", missing=None).read(PAGE) is None
    assert squish(" a \n b\x1f ") == "a b\x1f"
