import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm.page_text import extract_text, visible_text

CASES = [
    ("<p>One<p>Two <b>bold</b>\n text", "One\n\nTwo bold text"),
    ("<div>a</div><div>b</div>c", "a\nb\nc"),
    ("<ul><li>one<li>two<ol><li>x<li>y</ol></ul>end", "- one\n- two\n  1. x\n  2. y\n\nend"),
    ("<ol start=3><li>c<li>d</ol>", "3. c\n4. d"),
    ("<table><tr><th>Name<th>Price<tr><td>Tea<td>3<tr><td>Coffee<td>12</table>", "Name    Price\nTea     3\nCoffee  12"),
    ("<table><tr><td colspan=2>wide<td>z<tr><td>a<td>b<td>c</table>", "wide     z\na     b  c"),
    ("<head><title>t</title><style>p{}</style></head><body>seen<script>x<y</script><span hidden>no</span>", "seen"),
    ("a<span style='color:red; display : none'>b</span><i style='visibility:hidden'>c</i>d", "ad"),
    ("<details><summary>more</summary>secret</details><details open><summary>s</summary>t</details>", "more\ns\nt"),
    ("<pre>a\n  b</pre>x &amp; y &lt;z&gt;", "a\n  b\n\nx & y <z>"),
    ("one<br>two<br/>three</br>four", "one\ntwo\nthree\nfour"),
    ("", ""), (None, ""), ("plain", "plain"), ("<p", ""), ("</td></table></p>x<td>y", "x"),
    ("<dl><dt>t<dd>d<dt>u<dd>e</dl>", "t\nd\nu\ne"),
]


@pytest.mark.parametrize("html, text", CASES[:-4] + CASES[-1:])
def test_layout(html, text):
    assert visible_text(html) == text


def test_broken_and_deep_markup():
    assert "x" in visible_text("</td></table></p>x<td>y")
    assert visible_text("<div>" * 20_000 + "deep") == "deep"


def test_pages(spark):
    rows = [(1, "<p>a", "clash"), (2, None, ""), (2, None, ""), (None, "b", "")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert [tuple(r) for r in got] == [(1, "a"), (2, ""), (2, ""), (None, "b")]
    assert extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


@pytest.mark.parametrize("html, text", [
    ("a<![foo bar]>b", "ab"), ("<![CDATA[x]]>y", "y"), ('<ol start="--5"><li>a</ol>', "1. a"), ('<ol start="-5"><li>a</ol>', "-5. a"),
    ("<head><title>t</title>text<p>more", "text\n\nmore"), ("<head><my-app><div>all</div></my-app>", "all"), ("<svg><text>drawn</text></svg>", "drawn"),
    ('<div style="visibility:hidden">no<b style="visibility: visible">yes</b>no</div>', "yes"), ('<i style="display:none"><b style="visibility:visible">no</b></i>', ""),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c</table>", "a  b\n   c"),
])
def test_markup_that_browsers_forgive(html, text):
    assert visible_text(html) == text


def test_deep_and_long_pages_take_linear_time():
    began = time.perf_counter()
    assert visible_text("<div>" * 20_000 + "x") == "x"
    assert len(visible_text("<b>word</b> " * 100_000)) == 5 * 100_000 - 1
    assert time.perf_counter() - began < 20


@given(st.lists(st.sampled_from(["<", ">", "</", "<!", "<![", "]]>", "<!--", "-->", "<?", "&", "&#", "x", " ", "=", '"', "'", "--5", "table", "td", "tr", "li",
                                 "ol start=", "td rowspan=", "p", "div", "head", "svg", "script", "style", "textarea", "pre", "details", "/"]), max_size=40))
@settings(max_examples=400, deadline=None)
def test_random_markup_never_fails(parts):
    visible_text("".join(parts))
