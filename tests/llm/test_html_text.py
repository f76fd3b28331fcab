import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorlens.llm.html_text import extract_text, extract_visible_text
from sensorlens.session import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.rows import collect_sorted_tuples

# Synthetic HTML pages, many deliberately malformed, mapped to their expected visible text.
PAGES = {
    "<title>T</title><h1>Head<h2>Sub</h1><p>a  <b>b</b>c\n<p>d<br>e<div>f</div>g": (
        "Head\n\nSub\n\na bc\n\nd\ne\n\nf\ng"
    ),
    "<p><b>one<br><p>two</b> three</p></body></html>four": "one\n\ntwo three\n\nfour",
    '<script>var t="</p>";</script><!-- <p>x --><a title="a>b" href=c/>1 < 2 &amp; &#x33;&nbsp;&copy': "1 < 2 & 3\xa0©",
    "<ul><li>a<ol start=9><li>b<br>c<li value=20>d<li hidden>x<li>e</ol><li>f</ul>": (
        "- a\n  9. b\n     c\n  20. d\n  21. e\n- f"
    ),
    "<ol reversed><li>a<li>b</ol><dl><dt>term<dd>meaning<dt>next</dl>": "2. a\n1. b\n\nterm\n  meaning\nnext",
    "x<pre>\n a  b\n\n  <i>c</i>\n</pre><blockquote>q<p>r</blockquote>": "x\n\n a  b\n\n  c\n\n  q\n\n  r",
    "<table><caption>Cap<th>name<th>n<tr><td>漢字漢<td>22<tr><td><td>3</table>": "Cap\nname    n\n漢字漢  22\n        3",
    "<table><tr><td rowspan=2>a<td colspan=2>wide<td>z<tr><td>b<br>c<td>ddd<td>e": "a  wide    z\n   b  ddd  e\n   c",
    "<table>stray<tfoot><tr><td>f<tbody><tr><td>b<table><td>1<td>2</table><td>c</table>": "stray\nb     c\n\n1  2\nf",
    "a<p hidden>x<p style='color:red; DISPLAY : none'>x</p><template><p>x</template><noscript>x</noscript>b": "ab",
    "<div style='visibility:hidden'>x<i style='visibility:visible'>a</i></div><i style='opacity:0.0'>x</i>": "a",
    "<p style='font-size:0px'>x<i style='font-size:10px'>a</i><p style='opacity:0.5' aria-hidden=true>b": "a\n\nb",
    "<style>.h,#i{display:none} i.h{display:block} @media print{b{display:none}}</style>"
    "<b class='g h'>x</b><u id=i>x</u><i class=h>a</i><b>b</b><u class=h style=display:inline>c</u>": "a\nbc",
    "<details><summary>a</summary>x</details><details open><summary>b</summary>c</details><dialog>x": "a\nb\nc",
    "<input value=a><input type=hidden value=x><textarea><b>&lt;</textarea><svg><title/>c</svg>": "a\n<b><\nc",
    "cut <a href='never closed": "cut",
}


@pytest.mark.parametrize("html", PAGES)
def test_extracts_visible_text(html):
    assert extract_visible_text(html) == PAGES[html]


TAGS = "p div b a li ul ol table tr td th tbody caption pre h1 dl dd br blockquote select option body svg".split()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["§", "§", " ", *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/"))]
        ),
        max_size=60,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_text(parts):
    assert extract_visible_text("§".join(parts)).count("§") == "§".join(parts).count(
        "§"
    )


@pytest.mark.parametrize(
    "opening",
    [
        "<div>",
        "<ul><li>",
        "<table><td>",
        "<b>",
        "<td colspan=99 rowspan=9>",
        "&#" + "9" * 5000,
    ],
)
def test_deep_nesting_preserves_all_text(opening):
    assert extract_visible_text("<table>" + f"{opening}§" * 2000).count("§") == 2000


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<p>a"),
        (3, "u", "<p>a"),
        (None, "u", "<p>word" * 200_000),
    ]
    pages_df = with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string, html string")
    )
    pages_df = pages_df.withColumn("text", F.lit(1))
    result_df = extract_text(pages_df, keep=pages_df.columns)
    assert collect_sorted_tuples(result_df, "page_id", "text") == [
        (None, "\n\n".join(["word"] * 200_000)),
        (1, ""),
        (2, ""),
        (3, "a"),
        (3, "a"),
    ]
    assert collect_sorted_tuples(extract_text(pages_df.limit(0))) == []
