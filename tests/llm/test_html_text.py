"""Tests for rendering HTML as plain text."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm import queries
from meterlake.llm.html_text import extract_text, render
from tests.compare import to_sorted_tuples
from tests.llm.made_up import with_conflicting_columns

PAGE_SCHEMA = "page_id long, html string"
TAGS = "p b ul ol li table tr td caption pre dd form br h1".split()

LAYOUT_CASES = {
    "blocks": (
        "<h1>Top</h1><p>one  <b>t</b>wo\n three<div>a</div><div> b </div>",
        "Top\n\none two three\n\na\nb",
    ),
    "line breaks": ("a<br>b<br><br>c<br><p>d</br>e", "a\nb\n\nc\n\nd\ne"),
    "implied ends": (
        "<p><b>a<p>b</p></p>c<h1>d<h2>e</h1>f",
        "a\n\nb\n\nc\n\nd\n\ne\n\nf",
    ),
    "misnested inline": ("<b><p>a</b>b</p>c", "ab\n\nc"),
    "bullets": (
        "x<ul><li>a<li>b<ul><li>c<br>d</ul><li>e</ul>y",
        "x\n\n- a\n- b\n  - c\n    d\n- e\n\ny",
    ),
    "numbers": (
        "<ol start=9><li>a<li hidden>x<li><p>b<p>c<li value=20>d</ol>",
        "9. a\n10. b\n\n    c\n20. d",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<br>e</blockquote>",
        "a\n  b\nc\n\n  d\n  e",
    ),
    "preformatted": (
        "x<pre>\n if a:\n    <b>b</b>  c\n</pre>y  z",
        "x\n\n if a:\n    b  c\n\ny z",
    ),
    "entities": (
        "&lt;a&gt; &amp;amp; &#233;&nbsp;&nbsp;x 1 < 2 &nosuch;",
        "<a> &amp; é  x 1 < 2 &nosuch;",
    ),
    "table": (
        "<table><tr><th>Name<th>kWh<tr><td>Alexandra<td align=right>5</table>",
        "Name       kWh\nAlexandra    5",
    ),
    "implied rows": (
        "<table>stray<caption>Cap<td>a<td>b<tbody><td>cc<td>d</table>",
        "stray\nCap\na   b\ncc  d",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>bbbbbbb<td>c<tr><td>d<td>e<br>f<td>g</table>",
        "a  bbbbbbb  c\n   d  e     g\n      f",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>",
        "a  b   c  f\n   dd  e",
    ),
    "wide letters": (
        "<table><tr><td>漢字<td>a<tr><td>b<td>c</table>",
        "漢字  a\nb     c",
    ),
    "unrendered": (
        '<head><style>p{}</style><script>x="</p><p>"</script>a<!-- <p>b --><template><p>c</template>',
        "a",
    ),
    "hidden": (
        '<p hidden>a<p style="color:red; DISPLAY: none !important">b<p>c<dialog>d</dialog>',
        "c",
    ),
    "visibility": (
        '<div style="visibility:hidden">a<i style="visibility:visible">b</i><i>c</i></div>d',
        "b\nd",
    ),
    "odd markup": (
        "<![if x]><a title='>' href=x/y>a</a><?php ?><svg><title/><text>b</text></svg>c<a href='",
        "abc",
    ),
}


@pytest.mark.parametrize(("html", "text"), LAYOUT_CASES.values(), ids=LAYOUT_CASES)
def test_renders_expected_layout(html, text):
    assert render(html) == (None, text)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(st.booleans(), st.sampled_from(TAGS))))
def test_malformed_html_renders_each_word_exactly_once(tags):
    html = "".join(
        f"<{'/' * is_closing}{tag}> w{index} "
        for index, (is_closing, tag) in enumerate(tags)
    )
    words = [word for word in render(html)[1].split() if word.startswith("w")]
    assert sorted(words) == sorted(f"w{index}" for index in range(len(tags)))


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<table><td>", "<blockquote>"])
def test_deeply_nested_pages_are_not_truncated(opening):
    assert render(f"{opening}x " * 5000 + "<span hidden>y")[1].split() == ["x"] * 5000


def test_handles_edge_case_rows(frame):
    rows = [
        (1, None),
        (2, ""),
        (None, "<title> A &amp;\nB </title>"),
        (3, "x"),
        (3, "x"),
    ]
    rows += [(4, "<p>word " * 50_000), (5, "&#" + "9" * 5000)]
    pages_df = with_conflicting_columns(frame(PAGE_SCHEMA, rows)).select(
        "page_id", extract_text("html").alias("page")
    )
    assert to_sorted_tuples(pages_df, "page_id", "page.*") == [
        (1, None, None),
        (2, None, ""),
        (3, None, "x"),
        (3, None, "x"),
        (4, None, "\n\n".join(["word"] * 50_000)),
        (5, None, "\N{REPLACEMENT CHARACTER}"),
        (None, "A & B", ""),
    ]
    assert frame(PAGE_SCHEMA, []).select(extract_text("html")).collect() == []


def test_extracts_text_and_strips_markup_from_real_pages(spark, small_dir):
    rows = to_sorted_tuples(queries.page_texts(spark, small_dir), "text", "n_chars")
    assert len(rows) == queries.read_table(spark, small_dir, "pages").count()
    assert all(
        len(text) == n_chars > 0 and "</" not in text and "margin:" not in text
        for text, n_chars in rows
    )
