import random
import time

import pytest

from tripyard.llm.html_text import page_text, render_pages

CASES = {
    "<title>no</title><p>One <b>two</b>\n three<p>Four<br>five": "One two three\n\nFour\nfive",
    "a<div>b</div>c<div><div>d</div></div>e": "a\nb\nc\nd\ne",
    "<ul><li>a<li>b<ol start=3><li>x<li>y</ol><li>c</ul>end": "- a\n- b\n\n  3. x\n  4. y\n- c\n\nend",
    "<table><tr><th>Name<th>Age<tr><td>Al<td>7<tr><td>Barbara<td>41</table>": "Name     Age\nAl       7\nBarbara  41",
    "<table><tr><td><p>left</p><p>more</p></td><td>right</td></tr></table>": "left\n\nmore\nright",
    "<table><tr><th>Name<th>Age<th>Note<tr><td>Al<td><td>a<br>b<tr><td>Bo<td>7<td>" + "long " * 13 + "</table>": (
        "Name  Age  Note\nAl         a\n           b\nBo    7    " + " ".join(["long"] * 12) + "\n           long"
    ),
    "<table><tr><td><nav>menu</nav><td>x<tr><td>y<td>z</table>": "menu\nx\ny\nz",
    "<td>lone</td><td>cells</td>": "lone  cells",
    "<p hidden>x</p><div style='display: none'>x<p>x</div><script>'<p>x</p>'</script><template>x</template>shown": "shown",
    "<pre>  a\n    b\n</pre>c": "  a\n    b\n\nc",
    "<dl><dt>term<dd>meaning<dt>next<dd>other</dl>": "term\n  meaning\nnext\n  other",
    "&lt;b&gt; &amp; caf&eacute; &#128512;": "<b> & café 😀",
    "</div></p>a</ul>b<": "ab<",
    "<!-- no --><p>a</p><!-- <p>no</p> -->": "a",
    "<blockquote>q<p>r</blockquote>s": "  q\n\n  r\n\ns",
    "a<svg><title>no</title><desc>no</desc><defs><text>no</text></defs><g>no<text>Jan</text><text>Feb <tspan>7</tspan></text></g></svg>b": (
        "a\nJan\nFeb 7\nb"
    ),
    "<svg><path d='M0'/><p>after": "after",
    "Size<select><option>S<option selected>M<option>L</select>now": "Size M now",
    "<select><option disabled>Pick<option>one<option>two</select>": "one",
    "<select><option selected hidden>Choose<option>one</select>": "Choose",
    "a<select multiple><optgroup label=Fruit><option>fig<option label=plum>x</select>b": "a\nFruit\nfig\nplum\nb",
    "<select size=2><option>x<option>y</select>": "x\ny",
    "<div style='visibility:hidden'>x<p style='visibility: visible'>seen <i>too</i></p>x</div>": "seen too",
    "<div style='display:none'>x<p style='visibility: visible'>x</p></div><p style='visibility:hidden'>x<select><option>x</select>": "",
    "<details>x<summary>More</summary>x<p>x<summary>x</summary></details><details open><summary>Less</summary>b</details>": "More\nLess\nb",
    "<dialog>x<p>x</dialog><dialog open>asked</dialog>": "asked",
    "<table><tr><th colspan=2>Name<th>Age<tr><td>Al<td>Bo<td>7</table>": "Name    Age\nAl  Bo  7",
    "<table><tr><td rowspan=2>both<td>a<td>b<tr><td>c<td>d<tr><td>e<td>f<td>g</table>": "both  a  b\n      c  d\ne     f  g",
    "<table><tr><td colspan=999999>A wide title<tr><td>a<td>b<tr><td rowspan=0 colspan=x>c<td>d</table>": "A wide title\na  b\nc  d",
    None: "",
    "": "",
}


@pytest.mark.parametrize("page", CASES)
def test_layout(page):
    assert page_text(page) == CASES[page]


def test_no_visible_word_is_lost_or_repeated():
    """Random nesting, also wrong: every word outside hidden elements appears once, in order
    within its line."""
    rng = random.Random(4)
    tags = ["div", "p", "b", "ul", "li", "ol", "table", "tr", "td", "th", "dd", "dt", "dl", "pre", "span", "blockquote", "caption", "tbody"]
    tags += ["svg><text", "select multiple><option"]
    for _ in range(3000):
        parts, words = [], []
        for _ in range(rng.randrange(30)):
            kind = rng.random()
            if kind < 0.4:
                parts.append(f"<{rng.choice(tags)}>")
            elif kind < 0.65:
                parts.append(f"</{rng.choice(tags).split('>')[0].split()[0]}>")
            else:
                words.append(f"w{len(words)}")
                parts.append(f" {words[-1]} ")
        text = page_text("".join(parts))
        assert sorted(w for w in text.split() if w[0] == "w") == sorted(words), "".join(parts)


def test_deep_lists_and_wide_spans_take_little_time():
    begin = time.process_time()
    text = page_text("".join(f"<ul><li>w{k}" for k in range(5000)))
    assert [line.split()[-1] for line in text.split("\n") if line] == [f"w{k}" for k in range(5000)]
    assert len(text) < 100 * 5000
    rows = "<tr>" + "<td colspan=1000 rowspan=1000>a" * 3
    assert page_text(f"<table>{rows * 700}</table>").split() == ["a"] * 2100
    assert time.process_time() - begin < 5


def test_deep_nesting_and_table(spark):
    assert page_text("<div>" * 20_000 + "deep") == "deep"
    rows = [(1, "x", "<p>a"), (2, "y", None)]
    got = render_pages(spark.createDataFrame(rows, "page_id long, text string, html string")).collect()
    assert [(r["row"]["page_id"], r["row"]["text"], r["text"]) for r in got] == [(1, "x", "a"), (2, "y", "")]
    assert render_pages(spark.createDataFrame([], "page_id long, html string")).count() == 0
