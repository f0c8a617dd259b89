"""Main text of made-up web pages: site templates go, articles stay whole."""

import pytest

from hexgap.llm.pages import extract_text, main_text, parse
from tests.llm.helpers import prose

SCHEMA = "page_id long, url string, html string, text int, key string"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain  text &amp; more&nbsp;&lt;b&gt;", "plain text & more <b>"),
        ("<p>one<b>two</b> three<br>four<p>five</P >six", "onetwo three four five six"),
        ("<title>T</title><style>p{}</style><script>var a='</p><p>x';</script >kept<script>cut off", "kept"),
        ("a<!-- <p>no --> b <!DOCTYPE x> c < d <", "a b c < d <"),
        ("<nav>menu<ul><li>x</nav><article><header><h1>Head</h1></header>body<footer>by</footer></article><header>top</header>", "Head body"),
        ('<div class="page sidebar"><main>text</main>also</div><div id=comments><article>me too</article></div>', "text also"),
        ("<div class='side-ad big'>buy</div><p class=advice>lead<p class=ad>buy<p>more<span aria-hidden=true>*</span>", "lead more"),
        ("<ul><li>1<li>2<ul><li>3</ul><li>4</ul><table><tr><td>5<td>6<tr><th>7</table>", "1 2 3 4 5 6 7"),
        ('<a title="x > y" href=it\'s>link</a><a title="open>end', "linkend"),
        ("<form>name<input value=a></form><select><option>1</select><textarea><p>x</textarea>ok</div></b>", "ok"),
        ("<div>" * 3000 + "deep", "deep"),
    ],
)
def test_text_of_a_page(html, text):
    assert main_text(html, set()) == text


def test_elements_end_where_browsers_end_them():
    page = parse("<div><p>a<b>b<p>c</div>d")
    texts = {(e.tag, "".join(page.pieces[e.start : e.end]).replace(" ", "")) for e in page.elements}
    assert texts == {("p", "ab"), ("b", "b"), ("p", "c"), ("div", "abc")}


def site(i, host, article, box):
    words = " ".join(prose(i, 30)) if article is None else article
    return i, f"https://user@{host}:80/p/{i}", f"<div>{box}<em>now</em></div><section><p>{words}</p><p>stock line</p></section>", i, "x"


def test_templates_are_deleted(spark):
    copied = " ".join(prose(999, 40))
    rows = [site(i, "A.example", None if i % 2 else copied, "Read our offers") for i in range(12)]  # half of them copies of one article
    rows += [site(20 + i, "b.example", None, "Read our offers") for i in range(2)]  # too few pages to tell
    rows += [site(40, "c.example", "same page", "A box")] * 6
    rows += [(50, None, rows[0][2], 0, "x"), (None, "https://a.example/odd", None, None, None), (51, "no address", "", 1, "x")]
    found = extract_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows) and found[0].asDict().keys() == {"page_id", "url", "text", "key"}
    texts = {r.page_id: r.text for r in found}
    for i in range(12):
        assert texts[i] == (" ".join(prose(i, 30)) if i % 2 else copied) + " stock line"
    assert texts[20] == f"Read our offersnow {' '.join(prose(20, 30))} stock line"
    assert [r.text for r in found if r.page_id == 40] == ["A boxnow same page stock line"] * 6
    assert texts[50].startswith("Read our offersnow") and texts[None] == texts[51] == ""


def test_no_pages(spark):
    assert extract_text(spark.createDataFrame([], SCHEMA)).count() == 0
