"""Main text of made-up pages and of the folder's pages."""

import html
import os
import re

import pytest

from hogarlens.llm import page_text

ARTICLE = "<h1>A  title &amp; more</h1>\n<p>First <b>bold</b> words of the\n article,<br>next line.</p><p>Second &lt;p&gt; one."
WANT = "A title & more\n\nFirst bold words of the article, next line.\n\nSecond <p> one."


def page(article, before="", after=""):
    return (f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>"
            f"{before}<article>{article}</article>{after}<footer>&copy; someone, all rights reserved</footer></body></html>")


def test_leaves_out_everything_around_the_article():
    before = "<div class='top ad'><div>Buy</div> many words that nobody wants to read at all today</div><script>var a='<p>x y z</p>'</script>"
    after = "<aside>See also</aside><form><p>Your mail</form><div id=comments><p>I liked this article so very much</div>"
    within = ARTICLE.replace("</h1>", "</h1><div class=cookie-notice>We use cookies</div><!-- <p>no</p> -->")
    for costs in ({}, {"article": 30.0, "div": 30.0, "p": 0.0}):
        assert page_text.main_text(page(within, before, after), costs) == WANT


def test_links_lists_and_tables_do_not_end_an_article(spark):
    # Made-up pages: links and lists occur mostly in menus, as on most sites.
    plain = page("<h1>Title</h1><p>" + "word " * 50)
    rich = page("<h1>Title</h1><p><a href=x>Link</a> first.</p><ul><li>Salt<li><a href=y>Oil</a></ul><div><p>" + "word " * 40
                + "</p></div><table><tr><td>1<td>2<tr><td>3<td>4</table><ol><li>One</li></ol><p>See <a href=z>more</a>.</p><p>End.</p>")
    frame = spark.createDataFrame([(i, "", p) for i, p in enumerate([plain] * 200 + [rich])], "page_id long, url string, html string")
    costs = page_text.tag_costs(frame)
    want = ["Title", "Link first.", "Salt", "Oil", " ".join(["word"] * 40), *"1234", "One", "See more.", "End."]
    assert page_text.main_text(rich, costs).split("\n\n") == want
    unmarked = rich.replace("<article>", "<div>").replace("</article>", "</div>").replace("<td>", " ").replace("<tr>", " ")
    text = page_text.main_text(unmarked, costs)
    assert text.startswith("Title\n\nLink first.") and text.endswith("See more.\n\nEnd.")


@pytest.mark.parametrize("part, kept", [
    ("<img class=ad src=x>", ""), ("<hr class=share>", ""), ("<p class=notice>Out", ""), ("<ul><li class=related>Out<li>In</ul>", "In"),
    ("<ul><li class=related>Out</ul>", ""), ("<div><p class=notice>Out</div>", ""), ("<div><span class=ad>Out</div>", ""),
    ("<table><tr><td class=ad>Out<td>In</table>", "In"), ("<dl><dt class=ad>Out<dd>In</dl>", "In"),
    ("<div class=ad><ul><li>Out<li>Out</ul><div>Out</div>Out</div>", ""), ("<span class=ad><span>Out</span>Out</span>", ""),
    ("<p><img alt='a hidden lake' src=x>In</p>", "In"), ("<div title='a hidden lake' data-x='class=ad'>In</div>", "In"),
    ("<div HIDDEN>Out</div>", ""), ("<div style='display: none'>Out</div>", ""), ("<div aria-hidden=true>Out</div>", "")])
def test_asides_end_where_html_ends_them(part, kept):
    want = "\n\n".join(filter(None, ["Title", "Before.", kept, "After this.", "Last."]))
    assert page_text.main_text(page(f"<h1>Title</h1><p>Before.</p>{part}<p>After this.</p><p>Last."), {}) == want


@pytest.mark.parametrize("attributes, kept", [
    ("id=discussion", True), ("id='search-methods'", True), ("id=related-work", True), ("class=section id=comments-and-discussion", True),
    ("class=discussion id=discussion", True), ("role=search", False), ("class=related-posts", False),
    ("class='search box' id=form", False), ("class='comments' id=comments", False)])
def test_ids_made_from_headings_keep_their_section(attributes, kept):
    section = f"<section {attributes}><h2>Heading of it</h2><p>Some more text.</p></section>"
    want = "Title of the text\n\n" + "Heading of it\n\nSome more text.\n\n" * kept + "Last words of it."
    for tag in ("article", "main"):
        assert page_text.main_text(f"<body><{tag}><h1>Title of the text</h1>{section}<p>Last words of it.</p></{tag}>", {}) == want
    assert page_text.main_text("<body><p>Some text.</p><article></article><div id=comments>Out</div>", {}) == "Some text."


def test_stray_end_tags_do_not_end_an_article():
    text = "<div><article><p>One.</p></div><table><tr><td>Two.</div><td>Three.</table><p>Four.</p></article></div>"
    assert page_text.main_text(text, {"p": 30.0, "td": 30.0}) == "One.\n\nTwo.\n\nThree.\n\nFour."


def test_head_without_end_tag():
    assert page_text.main_text("<head><meta charset=utf-8><title>T</title><h1>Some title</h1><p>Some more text", {}) == "Some title\n\nSome more text"


def test_rare_tags_cost_the_same_in_any_table(spark):
    # Made-up pages: one holds 600 other elements that are more frequent.
    rare = page("<p>Some text.", "<x-links>One</x-links>")
    others = page("".join(f"<y-{i}>a</y-{i}><y-{i}>b</y-{i}>" for i in range(600)))
    unmarked = "<x-links>These are five linked words</x-links><p>The text itself is longer than that."
    for pages in ([rare], [rare, others]):
        frame = spark.createDataFrame([(p,) for p in pages], "html string")
        assert page_text.main_text(unmarked, page_text.tag_costs(frame)) == "The text itself is longer than that."


def test_odd_pages(spark):
    # Made-up broken markup.
    pages = ["", None, "just text", "<p>", "<", "a < b", "<p>open <b>tags<p>two", "<div hidden>x</div>", "<!-- never closed",
             "<script>never closed", "<p>" + "long " * 50_000, page(ARTICLE), page(ARTICLE)]
    frame = spark.createDataFrame([(None if i == 3 else i, None, p, "-") for i, p in enumerate(pages)],
                                  "page_id long, url string, html string, text string")
    got = [r.text for r in page_text.extract_pages(frame.coalesce(1)).collect()]
    assert got == ["", "", "just text", "", "<", "a < b", "open tags\n\ntwo", "", "", "", " ".join(["long"] * 50_000), WANT, WANT]
    assert page_text.extract_pages(frame.where("false")).count() == 0


def test_folder_pages_keep_their_whole_article(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(os.path.join(folder, "pages.parquet")).collect()}
    for r in page_text.article_texts(spark, folder).collect():
        article = re.search(r"<article>(.*)</article>", pages[r.page_id], re.S)[1]
        blocks = (html.unescape(re.sub(r"<[^>]*>", " ", b)) for b in re.split(r"</?(?:p|h1)>", article))
        assert r.text == "\n\n".join(" ".join(b.split()) for b in blocks if b.split())
        assert r.n_chars == len(r.text)


@pytest.mark.parametrize("part, kept", [
    ("<svg/>", ""), ("<svg width=1 />", ""), ("<svg><path/><text>no</text></svg>", ""), ("<svg-icon></svg-icon>", ""),
    ("<title-bar>Bar</title-bar>", "Bar"), ("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p>", "So x=2 holds."),
    ("<select-menu>One</select-menu>", "One")])
def test_drawings_formulas_and_custom_elements_lose_no_text(part, kept):
    want = "\n\n".join(filter(None, ["Title", "Before.", kept, "After this.", "Last."]))
    assert page_text.main_text(page(f"<h1>Title</h1><p>Before.</p>{part}<p>After this.</p><p>Last."), {}) == want


@pytest.mark.parametrize("costs", [{}, {"div": 30.0, "li": 25.0, "ul": 25.0, "table": 30.0, "td": 30.0, "tr": 30.0, "p": 0.1}])
@pytest.mark.parametrize("container", ["main", "div"])
def test_pages_without_an_article_keep_headings_lists_tables_and_last_words(container, costs):
    text = ("<h1>Short heading</h1><p>" + "word " * 30 + "</p><ul><li>Two words</li><li>And three more</li></ul>"
            "<table><tr><td>Some cells</td><td>of a table</td></tr></table><p>The very end.</p>")
    found = page_text.main_text(page(text).replace("article>", f"{container}>"), costs).split("\n\n")
    assert found == ["Short heading", " ".join(["word"] * 30), "Two words", "And three more", "Some cells", "of a table", "The very end."]
