"""Main text of pages and toxicity severity on made-up rows."""

import math

import pytest
from pyspark.sql import functions as F

from voltext.llm import toxicity
from voltext.llm.site_style_tree import extract_main_text, main_text, node_importance

PAGE = """<html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li>Menu</li></ul></nav><div class="cookie-notice">We use cookies</div><div class="ad">Buy</div>
{body}<aside>Side</aside><form>Search</form><div id="comments"><p>First!</p></div><footer>&copy; x</footer></body></html>"""


def test_pages(spark):
    article = "<article><h1>Title &amp; more</h1><p><b>One\n  two<br>three<p>Four</p></article>"
    plain = "<div><p>Welcome to the site</p></div><section><p>Story {} is new</p></section>"
    rows = [(1, "http://a.example/x", PAGE.format(body=article)), (2, None, None), (3, "http://a.example/y", ""), (4, "x", "<p>cut off &am")]
    rows += [(100 + i, f"https://B.example/{i}", PAGE.format(body=plain.format(i))) for i in range(40)]
    found = {row.page_id: row for row in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text == "Title & more\n\nOne two three\n\nFour"
    assert (found[2].text, found[3].text, found[2].n_chars) == ("", "", 0)
    assert found[4].text == "cut off &am"
    # The greeting is the same on every page of the site and goes; the stories stay.
    assert all(found[100 + i].text == f"Story {i} is new" for i in range(40))


def test_copied_articles_stay(spark):
    """A site full of copies of one made-up article keeps it, and its other articles."""
    def page(i):
        return "<div>Welcome</div><section>" + "".join(f"<p>Part {part} of story {i}</p>" for part in range(3)) + "</section>"

    stories = [0] * 400 + list(range(1, 41))
    rows = [(i, f"http://a.example/{i}", page(story)) for i, story in enumerate(stories)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(row.text == "\n\n".join(f"Part {part} of story {stories[row.page_id]}" for part in range(3)) for row in found)


def test_importance_equals_a_plain_count(spark):
    """Layouts, branch texts and leaf texts of made-up pages, counted by hand."""
    def page(i):
        links = "".join(f"<li>{name}</li>" for name in ("Home", "News", "Shop"))
        return f"<div class='box-{i}'><ul>{links}</ul></div><section>" + f"<p>Story {i}</p>" * (1 + i % 2) + "</section>"

    def entropy(shown):
        n = len(shown) + 2
        return 1 - sum(math.log(shown.count(one)) for one in shown) / (n * math.log(n))

    pages = list(range(12))
    stories = [i for i in pages for _ in range(1 + i % 2)]
    same = entropy([0] * 12)
    expected = {
        "/div.box-0": same,
        "/div.box-0/ul": same,
        "/div.box-0/ul/li": entropy(["Home", "News", "Shop"] * 12),
        "/section": (entropy(pages) + entropy([i % 2 for i in pages])) / 2,
        "/section/p": entropy(stories),
    }
    # Page 3 comes five times and counts once.
    rows = [(i, "a", page(i)) for i in pages] + [(100 + i, "a", page(3)) for i in range(4)]
    found = node_importance(spark.createDataFrame(rows, "page_id long, host string, html string")).collect()
    assert {row.path: row.importance for row in found} == pytest.approx(expected)


def test_a_menu_without_a_name_goes_as_a_branch(spark):
    """Its five links differ from each other, but the branch is the same everywhere."""
    menu = "<div><ul>" + "".join(f"<li>Part {i} of the site</li>" for i in range(5)) + "</ul></div>"
    rows = [(i, f"http://small.example/{i}", f"{menu}<section><p>Story {i}</p></section>") for i in range(15)]
    rows += [(100 + i, f"http://tiny.example/{i}", f"<div>Hello</div><p>Story {i}</p>") for i in range(2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumns({"host": F.lit(1), "path": F.lit("x")})
    found = {row.page_id: row.text for row in extract_main_text(pages).collect()}
    assert all(found[i] == f"Story {i}" for i in range(15))
    assert found[100] == "Hello\n\nStory 0"  # two pages prove nothing
    assert extract_main_text(pages.where("false")).count() == 0


def test_icons_and_custom_elements_end_where_they_end():
    for silent in ("<svg/>", "<svg class='a>b' />", '<svg viewBox="0 0 1 1"><path d="M0"/></svg>', "<script>'</p>'</script>"):
        assert main_text(f"<p>One {silent} two</p><p>Three</p>", set()) == "One two\n\nThree"
    assert main_text("<select-box>One</select-box> two<button-bar/> three", set()) == "One two three"


def test_many_unclosed_elements():
    assert main_text("<div>" * 20_000 + "<p>Deep" + "</div>" * 20_000 + "<p>End", {"x"}) == "Deep\n\nEnd"


def test_stray_apostrophes_swallow_nothing():
    assert main_text("<p title=it's>One</p><p title='a>b'>Two</p><p>It's three</p>", set()) == "One\n\nTwo\n\nIt's three"


def test_reader_comments_go_however_long_they_are():
    long = "<p>I say more than the story does.</p>" * 9
    story = "<article><h1>Story</h1><p>Short.</p>{}</article>{}"
    named = [f'<div class="comment-list">{long}</div>', f'<section id="comments"><article>{long}</article></section>']
    for comments in (f"<article>{long}</article>", *named):
        assert main_text(story.format(comments, ""), set()) == "Story\n\nShort."
    for comments in named:
        assert main_text(story.format("", comments), set()) == "Story\n\nShort."
    assert main_text(f'<div class="comments-open"><h1>Site</h1><article>{long}</article></div>', set()).count("I say") == 9


def test_layout_wrappers_are_no_furniture():
    side = '<div class="sidebar">Side</div>'
    for wrapper in ('div class="content-sidebar-wrap"', 'div class="layout has-sidebar"', "form"):
        for body in ("<article><p>The story</p></article>", "<main><p>The story</p></main>", "<p>The story</p>"):
            assert main_text(f"<{wrapper}>{body}{side}</{wrapper.split()[0]}>", set()) == "The story"
    comments = '<div class="comments"><article>First!</article></div>'
    assert main_text(f"<article><p>The story</p>{comments}</article>", set()) == "The story"


def test_teasers_do_not_replace_the_text():
    teasers = "<article>More</article><article>News</article>"
    assert main_text(f"<div><p>A long story in a plain element</p></div>{teasers}", set()).startswith("A long story")


def test_toxicity(spark, documents):
    # "grumbol" and "fnarg" stand in for insults.
    rows = [(i, f"plain words number {i % 7} here" + (" you grumbol fnarg" if i % 4 == 0 else "")) for i in range(200)]
    rows += [(300, None), (301, ""), (302, "what a GRUMBOL, fnarg!"), (303, "nice text"), (None, "words here")]
    docs = documents(rows)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(150)] + [(None, 0, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    found = {row.doc_id: row for row in toxicity.severity(docs, labels).collect()}
    assert len(found) == len(rows)
    assert all(found[i].toxic == (i % 4 == 0) for i in range(200))
    assert found[302].toxic and found[302].severity > 0.5 > 5 * found[303].severity and not found[300].toxic
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 51
    assert toxicity.severity(docs, labels.where("false")).where("toxic").count() == 0
