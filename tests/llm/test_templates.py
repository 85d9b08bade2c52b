"""Tests for main text extraction from synthetic HTML pages, some deliberately malformed."""

import random

from lintel.llm.templates import extract_main_text
from lintel.runtime import small_table
from tests.llm.corpora import generate_words
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING, text STRING, host STRING"


def assert_extracted(spark, cases: list[tuple]) -> None:
    """Check the extracted main text for each (page_id, url, html, expected_text) case."""
    pages_df = small_table(
        spark, [(*case[:3], "extra", "extra") for case in cases], PAGE_SCHEMA
    )
    assert_same_rows(
        extract_main_text(pages_df), [(*case[:2], case[3]) for case in cases]
    )


def test_infers_template_without_semantic_tags_or_class_names(spark):
    rng, cases = random.Random(14), []

    def make_line(n_words: int) -> str:
        return " ".join(generate_words(rng, n_words))

    shared_article = [make_line(4), make_line(30), make_line(30)]
    for n in range(30):
        # A third of the pages contain the same article, some share a line, and one is very short.
        title, *body = (
            shared_article
            if n % 3 == 0
            else [make_line(4), *(make_line(40) for _ in range(1 + n % 4))]
        )
        body = (
            ["Brief."]
            if n == 1
            else body + ["A line that many articles have."] * (n % 2)
        )
        advert = f"<div class='k'>{make_line(12)}</div>"
        replies = (
            f"<div class='u'><h4>{make_line(2)}</h4><p>{make_line(45)}</div>"
            for _ in range(n % 7)
        )
        html = (
            f"<div class='t'>Welcome to the site</div>{advert * (n % 2)}"
            f"<div class='m'><h1>{title}</h1><p>{'<p>'.join(body)}<p>Sign up for our letter.</p>"
            f"<div class='s'>Tell a friend</div></div>{advert * (1 - n % 2)}"
            f"<div class='c'>{''.join(replies)}</div><div class='z'>{'Small print. ' * 200}</div>"
        )
        cases.append(
            (n, f"https://Site.example:80/{n}", html, "\n".join([title, *body]))
        )
    mirror_html = "<article><h1>Same</h1><p>On every page.</p></article>"
    cases += [
        (n, "http://mirror.example/", mirror_html, "Same\nOn every page.")
        for n in range(40, 50)
    ]
    assert_extracted(spark, cases)


def test_extracts_text_from_pages_without_template(spark):
    html_with_boilerplate = """<!DOCTYPE html><title>Tab</title><script>var t = "</p>";</script>
        <style>p {}</style>
        <header><h1>Site</h1></header><nav><a href="/?a>b">Home</a></nav><!-- <p>hidden</p> -->
        <div class="cookie-notice">We use cookies and say so at great length.</div>
        <div class="page has-sidebar"><article><header><h1>A &amp; B</h1></header>
        <p>One <b>bo</b>ld,\n  <a href="x">linked</a> &#233;&lt;p&gt;<br>Two <button>Like</button>
        <div class="ad">Buy</div><ul><li>1 < 2<li>3</ul><form><label>Mail</label></form>
        <section id="comments"><p>First!</p></section></article><aside>More</aside></div>
        <footer>&copy; Site</footer>"""
    expected_by_html = {
        html_with_boilerplate: "A & B\nOne bold, linked é<p>\nTwo\n1 < 2\n3",
        None: "",
        "": "",
        "just text": "just text",
        "<div class='page-with-sidebar'><article class='post comments-open'><p>Story": "Story",
        "<p>Story</p><div class='sidebar-with-links'><p>Much longer than that</div>": "Story",
        "<nav>Only a menu</nav>": "",
        "<h1>Top</h1><div><p>The whole story.</div><div>x</div>": "Top\nThe whole story.",
        "<form><main><p>Inside</p></main></form>": "Inside",
        f"</div><p>Cut &#{'9' * 5000}; off<a href='": "Cut � off",
        "<div>" * 20_000 + "Deep": "Deep",
        "<article>" + "<p>Again</p>" * 30_000: "\n".join(["Again"] * 30_000),
    }
    cases = [
        (n, f"http://host{n}.example", *case)
        for n, case in enumerate(expected_by_html.items())
    ]
    cases += 2 * [
        (None, None, "<p>Nowhere", "Nowhere"),
        (0, "no host", "<p>Twice", "Twice"),
    ]
    assert_extracted(spark, cases)
