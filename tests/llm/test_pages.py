"""Operators on web pages, with invented pages."""

from __future__ import annotations

import hashlib
import re
import time

from shoplens.llm import main_text, urls, warc


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, text string")


def test_main_text_leaves_out_what_surrounds_an_article(spark):
    # An invented page.
    article = "The river rose in the night &amp; took the old bridge with it, so the village woke to the sound of water."
    html = (
        "<html><head><title>News</title><script>var a = '<p>no</p>';</script></head><body>"
        "<nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul></nav>"
        f"<article><p>{article}</p><p>{article.replace('river', 'lake')}</p></article>"
        "<footer><p><a href='/p'>Privacy</a> | <a href='/t'>Terms</a></p></footer></body></html>"
    )
    table = pages(spark, [(1, "u", html, "clash"), (2, None, None, None), (3, "u", "", None), (4, "u", "<p", None)])
    rows = {r.page_id: r for r in main_text.extract(table).collect()}
    text = article.replace("&amp;", "&")
    assert rows[1].text == text + "\n" + text.replace("river", "lake") and rows[1].n_chars == len(rows[1].text)
    assert rows[2].text == rows[3].text == "" and len(rows) == 4
    assert main_text.extract(table.limit(0)).count() == 0


def test_archives_give_back_every_page(spark):
    big = "<p>é" + "x" * 200 + "</p>"
    rows = [(5, "http://a/1", big, None), (3, "http://a/2", big, None), (4, None, "small", None), (6, "u", "small", None), (7, "u", None, None)]
    found = {r.page_id: r for r in warc.archived(spark, pages(spark, rows)).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        3: ("response", None), 5: ("revisit", 3), 4: ("response", None), 6: ("response", None), 7: ("response", None)
    }
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        assert found[page_id].payload_bytes == len(payload)
        assert found[page_id].payload_digest == hashlib.sha256(payload).hexdigest()
    assert warc.archived(spark, pages(spark, [])).count() == 0


def test_longest_rule_judges_a_url(spark):
    links = {
        "https://WWW.Example.org/es/a": ("www.example.org", "/es/a", "example.org/es/", "block"),
        "http://example.org/en/12?q": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/fr": ("example.org", "/fr", "org/", "allow"),
        "http://shop.com/de/#x": ("shop.com", "/de/", "com/de/", "block"),
        "http://shop.com?x=/fr/": ("shop.com", "", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    table = pages(spark, [(k, url, None, None) for k, url in enumerate(links)])
    for row in urls.judge(table).collect():
        host, path, rule, verdict = list(links.values())[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict in ([verdict] if verdict else ["allow", "block"])
    assert urls.judge(table.limit(0)).count() == 0


def test_a_section_keeps_its_verdict_when_its_host_grows(spark):
    # Invented hosts: the rules block /spam/ on one and allow everything on the other.
    rules = {"bad.test/spam/": "block", "good.test/": "allow"}
    section = [f"http://big.test/spam/{k}" for k in range(40)] + [f"http://big.test/news/{k}" for k in range(240)]
    named = [f"http://{host}/{part}/{k}" for host, part in (("bad.test", "spam"), ("good.test", "news")) for k in range(50)]
    unrelated = [f"http://big.test/{k % 300}x/{k}" for k in range(1500)]

    def verdicts(links):
        rows = [(k, link, None, None) for k, link in enumerate([*section, *named, *links, *links[:9]])]
        judged = urls.judge(pages(spark, rows), rules).collect()
        assert len(judged) == len(rows)
        return {r.page_id: (r.template, r.verdict) for r in judged if r.page_id < len(section)}

    alone, among_others = verdicts([]), verdicts(unrelated)
    assert alone == among_others
    assert {alone[k] for k in range(40)} == {("spam/*", "block")}
    assert {alone[k] for k in range(40, 280)} == {("news/*", "allow")}


ARTICLE = (
    "<h1>The river</h1><p>The river rose by two metres this week, and the town closed both of its bridges.</p>"
    "<p>Farmers moved their cattle to higher ground before the fields were under water again.</p>"
)


def test_articles_in_wrappers_named_after_what_is_beside_them():
    tree = main_text.trained_tree()
    whole = re.sub("<[^>]+>", "\n", ARTICLE).split("\n")
    whole = "\n".join(filter(None, whole))
    for wrapper in ("<div class='site with-sidebar'>%s</div>", "<div class='post no-comments'>%s</div>"):
        assert main_text.main_text(wrapper % ARTICLE, tree) == whole
    headline = "<article><div class='entry-header'><h1>Headline</h1></div>%s</article>"
    assert main_text.main_text(headline % ARTICLE, tree) == "Headline\n" + whole
    # Made up for the test: an advert and comments in elements whose end tags may be left out.
    beside = (
        "<p class='advert'>Buy two pairs of shoes today and pay for only one of them, in every shop and on our page."
        "<ul><li class='comment'>I live next to the bridge and it was loud all night long, but nobody was hurt."
        "<li class='comment'><div><p>Same here, said the one who lives on the other side of the bridge.</p></div></ul>"
    )
    assert main_text.main_text(f"<article>{ARTICLE}{beside}</article>", tree) == whole


def test_time_grows_with_the_length_of_broken_pages():
    # Made up for the test: quotes that stay open, and elements that are never closed.
    for part in ("<p title=\"x>word ", "<div><p>word</p>"):
        times = []
        for count in (5_000, 40_000):
            begin = time.perf_counter()
            main_text.blocks(part * count)
            times.append(time.perf_counter() - begin)
        assert times[1] < 30 * times[0]
