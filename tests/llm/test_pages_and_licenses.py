"""Main texts, address verdicts and license wording on small pages and texts made up for the tests."""

import random
import re
import time

import pytest

from transitlake.llm.licenses import TEMPLATES, Template, find_licenses, license_places
from transitlake.llm.page_text import Page, main_text
from transitlake.llm.urls import declared_aliases, judge, page_key, targets_of

ARTICLE = "This is a long enough paragraph of the article, with words that go on for a while."


def page(body, comments=""):
    return (
        f"<html><head><title>no</title><style>p{{}}</style></head><body><header>Site</header><nav><a href=/>Menu</a></nav>"
        f"<div class='content c12'><h1>Title &amp; more</h1>{body}<form>Name</form></div>"
        f"<div class='reader'>{comments}</div><div class='cookie-notice'>We use</div><footer>&copy; us</footer></body></html>"
    )


def test_pages_of_a_host_agree_on_the_container(spark):
    rows = [(i, f"https://a.example/{i}", page(f"<p>{ARTICLE}</p><p>Second\n  <b>part</b>.")) for i in range(3)]
    rows += [
        (3, "http://A.example/x", page("<p>Short.<br><p>End", f"<p>{ARTICLE * 3}</p>")), (4, "https://a.example/4", None), (5, None, ""),
        (6, "https://b.example/", "plain &lt;text&gt;"), (7, "https://a.example/7", f"<main><p>{ARTICLE}</main>"),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in main_text(df).collect()}
    assert got[0] == f"Title & more\n{ARTICLE}\nSecond part ."[:-2] + "."
    assert got[3] == "Title & more\nShort.\nEnd"
    assert got[4] == got[5] == "" and got[6] == "plain <text>" and got[7] == ARTICLE
    assert main_text(df.where("false")).count() == 0


def test_titles_leads_and_tables_around_the_longest_part_are_kept(spark):
    body, lead = f"<div class='body'><p>{ARTICLE}</p></div>", "<h1>Title</h1><p>Lead</p>"
    links = "<div class='more'><a href='/1'>Another article of this site</a></div>"
    table = f"<table><caption>Sizes</caption><tr><th>Name<td>{ARTICLE}</table>"
    pages = {
        f"<body><article>{lead}{body}</article><p>Beside</p></body>": f"Title\nLead\n{ARTICLE}",
        f"<body><div class='post'>{lead}{body}</div>{links}</body>": f"Title\nLead\n{ARTICLE}",
        f"<body>{lead}{body}</body>": f"Title\nLead\n{ARTICLE}",
        f"<main><h1>Title</h1><article><p>Lead</p>{body}</article></main>": f"Title\nLead\n{ARTICLE}",
        f"<body><article><h1>Title</h1>{table}</article></body>": f"Title\nSizes\nName\n{ARTICLE}",
        f"<body><div class='all'>{links}{body}</div></body>": ARTICLE,
    }
    df = spark.createDataFrame([(i, f"https://{i}.example/", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in main_text(df).collect()} == dict(enumerate(pages.values()))


def test_only_parts_that_are_no_article_text_are_left_out():
    def text(body):
        page = Page(f"<body><article><h1>Title</h1><p>{ARTICLE}</p>{body}</article></body>")
        return page.text_in(page.best_container()).removeprefix(f"Title\n{ARTICLE}").strip()

    assert text("<h2 id='related-work' class='notice'>Related work</h2><section id='social-policy'><p>Text</p></section>") == "Related work\nText"
    assert text("<div id='comments'>Me too</div><section id='related-posts'>More</section><div class='share-bar'>Share</div>") == ""
    assert text("<p>One <svg><title>icon</title></svg>line<button>Copy</button>, <script>x</script>whole.</p>") == "One line, whole."
    assert text("<p>Left <svg><path/>open</p><p>Next<template/> one</p>") == "Left\nNext one"


def test_unclosed_elements_take_no_longer_than_their_number():
    page = Page("<div class='a'>x" * 100_000 + f"<p>{ARTICLE}" + "</span></section>" * 100_000)
    assert page.text_in(page.best_container()).endswith(ARTICLE)


def test_verdicts_follow_aliases_unless_allowed(spark):
    link, refresh = "<link rel='canonical' href='{}'>", '<meta http-equiv="refresh" content="0; url={}">'
    rows = [
        ("https://bad.example/ads/1", ""), ("http://mirror.test/a?utm_source=x", link.format("https://hop.test/b")),
        ("https://hop.test/b/", refresh.format("http://bad.example/ads/1#top")), ("https://good.example/ok", link.format("https://bad.example/ads/2")),
        ("https://third.test/", link.format("https://bad.example/ads/2")), ("https://sub.bad.example/adsense", None), ("https://bad.example/news", ""),
        ("https://bad.example/ads/fine/1", ""), (None, ""), ("no-scheme", ""), ("https://notbad.example/ads/", ""), ("https://bad.example/ads/1", ""),
    ]
    pages = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(rows)], "page_id long, url string, html string, rule string")
    rules = spark.createDataFrame(
        [("bad.example", "/ads", "block"), ("bad.example", "/ads/fine", "allow"), ("good.example", "/", "allow")], "host string, path string, verdict string")
    got = {r["page_id"]: (r["verdict"], r["rule"], r["host"]) for r in judge(pages, rules, declared_aliases(pages)).collect()}
    blocked = {i for i, v in got.items() if v[0] == "block"}
    assert len(got) == len(rows) and blocked == {0, 1, 2, 5, 11}
    assert got[0][1] == "bad.example/ads" and got[7][1] == "bad.example/ads/fine" and got[1][1] is None
    assert got[8] == ("allow", None, "") and got[9] == ("allow", None, "")
    empty = pages.where("false")
    assert judge(empty, rules, declared_aliases(empty)).count() == 0


def test_relative_and_encoded_targets_are_whole_addresses(spark):
    link, refresh = "<link href={} rel=canonical>", "<meta content='0; url={}' http-equiv=refresh>"
    cases = [
        (link.format('"/a?x=1&amp;y=2"'), "https://a.test/a?x=1&y=2"), (link.format("//b.test/c"), "https://b.test/c"),
        (refresh.format("../de/1"), "https://a.test/de/1"), ("<base href='/deep/er/'>" + link.format("page"), "https://a.test/deep/er/page"),
        (link.format("'mailto:x'"), None), (link.format("'http://[bad/'"), None),
    ]
    pages = spark.createDataFrame([(f"https://a.test/en/{i}", html) for i, (html, _) in enumerate(cases)], "url string, html string")
    got = {r["from_url"]: r["to_url"] for r in declared_aliases(pages).collect()}
    assert got == {f"https://a.test/en/{i}": to for i, (_, to) in enumerate(cases) if to}
    rules = spark.createDataFrame([("b.test", "/c", "block")], "host string, path string, verdict string")
    blocked = judge(pages, rules, declared_aliases(pages)).where("verdict = 'block'")
    assert [r["url"] for r in blocked.collect()] == ["https://a.test/en/1"]


def test_spellings_of_an_address_share_a_key(spark):
    urls = ["http://A.test/x/?utm_source=f#top", "https://a.test/x", "https://a.test/x?ref=1&utm_medium=b", "https://a.test/x?page=2"]
    keys = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(page_key("u")).collect()]
    assert keys == ["a.test/x"] * 3 + ["a.test/x?page=2"]


def test_license_templates_and_phrases(spark):
    texts = {
        0: "Released under the MIT License.", 1: "licensed under the apache license, 2.0", 2: "Licensed under the Apache License, Version 1.1",
        3: "the MIT-license mit license MIT License", 4: None, 5: "", 6: "Licensed under CC BY-NC 4.0. Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        7: "emit license", 8: "licensed under the terms of the GNU General Public License, either version 3 of the License, or (at your option) any later version",
        9: "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and files to deal in the Software without restriction",
    }
    df = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, places int")
    got = {r["doc_id"]: (r["n_words"], [tuple(p) for p in r["places"]]) for r in license_places(df).collect()}
    assert got[0] == (5, [("phrase", "mit", 3, 5), ("template", "mit-notice", 0, 5)])
    assert got[1][1] == [("phrase", "apache", 3, 5), ("template", "apache-2.0", 0, 7)]
    assert got[2][1] == [("phrase", "apache", 3, 5)]
    assert got[3] == (7, [("phrase", "mit", 1, 3), ("phrase", "mit", 3, 5), ("phrase", "mit", 5, 7)])
    assert got[4] == got[5] == (0, []) and got[7] == (2, [])
    assert [p[1:] for p in got[6][1]] == [("cc-by-nc-4.0", 0, 7), ("cc-by-nc-4.0", 7, 18)]
    assert ("template", "gpl-3.0", 0, 23) in got[8][1]
    assert got[9][1] == []  # the conditions and the disclaimer are missing
    assert license_places(df.where("false")).count() == 0


def test_every_template_accepts_its_mandatory_wording():
    for label, notices in TEMPLATES.items():
        for markup in notices:
            text, depth = "", 0
            for c in markup:
                depth += (c == "[") - (c == "]")
                text += c if depth == 0 and c != "]" else " "
            text = " ".join(w for w in text.split() if not w.startswith("{"))
            assert ("template", label) in {p[:2] for p in find_licenses(text)[1]}, markup


def wording(markup, fill="it"):
    """The markup's text without its optional parts, and with one word in each replaceable region."""
    while "[" in markup:
        markup = re.sub(r"\[[^\[\]]*\]", " ", markup)
    return re.sub(r"\{\d+\}", fill, markup)


def labels_of(text):
    return {label for kind, label, _, _ in find_licenses(text)[1] if kind == "template"}


def test_licenses_that_only_begin_alike_are_told_apart():
    mit = wording(TEMPLATES["mit-notice"][1])
    assert labels_of(mit) == {"mit-notice"}
    assert labels_of(mit.replace("THE it IS PROVIDED", "The Software shall be used for Good, not Evil. THE it IS PROVIDED")) == set()
    for label in ("bsd-2-clause", "bsd-3-clause", "bsd-4-clause"):
        bsd = wording(TEMPLATES[label][0])
        assert labels_of(f"Copyright. {bsd} More text.") == {label}
        assert labels_of(bsd.replace("THIS SOFTWARE IS PROVIDED", "Products may not be called Apache. THIS SOFTWARE IS PROVIDED")) == set()
    assert labels_of("licensed under Creative Commons 4.0") == set()


def test_denied_licenses_do_not_count():
    for text in ("This is not released under the MIT License", "It must not be licensed under the MIT License", "never licensed under the MIT License"):
        assert [p[:2] for p in find_licenses(text)[1]] == [("phrase", "mit")]


def test_gnu_licenses_are_told_apart():
    notice = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published by" \
             " the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    for name, version, label in (("General Public", "3", "gpl-3.0"), ("General Public", "2", "gpl-2.0"), ("Lesser General Public", "2.1", "lgpl-2.1"),
                                 ("Lesser General Public", "3", "lgpl-3.0"), ("Affero General Public", "3", "agpl-3.0")):
        assert labels_of(notice.format(name, version)) == {label}


def accepted(markup, words):
    """Every word sequence length that the template takes from the start, by trying all its choices in turn."""
    if not markup:
        return {0}
    head, rest = markup[0], markup[1:]
    if isinstance(head, list):  # optional alternatives
        return accepted(rest, words) | {n for option in head for n in accepted([*option, *rest], words)}
    if isinstance(head, int):  # up to so many words of any kind
        return {k + n for k in range(min(head, len(words)) + 1) for n in accepted(rest, words[k:])}
    return {1 + n for n in accepted(rest, words[1:])} if words[:1] == [head] else set()


@pytest.mark.parametrize("markup,parts", [
    ("a [b | c d] {2} e", ["a", [["b"], ["c", "d"]], 2, "e"]),
    ("a {1} [b] a [c]", ["a", 1, [["b"]], "a", [["c"]]]),
    ("b [a [c | d] | e] b", ["b", [["a", [["c"], ["d"]]], ["e"]], "b"]),
])
def test_templates_match_like_trying_every_choice(markup, parts):
    template, rng = Template(markup), random.Random(5)
    for _ in range(3000):
        words = [rng.choice("abcde") for _ in range(rng.randrange(1, 8))]
        assert template.match([w.encode() for w in words], 0) == max(accepted(parts, words), default=0), words


def test_long_repeated_inputs_take_linear_time():
    began = time.monotonic()
    assert len(find_licenses("mit license " * 200_000)[1]) == 200_000
    for html in ("<link " * 200_000, "<link rel='" * 200_000, "<link " + "a" * 500_000 + ">", "<meta" + " " * 500_000 + ">"):
        assert targets_of("https://a.test/", html) == []
    assert time.monotonic() - began < 20
