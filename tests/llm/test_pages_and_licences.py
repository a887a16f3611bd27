import numpy as np
import pytest

from riverbed.llm import tag_paths
from riverbed.llm.licences import calibrate, fit, scan_licences, scores, paragraph_features, train, training_set
from riverbed.llm.tag_paths import extract_pages, main_text

PAGE = """<html><head><title>t</title><style>p{a:b}</style></head><body><nav><ul><li><a href=1>Home</a><li>News</ul></nav>
<div class="cookie-notice">We use cookies, as everyone does, to make this page better.</div>
<article><h1>A  title</h1><p><b>First &amp; second,<br>with a break.<p>Third paragraph, which is longer than the others, says more.</p>
<script>var x = "<p>no</p>";</script><table><tr><td>cell one<td>cell two</table></article>
<section id=comments><p>A reader comment, quite long, with many marks: yes, no, perhaps!</p></section><footer>&copy; us</footer>"""


def test_article_text():
    assert main_text(PAGE) == "A title\n\nFirst & second, with a break.\n\nThird paragraph, which is longer than the others, says more.\n\ncell one\n\ncell two"


def test_content_without_semantic_elements():
    body = "".join(f"<p>Sentence number {k}, long enough, with commas, to count as text.</p>" for k in range(6))
    page = f"<body><div class=top><a>One</a> <a>Two</a></div><div class=text><h2>Head</h2>{body}</div><div class=low>Imprint</div></body>"
    assert main_text(page).startswith("Head\n\nSentence number 0") and "Imprint" not in main_text(page) and "One" not in main_text(page)


def test_whole_article_is_kept():
    items = "".join(f"<li>{'Long item, with marks. ' * 30}</li>" for _ in range(3))
    body = "".join(f"<p>Paragraph {k}: {'some words, ' * 20}end.</p>" for k in range(40))
    text = main_text(f"<body><article>{body}<ul>{items}</ul></article></body>")
    assert all(f"Paragraph {k}:" in text for k in range(40)) and text.count("Long item") == 90
    for outer in ("article", "div"):
        page = f"<body><div>Menu</div><{outer} class=post><h1>Title</h1><p class=lead>The lead.</p><div class=body>{body}</div></{outer}></body>"
        assert main_text(page).startswith("Title\n\nThe lead.\n\nParagraph 0")


def test_titles_that_name_side_parts():
    page = """<body class=has-sidebar><article><h1 id=search>Search</h1><section id=related-work><h2 id=navigation>Navigation</h2><p>Others wrote of it.</p></section>
    <section id=code-comments><p>On comments in code.</p></section><div class="section" id="sharing"><p>On sharing.</p></div>
    <div class="related-posts wide"><p>Read this too.</p></div><div id=share-buttons>Share</div><div class=ad>Buy.</div></article>"""
    assert main_text(page).split("\n\n") == ["Search", "Navigation", "Others wrote of it.", "On comments in code.", "On sharing."]


SENTENCES = "".join(f"<p>Sentence number {k}, long enough, with commas, to count as text.</p>" for k in range(6))


@pytest.mark.parametrize("name", [
    "article-comments", "post-comments", "user-comments", "reader-comments", "blog-comments", "wp-comments", "js-comments", "comment-body",
    "post-sidebar", "newsletter-cta", "cookie-message", "advertisement-label", "related-posts", "comments",
])
def test_side_parts_inside_an_article(name):
    side = "<p>Made-up aside, longer than all: yes, no, perhaps, and so on.</p>" * 20
    for part in (f"<div class={name}>{side}</div>", f"<div id={name}>{side}</div>"):
        assert "aside" not in main_text(f"<article><h1>T</h1>{SENTENCES}{part}</article>")


def test_comment_elements_inside_an_article():
    for part in ("<article class=comment><p>I, for one, disagree.</p></article>", "<section id=comments><p>I, for one, disagree.</p></section>"):
        text = main_text(f"<article><h1>T</h1>{SENTENCES}{part}</article>")
        assert "disagree" not in text and text.startswith("T\n\nSentence number 0") and "number 5" in text


def test_layout_names_do_not_hide_the_text():
    for name in ("has-sidebar", "with-newsletter", "sidebar-page"):
        assert "number 5" in main_text(f"<body class={name}><div class={name}><h1>T</h1>{SENTENCES}</div></body>")


def test_ratios_find_the_text_of_pages_without_article(monkeypatch):
    page = f"""<body><div class=top><h1>Site</h1><p class=in>Sign in, or register.</p></div><div class=text><h2>Head</h2>{SENTENCES}<ul><li>short item</ul></div>
    <div class=low><p class=out>Imprint, since 1999.</p></div></body>"""
    text = main_text(page)
    assert text.startswith("Head\n\nSentence number 0") and text.endswith("short item")
    monkeypatch.setattr(tag_paths, "SELECTED_SHARE", 0)
    assert "Sign in" in main_text(page)


def test_ratios_choose_among_articles():
    teasers = "".join(f"<article><h2>Other {k}</h2><p>Read on.</p></article>" for k in range(5))
    assert main_text(f"<body>{teasers}<article><h1>T</h1>{SENTENCES}</article>{teasers}</body>").startswith("T\n\nSentence")


def test_deep_pages_take_linear_memory():
    import tracemalloc

    peaks = []
    for n in (2000, 8000):
        tracemalloc.start()
        main_text("<div>x" * n)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 6 * peaks[0]


def test_empty_table_of_pages(spark):
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_odd_pages(spark):
    rows = [(1, "u", None, "a"), (2, None, "", "b"), (3, "u", "<nav>only a menu</nav>", "c"), (4, "u", "plain text", "d"), (4, "u", "<p>" * 3000 + "deep", "e"), (5, "u", "<div a='", "f")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, id string")
    found = sorted(tuple(r) for r in extract_pages(pages).select("page_id", "text", "n_chars").collect())
    assert found == [(1, "", 0), (2, "", 0), (3, "", 0), (4, "deep", 4), (4, "plain text", 10), (5, "", 0)]


def test_licence_families(make_docs, odd_rows):
    notices = {
        40: "Some text.\nReleased under the MIT License.\nMore text.",
        41: "Licensed under the Apache License, Version 2.0.\n\nLicensed under CC BY-NC 4.0.",
        42: "They released the birds under the bridge with a license to sing.",
        43: "This work is licensed under the GNU General Public License, version 3.",
    }
    docs = make_docs(odd_rows + list(notices.items()))
    found = {r.doc_id: r for r in scan_licences(docs).collect()}
    assert found[40].families == ["mit"] and found[40].n_paragraphs == 3 and found[40].n_licensed == 1
    assert found[41].families == ["apache", "creative commons"] and found[43].families == ["gpl"]
    assert all(found[i].families == [] for i in found if i not in (40, 41, 43))


MIT_TEXT = """The MIT License (MIT)

Copyright (c) 2020 Some Body

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
BSD_TEXT = """Copyright (c) 2020, Some Body

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer."""


def test_wrapped_notices(make_docs, odd_rows):
    narrow = "Some words first.\nLicensed\nunder the\nMIT\nLicense\nand more words after it"
    code = "\n".join(f"# {line}" for line in MIT_TEXT.split("\n")) + "\nimport this\n" * 50
    rows = [(40, MIT_TEXT), (41, BSD_TEXT), (42, MIT_TEXT + "\n\n" + BSD_TEXT), (43, narrow), (44, code), (45, "Licensed under the\n\nbridge\n\nMIT")]
    # Many copies, so that lines of the notices are drawn as examples too.
    rows += [(100 + k, MIT_TEXT) for k in range(40)]
    found = {r.doc_id: r for r in scan_licences(make_docs(odd_rows + rows)).collect()}
    assert {k: found[k].families for k in range(40, 46)} == {40: ["mit"], 41: ["bsd"], 42: ["bsd", "mit"], 43: ["mit"], 44: ["mit"], 45: []}
    assert [found[k].n_licensed for k in (40, 41, 42)] == [1, 1, 2]
    assert all(found[i].families == [] for i, _ in odd_rows)


def test_slices_without_any_licence(make_docs):
    # Texts of over a slice each: the first slices find nothing, the last one does.
    rows = [(k, "plain words " * 100_000) for k in range(3)] + [(9, "Released under the MIT License.")]
    found = {r.doc_id: r.families for r in scan_licences(make_docs(rows).coalesce(1)).collect()}
    assert found == {0: [], 1: [], 2: [], 9: ["mit"]}


def test_held_out_accuracy():
    ordinary = [f"plain words number {k} about the weather and the sea near town {k % 7}" for k in range(300)]
    weights = fit(*training_set(ordinary[:150], 1))
    texts, labels = training_set(ordinary[150:], 2)
    features, lines, _ = paragraph_features(texts)
    seen, chances = scores(features, lines, weights)
    assert (chances.argmax(axis=1) == labels[seen]).mean() > 0.97
    assert 0.5 <= calibrate(weights, texts, labels) <= 1
