"""Licence notices and page texts on small inputs made up for these tests."""

from __future__ import annotations

import html
import random
import re

import numpy as np

from threadlens.llm import html_text, licenses
from threadlens.llm.common import table


def test_notices_with_their_differences(spark):
    mit = licenses.TEMPLATES["MIT text"]
    docs = spark.createDataFrame([
        (1, "Prose.\nReleased under the MIT License.\nLicensed under CC BY-SA 4.0.\nMore prose."),
        (2, "\n".join(re.findall(r".{1,70}(?:\s|$)", mit.replace("the Software", "this Software", 1)))),
        (3, "Licensed under the Apache License, Version 1.1."), (4, None), (5, ""),
        (6, "The MIT team released a report under the usual terms of the License."),
        (7, "y " * 50_000 + "released under the mit license")], "doc_id long, text string")
    found = {(r.doc_id, r.first_line): r for r in licenses.license_notices(docs).collect()}
    assert {k: r.license for k, r in found.items()} == {
        (1, 1): "MIT", (1, 2): "CC-BY-SA-4.0", (2, 0): "MIT text", (7, 0): "MIT"}
    assert found[1, 1].differences == [] and sorted(found[2, 0].differences) == ["+this", "-the"]


# The usual layout of two licence texts; the holders are made up.
MIT_FILE = """MIT License

Copyright (c) 2020 Ann Example

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY."""
BSD_FILE = """Copyright (c) 2020, Bob Example

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""


def test_usual_licence_files(spark):
    docs = spark.createDataFrame([(1, MIT_FILE), (2, BSD_FILE), (3, " ".join(BSD_FILE.split())),
                                  (4, f"{MIT_FILE}\n\n{BSD_FILE}\n{MIT_FILE}")], "doc_id long, text string")
    found = sorted((r.doc_id, r.first_line, r.last_line, r.license, len(r.differences))
                   for r in licenses.license_notices(docs).collect())
    assert found == [(1, 4, 12, "MIT text", 0), (2, 2, 10, "BSD-2-Clause", 0), (3, 0, 0, "BSD-2-Clause", 0),
                     (4, 4, 12, "MIT text", 0), (4, 19, 27, "BSD-2-Clause", 0), (4, 32, 40, "MIT text", 0)]


def test_variants_are_told_apart(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
           "License as published by the Free Software Foundation; either version {} of the License, or (at your option) any "
           "later version.")
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    third = ("\n\n3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or\n"
             "promote products derived from this software without specific prior written permission.")
    texts = {gnu.format("General", 2): "GPL-2.0 notice", gnu.format("General", 3): "GPL-3.0 notice",
             gnu.format("Lesser General", 3): "LGPL-3.0 notice", gnu.format("Lesser General", "2.1"): "LGPL-2.1 notice",
             gnu.format("Affero General", 3): "AGPL-3.0 notice", gnu.format("General", 7): None,
             gnu.format("Library General", 2): None, cc.format(""): "CC-BY-4.0 text", cc.format("-ShareAlike"): "CC-BY-SA-4.0 text",
             cc.format("-NonCommercial"): "CC-BY-NC-4.0 text", cc.format("-NonCommercial-ShareAlike"): "CC-BY-NC-SA-4.0 text",
             BSD_FILE + third: "BSD-3-Clause", "It is licensed under the Apache License, Version 2.0.": "Apache-2.0",
             "It is not licensed under the Apache License, Version 2.0.": None,
             "It is no longer released under the MIT License.": None}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for r in licenses.license_notices(docs).collect():
        found.setdefault(r.doc_id, []).append(r.license)
    assert found == {i: [name] for i, name in enumerate(texts.values()) if name}


def test_notices_next_to_each_other(spark):
    gpl = licenses.TEMPLATES["GPL-3.0 notice"]
    short = ["Licensed under CC BY 4.0.", "Released under the MIT License.", "Licensed under CC BY-SA 4.0."]
    docs = spark.createDataFrame([
        (1, "\n".join([short[0], *re.findall(r".{1,70}(?:\s|$)", gpl), short[1]])), (2, " ".join([*short, gpl])),
        (3, " ".join(short * 300))], "doc_id long, text string")
    found = {}
    for r in sorted(licenses.license_notices(docs).collect(), key=lambda r: (r.doc_id, r.first_line, r.license)):
        found.setdefault(r.doc_id, []).append(r.license)
    assert found == {1: ["CC-BY-4.0", "GPL-3.0 notice", "MIT"], 2: ["CC-BY-4.0", "CC-BY-SA-4.0", "GPL-3.0 notice", "MIT"],
                     3: ["CC-BY-4.0"] * 300 + ["CC-BY-SA-4.0"] * 300 + ["MIT"] * 300}


def test_every_license_line_is_found(spark, sf001):
    docs = table(spark, sf001, "documents")
    lines = sum(line in licenses.TEMPLATES.values() for r in docs.collect() for line in (r.text or "").split("\n"))
    assert licenses.document_licenses(spark, sf001).count() == lines


def plain_article(page):
    """Text of the article element of the given pages, block by block."""
    body = page[page.index("<article>"):page.index("</article>")].replace("<br>", " ")
    blocks = (html.unescape(re.sub("<[^>]+>", "", b)) for b in re.split(r"</?(?:p|h1)>", body))
    return "\n\n".join(b for b in (re.sub(r"\s+", " ", b).strip() for b in blocks) if b)


def test_given_pages_give_their_articles(spark, sf001):
    pages = {r.page_id: r.html for r in table(spark, sf001, "pages").collect()}
    got = {r.page_id: r for r in html_text.page_texts(spark, sf001).collect()}
    assert {k: r.text for k, r in got.items()} == {k: plain_article(p) for k, p in pages.items()}
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_unseen_layouts_and_odd_pages():
    trees, draw, alike = html_text.train(), random.Random(77), []
    for _ in range(100):
        page = html_text.Page(html_text.training_page(draw))
        chosen = html_text.decide(page, trees.probability(html_text.element_features(page)))
        assert all(chosen[e.parent] for e, c in zip(page.elements[1:], chosen[1:]) if c)
        truth = np.array([True] + [e.main for e in page.elements[1:]])
        got, want = (set(html_text.chosen_text(page, c).split("\n\n")) for c in (chosen, truth))
        alike.append(len(got & want) / len(got | want))
    assert np.mean(alike) > 0.9
    assert html_text.extract([None, "", "<p", "<script>x"], trees) == [""] * 4
    assert html_text.extract([], trees) == []


def test_text_directly_in_the_body():
    say = lambda n: " ".join(f"The {k}th sentence of this old page tells of ships and harbours." for k in range(n))
    menu = "<ul class=menu>" + "<li><a href=/x>Harbour list</a></li>" * 6 + "</ul>"
    pages = [f"<html><head><title>Ships</title></head><body>{menu}{say(9)}<br><br>{say(5)} <b>Bold</b> <i>end</i>.</body></html>",
             say(12), f"<html><head><title>Ships</title><body><div class=content><p>{say(6)}</p><p>{say(4)}</p></div>",
             f"<head><meta charset=utf-8><title>Ships</title><article><p>{say(6)}</p></article>"]
    assert html_text.extract(pages, html_text.train()) == [
        f"{say(9)} {say(5)} Bold end.", say(12), f"{say(6)}\n\n{say(4)}", say(6)]


def test_page_in_one_form_hidden_parts_and_deep_nesting():
    """Made-up pages: a form around everything, parts that aren't shown, and tags that never close."""
    trees = html_text.train()
    story = "".join(f"<p>Paragraph {i} tells at length what happened in the town that day, and why.</p>" for i in range(4))
    want = [f"Paragraph {i} tells at length what happened in the town that day, and why." for i in range(4)]
    menu = "<ul>" + "".join(f'<li><a href="/{i}">Place {i}</a></li>' for i in range(6)) + "</ul>"
    form = f'<form method="post" action="./"><input type="hidden" name="s" value="1"><div id="menu">{menu}</div><div id="content">{story}</div></form>'
    unseen = f'<div style="color: red; display: none"><p>Not shown.</p></div><p hidden>Nor this.</p><article>{story}</article>'
    pages = [f"<html><body>{body}</body></html>" for body in (form, unseen)]
    assert [text.split("\n\n") for text in html_text.extract(pages, trees)] == [want, want]
    assert len(html_text.Page("<div>" * 100_000 + "x").elements) == 100_001
