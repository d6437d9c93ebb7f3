"""Extract the main text of web pages with boosted trees over their elements.

Every element gets features of its subtree (text density, share of text in
links, size), its place (depth, siblings) and the tokens of its tag, class, id
and role. Trees give each element the probability that it holds main text.
Elements are then decided together: an element can only hold main text if its
parent does, and among all such choices the likeliest is taken, so that no
part of a menu is kept and no article inside a dropped element is lost.

The trees are trained on pages that :func:`training_page` composes in the
layouts common on the web, where the main text is known.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.boosting import BoostedTrees
from threadlens.llm.common import small_batches, table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("script style template noscript iframe svg canvas object head title "
             "select option button textarea input".split())
BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td "
             "tfoot th thead tr ul".split())
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
# A stretch of text directly in the body goes on over phrases; those that only format it are part of it.
FORMATS = set("abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small strike "
              "strong sub sup time tt u var".split())
PHRASES = FORMATS | set("a br img noscript script span style wbr".split())
# An element that begins ends the open ones named here, up to the boundary after the colon.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
TAGS = ("article main section div p h1 h2 h3 ul ol li nav header footer aside form table blockquote pre a span").split()
TOKENS = ("nav menu header footer sidebar side widget ad ads advert sponsor promo banner cookie consent notice alert "
          "popup modal comment comments reply discussion form search login subscribe newsletter share social related "
          "recommended breadcrumb pagination tags meta copyright content article post entry story main body text "
          "page card teaser grid").split()
LEAN = 0.7  # added to the log-odds of main text: a lost article is worse than a stray line
SHARED = 0.7  # weight of the evidence that siblings of one kind share
SIZES = 23  # features of an element that are sizes and places
_TAG = {t: i for i, t in enumerate(TAGS)}
_TOKEN = {t: i for i, t in enumerate(TOKENS)}
_SPACE = re.compile(r"\s+")
_UNSEEN = re.compile(r"(?i)(^|;)\s*(display\s*:\s*none|visibility\s*:\s*hidden)")


class Element:
    """An element: its parent's number, depth, and sizes of the text below it."""

    __slots__ = ("tag", "tokens", "parent", "depth", "chars", "linked", "below", "children", "place", "main",
                 "hidden", "before", "blocks", "largest")

    def __init__(self, tag: str, tokens: set[str], parent: int, depth: int, place: int, hidden: bool = False):
        self.tag, self.tokens, self.parent, self.depth, self.place = tag, tokens, parent, depth, place
        self.chars = self.linked = self.below = self.children = self.before = self.blocks = self.largest = 0
        self.hidden = hidden or tag in HIDDEN
        self.main = False


class Page(HTMLParser):
    """Elements of a page in order, and its text as ``(element, text or None)``; None ends a block.

    A stretch of text directly in the body counts as a paragraph element of its own.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", set(), -1, 0, 0)]
        self.open, self.text = [0], []
        self.hidden = self.links = self.loose = self.read = 0
        self.counts = Counter({"html": 1})
        self.feed(html)
        if re.match("</?[A-Za-z]", self.rawdata):  # a tag that the page's end cuts off
            self.rawdata = ""
        self.close()
        for e in reversed(self.elements[1:]):
            up = self.elements[e.parent]
            up.chars, up.linked, up.below = up.chars + e.chars, up.linked + e.linked, up.below + e.below + 1
            up.blocks += e.tag in BLOCKS
            up.largest = max(up.largest, e.chars)

    def _end(self, depth: int) -> None:
        """Close open elements down to ``depth`` of them."""
        while len(self.open) > depth:
            number = self.open.pop()
            tag = self.elements[number].tag
            self.counts[tag] -= 1
            self.hidden -= self.elements[number].hidden
            self.loose = 0 if number == self.loose else self.loose
            self.links -= tag == "a"
            if tag in BLOCKS:
                self.text.append((0, None))

    def _begin(self, tag: str, tokens: set[str], main: bool = False, hidden: bool = False) -> None:
        """Open an element inside the innermost open one."""
        parent = self.elements[self.open[-1]]
        self.elements.append(Element(tag, tokens, self.open[-1], len(self.open), parent.children, hidden))
        self.elements[-1].main, self.elements[-1].before = main, self.read
        self.counts[tag] += 1
        parent.children += 1
        self.open.append(len(self.elements) - 1)
        self.hidden += self.elements[-1].hidden
        self.links += tag == "a"

    def handle_starttag(self, tag, attrs):
        if tag == "body" or (self.elements[self.open[-1]].tag == "head" and tag not in IN_HEAD):
            self.handle_endtag("head")
        if self.loose and (tag in BLOCKS or (self.open[-1] == self.loose and tag not in PHRASES)):
            self._end(self.open.index(self.loose))
        if tag in BLOCKS:
            self.text.append((0, None))
            closes, stop = ENDS.get(tag, ({"p"}, set()))
            for k in range(len(self.open) - 1, 0, -1) if any(self.counts[t] for t in closes) else ():
                outer = self.elements[self.open[k]].tag
                if outer in closes:
                    self._end(k)
                    break
                if outer in stop or (outer in BLOCKS and closes == {"p"}):
                    break
        if tag == "br":
            self.text.append((self.open[-1], " "))
        if tag in VOID or tag == "html" or (self.loose and self.open[-1] == self.loose and tag in FORMATS):
            return
        named = {k: v or "" for k, v in attrs}
        tokens = set(re.findall(r"[a-z]+", " ".join(named.get(k, "") for k in ("class", "id", "role")).lower()))
        hidden = "hidden" in named or _UNSEEN.search(named.get("style", "")) is not None
        self._begin(tag, tokens, "data-main" in named, hidden)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for k in range(len(self.open) - 1, 0, -1) if self.counts[tag] else ():
            if self.elements[self.open[k]].tag == tag:
                self._end(k)
                break

    def handle_data(self, data):
        if data.strip() and self.elements[self.open[-1]].tag == "head":
            self.handle_endtag("head")
        if self.hidden:
            return
        if data.strip() and self.elements[self.open[-1]].tag in ("html", "body"):
            self._begin("p", set())
            self.loose = self.open[-1]
        self.text.append((self.open[-1], data))
        size = len(data.strip())
        self.read += size
        self.elements[self.open[-1]].chars += size
        self.elements[self.open[-1]].linked += size if self.links else 0


def element_features(page: Page) -> np.ndarray:
    """One row per element of a page."""
    elements = page.elements
    total = max(1, elements[0].chars)
    # Siblings of the same kind: their number, text and text in links.
    kinds = [(e.parent, e.tag, frozenset(e.tokens)) for e in elements]
    alike: dict[tuple, list[int]] = {}
    for kind, e in zip(kinds, elements):
        sums = alike.setdefault(kind, [0, 0, 0])
        sums[0], sums[1], sums[2] = sums[0] + 1, sums[1] + e.chars, sums[2] + e.linked
    sizes, rows, columns = [], [], []
    own_at, above_at = SIZES + len(TAGS), SIZES + len(TAGS) + len(TOKENS)
    inherited: list[frozenset[int]] = []
    for i, e in enumerate(elements):
        up = elements[max(0, e.parent)]
        number, chars, linked = alike[kinds[i]]
        sizes.append((e.depth, e.chars, e.chars / total, e.linked / max(1, e.chars), e.chars / (1 + e.below),
                      e.below, e.place, up.children, e.chars / max(1, up.chars), e.place / max(1, up.children - 1),
                      e.before / total, e.blocks, e.chars / (1 + e.blocks), e.chars / max(1, up.largest), e.largest / max(1, e.chars),
                      up.chars / total, up.linked / max(1, up.chars), up.blocks,
                      number, chars / number, chars / max(1, up.chars), linked / max(1, chars), chars / total))
        above = inherited[e.parent] if i else frozenset()
        own = frozenset(_TOKEN[t] for t in (*e.tokens, e.tag) if t in _TOKEN)
        found = [own_at + t for t in own] + [above_at + t for t in above]
        if e.tag in _TAG:
            found.append(SIZES + _TAG[e.tag])
        rows += [i] * len(found)
        columns += found
        inherited.append(above | own if own else above)
    out = np.zeros((len(elements), above_at + len(TOKENS)), np.float32)
    out[:, :SIZES] = sizes
    out[rows, columns] = 1
    return out


def decide(page: Page, probability: np.ndarray) -> np.ndarray:
    """The likeliest choice of elements with main text in which each one's parent has it too.

    Siblings of one kind without blocks inside, such as the paragraphs of an article, also
    share their evidence, so that a short one goes with the others.
    """
    probability = np.clip(probability, 1e-6, 1 - 1e-6)
    odds = np.log(probability / (1 - probability)) + LEAN
    kinds: dict[tuple, int] = {}
    kind = np.array([kinds.setdefault((e.parent, e.tag, frozenset(e.tokens)) if not e.blocks else (i,), len(kinds))
                     for i, e in enumerate(page.elements)])
    shared = (np.bincount(kind, odds) / np.bincount(kind))[kind]
    odds = (1 - SHARED) * odds + SHARED * shared
    yes, no = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
    with_main, without = yes.copy(), no.copy()
    for i in range(len(page.elements) - 1, 0, -1):
        up = page.elements[i].parent
        with_main[up] += max(with_main[i], without[i])
        without[up] += without[i]
    chosen = np.zeros(len(page.elements), bool)
    chosen[0] = True
    for i, e in enumerate(page.elements[1:], 1):
        chosen[i] = chosen[e.parent] and with_main[i] > without[i]
    return chosen


def chosen_text(page: Page, chosen: np.ndarray) -> str:
    """Text of the chosen elements: white space made one space within a block, blocks parted by an empty line."""
    blocks, block = [], []
    for element, text in [*page.text, (0, None)]:
        if text is None:
            joined = _SPACE.sub(" ", "".join(block)).strip()
            if joined:
                blocks.append(joined)
            block = []
        elif chosen[element]:
            block.append(text)
    return "\n\n".join(blocks)


def training_page(draw: random.Random, bare: bool = False) -> str:
    """A page of made-up words in one of the layouts common on the web; main text is marked ``data-main``.

    A ``bare`` page has its text directly in the body, where the parser makes paragraphs of it.
    """
    word = lambda: "".join(draw.choice(("an", "the", "or", "ti", "en", "sha", "lo", "ed")) for _ in range(draw.randint(1, 4)))
    say = lambda low, high: " ".join(word() for _ in range(draw.randint(low, high))).capitalize() + "."
    link = lambda: f'<a href="/{word()}">{word()} {word()}</a>'
    named = lambda names: draw.choice((f'class="{draw.choice(names)}"', f'id="{draw.choice(names)}"',
                                       f'class="{word()} {draw.choice(names)}-{word()}"'))
    menu = lambda: "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(draw.randint(2, 12))) + "</ul>"

    def side(tag: str, names: list[str], inner: str) -> str:
        return draw.choice((f"<{tag}>{inner}</{tag}>", f"<div {named(names)}>{inner}</div>",
                            f"<{tag} {named(names)}>{inner}</{tag}>"))

    # Parts are often named for what they hold, but not always.
    maybe = lambda names: draw.choice((named(names), named(names), named([word()]), ""))

    def cards(number: int) -> str:
        """Teasers of other articles: a heading, a few words and mostly a link each."""
        tag, about = draw.choice(("div", "div", "article", "li", "section")), maybe(["card", "teaser", "related", "promo"])
        more = draw.random() < 0.8
        each = "".join(f"<{tag} {about}><h3>{say(1, 8)}</h3><p>{say(4, 50)}</p>{link() if more else ''}</{tag}>" for _ in range(number))
        return each if number == 1 else f'<{(outer := "ul" if tag == "li" else "div")} {maybe(["grid", "teaser", "related"])}>{each}</{outer}>'

    extras = [
        lambda: side("nav", ["nav", "menu", "breadcrumb", "pagination"], menu()),
        lambda: side("header", ["header", "banner"], say(1, 6) + draw.choice(("", menu()))),
        lambda: side("aside", ["sidebar", "side", "widget", "related", "recommended"], f"<h3>{say(1, 3)}</h3>" + draw.choice((menu(), f"<p>{say(5, 60)}</p>"))),
        lambda: f'<div {named(["ad", "ads", "advert", "sponsor", "promo", "banner"])}>{say(3, 40)}</div>',
        lambda: f'<div {named(["cookie", "consent", "notice", "alert", "popup", "modal"])}><p>{say(5, 40)}</p></div>',
        lambda: side("form", ["form", "search", "login", "subscribe", "newsletter"], f"<label>{say(1, 5)}</label><input><p>{say(2, 20)}</p>"),
        lambda: f'<div {named(["share", "social", "tags", "meta"])}>{link()} {link()}</div>',
        lambda: f'<div {maybe(["cookie", "consent", "notice", "popup"])}>' + "".join(f"<p>{say(4, 60)}</p>" for _ in range(draw.randint(1, 4))) + f"<button>{word()}</button></div>",
        lambda: cards(draw.randint(1, 8)),
        lambda: "<div>" + "".join(f"<div>{link()}</div>" for _ in range(draw.randint(2, 12))) + "</div>",
        lambda: draw.choice((" | ", "<br>", " ")).join(link() for _ in range(draw.randint(2, 12))),
        lambda: f'<div style="display:none"><p>{say(3, 40)}</p></div>',
    ]
    comments = lambda: (f'<{(tag := draw.choice(("section", "div")))} {named(["comments", "comment", "discussion", "reply"])}><h3>{say(1, 3)}</h3>'
                        + "".join(f'<{draw.choice(("div", "p"))} class="{draw.choice(("comment", "reply", word()))}">{say(5, 80)}</p></div>'
                                  for _ in range(draw.randint(1, 6))) + f"</{tag}>")
    if draw.random() < 0.5:  # readers' words are told by their form: a name and a text each, after the article
        tag, inner, outer = draw.choice((("li", "ol", "section"), ("li", "ul", "div"), ("div", "div", "div"), ("article", "div", "section")))
        name = draw.choice(("b", "strong", "span", "h4", "a"))
        comments = lambda: (f"<{outer}><h{(level := draw.randint(2, 4))}>{say(1, 3)}</h{level}><{inner}>"
                            + "".join(f"<{tag}><{name}>{word()} {word()}</{name}><p>{say(3, 60)}</p></{tag}>" for _ in range(draw.randint(1, 12)))
                            + f"</{inner}></{outer}>")
    footer = side("footer", ["footer", "copyright"], f"&copy; {say(2, 20)}" + draw.choice(("", menu())))
    parts = [f"<h{draw.randint(1, 2)} data-main>{say(3, 14)}</h1>"] if draw.random() < 0.8 else []
    for _ in range(draw.choice((1, 2, 4, 8, 16))):
        parts.append(draw.choices((
            f"<p data-main>{say(1, 90)}</p>", f"<p data-main><b data-main>{say(3, 60)}<br><p data-main>{say(2, 90)}</p>",
            f"<p data-main>{say(3, 40)} <a data-main href='/x'>{word()}</a> {say(1, 20)}</p>",
            f"<h2 data-main>{say(1, 6)}</h2>", f"<blockquote data-main><p data-main>{say(3, 40)}</p></blockquote>",
            "<ul data-main>" + "".join(f"<li data-main>{say(2, 15)}</li>" for _ in range(draw.randint(2, 6))) + "</ul>",
            f"<div data-main>{say(5, 60)}</div>", f"<pre data-main>{say(2, 20)}</pre>",
            f"<table data-main><tr data-main><td data-main>{say(1, 4)}</td><td data-main>{say(1, 4)}</td></tr></table>",
            draw.choice(extras)()), (12, 3, 4, 2, 1, 1, 2, 1, 1, 1.5))[0])
    body = "".join(parts)
    if bare:
        inner = lambda: "".join(f" <{t} data-main>{say(1, 5)}</{t}> {say(1, 20)}" for t in draw.choices("abi", k=draw.choice((0, 0, 1, 3))))
        text = "".join(f"<p data-main>{say(1, draw.choice((4, 40, 400)))}{inner()}</p>" for _ in range(draw.choice((1, 1, 2, 5))))
        if draw.random() < 0.3:
            return text
        top = draw.choice(("", menu(), f"{link()} | {link()} | {link()}<hr>"))
        end = draw.choice(("", "", f"<hr><p>&copy; {say(1, 8)} {link()}</p>"))
        return f"<body data-main>{top}{draw.choice((text, text, body))}{end}</body>"
    style = draw.random()
    if style < 0.3:  # only one kind of paragraph, as most articles have
        begin, end = draw.choice((("<div data-main>", "</div>"), ("<p data-main>", "</p>"), ("<p data-main>", "\n"), ("", "<br><br>"),
                                  ("<font data-main>", "</font><br><br>"), ("<li data-main><span data-main>", "</span></li>")))
        lines = [f"{begin}{say(1, draw.choice((10, 60)))}{end}" for _ in range(draw.choice((1, 2, 4, 8, 16)))]
        if draw.random() < 0.3:
            lines.insert(1, draw.choice(extras)())
        body = "".join(lines)
        if "<li" in begin:
            body = f"<ol data-main>{body}</ol>"
    names = ["content", "article", "post", "entry", "story", "main", "text", "page", "body"]
    core = draw.choice((f"<article data-main>{body}</article>", f"<div data-main {named(names)}>{body}</div>",
                        f"<main data-main>{body}</main>", f"<main data-main><article data-main {named(names)}>{body}</article></main>",
                        f"<div data-main {named([word()])}>{body}</div>"))
    if draw.random() < 0.1:  # deep in layers of layout, which the parts around it aren't
        depth = draw.randint(1, 100)
        core = "<div data-main>" * depth + core + "</div>" * depth
    around = [draw.choice(extras)() for _ in range(draw.randint(0, 5))]
    cut = draw.randint(0, len(around))
    if draw.random() < 0.15:
        around[cut:cut] = [cards(draw.randint(2, 8)), cards(draw.randint(2, 8))]
        cut += 1
    if draw.random() < 0.15:
        around.append(f"<div>{say(3, 40)}</div>")
    after = comments() if draw.random() < 0.4 else ""
    if draw.random() < 0.12:  # laid out as a table, with menus in cells beside or above the text
        cells = "".join(f"<td>{part}</td>" for part in around[:cut])
        page = (f"<table data-main><tr><td colspan=2>{say(1, 8)}</td></tr><tr data-main>{cells}<td data-main>{draw.choice((body, core))}</td></tr>"
                f"<tr><td colspan=2><small>{say(2, 30)}</small></td></tr></table>")
    else:
        page = "".join(around[:cut]) + core + after + "".join(around[cut:])
    if draw.random() < 0.15:  # the whole page sits in one form
        page = f'<form data-main method="post"><input type="hidden" name="state">{page}</form>'
    if draw.random() < 0.5:
        page = f'<div data-main {named(["page", "wrapper", "container", "site"])}>{page}</div>'
    return f"<html><head><title>{say(2, 9)}</title></head><body data-main>{page}{footer if draw.random() < 0.9 else ''}</body></html>"


@lru_cache(maxsize=1)
def train(pages: int = 600, seed: int = 5) -> BoostedTrees:
    """Trees fitted on the elements of ``pages`` composed pages and a third as many bare ones."""
    draw = random.Random(seed)
    parsed = [Page(training_page(draw)) for _ in range(pages)]
    parsed += [Page(training_page(draw, bare=True)) for _ in range(pages // 3)]
    x = np.concatenate([element_features(p) for p in parsed])
    y = np.concatenate([[1.0] + [float(e.main) for e in p.elements[1:]] for p in parsed])
    return BoostedTrees(x, y)


def extract(pages: list[str | None], trees: BoostedTrees) -> list[str]:
    """Main text of each page; null, empty and textless pages give an empty text."""
    parsed = [Page(html or "") for html in pages]
    if not parsed:
        return []
    features = [element_features(p) for p in parsed]
    chance = trees.probability(np.concatenate(features))
    ends = np.cumsum([len(f) for f in features])
    return [chosen_text(p, decide(p, chance[end - len(f):end])) for p, f, end in zip(parsed, features, ends)]


def main_text(html: Column) -> Column:
    """Main text of a page as a column expression."""
    held = SparkSession.active().sparkContext.broadcast(train())

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        out: list[str] = []
        for start in range(0, len(column), 64):
            out += extract(column.slice(start, 64).to_pylist(), held.value)
        return pa.array(out, pa.string())

    return text(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``, with its length in characters."""
    small_batches(spark)
    pages = table(spark, folder, "pages")
    return (pages.select("page_id", "url", main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
