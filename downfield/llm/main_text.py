"""Main text of web pages from flat text blocks.

A page is read as a flat list of text blocks. Each is described by its word count and share of
linked words, those of its neighbours, whether it lies where most of the page's plain words are,
and whether a part around the article is named as such; a decision tree learned from a small
labelled table keeps the blocks of the article. An element that holds the article is never taken
for a part around it, whatever its name.
"""

from __future__ import annotations

import collections
import html as entities
import re
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.llm.frames import map_texts

# Elements whose content is never shown as text.
UNSEEN = {"script", "style", "noscript", "template", "head", "title", "svg", "textarea", "iframe",
          "select", "object", "canvas", "audio", "video"}
# Elements whose raw content ends only at their own end tag.
RAW = {"script", "style", "textarea", "title", "iframe"}
# Elements that run on within a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del",
          "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span",
          "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
FRAME = {"nav", "footer", "aside", "header", "menu", "form", "button", "dialog", "fieldset", "label"}
BODY = {"article", "main"}
HEADLINES = {"h1", "h2"}
# Elements that hold a piece of an article, and never all of it.
PARAGRAPHS = {"p", "li", "dt", "dd", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote"}
# Elements that can stand in the head; any other ends it, since its end tag may be left out.
HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
# Words in a class, id or role that name a part around the article, or the article.
FRAME_HINT = re.compile(
    r"(?:^|[\s_-])(ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|replies|cookies?|consent"
    r"|disclaimer|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pager"
    r"|pagination|popup|promo|related|search|share|sharing|sidebar|side|social|sponsored|sponsor"
    r"|subscribe|toolbar|widget|alert|complementary|contentinfo)(?=$|[\s_-])")
HEADER = {"header", "masthead", "banner"}
BODY_HINT = re.compile(r"(?:^|[\s_-])(?:article|articlebody|content|entry|main|post|story)(?:$|[\s_-])")
# Names that tell how a page is laid out or filed, such as `no-sidebar`, and not what a part is.
_LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:no|with|without|has|have|hide|show|category|tag)[_-]\S*")
_HINTS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Open elements that a new one ends, since their end tags may be left out, and where the search stops.
IMPLIED_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
                "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
                "th": ({"td", "th"}, {"tr", "table"}), "p": ({"p"}, set()), "option": ({"option"}, {"select"})}
_NAME = re.compile(r"/?[a-zA-Z][^\s/>]*")

# Plain words that show a page's article to lie outside the parts named as standing around it.
BESIDE = 5
# Open elements looked through for one that a new element ends.
IMPLIED_DEPTH = 50

Element = tuple[int, str, set[str], bool]

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after",
            "in_frame", "in_body", "page_has_body")


def _tag_end(page: str, at: int) -> int:
    """Place of the `>` that closes the tag at `at`, quoted ones skipped; the page's end if none."""
    end = page.find(">", at)
    if end < 0:
        return len(page)
    quoted = re.compile(r"=\s*([\"'])").search(page, at, end)
    while quoted:
        close = page.find(quoted[1], quoted.end())
        if close < 0:
            return end
        if close > end:
            end = page.find(">", close)
            if end < 0:
                return len(page)
        quoted = re.compile(r"=\s*([\"'])").search(page, close + 1, end)
    return end


def text_blocks(page: str) -> tuple[list[str], list[list[float]]]:
    """The text blocks of a page in order, and for each its words, links, in_frame and in_body.

    Character references are decoded and white space within a block becomes one space. An
    unclosed comment or script runs to the end of the page, as browsers have it.

    The time grows with the length of the page alone, also where end tags are missing.
    """
    blocks: list[str] = []
    facts: list[list[float]] = []
    text: list[tuple[str, bool]] = []
    opened: list[tuple[str, int, int]] = [("", 0, 0)]
    count: collections.Counter[str] = collections.Counter()
    # Of each element: its parent, its name, and the parts that its hints name.
    elements: list[Element] = [(0, "", set(), False)]
    places: list[int] = []
    linked = False

    def close() -> None:
        body = " ".join(entities.unescape("".join(t for t, _ in text)).split())
        if body:
            in_link = len(entities.unescape(" ".join(t for t, a in text if a)).split())
            words = len(body.split())
            blocks.append(body)
            facts.append([words, min(1.0, in_link / words)])
            places.append(opened[-1][2])
        text.clear()

    def end_from(depth: int) -> None:
        count.subtract(name for name, _, _ in opened[depth:])
        del opened[depth:]

    at = 0
    while at < len(page):
        tag = page.find("<", at)
        tag = len(page) if tag < 0 else tag
        if opened[-1][0] == "head" and page[at:tag].strip():
            end_from(len(opened) - 1)
        if tag > at and not opened[-1][1]:
            text.append((page[at:tag], linked))
        if tag == len(page):
            break
        if page.startswith("<!--", tag):
            end = page.find("-->", tag + 4)
            at = len(page) if end < 0 else end + 3
            continue
        found = _NAME.match(page, tag + 1)
        if not found:
            if page[tag + 1:tag + 2] in ("!", "?", "/"):
                at = _tag_end(page, tag) + 1
            else:
                if not opened[-1][1]:
                    text.append(("<", linked))
                at = tag + 1
            continue
        name, end = found[0].lower(), _tag_end(page, found.end())
        attributes, at = page[found.end():end], end + 1
        if name == "br":
            text.append((" ", linked))
        if name.lstrip("/") == "a":
            linked = name == "a"
        if name.lstrip("/") not in INLINE:
            close()
        if name[0] == "/":
            if count[name[1:]] > 0:
                end_from(next(i for i in range(len(opened) - 1, 0, -1) if opened[i][0] == name[1:]))
            continue
        head = next((i for i, element in enumerate(opened[:3]) if element[0] == "head"), 0)
        if head and (name == "body" or head == len(opened) - 1 and name not in HEAD):
            end_from(head)
        if name in VOID or attributes.endswith("/") or name in INLINE and name != "span":
            continue
        if name in IMPLIED_ENDS:
            ended, bounds = IMPLIED_ENDS[name]
            depth = len(opened)
            for i in range(len(opened) - 1, max(0, len(opened) - 1 - IMPLIED_DEPTH), -1):
                if opened[i][0] in bounds or not bounds and opened[i][0] not in ended:
                    break
                depth = i if opened[i][0] in ended else depth
            end_from(depth)
        hints = " ".join(filter(None, (x for m in _HINTS.findall(attributes) for x in m))).lower()
        hints = "" if name in ("html", "body") else _LAYOUT.sub("", hints)
        elements.append((opened[-1][2], name, set(FRAME_HINT.findall(hints)), bool(BODY_HINT.search(hints))))
        opened.append((name, opened[-1][1] + (name in UNSEEN or "hidden" in attributes.split()), len(elements) - 1))
        count[name] += 1
        if name in RAW:
            stop = re.compile(rf"</{name}[\s/>]", re.I).search(page, at)
            at = stop.start() if stop else len(page)
    close()
    for fact, (in_frame, in_body) in zip(facts, _surroundings(elements, places, facts), strict=True):
        fact += [float(in_frame), float(in_body)]
    return blocks, facts


def _core(elements: list[Element], children: dict[int, list[int]], words: list[float]) -> int:
    """The element that holds the article: the fullest `main` or `article`, else the smallest one
    with over half of the plain words of its parent, and so on from the top.

    A part named as standing around the article is entered only if next to no plain text is beside it.
    """
    named = [i for i, element in enumerate(elements) if element[1] in BODY and words[i]]
    if named:
        return max(named, key=lambda i: (elements[i][1] == "main", words[i]))
    at = 0
    while children.get(at):
        framed = {i for i in children[at] if elements[i][1] in FRAME or elements[i][2]}
        beside = words[at] - sum(words[i] for i in framed)
        inside = [i for i in children[at] if i not in framed] if beside >= BESIDE else children[at]
        inside = [i for i in inside if children.get(i) and elements[i][1] not in PARAGRAPHS]
        best = max(inside, key=words.__getitem__, default=at)
        if best == at or words[best] * 2 <= (beside if best not in framed else words[at]):
            break
        at = best
    return at


def _surroundings(elements: list[Element], places: list[int], facts: list[list[float]]) -> list[tuple[bool, bool]]:
    """For each block, whether it lies in a part around the article, and whether in the article."""
    words = [0.0] * len(elements)
    for place, fact in zip(places, facts, strict=True):
        words[place] += fact[0] * (1 - fact[1])
    children: dict[int, list[int]] = {}
    for i in range(len(elements) - 1, 0, -1):
        words[elements[i][0]] += words[i]
        children.setdefault(elements[i][0], []).append(i)
    core = _core(elements, children, words)
    around, at = {0}, core
    while at not in around:
        around.add(at)
        at = elements[at][0]
    if elements[core][1] in ("", "html", "body"):
        core = -1
    found = [(False, False)]
    for i, (parent, name, frames, bodied) in enumerate(elements[1:], 1):
        framed, in_body = found[parent]
        # The header of an article is the article's own headline.
        own = frames - HEADER if in_body or i == core else frames
        framed = framed or i not in around and bool(
            own or name in FRAME and not (name == "header" and in_body))
        found.append((framed, in_body or i == core or not framed and (
            name in BODY or name in HEADLINES or bodied and i not in around)))
    return [found[place] for place in places]


def block_features(facts: list[list[float]]) -> np.ndarray:
    """One row of `FEATURES` per block."""
    own = np.array(facts, dtype=np.float64).reshape(-1, 4)
    around = np.pad(own[:, :2], ((1, 1), (0, 0)))
    has_body = np.full((len(own), 1), float(own[:, 3].any()))
    return np.hstack((own[:, :2], around[:-2], around[2:], own[:, 2:], has_body))


# Invented pages, one block to a row with 1 for the article's text, from which the tree is learned.
LABELLED_PAGES: tuple[tuple[tuple[str, int], ...], ...] = (
    (("<nav><ul><li><a href='/'>Home</a></li>", 0), ("<li><a href='/news'>News</a></li></ul></nav>", 0),
     ("<div class='ad'>Buy two lamps today and get a third one free of charge.</div>", 0),
     ("<article><h1>Heron nests by the canal</h1>", 1),
     ("<p>A pair of herons has built a nest on the old lock, to the joy of the rowers who pass it.</p>", 1),
     ("<p>Nobody minds.</p>", 1), ("<p>See <a href='/map'>the map</a>.</p></article>", 1),
     ("<footer>Canal Post, all rights reserved.</footer>", 0)),
    (("<header>The Daily Kettle</header>", 0), ("<form>Search our pages <button>Go</button>", 0),
     ("</form><main><header><h1>How to boil an egg</h1></header>", 1), ("<p>Take an egg.</p>", 1),
     ("<ul><li>Salt</li>", 1), ("<li>Water</li></ul>", 1),
     ("<aside>You may also like our long and careful guide to toast, jam and butter.</aside>", 0),
     ("<p>Wait for six minutes, then put the egg in cold water and peel it from the thick end.</p>", 1),
     ("<div id='comments'>I tried this at home and it went very well indeed, thank you!</div></main>", 0)),
    (("<div><a href='/a'>Boats</a> <a href='/b'>Trains</a> <a href='/c'>Planes</a></div>", 0),
     ("<div>The ferry to the island runs again from Monday, after a winter of repairs to the pier "
      "and to the engine that had failed twice in a year.</div>", 1),
     ("<div>Tickets are sold on board, and bicycles travel free outside the summer months, says the "
      "company that runs the line.</div>", 1), ("<div><a href='/next'>Next page</a></div>", 0),
     ("<div>Contact us</div>", 0)),
    (("<div class='menu'><a href='/x'>Garden</a></div>", 0), ("<div>Menu</div>", 0),
     ("<div>Roses need little water once they have grown in, but a dry spring can harm young plants "
      "before their roots reach down.</div>", 1),
     ("<div class='cookie-notice'>We use cookies to make this page work and to count its readers, "
      "and you can say no to the second kind at any time.</div>", 0), ("<div>Share</div>", 0)),
    # The whole page is one form, and the links after the text have no name that tells them apart.
    (("<form><div><a href='/'>Start</a> <a href='/all'>All recipes</a></div>", 0),
     ("<div><h1>Soup</h1>", 1),
     ("<p>Soak the peas over night, then let them simmer for two hours with an onion, a carrot and a bay "
      "leaf until they fall apart.</p>", 1), ("<p>Add salt.</p>", 1),
     ("<p>It tastes better on the second day, as <a href='/stew'>most stews</a> do, and can be frozen for "
      "up to three months.</p>", 1),
     ("<ul><li><a href='/1'>Ten soups for cold days</a></li>", 0), ("<li><a href='/2'>Bread without an oven</a></li>", 0),
     ("<li><a href='/3'>What to do with old potatoes</a></li></ul></div>", 0),
     ("<footer>Written by people who like to eat, and free to copy for everyone who names this page as the "
      "place where it was found first.</footer></form>", 0)),
    # Parts around the article follow directly on its long paragraphs.
    (("<nav><a href='/'>Bees</a></nav>", 0), ("<div class='ad'>Honey from our own hives, three jars for the price of two "
      "until the end of this week only.</div>", 0),
     ("<article><h1>A hive on the roof</h1>", 1), ("<p><a href='/bees'>Bees in the city</a></p>", 1),
     ("<p>Bees do well in the city, since parks and balconies flower from March to October and nobody sprays "
      "them against insects or weeds.</p></article>", 1),
     ("<footer>Printed on old paper by the society of friends of the bee, which has met in the back room of the "
      "Green Tree since the spring of that year.</footer>", 0)),
    (("<div class='text'><h2>Why the tide comes twice</h2>", 1),
     ("<p>The moon pulls at the sea on the near side and leaves the water on the far side behind, so there are "
      "two hills of water.</p></div>", 1),
     ("<div class='comments'>My teacher drew this on the board forty years ago and I have only understood it today, "
      "so thank you very much for it.</div>", 0), ("<div class='footer'>Imprint</div>", 0)),
    # The article ends the page.
    (("<div class='wrap'><div class='post'><h1>Planting garlic</h1>", 1), ("<p>Before the frost.</p>", 1),
     ("<p>Push each clove a thumb deep into loose soil, point upwards, and leave a hand's width to the next one in "
      "the row.</p></div></div>", 1)),
    (("<div><h1>Lost and found</h1>", 1),
     ("<p>A grey cat with a white ear has moved into the station and sleeps under the timetable, where it is fed by "
      "the guards.</p>", 1), ("<p>Nobody asked.</p></div>", 1)),
    # Nothing but blocks in a row.
    (("<p><a href='/'>Home</a> <a href='/about'>About</a></p>", 0), ("<h2>The old mill</h2>", 1),
     ("<p>The mill by the stream was built of oak three hundred years ago and ground the corn of four "
      "villages until the railway came.</p>", 1), ("<p>It burned twice.</p>", 1),
     ("<p>Today a couple from the city lives there, and on Sundays they show the great wheel to anyone who "
      "rings the bell.</p>", 1), ("<p><a href='/mail'>Write to us</a></p>", 0), ("<p>All rights reserved</p>", 0)),
    # A layout table without end tags.
    (("<table><tr class='top-menu'><td><a href='/'>Index</a>", 0), ("<td><a href='/faq'>Questions</a>", 0),
     ("<tr><td><h1>Mending a bicycle tube</h1>", 1),
     ("<p>Find the hole by holding the tube under water, mark it with chalk and let the rubber dry before "
      "you roughen it.</p>", 1), ("<p>Then glue.</p>", 1),
     ("<p>Press the patch on for a minute, pump up the tube a little and look whether any air still comes "
      "out at the edge.</p>", 1), ("<tr class='footer'><td>Last changed in May by the people of the workshop, who are there each "
      "Friday and like to help with harder cases too.</table>", 0)),
    # A headline in the article's own header, teasers beside it and readers' comments after it.
    (("<div class='page'><article><header class='entry-header'><h1>Snow in April</h1>", 1), ("<p>By our reporter</p></header>", 1),
     ("<div class='entry-content'><p>Snow fell on the coast for two nights and closed the pass, where forty cars "
      "had to wait for the plough.</p>", 1), ("<ul><li>No one was hurt.</li>", 1), ("<li>Schools stay open.</li></ul></div></article>", 1),
     ("<div class='sidebar'><p>Our readers chose the best photograph of the month, and it shows a fox that sleeps on "
      "a parked car in the rain.</p></div>", 0),
     ("<section id='comments'><p>We sat in the pass for six hours and were given tea by a farmer whom we would "
      "like to thank here.</p></section></div>", 0)),
)


Tree = tuple[int, float, Any, Any] | float


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> Tree:
    """A decision tree by least Gini impurity: `(feature, cut, low branch, high branch)` or a share."""
    share = float(labels.mean()) if len(labels) else 0.0
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = (share * (1 - share) * len(labels) - 1e-9, -1, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= cut
            spread = sum(len(x) * x.mean() * (1 - x.mean()) for x in (labels[low], labels[~low]))
            if spread < best[0] - 1e-9:
                best = (spread, feature, float(cut))
    _, feature, cut = best
    if feature < 0:
        return share
    low = rows[:, feature] <= cut
    return feature, cut, grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1)


def classify(tree: Tree, rows: np.ndarray) -> np.ndarray:
    """Share of article blocks in the leaf of each row."""
    if isinstance(tree, float):
        return np.full(len(rows), tree)
    feature, cut, low, high = tree
    return np.where(rows[:, feature] <= cut, classify(low, rows), classify(high, rows))


def fit_blocks(pages: tuple[tuple[tuple[str, int], ...], ...] = LABELLED_PAGES) -> Tree:
    """Learn the tree from labelled pages, each row of which adds one block or more."""
    rows, labels = [], []
    for page in pages:
        _, facts = text_blocks("".join(markup for markup, _ in page))
        at = 0
        for i, (_, label) in enumerate(page):
            upto = len(text_blocks("".join(markup for markup, _ in page[:i + 1]))[0])
            labels += [label] * (upto - at)
            at = upto
        rows.append(block_features(facts))
    return grow(np.vstack(rows), np.array(labels, dtype=np.float64))


def main_text(page: str, tree: Tree) -> str:
    """The article blocks of one page, joined by line breaks."""
    blocks, facts = text_blocks(page)
    if not blocks:
        return ""
    keep = classify(tree, block_features(facts)) >= 0.5
    return "\n".join(b for b, k in zip(blocks, keep, strict=True) if k)


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """`page_id, url, text, n_chars` for every page; `n_chars` counts code points.

    `pages` has `page_id`, `url` and `html`. Null and empty pages, and those without an article,
    have an empty text. Repeated rows are each extracted; other columns are ignored.
    """
    def extracted(keys: list[Any], texts: list[str]) -> list[Any]:
        found = [main_text(t, tree) for t in texts]
        return [keys, found, [len(t) for t in found]]

    named = pages.select(F.struct(F.col("page_id").cast("long").alias("page_id"), "url").alias("page"), "html")
    return map_texts(named, "page", "html", extracted,
                     "page struct<page_id: long, url: string>, text string, n_chars long").select(
        "page.page_id", "page.url", "text", "n_chars")
