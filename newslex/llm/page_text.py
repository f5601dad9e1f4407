"""Main text of web pages, by the ratio of text to tags.

The standard library's parser streams a page as events. Text is gathered in
blocks, each with the number of tags in it. Menus, adverts and other parts that
their own tags or names give away are left out. In what remains, the ratio of
text to tags is smoothed over neighbouring blocks with a Gaussian kernel and
split into two clusters; the parts of the page whose text lies mostly in the
upper cluster are its content. On pages that mark no article, so are the parts
with little text in links, however short their paragraphs are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslex.llm.batches import map_texts
from newslex.sources.tables import read_table

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others start a new block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
             "small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold article text.
ASIDE = set("head title script style noscript template nav footer aside form button select textarea input "
            "iframe object svg canvas audio video dialog menu".split())
#: Words in class, id or role that mark page furniture and reader comments.
FURNITURE = set(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar sidebar complementary "
    "footer contentinfo copyright legal disclaimer cookie cookies consent gdpr notice alert popup modal overlay "
    "newsletter subscribe subscription signup login search share sharing social related recommended recommendations "
    "comment comments commentlist respond reply replies disqus discussion widget hidden".split())
#: Words that say nothing about a part by themselves, as in "comment-list".
NEUTRAL = set("area bar block box container form inner item items links list panel section top bottom wrapper".split())
#: Beginnings of class names that describe what stands beside a part, as in "with-sidebar".
BESIDE = ("with", "has", "no", "without")
#: Names of parts that hold other people's articles.
OTHERS = set("comment comments commentlist respond reply replies disqus discussion related recommended recommendations".split())
ARTICLE = {"article", "main"}
#: Parts of a page that are kept or left out as a whole.
PARTS = {"article", "main", "section", "div", "td", "body"}
#: Elements whose start ends an open paragraph.
ENDS_P = set("address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table "
             "ul".split())
#: Elements that a start tag ends if they are open, and the elements around them that it does not look beyond.
ENDS = ({tag: ({"p"}, {"button", "caption", "object", "table", "td", "th", "template"}) for tag in ENDS_P},
        {"li": ({"li"}, {"ul", "ol", "menu", "table"}),
         "dt": ({"dt", "dd"}, {"dl", "table"}), "dd": ({"dt", "dd"}, {"dl", "table"}),
         "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"select", "datalist"}),
         **{tag: ({"thead", "tbody", "tfoot"}, {"table"}) for tag in ("thead", "tbody", "tfoot")}})
SMOOTHING = 1.5


class PageParser(HTMLParser):
    """Collects blocks of text as (part of the page, text, number of tags).

    Text is left out in furniture (OUT) and in what surrounds a page (AROUND).
    An article is content again within the latter, such as a form that wraps
    the page or a layout named after its sidebar.
    """

    IN, AROUND, OUT = range(3)

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str, int]] = []
        self.open: list[tuple[str, int, int]] = []  # name, and the part and state before it
        self.places: dict[str, list[int]] = defaultdict(list)  # where elements of each name are in it
        self.part = self.parts = 0
        self.state = self.IN
        self.text: list[str] = []
        self.linked: dict[int, int] = defaultdict(int)  # characters in links, by part
        self.articles: set[int] = set()  # parts that are an article
        self.tags = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.part, text, self.tags))
            self.tags = 0
        self.text.clear()

    def innermost(self, names: set[str]) -> int:
        """Where the innermost open element of these names is, or -1."""
        return max((self.places[n][-1] for n in names if self.places[n]), default=-1)

    def end_element(self, names: set[str], limits: set[str] = frozenset()) -> None:
        """End the innermost open element of these names, unless one of the limits lies within it."""
        at = self.innermost(names)
        if at >= 0 and at >= self.innermost(limits):
            _, self.part, self.state = self.open[at]
            while len(self.open) > at:
                self.places[self.open.pop()[0]].pop()

    def state_within(self, tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> int:
        """What becomes of the text in an element that stands in content."""
        if tag == "form":
            return self.OUT if in_article else self.AROUND
        if tag in ASIDE or tag == "header" and not in_article:
            return self.OUT
        values = dict(attrs)
        if "hidden" in values or values.get("aria-hidden") == "true" or re.search(
                r"display\s*:\s*none", values.get("style") or ""):
            return self.OUT
        if tag in ("html", "body"):
            return self.IN
        for name in " ".join(values.get(k) or "" for k in ("class", "id", "role")).lower().split():
            words = [w for w in re.split(r"[^a-z]+", name) if w]
            known = FURNITURE.intersection(words)
            # Within an article, "share-prices" is no more than a name.
            if in_article or tag in ARTICLE:
                known = known if FURNITURE.union(NEUTRAL).issuperset(words) else None
            if known and words[0] not in BESIDE:
                return self.OUT if in_article or OTHERS & known else self.AROUND
        return self.IN

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.text.append(" ")
        for ends in ENDS:
            if tag in ends:
                self.end_element(*ends[tag])
        if tag in VOID:
            return
        in_article = self.innermost(ARTICLE) >= 0
        self.open.append((tag, self.part, self.state))
        self.places[tag].append(len(self.open) - 1)
        if self.state == self.IN or self.state == self.AROUND and tag in ARTICLE:
            self.state = self.state_within(tag, attrs, in_article)
        if tag in PARTS and not in_article:
            self.parts += 1
            self.part = self.parts
            if tag in ARTICLE and self.state == self.IN:
                self.articles.add(self.part)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag not in INLINE:
            self.end_block()
        self.end_element({tag})

    def handle_data(self, data):
        if self.state == self.IN:
            self.text.append(data)
            if self.places["a"]:
                self.linked[self.part] += len(data.strip())


def content_parts(blocks: list[tuple[int, str, int]]) -> set[int]:
    """The parts of the page whose text is mostly dense."""
    parts = {part for part, _, _ in blocks}
    if len(parts) < 2:
        return parts
    ratio = np.array([len(text) / max(tags, 1) for _, text, tags in blocks])
    reach = np.arange(-4, 5)
    kernel = np.exp(-0.5 * (reach / SMOOTHING) ** 2)
    smooth = (np.convolve(ratio, kernel, "full") / np.convolve(np.ones(len(ratio)), kernel, "full"))[4:-4]
    low, high = smooth.min(), smooth.max()
    while True:  # two means on a line: the border moves until it stays
        border = (low + high) / 2
        upper = smooth >= border
        new = smooth[~upper].mean() if not upper.all() else low, smooth[upper].mean()
        if np.allclose(new, (low, high)):
            break
        low, high = new
    dense, total = defaultdict(int), defaultdict(int)
    for (part, text, _), chosen in zip(blocks, upper, strict=True):
        total[part] += len(text)
        dense[part] += len(text) * bool(chosen)
    return {part for part in parts if 2 * dense[part] >= total[part]}


def unlinked_parts(blocks: list[tuple[int, str, int]], linked: dict[int, int]) -> set[int]:
    """The parts of the page with less than a third of their text in links."""
    total = defaultdict(int)
    for part, text, _ in blocks:
        total[part] += len(text)
    return {part for part, size in total.items() if 3 * linked.get(part, 0) < size}


def main_text(html: str) -> str:
    """The article of a page: its blocks in order, joined by single spaces."""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    chosen = parser.articles & {part for part, _, _ in parser.blocks}
    if not chosen:
        chosen = content_parts(parser.blocks) | unlinked_parts(parser.blocks, parser.linked)
    return " ".join(text for part, text, _ in parser.blocks if part in chosen)


def extract_text(pages: DataFrame, keys: list[str], html_col: str = "html") -> DataFrame:
    """The ``keys`` columns and the main ``text`` of each page.

    Character references are decoded and white space becomes single spaces;
    nothing of the article is cut. Null and empty pages, and pages without an
    article, have an empty text. Repeated rows are read each on its own, and
    other columns are ignored.
    """
    return map_texts(pages, keys, html_col, lambda: lambda texts: {"text": [main_text(t) for t in texts]},
                     "text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, the form in which pages join a training corpus."""
    pages = extract_text(read_table(spark, data_dir, "pages"), ["page_id", "url"])
    return pages.withColumn("n_chars", F.char_length("text").cast("bigint"))
