"""Main text of web pages: boosted trees over DOM nodes, decoded as a tree.

Every element gets features of its text, links, attributes, depth and
siblings.  Trees score whether it holds main text, and decoding picks the best
set of elements in which no element is kept below a rejected one.

The trees learn from a sample of pages whose own markup names the article, and
from the same texts laid out in other ways: with plain ``div`` elements, class
names of many kinds, or none.
"""

from __future__ import annotations

import random
import re
from html import escape
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tteflow.llm.boosting import BoostedTrees

#: Elements that stand within a line of text.
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = frozenset("head script style template noscript svg math iframe object select textarea button title "
                   "audio video canvas datalist".split())
#: Elements that a start tag of the same group ends.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
#: Elements within which those are looked for.
FENCES = frozenset("ul ol dl table div article section main aside nav footer header form body html blockquote".split())

#: Words in element names, classes and ids that speak against main text, and for it.
AGAINST = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs byline comment comments consent "
    "cookie cookies copyright disclaimer disqus feedback foot footer form gdpr header legal links login masthead menu "
    "meta modal nav navbar navigation newsletter notice notification pager pagination pagenav popup promo promoted "
    "recommended register related reply replies respond search share sharing sidebar signup skip social sponsor "
    "sponsored subscribe subscription tags toolbar topbar widget".split())
IN_FAVOUR = frozenset("article articlebody body content entry main news page post story text".split())
LAYOUT = ("menu nav navbar|header masthead topbar|cookie-notice consent-banner notice alert gdpr|ad advert ad-banner "
          "sponsored promo|sidebar widget related-links aside|comments comment-list disqus replies|newsletter-form "
          "search-form login subscribe|footer site-footer copyright legal")
KEEP = "data-main"


class Page(HTMLParser):
    """The elements of a page in document order, as parallel lists.

    ``order`` lists texts and block edges: (element, text), where a null text
    ends a block.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.tokens, self.keep = ["html"], [-1], [frozenset()], [None]
        self.order: list[tuple[int, str | None]] = []
        self.stack = [0]
        #: Places in the stack of the open elements of each name.
        self.open: dict[str, list[int]] = {}
        self.feed(html if isinstance(html, str) else "")
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body") and len(self.stack) == 1 and tag == "html":
            return
        if tag not in INLINE:
            self._end_open(SIBLINGS.get(tag, {"p"}), FENCES)
        values = dict(attrs)
        named = " ".join(filter(None, (values.get("class"), values.get("id"), values.get("role"))))
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()) if named else ()
        self.tags.append(tag)
        self.parents.append(self.stack[-1])
        self.tokens.append(frozenset(words))
        self.keep.append(values.get(KEEP))
        node = len(self.tags) - 1
        if tag == "br":
            self.order.append((self.stack[-1], " "))
        elif tag not in INLINE:
            self.order.append((node, None))
        if tag not in VOID:
            self.open.setdefault(tag, []).append(len(self.stack))
            self.stack.append(node)

    def handle_endtag(self, tag: str) -> None:
        if self.open.get(tag):
            self._close(self.open[tag][-1])

    def handle_data(self, data: str) -> None:
        self.order.append((self.stack[-1], data))

    def _innermost(self, tags: set[str] | frozenset) -> int:
        return max((self.open[tag][-1] for tag in tags if self.open.get(tag)), default=0)

    def _end_open(self, tags: set[str], fences: frozenset) -> None:
        depth = self._innermost(tags)
        if depth and depth >= self._innermost(fences):
            self._close(depth)

    def _close(self, depth: int) -> None:
        ended = [self.tags[n] for n in self.stack[depth:]]
        if any(tag not in INLINE for tag in ended):
            self.order.append((self.stack[depth], None))
        for tag in ended:
            self.open[tag].pop()
        del self.stack[depth:]

    def text(self, kept: np.ndarray) -> str:
        """Blocks of the kept elements, one per line."""
        blocks, pieces = [], []
        for node, text in [*self.order, (0, None)]:
            if text is not None:
                if kept[node]:
                    pieces.append(text)
            elif pieces:
                blocks.append(" ".join("".join(pieces).split()))
                pieces = []
        return "\n".join(b for b in blocks if b)


def node_features(page: Page) -> np.ndarray:
    """One row of features per element."""
    n = len(page.tags)
    own, marks = np.zeros(n), np.zeros(n)
    for node, text in page.order:
        if text:
            own[node] += len(text)
            marks[node] += text.count(".") + text.count(",")
    parents = page.parents
    chars, links, stops, below = own.tolist(), [0.0] * n, marks.tolist(), [1.0] * n
    blocks, children, place = [0.0] * n, [0] * n, [0] * n
    for i in range(n - 1, 0, -1):
        p = parents[i]
        if page.tags[i] == "a":
            links[i] = chars[i]
        chars[p] += chars[i]
        links[p] += links[i]
        stops[p] += stops[i]
        below[p] += below[i]
        blocks[p] += blocks[i] + (page.tags[i] not in INLINE)
    rows = np.zeros((n, 20))
    depth, against, favour = [0] * n, [0] * n, [0] * n
    total = max(1.0, chars[0])
    for i in range(n):
        p, tag = parents[i], page.tags[i]
        bad = len(page.tokens[i] & AGAINST) + (tag in AGAINST)
        good = len(page.tokens[i] & IN_FAVOUR) + (tag in ("article", "main"))
        if p >= 0:
            place[i] = children[p]
            children[p] += 1
            depth[i] = depth[p] + 1
        against[i], favour[i] = bad + (against[p] if p >= 0 else 0), good + (favour[p] if p >= 0 else 0)
        size = chars[i]
        rows[i, :14] = (
            depth[i], size, size / below[i], links[i] / (size + 1), stops[i] / (size + 1), blocks[i], size / total,
            bad, good, against[i], favour[i], tag in HIDDEN, tag in INLINE, tag in ("ul", "ol", "li", "table", "form"))
    up = np.array(parents)
    up[0] = 0
    kids = np.maximum(1, np.array(children))[up]
    rows[:, 14] = kids
    rows[:, 15] = np.array(place) / kids
    rows[:, 16] = rows[up, 1] / kids  # mean text of the siblings
    rows[:, 17] = rows[:, 1] / (rows[up, 1] + 1)
    rows[:, 18] = rows[up, 3]
    rows[:, 19] = [t in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre") for t in page.tags]
    return rows


def decode(page: Page, odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of elements in which no kept element lies below a rejected one."""
    keep = -np.logaddexp(0, -odds)
    drop = -np.logaddexp(0, odds)
    best, none = keep.tolist(), drop.tolist()
    for i in range(len(best) - 1, 0, -1):
        if page.tags[i] in HIDDEN:
            best[i] = -np.inf
        p = page.parents[i]
        best[p] += max(best[i], none[i])
        none[p] += none[i]
    kept = np.zeros(len(best), bool)
    kept[0] = True  # text outside all elements is the page's own
    for i in range(1, len(best)):
        kept[i] = kept[page.parents[i]] and best[i] >= none[i]
    return kept


def _labels(page: Page, main: set[int] | None = None) -> np.ndarray:
    """1 for elements that hold main text: inside a main element and outside what its markup sets apart."""
    n = len(page.tags)
    inside, holds = np.zeros(n, bool), np.zeros(n, bool)
    for i in range(1, n):
        opens = page.keep[i] is not None or page.tags[i] in ("article", "main")
        apart = page.tags[i] in HIDDEN or page.tags[i] in AGAINST or bool(page.tokens[i] & AGAINST)
        inside[i] = (inside[page.parents[i]] or opens) and not apart
    for i in range(n - 1, 0, -1):
        holds[i] |= inside[i]
        holds[page.parents[i]] |= holds[i]
    return holds.astype(int)


def _laid_out(paragraphs: list[str], rng: random.Random) -> str:
    """The paragraphs as the article of a page with an invented layout."""
    def short(words: int = 8) -> str:
        start = rng.choice(paragraphs).split()
        at = rng.randrange(max(1, len(start)))
        return escape(" ".join(start[at:at + rng.randint(1, words)]))

    def box(names: str) -> str:
        name = rng.choice(names.split())
        tag = rng.choice(["div", "div", "section", "ul", "aside", "form"])
        words = 40 if any(k in names for k in ("comment", "notice", "advert")) else 8
        items = "".join(
            rng.choice(["<p>{}</p>", "<li><a href='#'>{}</a></li>", "<div>{}</div>"]).format(short(words))
            for _ in range(rng.randint(1, 8)))
        return f'<{tag} {rng.choice(["class", "id"])}="{name}">{items}</{tag}>'

    boxes = [box(names) for names in LAYOUT.split("|") if rng.random() < 0.6]
    if rng.random() < 0.5:
        links = "".join(f"<a href='#'>{short(3)}</a> " for _ in range(rng.randint(1, 9)))
        boxes.insert(rng.randint(0, len(boxes)), f'<div id="{rng.choice(["top", "c2", "x"])}">{links}</div>')
    cut = rng.randint(0, len(boxes))
    body = [f"<h1>{short()}</h1>", *(f"<p>{escape(p)}</p>" for p in paragraphs)]
    if rng.random() < 0.4:
        body.insert(rng.randint(1, len(body)), box(rng.choice(LAYOUT.split("|"))))
    if rng.random() < 0.2:  # paragraphs right in the body, without an element around them
        bare = "".join(re.sub(r"^<(h1|p)>", rf'<\1 {KEEP}="1">', piece) for piece in body)
        return f"<html><body>{''.join(boxes[:cut])}{bare}{''.join(boxes[cut:])}</body></html>"
    tag = rng.choice(["article", "main", "div", "div", "section", "td"])
    name = rng.choice(["", ' class="content"', ' id="main"', ' class="post entry"', ' class="story-body"', ' class="c1"'])
    article = f'<{tag} {KEEP}="1"{name}>{"".join(body)}</{tag}>'
    if tag == "td":
        article = f"<table><tr>{article}</tr></table>"
    return f"<html><body>{''.join(boxes[:cut])}{article}{''.join(boxes[cut:])}</body></html>"


def train(pages: list[str], seed: int = 7) -> BoostedTrees:
    """Fit the trees to pages that name their article, and to other layouts of their texts."""
    rng, x, y = random.Random(seed), [], []
    for html in pages:
        page = Page(html)
        labels = _labels(page)
        if not labels.any():
            continue
        x.append(node_features(page))
        y.append(labels)
        paragraphs = [t for t in page.text(labels.astype(bool)).split("\n") if t]
        for _ in range(2 if paragraphs else 0):
            other = Page(_laid_out(paragraphs, rng))
            x.append(node_features(other))
            y.append(_labels(other))
    if not x:
        return train([f"<article><p>{'Plain words, in a row. ' * n}</p></article>" for n in range(1, 40)], seed)
    return BoostedTrees().fit(np.concatenate(x), np.concatenate(y))


def fit(pages: DataFrame, sample: int = 300, longest: int = 1 << 15) -> BoostedTrees:
    """Train on the ``sample`` pages with the smallest hashed ids and at most ``longest`` bytes."""
    usable = pages.where((F.octet_length("html") <= longest) & F.col("page_id").isNotNull())
    chosen = usable.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(sample)
    rows = usable.select("page_id", "html").join(F.broadcast(chosen), "page_id").collect()
    return train([r["html"] for r in sorted(rows)])


def main_text(pages: list[str | None], trees: BoostedTrees) -> list[str]:
    """Main text of every page; empty where there is none."""
    out = []
    for start in range(0, len(pages), 200):
        parsed = [Page(html) for html in pages[start:start + 200]]
        features = [node_features(p) for p in parsed]
        odds = np.split(trees.log_odds(np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
        out += [page.text(decode(page, o)) for page, o in zip(parsed, odds)]
    return out


def extract(pages: DataFrame, trees: BoostedTrees) -> DataFrame:
    """Add ``text``, the main text of ``html``.

    Blocks stand in page order, one per line, with character references decoded
    and white space within a block turned into single spaces.  Null and empty
    pages give an empty text; repeated rows are treated alike.
    """

    def run(html: pd.Series) -> pd.Series:
        return pd.Series(main_text(html.tolist(), trees), dtype=object)

    return pages.withColumn("text", F.pandas_udf(run, "string")(F.col("html")))
