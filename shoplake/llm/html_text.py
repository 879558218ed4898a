"""Main-text extraction from web pages by line-block distribution.

A page is cut into blocks at its block-level tags. Each block's weight is the
length of its text outside links and outside elements that never hold an
article. Summed over a sliding window of blocks, the weights surge where the
article begins and dive to zero where it ends; the text between is kept. Page
sections put a gap of empty blocks around themselves, so a menu or footer next
to the article cannot bridge the dive. An advert or sidebar inside the article
is left out altogether, so it does not part the text around it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
import html
import re

import pandas as pd
from pyspark.sql import DataFrame

WINDOW = 3

#: Elements whose content is never shown as text, up to their end tag whatever stands between.
RAW_ELEMENTS = re.compile(r"<(script|style|noscript|template|svg|iframe|textarea|title|select|object|math)\b(?>[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+>.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<!\[CDATA\[|\]\]>", re.I | re.S)
TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>")
SPACE = re.compile(r"\s+")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements that belong to the page around an article.
OUTER_ELEMENTS = frozenset("nav footer aside form button dialog menu".split())
#: Words in a class, id or role that mark such parts.
OUTER_WORDS = (
    r"(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|sidebar|widget|cookies?|consent|notice|alert|popup|modal"
    r"|newsletter|subscribe|share|sharing|social|related|recommended|comments?|commentlist|respond|disqus|pagination|pager|search|login|complementary|contentinfo)"
)
OUTER_NAMES = re.compile(rf"(?:^|[\s_-]){OUTER_WORDS}(?:$|[\s_-])", re.I)
#: A section of an article may have such a word in its own name ("related-work"); there it has to be the whole name, or one of a list of pages or a box.
OUTER_SECTIONS = re.compile(rf"(?:^|\s){OUTER_WORDS}(?:[_-](?:posts?|articles?|stories|pages|links?|items?|list|box|block|section|area|form|container|wrapper))*(?:$|\s)", re.I)
#: Names that only tell how a page is laid out, or mark an article's own heading.
INNER_NAMES = re.compile(r"\b(?:(?:has|with|no|without)-[\w-]+|(?:article|entry|post|content|story)[-_]+header)\b", re.I)
#: Sections with a gap on either side, besides the article itself.
GAP_ELEMENTS = frozenset("nav header footer".split())
INLINE_ELEMENTS = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID_ELEMENTS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTENT_ELEMENTS = frozenset(("article", "main"))
#: Class or id of other elements that hold an article.
CONTENT_NAMES = re.compile(r"(?:^|\s)(?:(?:article|entry|post|story|page|main|blog)[-_]?(?:content|body|text)|content|article|post|entry|story)(?:$|\s)", re.I)
#: Elements that a later one of their kind closes, or that end with their parent.
OPTIONAL_END = frozenset("p li dt dd tr td th thead tbody tfoot option colgroup body html head".split())
_CELLS, _ROWS = frozenset(("td", "th")), frozenset(("tr", "td", "th"))
_SECTIONS = _ROWS | {"thead", "tbody", "tfoot", "colgroup"}
#: Open elements that the start of another one ends.
ENDED_BY = {
    **dict.fromkeys(
        "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split(), frozenset("p")
    ),
    "li": frozenset(("li", "p")), "dt": frozenset(("dt", "dd", "p")), "dd": frozenset(("dt", "dd", "p")), "option": frozenset(("option",)),
    "td": _CELLS | {"p"}, "th": _CELLS | {"p"}, "tr": _ROWS | {"p"}, "thead": _SECTIONS | {"p"}, "tbody": _SECTIONS | {"p"}, "tfoot": _SECTIONS | {"p"},
}


def page_blocks(page: str) -> Iterator[tuple[str, int]]:
    """Text and weight of each block in page order; gaps are empty blocks."""
    page = RAW_ELEMENTS.sub(" ", page)
    open_elements: list[tuple[str, bool, bool, bool]] = []  # name, outside the article, a section with gaps around it, holds an article
    opened: Counter[str] = Counter()  # how many of each name are open
    open_blocks: list[int] = []  # places of those that are not inline
    pieces: list[str] = []
    outside = in_link = link_length = position = 0
    in_content = in_article = in_holder = 0

    def block() -> Iterator[tuple[str, int]]:
        nonlocal link_length
        text = SPACE.sub(" ", html.unescape("".join(pieces))).strip()
        if text and not outside:
            yield text, max(0, len(text) - link_length)
        elif text and not in_holder:
            yield "", 0
        pieces.clear()
        link_length = 0

    def end_last() -> Iterator[tuple[str, int]]:
        nonlocal outside, in_link, in_content, in_article, in_holder
        name, outer, section, holder = open_elements[-1]
        if outer:
            yield from block()
        open_elements.pop()
        opened[name] -= 1
        if name not in INLINE_ELEMENTS:
            open_blocks.pop()
        outside, in_link, in_content = outside - outer, in_link - (name == "a"), in_content - (name in CONTENT_ELEMENTS)
        in_article, in_holder = in_article - (name == "article"), in_holder - holder
        if section:
            yield from [("", 0)] * WINDOW

    for tag in TAG.finditer(page):
        if tag.start() > position:
            piece = page[position : tag.start()]
            pieces.append(piece)
            link_length += len(piece) if in_link and not in_holder else 0
        position = tag.end()
        if tag[2] is None:
            continue
        closing, name = tag[1] == "/", tag[2].lower()
        if name not in INLINE_ELEMENTS:
            yield from block()
        if not closing:
            while open_blocks and open_elements[open_blocks[-1]][0] in ENDED_BY.get(name, ()):
                for _ in range(len(open_elements) - open_blocks[-1]):
                    yield from end_last()
        if name in VOID_ELEMENTS:
            continue
        if not closing:
            if tag[3].endswith("/") and name in ("path", "use"):
                continue
            names = " ".join(x for found in NAMES.findall(tag[3]) for x in found if x) if tag[3] else ""
            content = name in CONTENT_ELEMENTS
            named = name not in ("html", "body") and (not content or in_article)  # an article in another can be a comment
            marks = OUTER_SECTIONS if name == "section" and in_holder else OUTER_NAMES
            outer = name in OUTER_ELEMENTS or (name == "header" and not in_content) or (named and bool(names and marks.search(INNER_NAMES.sub("", names))))
            holder = not outer and not outside and (content or (name not in ("html", "body") and bool(CONTENT_NAMES.search(names))))
            if outer and name in INLINE_ELEMENTS:
                yield from block()
            section = (content or name in GAP_ELEMENTS) and not in_content
            if section:
                yield from [("", 0)] * WINDOW
            opened[name] += 1
            if name not in INLINE_ELEMENTS:
                open_blocks.append(len(open_elements))
            open_elements.append((name, outer, section, holder))
            outside, in_link, in_content = outside + outer, in_link + (name == "a"), in_content + content
            in_article, in_holder = in_article + (name == "article"), in_holder + holder
        elif opened[name]:
            while True:
                ended = open_elements[-1][0]
                if ended != name and ended not in OPTIONAL_END and ended not in INLINE_ELEMENTS and name in INLINE_ELEMENTS:
                    break  # a stray inline end tag closes no block around it
                yield from end_last()
                if ended == name:
                    break
    pieces.append(re.sub(r"<[a-zA-Z/!?][^>]*\Z", "", page[position:]))
    yield from block()


def extract_main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by newlines; empty if there is none."""
    blocks = list(page_blocks(page or ""))
    weights = [0] * (WINDOW - 1) + [weight for _, weight in blocks]
    best, best_weight = (0, 0), 0
    surge, run = None, 0
    for k in range(len(blocks) + 1):
        level = sum(weights[k : k + WINDOW]) if k < len(blocks) else 0
        if level and surge is None:
            surge, run = k, 0
        if level:
            run += weights[k + WINDOW - 1]
        elif surge is not None:
            if run > best_weight:
                best, best_weight = (surge, k), run
            surge = None
    return "\n".join(text for text, _ in blocks[best[0] : best[1]] if text)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars, its length in code points.

    `pages` has page_id, url and html. A null or empty page, and one without an
    article, gives an empty text. Every row gives one row, repeated ones too.
    """

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["html"].map(extract_main_text, na_action=None)
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": texts, "n_chars": texts.str.len().astype("int64")})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(extract, f"page_id {kind}, url string, text string, n_chars long")
