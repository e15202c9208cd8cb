"""Main text of web pages, by two passes of rules over their blocks.

The first pass decides blocks by where they stand, their length, how much of
them is link text and how dense stop words are. The second gives blocks that
stay undecided, mostly short ones, the label of the nearest decided neighbour.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

from pyspark.sql import Column, functions as F

#: Common words of English, German, Spanish and French.
STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was were will with not but have has "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu auch es sie wir "
    "al con del el en la las lo los no para por que se su un una y más como "
    "à au aux avec ce dans de du elle est et il le les ne pas pour qui sur une des sont".split()
)
#: Elements whose text is never shown as text, or is for input.
UNREAD = "script style noscript template title svg math iframe object canvas select textarea button"
#: Elements that end a block; br and others are white space or nothing.
BLOCK = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that hold other blocks, so that what they say of themselves holds for these.
CONTAINER = frozenset("article aside blockquote details dialog div dl fieldset figure footer form header main menu nav ol section table td ul".split())
ASIDE = frozenset("aside dialog footer menu nav".split())
#: Whole names in a class, id or role of texts by or for others, which are as dense as an article's.
_OTHER = re.compile(r"(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|newsletter|subscribe|comments?|disqus|replies|related|recommended)", re.I)
#: Whole names of parts that mostly hold no text, but may be wrapped around the article.
_NAMED_SO = re.compile(r"(?:popup|modal|overlay|signup|login|side-?bar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|site-?header|share|sharing|social|widget|toolbar|pagination|search|complementary|contentinfo)", re.I)
#: What follows in names such as has-sidebar or page-with-menu tells of the layout, not of what the part holds.
_LAYOUT = re.compile(r"(?:^|[-_])(?:has|no|with|without)[-_].*", re.I)
_TOKEN = re.compile(
    r"<!--(?:.*?--!?>|.*)|<(?P<unread>" + UNREAD.replace(" ", "|") + r")\b(?:.*?</(?P=unread)\s*>|.*)"
    r"""|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?>(?:[^>"']|"[^"]*"|'[^']*')*)>|[^>]*(?:>|$))|<[!?/][^>]*(?:>|$)""", re.I | re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_LONG, _DENSE, _LINKED = 70, 0.12, 0.5


def _called(names: list[str], wanted: re.Pattern, parts: slice = slice(None)) -> bool:
    """Whether a name, or one of the ``parts`` that it has between hyphens and underscores, is ``wanted``."""
    names = [_LAYOUT.sub("", n) for n in names]
    return any(wanted.fullmatch(x) for n in names for x in (n, *re.split("[-_]", n)[parts]))


@dataclass
class Block:
    """Text of one block, the share of it in links, and where it stands: article, page, named (in a form, or by a name), other or beside."""

    text: str
    linked: float
    place: str


def blocks(page: str) -> list[Block]:
    """Blocks that have text, in page order, with character references decoded and white space as single spaces."""
    out: list[Block] = []
    text: list[str] = []
    open_: list[tuple[str, str]] = []
    links, linked, at = 0, 0, 0

    def end() -> None:
        nonlocal linked
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            out.append(Block(words, min(linked / len(words), 1.0), open_[-1][1] if open_ else "page"))
        text.clear()
        linked = 0

    for m in _TOKEN.finditer(page):
        if m.start() > at:
            text.append(page[at : m.start()])
            linked += (m.start() - at) * (links > 0)
        at = m.end()
        name = (m["name"] or "").lower()
        if name == "a":
            links = 0 if m["close"] else 1
        elif name == "br":
            text.append(" ")
        elif name in BLOCK:
            end()
            links = 0
            if name not in CONTAINER:
                continue
            if m["close"]:
                if at_ := next((i for i in range(len(open_), 0, -1) if open_[i - 1][0] == name), 0):
                    del open_[at_ - 1 :]
            else:
                place = open_[-1][1] if open_ else "page"
                names = [n for value in _NAMED.findall(m["rest"]) for n in value.strip("\"'").split()]
                if name in ("article", "main"):  # a teaser or comment can be one, too; its other names are often topics
                    place = "other" if place in ("beside", "other") or _called(names, _OTHER, slice(1)) else "article"
                elif place == "beside" or name in ASIDE or name == "header" and place != "article":
                    place = "beside"
                elif place == "other" or _called(names, _OTHER):
                    place = "other"
                elif name == "form" or _called(names, _NAMED_SO):
                    place = "named"
                open_.append((name, place))
    text.append(page[at:])
    end()
    return out


def _decide(block: Block) -> bool | None:
    """First pass: True is main text, False is not, None is undecided."""
    if block.place == "beside" or block.linked > _LINKED and len(block.text) > 1:
        return False
    words = block.text.lower().split()
    dense = sum(w.strip(".,;:!?") in STOP_WORDS for w in words) / len(words)
    return True if len(block.text) >= _LONG and dense >= _DENSE else None


def main_text(page: str | None) -> str:
    """Main text of a page, blocks joined by an empty line; empty if the page is null or has none.

    An undecided block between neighbours as near as each other goes with the
    next one. If nothing of its part of the page is decided, it is main text in
    an article (or main) element, or anywhere but in named parts on a page without one.
    Forms and parts named like menus or sidebars count only on a page without main text
    elsewhere; comments, notices and the like only if those have none either.
    """
    found = blocks(page or "")
    has_article = any(b.place == "article" for b in found)
    first = [_decide(b) for b in found]
    rank = [{"named": 1, "other": 2}.get(b.place, 0) for b in found]
    best = min((r for b, r, yes in zip(found, rank, first) if yes or b.place == "article" and yes is None), default=2)
    first = [yes if r <= best else False for r, yes in zip(rank, first)]
    alone = {"article": True, "page": not has_article}
    near: list[tuple[float, bool]] = []
    for order in (range(len(found) - 1, -1, -1), range(len(found))):
        distance, label, place, side = float("inf"), False, None, {}
        for i in order:
            if found[i].place != place:
                distance, label, place = float("inf"), alone.get(found[i].place, False), found[i].place
            distance, label = (0, first[i]) if first[i] is not None else (distance + 1, label)
            side[i] = (distance, label)
        near.append(side)
    after, before = near
    return "\n\n".join(b.text for i, b in enumerate(found) if (after[i] if after[i][0] <= before[i][0] else before[i])[1])


def extract_main_text(page: Column) -> Column:
    """Main text of each page in a column of HTML."""
    return F.pandas_udf(lambda pages: pages.map(main_text), "string")(page.cast("string"))
