"""The text blocks of a web page, and the outline of the elements that hold them."""

from __future__ import annotations

import json
import re
from html.parser import HTMLParser

# Elements that never hold an article's text, and words in class, id or role that say the same.
OUTSIDE = frozenset("script style noscript template iframe object svg canvas head title nav footer aside form button select "
                    "textarea dialog menu audio video map datalist".split())
HINTS = frozenset("ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion banner cookie cookies "
                  "consent gdpr notice notices notification alert popup modal overlay newsletter subscribe subscription signup login "
                  "comment comments commentlist respond reply replies disqus discussion sidebar widget widgets related recommended "
                  "share sharing social menu nav navbar navigation breadcrumb breadcrumbs footer masthead topbar toolbar pagination "
                  "pager complementary contentinfo search hidden".split())
# These hold a whole page or article, so only hints on what the article itself is count.
ARTICLE = frozenset(("article", "main"))
ARTICLE_HINTS = HINTS & frozenset("ad ads advert advertisement sponsored promo comment comments reply related recommended".split())
BLOCKS = frozenset("html body main article section div header h1 h2 h3 h4 h5 h6 p ul ol li dl dt dd table thead tbody tfoot tr caption "
                   "blockquote pre figure figcaption address hr hgroup details summary fieldset legend center".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening element ends open ones of these kinds, as far up as the nearest of the others.
ENDS = {"li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "tr": (("tr",), ("table",)),
        "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")), "option": (("option",), ("select",))}
# Deeper elements belong to the one at this level.
DEPTH = 60
# Like neighbours beyond so many count as one more of the last.
LIKE = 4
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_outside(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    if tag in OUTSIDE:
        return True
    if tag in ("html", "body"):
        return False
    hints = ARTICLE_HINTS if tag in ARTICLE else HINTS
    for name, value in attributes:
        if name == "hidden" or (name == "style" and value and "display:none" in value.replace(" ", "").lower()):
            return True
        if name in ("class", "id", "role") and value:
            for part in value.split():
                words = [w.lower() for w in _WORDS.findall(part)]
                # "has-sidebar" and "no-comments" describe what is around or missing.
                if words and words[0] not in ("has", "no", "with", "without") and not hints.isdisjoint(words):
                    return True
    return False


class _Element:
    __slots__ = ("tag", "label", "children", "outside", "article", "parent", "depth")

    def __init__(self, tag: str, label: str, parent: _Element | None, outside: bool, article: bool):
        self.tag, self.label, self.parent, self.children = tag, label, parent, []
        self.outside, self.article = outside, article
        self.depth = parent.depth + 1 if parent else 0


class _Page(HTMLParser):
    """Builds a tree of block elements whose leaves are ``(text, letters in menu links, in an article)``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Element("", "", None, False, False)
        self.open, self.parts, self.linked = [], [], 0
        self.links = 0

    def flush(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                # An article's own links, and headings that link to their page, don't make a menu.
                menu = not self.at.article and self.at.tag not in ("h1", "h2", "h3")
                self.at.children.append((text, min(self.linked, len(text)) * menu, self.at.article))
            self.parts, self.linked = [], 0

    def handle_data(self, data: str) -> None:
        if not self.at.outside:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "br" or tag in ("td", "th"):
            self.handle_data(" ")
        if tag in VOID:
            if tag == "hr":
                self.flush()
            return
        if tag in ENDS:
            self.end(*ENDS[tag])
        elif tag in BLOCKS:
            self.end(("p",), ("div", "section", "article", "td", "li", "blockquote", "body"))
        outside = self.at.outside or _is_outside(tag, attributes) or (tag == "header" and not self.at.article)
        if tag not in BLOCKS and outside == self.at.outside:
            self.links += tag == "a"
            self.open.append((tag, None))
            return
        self.flush()
        label = " ".join([tag, *(re.sub(r"\d+", "", v) for n, v in attributes if n in ("class", "id") and v)])
        parent = self.at if self.at.depth < DEPTH else self.at.parent
        element = _Element(tag, label, parent, outside, self.at.article or tag in ARTICLE)
        if not outside:
            parent.children.append(element)
        self.open.append((tag, self.at))
        self.at = element

    def end(self, tags: tuple[str, ...], stops: tuple[str, ...]) -> None:
        """Close the innermost open element of ``tags`` and all within it, unless one of ``stops`` is nearer."""
        for place in range(len(self.open) - 1, -1, -1):
            tag = self.open[place][0]
            if tag in tags:
                for closed, before in reversed(self.open[place:]):
                    self.links -= closed == "a" and before is None
                    if before is not None:
                        self.flush()
                        self.at = before
                del self.open[place:]
                return
            if tag in stops:
                return

    def handle_endtag(self, tag: str) -> None:
        # A stray inline end tag doesn't close the blocks around it.
        self.end((tag,), () if tag in BLOCKS or tag in OUTSIDE else tuple(BLOCKS))


def page_blocks(html: str) -> tuple[str, list[tuple[int, str, int]]]:
    """The outline of a page's elements, and its blocks: element, text, and letters in links that may be a menu's.

    The outline lists depth and label of each element that holds text, in
    page order.  Elements that can't be part of an article are left out, and so
    is everything outside ``article`` or ``main`` where a page has them.
    """
    page = _Page()
    page.feed(html)
    page.close()
    page.flush()
    outline, blocks = [], []
    # Elements in page order; each entry is an element or text, and its parent's place in the outline.
    stack, seen = [(page.root, -1, 0)], {}
    while stack:
        node, above, depth = stack.pop()
        if isinstance(node, tuple):
            blocks.append((above, *node))
            continue
        place = len(outline)
        like = seen.setdefault((above, node.label), [])
        if len(like) < (1 if node.tag in ("p", "li", "tr", "dt", "dd") else LIKE):
            like.append(place)
            outline.append((depth, node.label))
        else:
            place = like[-1]
        stack.extend((child, place, depth + 1) for child in reversed(node.children))
    if any(article for *_, article in blocks):
        blocks = [b for b in blocks if b[3]]
    return json.dumps(outline, ensure_ascii=False), [b[:3] for b in blocks]
