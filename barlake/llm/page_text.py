"""Read the text blocks of an HTML page with the path of the container each lies in."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from typing import NamedTuple

#: Elements that never hold article text.
SKIPPED = frozenset(
    "aside button canvas datalist dialog footer form head iframe menu nav noscript object script select style "
    "svg template textarea title video audio".split()
)
#: Words in a class, id or role that mark an element as something other than article text.
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices popup "
    "promo promotion related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements whose content is read as characters up to their end tag.
RAW = frozenset("script style textarea title iframe noscript".split())
#: Elements that the path of a text block names.
CONTAINERS = frozenset("html body div section article main td header".split()) | SKIPPED
#: Elements that run within a line of text; all others start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>",
    re.S,
)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_PARTS = re.compile(r"[^a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
_DIGITS = re.compile(r"\d+")


class Block(NamedTuple):
    """A line of text, its container's path, and how many of its characters are links."""

    path: str
    text: str
    linked: int


@dataclass
class _Named:
    """An element with a listed name, which may be a wrapper of the page all the same."""

    exact: bool  # a whole name is made of listed words, as in "sidebar" but not in "has-sidebar"
    chars: int = 0  # text in it outside links
    holds: set[str] = field(default_factory=set)  # which of article and main are in it

    def wraps(self, page_chars: int, article_elsewhere: bool) -> bool:
        """Whether the page's article is in it, so that its name must not decide."""
        most = self.chars * 2 > page_chars and not article_elsewhere
        return "main" in self.holds or (most and ("article" in self.holds or not self.exact))


def _element(tag: str, attributes: str) -> tuple[str, bool, _Named | None]:
    """A container's general name, whether its content is skipped, and its mark if its name is a listed one."""
    names = {k.lower(): a or b or c for k, a, b, c in _NAMES.findall(attributes)} if attributes else {}
    tokens = [set(_PARTS.split(_CAMEL.sub(" ", t).lower())) - {""} for t in " ".join(names.values()).split()]
    words = set().union(*tokens)
    skipped = tag in SKIPPED or (tag == "article" and not {"comment", "comments", "ad"}.isdisjoint(words))
    named = None
    if tag not in ("html", "body", "main", "article") and not SKIPPED_NAMES.isdisjoint(words):
        named = _Named(any(t and t <= SKIPPED_NAMES for t in tokens))
    classes = sorted(names.get("class", "").split())
    name = ".".join([tag, *(_DIGITS.sub("0", c) for c in classes)])
    return name, skipped or bool(attributes and _HIDDEN.search(attributes)), named


def _tag_at(parts: list[str], *tags: str) -> int | None:
    return next((i for i, part in enumerate(parts) if part.split(".")[0] in tags), None)


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, without those that no article text can be in.

    An element with a listed name is left out, unless the page's article is in it: it
    holds the main element, or most of the text outside links while no article stands
    elsewhere. Without an article in it, its name must also say more than listed words.
    """
    found: list[tuple[Block, tuple[_Named, ...]]] = []
    stack: list[tuple[str, str, bool, tuple[_Named, ...]]] = []  # tag, path, whether skipped, named elements around
    text: list[str] = []
    page, at, linked, in_link = page or "", 0, 0, False
    # A link may hold whole blocks, if one starts before any text in it does. It ends with the container it is in.
    link_text, link_depth = False, None
    page_chars, article_elsewhere = 0, False

    def end_block() -> None:
        nonlocal linked, page_chars
        line = " ".join("".join(text).split())
        if line:
            around = stack[-1][3] if stack else ()
            found.append((Block(stack[-1][1] if stack else "", line, linked), around))
            chars = max(0, len(line) - linked)
            page_chars += chars
            for element in around:
                element.chars += chars
        text.clear()
        linked = 0

    while at < len(page):
        match = _MARKUP.search(page, at)
        end = match.start() if match else len(page)
        if end > at and not (stack and stack[-1][2]):
            part = page[at:end]
            part = html.unescape(part) if "&" in part else part
            text.append(part)
            linked += len(part) if in_link else 0
            link_text = link_text or not part.isspace()
        if not match:
            break
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag:
            continue
        closing = match[1] or match[4]
        if tag in INLINE:
            if tag == "a":
                in_link, link_text, link_depth = not closing, False, None
            if tag == "br" and not (stack and stack[-1][2]):
                text.append(" ")
            continue
        end_block()
        if in_link and link_depth is None and not link_text and not closing:
            link_depth = len(stack)
        in_link = in_link and link_depth is not None
        if tag not in CONTAINERS:
            continue
        if closing:
            open_at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if open_at is not None:
                del stack[open_at:]
                in_link = in_link and len(stack) >= (link_depth or 0)
        elif tag in RAW:
            close = re.compile(rf"</{tag}[^>]*>", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif tag not in VOID:
            name, skipped, named = _element(tag, match[3] or match[6] or "")
            above = stack[-1] if stack else ("", "", False, ())
            if tag == "header":  # the heading of an article belongs to it, that of a site does not
                skipped, named = _tag_at(above[1].split("/"), "article", "main") is None, None
            skipped = above[2] or skipped
            if tag in ("article", "main") and not skipped:
                article_elsewhere = article_elsewhere or not above[3]
                for element in above[3]:
                    element.holds.add(tag)
            stack.append((tag, f"{above[1]}/{name}", skipped, (*above[3], named) if named else above[3]))
    end_block()
    return [block for block, around in found if all(e.wraps(page_chars, article_elsewhere) for e in around)]


def container(path: str) -> str:
    """The container that stands for a block: its article, else its main element, else its own."""
    parts = path.split("/")
    for tag in ("article", "main"):
        if (i := _tag_at(parts, tag)) is not None:
            return "/".join(parts[: i + 1])
    return path
