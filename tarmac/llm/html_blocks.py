"""Leaf text blocks of an HTML page with the features that tell article from frame."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

COMMENT_OR_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attrs>(?:"[^"]*"|'[^']*'|[^"'>])*+)(?:>|\Z)"""
    r"""|<(?P<end2>/?)(?P<tag2>[A-Za-z][^\s/>]*)[^>]*(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+")

# Elements whose content is never text of the page.  That of the first four is no
# markup, so without a closing tag it goes on to the end of the page.
RAW = {"script", "style", "title", "textarea"}
HIDDEN = {"noscript", "template", "svg", "iframe", "object", "canvas", "select", "annotation", "annotation-xml"}
SELF_CLOSING = {"svg", "annotation", "annotation-xml"}
HIDDEN_TAG = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?P<raw>{"|".join(sorted(RAW))})(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*(?:>|\Z)|\Z)"""
    rf"""|<(?P<end>/?)(?P<tag>{"|".join(sorted(HIDDEN))})(?=[\s/>])"""
    r"""(?:(?P<attrs>(?:"[^"]*"|'[^']*'|[^"'>])*+)(?:>|\Z)|[^>]*(?:>|\Z))""", re.S | re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK = set(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main "
    "menu nav ol optgroup option p pre section summary table tbody td tfoot th thead tr ul".split())
# An opening tag ends an element of these that is still open.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
        "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}

# Words in class names, ids and roles that hint at what an element is for.
HINTS = set(
    "ad ads advert advertisement alert article banner bar body breadcrumb breadcrumbs byline comment "
    "comments consent content cookie copyright disqus entry footer form gdpr header legal login main "
    "masthead menu meta modal nav navigation newsletter notice pagination popup post privacy promo "
    "recommended related replies reply respond search share sharing sidebar signup social sponsor "
    "sponsored story subscribe tags teaser text toolbar widget".split())


# Elements that set a part of the page apart, as named hints do.
PARTS = {"article", "aside", "footer", "form", "header", "main", "nav"}


class Block(NamedTuple):
    text: str
    features: frozenset[str]
    label: str | None


class _Open(NamedTuple):
    tag: str
    features: frozenset[str]
    label: str | None


def _element(tag: str, attrs: str, parent: _Open) -> _Open:
    marks, label = {f"in:{tag}"} if tag in BLOCK or tag == "a" else set(), parent.label
    if attrs:
        for name, *values in ATTRIBUTE.findall(attrs):
            value, name = "".join(values), name.lower()
            if name in ("class", "id", "role", "itemprop"):
                marks |= {f"hint:{w}" for w in map(str.lower, NAME_PART.findall(value)) if w in HINTS}
            elif name == "hidden" or name == "style" and re.search(r"display\s*:\s*none", value):
                marks.add("hidden")
            elif name == "data-label":
                label = value
    inherited = parent.features
    nearest = {f"nearest:{m}" for m in marks if m.startswith("hint:") or tag in PARTS}
    if nearest:
        inherited = {f for f in inherited if not f.startswith("nearest:")}
    return _Open(tag, frozenset(inherited | marks | nearest), label)


def _text_features(text: str, linked: int) -> set[str]:
    words = text.count(" ") + 1
    size = next(str(limit) for limit in (1, 3, 7, 15, 40, 10 ** 9) if words <= limit)
    share = linked / max(1, len(text))
    found = {f"words:{size}", "links:" + ("none" if share < 0.05 else "some" if share < 0.5 else "most")}
    if text[-1] in ".!?:;…。！？\"'”»)":
        found.add("ends:sentence")
    if "©" in text[:200] or "©" in text[-200:]:
        found.add("copyright")
    return found


def _hidden_ends(page: str) -> dict[int, int]:
    """Where the hidden elements that have a closing tag start and end."""
    ends, stack, open_tags = {}, [], dict.fromkeys(HIDDEN, 0)
    for match in HIDDEN_TAG.finditer(page):
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if not match["end"]:
            if tag not in SELF_CLOSING or not (match["attrs"] or "").endswith("/"):
                stack.append((tag, match.start()))
                open_tags[tag] += 1
        elif open_tags[tag]:
            inner = None
            while inner != tag:
                inner, start = stack.pop()
                open_tags[inner] -= 1
            ends[start] = match.end()
    return ends


def blocks(page: str | None) -> list[Block]:
    """The page's text blocks in order, each with white space collapsed.

    A block is the text between two tags of block elements.  Broken markup is
    read on as far as it goes: unclosed elements end with their parent and hide
    nothing, and a tag cut off by the end of the page is no text.
    """
    page = page or ""
    root = _Open("", frozenset({"bias"}), None)
    stack, open_tags, out = [root], {}, []
    known: dict[tuple, _Open] = {}  # most elements of a page repeat a few shapes
    parts: list[str] = []
    linked = position = 0
    hidden_ends: dict[int, int] | None = None

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                top = stack[-1]
                out.append(Block(text, top.features | _text_features(text, linked), top.label))
            parts.clear()
        linked = 0

    def close(tag: str) -> None:
        while stack[-1].tag != tag:
            open_tags[stack.pop().tag] -= 1
        open_tags[stack.pop().tag] -= 1

    while position < len(page):
        start = page.find("<", position)
        match = COMMENT_OR_TAG.match(page, start) if start >= 0 else None
        if start < 0:
            start = len(page)
        if start > position or not match:
            stop = start if match or start == len(page) else start + 1
            text = html.unescape(page[position:stop])
            parts.append(text)
            linked += len(text) if open_tags.get("a") else 0
        if not match:
            position = start + 1
            continue
        position = match.end()
        tag = (match["tag"] or match["tag2"] or "").lower()
        if not tag:
            continue
        if match["end"] or match["end2"]:
            if tag in BLOCK:
                flush()
            if open_tags.get(tag):
                close(tag)
            continue
        if tag in HIDDEN:
            if hidden_ends is None:
                hidden_ends = _hidden_ends(page)
            if start in hidden_ends:
                position = hidden_ends[start]
                continue
        in_math = open_tags.get("math") and tag not in BLOCK | VOID
        if (tag in ("svg", "math") or in_math) and (match["attrs"] or "").endswith("/"):
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(page, position)
            position = end.end() if end else len(page)
        elif tag in VOID:
            if tag == "hr":
                flush()
            elif tag == "br":  # the others stand inside words, too
                parts.append(" ")
        else:
            if tag in BLOCK:
                flush()
                for old in ENDS.get(tag, {"p"}):
                    if open_tags.get(old) and any(e.tag == old for e in stack[-4:]):
                        close(old)
            shape = (tag, match["attrs"], stack[-1].features, stack[-1].label)
            if shape not in known:
                known[shape] = _element(tag, match["attrs"] or "", stack[-1])
            stack.append(known[shape])
            open_tags[tag] = open_tags.get(tag, 0) + 1
    flush()
    return out
