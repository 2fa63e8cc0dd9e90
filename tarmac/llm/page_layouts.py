"""Labelled training pages composed from common page layouts.

Each part below is markup as sites of many kinds use it, labelled ``main`` for
the article or ``frame`` for what surrounds it.  Pages are put together from
these parts with filler words, so that a model learns markup and text shape and
no particular vocabulary.
"""

from __future__ import annotations

import random
import re

# In the parts, {w} is a few words, {s} a sentence, {p} a paragraph and {l} a
# list of links.
BEFORE = (
    '<nav><ul>{l}</ul></nav>', '<div class="navbar menu">{l}</div>', '<div id="navigation">{l}</div>',
    '<header><a href="/">{w}</a><p>{w}</p></header>', '<div class="site-header"><h2>{w}</h2>{l}</div>',
    '<div class="ad">{s} {s}</div>', '<div class="advert"><p>{p}</p></div>', '<div class="ad-banner">{w}</div>',
    '<div id="cookie-notice"><p>{s}</p><button>{w}</button></div>', '<div class="alert notice">{s}</div>',
    '<div class="cookie-consent">{p}<a href="/p">{w}</a></div>', '<div role="navigation">{l}</div>',
    '<form action="/search"><label>{w}</label><button>{w}</button></form>', '<ol class="breadcrumb">{l}</ol>',
    '<aside><h3>{w}</h3><ul>{l}</ul></aside>', '<div class="sidebar"><h3>{w}</h3><p>{p}</p></div>',
    '<div class="masthead"><p>{w}</p></div>', '<div class="toolbar"><span>{w}</span></div>',
    '<p>{w}</p><div>{l}</div>', '<header>{w}</header>',
)
AFTER = (
    '<footer>&copy; {w} &middot; {s}</footer>', '<footer><p>{p}</p>{l}</footer>', '<div id="footer">{s}</div>',
    '<div class="footer copyright">&copy; {w}</div>', '<aside class="related"><h3>{w}</h3>{l}</aside>',
    '<section class="comments"><h3>{w}</h3><div class="comment"><p>{p}</p></div><div class="comment"><p>{s}</p>'
    '</div></section>', '<div id="comments"><ul><li>{p}</li><li>{s}</li></ul></div>',
    '<div class="sidebar"><p>{p}</p>{l}</div>', '<aside><p>{p}</p></aside>', '<aside><p>{s}</p></aside>',
    '<form class="newsletter"><p>{s}</p><label>{w}</label></form>', '<div class="share social">{l}</div>',
    '<ol class="comment-list"><li><p>{s}</p><p>{p}</p></li></ol>', '<div class="ad"><p>{s}</p></div>',
    '<div class="legal privacy"><p>{p}</p></div>', '<form><p>{s}</p><button>{w}</button></form>',
    '<div class="reply respond"><h3>{w}</h3><p>{s}</p></div>',
)
WITHIN = (
    '<div class="ad">{s}</div>', '<aside>{p}</aside>', '<div class="share">{l}</div>',
    '<div class="related"><h4>{w}</h4>{l}</div>', '<form><p>{s}</p></form>', '<div class="promo"><p>{s}</p></div>',
    '<div class="newsletter-signup"><p>{s}</p></div>', '<nav>{l}</nav>', '<footer><p>{s}</p></footer>',
    '<section id="comments"><h2>{w}</h2><article class="comment"><p>{p}</p></article></section>',
    '<div class="comments"><p>{s}</p><p>{p}</p></div>', '<div class="notice"><p>{s}</p></div>',
)
ARTICLE = (
    '<p>{p}</p>', '<p>{p}</p>', '<p>{s}</p>', '<p>{w}</p>', '<p>{w}.</p>', '<h2>{w}</h2>', '<p><b>{p}<br>',
    '<blockquote><p>{p}</p></blockquote>', '<ul><li>{s}</li><li>{w}</li></ul>', '<ol><li>{p}</li></ol>',
    '<pre>{w}</pre>', '<table><tr><th>{w}</th><td>{w}</td></tr></table>', '<div>{p}</div>',
    '<figure><figcaption>{s}</figcaption></figure>', '<p>{s} <a href="/x">{w}</a> {s}</p>', '<h3>{w}</h3>',
)
SHELLS = (
    '<article>{a}</article>', '<article>{a}</article>', '<main>{a}</main>', '<main><article>{a}</article></main>',
    '<div class="content">{a}</div>', '<div id="main-content">{a}</div>', '<div class="post-body entry">{a}</div>',
    '<div class="article-text">{a}</div>', '<div class="story"><section>{a}</section></div>', '<div>{a}</div>',
    '<div role="main">{a}</div>',
)


def _mark(part: str, label: str) -> str:
    """Label every element at the top of a part."""
    return f'<span data-label="{label}"></span>' + re.sub(
        r"<(\w+)", rf'<\1 data-label="{label}"', part)


def training_pages(count: int = 300, seed: int = 7) -> list[str]:
    """``count`` labelled pages; equal arguments give equal pages."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzéñüß", k=rng.randint(1, 9)))
                        for _ in range(rng.randint(low, high))).capitalize()

    def fill(part: str) -> str:
        makers = {
            "w": lambda: words(1, 6), "s": lambda: words(4, 16) + ".",
            "p": lambda: " ".join(words(3, 25) + "." for _ in range(rng.randint(1, 6))),
            "l": lambda: "".join(f'<li><a href="/{i}">{words(1, 3)}</a></li>' for i in range(rng.randint(2, 7))),
        }
        return re.sub(r"\{([wspl])\}", lambda m: makers[m[1]](), part)

    def some(parts: tuple[str, ...], low: int, high: int) -> list[str]:
        return [fill(p) for p in rng.choices(parts, k=rng.randint(low, high))]

    pages = []
    for _ in range(count):
        body = [_mark(p, "main") for p in some(ARTICLE, 1, 9)]
        if rng.random() < 0.7:
            body.insert(0, _mark(fill("<h1>{w}</h1>"), "main"))
        for part in some(WITHIN, 0, 1):
            body.insert(rng.randint(1, len(body)), _mark(part, "frame"))
        shell = rng.choice(SHELLS).replace("{a}", "".join(body))
        pages.append("<html><body>" + "".join(
            [_mark(p, "frame") for p in some(BEFORE, 1, 4)] + [shell]
            + [_mark(p, "frame") for p in some(AFTER, 1, 3)]) + "</body></html>")
    return pages
