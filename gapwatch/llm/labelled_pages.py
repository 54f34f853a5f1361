"""Labelled web pages to train the main-text extractor on, made up from common page building blocks.

Real layouts differ in order, nesting and naming more than in kind.  Each page
here draws its blocks, their tags and their class names from the lists below;
the elements that hold main text carry the attribute ``data-main``.
"""

from __future__ import annotations

import random

MAIN = "data-main"

WORDS = "the a of in and to was were after before new old city river people report year team house study found said long small work school water over under first last more few market music history".split()

#: Tags and class names of what surrounds an article, by kind.
AROUND = {
    "menu": (["nav", "div", "ul"], ["nav", "menu", "navbar", "navigation", "breadcrumb", "breadcrumbs", "toc", "topics", "skip", "pagination", "pager"]),
    "header": (["header", "div"], ["header", "masthead", "top", "topbar", "banner", "logo", "branding", "site", "hero"]),
    "footer": (["footer", "div"], ["footer", "copyright", "legal", "colophon", "bottom", "imprint", "credits"]),
    "sidebar": (["aside", "div", "section"], ["sidebar", "side", "aside", "widget", "related", "recommended", "popular", "trending", "tags", "more", "latest", "teaser", "archive", "author", "bio"]),
    "notice": (["div", "section", "aside", "dialog"], ["notice", "cookie", "cookies", "consent", "gdpr", "alert", "popup", "modal", "overlay", "newsletter", "subscribe", "signup", "paywall", "message", "warning", "disclaimer", "privacy"]),
    "advert": (["div", "aside", "section", "ins"], ["ad", "ads", "advert", "advertisement", "adsense", "sponsor", "sponsored", "promo", "promotion", "banner", "dfp", "commercial"]),
    "comments": (["div", "section", "ol", "article"], ["comments", "comment", "reply", "replies", "discussion", "respond", "responses", "disqus", "thread", "reader", "feedback", "reviews"]),
    "form": (["form", "div", "fieldset"], ["form", "search", "login", "contact", "register", "poll", "survey", "input"]),
    "share": (["div", "ul"], ["share", "sharing", "social", "follow", "buttons", "toolbar", "print", "meta"]),
}
LINKED = {"menu", "footer", "sidebar", "share", "header"}
MAIN_TAGS = ["article", "main", "div", "section", "td"]
MAIN_NAMES = ["content", "article", "post", "entry", "story", "body", "text", "main", "page", "copy", "prose"]
#: Names that say little by themselves: authors of pages also give them to paragraphs of an article.
SHARED_NAMES = [name for kind, (_, names) in AROUND.items() if kind not in ("advert", "comments") for name in names]
WRAPPERS = ["wrapper", "container", "page", "site", "layout", "row", "column", "inner", "root", "app"]


def words(rng: random.Random, least: int, most: int) -> str:
    return " ".join(rng.choices(WORDS, k=rng.randint(least, most))).capitalize()


def named(rng: random.Random, names: list[str], chance: float = 0.85) -> str:
    """Often a class or an id, sometimes both, sometimes neither."""
    if rng.random() > chance:
        return ""
    name = "-".join(rng.sample(names, rng.choice([1, 1, 2])))
    return f' {rng.choice(["class", "class", "id"])}="{name}"'


def around(rng: random.Random, kind: str) -> str:
    tags, names = AROUND[kind]
    tag = rng.choice(tags)
    own = named(rng, names, 1.0 if tag in ("div", "section", "ul", "ol", "article") else 0.5)
    if kind == "comments":
        notes = "".join(f'<{t}{named(rng, names)}><p>{words(rng, 3, 60)}.</p></{t}>' for t in ["div"] * rng.randint(1, 5))
        inside = f"<h3>{words(rng, 1, 3)}</h3>{notes}"
    elif kind == "form":
        inside = f"<label>{words(rng, 1, 4)}</label><input><button>{words(rng, 1, 2)}</button><p>{words(rng, 3, 25)}.</p>"
    elif kind in LINKED and rng.random() < 0.7:
        items = "".join(f'<li><a href="#">{words(rng, 1, 6)}</a></li>' for _ in range(rng.randint(2, 9)))
        inside = items if tag in ("ul", "ol") else f"<ul>{items}</ul>"
    else:
        text = f"{words(rng, 2, 40)}."
        inside = rng.choice([text, f"<p>{text}</p>", f"<span>{text}</span>", f'<h2>{words(rng, 1, 5)}</h2><p>{text} <a href="#">more</a></p>'])
    return f"<{tag}{own}>{inside}</{tag}>"


def main_block(rng: random.Random) -> str:
    text = f"{words(rng, 1, 90)}."
    if rng.random() < 0.3:
        text = f'{text} <a href="#">{words(rng, 1, 4)}</a> {words(rng, 5, 30)}.'
    own = named(rng, SHARED_NAMES, 0.08)
    kind = rng.choices(["p", "h2", "h3", "ul", "blockquote", "table", "pre", "figure", "div"], [60, 6, 4, 5, 5, 3, 2, 3, 6])[0]
    if kind in ("h2", "h3"):
        return f"<{kind} {MAIN}>{words(rng, 1, 8)}</{kind}>"
    if kind == "ul":
        return f"<ul {MAIN}>" + "".join(f"<li>{words(rng, 1, 20)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>"
    if kind == "table":
        return f"<table {MAIN}>" + "".join(f"<tr><td>{words(rng, 1, 3)}</td><td>{rng.randint(1, 999)}</td></tr>" for _ in range(3)) + "</table>"
    if kind == "figure":
        return f"<figure {MAIN}><img><figcaption>{words(rng, 3, 15)}</figcaption></figure>"
    return f"<{kind}{own} {MAIN}>{text}</{kind}>"


def page(rng: random.Random) -> str:
    """One page: blocks around the main text, which may itself hold an advert, a share bar or comments."""
    blocks = [f"<h1 {MAIN}>{words(rng, 2, 12)}</h1>"] * (rng.random() < 0.9) + [main_block(rng) for _ in range(rng.randint(1, 14))]
    for kind in ("advert", "share", "sidebar", "comments", "notice", "form"):
        if rng.random() < 0.2:
            blocks.insert(rng.randint(1, len(blocks)), around(rng, kind))
    inside = "".join(blocks)
    if rng.random() < 0.93:
        tag = rng.choice(MAIN_TAGS)
        inside = f"<{tag}{named(rng, MAIN_NAMES, 0.5 if tag in ('article', 'main') else 0.9)}>{inside}</{tag}>"
    before = [around(rng, kind) for kind in ("notice", "header", "menu", "advert", "form", "share") if rng.random() < 0.5]
    after = [around(rng, kind) for kind in ("comments", "sidebar", "advert", "share", "form", "notice", "footer") if rng.random() < 0.5]
    body = "".join([*before, inside, *after])
    for _ in range(rng.choice([0, 0, 1, 2])):
        body = f"<div{named(rng, WRAPPERS)}>{body}</div>"
    return f"<html><body>{body}</body></html>"


def labelled_pages(count: int = 1200, seed: int = 7) -> list[str]:
    """The same pages for the same arguments."""
    rng = random.Random(seed)
    return [page(rng) for _ in range(count)]
