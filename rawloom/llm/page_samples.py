"""Labelled training pages: varied page layouts whose article text is known by construction."""

from __future__ import annotations

import random

#: Character that marks article text in training pages.
MARK = "\ue000"

#: Names that sites give to the parts around an article, by part.
AROUND = {
    "menu": ["nav", "menu", "navbar", "navigation", "topnav", "breadcrumb", "breadcrumbs", "pagination", "tabs"],
    "header": ["header", "masthead", "banner", "site-header", "topbar", "logo", "branding"],
    "footer": ["footer", "site-footer", "copyright", "legal", "colophon", "bottom"],
    "sidebar": ["sidebar", "aside", "widget", "related", "recommended", "trending", "more-stories", "rail", "tags"],
    "notice": ["notice", "cookie", "cookie-banner", "consent", "alert", "gdpr", "popup", "modal", "paywall", "newsletter"],
    "advert": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "sponsor", "adsense", "banner-ad"],
    "form": ["form", "search", "login", "subscribe", "signup", "contact-form"],
    "comments": ["comments", "comment", "comment-list", "reader-comments", "discussion", "replies", "disqus", "responses"],
    "share": ["share", "social", "sharing", "buttons"],
}
#: Names that sites give to the article and what wraps it.
ARTICLE = ["article", "content", "post", "entry", "entry-content", "post-body", "article-body", "story", "main-content",
           "text", "body-copy", "page-content", ""]
_TAGS = {"menu": ["nav", "div", "ul"], "header": ["header", "div"], "footer": ["footer", "div"], "sidebar": ["aside", "div", "section"],
         "form": ["form"], "comments": ["section", "div", "ol"]}


def sample_page(seed: int) -> str:
    """One page; every character run of its article starts with :data:`MARK`."""
    r = random.Random(seed)

    def words(low: int, high: int) -> str:
        text = " ".join("".join(r.choices("etaoinshrdlu", k=r.randint(1, 9))) for _ in range(r.randint(low, high)))
        return text.capitalize() + r.choice([".", ".", ".", "!", ""])

    def named(part: str, names: list[str], inner: str, tags: list[str]) -> str:
        tag, name = r.choice(tags), r.choice(names)
        plain = tag not in ("div", "section", "ul", "ol") and r.random() < 0.6
        attribute = "" if plain or not name else f' {r.choice(["class", "class", "id"])}="{name}"'
        return f"<{tag}{attribute}>{inner}</{tag}>"

    def links(count: int) -> str:
        items = [f'<a href="/{k}">{words(1, 5)}</a>' for k in range(count)]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if r.random() < 0.7 else " | ".join(items)

    def around(part: str) -> str:
        if part in ("menu", "share"):
            inner = links(r.randint(2, 9))
        elif part == "comments":
            inner = "".join(f"<{t}>{words(2, 60)}</{t}>" for t in [r.choice(["p", "div", "li"])] * r.randint(1, 8))
        elif part == "form":
            inner = f"<p>{words(1, 12)}</p><input name=q><button>{words(1, 2)}</button>"
        elif part == "sidebar":
            inner = f"<h3>{words(1, 4)}</h3>" + (links(r.randint(2, 8)) if r.random() < 0.6 else f"<p>{words(3, 40)}</p>")
        else:
            inner = r.choice(["", "&copy; "]) + words(2, 40)
            inner = f"<p>{inner}</p>" if r.random() < 0.4 else inner
        return named(part, AROUND[part], inner, _TAGS.get(part, ["div", "div", "section"]))

    def some(parts: list[str], chance: float) -> str:
        return "".join(around(p) for p in parts if r.random() < chance)

    def article() -> str:
        kinds = r.choice([["p"], ["p", "p", "p", "h2", "blockquote"], ["p", "p", "ul", "pre", "table"], ["div"]])
        blocks = [f"<h1>{MARK}{words(1, 12)}</h1>"] if r.random() < 0.8 else []
        for _ in range(r.choice([1, 2, 4, 8, 16])):
            kind, text = r.choice(kinds), MARK + words(1, r.choice([4, 20, 90]))
            text = f'{text} <a href="/x">{words(1, 3)}</a> {words(1, 9)}' if r.random() < 0.15 else text
            inner = {"ul": f"<li>{text}</li><li>{MARK}{words(1, 9)}</li>", "table": f"<tr><td>{text}</td><td>{MARK}{words(1, 3)}</td></tr>"}
            blocks.append(f"<{kind}>{inner.get(kind, text)}</{kind}>")
            if r.random() < 0.06:
                blocks.append(around(r.choice(["advert", "share", "sidebar", "notice", "form"])))
        tags = r.choice([["article"], ["main"], ["div"], ["div"], ["section"]])
        return named("article", ARTICLE, "".join(blocks), tags)

    middle = some(["notice", "advert", "sidebar"], 0.3) + article() + some(["share", "comments", "sidebar", "advert", "form"], 0.35)
    middle = f'<div class="{r.choice(["wrapper", "container", "page", "row", "layout"])}">{middle}</div>' if r.random() < 0.5 else middle
    return ("<html><head><title>x</title></head><body>" + some(["notice", "header", "menu", "advert"], 0.6) + middle
            + some(["menu", "footer", "notice"], 0.6) + "</body></html>")
