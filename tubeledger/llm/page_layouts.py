"""Made-up web pages of many layouts, whose main text is known, to train a block labeller.

The words come from real pages; only the layout is invented.  Names of classes and ids are those that sites
commonly use.  Some parts get a plain or an unknown name instead, so that the labeller also learns from links,
length, place and neighbours.
"""

from __future__ import annotations

import random

# Private-use character in front of each block of main text.
MARK = "\ue000"

MAIN = ("article", "article", "main", "div class='content'", "div id='main-content'", "div class='post-body entry'",
        "section class='story'", "td class='text'", "div class='article body'", "div id='content'", "div class='page'")
# Other parts by kind: the elements that hold them, and words that are common there.
PARTS = {
    "menu": (("nav", "ul class='menu'", "div id='navigation'", "div class='navbar'", "header", "div class='breadcrumbs'"),
             "Home About Contact News Login Menu Search Archive Start Kontakt Accueil Inicio"),
    "header": (("header", "div class='site-header'", "div id='masthead'", "div class='top banner'"), "Welcome to the site"),
    "footer": (("footer", "footer", "div id='footer'", "div class='site-footer'", "div class='copyright'"),
               "© All rights reserved Copyright Privacy Terms Imprint Impressum ·"),
    "sidebar": (("aside", "div class='sidebar'", "div id='related'", "div class='widget recent'", "td class='side'"),
                "Related Popular Recent More Read also Tags Archive"),
    "notice": (("div class='cookie notice'", "div id='gdpr'", "div class='alert banner'", "div class='consent popup'"),
               "We use cookies Accept Agree Privacy Settings"),
    "advert": (("div class='ad'", "div class='ad'", "div class='advert'", "div id='sponsored'", "aside class='promo'", "div class='ads banner'"),
               "Advertisement Sponsored Buy now Offer Sale"),
    "form": (("form", "div class='newsletter'", "form id='search'", "form class='subscribe'"),
             "Subscribe Email Name Send Search Sign up Password"),
    "comments": (("div id='comments'", "section class='comments'", "ol class='comment list'", "div class='reader comments'",
                  "div class='discussion replies'"), "Comments Reply says ago Leave a comment"),
    "share": (("div class='share social'", "ul class='sharing'"), "Share Tweet Print Facebook Email"),
}
BEFORE = ("menu", "menu", "header", "notice", "advert", "form", "sidebar", "share")
INSIDE = ("advert", "advert", "share", "sidebar", "form", "notice")
AFTER = ("footer", "comments", "comments", "sidebar", "advert", "share", "form", "notice", "menu")


class Layouts:
    """Pages drawn with a seeded generator; equal seeds and words give equal pages."""

    def __init__(self, words: list[str], seed: int):
        self.words, self.rng = words or ["word"], random.Random(seed)

    def prose(self, least: int, most: int) -> str:
        start, n = self.rng.randrange(len(self.words)), self.rng.randint(least, most)
        return " ".join(self.words[start:start + n] or self.words[:n])

    def wrap(self, element: str, inner: str) -> str:
        """``inner`` in an element, which sometimes loses its telling name."""
        if self.rng.random() < 0.12:
            element = self.rng.choice(("div", f"div class='x{self.rng.randrange(999)} {self.rng.choice(self.words).strip(chr(39))}'"))
        return f"<{element}>{inner}</{element.split()[0]}>"

    def part(self, kind: str) -> str:
        elements, usual = PARTS[kind]
        rng, usual = self.rng, usual.split()
        texts = [" ".join(rng.sample(usual, rng.randint(1, min(4, len(usual))))) if rng.random() < 0.4 else
                 self.prose(1, 4 if kind in ("menu", "share") else 45 if kind == "comments" else 16) for _ in range(rng.randint(1, 7))]
        if kind in ("menu", "share") or (kind in ("sidebar", "footer") and rng.random() < 0.5):
            inner = "".join(f"<li><a href='/'>{t}</a></li>" for t in texts)
            inner = f"<ul>{inner}</ul>"
        elif kind == "comments":
            inner = "".join(f"<div class='comment'><b>{self.prose(1, 2)}</b><p>{t}</p></div>" for t in texts)
        elif kind == "form":
            inner = "".join(f"<label>{t}</label><input>" for t in texts[:3])
        else:
            inner = "".join(f"<{tag}>{t}</{tag}>" for t in texts[:3] for tag in [rng.choice(("p", "div", "h3", "span"))])
            if rng.random() < 0.5:
                inner = texts[0]
        return self.wrap(rng.choice(elements), inner)

    def main(self) -> str:
        rng, inner = self.rng, []
        title = f"<h1>{MARK}{self.prose(2, 14)}</h1>"
        inner.append(f"<header>{title}</header>" if rng.random() < 0.15 else title if rng.random() < 0.9 else "")
        for _ in range(rng.choice((1, 2, 3, 4, 6, 9, 14, 20))):
            pick, text = rng.random(), MARK + self.prose(1, rng.choice((6, 40, 120)))
            if pick < 0.75:
                inner.append(f"<p>{text}" + rng.choice(("</p>", "</p>", "<br>")))
            elif pick < 0.83:
                inner.append(f"<h2>{MARK}{self.prose(1, 8)}</h2>")
            elif pick < 0.88:
                inner.append("<ul>" + "".join(f"<li>{MARK}{self.prose(1, 20)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>")
            elif pick < 0.93:
                inner.append(f"<{(tag := rng.choice(('blockquote', 'pre', 'div')))}>{text}</{tag}>")
            elif pick < 0.95:
                inner.append(f"<p>{MARK}{self.prose(2, 9)} <a href='/'>{self.prose(1, 5)}</a> {self.prose(1, 20)}</p>")
            else:
                inner.append(self.part(rng.choice(INSIDE)))
        return self.wrap(rng.choice(MAIN), "".join(inner))

    def page(self) -> str:
        rng = self.rng
        before = [self.part(kind) for kind in rng.sample(BEFORE, rng.randint(0, 4))]
        after = [self.part(kind) for kind in rng.sample(AFTER, rng.randint(0, 4))]
        body = "".join([*before, self.main(), *after])
        return f"<html><body>{self.wrap('div id=' + repr('wrapper'), body) if rng.random() < 0.3 else body}</body></html>"
