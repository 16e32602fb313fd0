"""Pages made up for training the block labeller: layouts that sites use, filled with invented words.

Which blocks belong to the article is known, because the pages are composed from parts.
"""

from __future__ import annotations

import random

MAIN = ["article", "main", "div class='content'", "div id='content'", "div class='post'", "div class='article-body'", "section class='story'",
        "div class='entry-content'", "div id='main'", "div class='text'"]
NOISE = {
    "header": (["header", "div class='header'", "div id='masthead'", "div class='top-bar'"], "welcome home login search"),
    "menu": (["nav", "ul class='menu'", "div class='navigation'", "div id='nav'", "div class='breadcrumbs'"], "home about contact news"),
    "advert": (["div class='ad'", "div class='ads'", "div class='advert'", "div class='sponsored'", "aside class='promo'", "div class='banner'"], "buy offer sponsored advertisement"),
    "notice": (["div class='notice'", "div class='cookie-notice'", "div id='cookies'", "div class='alert'", "div class='newsletter'"], "cookies accept privacy subscribe"),
    "sidebar": (["aside", "div class='sidebar'", "div id='sidebar'", "div class='related'", "aside class='widget'"], "related popular more read"),
    "comments": (["section class='comments'", "div id='comments'", "div class='comment-list'", "ol class='commentlist'", "div class='comment'"], "reply comment says ago"),
    "form": (["form", "form class='search'", "form action='/login'"], "name email send search"),
    "footer": (["footer", "div class='footer'", "div id='footer'"], "copyright © rights reserved terms"),
}
BEFORE, AFTER, WITHIN = ["header", "menu", "advert", "notice", "form", "sidebar"], ["comments", "sidebar", "advert", "form", "footer", "notice"], ["advert", "sidebar", "notice", "form", "menu"]


class _Writer:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.article: set[str] = set()

    def words(self, least: int, most: int) -> str:
        letters = self.random.choice(["etaoinshrdlu", "enristadhulgü", "esaitnruléo", "aeosrnidlcñ", "абвгдеиклмнорст"])
        made = ["".join(self.random.choices(letters, k=self.random.randint(1, 9))) for _ in range(self.random.randint(least, most))]
        return " ".join(made).capitalize() + self.random.choice(["", ".", ".", "!", "?"])

    def text(self, tag: str, least: int, most: int, article: bool, hint: str = "") -> str:
        words = self.words(least, most)
        if hint and self.random.random() < 0.5:
            words = words.split()
            for word in self.random.sample(hint.split(), self.random.randint(1, 3)):
                words.insert(self.random.randint(0, len(words)), word)
            words = " ".join(words)
        if article:
            self.article.add(words)
        inner = words
        if self.random.random() < 0.2:
            inner = f"<b>{words}</b>" if self.random.random() < 0.5 else f"<b>{words}"
        return f"<{tag}>{inner}</{tag.split()[0]}>"

    def noise(self, kind: str) -> str:
        boxes, hint = NOISE[kind]
        box = self.random.choice(boxes)
        look = self.random.random()
        n = self.random.randint(1, 6)
        if kind == "menu" or look < 0.25:
            links = "".join(f"<li><a href='/x'>{self.words(1, 3)}</a></li>" for _ in range(n + 1))
            inner = links if box.startswith(("ul", "ol")) else f"<ul>{links}</ul>"
        elif look < 0.55:
            inner = self.random.choice(["", "&copy; "]) + self.words(1, 30)
        else:
            inner = "".join(self.text(self.random.choice(["p", "p", "div", "h3", "label", "li"]), 1, 80, False, hint) for _ in range(n))
        return f"<{box}>{inner}</{box.split()[0]}>"

    def page(self) -> str:
        pick = self.random.random
        parts = [self.noise(k) for k in self.random.sample(BEFORE, self.random.randint(0, 4))]
        main = [self.text("h1", 2, 12, True)] if pick() < 0.8 else []
        for _ in range(self.random.randint(1, 14)):
            look = pick()
            if look < 0.75:
                main.append(self.text("p", 1, 80, True))
            elif look < 0.81:
                main.append(self.text(self.random.choice(["h2", "h3", "blockquote", "pre", "figcaption"]), 1, 15, True))
            elif look < 0.86:
                main.append("<ul>" + "".join(self.text("li", 1, 20, True) for _ in range(3)) + "</ul>")
            elif look < 0.89:
                main.append("<table><tr>" + "".join(self.text("td", 1, 5, True) for _ in range(4)) + "</tr></table>")
            elif look < 0.95:
                main.append(self.noise(self.random.choice(WITHIN)))
        box = self.random.choice(MAIN)
        inner = "".join(main)
        if pick() < 0.25:
            inner = f"<div>{inner}</div>"
        parts.append(f"<{box}>{inner}</{box.split()[0]}>")
        parts += [self.noise(k) for k in self.random.sample(AFTER, self.random.randint(0, 4))]
        body = "".join(parts)
        if pick() < 0.3:
            body = f"<div class='{self.random.choice(['page', 'wrapper', 'container'])}'>{body}</div>"
        return f"<html><head><title>{self.words(2, 10)}</title></head><body>{body}</body></html>"


def sample_page(seed: int) -> tuple[str, set[str]]:
    """A page and the texts of its article's blocks."""
    writer = _Writer(seed)
    return writer.page(), writer.article
