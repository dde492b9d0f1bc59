"""Example pages with marked content, to learn page layouts from.

The pages are made up by rule: their words mean nothing, and their tags, class names and
order of parts are those that sites use.
"""

from __future__ import annotations

import random

CONTENT = ("article", "article", "main", "article class='post'", "div class='post-content'", "div id='content'", "div class='entry'", "section class='story'", "div class='article-body'", "div role='main'", "td class='text'", "div id='main'")
LINKS = ("nav", "nav class='menu'", "ul class='menu'", "div class='nav'", "div id='navigation'", "div class='breadcrumb'", "div class='related'", "div class='share social'", "div class='pagination'", "aside class='sidebar'", "div class='tags'", "div class='recommended'")
NOTES = ("header", "footer", "div class='footer'", "div id='header'", "aside", "div class='ad'", "div class='ad'", "div class='ads'", "div class='advert'", "div class='advertisement'", "div class='banner'", "div class='promo'", "div class='sponsored'", "div class='sponsor'", "div class='cookie-notice'", "div class='cookie'", "div class='consent'", "div class='notice'", "div id='sidebar'", "div class='widget'", "div class='copyright'", "form", "form class='newsletter'", "div class='newsletter'", "div class='subscribe'", "div class='login'", "div class='search'", "div class='popup modal'", "div role='banner'", "div role='complementary'")
REMARKS = ("section class='comments'", "div id='comments'", "div class='comments'", "ol class='comment-list'", "div class='reader-comments'", "div class='responses'", "div class='discussion'")


def labelled_pages(count: int = 160, seed: int = 11) -> list[str]:
    rng = random.Random(seed)

    def words(low: int, high: int, end: str = ".") -> str:
        return " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(rng.randint(low, high))) + end

    def part(kind: str, inner: str, mark: str = "") -> str:
        return f"<{kind}{mark}>{inner}</{kind.split()[0]}>"

    def aside(mark: str = "") -> str:
        which = rng.random()
        if which < 0.4:
            return part(rng.choice(LINKS), "<ul>" + "".join(f"<li><a href='/'>{words(1, 3, '')}</a></li>" for _ in range(rng.randint(2, 8))) + "</ul>", mark)
        inner = words(2, 30, rng.choice((".", "")))
        return part(rng.choice(NOTES), rng.choice((inner, f"<p>{inner}</p>", f"<h3>{words(1, 3, '')}</h3><p>{inner}</p>")), mark)

    def remarks(mark: str = "") -> str:
        one = lambda: rng.choice(("<div class='comment'><p>{}</p></div>", "<div class='comment'>{}</div>", "<p>{}</p>", "<li>{}</li>")).format(words(3, 40))
        return part(rng.choice(REMARKS), f"<h3>{words(1, 3, '')}</h3>" * rng.randint(0, 1) + "".join(one() for _ in range(rng.randint(1, 5))), mark)

    def block() -> str:
        return rng.choice((
            lambda: f"<p>{words(8, 120)}</p>", lambda: f"<p>{words(8, 120)}</p>", lambda: f"<p>{words(1, 8)}</p>", lambda: f"<h2>{words(1, 6, '')}</h2>",
            lambda: f"<ul><li>{words(2, 15, '')}</li><li>{words(2, 15)}</li></ul>", lambda: f"<blockquote>{words(5, 30)}</blockquote>", lambda: f"<pre>{words(5, 30, '')}</pre>",
            lambda: f"<table><tr><td>{words(1, 4, '')}</td><td>{words(1, 4, '')}</td></tr></table>", lambda: f"<div>{words(5, 60)}</div>", lambda: f"<figure><figcaption>{words(3, 12)}</figcaption></figure>",
        ))()

    pages = []
    for _ in range(count):
        inner = [f"<h1>{words(2, 9, '')}</h1>"] * rng.randint(0, 1) + [block() for _ in range(rng.randint(1, 12))]
        for _ in range(rng.choice((0, 0, 1, 2))):
            inner.insert(rng.randint(0, len(inner)), aside(" data-main='no'"))
        inner += [remarks(" data-main='no'")] * (rng.random() < 0.25)
        body = [aside() for _ in range(rng.randint(1, 4))] + [part(rng.choice(CONTENT), "".join(inner), " data-main='yes'")]
        body += [remarks()] * (rng.random() < 0.25) + [aside() for _ in range(rng.randint(0, 3))]
        around = rng.choice(("{}", "{}", "<div class='wrapper'>{}</div>", "<div class='container'><div>{}</div></div>"))
        pages.append(f"<html><head></head><body>{around.format(''.join(body))}</body></html>")
    return pages
