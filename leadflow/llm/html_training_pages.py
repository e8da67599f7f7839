"""Labelled pages that teach the page model what main text looks like.

The pages are made up for training. Each is a layout with places for filler:
{p} a paragraph, {s} a short line, {l} a link, {n} a list of links. The
attribute data-label tells, for an element and all inside it, whether it is
main text ("1") or not ("0"); the innermost one counts and the page starts
with "0". Data attributes are never features of the model.
"""

from __future__ import annotations

import random

ARTICLE = '<h1>{s}</h1><p>{p}</p><p>{s}</p><p>{p}</p>'
EXTRAS = (
    '<aside data-label="0"><h3>{s}</h3><p>{s}</p>{n}</aside>',
    '<div class="ad" data-label="0">{s}</div>',
    '<div class="advert banner" data-label="0"><p>{s}</p></div>',
    '<div class="share social" data-label="0">{l} {l}</div>',
    '<div class="related" data-label="0"><h4>{s}</h4>{n}</div>',
    '<form class="newsletter" data-label="0"><label>{s}</label><input><button>{s}</button></form>',
    '<section class="comments" id="comments" data-label="0"><h2>{s}</h2><div class="comment"><p>{p}</p></div>'
    '<div class="comment"><p>{s}</p></div></section>',
    '<div class="promo sponsored" data-label="0"><p>{s}</p><p>{l}</p></div>',
    '<ul><li>{s}</li><li>{p}</li></ul>',
    '<blockquote><p>{p}</p></blockquote>',
    '<h2>{s}</h2><p>{p}</p>',
    '<figure><img><figcaption>{s}</figcaption></figure>',
    '<table><tr><th>{s}</th><td>{s}</td></tr><tr><td>{p}</td><td>{s}</td></tr></table>',
    '<pre>{p}</pre>',
    '<p>{s}</p>',
    '<div><p>{p}</p><p>{s}</p></div>',
)
BEFORE = (
    '<nav>{n}</nav>',
    '<header><h1>{s}</h1><nav>{n}</nav></header>',
    '<header class="site-header">{l}<p>{s}</p></header>',
    '<div class="menu" id="menu">{n}</div>',
    '<div class="navbar navigation">{n}</div>',
    '<div id="header"><div class="logo">{s}</div>{n}</div>',
    '<div class="cookie notice"><p>{p}</p><button>{s}</button></div>',
    '<div class="breadcrumb">{l} {l}</div>',
    '<div class="ad">{s}</div>',
    '<div class="ad advertisement"><p>{p}</p></div>',
    '<div class="sidebar" id="sidebar"><h3>{s}</h3><p>{p}</p>{n}</div>',
    '<form class="search login"><label>{s}</label><select><option>{s}</option></select></form>',
    '<div role="dialog" class="modal popup"><p>{s}</p></div>',
    '<div role="alert" class="alert banner consent gdpr"><p>{p}</p></div>',
)
AFTER = (
    '<footer>{s}</footer>',
    '<footer><p>{p}</p>{n}</footer>',
    '<div class="footer" id="footer"><p>{s}</p>{n}</div>',
    '<aside><h3>{s}</h3><p>{p}</p></aside>',
    '<div class="widget sidebar">{n}</div>',
    '<div class="comments" id="comments"><h3>{s}</h3><p>{p}</p><p>{s}</p></div>',
    '<section class="comment-list reviews"><ol><li><p>{p}</p></li><li><p>{s}</p></li></ol></section>',
    '<div class="related recommended"><p>{l}</p><p>{l}</p></div>',
    '<div class="copyright legal disclaimer">{s}</div>',
    '<div class="subscribe newsletter"><p>{p}</p><form><input><button>{s}</button></form></div>',
)
HOLDERS = (
    '<article data-label="1">{a}</article>',
    '<article data-label="1">{a}</article>',
    '<main><article class="post" data-label="1">{a}</article></main>',
    '<main data-label="1">{a}</main>',
    '<main class="main" role="main"><div class="content" data-label="1">{a}</div></main>',
    '<div class="content" id="content" data-label="1">{a}</div>',
    '<div class="wrapper container"><div class="article-body story" data-label="1">{a}</div></div>',
    '<div class="page"><div class="post entry-content text" data-label="1">{a}</div></div>',
    '<section class="article body" data-label="1">{a}</section>',
    '<div data-label="1">{a}</div>',
)


def _words(rng: random.Random, n: int) -> str:
    text = " ".join("".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(n))
    return text.capitalize() + "."


def labelled_pages(count: int = 240, seed: int = 7) -> list[str]:
    """Training pages: every layout above, combined at random but the same each time."""
    rng = random.Random(seed)
    pages = []
    for i in range(count):
        body = ARTICLE + "".join(rng.sample(EXTRAS, rng.randint(0, 5)))
        page = "".join(rng.sample(BEFORE, rng.randint(0, 4))) + HOLDERS[i % len(HOLDERS)].replace("{a}", body)
        page += "".join(rng.sample(AFTER, rng.randint(1, 3)))
        while "{n}" in page:
            page = page.replace("{n}", "<ul>" + "<li>{l}</li>" * rng.randint(2, 7) + "</ul>", 1)
        for mark, low, high in (("{p}", 12, 90), ("{s}", 1, 9)):
            while mark in page:
                page = page.replace(mark, _words(rng, rng.randint(low, high)), 1)
        while "{l}" in page:
            page = page.replace("{l}", f'<a href="/x">{_words(rng, rng.randint(1, 4))}</a>', 1)
        if i % 4:  # the others are fragments, without the elements around the body
            page = f"<!DOCTYPE html><html><head><title>{_words(rng, 4)}</title></head><body>{page}</body></html>"
        pages.append(page)
    return pages
