"""Generate labelled training blocks for the default extraction tree.

The blocks come from synthetic pages built from templates of common article and boilerplate layouts.
In a template, ``{keep 5 30}`` expands to 5 to 30 content words and ``{drop 5 30}`` to 5 to 30 boilerplate words.
``<para>`` is a placeholder for the paragraph markup chosen for the page.
"""

import random
import re

from tickloom.llm.html_features import FEATURES, page_blocks

_LINK = '<a href="/">{drop 1 3}</a>'
_LINK_LIST = "<ul>" + f"<li>{_LINK}</li>" * 3 + "</ul>"
_HEADLINES = "<ul>" + '<li><a href="/">{drop 4 14}</a></li>' * 2 + "</ul>"
_COMMENT = "<div><b>{drop 1 3}</b></div><p>{drop 5 90}</p>"
_POST = f"<div>{_COMMENT}</div>"

_HEADER_TEMPLATES = (
    f"<nav>{_LINK_LIST}</nav>",
    f"<header><h1>{_LINK}</h1><p>{{drop 3 14}}</p></header>",
    f"<div>{_LINK_LIST}</div>",
    f"<div>{_LINK} | {_LINK} | {_LINK}</div>",
    f"<div><div>{{drop 1 6}}</div>{_LINK_LIST}</div>",
    f'<div class="cookie-notice"><p>{{drop 10 60}} {_LINK}</p></div>',
    f"<div>{{drop 6 24}} {_LINK}</div>",
    '<div class="ad">{drop 3 40}</div>',
    "<div><p>{drop 10 50}</p></div>",
)
_PARAGRAPH_WRAPPERS = (
    *[("<p>", "</p>")] * 5,
    ("<div class=text>", "</div>"),
    ("<div>", "</div>"),
    ("<div class=text><p>", "</p></div>"),
    ("", "<br>"),
)
_BODY_TEMPLATES = (
    *["<para>{keep 20 160}</para>"] * 5,
    *["<para>{keep 1 20}</para>"] * 3,
    "<para>{keep 1 4}</para>",
    '<para>{keep 4 50} <a href="/">{keep 1 4}</a> {keep 2 40}</para>',
    '<para>{keep 1 4} <a href="/">{keep 1 2}</a> {keep 1 3}</para>',
    "<h2>{keep 1 10}</h2><para>{keep 5 90}</para>",
    "<div class=box>{drop 2 30}</div>",
    "<ul><li>{keep 1 14}</li><li>{keep 1 14}</li></ul>",
    "<blockquote>{keep 4 50}</blockquote>",
    "<table><tr><td>{keep 1 4}</td><td>{keep 1 8}</td></tr></table>",
    '<div class="advert">{drop 2 40}</div>',
    "<aside><p>{drop 5 50}</p></aside>",
    f"<div>{_LINK} {_LINK}</div>",
    f"<div>{{drop 1 3}}</div><div>{_LINK} {_LINK}</div>",
    f"<h4>{{drop 1 4}}</h4>{_HEADLINES}",
    '<p>{drop 1 2} <a href="/">{drop 6 14}</a></p>',
)
# Each template wraps the article title and body. The asterisk is a placeholder for the body.
_ARTICLE_TEMPLATES = (
    "<article><h1>{keep 1 14}</h1>*</article>",
    '<main><article><header><h1>{keep 1 14}</h1><p class="byline">{drop 2 8}</p></header><div>*</div></article></main>',
    "<div><h1>{keep 1 14}</h1>*</div>",
    "<div><h2>{keep 1 14}</h2><div>*</div></div>",
    f"<table><tr><td>{_LINK_LIST}</td><td><h1>{{keep 1 14}}</h1>*</td></tr></table>",
    "<div>*</div>",
    "<h1>{keep 1 14}</h1>*",
    "<div><div><h1>{keep 1 14}</h1></div><div>*</div></div>",
    "<div><h1>{keep 1 14}</h1></div><div>*</div>",
    "<article><h1>{keep 1 14}</h1>*<p>{keep 1 5}</p></article>",
    "<div><h1>{keep 1 14}</h1><div class=a>*</div><div><p>{drop 8 40}</p></div><div class=a>*</div></div>",
    "<div><div><h1>{keep 1 14}</h1></div><div>{drop 2 7}</div><div>*</div></div>",
    "<div><h1>{keep 1 14}</h1><p class=lead>{keep 15 60}</p><div>*</div></div>",
    "<div><h1>{keep 1 14}</h1><div>*</div><div>*</div></div>",
    "<div><h1>{keep 1 14}</h1><div class=a>*</div><div><h3>{drop 1 4}</h3><p>{drop 8 70}</p></div></div>",
    "<div><h1>{keep 1 14}</h1>*<div class=b><p>{drop 8 70}</p><p>{drop 8 70}</p></div></div>",
    "<div><h1>{keep 1 14}</h1><section>*</section><section><h2>{keep 1 8}</h2>*</section></div>",
    f"<article><h1>{{keep 1 14}}</h1>*<div>{_POST}{_POST}</div></article>",
)
_FOOTER_TEMPLATES = (
    f"<footer>{{drop 3 40}} {_LINK}</footer>",
    f"<aside><h3>{{drop 1 4}}</h3><p>{{drop 10 70}}</p>{_HEADLINES}</aside>",
    f"<div><h3>{{drop 1 4}}</h3>{_HEADLINES}</div>",
    f'<section id="comments"><h3>{{drop 1 3}}</h3>{_COMMENT}{_COMMENT}</section>',
    f"<div><div>{_LINK} {{drop 1 4}}</div><p>{{drop 5 30}}</p><div>{_LINK}</div></div>",
    "<form><p>{drop 3 25}</p><label>{drop 1 3}</label><input></form>",
    "<div>{drop 3 18}</div>",
    "<div><h3>{drop 1 4}</h3><p>{drop 10 70}</p></div>",
    f"<div><h3>{{drop 1 3}}</h3>{_POST}{_POST}{_POST}</div>",
    f"<div><p>{{drop 3 18}}</p>{_LINK} {_LINK}</div>",
)


def generate_example_page(seed: int) -> str:
    """Generate a synthetic page in which every content word is "keep" and every boilerplate word is "drop"."""
    rng = random.Random(seed)
    body = [
        "<para>{keep 40 160}</para>",
        "<para>{keep 30 120}</para>",
        *rng.choices(_BODY_TEMPLATES, k=rng.randint(0, 8)),
    ]
    rng.shuffle(body)
    article = rng.choice(_ARTICLE_TEMPLATES).replace("*", "".join(body))
    opening, closing = rng.choice(_PARAGRAPH_WRAPPERS)
    article = article.replace("<para>", opening).replace("</para>", closing)
    layout = "".join(
        [
            *rng.sample(_HEADER_TEMPLATES, rng.randint(0, 3)),
            article,
            *rng.sample(_FOOTER_TEMPLATES, rng.randint(0, 3)),
        ]
    )

    def expand_placeholder(match: re.Match) -> str:
        return " ".join([match[1]] * rng.randint(int(match[2]), int(match[3])))

    return re.sub(
        r"\{(keep|drop) (\d+) (\d+)\}",
        expand_placeholder,
        f"<html><body>{layout}</body></html>",
    )


def generate_example_blocks(n_pages: int = 400) -> list[dict]:
    """Return the ``FEATURES`` and ``content`` label of every block in ``n_pages`` synthetic pages."""
    return [
        {
            **dict(zip(FEATURES, row.tolist(), strict=True)),
            "content": text.startswith("keep"),
        }
        for seed in range(n_pages)
        for text, row in zip(*page_blocks(generate_example_page(seed)), strict=True)
    ]
