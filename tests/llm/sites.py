"""Handwritten synthetic HTML pages covering different site layouts, and their expected main text."""

TITLE = "River levels fall after a dry spring"
ARTICLE_PARAGRAPHS = [
    "The river has dropped to its lowest level in a decade, and the ferry now runs only at high tide. Farmers "
    "along the banks have been asked to water their fields at night, when less is lost to the sun.",
    "Nobody expected it.",
    "Engineers say that the reservoirs upstream still hold enough for the summer. They warn, however, that another "
    "dry winter would leave the town with hard choices, and that repairs to the old mains can wait no longer.",
    "Rain is forecast for the weekend, but it will take weeks of it to make up the loss.",
]
_ABOUT_TEXT = "We are a small team of volunteers who have been writing about the valley and its people for many years."
_READER_COMMENT = "I have lived by this river all my life and have never seen it so low, not even in the year the well ran dry."
_COOKIE_NOTICE = "This site stores small files on your device to remember your choices. By going on you agree to that."
_AD_TEXT = (
    "Save a third on garden furniture this week only, with free delivery to your door."
)
_MENU = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "Local news", "Sport", "Weather", "Contact")
)
_RELATED_LINKS = "".join(
    f'<li><a href="/{n}">Council puts off its vote on the new bridge for week {n}</a></li>'
    for n in range(4)
)


def _render_paragraphs(paragraphs: list[str], template: str = "<p>{}</p>") -> str:
    return "\n".join(map(template.format, paragraphs))


_BODIES = {
    "semantic": f"""<header><h1><a href="/">Valley Post</a></h1><p>News since 1901</p><nav><ul>{_MENU}</ul></nav></header>
        <main><article><header><h1>{TITLE}</h1></header>{_render_paragraphs(ARTICLE_PARAGRAPHS)}</article>
        <section id="comments"><h2>Comments</h2>{f"<article><h4>Sam</h4><p>{_READER_COMMENT}</p></article>" * 9}</section></main>
        <aside><h3>About</h3><p>{_ABOUT_TEXT}</p></aside><footer><p>All rights reserved. {_ABOUT_TEXT}</p></footer>""",
    "named": f"""<div class="cookieBanner"><p>{_COOKIE_NOTICE}</p><button>Agree</button></div><div id="topnav"><ul>{_MENU}</ul></div>
        <div class="layout has-sidebar"><div class="post"><h2 class="post-title">{TITLE}</h2><div class="post__body">
        {_render_paragraphs(ARTICLE_PARAGRAPHS[:2])}<div class="ad-unit"><p>{_AD_TEXT}</p></div>{_render_paragraphs(ARTICLE_PARAGRAPHS[2:])}</div>
        <div class="comments">{f'<div class="comment"><p>{_READER_COMMENT} {_READER_COMMENT}</p></div>' * 3}</div></div>
        <div class="sidebar"><p>{_ABOUT_TEXT} {_ABOUT_TEXT}</p><ul>{_RELATED_LINKS}</ul></div></div><div class="footer">{_ABOUT_TEXT}</div>""",
    "coded": f"""<div class="x1"><ul>{_MENU}</ul></div><div class="x2"><div class="x3"><h1>{TITLE}</h1>{_render_paragraphs(ARTICLE_PARAGRAPHS)}</div>
        <div class="x4"><h3>More news</h3><ul>{_RELATED_LINKS}</ul><p>{_ABOUT_TEXT}</p></div></div><div class="x5"><h3>Your views</h3>
        {f'<div class="x6"><div><a href="/u">Sam</a></div><p>{_READER_COMMENT}</p></div>' * 4}</div><div class="x7">{_COOKIE_NOTICE}</div>""",
    "table": f"""<table><tr><td colspan=2><a href="/">Valley Post</a><tr><td width=150><ul>{_MENU}</ul>
        <td><h2>{TITLE}</h2><font size=2>{_render_paragraphs(ARTICLE_PARAGRAPHS, "{}<br><br>")}</font>
        <tr><td colspan=2><small>All rights reserved. <a href="/terms">Terms</a></small></table>""",
    "interrupted": f"""<nav><ul>{_MENU}</ul></nav><article><h1>{TITLE}</h1><section>{_render_paragraphs(ARTICLE_PARAGRAPHS[:2])}</section>
        <aside><p>{_AD_TEXT}</p></aside><form><p>{_ABOUT_TEXT}</p><label>Your address</label><input><button>Join</button></form>
        <section>{_render_paragraphs(ARTICLE_PARAGRAPHS[2:])}</section><div><h3>Read on</h3><ul>{_RELATED_LINKS}</ul></div></article>
        <footer>All rights reserved.</footer>""",
    "lists": f"""<div role="navigation"><ul>{_MENU}</ul></div><div role="main"><h1>{TITLE}</h1><p>{ARTICLE_PARAGRAPHS[0]}
        <h2>{ARTICLE_PARAGRAPHS[1]}</h2><ul>{_render_paragraphs(ARTICLE_PARAGRAPHS[2:], "<li>{}")}</ul></div><div role="contentinfo">{_ABOUT_TEXT}</div>""",
    "one form": f"""<form id="aspnetForm"><input type="hidden"><div id="menu"><ul>{_MENU}</ul></div>
        <div id="content"><h1>{TITLE}</h1>{_render_paragraphs(ARTICLE_PARAGRAPHS, "<div>{}</div>")}</div><div id="foot">{_ABOUT_TEXT}</div></form>""",
    "flat": f"""<ul>{_MENU}</ul><h1>{TITLE}</h1>{_render_paragraphs(ARTICLE_PARAGRAPHS, "<P>{}")}<div class="legal">{_COOKIE_NOTICE}</div>""",
}

SITES = {
    name: f"<!DOCTYPE html><html><head><title>{TITLE} - Valley Post</title></head><body>{body}</body></html>"
    for name, body in _BODIES.items()
}
MAIN_TEXT = "\n".join([TITLE, *ARTICLE_PARAGRAPHS])
