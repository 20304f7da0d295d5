"""Generate labelled pages for an unlabelled crawl by placing its words in random layouts with known main text.

Sites identify page components with semantic tags, descriptive class names, both or neither. The generated
layouts vary in the same way, so a model must learn each signal and also handle its absence.
"""

import math
import random
import string
from collections.abc import Callable, Sequence
from html import escape

# Page component -> (semantic tags, common class names and ids).
LAYOUT_COMPONENTS = {
    "wrapper": (
        "div",
        "wrapper wrap container page site row col column grid layout inner outer box block clearfix",
    ),
    "frame": (
        "main div",
        "main content site-content primary page-body has-sidebar with-sidebar no-ads left right",
    ),
    "article": (
        "article article main section",
        "article post entry story content main-content blog-post main news",
    ),
    "headline": (
        "header hgroup",
        "title headline entry-title post-title article-header entry-header",
    ),
    "body": (
        "section div",
        "article-body post-content entry-content story-body text body-text articleBody prose copy",
    ),
    "paragraph": ("div", "para paragraph text line lead intro text-block"),
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu main-nav topbar breadcrumb crumbs pagination pager links",
    ),
    "header": (
        "header",
        "header site-header masthead banner top branding logo tagline page-header head hdr skip",
    ),
    "footer": (
        "footer",
        "footer site-footer foot bottom copyright legal colophon contentinfo imprint ftr credits",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget rail secondary complementary sidebar-content right-rail about",
    ),
    "teasers": (
        "aside section",
        "related related-posts recommended popular trending teaser more-stories latest",
    ),
    "notice": (
        "dialog aside div",
        "cookie cookie-notice consent gdpr notice alert popup modal disclaimer hidden",
    ),
    "advert": (
        "aside div",
        "ad ad ads advert advertisement ad-slot ad-text sponsor sponsored promo ad-banner",
    ),
    "form": (
        "form",
        "form search login signup newsletter subscribe contact-form comment-form respond",
    ),
    "comments": (
        "section aside div",
        "comments comment-list comments-area discussion responses replies thread",
    ),
    "comment": (
        "article div blockquote",
        "comment reply comment-body comment-content comment-text response user-post",
    ),
    "tools": (
        "footer aside div",
        "share social sharing tags byline meta post-meta author-bio toolbar",
    ),
}

_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor".split()


class _LayoutGenerator:
    """Samples a site's markup style and renders one page in it. `lines` collects the article's text blocks."""

    def __init__(self, words: Sequence[str], seed: int):
        self.draw = random.Random(seed)
        self.words = words
        self.lines = []
        self.semantic, self.telling = self.draw.choice(
            (0, 0, 0.6, 1)
        ), self.draw.choice((0, 0.3, 0.7, 1, 1))
        self.coded, self.nesting = self.draw.choice((0, 0.5, 1)), self.draw.choice(
            (0, 0, 0.15, 0.4)
        )
        self.paragraph_words, self.stops = self.count(5, 130), self.draw.choice(
            (0.3, 0.9, 1)
        )
        self.paragraph_style = self.draw.choice(("p", "p", "p", "p", "div", "br"))
        self.paragraph_tags = self.tags("paragraph")

    def chance(self, probability: float) -> bool:
        return self.draw.random() < probability

    def count(self, low: int, high: int) -> int:
        """Sample an integer log-uniformly from [low, high], favouring smaller values."""
        return int(math.exp(self.draw.uniform(math.log(low), math.log(high + 1))))

    def maybe(self, probability: float, render: Callable[[], str]) -> str:
        return render() if self.chance(probability) else ""

    def several(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(render() for _ in range(self.count(min_count, max_count)))

    def phrase(self, min_words: int = 1, max_words: int = 3) -> str:
        return " ".join(
            self.draw.choices(self.words, k=self.count(min_words, max_words))
        )

    def sentences(self, min_words: int = 5, max_words: int = 40) -> str:
        return self.phrase(min_words, max_words) + "." * self.chance(self.stops)

    def link(self, max_words: int = 2) -> str:
        return f'<a href="/">{escape(self.phrase(1 + max_words // 4, max_words))}</a>'

    def aside_text(self, max_words: int = 40) -> str:
        return self.draw.choice(("{}", "{}", "<p>{}</p>", "<p>{}</p>")).format(
            escape(self.sentences(4, max_words))
        )

    def caption(self) -> str:
        return "<{0}>{1}</{0}>".format(
            self.draw.choice(("h2", "h3", "h3", "h4", "div")), escape(self.phrase())
        )

    def tags(self, component: str, marked: bool = False) -> tuple[str, str]:
        """Return a component's opening and closing tags. If `marked`, its tag or class name always identifies it."""
        semantic_tag, class_name = (
            self.draw.choice(choices.split())
            for choices in LAYOUT_COMPONENTS[component]
        )
        tag = (
            semantic_tag
            if self.chance(0.8 if component == "form" else self.semantic)
            else "div"
        )
        if not (self.chance(self.telling) or marked and tag in ("div", "section")):
            class_name = "".join(
                self.draw.choices(string.ascii_lowercase, k=5)
            ) * self.chance(self.coded)
        return (
            f'<{tag} class="{class_name}">' if class_name else f"<{tag}>"
        ), f"</{tag}>"

    def wrapped(self, content: str) -> str:
        while content and self.chance(self.nesting):
            content = content.join(self.tags("wrapper"))
        return content

    def part(self, component: str, *contents: str, marked: bool = False) -> str:
        return self.wrapped("".join(contents)).join(self.tags(component, marked))

    def links(self, max_words: int = 2) -> str:
        if self.chance(0.6):
            return f"<ul>{self.several(2, 12, lambda: f'<li>{self.link(max_words)}</li>')}</ul>"
        return self.draw.choice((" ", " | ", "<br>")).join(
            self.link(max_words) for _ in range(self.count(2, 10))
        )

    def menu(self) -> str:
        return self.part("menu", self.links())

    def header(self) -> str:
        site_name = self.draw.choice(("<h1>{}</h1>", "<div>{}</div>", "{}"))
        site_name = site_name.format(
            self.link() if self.chance(0.6) else escape(self.phrase())
        )
        tagline = self.maybe(0.4, lambda: self.aside_text(20))
        return self.part(
            "header",
            site_name,
            tagline,
            self.maybe(0.6, self.menu),
            self.maybe(0.15, self.form),
        )

    def footer(self) -> str:
        return self.part(
            "footer",
            self.maybe(0.3, self.links),
            self.several(1, 2, self.aside_text),
            self.maybe(0.3, self.links),
        )

    def notice(self, marked: bool = False) -> str:
        button = self.draw.choice(("<button>OK</button>", self.link(), ""))
        return self.part("notice", self.aside_text(60), button, marked=marked)

    def advert(self, marked: bool = False) -> str:
        if self.chance(0.3):
            return self.part("advert", self.link(14))
        return self.part(
            "advert", self.aside_text(), self.maybe(0.3, self.link), marked=marked
        )

    def form(self) -> str:
        fields = self.several(
            1, 3, lambda: f"<label>{escape(self.phrase())}</label><input>"
        )
        return self.part(
            "form",
            self.maybe(0.3, self.caption),
            self.maybe(0.5, self.aside_text),
            fields,
        )

    def tools(self) -> str:
        return (
            self.part("tools", self.links())
            if self.chance(0.6)
            else self.part("tools", self.aside_text(), marked=True)
        )

    def teasers(self) -> str:
        card_tags = self.draw.choice(
            (self.tags("wrapper"), ("<article>", "</article>"), ("", ""))
        )
        cards = self.several(
            2, 6, lambda: f"<h3>{self.link(9)}</h3>{self.aside_text()}".join(card_tags)
        )
        return self.part(
            "teasers",
            self.maybe(0.7, self.caption),
            cards if self.chance(0.4) else self.links(10),
        )

    def sidebar(self) -> str:
        def render_widget() -> str:
            render = self.draw.choice(
                (
                    self.links,
                    self.links,
                    self.teasers,
                    self.advert,
                    self.form,
                    self.aside_text,
                )
            )
            return self.wrapped(self.maybe(0.5, self.caption) + render())

        return self.part(
            "sidebar",
            self.several(1, 4, render_widget),
            self.maybe(0.3, lambda: self.aside_text(90)),
        )

    def comments(self, marked: bool = False) -> str:
        item_tags = self.draw.choice(
            (self.tags("comment"), self.tags("comment"), ("<li>", "</li>"), ("", ""))
        )
        author_template = self.draw.choice(
            (
                "<div>{}</div>",
                "<b>{}</b> ",
                '<p><a href="/">{}</a></p>',
                "<h4>{}</h4>",
                "",
            )
        )
        reply_link = self.maybe(0.3, self.link)
        max_words = self.count(20, 150)

        def render_comment() -> str:
            body = self.several(
                1,
                2,
                lambda: f"<p>{escape(self.sentences(max_words // 6, max_words))}</p>",
            )
            return (
                author_template.format(escape(self.phrase())) + body + reply_link
            ).join(item_tags)

        thread = ("<ol>{}</ol>" if item_tags[0] == "<li>" else "{}").format(
            self.several(1, 12, render_comment)
        )
        caption = self.maybe(0.7, self.caption)
        return self.part(
            "comments",
            caption,
            thread,
            self.maybe(0.3, self.form),
            marked=marked or not item_tags[0],
        )

    def line(self, text: str) -> str:
        """Record an article text block and return its HTML, randomly adding a link or emphasis."""
        self.lines.append(text)
        words = escape(text).split()
        if len(words) > 2 and self.chance(0.25):
            start = self.draw.randrange(len(words))
            span = slice(start, start + self.count(1, min(8, len(words) - 1)))
            words[span] = [
                self.draw.choice(('<a href="/">{}</a>', "<em>{}</em>")).format(
                    " ".join(words[span])
                )
            ]
        return " ".join(words)

    def paragraph(self) -> str:
        typical_length = self.paragraph_words
        text = self.line(
            self.sentences(1, 8)
            if self.chance(0.12)
            else self.sentences(1 + typical_length // 3, 2 * typical_length)
        )
        return text.join(
            {"p": ("<p>", "</p>"), "div": self.paragraph_tags, "br": ("", "<br>")}[
                self.paragraph_style
            ]
        )

    def subheading(self) -> str:
        return f"<h2>{self.line(self.phrase(1, 10))}</h2>"

    def insert(self) -> str:
        """Render a random non-paragraph article element, such as a list, quote or table."""

        def render_lines(tag: str, max_lines: int, max_words: int) -> str:
            return self.several(
                min(2, max_lines),
                max_lines,
                lambda: f"<{tag}>{self.line(self.sentences(1, max_words))}</{tag}>",
            )

        renderers = (
            self.subheading,
            lambda: f"<ul>{render_lines('li', 7, self.count(6, 80))}</ul>",
            lambda: f"{self.subheading()}<ol>{render_lines('li', 7, self.count(6, 80))}</ol>",
            lambda: f"<blockquote>{render_lines('p', 1, 90)}</blockquote>",
            lambda: render_lines(self.draw.choice(("pre", "blockquote")), 1, 120),
            lambda: f"<table>{self.several(1, 4, lambda: '<tr>' + render_lines('td', 3, 8))}</table>",
            lambda: f"<figure><img>{render_lines('figcaption', 1, 25)}</figure>",
        )
        return self.draw.choice(renderers)()

    def intrusion(self) -> str:
        marked = self.paragraph_style != "p" or self.chance(0.8)
        ad_renderers = [lambda: self.advert(marked)] * 3
        return self.draw.choice(
            (
                *ad_renderers,
                lambda: self.notice(True),
                self.tools,
                self.teasers,
                self.form,
            )
        )()

    def article(self, title: str) -> str:
        insert_prob = self.draw.choice((0, 0.1, 0.3, 0.6))
        boilerplate_prob = self.draw.choice((0, 0, 0.1, 0.25))

        def render_passage() -> str:
            return (
                self.paragraph()
                + self.maybe(insert_prob, self.insert)
                + self.maybe(boilerplate_prob, self.intrusion)
            )

        heading_template = self.draw.choice(
            ["<h1>{}</h1>"] * 6 + ["<h2>{}</h2>"] * 2 + ["<div>{}</div>"]
        )
        header = self.maybe(0.85, lambda: heading_template.format(self.line(title)))
        header = self.part("headline", header) if self.chance(0.2) else header
        header += self.maybe(0.15, self.tools)
        if self.chance(0.25):
            section_tags = self.tags("body")
            subheading_prob = self.draw.choice((0, 0.8))
            separator_prob = self.draw.choice((0, 0.7))

            def render_section() -> str:
                text = self.maybe(subheading_prob, self.subheading) + self.several(
                    1, 8, render_passage
                )
                return text.join(section_tags) + self.maybe(
                    separator_prob, self.intrusion
                )

            body = self.several(2, 5, render_section)
        else:
            body = self.several(1, 30, render_passage)
        body = self.part("body", body) if self.chance(0.3) else body
        footer = self.maybe(0.2, self.intrusion) + self.maybe(
            0.12, lambda: self.comments(self.chance(0.7))
        )
        return (
            header + self.part("article", body, footer)
            if self.chance(0.1)
            else self.part("article", header, body, footer)
        )

    def page(self) -> str:
        title = self.phrase(2, 14)
        main = self.maybe(0.97, lambda: self.article(title))
        if self.chance(0.03):
            return (
                main
                if self.chance(0.5)
                else "".join(f"<p>{escape(line)}" for line in self.lines)[
                    3 * self.chance(0.5) :
                ]
            )
        main += (
            self.maybe(0.1, self.advert)
            + self.maybe(0.25, self.teasers)
            + self.maybe(0.35, self.comments)
        )
        main = self.maybe(0.15, self.menu) + self.maybe(0.25, self.advert) + main
        main = self.part("frame", main) if self.chance(0.35) else main
        columns = [self.maybe(0.2, self.sidebar), main, self.maybe(0.4, self.sidebar)]
        if self.chance(0.12):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        middle = self.part("frame", *columns) if self.chance(0.25) else "".join(columns)
        top = (
            self.maybe(0.2, self.notice)
            + self.maybe(0.6, self.header)
            + self.maybe(0.6, self.menu)
        )
        body = self.wrapped(
            top + middle + self.maybe(0.1, self.form) + self.maybe(0.9, self.footer)
        )
        # Some sites wrap the whole page in a form, or mark the outermost element as a sidebar or menu.
        body = (
            body.join(self.tags(self.draw.choice(("form", "form", "sidebar", "menu"))))
            if self.chance(0.08)
            else body
        )
        body += self.maybe(0.15, self.notice)
        page_title = self.draw.choice(
            (title, title, f"{title} | {self.phrase()}", self.phrase(), "")
        )
        return f"<html><head><title>{escape(page_title)}</title></head><body>{body}</body></html>"


def generate_labelled_page(words: Sequence[str], seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a synthetic page built from `words`, or from filler text if `words` is empty."""
    generator = _LayoutGenerator(words or _FILLER_WORDS, seed)
    return generator.page(), "\n".join(generator.lines)
