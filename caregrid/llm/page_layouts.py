"""Annotation-free training data for the block labeller: weak labels from HTML landmarks, and synthetic pages."""

import random
import string
from collections.abc import Sequence

from caregrid.llm.html_blocks import Block, split_blocks

# Maps each page section to the tags and class names commonly used to mark it up.
SECTION_MARKUP = {
    "article": (
        "article main",
        "article article-body content entry-content main main-content post post-body story",
    ),
    "menu": (
        "nav menu",
        "breadcrumb breadcrumbs main-menu menu nav navbar navigation pager pagination share social tags",
    ),
    "header": ("header", "banner header masthead site-header topbar"),
    "footer": (
        "footer",
        "colophon contentinfo copyright foot footer legal site-footer",
    ),
    "sidebar": (
        "aside",
        "aside complementary popular rail recommended related related-articles side sidebar widget",
    ),
    "notice": (
        "dialog",
        "alert consent cookie cookie-banner cookies disclaimer gdpr modal notice paywall popup",
    ),
    "advert": (
        "aside",
        "ad ad-slot ads adsbygoogle advert advertisement promo sponsor sponsored",
    ),
    "form": ("form", "form login newsletter search signup subscribe"),
    "comments": (
        "",
        "comment comment-list comments discussion reader-comments replies reply responses",
    ),
}

# Class names that do not indicate a section's role.
GENERIC_CLASS_NAMES = "block body box col container grid inner item layout left list page right row section site text wrapper".split()

# Wrappers that are named like boilerplate but enclose the article and its neighbouring sections.
MISLEADING_WRAPPERS = (
    *(
        f'<div class="{name}">{{}}</div>'
        for name in ("has-sidebar", "with-nav", "sidebar-layout", "main-and-aside")
    ),
    "<form>{}</form>",
)

ARTICLE_NAMES = frozenset(
    [
        *SECTION_MARKUP["article"][0].split(),
        *(f".{name}" for name in SECTION_MARKUP["article"][1].split()),
    ]
)
BOILERPLATE_NAMES = frozenset(
    selector
    for section, (tags, class_names) in SECTION_MARKUP.items()
    if section != "article"
    for selector in [*tags.split(), *(f".{name}" for name in class_names.split())]
)

# Unicode private-use sentinel that flags main text in a synthetic page. It is stripped once labels are extracted.
_MARK = "\ue000"

LabelledPage = tuple[list[Block], list[bool]]


def label_by_landmarks(html: str | None) -> LabelledPage | None:
    """Return a page's blocks with labels derived from its HTML landmarks, or None if they identify no main text."""
    blocks = split_blocks(html)
    labels = [
        bool(block.path & {"article", "main"})
        and block.path & BOILERPLATE_NAMES
        <= ({"header", ".header"} if "h1" in block.path else set())
        for block in blocks
    ]
    return (blocks, labels) if any(labels) else None


def generate_synthetic_pages(
    words: Sequence[str], num_pages: int, seed: int = 0
) -> list[LabelledPage]:
    """Generate labelled pages from ``words`` in varied layouts. Sections use semantic tags, class names or neither."""
    rng = random.Random(seed)
    words = [word for word in words if word.isalnum()] or [
        _random_word(rng) for _ in range(2000)
    ]
    pages = []
    for _ in range(num_pages):
        blocks = split_blocks(_PageGenerator(rng, words).page())
        pages.append((blocks, [_MARK in block.text for block in blocks]))
        for block in blocks:
            block.text = block.text.replace(_MARK, "")
    return pages


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


class _PageGenerator:
    """Generates one synthetic page with a randomly chosen markup style."""

    def __init__(self, rng: random.Random, words: Sequence[str]):
        self.draw, self.words = rng, words
        self.marked_share = rng.choice((0, 0, 0.6, 1, 1))
        self.tag_share = rng.choice((0, 0.5, 1))
        self.paragraph_tag = rng.choice(("p", "p", "p", "div", "br"))
        self.longest = rng.choice((12, 60, 60, 150, 400))

    def page(self) -> str:
        if self.chance(0.1):
            minimal_template = self.draw.choice(
                ("{}", "<body>{}</body>", "<div>{}</div>", "<article>{}</article>")
            )
            return minimal_template.format(self.article())
        top = self.some("header", "menu", "menu", "notice", "advert")
        bottom = self.some("advert", "form", "menu", "notice")
        article = (
            self.part("article") if self.chance(0.95) or not self.marked_share else ""
        )
        main_column = self.wrapped(
            self.some("advert", share=0.2)
            + article
            + self.some("comments", "menu", "sidebar", "form", share=0.35)
        )
        columns = [main_column, self.some("sidebar", "advert", share=0.4)]
        self.draw.shuffle(columns)
        body = (
            self.wrapped(top) + self.misnamed(self.wrapped("".join(columns))) + bottom
        )
        body = self.misnamed(body + self.some("footer", share=0.85))
        return self.draw.choice(("{}", *["<html><body>{}</body></html>"] * 4)).format(
            self.wrapped(body)
        )

    def part(self, section: str, marked: bool = False) -> str:
        tags, class_names = (choices.split() for choices in SECTION_MARKUP[section])
        marked = marked or self.chance(self.marked_share)
        if marked and tags and self.chance(self.tag_share):
            tag, classes = self.draw.choice(tags), []
        else:
            tag = self.draw.choice(("div", "div", "div", "section"))
            classes = [self.draw.choice(class_names)] * marked
        classes += [self.plain_name()] * self.chance(0.3)
        if (
            section in ("advert", "notice")
            and marked
            and tag == "div"
            and self.chance(0.25)
        ):
            return f'<p class="{" ".join(classes)}">{self.prose(3, 30)}</p>'
        content = getattr(self, section)()
        if marked and section != "article" and self.chance(0.25):
            # Boilerplate that is identified by its markup may contain article-like content.
            content += self.heading(0.5) + self.passage().replace(_MARK, "")
        return f'<{tag} class="{" ".join(classes)}">{content}</{tag}>'

    def article(self) -> str:
        title = f"<h1>{_MARK}{self.prose(1, 12)}</h1>"
        heading = self.draw.choice(
            ("", title, title, title, title.replace("h1>", "h2>"))
        )
        body = [
            self.paragraph(),
            *(
                self.passage()
                for _ in range(self.draw.choice((0, 0, 1, 2, 4, 7, 11, 18)))
            ),
        ]
        if self.marked_share and self.chance(0.4):
            for section in self.draw.sample(
                ("advert", "advert", "sidebar", "menu", "form", "notice"), 2
            ):
                body.insert(
                    self.draw.randint(0, len(body)), self.part(section, marked=True)
                )
            body += [
                self.part(section, marked=True)
                for section in ("footer", "comments")
                if self.chance(0.4)
            ]
        if self.tag_share and self.marked_share and self.chance(0.15):
            return f"<article><header>{title}</header>{''.join(body)}</article>"
        return heading + self.wrapped("".join(body))

    def passage(self) -> str:
        def make_elements(tag: str, max_count: int, max_words: int) -> str:
            return "".join(
                f"<{tag}>{_MARK}{self.prose(1, max_words)}</{tag}>"
                for _ in range(self.draw.randint(1, max_count))
            )

        if self.chance(0.7):
            return self.paragraph()
        return self.draw.choice(
            (
                lambda: make_elements(self.draw.choice(("h2", "h3", "h4")), 1, 7)
                + self.paragraph(),
                lambda: "<{0}>{1}</{0}>".format(
                    self.draw.choice(("ul", "ol")), make_elements("li", 5, 14)
                ),
                lambda: f"<blockquote>{make_elements('p', 2, 40)}</blockquote>",
                lambda: make_elements(self.draw.choice(("blockquote", "pre")), 1, 40),
                lambda: f"<table><tr>{make_elements('th', 3, 3)}</tr><tr>{make_elements('td', 3, 8)}</tr></table>",
                lambda: f"<figure><img>{make_elements('figcaption', 1, 12)}</figure>",
                lambda: f"<dl>{make_elements('dt', 1, 3)}{make_elements('dd', 2, 20)}</dl>",
                lambda: f"<section>{make_elements('h2', 1, 7)}{self.paragraph()}{self.paragraph()}</section>",
            )
        )()

    def paragraph(self) -> str:
        text = _MARK + self.prose(1, self.longest)
        if self.chance(0.3):
            text += " <{0}>{1}</{0}> {2}".format(
                self.draw.choice(("a", "a", "b", "em")),
                self.text(1, 5),
                self.prose(1, 20),
            )
        if self.chance(0.12):
            text = "<{0}>{1}</{0}>".format(
                self.draw.choice(("b", "i", "em", "strong", "span", "font")), text
            )
        return (
            f"{text}<br>"
            if self.paragraph_tag == "br"
            else f"<{self.paragraph_tag}>{text}</{self.paragraph_tag}>"
        )

    def menu(self, max_words: int = 2) -> str:
        links = [
            f"<a>{self.text(1, max_words)}</a>" for _ in range(self.draw.randint(1, 7))
        ]
        list_html = f"<ul><li>{'<li>'.join(links)}</ul>"
        return self.draw.choice(
            (
                list_html,
                list_html,
                list_html,
                " | ".join(links),
                "<br>".join(links),
                self.text(1, 6) if self.marked_share else list_html,
            )
        )

    def header(self) -> str:
        site_name_template = self.draw.choice(
            (
                "<a>{}</a>",
                "<h1><a>{}</a></h1>",
                "<div>{}</div>",
                "<h1>{}</h1>" if self.marked_share else "{}",
            )
        )
        return (
            site_name_template.format(self.text(1, 3))
            + f"<p>{self.prose(3, 10)}</p>" * self.chance(0.5)
            + self.some("menu")
        )

    def footer(self) -> str:
        line = self.draw.choice(("{}", "<p>{}</p>")).format(
            "© " * self.chance(0.6) + self.prose(1, 25)
        )
        return (
            self.menu() * self.chance(0.4)
            + line
            + f"<p>{self.prose(5, 50)}</p>" * self.chance(0.3)
        )

    def sidebar(self) -> str:
        teasers = "".join(
            f"<h4><a>{self.text(2, 8)}</a></h4><p>{self.prose(5, 30)}</p>"
            for _ in range(self.draw.randint(1, 3))
        )
        content = self.draw.choice(
            (
                self.menu(8),
                self.menu(8),
                teasers,
                f"<p>{self.prose(5, 80 if self.marked_share else 25)}</p>",
            )
        )
        return self.heading(0.7) + content

    def notice(self) -> str:
        link = f" <a>{self.text(1, 2)}</a>" * self.chance(0.6)
        return self.draw.choice(("{}", "<p>{}</p>")).format(self.prose(4, 35)) + link

    def advert(self) -> str:
        return self.draw.choice(("{}", "{}", "<a>{}</a>", "<p>{}</p>")).format(
            self.prose(1, 20)
        )

    def form(self) -> str:
        return (
            f"<p>{self.prose(3, 20)}</p>" * self.chance(0.6)
            + f"<label>{self.text(1, 4)}</label><input>"
        )

    def comments(self) -> str:
        tag = self.draw.choice(
            ("div", "div", "li", "article" if self.marked_share == 1 else "div")
        )
        author_template = self.draw.choice(
            (
                "<div><a>{}</a></div>",
                "<b>{}</b>",
                "<h4>{}</h4>",
                "" if self.marked_share == 1 else "{}",
            )
        )
        reply_link = f"<a>{self.text(1, 1)}</a>" * self.chance(0.5)
        entries = (
            f"<{tag}>{author_template.format(self.text(1, 3))}<p>{self.prose(3, 90)}</p>{reply_link}</{tag}>"
            for _ in range(self.draw.randint(1, 6))
        )
        return self.heading(0.7) + "".join(entries)

    def heading(self, share: float) -> str:
        return "<h{0}>{1}</h{0}>".format(
            self.draw.randint(2, 5), self.text(1, 4)
        ) * self.chance(share)

    def some(self, *sections: str, share: float = 0.5) -> str:
        return "".join(
            self.part(section)
            for section in self.draw.sample(sections, len(sections))
            if self.chance(share)
        )

    def wrapped(self, html: str) -> str:
        if not self.chance(0.3):
            return html
        wrappers = [
            f'<div class="{self.plain_name()}">{{}}</div>',
            "<div>{}</div>",
            "<table><tr><td>{}</table>",
        ]
        if _MARK in html:
            wrappers += [
                "<main>{}</main>",
                '<div id="content">{}</div>',
                '<div class="main">{}</div>',
            ]
        return self.draw.choice(wrappers).format(html)

    def misnamed(self, html: str) -> str:
        return (
            self.draw.choice(MISLEADING_WRAPPERS).format(html)
            if _MARK in html and self.chance(0.05)
            else html
        )

    def plain_name(self) -> str:
        return (
            self.draw.choice(GENERIC_CLASS_NAMES)
            if self.chance(0.7)
            else _random_word(self.draw)
        )

    def prose(self, min_words: int, max_words: int) -> str:
        return self.text(min_words, max_words) + "." * self.chance(0.75)

    def text(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.draw.choices(
                self.words,
                k=round(self.draw.triangular(min_words, max_words, min_words)),
            )
        )

    def chance(self, share: float) -> bool:
        return self.draw.random() < share
