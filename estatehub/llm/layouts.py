"""Synthetic labelled pages for training on an unlabelled crawl.

Prose from the crawl is inserted into random layouts, alongside boilerplate generated from the same
prose. Each page's main text is therefore known, and can be told apart only by structure. A layout
marks its sections with HTML5 tags, with class names, or not at all.
"""

from __future__ import annotations

import html
import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from estatehub.llm import dom
from estatehub.llm.corpus import bounded_sample, excerpt_long_text

# Maps each page section to its HTML5 tag and commonly used class names.
PAGE_SECTIONS = {
    "frame": ("div", "container page row site wrap wrapper"),
    "main": ("main", "content main main-content primary"),
    "article": ("article", "article content entry post story"),
    "title": ("header", "article-header entry-header headline"),
    "body": ("div", "article-body entry-content post-text prose"),
    "section": ("section", "block chapter section"),
    "header": ("header", "header masthead site-header top-bar"),
    "menu": ("nav", "breadcrumb main-menu menu navbar pagination"),
    "sidebar": ("aside", "related side sidebar widget"),
    "footer": ("footer", "copyright footer site-footer"),
    "notice": ("div", "alert consent cookie-banner notice popup"),
    "advert": ("div", "ad ad-slot advert promo sponsored-content"),
    "share": ("div", "post-tags share social"),
    "form": ("form", "login newsletter search subscribe"),
    "thread": ("section", "comment-list comments discussion replies"),
    "comment": ("article", "comment comment-body item reply"),
}
# Hard negatives that contain a boilerplate keyword: classes that sites put on an article or its
# wrappers, and slugs that authors give to article sections.
STATE_CLASSES = (
    "has-ads comments-open with-sidebar no-menu category-social tag-search nav-closed"
)
TOPIC_SLUGS = (
    "social-life side-dishes search-methods related-species foot-care menu-planning"
)
# Common boilerplate phrases, by page section.
BOILERPLATE_PHRASES = {
    "footer": ("© Example", "All rights reserved.", "Privacy"),
    "notice": ("This site uses cookies.", "Please log in."),
    "advert": ("Advertisement", "Sponsored"),
    "form": ("Subscribe to our newsletter", "Sign up"),
    "thread": ("Comments", "3 comments", "Leave a reply"),
    "comment": ("says:", "wrote:", "Reply"),
}
BY_TAGS, BY_NAMES, UNNAMED = range(3)
PARAGRAPH_WORDS = 120
# Fallback for when the sampled pages contain no prose. Only its length affects the layout.
PLACEHOLDER_TEXT = "lorem ipsum dolor sit amet "


class _PageBuilder:
    """Builds one synthetic page, collecting its article's text blocks in `main_text`."""

    def __init__(self, prose: Sequence[str], seed: int):
        self.prose = prose
        self.seed = seed
        self.draw = random.Random(seed)
        self.style = self.draw.choice([BY_TAGS, BY_TAGS, BY_NAMES, BY_NAMES, UNNAMED])
        self.paragraph_tag = self.draw.choice(["p"] * 8 + ["div", "br"])
        self.main_text: list[str] = []

    def sometimes(self, probability: float, build_fn, *args) -> str:
        return build_fn(*args) if self.draw.random() < probability else ""

    def several(self, min_count: int, max_count: int, build_fn) -> str:
        return "".join(
            build_fn() for _ in range(self.draw.randint(min_count, max_count))
        )

    def words(self, max_words: int = PARAGRAPH_WORDS) -> str:
        return html.escape(" ".join(self.draw.choice(self.prose).split()[:max_words]))

    def phrase(self, section: str, max_words: int) -> str:
        return f"{self.words(max_words)} {self.sometimes(0.5, self.draw.choice, BOILERPLATE_PHRASES[section])}"

    def wrap(self, section: str, inner_html: str) -> str:
        tag, class_names = PAGE_SECTIONS[section]
        # Seed by section and page so that a section's base class name is consistent within a page.
        rng = random.Random(f"{section} {self.seed}")
        if self.style == UNNAMED:
            name = rng.choice(
                ["", f"x{rng.choice('qwz')}{rng.choice('jkvx')}{len(section)}"]
            )
        elif self.style == BY_NAMES or tag in ("div", "section") or rng.random() < 0.3:
            name = rng.choice(class_names.split())
        else:
            name = ""
        if section in ("frame", "main", "article", "body"):
            name = f"{name} {self.sometimes(0.2, self.draw.choice, STATE_CLASSES.split())}".strip()
        elif section == "section":
            name = self.sometimes(0.4, self.draw.choice, TOPIC_SLUGS.split()) or name
        elif name and section != "title" and rng.random() < 0.35:
            name += "-x"
        tag = tag if self.style == BY_TAGS or tag == "form" else "div"
        return (
            f'<{tag} class="{name}">{inner_html}</{tag}>'
            if name
            else f"<{tag}>{inner_html}</{tag}>"
        )

    def links(self, max_words: int = 2) -> str:
        count = self.draw.randint(2, 5)
        links = [
            f'<a href="/">{self.words(self.draw.randint(1, max_words))}</a>'
            for _ in range(count)
        ]
        if self.draw.random() < 0.4:
            return " | ".join(links)
        return f"<ul><li>{'</li><li>'.join(links)}</li></ul>"

    def remark(self, section: str) -> str:
        text = self.phrase(section, self.draw.randint(2, 30))
        text = self.draw.choice(
            [text, f"<p>{text}</p>", f'{text} <a href="/">{self.words(2)}</a>']
        )
        suffix = "<button>OK</button>" if section == "notice" else self.links()
        return self.wrap(section, text + self.sometimes(0.3, str, suffix))

    def form(self) -> str:
        text = self.phrase("form", 12)
        return self.wrap("form", f"{self.draw.choice([text, f'<p>{text}</p>'])}<input>")

    def header(self) -> str:
        template = self.draw.choice(
            ['<h1><a href="/">{}</a></h1>', "<div>{}</div>", "<p>{}</p>", "{}"]
        )
        menu = self.sometimes(0.5, self.wrap, "menu", self.links())
        return self.wrap("header", template.format(self.words(4)) + menu)

    def sidebar(self) -> str:
        def build_teaser() -> str:
            link = self.sometimes(0.6, str, f'<h4><a href="/">{self.words(6)}</a></h4>')
            return f"{link}<p>{self.words(self.draw.randint(8, 60))}</p>"

        inner_html = self.sometimes(0.6, self.several, 1, 3, build_teaser)
        inner_html += self.sometimes(0.6 if inner_html else 1, self.links, 9)
        return self.wrap(
            "sidebar",
            self.sometimes(0.7, str, f"<h3>{self.words(2)}</h3>") + inner_html,
        )

    def thread(self) -> str:
        byline_template = self.draw.choice(
            ["<b>{}</b>", "<div>{}</div>", '<p><a href="/">{}</a></p>', ""]
        )
        wrap_comments = self.draw.random() < 0.85

        def build_comment() -> str:
            inner_html = (
                byline_template.format(self.phrase("comment", 2))
                + f"<p>{self.words(70)}</p>"
            )
            return self.wrap("comment", inner_html) if wrap_comments else inner_html

        title = self.sometimes(0.7, str, f"<h3>{self.phrase('thread', 1)}</h3>")
        form = self.sometimes(0.3, self.form)
        return self.wrap("thread", title + self.several(1, 5, build_comment) + form)

    def insert(self) -> str:
        """Return a random boilerplate element to embed in an article."""
        share_links = self.wrap("share", self.links())
        return self.draw.choice(
            [self.remark("advert"), share_links, self.form(), self.sidebar()]
        )

    def kept(self, tag: str, max_words: int = PARAGRAPH_WORDS) -> str:
        words = self.words(max_words).split()
        self.main_text.append(html.unescape(" ".join(words)))
        if tag != "h1" and len(words) > 4 and self.draw.random() < 0.2:
            n_link_words = self.draw.randint(1, len(words) // 2)
            words = [
                '<a href="/">' + " ".join(words[:n_link_words]) + "</a>",
                *words[n_link_words:],
            ]
        slug = self.sometimes(
            0.3 * (tag == "h2"), self.draw.choice, TOPIC_SLUGS.split()
        )
        start_tag = f'{tag} id="{slug}"' if slug else tag
        return (
            f"{' '.join(words)}<br>"
            if tag == "br"
            else f"<{start_tag}>{' '.join(words)}</{tag}>"
        )

    def title(self) -> str:
        tag = self.draw.choice(["h1"] * 3 + ["h2"])
        words = self.words(self.draw.randint(1, 12))
        self.main_text.append(html.unescape(words))
        link = self.sometimes(0.15, str, f'<a href="/">{words}</a>')
        return f"<{tag}>{link or words}</{tag}>"

    def section(self) -> str:
        heading = self.sometimes(0.6, self.kept, "h2", 6)
        return self.wrap("section", heading + self.several(1, 3, self.block))

    def block(self) -> str:
        rand = self.draw.random()
        if rand < 0.07:
            return self.kept("h2", 6) + self.kept(self.paragraph_tag)
        if rand < 0.12:
            items = self.several(
                2, 4, lambda: self.kept("li", self.draw.randint(2, 20))
            )
            return f"<ul>{items}</ul>"
        if rand < 0.15:
            return f"<blockquote>{self.kept('p', 40)}</blockquote>"
        if rand < 0.18:
            return self.kept(self.draw.choice(["blockquote", "pre"]), 30)
        if rand < 0.21:
            rows = self.several(
                1, 3, lambda: f"<tr>{self.kept('td', 3)}{self.kept('td', 5)}</tr>"
            )
            return f"<table>{rows}</table>"
        if rand < 0.22:
            return f"<figure><img>{self.kept('figcaption', 12)}</figure>"
        max_words = self.draw.choice([3, 12] + [PARAGRAPH_WORDS] * 6)
        return self.kept(self.paragraph_tag, max_words) + self.sometimes(
            0.1, self.insert
        )

    def article(self) -> str:
        title = self.sometimes(0.9, self.title)
        if self.draw.random() < 0.15:
            title = self.wrap("title", title + self.sometimes(0.3, self.kept, "p", 25))
        if self.draw.random() < 0.2:
            body = self.several(0, 2, self.block) + self.several(1, 3, self.section)
        else:
            body = self.several(1, self.draw.choice([2, 6, 12]), self.block)
        body = self.sometimes(0.3, self.wrap, "body", body) or body
        body += self.sometimes(0.1, self.thread) + self.sometimes(
            0.05, self.remark, "footer"
        )
        if self.draw.random() < 0.05:
            return title + self.wrap("article", body)
        return self.wrap("article", title + body)

    def page(self) -> str:
        if self.draw.random() < 0.04:
            self.paragraph_tag = self.draw.choice(["p", "br"])
            return self.sometimes(0.3, self.kept, "h1", 6) + self.several(
                1, 2, self.block
            )
        content = self.sometimes(0.3, self.remark, "advert") + self.article()
        content += self.sometimes(0.2, self.insert) + self.sometimes(0.4, self.thread)
        columns = [self.sometimes(0.5, self.wrap, "main", content) or content]
        columns.insert(self.draw.randint(0, 1), self.sometimes(0.5, self.sidebar))
        table = f"<table><tr><td>{'</td><td>'.join(columns)}</td></tr></table>"
        content = self.sometimes(0.08, str, table) or "".join(columns)
        sections = [
            self.sometimes(0.6, self.header),
            self.sometimes(0.7, self.wrap, "menu", self.links()),
            self.sometimes(0.4, self.wrap, "frame", content) or content,
            self.sometimes(0.9, self.remark, "footer"),
        ]
        sections.insert(
            self.draw.choice([0, 2, 4]), self.sometimes(0.4, self.remark, "notice")
        )
        return self.sometimes(0.3, self.wrap, "frame", "".join(sections)) or "".join(
            sections
        )


def compose(prose: Sequence[str], num_pages: int, seed: int = 0) -> pa.Table:
    """Generate `num_pages` rows of ``html`` and ``main_text``, or no rows if `prose` is empty."""
    builders = [_PageBuilder(prose, seed + i) for i in range(num_pages if prose else 0)]
    pages = pa.array([builder.page() for builder in builders], pa.string())
    main_texts = pa.array(
        ["\n".join(builder.main_text) for builder in builders], pa.string()
    )
    return pa.table({"html": pages, "main_text": main_texts})


def generate_labelled_pages(
    pages: DataFrame,
    num_pages: int = 800,
    max_pages: int = 300,
    max_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Generate `num_pages` labelled pages from the prose in a sample of the ``html`` column.

    The sample is capped by `max_pages` and `max_bytes`, and very long pages are shortened with
    `excerpt_long_text`. If the sample has no prose, `PLACEHOLDER_TEXT` is used instead, so there
    is always training data.
    """
    excerpts_df = pages.select(excerpt_long_text("html", max_bytes).alias("html"))
    sample = bounded_sample(excerpts_df, "html", max_pages, max_bytes)
    nodes = (node for page in sample["html"].to_pylist() for node in dom.parse(page))
    prose = [node.text for node in nodes if 2 * node.link_chars < len(node.text)]
    prose = prose or [PLACEHOLDER_TEXT * (1 + i) for i in range(PARAGRAPH_WORDS // 5)]
    return pages.sparkSession.createDataFrame(compose(prose, num_pages))
