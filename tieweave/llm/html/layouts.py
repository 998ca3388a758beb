"""Synthetic annotated pages in common web layouts, for training an extractor without hand-labeled data.

Each page is generated with semantic tags, descriptive class names, meaningless class names, or a mix of these.
This teaches the model to use markup hints when available and fall back on page structure otherwise. The text
is filler, since no feature depends on the actual words.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable

from tieweave.llm.html.markup import ANNOTATION, HINT_CATEGORIES

_KEEP = f' {ANNOTATION}="keep"'
_DROP = f' {ANNOTATION}="drop"'

# Probabilities that a container has (a semantic tag, a descriptive class name).
_MARKUP_STYLES = [
    (0.95, 0.8),
    (0.7, 0.4),
    (0, 1),
    (0, 0.8),
    (0, 0.5),
    (0, 0),
    (0.1, 0.2),
]

# Class names for page-level wrappers. Some describe a nested element rather than the wrapper itself.
_WRAPPER_NAMES = (
    "page wrapper container row column layout grid inner site content-wrap main-wrap "
    "sidebar-left ads-on nav-open header-fixed footer-sticky cookies-unset"
).split()

# Class names that look like boilerplate but appear on articles.
_DISTRACTOR_NAMES = (
    "comments-open author-ann sponsored share-enabled sidebar-right".split()
)


def generate_annotated_pages(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [_PageBuilder(rng).html() for _ in range(count)]


class _PageBuilder:
    """Builds one synthetic page from components, using a randomly chosen markup style."""

    def __init__(self, rng: random.Random) -> None:
        self._dice = rng
        self._semantic, self._named = rng.choice(_MARKUP_STYLES)
        self._paragraph_tag = "div" if self._chance(0.12) else "p"
        self._paragraph_words = rng.choice([40, 100, 300, 300])
        self._stops = 0 if self._chance(0.1) else rng.uniform(0.03, 0.2)
        self._links = rng.choice([0, 0, 0.2, 0.6])
        self._classless = self._chance(0.3)

    def html(self) -> str:
        after_article = [
            self._maybe(0.25, self._teasers),
            self._maybe(0.5, self._comments),
            self._maybe(0.2, self._form),
        ]
        before_article = self._maybe(0.2, self._menu) + self._maybe(0.3, self._advert)
        main_column = before_article + self._article() + self._any_order(after_article)
        columns = [
            (
                self._box("content", main_column)
                if self._chance(0.4)
                else self._wrapped(main_column)
            )
        ]
        columns += [self._maybe(0.55, self._sidebar), self._maybe(0.1, self._sidebar)]
        if self._chance(0.1):
            middle = f"<table><tr>{self._any_order([f'<td>{part}</td>' for part in columns if part])}</tr></table>"
        else:
            middle = self._wrapped(self._any_order(columns))
        top = [
            self._maybe(0.6, self._header),
            self._maybe(0.7, self._menu),
            self._maybe(0.4, self._notice),
        ]
        bottom = [
            self._maybe(0.2, self._advert),
            self._maybe(0.9, self._footer),
            self._maybe(0.2, self._notice),
        ]
        body = (
            self._article()
            if self._chance(0.06)
            else self._wrapped(self._any_order(top) + middle + "".join(bottom))
        )
        if self._semantic > 0.9 and self._chance(0.25):
            body = (
                self._maybe(0.6, self._stub)
                + self._dice.choice([self._sidebar, self._footer, self._notice])()
            )
        elif self._named == 1 and self._chance(0.15):
            body = (
                self._stub()
                + self._dice.choice([self._sidebar, self._comments, self._advert])()
            )
        elif self._chance(0.03):
            body = f"<form>{body}</form>"
        elif self._chance(0.03):
            tag = self._dice.choice(["p", "div"])
            return self._series(1, 4, lambda: self._block(tag, self._prose(1, 200)))
        return (
            body
            if self._chance(0.08)
            else f"<html><head></head><body>{body}</body></html>"
        )

    def _article(self) -> str:
        blocks = [self._body_block() for _ in range(self._amount(1, 30))]
        for _ in range(self._dice.choice([0, 0, 0, 1, 1, 2])):
            build_boilerplate = self._dice.choice(
                [
                    self._advert,
                    self._advert,
                    self._tools,
                    self._form,
                    self._aside,
                    self._hidden,
                ]
            )
            blocks.insert(self._dice.randint(0, len(blocks)), build_boilerplate())
        if self._chance(0.2):
            tag = self._dice.choice(["section", "div"])
            size = self._dice.randint(1, 5)
            blocks = [
                f"<{tag}>{''.join(blocks[i : i + size])}</{tag}>"
                for i in range(0, len(blocks), size)
            ]
        body = "".join(blocks)
        if self._chance(0.06):
            body = self._block(
                "div", "<br><br>".join(self._prose(3, 200) for _ in blocks)
            )
        if self._chance(0.35):
            body = f"<div{self._name(self._dice.choice(['article', 'content']))}>{body}</div>"

        header = (
            self._block("h1" if self._chance(0.85) else "h2", self._prose(1, 16))
            if self._chance(0.8)
            else ""
        )
        if self._named and self._chance(0.25):
            header += f'<p class="{self._dice.choice(["byline", "post-meta", "author"])}">{self._words(2, 8)}</p>'
        if header and self._chance(0.2):
            header = self._box("header", header)
        footer = (
            self._maybe(0.2, self._tools)
            + self._maybe(0.15, self._comments)
            + self._maybe(0.08, self._teasers)
        )
        if self._chance(self._semantic * 0.15):
            footer += f"<footer>{self._prose(3, 30)}</footer>"
        if self._chance(0.08):
            return header + self._box("article", body + footer)
        article = header + body + footer
        if self._named and self._chance(0.06):
            return f'<article class="post {self._dice.choice(_DISTRACTOR_NAMES)}">{article}</article>'
        return (
            article
            if self._chance(0.08)
            else self._box("article" if self._chance(0.65) else "content", article)
        )

    def _stub(self) -> str:
        """Generate an article so short that boilerplate makes up nearly all of the page's text."""
        return self._box(
            self._dice.choice(["article", "content"]),
            self._block("p", self._words(1, 4)),
        )

    def _body_block(self) -> str:
        match self._dice.randrange(24):
            case 0 | 1:
                return (
                    self._block(self._dice.choice(["h2", "h3"]), self._words(1, 9))
                    + self._paragraph()
                )
            case 2:
                return self._block(
                    "ul", self._series(2, 7, lambda: f"<li>{self._prose(1, 30)}</li>")
                )
            case 3:
                quote = self._prose(4, 90)
                return self._block(
                    "blockquote", f"<p>{quote}</p>" if self._chance(0.5) else quote
                )
            case 4 if self._chance(0.5):
                row = self._series(2, 4, lambda: f"<td>{self._words(1, 10)}</td>")
                return self._paragraph() + self._block(
                    "table", f"<tr>{row}</tr>" * self._amount(1, 4)
                )
            case 5 if self._chance(0.5):
                return self._paragraph() + self._block(
                    "figure", f"<figcaption>{self._words(3, 20)}</figcaption>"
                )
        return self._paragraph()

    def _paragraph(self) -> str:
        text = (
            self._prose(1, 12)
            if self._chance(0.15)
            else self._prose(10, self._paragraph_words)
        )
        if self._semantic and self._chance(0.02):
            text = self._link(12)
        elif self._chance(0.03):
            inline = self._dice.choice(['span class="ad"', "span hidden", "button"])
            text += f" <{inline}{_DROP}>{self._words(1, 10)}</{inline.split()[0]}> {self._prose(1, 60)}"
        return self._block(self._paragraph_tag, text)

    def _header(self) -> str:
        tag = self._dice.choice(["div", "div", "p", "h1", "h2"])
        site_name = self._link() if self._chance(0.6) else self._words(1, 4)
        tagline = f"<p>{self._words(3, 14)}</p>" if self._chance(0.35) else ""
        extras = self._maybe(0.5, self._menu) + self._maybe(0.15, self._form)
        return self._box("header", f"<{tag}>{site_name}</{tag}>{tagline}{extras}")

    def _menu(self) -> str:
        return self._box("menu", self._link_list(3))

    def _footer(self) -> str:
        text = self._series(1, 3, lambda: self._loose(self._prose(3, 50)))
        return self._box(
            "footer",
            self._any_order([text, self._maybe(0.5, lambda: self._link_list(3))]),
        )

    def _notice(self) -> str:
        action = self._dice.choice(
            ["", "", f" {self._link()}", f"<button>{self._words(1, 3)}</button>"]
        )
        return self._box("notice", self._loose(self._words(6, 70)) + action)

    def _advert(self) -> str:
        if self._chance(max(self._named, self._semantic)):
            text = self._link(20) if self._chance(0.3) else self._words(1, 50)
            return f"<div{self._name('advert', 1)}>{self._loose(text)}</div>"
        return f"<div{self._name('advert', 0)}>{self._loose(self._link(20))}</div>"

    def _aside(self) -> str:
        if self._chance(max(self._named, self._semantic)):
            tag = self._dice.choice(["aside" if self._semantic else "div", "div", "p"])
            text = self._prose(4, 60)
            class_attr = self._name(
                self._dice.choice(["sidebar", "notice", "form", "advert"]),
                0.3 if tag == "aside" else 1,
            )
            return f"<{tag}{class_attr}>{text if tag == 'p' else self._loose(text)}</{tag}>"
        return self._box("sidebar", self._heading() + self._link_list(10))

    def _hidden(self) -> str:
        return f"<{self._paragraph_tag} hidden>{self._words(2, 80)}</{self._paragraph_tag}>"

    def _tools(self) -> str:
        return self._box(
            "tools", self._maybe(0.4, lambda: self._words(1, 3)) + self._link_list(2)
        )

    def _form(self) -> str:
        intro = self._maybe(
            0.6, lambda: self._heading() + self._loose(self._words(4, 40))
        )
        controls = (
            self._maybe(0.5, lambda: f"<label>{self._words(1, 8)}</label>")
            + "<input><button>xxxx</button>"
        )
        if self._chance(0.6):
            return f"<form>{intro}{controls if self._chance(0.8) else ''}</form>"
        return f"<div{self._name('form')}>{intro}<form>{controls}</form></div>"

    def _sidebar(self) -> str:
        def build_widget() -> str:
            about = self._series(1, 2, lambda: f"<p>{self._prose(8, 90)}</p>")
            content = self._heading() + self._dice.choice(
                [about, self._link_list(9), self._link_list(3)]
            )
            wrapped = (
                self._box("article", content)
                if self._chance(0.25)
                else f"<div>{content}</div>"
            )
            return self._dice.choice(
                [content, wrapped, wrapped, self._advert(), self._teasers()]
            )

        blurb = f"<p>{self._prose(15, 70)}</p>"
        return self._box(
            "sidebar", blurb if self._chance(0.25) else self._series(1, 3, build_widget)
        )

    def _teasers(self) -> str:
        tag = "article" if self._chance(self._semantic / 2) else "div"
        class_attr = self._name("sidebar", 0.2)

        def build_teaser() -> str:
            return f"<{tag}{class_attr}><h3>{self._link(10)}</h3>{self._loose(self._words(6, 45))}</{tag}>"

        return self._box("sidebar", self._heading() + self._series(2, 5, build_teaser))

    def _comments(self) -> str:
        tag = self._dice.choice(
            ["div", "div", "li", "article" if self._semantic else "div"]
        )
        author_tag = self._dice.choice(["div", "p", "h4", "span", "b"])
        class_attr = self._name("comments")
        has_author_link = self._chance(0.5)
        is_nested = self._chance(0.3)
        has_reply_link = self._chance(0.4)
        has_hint = self._chance(max(self._named, self._semantic))
        has_author = not has_hint or self._chance(0.7)
        text_only = has_hint and self._chance(0.2)

        def build_comment() -> str:
            author = (
                f"<{author_tag}>{self._link() if has_author_link else self._words(1, 5)}</{author_tag}>"
                * has_author
            )
            text = self._series(1, 2, lambda: f"<p>{self._prose(4, 150)}</p>")
            text = (
                f"<div{self._name('content', self._named / 2)}>{text}</div>"
                if is_nested
                else text
            )
            return (
                text
                if text_only
                else f"<{tag}{class_attr}>{author}{text}{self._link(1) * has_reply_link}</{tag}>"
            )

        thread = self._series(1 if has_hint else 2, 10, build_comment)
        thread = (f"<ol>{thread}</ol>" if tag == "li" else thread) + self._maybe(
            0.3, self._form
        )
        opening = [f"<section{self._name('comments', has_hint)}>", self._heading()]
        return f"{self._any_order(opening) if has_hint else ''.join(opening)}{thread}</section>"

    def _box(self, category: str, content: str) -> str:
        tags = HINT_CATEGORIES[category][0].split()
        tag = tags[0] if tags and self._chance(self._semantic) else "div"
        return f"<{tag}{self._name(category)}>{content}</{tag}>"

    def _name(self, category: str, hint_prob: float | None = None) -> str:
        if self._chance(self._named if hint_prob is None else hint_prob):
            prefix = self._dice.choice(
                ["", "", "", "", "site-", "site-", "main-", "post-"]
            )
            return f' class="{prefix}{self._dice.choice(HINT_CATEGORIES[category][1].split())}"'
        return "" if self._classless else f' class="c{self._dice.randrange(1000)}"'

    def _wrapped(self, content: str) -> str:
        for _ in range(self._dice.choice([0, 0, 0, 1, 1, 2, 3])):
            class_name = (
                self._dice.choice(_WRAPPER_NAMES)
                if self._named
                else self._dice.choice(string.ascii_lowercase)
            )
            content = f'<div class="{class_name}">{content}</div>'
        return content

    def _link_list(self, max_words: int) -> str:
        if self._chance(0.6):
            return f"<ul>{self._series(2, 9, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"
        separator = self._dice.choice([" ", " | "])
        return self._series(2, 9, lambda: self._link(max_words) + separator)

    def _heading(self) -> str:
        return self._maybe(0.6, lambda: f"<h3>{self._words(1, 5)}</h3>")

    def _block(self, tag: str, content: str) -> str:
        return f"<{tag}{_KEEP}>{content}</{tag}>"

    def _loose(self, text: str) -> str:
        return f"<p>{text}</p>" if self._chance(0.5) else text

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + self._maybe(
            self._links, lambda: f" {self._link(6)} {self._words(1, 9)}"
        )

    def _link(self, max_words: int = 3) -> str:
        return f"<a>{self._words(1, max_words)}</a>"

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._amount(min_words, max_words)
        return "x" * int(count * self._dice.uniform(3, 8)) + "." * int(
            count * self._stops + self._dice.random()
        )

    def _series(
        self, min_count: int, max_count: int, build_part: Callable[[], str]
    ) -> str:
        return "".join(build_part() for _ in range(self._amount(min_count, max_count)))

    def _any_order(self, parts: list[str]) -> str:
        return "".join(self._dice.sample(parts, len(parts)))

    def _maybe(self, probability: float, build_part: Callable[[], str]) -> str:
        return build_part() if self._chance(probability) else ""

    def _amount(self, min_count: int, max_count: int) -> int:
        """Sample a count from a log-uniform distribution, which favors small values."""
        return int(min_count * ((max_count + 1) / min_count) ** self._dice.random())

    def _chance(self, probability: float) -> bool:
        return self._dice.random() < probability
