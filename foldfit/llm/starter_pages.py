"""Synthetic pages in common layouts for training a block labeller until real labels are available.

The text consists of random letters, so the labeller learns from layout, tag and class names and a
few boilerplate phrases rather than from any particular language.
"""

import random
import string
from typing import NamedTuple


class _BoilerplatePart(NamedTuple):
    tags: str
    names: str
    phrases: str
    is_links: bool = False


# Typical tags, class names and phrases for each kind of boilerplate (non-article content).
_BOILERPLATE_PARTS = {
    "menu": _BoilerplatePart(
        "nav menu",
        "nav menu navbar navigation breadcrumb breadcrumbs",
        "Home|About",
        is_links=True,
    ),
    "header": _BoilerplatePart(
        "header",
        "header masthead site-header top topbar banner logo",
        "Welcome to|Sign in",
    ),
    "notice": _BoilerplatePart(
        "dialog",
        "cookie cookies consent notice alert popup modal gdpr disclaimer",
        "We use cookies|Accept cookies|Please enable JavaScript",
    ),
    "advert": _BoilerplatePart(
        "aside",
        "ad ads advert advertisement sponsor sponsored promo",
        "Advertisement|Sponsored|Buy now",
    ),
    "sidebar": _BoilerplatePart(
        "aside",
        "sidebar side widget complementary left right bio",
        "Popular posts|Archives",
    ),
    "links": _BoilerplatePart(
        "aside nav",
        "related share social tags recommended pagination more",
        "Share|Read more",
        is_links=True,
    ),
    "form": _BoilerplatePart(
        "form", "newsletter subscribe signup login search form", "Subscribe|Your email"
    ),
    "comments": _BoilerplatePart(
        "",
        "comments comment replies reply discussion responses respond feedback",
        "Reply|wrote:|says:|Comments",
    ),
    "footer": _BoilerplatePart(
        "footer",
        "footer foot bottom contentinfo copyright legal colophon",
        "©|All rights reserved|Privacy",
    ),
}
_PARTS_BEFORE_ARTICLE = ("notice", "header", "menu", "advert", "sidebar", "form")
_PARTS_WITHIN_ARTICLE = ("advert", "advert", "links", "sidebar", "form", "notice")
_PARTS_AT_ARTICLE_END = ("links", "comments", "footer")
_PARTS_AFTER_ARTICLE = (
    "links",
    "comments",
    "advert",
    "form",
    "sidebar",
    "footer",
    "notice",
)
_SEPARATORS = (" ", " | ", " - ", " / ")
_ARTICLE_NAMES = (
    "content post entry-content article-body story main main-content text".split()
)
_NEUTRAL_NAMES = (
    "container wrapper row col page inner box item body title layout content".split()
)


def generate_synthetic_pages(n_pages: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``(html, main_text)`` pairs for ``n_pages`` synthetic pages."""
    generator = _PageGenerator(seed)
    return [generator.page() for _ in range(n_pages)]


class _PageGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        letters = string.ascii_lowercase
        lengths = (self.randint(2, 9) for _ in range(400))
        self._vocabulary = [
            "".join(self.choices(letters, k=length)) for length in lengths
        ]
        self._separator, self._clutter = " ", 0.0
        self._lines: list[str] = []

    def page(self) -> tuple[str, str]:
        self._lines = []
        # Some pages use menu separators throughout, so a separator alone never implies boilerplate.
        self._separator = self.choice(_SEPARATORS) if self._chance(0.15) else " "
        self._clutter = self.choice([0.0, 0.02, 0.12])
        left = self._parts(_PARTS_BEFORE_ARTICLE[3:], 0.2)
        right = self._parts(_PARTS_AFTER_ARTICLE[:5], 0.25)
        if self._chance(0.1):
            cells = [
                left or self._words(20),
                self._article("", 1),
                right or self._words(20),
            ]
            content = f"<table><tr><td>{'</td><td>'.join(cells)}</td></tr></table>"
        else:
            article_div = f'div class="{self.choice(_ARTICLE_NAMES)}"'
            tag = self.choices(["article", "main", article_div, "div"], [4, 1, 3, 2])[0]
            content = left + self._article(tag, 0.8) + right
            content = (
                f"<main>{content}</main>"
                if self._chance(0.3)
                else self._wrapped(content)
            )
        body = self._wrapped(
            self._parts(_PARTS_BEFORE_ARTICLE, 0.45)
            + content
            + self._parts(_PARTS_AFTER_ARTICLE, 0.3)
        )
        return f"<html><body>{body}</body></html>", "\n".join(self._lines)

    def _chance(self, probability: float) -> bool:
        return self.random() < probability

    def _words(self, max_words: int) -> str:
        n_words = int((max_words + 1) ** self.random())
        return self._separator.join(self.choices(self._vocabulary, k=n_words))

    def _wrapped(self, html: str) -> str:
        while self._chance(0.3):
            tag = self.choice(["div", "div", "section"])
            html = f'<{tag} class="{self.choice(_NEUTRAL_NAMES)}">{html}</{tag}>'
        return html

    def _prose(self, max_span_words: int) -> tuple[str, str]:
        """Generate random text and return it with and without inline markup."""
        text_spans = [self._words(max_span_words)]
        html_spans = [
            f"<b>{text_spans[0]}</b>" if self._chance(0.15) else text_spans[0]
        ]
        while self._chance(0.2):
            tag = self.choice(["a", "a", "b", "i", "em", "strong", "span", "code"])
            text_spans += [self._words(4), self._words(max_span_words)]
            html_spans += [f"<{tag}>{text_spans[-2]}</{tag}>", text_spans[-1]]
        return " ".join(html_spans), " ".join(text_spans)

    def _line(self, tag: str, max_span_words: int) -> str:
        html, text = self._prose(max_span_words)
        if self._chance(0.08):
            # Articles can quote any boilerplate phrase, so wording alone never implies boilerplate.
            phrase = self.choice(
                self.choice(list(_BOILERPLATE_PARTS.values())).phrases.split("|")
            )
            html = text = self.choice([phrase, self.choice(phrase.split())])
        self._lines.append(text)
        return f"<{tag}>{html}</{tag}>"

    def _article(self, tag: str, headline_probability: float) -> str:
        """Generate an article. A plain div with no headline is made longer to stay identifiable."""
        headline = self._line("h1", 14) if self._chance(headline_probability) else ""
        if tag == "article" and self._chance(0.25):
            headline = f"<header>{headline}</header>"
        n_sections = int(16 ** self.random()) + (
            3 if tag == "div" and not headline else 0
        )
        sections = self._wrapped("".join([self._section() for _ in range(n_sections)]))
        html = headline + sections + self._parts(_PARTS_AT_ARTICLE_END, 0.12, plain=0)
        return f"<{tag}>{html}</{tag.split()[0]}>" if tag else html

    def _section(self) -> str:
        if self._chance(0.75):
            html = self._line("p", 90)
        elif self._chance(0.6):
            html = self._line(
                self.choice(["h2", "h2", "h3", "blockquote", "pre", "div"]), 30
            )
        else:
            outer_tag, inner_tag = self.choice(
                [("ul", "li"), ("ol", "li"), ("table", "td"), ("dl", "dd")]
            )
            items = "".join(
                self._line(inner_tag, 20) for _ in range(self.randint(1, 4))
            )
            html = f"<{outer_tag}>{items}</{outer_tag}>"
        return html + self._parts(_PARTS_WITHIN_ARTICLE, self._clutter, plain=0)

    def _parts(self, kinds: tuple[str, ...], probability: float, plain: int = 3) -> str:
        """Generate each kind of boilerplate part with the given probability.

        ``plain`` is the sampling weight for parts with neither a semantic tag nor a class name.
        """
        sampled_parts = [
            _BOILERPLATE_PARTS[kind] for kind in kinds if self._chance(probability)
        ]
        return "".join(self._part(part, plain) for part in sampled_parts)

    def _part(self, part: _BoilerplatePart, plain: int) -> str:
        """Generate a part identifiable by tag or class name, or else by position, links or phrases."""
        style = self.choices(
            ["tag", "name", "plain"], [4 if part.tags else 0, 6, plain]
        )[0]

        def generate_line(tag: str, max_span_words: int) -> str:
            phrase = self.choice(part.phrases.split("|"))
            text = f"{phrase if self._chance(0.3) else ''} {self._prose(max_span_words)[0]} "
            return f"<{tag}>{text}</{tag}>" if tag else text

        is_masthead = (
            part is _BOILERPLATE_PARTS["header"]
            and style != "plain"
            and self._chance(0.6)
        )
        heading_tag = "h1" if is_masthead else self.choice(["h2", "h3", "h4"])
        html = generate_line(heading_tag, 4) if is_masthead or self._chance(0.2) else ""
        if part.is_links or self._chance(0.15):
            links = [
                f'<a href="/">{self._words(6)}</a>' for _ in range(self.randint(1, 6))
            ]
            list_items = "".join(f"<li>{link}</li>" for link in links)
            is_list = self._chance(0.7)
            html += (
                f"<ul>{list_items}</ul>"
                if is_list
                else self.choice(_SEPARATORS).join(links)
            )
        if not (part.is_links or is_masthead) or self._chance(0.2):
            tag = self.choice(
                ["p", "p", "div", "span", "li", "label", "center", "", ""]
            )
            tag = "article" if style == "name" and self._chance(0.1) else tag
            html += "".join(
                generate_line(tag, 60) for _ in range(self.choice([1, 1, 2, 3]))
            )

        html = self._wrapped(html)
        if style == "tag":
            tag = self.choice(part.tags.split())
            return f"<{tag}>{html}</{tag}>"
        tag = self.choice(["div", "div", "section"])
        class_attr = (
            f' class="{self.choice(part.names.split())}"' if style == "name" else ""
        )
        return f"<{tag}{class_attr}>{html}</{tag}>"
