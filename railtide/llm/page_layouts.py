"""Generate synthetic labelled HTML pages for use when no labelled data is available.

Each page surrounds a generated article with typical boilerplate in a random layout. Layouts use semantic elements,
descriptive class names, or plain divs and tables. The text is filler because no feature depends on the actual words.
"""

import random
import string
from collections.abc import Callable

from railtide.llm.dom import HINT_KEYWORDS

# HTML tag for each page section in layouts that use semantic markup.
_SEMANTIC_TAGS = {
    "header": "header",
    "navigation": "nav",
    "footer": "footer",
    "side": "aside",
}

# Uninformative class names, and page wrapper class names that could be mistaken for other sections.
_GENERIC_CLASS_NAMES = (
    "box",
    "col",
    "container",
    "grid",
    "inner",
    "page",
    "row",
    "wrap",
    "x1",
)
_MISLEADING_CLASS_NAMES = (
    "has-sidebar",
    "layout with-ads",
    "menu-closed",
    "content-sidebar-wrap",
    "comments-open",
)


def compose_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    return _PageBuilder(seed).page()


class _PageBuilder:
    """Builder for a single synthetic page. ``_kept`` collects the article's text blocks."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._semantic, self._named = self._random.choices(
            [(1, 1), (1, 0), (0, 1), (0, 0)], [3, 2, 4, 3]
        )[0]
        self._marked = self._semantic or self._named
        self._longest = self._random.choices((12, 40, 80, 160, 3000), (3, 3, 3, 3, 2))[
            0
        ]
        self._bare = self._chance(0.1)
        self._kept: list[str] = []

    def page(self) -> tuple[str, str]:
        """Build the page and return its HTML and main text."""
        headline = self._words(1, 12)
        site = self._words(1, 6)
        trailing_html = (
            self._extras(0.25) + self._comments(0.45)
            if self._marked or not self._bare
            else ""
        )
        article = self._article(headline) + trailing_html if self._chance(0.93) else ""
        column = self._maybe(0.2, self._menu) + article
        column = (
            f"<main>{column}</main>"
            if self._semantic and self._chance(0.5)
            else self._wrapped(column, "content")
        )
        columns = self._shuffled(
            column, self._maybe(0.6, self._sidebar), self._maybe(0.15, self._advert)
        )
        if not self._semantic and self._chance(0.15):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        header = (
            self._maybe(0.6, self._masthead, site)
            + self._maybe(0.8, self._menu)
            + self._maybe(0.3, self._advert)
        )
        body = (
            header
            + self._wrapped("".join(columns), "content")
            + self._maybe(0.85, self._footer)
        )
        if self._chance(0.1):
            css_class = self._random.choice(_MISLEADING_CLASS_NAMES)
            body = (
                f"<form><input>{body}</form>"
                if self._chance(0.3)
                else f'<div class="{css_class}">{body}</div>'
            )
        body = "".join(
            self._shuffled(self._wrapped(body), self._maybe(0.35, self._notice))
        )
        title = self._random.choice(
            (headline, headline, f"{headline} | {site}", site, "")
        )
        return (
            f"<title>{title}</title><body>{column if self._bare else body}",
            "\n".join(self._kept),
        )

    def _article(self, headline: str) -> str:
        header = ""
        tag = self._random.choice(("h1", "h1", "h1", "h1", "h2"))
        if self._chance(0.5 if self._bare else 0.9):
            self._kept.append(headline)
            header = f"<{tag}>{headline}</{tag}>"
            header += (
                self._part("credit", self._words(2, 7))
                if self._named and self._chance(0.25)
                else ""
            )
            header = self._part("header", header) if self._chance(0.25) else header
        template = self._random.choices(
            ("<p>{}</p>", "<div>{}</div>", "{}<br><br>"), (8, 1, 1)
        )[0]
        blocks = [template.format(self._keep(3, self._longest))]
        for _ in range(self._random.choice((0, 1, 2, 3, 5, 8, 14))):
            blocks += [self._extras(0.03 * self._marked), self._block(template)]
        if self._chance(0.7 if self._bare else 0.1 * self._marked):
            return header + "".join(blocks)
        body = self._wrapped("".join(blocks), "content") + self._extras(
            0.1 * self._marked
        )
        body += self._maybe(0.15 * self._semantic, self._footer) + self._comments(
            0.15 * self._marked
        )
        header_outside = self._chance(0.1)
        inner_html = body if header_outside else header + body
        return header * header_outside + (
            f"<article>{inner_html}</article>"
            if self._semantic
            else self._part("content", inner_html)
        )

    def _block(self, template: str) -> str:
        match self._random.randrange(16):
            case 0 | 1:
                return f"<h2>{self._keep(1, 8)}</h2>{template.format(self._keep(3, self._longest))}"
            case 2:
                return f"<ul>{self._repeat(2, 5, lambda: f'<li>{self._keep(1, 16)}</li>')}</ul>"
            case 3:
                variants = (
                    "<blockquote><p>{}</p></blockquote>",
                    "<pre>{}</pre>",
                    "<figure><img><figcaption>{}</figure>",
                )
                return self._random.choice(variants).format(self._keep(3, 40))
            case 4:
                rows = self._repeat(
                    1, 3, lambda: f"<tr><td>{self._keep(1, 4)}<td>{self._keep(1, 9)}"
                )
                return f"<table>{rows}</table>"
            case 5:
                return f"<section><h2>{self._keep(1, 6)}</h2>{self._repeat(1, 3, lambda: self._block(template))}</section>"
            case 6 | 7:
                prefix = self._words(2, self._longest)
                link_text = self._words(1, 4)
                suffix = self._words(1, 12)
                self._kept.append(f"{prefix} {link_text} {suffix}")
                return template.format(
                    f'{prefix} <a href="/">{link_text}</a> <em>{suffix}</em>'
                )
        return template.format(self._keep(1, self._longest))

    def _extras(self, prob: float) -> str:
        """Generate optional boilerplate to insert within or directly after an article."""
        return "".join(
            self._maybe(prob, render)
            for render in (self._advert, self._sharing, self._teasers, self._form)
        )

    def _masthead(self, site: str) -> str:
        logo_template = self._random.choice(("<h1>{}</h1>", "<div>{}</div>", "{}"))
        site_html = self._random.choice((site, f'<a href="/">{site}</a>'))
        extra_html = (
            self._maybe(0.4, self._paragraph, 14)
            + self._maybe(0.4, self._menu)
            + self._maybe(0.2, self._form)
        )
        return self._part("header", logo_template.format(site_html) + extra_html)

    def _menu(self) -> str:
        return self._part(
            "navigation", self._links(2) + self._maybe(0.1, self._words, 1, 5)
        )

    def _sharing(self) -> str:
        return self._part(
            "social", self._maybe(0.5, self._words, 1, 2) + self._links(2)
        )

    def _teasers(self) -> str:
        return self._part("side", self._maybe(0.7, self._caption) + self._links(10))

    def _sidebar(self) -> str:
        about_html = self._maybe(0.5, self._caption) + self._repeat(
            1, 2, lambda: self._paragraph(60)
        )
        return self._part(
            "side",
            self._wrapped(about_html) * self._chance(0.6)
            + self._repeat(0, 2, self._teasers),
        )

    def _advert(self) -> str:
        ad_html = self._random.choice(("{}", "<p>{}</p>", '<a href="/">{}</a>')).format(
            self._words(2, 30)
        )
        hint = "side" if self._semantic and self._chance(0.2) else "advert"
        return self._part(
            hint, ad_html, always_named=self._semantic or self._chance(0.2)
        )

    def _notice(self) -> str:
        text = self._paragraph(50) if self._chance(0.6) else self._words(5, 40)
        return self._part(
            "notice",
            text + "<button></button>" * self._chance(0.6),
            always_named=self._semantic,
        )

    def _form(self) -> str:
        return f"<form>{self._maybe(0.5, self._paragraph, 25)}<label>{self._words(1, 5)}</label><input></form>"

    def _footer(self) -> str:
        text = self._paragraph(40) if self._chance(0.6) else self._words(3, 25)
        return self._part(
            "footer", self._wrapped(self._maybe(0.5, self._links, 3) + text)
        )

    def _comments(self, prob: float) -> str:
        if not self._chance(prob):
            return ""
        tag = self._random.choice(("div", "li", "article" if self._semantic else "div"))
        class_attr = ' class="comment"' * (self._named and self._chance(0.8))
        author_templates = (
            "<div><b>{}</b></div>",
            '<a href="/">{}</a>',
            "<h4>{}</h4>",
            "" if class_attr else "{}",
        )
        author_template = self._random.choice(author_templates)

        def render_comment() -> str:
            text = self._wrapped(
                self._repeat(1, 2, lambda: self._paragraph(90)), "content"
            )
            return f"<{tag}{class_attr}>{author_template.format(self._words(1, 3))}{text}</{tag}>"

        comments = self._repeat(
            1,
            6,
            (
                render_comment
                if tag == "li" or self._chance(0.8)
                else lambda: self._paragraph(90)
            ),
        )
        comments = self._maybe(0.7, self._caption) + (
            f"<ol>{comments}</ol>" if tag == "li" else comments
        )
        return self._part(
            "comment", comments, always_named=self._semantic and self._chance(0.7)
        )

    def _links(self, max_words: int) -> str:
        wrapper, item = self._random.choice(
            (("<ul>{}</ul>", "<li>{}</li>"), ("{}", " {} |"), ("{}", "<p>{}</p>"))
        )
        return wrapper.format(
            self._repeat(
                2,
                6,
                lambda: item.format(f'<a href="/">{self._words(1, max_words)}</a>'),
            )
        )

    def _part(self, hint: str, inner_html: str, always_named: bool = False) -> str:
        """Wrap a page section in an element whose tag and class follow the layout's markup style."""
        tag = _SEMANTIC_TAGS.get(hint, "div") if self._semantic else "div"
        use_hint_class = (self._named or always_named) and (
            tag == "div" or self._chance(0.5)
        )
        css_class = self._random.choice(
            HINT_KEYWORDS[hint].split() if use_hint_class else _GENERIC_CLASS_NAMES
        )
        return f'<{tag} class="{css_class}">{inner_html}</{tag}>'

    def _wrapped(self, html: str, hint: str | None = None) -> str:
        while self._chance(0.35):
            html = (
                self._part(hint, html)
                if hint and self._chance(0.5)
                else f"<div>{html}</div>"
            )
        return html

    def _keep(self, min_words: int, max_words: int) -> str:
        self._kept.append(self._words(min_words, max_words))
        return self._kept[-1]

    def _caption(self) -> str:
        return f"<h3>{self._words(1, 3)}</h3>"

    def _paragraph(self, max_words: int) -> str:
        return f"<p>{self._words(3, max_words)}</p>"

    def _words(self, min_words: int, max_words: int) -> str:
        """Generate filler text with a random first word to avoid duplicate blocks within a page."""
        first_word = "".join(
            self._random.choices(string.ascii_letters, k=self._random.randint(3, 9))
        )
        return first_word + " words" * (self._random.randint(min_words, max_words) - 1)

    def _repeat(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _maybe(self, prob: float, render: Callable[..., str], *args: object) -> str:
        return render(*args) if self._chance(prob) else ""

    def _shuffled(self, *parts: str) -> list[str]:
        return self._random.sample(parts, len(parts))

    def _chance(self, prob: float) -> bool:
        return self._random.random() < prob
