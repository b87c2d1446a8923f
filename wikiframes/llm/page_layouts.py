"""Synthetic labelled pages for training the content model on common layouts that a crawl may not cover.

Each layout randomises the boilerplate around and within the article, and whether it is marked up with semantic
tags, descriptive class names or neither. The model relies on lengths and structure, so filler text is sufficient.
"""

import random

_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut labore et magna".split()


def labelled_layout(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    generator = _LayoutGenerator(random.Random(seed))
    return generator.page(), "\n\n".join(generator.main_text)


class _LayoutGenerator:
    def __init__(self, rng: random.Random):
        self.chance, self.main_text = rng, []
        self.semantic_share, self.named_share = rng.choice(
            [(1, 1), (1, 0.5), (1, 0), (0.5, 0.7), (0, 1), (0, 0)]
        )
        self.clutter = rng.choice([1] * 8 + [0.4, 0])
        self.paragraph_tag = rng.choice(
            ["p"] * (8 if self.clutter else 1) + ["div", ""]
        )

    def page(self) -> str:
        top = self.some(0.35, self.notice, self.advert, self.breadcrumbs)
        comments_in_article = self.chance.random() < 0.2
        article = self.article(
            self.some(0.6, self.comments) if comments_in_article else ""
        )
        main_column = article + self.some(0.3, self.related, self.form, self.advert)
        main_column += self.some(0 if comments_in_article else 0.55, self.comments)
        if self.chance.random() < 0.5:
            main_column = self.box(main_column, "main", "main content primary")
        columns = [main_column, self.some(0.6, self.sidebar)]
        self.chance.shuffle(columns)
        header = self.some(0.9, self.header)
        footer = self.some(0.9, self.footer)
        notice = self.some(0.2, self.notice)
        rows = [[header], [top], columns, [footer], [notice]]
        if self.chance.random() < 0.12:
            table_rows = [
                "".join(f"<td>{self.maybe_unboxed(cell)}</td>" for cell in row if cell)
                for row in rows
            ]
            return (
                "<table>"
                + "".join(f"<tr>{row}</tr>" for row in table_rows if row)
                + "</table>"
            )
        if self.chance.random() < 0.5:
            rows[2] = [
                self.box("".join(columns), "", "wrapper container page row has-sidebar")
            ]
        return "".join(cell for row in rows for cell in row)

    def article(self, trailing_html: str) -> str:
        rng = self.chance
        has_title = rng.random() < 0.5 + 0.4 * self.clutter
        title = (
            self.content(rng.choice(["h1"] * 9 + ["h2"]), 1, 12) if has_title else ""
        )
        if title and rng.random() < 0.2:
            title = self.box(title, "header", "entry-header headline post-title")
        if rng.random() < 0.2:
            open_tag, close_tag = self.box(
                "|", "section", "section part text-block"
            ).split("|")
            sections = range(rng.randint(2, 4))
            body = "".join(
                open_tag + self.passage() + close_tag + self.some(0.3, self.advert)
                for _ in sections
            )
        else:
            body = self.passage()
        if rng.random() < 0.35:
            body = self.box(body, "", "entry-content article-body story-text")
        if not self.clutter and rng.random() < 0.4:
            return title + body
        trailing_html = (
            self.some(0.15, self.share_bar, self.related, self.form) + trailing_html
        )
        return self.box(
            title + body + trailing_html, "article", "post article story entry content"
        )

    def passage(self) -> str:
        parts = [self.paragraph()]
        for _ in range(self.chance.choice([0, 0, 1, 2, 3, 5, 8, 12])):
            parts.append(
                self.some(0.03, self.advert, self.related, self.notice, self.form)
            )
            builders = [
                self.paragraph,
                self.subheading,
                self.bullets,
                self.quotation,
                self.table,
                self.figure,
            ]
            parts.append(self.chance.choices(builders, [20, 3, 2, 2, 1, 1])[0]())
        return "".join(parts)

    def paragraph(self) -> str:
        return self.content(
            self.paragraph_tag,
            *self.chance.choice([(1, 8), (8, 40), (20, 80), (40, 160)]),
        )

    def subheading(self) -> str:
        return self.content(self.chance.choice(["h2", "h3"]), 1, 8)

    def bullets(self) -> str:
        return (
            "<ul>"
            + "".join(
                self.content("li", 1, 25) for _ in range(self.chance.randint(2, 5))
            )
            + "</ul>"
        )

    def quotation(self) -> str:
        if self.chance.random() < 0.5:
            return self.content(self.chance.choice(["blockquote", "pre"]), 3, 50)
        return f"<blockquote>{self.content('p', 3, 50)}</blockquote>"

    def table(self) -> str:
        rows = [
            "".join(self.content("td", 1, 6) for _ in range(2))
            for _ in range(self.chance.randint(1, 3))
        ]
        return "<table>" + "".join(f"<tr>{row}</tr>" for row in rows) + "</table>"

    def figure(self) -> str:
        return f"<figure><img>{self.content('figcaption', 3, 15)}</figure>"

    def content(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate an article element and record its text in ``main_text``. May include a link or a notice keyword."""
        words = self.words(min_words, max_words).split()
        if self.chance.random() < 0.03:
            words[0] = "Privacy"
        self.main_text.append(" ".join(words))
        if self.chance.random() < 0.25:
            start = self.chance.randrange(len(words))
            link_span = slice(start, start + self.chance.randint(1, 6))
            words[link_span] = [f"<a href=/>{' '.join(words[link_span])}</a>"]
        return (
            f"<{tag}>{' '.join(words)}</{tag}>" if tag else " ".join(words) + "<br><br>"
        )

    def header(self) -> str:
        site_names = [
            f"<h1>{self.link(1, 3)}</h1>",
            f"<div>{self.words(1, 3)}</div>",
            self.link(1, 3),
            "",
        ]
        site_name = self.chance.choice(site_names)
        tagline = f"<p>{self.words(3, 15)}</p>" * (self.chance.random() < 0.4)
        parts = self.chance.choice(
            [
                (site_name + tagline + self.menu(), ""),
                (site_name + tagline, self.menu()),
            ]
        )
        return (
            self.box(parts[0], "header", "header site-header masthead top") + parts[1]
        )

    def menu(self) -> str:
        return self.box(self.links(1, 2), "nav", "nav menu main-menu navbar")

    def breadcrumbs(self) -> str:
        return self.box(
            f"{self.link(1, 1)} / {self.link(1, 2)} / {self.words(1, 6)}",
            "nav",
            "breadcrumb crumbs",
        )

    def notice(self) -> str:
        text = self.chance.choice(["We use cookies. ", "Subscribe. ", ""]) + self.words(
            8, 35
        )
        action = self.chance.choice(["<button>OK</button>", self.link(1, 2)])
        return self.box(
            self.maybe_in_paragraph(text) + action,
            "",
            "cookie-banner notice consent alert",
        )

    def advert(self) -> str:
        text = self.words(4, 30)
        if self.chance.random() < 0.5 * self.named_share:
            return f"<div class=ad>{self.maybe_in_paragraph(text)}</div>"
        body = self.chance.choice(
            [self.link(4, 15), f"Advertisement {text}", f"{text} {self.link(1, 4)}"]
        )
        body = self.maybe_in_paragraph(body)
        return self.box(
            body, self.chance.choice(["aside", ""]), "ad advert promo sponsored-content"
        )

    def related(self) -> str:
        return self.box(
            self.label("Related") + self.links(3, 10),
            "aside",
            "related related-posts recommended",
        )

    def share_bar(self) -> str:
        return self.box(
            self.chance.choice(["Share this ", ""]) + self.links(1, 1),
            "footer",
            "share social tags",
        )

    def sidebar(self) -> str:
        def build_teasers() -> str:
            return "".join(
                f"<div><h4>{self.link(3, 9)}</h4><p>{self.words(10, 35)}</p></div>"
                for _ in range(3)
            )

        def build_about() -> str:
            return self.label("About") + self.maybe_in_paragraph(self.words(10, 70))

        body = (
            self.label("Popular")
            + self.links(1, 8)
            + self.some(0.35, build_teasers, build_about, self.advert, self.form)
        )
        body = self.some(0.15, build_about) + body
        return self.box(body, "aside", "sidebar side right-rail widget-area")

    def form(self) -> str:
        fields = f"<p>{self.words(4, 25)}</p><label>{self.words(1, 2)}</label><input><button>Go</button>"
        form = f"<form>{fields}</form>"
        return (
            self.box(form, "", "newsletter signup search")
            if self.chance.random() < 0.5
            else form
        )

    def comments(self) -> str:
        rng = self.chance
        open_tag, close_tag = self.box(
            "|", rng.choice(["", "", "article", "li"]), "comment reply comment-body"
        ).split("|")
        author = rng.choice(
            [
                "<div>{}</div>",
                "<b>{}</b> ",
                "<p><a href=/>{}</a></p>",
                "<h4>{}</h4>",
                "",
            ]
        )
        reply = rng.choice([" <a href=/>Reply</a>", ""])
        text = rng.choice(["<p>{}</p>"] * 3 + ["{}"])
        entries = [
            open_tag
            + author.format(self.words(1, 3))
            + text.format(self.words(3, 80))
            + reply
            + close_tag
            for _ in range(rng.randint(1, 7))
        ]
        section = self.label("Comments") + "".join(entries) + self.some(0.4, self.form)
        return self.box(section, "section", "comments discussion responses")

    def footer(self) -> str:
        legal = self.maybe_in_paragraph(
            self.chance.choice(["© ", "© ", ""]) + self.words(3, 40)
        )
        return self.box(
            self.some(0.5, lambda: self.links(1, 3)) + legal,
            "footer",
            "footer site-footer bottom",
        )

    def box(self, inner_html: str, semantic_tag: str, class_names: str) -> str:
        """Wrap HTML in a container in the page's markup style. ``class_names`` lists space-separated candidates."""
        tag = (
            semantic_tag
            if semantic_tag and self.chance.random() < self.semantic_share
            else "div"
        )
        if self.chance.random() < self.named_share:
            return f"<{tag} class={self.chance.choice(class_names.split())}>{inner_html}</{tag}>"
        return f"<{tag}{self.chance.choice([f' class=c{self.chance.randrange(99)}'] * 3 + [''])}>{inner_html}</{tag}>"

    def some(self, probability: float, *builders) -> str:
        shuffled = self.chance.sample(builders, len(builders))
        return "".join(
            builder()
            for builder in shuffled
            if self.chance.random() < probability * self.clutter
        )

    def label(self, text: str) -> str:
        return self.chance.choice(
            [f"<h3>{text}</h3>", f"<h2>{self.words(1, 3)}</h2>", ""]
        )

    def maybe_unboxed(self, html: str) -> str:
        is_single_div = (
            html.startswith("<div")
            and html.endswith("</div>")
            and html.count("<div") == 1
        )
        if self.chance.random() < 0.6 and is_single_div:
            return html.partition(">")[2].removesuffix("</div>")
        return html

    def maybe_in_paragraph(self, text: str) -> str:
        return self.chance.choice([text, f"<p>{text}</p>"])

    def links(self, min_words: int, max_words: int) -> str:
        links = [
            self.link(min_words, max_words) for _ in range(self.chance.randint(2, 5))
        ]
        list_html = "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return self.chance.choice([list_html, list_html, " · ".join(links)])

    def link(self, min_words: int, max_words: int) -> str:
        return f"<a href=/>{self.words(min_words, max_words)}</a>"

    def words(self, min_words: int, max_words: int) -> str:
        words = self.chance.choices(
            _FILLER_WORDS, k=self.chance.randint(min_words, max_words)
        )
        return " ".join(words).capitalize() + "." * (
            self.chance.random() < (0.85 if len(words) > 8 else 0.4)
        )
