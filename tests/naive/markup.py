"""Reference wikitext parser implemented as left-to-right scans with explicit stacks."""

import re
from dataclasses import dataclass

WHITESPACE = "".join(map(chr, range(33)))
ENTITIES = {
    "amp": "&",
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "nbsp": "\xa0",
    "ndash": "–",
    "mdash": "—",
}
INTERNAL_LINK_PATTERN = r"\[\[([^\[\]\n]*)\]\]"
EXTERNAL_LINK_PATTERN = r"\[((?:http://|https://|ftp://|//)[^\[\]\n]*)\]"
HIDDEN_OPENER_PATTERN = re.compile(r"<!--|<nowiki>|<ref(?:[\x00-\x20][^<>]*|/)?>")
LITERAL_BASE = 0x100000
BOUNDARY_MARKER = "\U000ffffd"
NOWIKI_MARKER = "\U000ffffc"


def tokenize_hidden(text):
    """Yield each hidden element (comment, nowiki or ref) as one token and all other text as single characters."""
    text, position = text or "", 0
    while position < len(text):
        opener = HIDDEN_OPENER_PATTERN.match(text, position)
        end = position + 1
        if opener and opener[0].endswith("/>"):
            end = opener.end()
        elif opener:
            closer = {"!": "-->", "n": "</nowiki>", "r": "</ref>"}[opener[0][1]]
            if closer in text[opener.end() :]:
                end = text.index(closer, opener.end()) + len(closer)
        yield text[position:end]
        position = end


def remove_hidden(text, keep_literals=False):
    visible_chars = []
    for token in tokenize_hidden(text):
        if len(token) == 1:
            visible_chars.append(token)
        elif keep_literals and token.startswith("<nowiki>") and token[8:-9]:
            escaped = [
                chr(LITERAL_BASE + ord(c)) if c in "{}[]<>|'=*#:;&_\n" else c
                for c in token[8:-9]
            ]
            visible_chars += [NOWIKI_MARKER, *escaped, NOWIKI_MARKER]
    return "".join(visible_chars)


def restore_literals(text):
    return "".join(
        chr(ord(c) - LITERAL_BASE) if ord(c) >= LITERAL_BASE else c for c in text
    )


def match_brackets(text, opener, closer):
    """Return the spans of all matched bracket pairs and the number of unmatched brackets."""
    stack, spans, unmatched_closers = [], [], 0
    for bracket in re.finditer(f"{re.escape(opener)}|{re.escape(closer)}", text):
        if bracket[0] == opener:
            stack.append(bracket.start())
        elif stack:
            spans.append((stack.pop(), bracket.end()))
        else:
            unmatched_closers += 1
    return sorted(spans), unmatched_closers + len(stack)


def outermost_templates(text):
    outer_spans = []
    for start, end in match_brackets(text, "{{", "}}")[0]:
        if not outer_spans or start >= outer_spans[-1][1]:
            outer_spans.append((start, end))
    return outer_spans


def remove_templates(text):
    for start, end in reversed(outermost_templates(text)):
        text = text[:start] + text[end:]
    return text


def extract_body(text, keep_literals=False):
    return re.sub(
        r"(?ms)^\{\|.*?^\|\}", "", remove_templates(remove_hidden(text, keep_literals))
    )


def link_id(target):
    return (
        target.split("#")[0].strip(" ").removeprefix(":").strip(" ").replace(" ", "_")
    )


def decode_entities(text):
    return re.sub(f"&({'|'.join(ENTITIES)});", lambda entity: ENTITIES[entity[1]], text)


def to_plain_text(text, link_delimiter=""):
    """Strip emphasis markup, replace links with their display text, then decode entities."""

    def render_link(match):
        if match[1] is None:
            label = match[2].partition(" ")[2]
            return label if label.strip(WHITESPACE) else ""
        target, _, label = match[1].partition("|")
        return (
            BOUNDARY_MARKER
            + (label if label.strip(WHITESPACE) else target).strip(" ")
            + BOUNDARY_MARKER
        )

    return decode_entities(
        re.sub(
            f"{INTERNAL_LINK_PATTERN}|{EXTERNAL_LINK_PATTERN}",
            render_link,
            re.sub("''+", "", text),
        )
    ).replace(BOUNDARY_MARKER, link_delimiter)


def link(anchor, target, start=0, end=0):
    return {"anchor": anchor, "id": target, "start": start, "end": end}


def external_links(text):
    parts = [
        content.partition(" ")
        for content in re.findall(EXTERNAL_LINK_PATTERN, extract_body(text))
    ]
    return [link(to_plain_text(label).strip(" "), url) for url, _, label in parts]


def extract_highlights(text):
    highlights = []
    for line in extract_body(text).split("\n"):
        quote_runs = list(re.finditer("'+", line))
        while quote_runs:
            opener = quote_runs.pop(0)
            closer = next(
                (candidate for candidate in quote_runs if candidate[0] == opener[0]),
                None,
            )
            if closer and len(opener[0]) in (2, 3, 5):
                highlights.append(
                    to_plain_text(line[opener.end() : closer.start()]).strip(" ")
                )
                quote_runs = quote_runs[quote_runs.index(closer) + 1 :]
    return [phrase for phrase in highlights if phrase]


def extract_sections(text):
    """Return the heading level, plain-text title and body lines of each section."""
    sections = []
    for line in extract_body(text).split("\n"):
        title, level = line.strip(WHITESPACE), 0
        if title[:1] == title[-1:] == "=":
            while level == 0 or (
                level < 6 and len(title) > 1 and title[0] == title[-1] == "="
            ):
                title, level = title[1:-1], level + 1
            sections.append((level, to_plain_text(title).strip(" "), []))
        elif sections:
            sections[-1][2].append(line)
    return sections


def count_unmatched_brackets(text):
    visible = remove_hidden(text)
    return (
        match_brackets(visible, "{{", "}}")[1],
        match_brackets(remove_templates(visible), "[[", "]]")[1],
    )


def extract_template_names(text):
    visible = remove_hidden(text)
    contents = [
        visible[start + 2 : end - 2]
        for start, end in match_brackets(visible, "{{", "}}")[0]
    ]
    names = [
        content.split("|")[0].replace("_", " ").strip(WHITESPACE)
        for content in contents
    ]
    return [
        name[0].upper() + name[1:]
        for name in names
        if name and not set(name) & set("{:#")
    ]


def extract_infoboxes(text):
    """Return a ``(name, fields)`` pair for each infobox."""
    visible, infoboxes = remove_hidden(text), []
    for start, end in outermost_templates(visible):
        content = masked = visible[start + 2 : end - 2]
        if content.strip(WHITESPACE)[:7].lower() != "infobox":
            continue
        for span_start, span_end in outermost_templates(content):
            masked = (
                masked[:span_start] + "x" * (span_end - span_start) + masked[span_end:]
            )
        masked = re.sub(
            INTERNAL_LINK_PATTERN, lambda match: "x" * len(match[0]), masked
        )
        pipe_positions = [
            position
            for position, character in enumerate(masked + "|")
            if character == "|"
        ]
        fields = {}
        for span_start, span_end in zip(pipe_positions, pipe_positions[1:]):
            equals_pos = masked.find("=", span_start, span_end)
            if equals_pos >= 0 and content[span_start + 1 : equals_pos].strip(
                WHITESPACE
            ):
                fields[content[span_start + 1 : equals_pos].strip(WHITESPACE)] = (
                    content[equals_pos + 1 : span_end].strip(WHITESPACE)
                )
        infoboxes.append((content[: pipe_positions[0]].strip(WHITESPACE), fields))
    return infoboxes


def correct_page_type(page_type, redirect, paragraphs, links):
    link_count = sum(
        item is not None
        for paragraph_links in links or []
        for item in paragraph_links or []
    )
    if page_type == "Disambiguation" and redirect and link_count == 1:
        return "Redirect"
    if page_type == "Article" and paragraphs and "may refer to" in paragraphs[0]:
        return (
            "Disambiguation"
            if len(paragraphs[0].encode("utf-16-le")) < 220
            else page_type
        )
    return page_type


@dataclass
class Wiki:
    """Parsing rules configured by a wiki's namespace labels and ``(lang, kind, keyword)`` rows."""

    labels: dict
    keywords: list

    def any_of(self, lang, kind):
        words = [
            word
            for keyword_lang, keyword_kind, word in self.keywords
            if keyword_kind == kind and keyword_lang in (lang, "en")
        ]
        return f"(?i:{'|'.join(map(re.escape, words))})" if words else "(?!)"

    def redirect(self, lang, text):
        match = re.match(
            rf"[\x00-\x20]*{self.any_of(lang, 'redirect')}[\x00-\x20:]*{INTERNAL_LINK_PATTERN}",
            text or "",
        )
        return link_id(match[1].split("|")[0]) or None if match else None

    def categories(self, lang, text):
        parts = [
            content.split("|")[0].partition(":")
            for content in re.findall(INTERNAL_LINK_PATTERN, extract_body(text))
        ]
        return [
            link(name.strip(" "), f"{prefix}:{link_id(name)}")
            for prefix, colon, name in parts
            if colon and re.fullmatch(self.any_of(lang, "category"), prefix)
        ]

    def blocks(self, lang, text):
        """Return a ``(paragraph, links)`` pair for each non-empty paragraph."""
        text = re.sub("__[A-Z]+__", "", extract_body(text, keep_literals=True))
        category_pattern = self.any_of(lang, "category")
        file_pattern = self.any_of(lang, "file")
        text = re.sub(
            rf"\[\[{category_pattern}:[^\[\]\n]*\]\]|\[\[{file_pattern}:(?:[^\[\]\n]|{INTERNAL_LINK_PATTERN})*\]\]",
            "",
            text,
        )
        line_groups = [[]]
        for line in re.sub("</?[A-Za-z][^>]*>", "", text).split("\n"):
            trimmed = line.strip(WHITESPACE + NOWIKI_MARKER)
            if not trimmed or trimmed[0] == trimmed[-1] == "=":
                line_groups.append([])
            elif line[0] in "*#:;":
                line_groups += [[line.lstrip("*#:;")], []]
            else:
                line_groups[-1].append(line)
        return [block for block in map(self._block, line_groups) if block[0]]

    @staticmethod
    def _block(lines):
        raw_links = re.findall(
            INTERNAL_LINK_PATTERN,
            re.sub(r"(?<=\[)''+(?=\[)|(?<=\])''+(?=\])", "", "\n".join(lines)),
        )
        targets = [
            "".join(content.split("|")[0].split(NOWIKI_MARKER)[::2])
            for content in raw_links
        ]
        segments = restore_literals(
            " ".join(
                to_plain_text(line.replace(NOWIKI_MARKER, ""), BOUNDARY_MARKER)
                for line in lines
            )
        ).split(BOUNDARY_MARKER)
        untrimmed = "".join(segments)
        paragraph, position, links = (
            untrimmed.strip(WHITESPACE),
            len(untrimmed.lstrip(WHITESPACE)) - len(untrimmed),
            [],
        )
        for i, segment in enumerate(segments):
            if i % 2:
                start, end = (
                    min(max(offset, 0), len(paragraph))
                    for offset in (position, position + len(segment))
                )
                links.append(
                    link(paragraph[start:end], link_id(targets[i // 2]), start, end)
                )
            position += len(segment)
        return paragraph, links

    def content_type(self, lang, title, ns, text):
        label = self.labels.get(ns, "Unknown")
        if ns != 0:
            return label
        template_pattern = rf"\{{\{{[\x00-\x20]*{self.any_of(lang, 'disambiguation_template')}[\x00-\x20]*(\||\}}\}})"
        suffix_pattern = self.any_of(lang, "disambiguation_suffix") + r"\Z"
        if re.search(suffix_pattern, title) or re.search(
            template_pattern, remove_hidden(text)
        ):
            return "Disambiguation"
        return "Redirect" if self.redirect(lang, text) else label

    def article(self, lang, title, ns, text, **_):
        blocks = self.blocks(lang, text)
        redirect = self.redirect(lang, text)
        paragraphs = [block[0] for block in blocks]
        links = [block[1] for block in blocks]
        return {
            "categories": self.categories(lang, text),
            "externalLinks": external_links(text),
            "highlights": extract_highlights(text),
            "integerNamespace": ns,
            "lang": lang,
            "links": links,
            "paragraphs": paragraphs,
            "redirect": redirect,
            "timestamp": None,
            "title": title,
            "wikiTitle": title.replace(" ", "_"),
            "type": correct_page_type(
                self.content_type(lang, title, ns, text), redirect, paragraphs, links
            ),
        }
