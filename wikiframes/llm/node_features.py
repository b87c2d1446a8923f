"""DOM node features for the content model, derived from tags, class/id/role names, text and position."""

import math
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from wikiframes.llm.dom import ROOT_TAG, TEXT_TAG, Node

# Tags grouped by their typical purpose. Unlisted tags default to "container".
_TAG_GROUPS = {
    "text": TEXT_TAG,
    "page": ROOT_TAG,
    "paragraph": "p pre blockquote",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dd dt",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "figure": "figure figcaption",
    "article": "article main",
    "header": "header hgroup",
    "furniture": "nav aside footer menu dialog",
    "form": "form fieldset",
    "container": "",
}

# Keywords commonly found in class, id and role attributes.
_CONTENT_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert aside banner bottom breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies copyright crumbs disclaimer foot footer gdpr legal links login
    masthead menu modal nav navbar navigation newsletter notice pager pagination paywall popular popup promo rail
    recommended related search share sharing side sidebar signup social sponsor sponsored subscribe tags teaser
    toolbar topbar trending widget""".split()
)
_COMMENT_WORDS = frozenset(
    "comment comments commentlist discussion disqus feedback replies reply respond responses".split()
)

# Phrases typical of legal notices, ads and calls to action.
_NOTICE_PATTERN = re.compile(
    "©|copyright|all rights reserved|cookie|privacy|terms of|advertis|sponsored|subscribe|newsletter|sign up|log in"
    "|share this|related|read more|comments|reply"
)
_MAX_NOTICE_CHARS = 300

_TAG_TO_GROUP = {
    tag: group for group, tags in _TAG_GROUPS.items() for tag in tags.split()
}
_GROUP_TO_INDEX = {group: index for index, group in enumerate(_TAG_GROUPS)}
_BODY_TEXT_GROUPS = ("text", "paragraph", "title", "heading", "list", "item", "figure")
_BASE_FEATURE_COUNT = 28
FEATURE_COUNT = 3 * _BASE_FEATURE_COUNT + len(_TAG_GROUPS)


class ElementHints(NamedTuple):
    """Hints from an element's tag and class/id/role names. Elements from the same template share a ``signature``."""

    group: str
    content: bool
    furniture: bool
    comment: bool
    signature: str

    @property
    def is_running_text(self) -> bool:
        return self.group in _BODY_TEXT_GROUPS

    @property
    def is_beside_article(self) -> bool:
        return self.furniture or self.comment or self.group == "form"


@lru_cache(maxsize=4096)
def hints_of(tag: str, names: str) -> ElementHints:
    words = [word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)]
    group = _TAG_TO_GROUP.get(tag, "container")
    return ElementHints(
        group,
        content=group == "article" or not _CONTENT_WORDS.isdisjoint(words),
        furniture=group == "furniture" or not _BOILERPLATE_WORDS.isdisjoint(words),
        comment=not _COMMENT_WORDS.isdisjoint(words),
        signature=f"{tag} {names.partition(' ')[0]}",
    )


def _notice_chars(text: str) -> int:
    return (
        len(text)
        if len(text) <= _MAX_NOTICE_CHARS and _NOTICE_PATTERN.search(text.lower())
        else 0
    )


def node_features(nodes: list[Node]) -> np.ndarray:
    """Return a feature matrix with one row per node and ``FEATURE_COUNT`` columns.

    The main container is the one that directly holds the most body text, weighted by content and boilerplate hints.
    Each base feature appears three times: unmasked, masked to body text and masked to containers. This lets the
    model weight it differently for the two node types.
    """
    n_nodes = len(nodes)
    hints = [hints_of(node.tag, node.names) for node in nodes]
    chars = [len(node.text) for node in nodes]
    link_chars = [node.link_chars for node in nodes]
    controls = [node.controls for node in nodes]
    text_counts = [int(node.tag == TEXT_TAG) for node in nodes]
    notice_chars = [_notice_chars(node.text) for node in nodes]
    subtree_ends = list(range(1, n_nodes + 1))
    for i in range(n_nodes - 1, 0, -1):
        parent = nodes[i].parent
        for totals in (chars, link_chars, controls, text_counts, notice_chars):
            totals[parent] += totals[i]
        subtree_ends[parent] = max(subtree_ends[parent], subtree_ends[i])

    containers = [0] * n_nodes
    content_scores = [0.0] * n_nodes
    boilerplate_depth = [0] * n_nodes
    in_content = [False] * n_nodes
    in_article = [False] * n_nodes
    for i in range(1, n_nodes):
        parent, hint = nodes[i].parent, hints[i]
        containers[i] = containers[parent] if hint.is_running_text else i
        boilerplate_depth[i] = boilerplate_depth[parent] + hint.is_beside_article
        in_content[i] = (
            in_content[parent] or hint.content
        ) and not hint.is_beside_article
        in_article[i] = in_article[parent] or hint.group == "article"
        if nodes[i].tag == TEXT_TAG:
            weight = 0.01 ** min(boilerplate_depth[i], 50) * (
                1 + in_content[i] + 6 * in_article[i]
            )
            content_scores[containers[i]] += weight * max(
                chars[i] - link_chars[i] - 0.9 * notice_chars[i], 1
            )

    titles = [i for i, hint in enumerate(hints) if hint.group == "title" and chars[i]]
    title = min(
        titles,
        key=lambda i: (
            boilerplate_depth[i],
            not in_content[i],
            link_chars[i] > 0,
            -chars[i],
        ),
        default=-1,
    )
    if title >= 0:
        # The first substantial paragraph after the title most likely belongs to the article.
        after_title = (
            i for i in range(subtree_ends[title], n_nodes) if nodes[i].tag == TEXT_TAG
        )
        lead_paragraph = next(
            (
                i
                for i in after_title
                if chars[i] - link_chars[i] - notice_chars[i] >= 80
            ),
            title,
        )
        content_scores[containers[lead_paragraph]] *= 4
    main_idx = max(range(n_nodes), key=content_scores.__getitem__)

    def sibling_key(i: int) -> tuple[int, str]:
        return nodes[i].parent, hints[i].signature

    sibling_counts = Counter(map(sibling_key, range(n_nodes)))
    total_non_link_chars = max(chars[0] - link_chars[0], 1)
    rows = []
    for i, (node, hint) in enumerate(zip(nodes, hints)):
        n_chars = max(chars[i], 1)
        contains_main = i <= main_idx < subtree_ends[i]
        container = containers[i]
        rows.append(
            (
                1,
                math.log(1 + chars[i] - link_chars[i]) / 4,
                math.log(1 + (chars[i] - link_chars[i]) / max(text_counts[i], 1)) / 4,
                link_chars[i] / n_chars,
                notice_chars[i] / n_chars,
                (chars[i] - link_chars[i]) / total_non_link_chars,
                controls[i] > 0 and not contains_main,
                text_counts[i] == 1,
                node.text.endswith((".", "!", "?", "。")),
                hint.content,
                hint.furniture and not contains_main,
                hint.comment and not contains_main,
                boilerplate_depth[i] > boilerplate_depth[main_idx],
                in_content[i],
                in_article[i],
                in_article[main_idx] and not in_article[i],
                container == main_idx,
                contains_main and i != main_idx,
                main_idx < i < subtree_ends[main_idx],
                i >= subtree_ends[main_idx],
                sibling_key(container) == sibling_key(main_idx)
                and hints[container].group != "cell",
                hints[container].group in ("cell", "table")
                and not contains_main
                and not main_idx < i < subtree_ends[main_idx],
                main_idx <= title < subtree_ends[main_idx]
                and not main_idx <= i < subtree_ends[main_idx],
                chars[i] == chars[0] and container == main_idx,
                sibling_counts[sibling_key(i)] > 1,
                i <= title < subtree_ends[i] or 0 <= title < i < subtree_ends[title],
                contains_main and i <= title < subtree_ends[i],
                subtree_ends[i] <= title,
            )
        )
    base_features = np.array(rows, np.float32)
    is_body_text = np.array([hint.is_running_text for hint in hints])[:, None]
    group_one_hot = np.eye(len(_TAG_GROUPS), dtype=np.float32)[
        [_GROUP_TO_INDEX[hint.group] for hint in hints]
    ]
    return np.hstack(
        [
            base_features,
            base_features * is_body_text,
            base_features * ~is_body_text,
            group_one_hot,
        ]
    )
