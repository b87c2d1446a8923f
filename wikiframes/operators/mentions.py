"""Detection of unlinked entity mentions, which arise because editors link a name only once per article."""

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from wikiframes.operators.articles import current_articles, paragraph_links
from wikiframes.operators.relational import summarize


def entity_mentions(articles: DataFrame) -> DataFrame:
    """Find unlinked occurrences of an article's title or anchor texts in that article, with their span and ``id``.

    A name must map to exactly one target on the page, and a match must not be adjacent to an alphanumeric character.
    Matches are leftmost-longest and never overlap.
    """
    pages = current_articles(articles, "title", "paragraphs", "links")
    self_link_expr = (
        "array(array(struct(title AS anchor, wiki_title AS id, 0 AS start, 0 AS end)))"
    )
    page_keys = ["lang", "wiki_title", "article_id"]
    links = paragraph_links(
        pages.selectExpr(
            *page_keys, f"concat(coalesce(links, array()), {self_link_expr}) AS links"
        )
    )
    anchor_targets = summarize(
        links.filter("anchor != '' AND id != ''"),
        [*page_keys, "anchor"],
        id="min(id)",
        other="max(id)",
    )
    unambiguous_names = summarize(
        anchor_targets.filter("id = other"),
        page_keys,
        names="collect_list(struct(anchor, id))",
    )

    link_spans = expr(
        "transform(links, inner -> transform(inner, link -> array(link.start, link.end)))"
    )
    matches = _find_leftmost_longest_matches(
        col("paragraphs"), link_spans, col("names.anchor")
    )
    mention_expr = "struct(at[0] AS paragraph_no, at[1] AS start, at[2] AS end, names[at[3]] AS name)"
    mentions = pages.join(unambiguous_names, page_keys).withColumn("found", matches)
    mentions = mentions.selectExpr(
        "article_id", f"inline(transform(found, at -> {mention_expr}))"
    )
    return mentions.select(
        "article_id", "paragraph_no", "start", "end", "name.anchor", "name.id"
    )


def _find_leftmost_longest_matches(
    paragraphs: Column, link_spans: Column, names: Column
) -> Column:
    """Return a page's mentions as ``[paragraph_no, start, end, name_index]`` arrays.

    A page may have thousands of names, so an Aho-Corasick automaton matches them all in a single pass.
    """

    def find_page_mentions(texts: list | None, spans: list | None, names: list[str]):
        automaton = ahocorasick.Automaton()
        for name_index, name in enumerate(names):
            automaton.add_word(name, (len(name), name_index))
        automaton.make_automaton()
        spans = dict(enumerate(spans or []))
        for paragraph_no, text in enumerate(texts or []):
            matches = sorted(
                (last_index + 1 - length, -length, name_index)
                for last_index, (length, name_index) in automaton.iter(text or "")
            )
            covered_mask = bytearray(len(text or ""))
            for start, end in spans.get(paragraph_no) or []:
                if None not in (start, end):
                    link_slice = slice(max(start, 0), max(end, 0))
                    covered_mask[link_slice] = b"\1" * len(covered_mask[link_slice])
            for start, negated_length, name_index in matches:
                end = start - negated_length
                is_partial_word = (
                    start > 0
                    and text[start - 1].isalnum()
                    or text[end : end + 1].isalnum()
                )
                if not is_partial_word and covered_mask.find(1, start, end) < 0:
                    covered_mask[start:end] = b"\1" * (end - start)
                    yield paragraph_no, start, end, name_index

    @arrow_udf("array<array<int>>")
    def find_mentions(texts: pa.Array, spans: pa.Array, names: pa.Array) -> pa.Array:
        mentions = [
            list(find_page_mentions(*(value.as_py() for value in page)))
            for page in zip(texts, spans, names)
        ]
        return pa.array(mentions, pa.list_(pa.list_(pa.int32())))

    return find_mentions(paragraphs, link_spans, names)
