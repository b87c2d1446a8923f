"""Find articles with similar sets of link targets.

This is an exact set-similarity join using prefix filtering (Xiao, Wang, Lin and Yu, 2008). With each set
sorted by ascending target frequency, two similar sets must share a target in their prefixes. Only prefix
targets are used as join keys, so a target that every page links to generates no candidate pairs.
"""

from pyspark.sql import DataFrame

from wikiframes.operators.articles import current_articles, link_ids
from wikiframes.operators.relational import join_lookup, summarize
from wikiframes.sources.workspace import materialize

# Pages that link to a target are salted into buckets of about this size, each joined in its own task.
_PAGES_PER_SALT_BUCKET = 10_000
# Prevents floating-point error from dropping pairs that are exactly at the threshold.
_EPSILON = 1e-9


def similar_pages(
    articles: DataFrame, threshold: float = 0.5, min_targets: int = 5
) -> DataFrame:
    """Return all same-language article pairs whose link targets have a Jaccard similarity of at least ``threshold``."""
    pages = materialize(
        current_articles(articles, link_ids()).filter(
            f"size(link_ids) >= {min_targets}"
        )
    )
    pairs = _candidate_pairs(pages, threshold - _EPSILON)
    for side in ("small", "large"):
        link_sets = pages.selectExpr(
            f"article_id AS {side}",
            f"wiki_title AS {side}_title",
            f"link_ids AS {side}_ids",
        )
        pairs = join_lookup(pairs, link_sets, [side])
    scored = pairs.selectExpr(
        "lang",
        "least(small_title, large_title) AS title_a",
        "greatest(small_title, large_title) AS title_b",
        "size(array_intersect(small_ids, large_ids)) AS shared",
        "shared / (size(small_ids) + size(large_ids) - shared) AS jaccard",
    )
    return scored.filter(f"jaccard >= {threshold}D")


def _candidate_pairs(pages: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs of a ``small`` and a ``large`` set that could reach the threshold.

    ``room`` is a target's suffix length: the target plus the more frequent targets in its set. If it is the
    rarest target two sets share, their overlap is at most the shorter suffix length. To reach threshold ``t``,
    the overlap must be at least ``t / (1 + t)`` of their summed sizes.
    """
    page_targets = pages.selectExpr(
        "lang", "article_id", "size(link_ids) AS size", "explode(link_ids) AS id"
    )
    shared_targets = summarize(page_targets, ["lang", "id"], support="count(*)").filter(
        "support > 1"
    )
    suffix_length = (
        "row_number() OVER (PARTITION BY article_id ORDER BY support DESC, id DESC)"
    )
    ranked = join_lookup(page_targets, shared_targets, ["lang", "id"]).selectExpr(
        "*", f"{suffix_length} AS room"
    )
    prefixes = materialize(ranked.filter(f"room >= {threshold}D * size"))

    min_overlap_ratio = f"{threshold / (1 + threshold)}D"
    num_buckets = f"(support DIV {_PAGES_PER_SALT_BUCKET} + 1)"
    small = prefixes.filter(f"room >= 2 * {min_overlap_ratio} * size").selectExpr(
        "lang",
        "id",
        "struct(size, article_id) AS a",
        "room AS room_a",
        f"pmod(xxhash64(article_id), {num_buckets}) AS lane",
    )
    large = prefixes.selectExpr(
        "lang",
        "id",
        "struct(size, article_id) AS b",
        "room AS room_b",
        f"explode(sequence(0L, {num_buckets} - 1)) AS lane",
    )
    positional_filter = (
        f"a < b AND least(room_a, room_b) >= {min_overlap_ratio} * (a.size + b.size)"
    )
    candidates = small.join(large, ["lang", "id", "lane"]).filter(positional_filter)
    return candidates.selectExpr(
        "lang", "a.article_id AS small", "b.article_id AS large"
    ).distinct()
