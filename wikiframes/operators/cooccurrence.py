"""Frequent pair mining: items that co-occur in at least two baskets, such as page categories or paragraph links.

A basket with thousands of items yields millions of pairs, nearly all of which occur only once. The cheaper of
two strategies is therefore chosen per item, as in Chiba and Nishizeki's four-cycle algorithm (1985). An item
whose support is at least the basket size is paired directly. Rarer items are joined to the other baskets that
contain them and paired only if they co-occur there. The result is exact.
"""

from pyspark.sql import DataFrame

from wikiframes.operators.relational import join_lookup, summarize
from wikiframes.sources.workspace import WorkTable

# Up to this basket size, pairing an item directly is always cheaper than joining it to its other baskets.
SHORT_BASKET_SIZE = 16

_BASKET_KEYS = ["lang", "article_id", "basket_no"]


def count_frequent_pairs(
    baskets: DataFrame, short_basket_size: int = SHORT_BASKET_SIZE
) -> DataFrame:
    """Count frequent pairs in ``(lang, article_id, basket_no, items)`` rows. Each basket's items must be distinct.

    Returns ``lang``, the items ``a`` < ``b``, their basket counts ``support_a`` and ``support_b``, the number of
    baskets containing both (``together``), and the number of distinct ``pages`` those baskets belong to.
    """
    basket_items = baskets.selectExpr(*_BASKET_KEYS, "explode(items) AS item")
    frequent_items = summarize(
        basket_items, ["lang", "item"], support="count(*)"
    ).filter("support > 1")
    sorted_items_expr = "sort_array(collect_list(struct(support, item)), false)"
    sorted_baskets = summarize(
        join_lookup(basket_items, frequent_items, ["lang", "item"]),
        _BASKET_KEYS,
        items=sorted_items_expr,
    )
    table = WorkTable()
    sorted_baskets = table.save(
        sorted_baskets.filter("size(items) > 1"),
        longest="coalesce(max(size(items)), 0)",
    )

    # In each itemset, the first ``leaders`` items are paired with every item that follows them.
    high_support_count_expr = (
        "size(filter(items, entry -> entry.support >= size(items)))"
    )
    itemsets = sorted_baskets.selectExpr(
        "*",
        f"if(size(items) <= {short_basket_size}, size(items), {high_support_count_expr}) AS leaders",
    )
    if table.metrics["longest"] > short_basket_size:
        itemsets = itemsets.unionByName(
            _recurring_rare_items(itemsets, table.metrics["longest"])
        )
    return _count_pairs(itemsets).filter("together > 1")


def _count_pairs(itemsets: DataFrame) -> DataFrame:
    """Count item pairs, partitioning by page first so that partial sums are shuffled instead of individual pairs."""
    leading_items = itemsets.repartition("article_id").selectExpr(
        "*", "posexplode(slice(items, 1, leaders)) AS (place, leader)"
    )
    pairs = leading_items.selectExpr(
        *_BASKET_KEYS,
        "leader",
        "explode(slice(items, place + 2, size(items))) AS partner",
    )
    canonical_pairs = pairs.selectExpr(
        *_BASKET_KEYS,
        "least(leader.item, partner.item) AS a",
        "greatest(leader.item, partner.item) AS b",
        "if(leader.item < partner.item, leader.support, partner.support) AS support_a",
        "if(leader.item < partner.item, partner.support, leader.support) AS support_b",
    )
    pair_keys = ["lang", "a", "b", "support_a", "support_b"]
    counts_per_page = summarize(
        canonical_pairs, [*pair_keys, "article_id"], baskets="count(DISTINCT basket_no)"
    )
    return summarize(
        counts_per_page, pair_keys, together="sum(baskets)", pages="count(*)"
    )


def _recurring_rare_items(itemsets: DataFrame, max_basket_size: int) -> DataFrame:
    """For each basket, return the sets of its rare items that also co-occur in another basket."""
    rare_items = itemsets.selectExpr(
        *_BASKET_KEYS,
        "size(items) AS size",
        "inline(slice(items, leaders + 1, size(items)))",
    )
    inverted_index = itemsets.selectExpr(
        "lang", "struct(article_id, basket_no) AS other", "inline(items)"
    )
    matches = rare_items.join(
        inverted_index.filter(f"support < {max_basket_size}"),
        ["lang", "item", "support"],
    )
    cross_basket_matches = matches.filter("other != struct(article_id, basket_no)")
    overlaps = summarize(
        cross_basket_matches,
        [*_BASKET_KEYS, "size", "other"],
        items="sort_array(collect_list(struct(support, item)))",
    )
    distinct_overlaps = summarize(
        overlaps.filter("size(items) > 1"),
        [*_BASKET_KEYS, "size", "items"],
        other="min(other)",
    )

    # For near-duplicate baskets, the sets share so many pairs that it is cheaper to generate pairs from their union.
    cost_expr = (
        f"sum(pow(size(items), 2)) OVER (PARTITION BY {', '.join(_BASKET_KEYS)})"
    )
    merged = distinct_overlaps.selectExpr(
        *_BASKET_KEYS, "items", f"if({cost_expr} > pow(size, 2), NULL, other) AS other"
    )
    rare_itemsets = summarize(
        merged.selectExpr("*", "explode(items) AS entry"),
        [*_BASKET_KEYS, "other"],
        items="collect_set(entry)",
    )
    return rare_itemsets.selectExpr(*_BASKET_KEYS, "items", "size(items) AS leaders")
