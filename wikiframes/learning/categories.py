"""Category recommendation using association rules over an article's words and links."""

from functools import reduce

from pyspark.sql import DataFrame

from wikiframes.learning.features import (
    BIAS_FEATURE,
    FIXED_POINT_SCALE,
    compute_metrics,
)
from wikiframes.operators.relational import (
    ROWS_PER_TASK,
    SMALL_TABLE_ROWS,
    repartition_by_load,
    join_lookup,
    join_small_lookup,
    hint_sort_merge,
    summarize,
    top_per_group,
)
from wikiframes.sources.workspace import WorkTable, materialize

# Pseudocount added to each feature's document frequency, so a feature seen once does not get full confidence.
SHRINKAGE = 10

_FEATURE_KEY = ["lang", "feature"]
_CATEGORY_KEY = ["lang", "category"]
_SALTED_CATEGORY_KEY = [*_CATEGORY_KEY, "lane"]
_EXPANSION_FACTOR = 4

# A category that exceeds this row count or fraction of all rows is treated as skewed and salted across tasks.
_SKEW_ROW_THRESHOLD = ROWS_PER_TASK // 4
_SKEW_FRACTION_THRESHOLD = 0.002


def train(training_features: DataFrame, count: int = 5) -> DataFrame:
    """Learn ``(lang, feature, category, weight)`` rules from the ``article_features`` of categorized articles.

    Every co-occurring feature and category gets a rule, so a rare feature can predict a single-article category.
    The weight is the rule's confidence times the feature's IDF. Each language's ``count`` largest categories get
    a fallback rule with near-zero weight that always matches, so that every article has enough suggestions.
    """
    memberships = training_features.selectExpr(
        "lang", "explode(category_ids) AS category", "features"
    )
    occurrences, num_rows = _explode_by_category(memberships)
    pair_counts = summarize(
        occurrences, [*_SALTED_CATEGORY_KEY, "feature"], together="count(*)"
    ).drop("lane")
    doc_freqs = summarize(
        training_features.selectExpr("lang", "explode(features) AS feature"),
        _FEATURE_KEY,
        holders="count(*)",
    )
    top_categories = top_per_group(
        summarize(memberships, _CATEGORY_KEY, size="count(*)"),
        ["lang"],
        "size DESC, category",
        count,
    )
    fallback_rules = top_categories.selectExpr(
        *_CATEGORY_KEY, f"'{BIAS_FEATURE}' AS feature", f"{count} - place AS fixed"
    )

    counts = repartition_by_load(
        _union_all(pair_counts, doc_freqs, fallback_rules), _FEATURE_KEY, num_rows
    )
    rules = counts.selectExpr(
        "* EXCEPT (holders)",
        "max(holders) OVER (PARTITION BY feature, lang) AS holders",
    )
    weight_expr = f"coalesce(fixed, bigint(together / (holders + {SHRINKAGE}) * ln(pages / holders) * {FIXED_POINT_SCALE})) AS weight"
    rules_with_totals = join_small_lookup(
        rules.filter("category IS NOT NULL"),
        summarize(training_features, ["lang"], pages="count(*)"),
        ["lang"],
    )
    return rules_with_totals.selectExpr(*_FEATURE_KEY, "category", weight_expr)


def suggest(
    features: DataFrame, rules: DataFrame, count: int = 5, votes: int = 20
) -> DataFrame:
    """Return the top ``count`` categories for each article as ``(article_id, place, category, score)``.

    The result equals summing all matching rules, provided the weights are non-negative. Each feature's top ``votes``
    rules only seed the candidate search, so that a common word need not join an article to every category.
    """
    if votes < 1:
        raise ValueError("votes must be at least 1")
    rank_expr = "row_number() OVER (PARTITION BY feature, lang ORDER BY weight DESC, category) AS place"
    ranked_rules = materialize(rules.selectExpr("*", rank_expr))
    features = features.select("article_id", "lang", "features")
    candidates = hint_sort_merge(features).join(
        _find_candidates(features, ranked_rules, count, votes), "article_id"
    )
    exploded, _ = _explode_by_category(
        _union_all(
            candidates,
            ranked_rules.selectExpr(
                *_CATEGORY_KEY, "array(feature) AS features", "weight"
            ),
        )
    )
    # A join would reshuffle the exploded rows. The leading hash avoids most string comparisons in the sort.
    weight_expr = "sum(weight) OVER (PARTITION BY hash(feature, category), feature, category, lang, lane) AS weight"
    matched = exploded.selectExpr("article_id", "category", weight_expr).filter(
        "article_id IS NOT NULL AND weight IS NOT NULL"
    )
    scores = summarize(
        matched, ["article_id", "category"], score=f"sum(weight) / {FIXED_POINT_SCALE}"
    )
    top_categories = top_per_group(
        scores, ["article_id"], "score DESC, category", count
    )
    return top_categories.select("article_id", "place", "category", "score")


def evaluate(suggestions: DataFrame, features: DataFrame) -> dict[str, float | None]:
    """Return the number of true category memberships of the given articles and the recall of the suggestions."""
    memberships = features.selectExpr("article_id", "explode(category_ids) AS category")
    joined = memberships.join(
        hint_sort_merge(suggestions), ["article_id", "category"], "left"
    )
    return compute_metrics(
        joined, memberships="count(*)", recovered="avg(int(place IS NOT NULL))"
    )


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _explode_by_category(df: DataFrame) -> tuple[DataFrame, int]:
    """Explode ``(lang, category, features)`` to one row per ``feature`` and return the result with its row count.

    The result is partitioned by ``_SALTED_CATEGORY_KEY``. Arrays are shuffled intact and exploded afterwards.
    Only skewed categories are split before the shuffle, with a per-feature salt in ``lane``.
    """
    table = WorkTable()
    category_sizes = table.save(
        summarize(df, _CATEGORY_KEY, size="sum(size(features))"),
        load="coalesce(sum(size), 0)",
    )
    num_rows = table.metrics["load"]
    skewed_categories = category_sizes.filter(
        f"size > {min(_SKEW_ROW_THRESHOLD, _SKEW_FRACTION_THRESHOLD * num_rows)}"
    ).selectExpr(*_CATEGORY_KEY, "true AS large")
    split_expr = "explode(if(large, transform(features, feature -> array(feature)), array(features))) AS part"
    parts = join_small_lookup(df, skewed_categories, _CATEGORY_KEY, "left").selectExpr(
        "* EXCEPT (features)", split_expr
    )
    salted = repartition_by_load(
        parts.selectExpr("* EXCEPT (large)", "if(large, hash(part), 0) AS lane"),
        _SALTED_CATEGORY_KEY,
        num_rows,
    )
    return salted.selectExpr("* EXCEPT (part)", "explode(part) AS feature"), num_rows


def _find_candidates(
    features: DataFrame, ranked_rules: DataFrame, count: int, votes: int
) -> DataFrame:
    """Find every ``(article_id, category)`` that could rank in the top ``count`` (Fagin, Lotem and Naor, 2001).

    Summing each feature's top ``votes`` rules gives lower bounds on the scores. The bound at rank ``count`` is the
    threshold (``bar``). An unseen category scores at most ``slack``, the sum of each feature's highest unread weight,
    and a seen one at most ``slack`` plus its ``gain``. Articles whose slack reaches the threshold are retried with
    more rules until all are resolved. During the search, a category is identified by ``code``, a hash of its name.
    """
    hashed_rules = ranked_rules.selectExpr("*", "xxhash64(category) AS code")
    candidate_dfs = []
    table = WorkTable()
    num_entries_expr = "coalesce(sum(size(features)), 0)"
    pending = table.save(features, entries=num_entries_expr)
    while not candidate_dfs or table.metrics["entries"]:
        partial_scores = _aggregate_votes(
            pending, table.metrics["entries"], hashed_rules, votes
        )
        ranked_scores = partial_scores.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY article_id ORDER BY tally DESC) AS place",
        )
        bounds = ranked_scores.selectExpr(
            "*",
            f"max(if(place = {count}, tally, 0)) OVER (PARTITION BY article_id) AS bar",
            "sum(unread) OVER (PARTITION BY article_id) AS slack",
        )
        # Zero-weight rules are read in tie-break order, so the unread ones cannot enter the top results
        # once enough categories have been seen. A fallback rule may duplicate a category already seen.
        resolved_expr = f"slack IS NULL OR slack < bar OR (slack = 0 AND {votes} >= {2 * count}) AS settled"
        pruned = bounds.selectExpr("*", resolved_expr).filter(
            "if(settled, gain + nvl(slack, 0) >= bar, place = 1)"
        )
        pruned = materialize(pruned.select("article_id", "code", "settled"))
        candidate_dfs.append(pruned.filter("settled"))
        pending = table.save(
            pending.join(pruned.filter("NOT settled"), "article_id", "left_semi"),
            entries=num_entries_expr,
        )
        votes *= _EXPANSION_FACTOR
    candidates = join_lookup(
        hint_sort_merge(_union_all(*candidate_dfs)),
        hashed_rules.select("code", "category").distinct(),
        ["code"],
    )
    return materialize(candidates.select("article_id", "category"))


def _aggregate_votes(
    features: DataFrame, num_entries: int, hashed_rules: DataFrame, votes: int
) -> DataFrame:
    """Compute the partial score (``tally``) and ``gain`` of each ``(article_id, code)``.

    ``num_entries`` is the total feature count across the articles. Each feature's top ``votes`` rules are shuffled
    as one array to the article's partition. The first rule also contributes the highest ``unread`` weight.
    """
    exploded = features.selectExpr("article_id", "lang", "explode(features) AS feature")
    top_rules = hashed_rules.filter(f"place <= {votes + 1}")
    if num_entries <= SMALL_TABLE_ROWS:
        top_rules = join_small_lookup(
            top_rules,
            exploded.select(*_FEATURE_KEY).distinct(),
            _FEATURE_KEY,
            "left_semi",
        )
    rules_by_feature = summarize(
        top_rules,
        _FEATURE_KEY,
        votes=f"collect_list(if(place <= {votes}, struct(code, weight), NULL))",
        unread=f"max(if(place > {votes}, weight, NULL))",
    ).selectExpr(
        *_FEATURE_KEY, "votes.code AS codes", "votes.weight AS weights", "unread"
    )
    matched = repartition_by_load(
        join_lookup(hint_sort_merge(exploded), rules_by_feature, _FEATURE_KEY),
        ["article_id"],
        num_entries * votes,
    )
    return summarize(
        matched.selectExpr("*", "posexplode(codes) AS (vote, code)"),
        ["article_id", "code"],
        tally="sum(weights[vote])",
        gain="sum(weights[vote] - nvl(unread, 0))",
        unread="sum(if(vote = 0, unread, NULL))",
    )
