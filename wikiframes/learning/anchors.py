"""Anchor text disambiguation based on the theme of the linking page."""

from pyspark.sql import DataFrame

from wikiframes.learning.features import HELD_OUT_CONDITION, compute_metrics
from wikiframes.operators.articles import current_pages, paragraph_links
from wikiframes.operators.relational import join_lookup, summarize
from wikiframes.sources.workspace import materialize

NUM_THEMES = 16
_NO_THEME = -1
# A page's own theme has the same weight as this many linking pages of that theme.
_OWN_THEME_VOTES = 3
# Additive smoothing pseudocount per target, spread evenly across themes.
_SMOOTHING = 2

_ANCHOR_KEY = ["lang", "anchor"]


def disambiguate(
    articles: DataFrame, themes: DataFrame, held_out_condition: str = HELD_OUT_CONDITION
) -> DataFrame:
    """Return a ``predicted_id`` for each held-out link whose anchor has multiple ``candidates`` in the training set.

    ``themes`` holds the article theme assignments from ``themes.cluster``, with ``NUM_THEMES`` per language.
    A candidate's score is how often the anchor links to it, times the smoothed fraction of its linking pages that
    share this page's theme. Predictions are computed once per anchor and theme rather than per link. The true
    ``id`` and the anchor's ``commonest_id`` are included for ``evaluate``.
    """
    assignments = themes.drop("lang")
    pages = current_pages(articles, "links", f"{held_out_condition} AS held_out").join(
        assignments, "article_id", "left"
    )
    links = paragraph_links(pages.fillna({"theme": _NO_THEME}).drop("wiki_title"))
    links = materialize(links.filter("anchor != '' AND id != ''"))
    train_links = links.filter("NOT held_out")
    test_links = links.filter("held_out")
    profiles = _build_target_profiles(pages, train_links)
    candidates = join_lookup(
        summarize(train_links, [*_ANCHOR_KEY, "id"], mentions="count(*)"),
        profiles,
        ["lang", "id"],
    )

    likelihood_expr = f"(coalesce(try_element_at(by_theme, theme), 0) + {_SMOOTHING / NUM_THEMES}D) / (all_votes + {_SMOOTHING})"
    anchor_predictions = summarize(
        join_lookup(
            candidates, test_links.select(*_ANCHOR_KEY, "theme").distinct(), _ANCHOR_KEY
        ),
        [*_ANCHOR_KEY, "theme"],
        candidates="int(count(*))",
        predicted_id=f"min(struct(-mentions * {likelihood_expr}, id)).id",
        commonest_id="min(struct(-mentions, id)).id",
    )
    predictions = join_lookup(
        test_links, anchor_predictions.filter("candidates > 1"), [*_ANCHOR_KEY, "theme"]
    )
    return predictions.select(
        "article_id",
        "paragraph_no",
        "link_no",
        "anchor",
        "candidates",
        "predicted_id",
        "id",
        "commonest_id",
    )


def _build_target_profiles(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate theme votes from each target's linking pages and its own page into ``by_theme`` and ``all_votes``."""
    inlink_votes = (
        links.selectExpr("article_id", "lang", "id", "theme", "1 AS votes")
        .distinct()
        .drop("article_id")
    )
    self_votes = pages.filter("theme IS NOT NULL").selectExpr(
        "lang", "wiki_title", "theme", str(_OWN_THEME_VOTES)
    )
    votes = summarize(
        inlink_votes.union(self_votes), ["lang", "id", "theme"], votes="sum(votes)"
    )
    by_theme_expr = "map_from_entries(collect_list(struct(theme, votes)))"
    return summarize(
        votes, ["lang", "id"], by_theme=by_theme_expr, all_votes="sum(votes)"
    )


def evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the accuracy of ``disambiguate`` and of the most-frequent-candidate baseline."""
    return compute_metrics(
        predictions,
        links="count(*)",
        accuracy="avg(int(predicted_id = id))",
        commonest="avg(int(commonest_id = id))",
    )
