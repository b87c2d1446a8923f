"""Disambiguation page classification using language-independent structural features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wikiframes.functions.text import wiki_title, remove_qualifier
from wikiframes.learning.features import HELD_OUT_CONDITION, compute_metrics
from wikiframes.operators.articles import current_pages, link_ids
from wikiframes.sources.workspace import WorkTable

# SQL expressions over a page, its link_ids and its unqualified title. Nulls are treated as zero.
STRUCTURAL_FEATURES = {
    "lead_ends_in_colon": "int(endswith(rtrim(get(paragraphs, 0)), ':'))",
    "lead_length": "log1p(length(get(paragraphs, 0)))",
    "lead_links": "log1p(array_size(get(links, 0)))",
    "paragraphs": "log1p(array_size(paragraphs))",
    "mean_paragraph_length": "log1p(try_divide(length(concat_ws('', paragraphs)), array_size(paragraphs)))",
    "opening_links": "try_divide(array_size(filter(links, own -> get(own, 0).start = 0)), array_size(links))",
    "links_to_namesakes": "log1p(size(filter(link_ids, id -> id != wiki_title AND startswith(id, name))))",
    "links": "log1p(size(link_ids))",
    "categories": "log1p(array_size(categories))",
    "highlights": "log1p(array_size(highlights))",
    "title_has_qualifier": "int(name != wiki_title)",
    "has_no_text": "int(get(paragraphs, 0) IS NULL)",
}


def predict_disambiguation(
    articles: DataFrame, held_out_condition: str = HELD_OUT_CONDITION
) -> DataFrame:
    """Predict the ``probability`` that each Article or Disambiguation page is a disambiguation page.

    Fits a logistic regression with the stored page type as the ``label``. Pages matching ``held_out_condition``
    are scored but excluded from training.
    """
    features_expr = f"array({', '.join(f'coalesce(double({feature}), 0)' for feature in STRUCTURAL_FEATURES.values())}) AS shape"
    enriched = articles.select(
        "*", link_ids(), wiki_title(remove_qualifier(col("title"))).alias("name")
    )
    pages = current_pages(
        enriched, "page_type", f"{held_out_condition} AS held_out", features_expr
    )
    table = WorkTable()
    examples = table.save(
        pages.filter("page_type IN ('Article', 'Disambiguation')").selectExpr(
            "article_id",
            "held_out",
            "double(page_type = 'Disambiguation') AS label",
            "shape",
        ),
        share="coalesce(avg(if(held_out, NULL, label)), 0)",
    )
    positive_rate = table.metrics["share"]
    probability_expr = (
        f"{positive_rate}D"
        if positive_rate in (0, 1)
        else _fit_model_as_sql(examples.filter("NOT held_out"))
    )
    scored = examples.withColumn("probability", expr(probability_expr))
    return scored.selectExpr(
        "article_id",
        "held_out",
        "probability",
        "probability >= 0.5 AS predicted",
        "label",
    )


def _fit_model_as_sql(examples: DataFrame) -> str:
    """Fit a logistic regression and return it as a SQL expression.

    Coefficients are rounded to four decimals because further digits vary with the row order.
    """
    vectors = examples.withColumn("features", array_to_vector("shape"))
    model = LogisticRegression(regParam=0.001, maxIter=25).fit(vectors)
    terms = [
        f"{weight:.4f}D * shape[{i}]"
        for i, weight in enumerate(model.coefficients.toArray())
    ]
    return f"1 / (1 + exp(-({model.intercept:.4f}D + {' + '.join(terms)})))"


def evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Compute precision and recall on the held-out pages."""
    return compute_metrics(
        predictions.filter("held_out"),
        pages="count(*)",
        precision="avg(label) FILTER (WHERE predicted)",
        recall="avg(int(predicted)) FILTER (WHERE label = 1)",
    )
