"""Convert MediaWiki XML dumps into article tables, keep them up to date, and analyse them with Spark."""

from wikiframes.operators.pages import filter_types, page_fields
from wikiframes.operators.records import to_articles
from wikiframes.plans.convert import InvalidPageError, convert_dump
from wikiframes.schema import ARTICLE, LINK
from wikiframes.sources.articles import read_articles, write_articles
from wikiframes.sources.dump import Dump, read_dump
from wikiframes.vocabulary import Vocabulary

__all__ = [
    "ARTICLE",
    "LINK",
    "Dump",
    "InvalidPageError",
    "Vocabulary",
    "convert_dump",
    "filter_types",
    "page_fields",
    "read_articles",
    "read_dump",
    "to_articles",
    "write_articles",
]
