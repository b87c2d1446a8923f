"""Main content extraction from web pages using a graphical model over each page's DOM tree.

Every block element and text node is classified as content or boilerplate. ``tree_model`` couples each node's label to
its parent's, so a short line inside the article is kept, while a long reader comment is dropped with its container.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from wikiframes.llm.arrays import (
    to_binary_column,
    get_bytes_and_offsets,
    flatten,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from wikiframes.llm.dom import Node, parse
from wikiframes.llm.node_features import FEATURE_COUNT, hints_of, node_features
from wikiframes.llm.page_layouts import labelled_layout
from wikiframes.llm.sampling import bounded_sample
from wikiframes.llm.tasks import (
    Columns,
    Steps,
    map_batches,
    sanitize_text,
    with_text_columns,
)
from wikiframes.llm.tree_model import Trees

BLOCK_SEPARATOR = "\n\n"

_CHUNK_BYTES = 1 << 19
_EXAMPLE_SCHEMA = "page bigint, parents array<int>, depths array<int>, labels array<boolean>, features binary"


def generate_synthetic_pages(spark: SparkSession, count: int = 700) -> DataFrame:
    """Generate labelled pages (``html`` and ``text``) using the common layouts in ``page_layouts``."""

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield list(zip(*map(labelled_layout, batch["id"].to_pylist())))

    return map_batches(spark.range(count), generate_pages, "html string, text string")


def sample_weakly_labelled_pages(
    pages: DataFrame, max_pages: int = 150, max_bytes: int = 1 << 21
) -> DataFrame:
    """Return ``html`` and article ``text`` for a bounded sample of the pages with exactly one ``<article>``."""
    article_pages = pages.filter(col("html").contains("<article")).selectExpr(
        "html", "0 AS corpus"
    )
    sample = bounded_sample(
        article_pages, "corpus", max_pages, max_bytes, measured="html"
    ).drop("corpus")
    labelled = with_text_columns(
        sample, _extract_article_tag_text, "text string", source="html"
    )
    return labelled.filter("text != ''")


def train_content_model(
    labelled: DataFrame,
    max_pages: int = 1000,
    max_bytes: int = 1 << 23,
    max_bytes_per_page: int = 1 << 18,
    steps: int = 150,
    decay: float = 0.3,
) -> np.ndarray:
    """Train the tree model on pages given as ``html`` and their main ``text``, and return its weights.

    ``text`` must list the article's blocks in the output format of ``extract_main_text``. Executors parse a sample
    within the three size limits, and only node features are collected to the driver. Nulls are treated as empty
    strings. With no pages, all weights are zero.
    """

    def featurize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            trees = [parse(html) for html in batch["html"].to_pylist()]
            features = np.concatenate([node_features(nodes) for nodes in trees]).astype(
                np.float16
            )
            yield (
                batch["page"],
                [[node.parent for node in nodes] for nodes in trees],
                [[node.depth for node in nodes] for nodes in trees],
                list(map(_label_nodes, trees, batch["text"].to_pylist())),
                to_binary_column(
                    features.reshape(-1),
                    FEATURE_COUNT * lengths_to_offsets(list(map(len, trees))),
                ),
            )

    with Steps() as temp_tables:
        pages = labelled.select(
            *(sanitize_text(name).alias(name) for name in ("html", "text"))
        )
        pages = temp_tables.save(
            pages.filter(octet_length("html") <= max_bytes_per_page)
        )
        sample = bounded_sample(
            pages.withColumn("corpus", lit(0)),
            "corpus",
            max_pages,
            max_bytes,
            measured="html",
        )
        examples = map_batches(
            sample.withColumn("page", xxhash64("html", "text")),
            featurize_pages,
            _EXAMPLE_SCHEMA,
        )
        examples = examples.toArrow().sort_by("page")
    (parents, offsets), (depths, _), (labels, _) = (
        flatten(examples[name].combine_chunks())
        for name in ("parents", "depths", "labels")
    )
    features = (
        get_bytes_and_offsets(examples["features"])[0]
        .view(np.float16)
        .reshape(-1, FEATURE_COUNT)
        .astype(np.float32)
    )
    trees = _concat_trees(parents.to_numpy(), depths.to_numpy(), offsets)
    return trees.fit(features, labels.to_numpy(zero_copy_only=False), steps, decay)


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add a ``text`` column with all text nodes in ``html`` whose content probability exceeds 0.5, without a shuffle.

    Character references are decoded, whitespace and a single ``<br>`` collapse to one space, and blocks are joined in
    document order with a blank line. Null or empty HTML produces an empty text. Malformed markup is parsed much as a
    browser would parse it, with no length or depth limit. Identical pages produce identical texts. All rows and
    columns are preserved, except that an existing ``text`` column is overwritten. Empty input produces empty output.
    """

    def extract_batch(html: pa.Array) -> Columns:
        trees = [parse(page) for page in html.to_pylist()]
        offsets = lengths_to_offsets(list(map(len, trees)))
        nodes = [node for tree in trees for node in tree]
        scores = np.concatenate([node_features(tree) @ weights for tree in trees])
        topology = np.array([node.parent for node in nodes]), np.array(
            [node.depth for node in nodes]
        )
        is_content = (
            _concat_trees(*topology, offsets).edge_marginals(scores).sum(axis=1) > 0.5
        )
        return [
            list(map(_join_content_text, trees, np.split(is_content, offsets[1:-1])))
        ]

    return with_text_columns(
        pages, extract_batch, "text string", source="html", chunk_bytes=_CHUNK_BYTES
    )


def _concat_trees(
    parents: np.ndarray, depths: np.ndarray, offsets: np.ndarray
) -> Trees:
    """Concatenate the trees of several pages, converting page-local parent indices to global ones."""
    return Trees(
        np.where(parents < 0, -1, parents + offsets[offsets_to_row_indices(offsets)]),
        depths,
    )


def _join_content_text(nodes: list[Node], is_content) -> str:
    return BLOCK_SEPARATOR.join(
        node.text for node, keep in zip(nodes, is_content) if keep and node.text
    )


def _extract_article_tag_text(html: pa.Array) -> Columns:
    """Extract the article text of pages with exactly one ``<article>``, skipping elements marked as boilerplate."""
    texts = []
    for nodes in map(parse, html.to_pylist()):
        in_article = [False]
        for node in nodes[1:]:
            is_boilerplate = hints_of(node.tag, node.names).is_beside_article
            in_article.append(
                (node.tag == "article" or in_article[node.parent])
                and not is_boilerplate
            )
        texts.append(
            _join_content_text(nodes, in_article)
            if sum(node.tag == "article" for node in nodes) == 1
            else ""
        )
    return [texts]


def _label_nodes(nodes: list[Node], main_text: str) -> list[bool]:
    """Label as content the nodes matching ``main_text`` and their ancestors up to the lowest common container."""
    blocks = [" ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)]
    node_texts = {node.text for node in nodes}
    expected = [block for block in reversed(blocks) if block and block in node_texts]
    match_counts = [0] * len(nodes)
    for index, node in enumerate(nodes):
        if expected and node.text == expected[-1]:
            match_counts[index] = 1
            expected.pop()
    for index in range(len(nodes) - 1, 0, -1):
        match_counts[nodes[index].parent] += match_counts[index]
    common_ancestors = [
        index for index, count in enumerate(match_counts) if count == match_counts[0]
    ]
    lowest_container = max(
        index
        for index in common_ancestors
        if not hints_of(nodes[index].tag, "").is_running_text
    )
    return [
        count > 0 and index >= lowest_container
        for index, count in enumerate(match_counts)
    ]
