"""Extract the main text of web pages using boosted trees over DOM nodes.

The model predicts whether each node's subtree contains article content. The text comes from the
most likely selection of nodes in which every selected node's parent is also selected. Each page is
processed independently, in full and without a shuffle, so IDs and URLs may be null or duplicated.
"""

import pickle
from collections.abc import Iterator
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from farelake.llm.boosting import BoostedTrees, fit_trees
from farelake.llm.dom import parse_pages
from farelake.llm.dom_features import NodeTable
from farelake.llm.page_layouts import compose_page
from farelake.llm.sampling import bounded_sample
from farelake.llm.tasks import (
    Columns,
    iter_blocks,
    records_to_columns,
    map_blocks,
    map_partitions,
)
from farelake.runtime.scratch import materialize

TRAINING_PAGES = 1_600


def compose_labelled_pages(pages: DataFrame, count: int = TRAINING_PAGES) -> DataFrame:
    """Generate about `count` synthetic training pages with `html` and `main_text` columns.

    The prose comes from a sample of at most `count` input pages; see `page_layouts`. Pages with no
    text outside links are skipped.
    """
    hashed_pages = pages.select(xxhash64("page_id", "url").alias("draw"), "html")
    sample = bounded_sample(hashed_pages, col("draw"), count).filter("html != ''")
    sample = materialize(sample, "sampled-pages")
    layouts_each = count // max(sample.count(), 1)
    labelled_pages = map_blocks(
        sample,
        partial(_compose_labelled_block, layouts_each),
        "html string, main_text string",
    )
    return materialize(labelled_pages, "composed-pages")


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = TRAINING_PAGES
) -> BoostedTrees | None:
    """Train the model in a single task on a sample of at most `max_pages` labelled pages.

    A text block in a page's `html` is labelled as article content if it matches a line of the
    page's `main_text`. Returns None if there is no text to train on.
    """
    sample = bounded_sample(
        labelled_pages.select("html", "main_text"), xxhash64("html"), max_pages
    )
    model_rows = map_partitions(
        sample.coalesce(1), _fit_extractor, "model binary"
    ).collect()
    return pickle.loads(model_rows[0].model) if model_rows else None


def extract_main_text(pages: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """Return `page_id`, `url`, extracted `text`, `n_blocks` and `n_kept_blocks` for each page.

    The text has one line per block, with character references decoded and whitespace collapsed.
    It is empty for null pages and pages with no article. If `model` is None, every visible block
    is kept.
    """
    schema = "page_id long, url string, text string, n_blocks long, n_kept_blocks long"
    return map_blocks(
        pages.select("page_id", "url", "html"),
        partial(_extract_block_text, model),
        schema,
    )


def _compose_labelled_block(layouts_each: int, block: pa.RecordBatch) -> Columns:
    labelled_pages = []
    for page in block.to_pylist():
        forest, rng = parse_pages([page["html"]]), Random(page["draw"])
        text_blocks = zip(forest.texts, forest.link_chars, strict=True)
        if prose := [
            text for text, link_chars in text_blocks if 2 * link_chars < len(text)
        ]:
            labelled_pages += [compose_page(prose, rng) for _ in range(layouts_each)]
    return records_to_columns(labelled_pages, ("html", "main_text"))


def _fit_extractor(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    features, labels = [], []
    for block in iter_blocks(batches):
        nodes = NodeTable(parse_pages(block["html"].to_pylist()))
        article_lines = [
            set((text or "").split("\n")) - {""}
            for text in block["main_text"].to_pylist()
        ]
        node_texts = zip(nodes.forest.pages, nodes.forest.texts, strict=True)
        in_article = np.array(
            [text in article_lines[page_idx] for page_idx, text in node_texts]
        )
        features.append(nodes.features()[nodes.chars > 0])
        labels.append(nodes.below(in_article)[nodes.chars > 0] > 0)
    if any(map(len, labels)):
        yield {
            "model": [
                pickle.dumps(
                    fit_trees(np.concatenate(features), np.concatenate(labels))
                )
            ]
        }


def _extract_block_text(model: BoostedTrees | None, block: pa.RecordBatch) -> Columns:
    nodes = NodeTable(parse_pages(block["html"].to_pylist()))
    has_text = nodes.chars > 0
    is_block = nodes.own_chars > 0
    log_odds = np.zeros(len(has_text))
    log_odds[has_text] = model.log_odds(nodes.features()[has_text]) if model else 1
    lines_by_page: list[list[str]] = [[] for _ in range(block.num_rows)]
    for node_idx in np.flatnonzero(nodes.decode(log_odds) & is_block).tolist():
        lines_by_page[nodes.forest.pages[node_idx]].append(nodes.forest.texts[node_idx])
    return {
        "page_id": block["page_id"],
        "url": block["url"],
        "text": ["\n".join(lines) for lines in lines_by_page],
        "n_blocks": np.bincount(nodes.pages[is_block], minlength=block.num_rows),
        "n_kept_blocks": [len(lines) for lines in lines_by_page],
    }
