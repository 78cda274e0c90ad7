"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A classifier predicts each block's log odds of being content, which set the capacity of its source or sink
edge. Pairwise edges penalise separating blocks that are adjacent or close in the tree. As a result, a one-word
paragraph is kept with its article, while an isolated sentence among menus is dropped as boilerplate.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.batches import to_list_array
from roadtally.llm.frames import limit_text_batch_size
from roadtally.llm.logistic import fit_logistic
from roadtally.llm.min_cut import minimum_cut
from roadtally.llm.page_layout import FEATURES, PageLayout
from roadtally.llm.page_markup import CONTENT, FURNITURE, UNMARKED
from roadtally.llm.words import utf8_bytes

# Classifier weights before training, in log odds.
_PRIOR_WEIGHTS = {
    "bias": -7.5,
    "log_words": 0.8,
    "linked_share": -9.0,
    "sentence": 0.5,
    "paragraph": 0.7,
    "heading": 1.0,
    "headline": 6.0,
    "in_body": 7.5,
    "legal": -3.0,
    "in_comments": -9.0,
    "signpost": -8.0,
}
# Edge capacities are integers, so log odds are scaled by this factor before rounding.
_COST_SCALE = 1000


@dataclass(frozen=True)
class BlockModel:
    """Cost parameters for the minimum cut, all in log odds.

    `weights` are the feature coefficients. `content` and `furniture` are added when markup identifies a block
    as content or boilerplate, respectively. `smoothness` is the penalty for labelling two siblings differently.
    """

    weights: tuple[float, ...] = tuple(_PRIOR_WEIGHTS[name] for name in FEATURES)
    content: float = 0.5
    furniture: float = -30.0
    smoothness: float = 2.0

    def main_text(self, html: str) -> str:
        """Return the text of the content blocks in document order, one block per line."""
        page = PageLayout(html)
        markup_bias = {CONTENT: self.content, FURNITURE: self.furniture, UNMARKED: 0.0}
        log_odds = page.features @ self.weights + [
            markup_bias[mark] for mark in page.marks
        ]
        edges = (
            (u, v, round(affinity * self.smoothness * _COST_SCALE))
            for u, v, affinity in page.ties()
        )
        labels = minimum_cut(
            np.rint(log_odds * _COST_SCALE).astype(int).tolist(), edges
        )
        return "\n".join(
            block.text
            for block, is_content in zip(page.blocks, labels, strict=True)
            if is_content
        )


def fit_block_model(
    pages: DataFrame,
    *,
    sample_pages: int = 500,
    max_blocks: int = 20_000,
    prior_strength: float = 0.5,
) -> BlockModel:
    """Fit the block classifier on weak labels derived from markup, for use on pages without such markup.

    Samples about `sample_pages` pages by URL hash and uses at most `max_blocks` of their labelled blocks.
    A block is labelled when its markup agrees with its position inside or outside the body. These labels are
    noisy, so the prior's precision grows by `prior_strength` per block to keep the data from overwhelming it.
    Returns the prior model if there are no labels.
    """
    stride = max(1, pages.count() // sample_pages)
    sample = pages.filter(F.pmod(F.xxhash64("url"), F.lit(stride)) == 0).select(
        utf8_bytes("html")
    )
    blocks = sample.mapInArrow(
        _extract_labelled_blocks,
        "features array<double>, is_content boolean, place long",
    )
    with limit_text_batch_size(pages.sparkSession):
        table = blocks.orderBy(F.xxhash64(*blocks.columns)).limit(max_blocks).toArrow()
    prior = BlockModel()
    if not len(table):
        return prior
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    weights = fit_logistic(
        features,
        table["is_content"].to_numpy(),
        prior_strength * len(table),
        np.array(prior.weights),
    )
    return replace(prior, weights=tuple(weights.round(6).tolist()))


def extract_main_text(pages: DataFrame, model: BlockModel | None = None) -> DataFrame:
    """Replace `html` with `text`: the article without menus, notices, adverts, forms, comments, scripts or markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines. Null HTML and pages without content produce an empty string. Each row is processed independently
    and in full, even if malformed. An existing `text` column is replaced; other columns are preserved.
    """
    model = model or BlockModel()

    @F.arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        return pa.array(
            (
                model.main_text(page.as_py().decode("utf-8-sig", "replace"))
                for page in html
            ),
            pa.string(),
        )

    return (
        pages.drop("text")
        .withColumn("text", main_text(utf8_bytes("html")))
        .drop("html")
    )


def _extract_labelled_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for html in (html for batch in batches for html in batch["html"]):
        page = PageLayout(html.as_py().decode("utf-8-sig", "replace"))
        marks = np.array(page.marks, int)
        indices = np.flatnonzero(
            marks
            == np.where(page.features[:, FEATURES.index("in_body")], CONTENT, FURNITURE)
        )
        features = to_list_array(
            page.features[indices].ravel(), np.full(len(indices), len(FEATURES))
        )
        yield pa.record_batch(
            {
                "features": features,
                "is_content": marks[indices] == CONTENT,
                "place": indices,
            }
        )
