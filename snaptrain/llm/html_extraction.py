"""Extract the main text of web pages, removing boilerplate with a minimum graph cut.

Each text block is a node. A classifier's log odds that the block is content connect it to the
source if positive, or to the sink if negative. Smoothness edges connect adjacent blocks and DOM
siblings, with higher capacity for closer blocks. The minimum cut gives the lowest-cost labelling,
in which an ambiguous block takes the label of its neighbours.
"""

from collections.abc import Iterator
from itertools import compress, pairwise
from operator import mul

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from snaptrain.llm.batches import annotate_rows
from snaptrain.llm.columns import text_or_empty, utf8_of
from snaptrain.llm.html_blocks import Block, decode_page, parse_page
from snaptrain.llm.html_features import Features, extract_block_features
from snaptrain.llm.min_cut import solve_min_cut
from snaptrain.sources.scratch import materialize_with_counts

# Fitted by `fit_block_weights` on 1,820 synthetic pages with varied layouts; a test refits them.
DEFAULT_WEIGHTS = Features(
    constant=-5.0,
    length=-1.3,
    link_share=-7.2,
    ends_sentence=0.9,
    has_prose_tag=0.8,
    has_usual_look=1.6,
    reads_as_notice=-4.0,
    is_label=-10.6,
    heads_no_prose=-9.3,
    in_frame=-9.5,
    in_thread=-10.5,
    in_body=8.9,
)

# Capacities are scaled and rounded to integers to keep the max-flow computation exact.
_CAPACITY_SCALE = 100


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    *,
    weights: Features = DEFAULT_WEIGHTS,
    smoothness: float = 1.0,
) -> DataFrame:
    """Add `text` (one content block per line, in document order) and its length, `n_chars`.

    Whitespace within a block is collapsed to single spaces. `smoothness` is the penalty, in log
    odds, for labelling two sibling blocks differently; on a tie the block is dropped. Null HTML or
    HTML without content yields an empty string. Binary HTML, such as a web archive payload, is
    decoded with `decode_page`. Only `html_col` is read, and duplicate rows are preserved.
    """

    def extract(html: bytes) -> tuple[str, int]:
        text = extract_page_text(decode_page(html), weights, smoothness)
        return text, len(text)

    return annotate_rows(
        pages, "text string, n_chars bigint", extract, utf8_of(html_col)
    )


def extract_page_text(
    html: str, weights: Features = DEFAULT_WEIGHTS, smoothness: float = 1.0
) -> str:
    """Extract the main text of a single page. See `extract_main_text` for details."""
    page = parse_page(html)
    margins = [
        round(_CAPACITY_SCALE * sum(map(mul, weights, features)))
        for features in extract_block_features(page)
    ]
    is_content = solve_min_cut(
        margins, _smoothness_edges(page.blocks, _CAPACITY_SCALE * smoothness)
    )
    return "\n".join(block.text for block in compress(page.blocks, is_content))


def _smoothness_edges(
    blocks: list[Block], strength: float
) -> Iterator[tuple[int, int, int]]:
    """Yield `(i, j, capacity)` edges between adjacent blocks and between consecutive siblings.

    Each edge type gets half of `strength`. For adjacent blocks, it decays with tree distance.
    """
    for index, (block, next_block) in enumerate(pairwise(blocks)):
        yield index, index + 1, round(
            strength / max(block.element.distance(next_block.element), 2)
        )
    last_child = {}
    for index, block in enumerate(blocks):
        if block.element.parent in last_child:
            yield last_child[block.element.parent], index, round(strength / 2)
        last_child[block.element.parent] = index


def fit_block_weights(
    labelled_df: DataFrame,
    html_col: str = "html",
    text_col: str = "text",
    weight_scale: float = 10,
) -> Features:
    """Fit logistic regression weights on all blocks of pages labelled with their main text.

    A block is labelled as content if it matches a line of that text. Nulls are treated as empty,
    and rows are not deduplicated. Returns `DEFAULT_WEIGHTS` unless both classes are present.
    Weights have a Gaussian prior with standard deviation `weight_scale`, so a rare feature gains
    weight once it has enough examples, regardless of dataset size.
    """

    def build_examples(html: bytes, text: str) -> tuple[list]:
        page = parse_page(decode_page(html))
        lines = set(text.split("\n"))
        pairs = zip(extract_block_features(page), page.blocks)
        rows = [
            (list(map(float, features)), float(block.text in lines))
            for features, block in pairs
        ]
        return (rows,)

    schema = "examples array<struct<traits: array<double>, label: double>>"
    examples_df = annotate_rows(
        labelled_df, schema, build_examples, utf8_of(html_col), text_or_empty(text_col)
    )
    class_filters = col("label") == 0, col("label") == 1
    train_df, class_counts = materialize_with_counts(
        examples_df.select(inline("examples")), *class_filters
    )
    if not all(class_counts):
        return DEFAULT_WEIGHTS
    estimator = LogisticRegression(
        regParam=1 / sum(class_counts) / weight_scale**2, standardization=False
    )
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(col("traits")))
    )
    return Features(*model.coefficients.toArray().tolist())._replace(
        constant=model.intercept
    )
