"""Extract the main text of web pages by classifying flat text blocks with a decision tree.

Articles consist of consecutive long blocks with few links, while menus and footers are short and link-heavy
(Kohlschütter, Fankhauser and Nejdl, "Boilerplate Detection using Shallow Text Features"). The features are the word
count and link density of a block and both its neighbours, plus hints from the markup. Python only splits pages into
blocks. Spark derives the features, applies the tree and concatenates the text, without a shuffle.
"""

import csv
from collections.abc import Iterator
from importlib.resources import files
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    expr,
    get,
    inline,
    length,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pricetrail.llm.batches import slice_batches_by_bytes
from pricetrail.llm.decision_tree import Tree, fit_tree, predict_with_tree
from pricetrail.llm.frames import once, text_or_empty
from pricetrail.llm.html_blocks import split_blocks
from pricetrail.shipping import ship_library

_BLOCK_FEATURES = ["furniture", "placement", "link_density", "words", "heading"]
_NEIGHBOUR_OFFSETS = {"next": 1, "previous": -1}
_NEIGHBOUR_FEATURES = {
    f"{side}_{name}": (offset, name)
    for side, offset in _NEIGHBOUR_OFFSETS.items()
    for name in ("link_density", "words")
}
FEATURES = [*_BLOCK_FEATURES, *_NEIGHBOUR_FEATURES]

_BLOCKS_SCHEMA = "array<struct<text: string, words: int, link_density: double, heading: int, furniture: int, placement: int>>"
_SLICE_BYTES = 4 << 20


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Extract the main text from each row's ``html`` and return ``page_id``, ``url``, ``text`` and ``n_chars``.

    Blocks are concatenated in page order, separated by a blank line. The text is empty if the HTML is null, empty or
    all boilerplate. Pages are never truncated, and malformed markup is parsed on a best-effort basis. Each input row
    produces one output row, even if its id or URL is null or duplicated; other columns are ignored. ``tree`` defaults
    to a tree trained on :func:`labelled_blocks`.
    """
    tree = (
        train_block_tree(labelled_blocks(pages.sparkSession)) if tree is None else tree
    )
    main_blocks = F.filter(
        "blocks",
        lambda block, index: predict_with_tree(
            tree, _build_feature_columns(block, index)
        ),
    )
    texts = _with_blocks(pages).select(
        "page_id", "url", once(array_join(main_blocks["text"], "\n\n")).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def extract_block_features(pages: DataFrame) -> DataFrame:
    """Return one row per block with ``page_id``, ``place``, ``text`` and ``FEATURES``, to be labelled for training."""
    return _explode_blocks(_with_blocks(pages), "text")


def labelled_blocks(spark: SparkSession) -> DataFrame:
    """Load the bundled training set: blocks from synthetic pages in common layouts, labelled with ``is_main``."""
    rows = csv.DictReader(
        files(__package__).joinpath("labelled_blocks.csv").read_text().splitlines()
    )
    pages = [
        (
            page_id,
            [
                (row["is_main"] == "1", *(float(row[name]) for name in _BLOCK_FEATURES))
                for row in blocks
            ],
        )
        for page_id, blocks in groupby(rows, lambda row: row["page"])
    ]
    block_schema = f"struct<is_main: boolean, {', '.join(f'{name}: double' for name in _BLOCK_FEATURES)}>"
    page_ids, blocks = zip(*pages)
    table = pa.table(
        {
            "page_id": page_ids,
            "blocks": pa.array(blocks, _ddl_to_arrow_type(f"array<{block_schema}>")),
        }
    )
    return _explode_blocks(spark.createDataFrame(table), "is_main")


def train_block_tree(
    labelled: DataFrame, max_depth: int = 8, max_rows: int = 100_000
) -> Tree:
    """Fit a tree predicting ``is_main`` from ``FEATURES`` on up to ``max_rows`` complete rows, sampled by hash."""
    complete_rows = labelled.select(*FEATURES, "is_main").dropna()
    training_data = np.array(
        complete_rows.orderBy(xxhash64(*complete_rows.columns))
        .limit(max_rows)
        .collect(),
        float,
    )
    if not training_data.size:
        raise ValueError("There are no labelled blocks to learn from.")
    return fit_tree(FEATURES, training_data[:, :-1], training_data[:, -1], max_depth)


def _with_blocks(pages: DataFrame) -> DataFrame:
    blocks_type = _ddl_to_arrow_type(_BLOCKS_SCHEMA)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "html", _SLICE_BYTES):
            blocks = pa.array(
                [split_blocks(page) for page in batch["html"].to_pylist()], blocks_type
            )
            yield batch.drop_columns("html").append_column("blocks", blocks)

    ship_library(pages.sparkSession)
    html = make_valid_utf8(text_or_empty("html")).alias("html")
    prepared_pages = pages.select(
        expr("bigint(page_id) as page_id"), expr("string(url) as url"), html
    )
    return prepared_pages.mapInArrow(
        parse_batches, f"page_id long, url string, blocks {_BLOCKS_SCHEMA}"
    )


def _build_feature_columns(block: Column, index: Column) -> dict[str, Column]:
    """Build the feature columns for a block and its neighbours. Features of missing neighbours default to 0."""
    neighbour_features = {
        feature: get("blocks", index + offset)[name]
        for feature, (offset, name) in _NEIGHBOUR_FEATURES.items()
    }
    return {name: block[name] for name in _BLOCK_FEATURES} | {
        name: coalesce(value, lit(0)) for name, value in neighbour_features.items()
    }


def _explode_blocks(pages: DataFrame, extra_field: str) -> DataFrame:
    def build_feature_struct(block: Column, index: Column) -> Column:
        fields = {
            "place": index,
            extra_field: block[extra_field],
            **_build_feature_columns(block, index),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    return pages.select("page_id", inline(transform("blocks", build_feature_struct)))


def _ddl_to_arrow_type(ddl: str) -> pa.DataType:
    return to_arrow_type(DataType.fromDDL(ddl))
