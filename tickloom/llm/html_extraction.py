"""Extract the main text of web pages.

Each page is flattened into text blocks. A decision tree, trained on a small labelled set, classifies each block
by its own and its neighbours' word counts and link densities (Kohlschütter, Fankhauser and Nejdl,
"Boilerplate detection using shallow text features", WSDM 2010). It also uses a few markup features, without
which a long user comment would be indistinguishable from the article. Extraction requires no shuffle.

To train the tree on the layouts of your own crawl, label some rows from :func:`extract_text_blocks` and pass them
to :func:`fit_block_tree`.
"""

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import length, xxhash64

from tickloom.llm.arrays import lengths_to_offsets, lengths_to_segment_ids, ranges
from tickloom.llm.decision_tree import DecisionTree
from tickloom.llm.html_examples import generate_example_blocks
from tickloom.llm.html_features import FEATURES, page_blocks
from tickloom.llm.texts import Columns, map_batches, map_texts
from tickloom.sources.tables import create_literal_df

_FEATURE_FIELDS = ", ".join(f"{name} double" for name in FEATURES)


def extract_main_text(pages: DataFrame, tree: DecisionTree) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` (the :func:`main_text` of ``html``) and ``n_chars`` (its code point count).

    Every input row is preserved, including duplicates and rows with a null id or URL. Other columns are ignored.
    """
    extracted = pages.select("page_id", "url", main_text("html", tree).alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def main_text(html: Column | str, tree: DecisionTree) -> Column:
    """Return the predicted content blocks in page order, one per line, or "" if the page is null or has none."""

    def extract(pages: pa.Array) -> Columns:
        texts, features = _flatten_page_blocks(pages)
        predictions = np.split(
            tree.predict(features),
            lengths_to_offsets([len(blocks) for blocks in texts])[1:-1],
        )
        return {
            "text": [
                "\n".join(compress(blocks, mask))
                for blocks, mask in zip(texts, predictions, strict=True)
            ]
        }

    return map_texts(html, extract, "text string")["text"]


def extract_text_blocks(pages: DataFrame) -> DataFrame:
    """Return one row per text block, with ``page_id``, zero-based ``position``, ``text`` and the ``FEATURES``."""

    def flatten(batch: pa.RecordBatch) -> Columns:
        texts, features = _flatten_page_blocks(batch["html"])
        counts = [len(blocks) for blocks in texts]
        return {
            "page_id": batch["page_id"].take(lengths_to_segment_ids(counts)),
            "position": ranges(0, counts),
            "text": [text for blocks in texts for text in blocks],
            **dict(zip(FEATURES, features.T, strict=True)),
        }

    schema = f"page_id bigint, position bigint, text string, {_FEATURE_FIELDS}"
    return map_batches(pages.select("page_id", "html"), flatten, schema)


def fit_block_tree(
    labelled_blocks: DataFrame, max_examples: int = 100_000
) -> DecisionTree:
    """Train a block classifier on the ``FEATURES`` columns and a boolean ``content`` label.

    Rows containing nulls are dropped. If more than ``max_examples`` remain, those with the smallest hashes are used.
    With no training rows, the tree classifies every block as content.
    """
    examples = labelled_blocks.select(*FEATURES, "content").dropna()
    sample = examples.orderBy(xxhash64(*examples.columns)).limit(max_examples).toArrow()
    features = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return DecisionTree.fit(features, sample["content"].to_numpy())


def load_default_labelled_blocks(spark: SparkSession) -> DataFrame:
    """Return the built-in training set of labelled blocks from common page layouts."""
    return create_literal_df(
        spark, generate_example_blocks(), f"{_FEATURE_FIELDS}, content boolean"
    )


def _flatten_page_blocks(pages: pa.Array) -> tuple[tuple[list[str], ...], np.ndarray]:
    decoded = (
        page.decode(errors="replace")
        for page in pages.cast(pa.binary()).fill_null(b"").to_pylist()
    )
    texts, features = zip(*map(page_blocks, decoded), strict=True)
    return texts, np.concatenate(features)
