"""Extract the main text of web pages using shallow features of their text blocks.

Each page is parsed into blocks. A decision tree classifies each by its own and its neighbours' word
count and link density (Kohlschütter, Fankhauser and Nejdl, "Boilerplate Detection Using Shallow
Text Features", 2010) and by the surrounding markup. Pages are processed without a shuffle.
"""

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from tallybrook.llm.core.documents import sanitize_text
from tallybrook.llm.core.ragged import Ragged, lengths_to_offsets, build_struct_lists
from tallybrook.llm.core.tasks import Columns, map_chunks
from tallybrook.llm.html.blocks import extract_text_blocks
from tallybrook.llm.html.features import FEATURES, compute_block_features
from tallybrook.llm.html.tree import Tree, classify


def extract_text(
    pages: DataFrame, tree: Tree, carry: tuple[str, ...] = ("page_id", "url")
) -> DataFrame:
    """Return the ``carry`` columns, main ``text`` and ``n_chars`` of each row, keeping duplicates.

    The text consists of all content blocks in ``html`` in document order, one per line. It is empty
    if there are none, as for a null or empty page. Malformed HTML is parsed on a best-effort basis.
    """

    def extract_chunk_text(chunk: pa.RecordBatch) -> Columns:
        texts, features = _parse_pages(chunk["html"])
        is_content = Ragged(classify(tree, features), texts.offsets)
        articles = [
            "\n".join(compress(texts[i], is_content[i])) for i in range(len(texts))
        ]
        return {"text": articles, "n_chars": list(map(len, articles))}

    html_df = pages.select(*carry, sanitize_text("html"))
    return map_chunks(
        html_df, extract_chunk_text, "text string, n_chars bigint", source="html"
    )


def extract_block_features(
    pages: DataFrame, carry: tuple[str, ...] = ("page_id",)
) -> DataFrame:
    """Return one row per block with its ``position``, ``text`` and features, for labelling."""

    def extract_chunk_features(chunk: pa.RecordBatch) -> Columns:
        texts, features = _parse_pages(chunk["html"])
        columns = dict(zip(FEATURES, features.T, strict=True))
        return {
            "blocks": build_struct_lists(texts.offsets, text=texts.values, **columns)
        }

    fields = ", ".join(f"{name}: double" for name in FEATURES)
    html_df = pages.select(*carry, sanitize_text("html"))
    parsed_df = map_chunks(
        html_df,
        extract_chunk_features,
        f"blocks array<struct<text: string, {fields}>>",
        "html",
    )
    blocks_df = parsed_df.select(
        *carry, posexplode("blocks").alias("position", "block")
    )
    return blocks_df.select(*carry, "position", "block.*")


def _parse_pages(html_column: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the block texts grouped by page and a feature matrix with one row per block."""
    pages = [extract_text_blocks(page) for page in html_column.to_pylist()]
    texts = np.array([block.text for blocks in pages for block in blocks], object)
    features = np.array(
        [row for blocks in pages for row in compute_block_features(blocks)], float
    )
    offsets = lengths_to_offsets(np.array([len(blocks) for blocks in pages]))
    return Ragged(texts, offsets), features.reshape(-1, len(FEATURES))
