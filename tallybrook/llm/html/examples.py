"""A small synthetic training set of blocks, for use until labelled crawl data is available.

Common page sections are defined and labelled by hand below. The training set contains the blocks
of pages generated from these sections, with full, partial or no semantic markup.
"""

import math
import random
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallybrook.llm.html.blocks import Block, MarkupContext
from tallybrook.llm.html.features import FEATURES, compute_block_features


class _PageSection(NamedTuple):
    name: str
    is_content: bool
    on_share_of_pages: float
    blocks: tuple[int, int]
    words: tuple[int, int]
    link_densities: tuple[float, ...]
    markup: MarkupContext
    beside_paragraphs: float = 0


_BOILERPLATE_CONTEXT = MarkupContext(furniture=1)
_ARTICLE_CONTEXT = MarkupContext(article=True)
_ARTICLE_BOILERPLATE_CONTEXT = MarkupContext(article=True, furniture=1)
_PROSE_LINK_DENSITIES = (0, 0, 0, 0, 0.05, 0.15, 0.3, 0.45)

# Listed in page order. Block counts and words per block are (min, max) ranges. The last value is
# the probability that the section shares a container with the paragraphs.
_PAGE_SECTIONS = (
    _PageSection(
        "cookie notice", False, 0.4, (1, 1), (8, 25), (0, 0.15), _BOILERPLATE_CONTEXT
    ),
    _PageSection(
        "site name",
        False,
        0.5,
        (1, 1),
        (1, 3),
        (0, 1),
        _BOILERPLATE_CONTEXT._replace(headline=True),
    ),
    _PageSection("menu", False, 0.9, (3, 7), (1, 3), (1,), _BOILERPLATE_CONTEXT),
    _PageSection(
        "breadcrumbs", False, 0.3, (1, 1), (3, 9), (0.6, 0.8, 1), _BOILERPLATE_CONTEXT
    ),
    _PageSection(
        "advert", False, 0.4, (1, 1), (2, 14), (0, 1, 1), _BOILERPLATE_CONTEXT
    ),
    _PageSection(
        "headline",
        True,
        0.8,
        (1, 1),
        (1, 14),
        (0,),
        _ARTICLE_CONTEXT._replace(headline=True),
        0.7,
    ),
    _PageSection(
        "opening",
        True,
        0.6,
        (1, 2),
        (15, 200),
        _PROSE_LINK_DENSITIES,
        _ARTICLE_CONTEXT,
        0.9,
    ),
    _PageSection(
        "paragraphs",
        True,
        1.0,
        (1, 8),
        (1, 150),
        _PROSE_LINK_DENSITIES,
        _ARTICLE_CONTEXT,
        1,
    ),
    _PageSection(
        "inset advert",
        False,
        0.3,
        (1, 2),
        (2, 30),
        (0, 1, 1),
        _ARTICLE_BOILERPLATE_CONTEXT,
        0.5,
    ),
    _PageSection(
        "further reading",
        False,
        0.3,
        (1, 4),
        (3, 12),
        (0.7, 0.9, 1, 1),
        _ARTICLE_CONTEXT,
        0.5,
    ),
    _PageSection(
        "ending",
        True,
        0.6,
        (1, 5),
        (12, 200),
        _PROSE_LINK_DENSITIES,
        _ARTICLE_CONTEXT,
        1,
    ),
    _PageSection(
        "share links",
        False,
        0.3,
        (1, 3),
        (1, 4),
        (0.7, 1),
        _ARTICLE_BOILERPLATE_CONTEXT,
        0.5,
    ),
    _PageSection(
        "reader comments",
        False,
        0.5,
        (1, 4),
        (2, 80),
        (0, 0, 0.2, 1),
        _ARTICLE_BOILERPLATE_CONTEXT,
    ),
    _PageSection(
        "comment form",
        False,
        0.2,
        (1, 3),
        (1, 8),
        (0,),
        MarkupContext(article=True, form=True),
    ),
    _PageSection(
        "sidebar", False, 0.5, (2, 6), (2, 14), (0.5, 1, 1, 1), _BOILERPLATE_CONTEXT
    ),
    _PageSection(
        "unmarked blurb", False, 0.4, (1, 2), (4, 40), (0, 0.2), MarkupContext()
    ),
    _PageSection(
        "footer links", False, 0.6, (1, 5), (1, 8), (0.8, 1), _BOILERPLATE_CONTEXT
    ),
    _PageSection(
        "legal line", False, 0.9, (1, 1), (3, 20), (0, 0, 0.3), _BOILERPLATE_CONTEXT
    ),
)


def generate_example_blocks(
    spark: SparkSession, num_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Return :data:`FEATURES` and ``is_content`` for each block of ``num_pages`` synthetic pages."""
    rng, rows = random.Random(seed), []
    for page_index in range(num_pages):
        blocks, labels = zip(
            *_generate_page(rng, page_index % 3 > 0, page_index % 3 > 1), strict=True
        )
        rows += [
            (*row, label)
            for row, label in zip(compute_block_features(blocks), labels, strict=True)
        ]
    return spark.createDataFrame(
        pa.table(list(np.array(rows).T), [*FEATURES, "is_content"])
    )


def _generate_page(
    rng: random.Random, has_boilerplate_markup: bool, has_article_markup: bool
) -> Iterator[tuple[Block, bool]]:
    # Scale boilerplate and content separately: print views have little boilerplate, stubs little text.
    scale_by_label = {
        False: rng.choice((0.1, 0.5, 1, 1)),
        True: rng.choice((0.2, 1, 1)),
    }
    is_flat = rng.random() < 0.1
    for section_id, section in enumerate(_PAGE_SECTIONS, start=1):
        scale = scale_by_label[section.is_content]
        if (
            section.on_share_of_pages < 1
            and rng.random() >= section.on_share_of_pages * scale
        ):
            continue
        context = section.markup._replace(
            article=section.markup.article and has_article_markup,
            furniture=section.markup.furniture if has_boilerplate_markup else 0,
        )
        container = (
            0 if is_flat or rng.random() < section.beside_paragraphs else section_id
        )
        min_words, max_words = section.words
        for _ in range(math.ceil(rng.randint(*section.blocks) * scale)):
            num_words = round(min_words * (max_words / min_words) ** rng.random())
            link_density = rng.choice(section.link_densities)
            yield Block(
                "", num_words, link_density, context, container
            ), section.is_content
