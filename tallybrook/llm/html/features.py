"""Feature extraction for the text block classifier."""

from collections import Counter
from collections.abc import Iterator, Sequence
from enum import IntEnum

from tallybrook.llm.html.blocks import Block, MarkupContext

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "container_fullness",
    "is_headline",
    "claim",
)

_PADDING_BLOCK = Block("", 0, 0.0, MarkupContext(), 0)


class MarkupHint(IntEnum):
    """A block's role according to the markup, ordered from least to most likely to be content.

    Word counts and link densities alone cannot distinguish a reader comment or a one-line advert
    from a paragraph. Semantic markup can, on pages that have it.
    """

    IN_FURNITURE = 0
    OUTSIDE_ARTICLE = 1
    NONE = 2
    OUTSIDE_FURNITURE = 3
    IN_ARTICLE = 4


def compute_block_features(blocks: Sequence[Block]) -> Iterator[tuple[float, ...]]:
    """Yield the :data:`FEATURES` of each block in a page.

    ``container_fullness`` is the unlinked word count of the block's container divided by the
    largest such count on the page. Blocks marked as boilerplate are excluded from the counts.
    """
    hints = _infer_markup_hints(blocks)
    words_by_container = Counter()
    for block, hint in zip(blocks, hints, strict=True):
        if hint is not MarkupHint.IN_FURNITURE:
            words_by_container[block.container] += _count_unlinked_words(block)
    max_container_words = max([1, *words_by_container.values()])
    padded = [_PADDING_BLOCK, *blocks, _PADDING_BLOCK]
    for i, hint in enumerate(hints):
        previous_block, block, next_block = padded[i : i + 3]
        yield (
            block.words,
            block.link_density,
            previous_block.words,
            previous_block.link_density,
            next_block.words,
            next_block.link_density,
            words_by_container[block.container] / max_container_words,
            block.setting.headline,
            hint,
        )


def _infer_markup_hints(blocks: Sequence[Block]) -> list[MarkupHint]:
    num_wrappers = _count_layout_wrappers(blocks)
    explicit_hints = [
        _explicit_markup_hint(block.setting, num_wrappers) for block in blocks
    ]
    default_hint = MarkupHint.NONE
    if MarkupHint.IN_ARTICLE in explicit_hints:
        default_hint = MarkupHint.OUTSIDE_ARTICLE
    elif MarkupHint.IN_FURNITURE in explicit_hints:
        default_hint = MarkupHint.OUTSIDE_FURNITURE
    return [
        default_hint if hint is MarkupHint.NONE else hint for hint in explicit_hints
    ]


def _explicit_markup_hint(context: MarkupContext, num_wrappers: int) -> MarkupHint:
    if context.article and context.around_article in (0, num_wrappers):
        is_nested_boilerplate = (
            context.furniture > context.around_article or context.form
        )
        # Exempt the headline, which is often wrapped in its own header element.
        return (
            MarkupHint.IN_FURNITURE
            if is_nested_boilerplate and not context.headline
            else MarkupHint.IN_ARTICLE
        )
    return (
        MarkupHint.IN_FURNITURE
        if context.furniture or context.form
        else MarkupHint.NONE
    )


def _count_layout_wrappers(blocks: Sequence[Block]) -> int:
    """Count the article's ancestors falsely marked as boilerplate, such as ``sidebar-layout``.

    An article nested in boilerplate is accepted if it has a headline and more text than lies outside.
    """
    depths, words_by_depth = {0}, Counter()
    for block in blocks:
        context = block.setting
        if context.article and context.headline:
            depths.add(context.around_article)
        elif context.furniture == (context.around_article if context.article else 0):
            words_by_depth[context.furniture] += _count_unlinked_words(block)
    return max(sorted(depths), key=words_by_depth.__getitem__)


def _count_unlinked_words(block: Block) -> float:
    return block.words * (1 - block.link_density)
