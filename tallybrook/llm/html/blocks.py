"""Parse HTML into a flat list of text blocks in a single pass, tolerating malformed input."""

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closing>/?)(?P<name>[a-zA-Z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integers with thousands of digits. Nine digits already exceed the Unicode range.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{10})0*([0-9]{1,9})[0-9]*")

# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
# Elements that render controls, media or nothing.
_HIDDEN_ELEMENTS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Elements that have no content.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose start and end tags terminate the current text block.
_BLOCK_ELEMENTS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Block elements that divide a page into sections.
_CONTAINER_ELEMENTS = frozenset(
    "article aside body div footer form header main nav section td".split()
)
# Elements and class/id/role keywords that indicate boilerplate.
_BOILERPLATE_ELEMENTS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    discussion foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Elements and class/id/role keywords that indicate an article.
_ARTICLE_ELEMENTS = frozenset("article main".split())
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Class names with these prefixes describe the page rather than the element itself.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-", "without-")


class MarkupContext(NamedTuple):
    """The context that a text fragment inherits from its ancestor elements.

    ``furniture`` counts the ancestors marked as boilerplate; ``around_article`` counts how many of
    those enclose the entire ``article`` containing the text.
    """

    article: bool = False
    furniture: int = 0
    around_article: int = 0
    form: bool = False
    headline: bool = False
    link: bool = False
    unshown: bool = False


class Block(NamedTuple):
    """Text between two block-level tags, with whitespace collapsed and HTML entities decoded.

    Blocks in the same page section share a ``container`` ID.
    """

    text: str
    words: int
    link_density: float
    setting: MarkupContext
    container: int


def extract_text_blocks(page: str) -> list[Block]:
    """Return the blocks of ``page`` that contain visible text, in document order."""
    parser, position = _BlockParser(), 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position = markup.end()
        closing, name, attributes = markup.groups()
        if name is None:
            continue
        name = name.lower()
        if closing:
            parser.close(name)
        elif name not in _RAW_TEXT_END_PATTERNS:
            parser.open(name, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[name].search(page, position).start()
    parser.add_text(page[position:])
    return parser.finish()


class _Element(NamedTuple):
    name: str
    innermost_block: str
    setting: MarkupContext
    container: int


class _BlockParser:
    """Tracks the stack of open elements and infers commonly omitted end tags."""

    def __init__(self) -> None:
        self._blocks: list[tuple[Block, bool]] = []
        self._container_around = [0]
        self._open = [_Element("", "", MarkupContext(), 0)]
        self._open_count: Counter[str] = Counter()
        self._pieces: list[tuple[str, MarkupContext]] = []

    def add_text(self, text: str) -> None:
        context = self._open[-1].setting
        if not context.unshown:
            if "&" in text:
                text = html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
            self._pieces.append((text, context))

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_ELEMENTS:
            self._end_block()
            if name != "br":
                self.close("p")
        if name == "a" or name == self._open[-1].innermost_block in (
            "dd",
            "dt",
            "li",
            "td",
            "th",
        ):
            self.close(name)
        if name in _VOID_ELEMENTS or (
            name in _HIDDEN_ELEMENTS and attributes.endswith("/")
        ):
            return
        parent = self._open[-1]
        innermost = name if name in _BLOCK_ELEMENTS else parent.innermost_block
        container = parent.container
        if name in _CONTAINER_ELEMENTS:
            container = len(self._container_around)
            self._container_around.append(parent.container)
        context = _derive_context(parent.setting, name, attributes)
        self._open.append(_Element(name, innermost, context, container))
        self._open_count[name] += 1

    def close(self, name: str) -> None:
        if name in _BLOCK_ELEMENTS:
            self._end_block()
        remaining = self._open_count[name] - 1
        while self._open_count[name] > remaining >= 0:
            self._open_count[self._open.pop().name] -= 1

    def finish(self) -> list[Block]:
        """Return all blocks, treating a container with only one unwrapped block as a paragraph."""
        self._end_block()
        block_counts = Counter(block.container for block, _ in self._blocks)
        return [
            (
                block._replace(container=self._container_around[block.container])
                if is_unwrapped and block_counts[block.container] == 1
                else block
            )
            for block, is_unwrapped in self._blocks
        ]

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if fragments and (words := "".join(text for text, _ in fragments).split()):
            lengths = [len(text.strip()) for text, _ in fragments]
            link_chars = sum(
                length
                for length, (_, ctx) in zip(lengths, fragments, strict=True)
                if ctx.link
            )
            _, context = fragments[lengths.index(max(lengths))]
            _, innermost, _, container = self._open[-1]
            block = Block(
                " ".join(words),
                len(words),
                link_chars / sum(lengths),
                context,
                container,
            )
            self._blocks.append((block, innermost in _CONTAINER_ELEMENTS))


@lru_cache(maxsize=512)
def _derive_context(outer: MarkupContext, name: str, attributes: str) -> MarkupContext:
    attrs = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    keywords = set()
    if name not in ("html", "body"):
        tokens = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
        semantic_names = " ".join(
            token for token in tokens if not token.startswith(_MODIFIER_PREFIXES)
        )
        keywords = {part.lower() for part in _NAME_PART.findall(semantic_names)}
    is_boilerplate = name in _BOILERPLATE_ELEMENTS or not keywords.isdisjoint(
        _BOILERPLATE_WORDS
    )
    boilerplate_depth = is_boilerplate + (0 if name == "main" else outer.furniture)
    is_article = name in _ARTICLE_ELEMENTS or not (
        is_boilerplate or keywords.isdisjoint(_ARTICLE_WORDS)
    )
    in_same_article = outer.article and name not in _ARTICLE_ELEMENTS
    is_hidden = "hidden" in attrs or bool(
        _INVISIBLE_STYLE.search(attrs.get("style", ""))
    )
    return MarkupContext(
        article=outer.article or is_article,
        furniture=boilerplate_depth,
        around_article=outer.around_article if in_same_article else boilerplate_depth,
        # Some frameworks wrap a whole page in one form.
        form=name == "form" or (outer.form and not is_article),
        headline=outer.headline or name == "h1",
        link=outer.link or (name == "a" and "href" in attrs),
        unshown=outer.unshown
        or name in _HIDDEN_ELEMENTS
        or (is_hidden and name not in ("html", "body")),
    )
