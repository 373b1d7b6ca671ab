"""Extract the main text of an HTML page using its line-block distribution (Chen, 2010).

Markup is stripped so that each text block becomes one line and layout elements leave blank lines.
Text lengths are summed over a sliding window of lines. A text span starts where that sum rises
past a threshold and ends where it drops to zero, and the text of those spans is kept.

Extraction takes two passes. The first uses unweighted lengths to locate the page's main span. The second
weights each line by how its markup relates to that span's, and the weighted sums decide what is kept.
Elements that enclose the main span therefore never penalize it, regardless of their tag or class names.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML elements grouped by layout role.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
AUTO_CLOSING_TAGS = frozenset("a dd dt li option p td th tr".split())
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main menu nav section table".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure hr li ol p pre summary td th tr ul".split()
    )
)
NON_TEXT_TAGS = frozenset("audio button object select svg template video".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())

# Keywords that indicate boilerplate in a class, id or role attribute.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies dialog discussion disqus feedback footer gdpr
    header masthead menu modal nav navbar navigation newsletter notice pagination popup promo reactions related replies
    reply respond responses share sharing sidebar signup social sponsor sponsored subscribe talkback toolbar topbar
    widget""".split()
)
# Class name prefixes that describe an element's state or topic, as in "has-sidebar".
MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())
# Class names that identify content. They downgrade any boilerplate keyword on the same element to a weak signal.
CONTENT_KEYWORDS = frozenset("article content entry main post story".split())

# Main span scoring: the boost for text inside an article, the penalty per weak boilerplate signal, and
# the minimum score, as a multiple of ``surge``, for a span inside an element with a strong signal.
IN_ARTICLE_WEIGHT = 3
BOILERPLATE_HINT_WEIGHT = 0.5
BOILERPLATE_THRESHOLD_FACTOR = 4

# Weights for lines outside the main span's article or, if it has none, outside its container when that also holds the headline.
OUTSIDE_ARTICLE_WEIGHT = 1 / 16
OUTSIDE_HEADLINED_WEIGHT = 1 / 2

MARKUP_PATTERN = re.compile(
    r"""<(?: (/?)([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+)*+) (?:>|\Z)
           | !--(?:-?>|.*?(?:--!?>|\Z)) | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class Mark(NamedTuple):
    """A likely boilerplate element, with counts of the strong (``clearly``) and weak (``hints``) marks enclosing its text."""

    number: int = 0
    outer: "Mark | None" = None
    clearly: int = 0
    hints: int = 0


class ElementContext(NamedTuple):
    """An open element, with the ids of its innermost container and article, and its innermost boilerplate mark."""

    tag: str = ""
    container: int = 0
    article: int = 0
    mark: Mark = Mark()
    headline_mark: Mark | None = None
    hidden: bool = False
    link: bool = False
    headline: bool = False


class Line(NamedTuple):
    """A block's text and its length excluding link text."""

    text: str = ""
    length: int = 0
    context: ElementContext = ElementContext()


def extract_main_text(html: Column | str, window: int = 3, surge: int = 80) -> Column:
    """Extract a page's main content as one line of plain text, removing boilerplate such as menus, adverts and comments.

    ``surge`` is the number of characters within ``window`` lines needed to start a span of main text.
    Every such span is kept, however short relative to the others, as are blocks in the same article or
    container as the main span. Character references are decoded, whitespace is collapsed to single
    spaces and blocks are joined in document order. Pages are never truncated, and unclosed and
    unmatched tags are tolerated. A page that is null or has no main text returns an empty string.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_page_text(page.as_py() or "", window, surge) for page in pages],
            pa.string(),
        )

    return F.arrow_udf(extract, "string")(html)


def _extract_page_text(html: str, window: int, surge: int) -> str:
    lines = list(_extract_lines(html.removeprefix("\N{BYTE ORDER MARK}")))
    if (main_context := _find_main_context(lines, window, surge)) is None:
        return ""
    ancestor_mark_ids, mark = set(), main_context.mark
    while mark:
        ancestor_mark_ids.add(mark.number)
        mark = mark.outer
    has_headline = any(
        line.context.headline and line.context.container == main_context.container
        for line in lines
    )
    outside_weight = (
        OUTSIDE_ARTICLE_WEIGHT
        if main_context.article
        else OUTSIDE_HEADLINED_WEIGHT if has_headline and main_context.container else 1
    )

    def is_in_main(context: ElementContext) -> bool:
        return (
            context.article == main_context.article
            if main_context.article
            else context.container == main_context.container
        )

    def context_weight(context: ElementContext) -> float:
        return (
            0
            if context.mark.number not in ancestor_mark_ids
            else 1 if is_in_main(context) else outside_weight
        )

    def line_weight(line: Line) -> float:
        return line.length and context_weight(line.context) * (
            line.length + surge * is_in_main(line.context)
        )

    lines = _pad_region_boundaries(
        lines, lambda context: (context_weight(context), context.article), window
    )
    spans = dense_stretches(list(map(line_weight, lines)), window, surge)
    return " ".join(
        line.text for start, end in spans for line in lines[start:end] if line.text
    )


def _find_main_context(
    lines: list[Line], window: int, surge: int
) -> ElementContext | None:
    """Return the context of the longest line in the highest-scoring span, or None if no span qualifies.

    A span with a strong boilerplate signal must be long, and is chosen only if no span without one reaches ``surge`` or is in an article.
    """
    lines, best_priority, main_context = (
        _pad_region_boundaries(
            lines, lambda context: (context.mark.number, context.article), window
        ),
        (),
        None,
    )
    lengths = [line.length for line in lines]
    for start, end in dense_stretches(lengths, window, 1):
        context = max(lines[start:end], key=lambda line: line.length).context
        score = (
            sum(lengths[start:end])
            * (IN_ARTICLE_WEIGHT if context.article else 1)
            * BOILERPLATE_HINT_WEIGHT**context.mark.hints
        )
        if context.mark.clearly:
            priority = (
                (1, -context.mark.clearly, score)
                if score >= BOILERPLATE_THRESHOLD_FACTOR * surge
                else ()
            )
        else:
            priority = (2 if context.article or score >= surge else 0, 0, score)
        if priority > best_priority:
            best_priority, main_context = priority, context
    return main_context


def _pad_region_boundaries(
    lines: list[Line], region_key: Callable[[ElementContext], object], window: int
) -> list[Line]:
    """Insert ``window`` blank lines wherever the region changes, so that the sliding sum drops to zero between regions."""
    padded, previous_region = [], None
    for line in lines:
        if line.text and (region := region_key(line.context)) != previous_region:
            padded += [Line()] * window
            previous_region = region
        padded.append(line)
    return padded


def dense_stretches(
    weights: list[float], window: int, surge: int
) -> Iterator[tuple[int, int]]:
    """Yield the line range of each run of positive sliding sums that reaches ``surge``, or the maximum sum if that is lower."""
    window_sums = [
        sum(weights[max(end - window, 0) : end])
        for end in range(1, len(weights) + window)
    ]
    threshold = min(surge, max(window_sums, default=0))
    for has_text, run in groupby(range(len(window_sums)), lambda i: window_sums[i] > 0):
        run = list(run)
        if has_text and max(window_sums[run[0] : run[-1] + 1]) >= threshold:
            yield run[0], run[-1] + 2 - window


def _tokenize_html(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(text, tag, is_closing, attributes)`` for each text segment and the tag after it, ending with a closing body tag."""
    position = 0
    while match := MARKUP_PATTERN.search(html, position):
        slash, tag, attributes = (group.lower() for group in match.groups(""))
        yield html[position : match.start()], "" if tag in RAW_TEXT_TAGS else tag, bool(
            slash
        ), attributes
        position = match.end()
        if tag in RAW_TEXT_TAGS and not slash and not attributes.endswith("/"):
            position = (
                re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
                .search(html, position)
                .end()
            )
    yield html[position:], "body", True, ""


def _extract_lines(html: str) -> Iterator[Line]:
    """Strip the markup, yielding one line per text block and a blank line at each container boundary."""
    stack, open_tags = [ElementContext()], Counter()
    parts, non_link_length = [], 0
    for number, (text, tag, is_closing, attributes) in enumerate(
        _tokenize_html(html), 1
    ):
        context = stack[-1]
        if text and not context.hidden:
            parts.append(unescape(OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text)))
            non_link_length += 0 if context.link else len(parts[-1].strip())
        if tag == "br":
            parts.append(" ")

        ends_paragraph = tag in BLOCK_TAGS and not is_closing and open_tags["p"]
        tag_to_close = (
            "p"
            if ends_paragraph
            else (
                tag
                if is_closing or (tag == context.tag and tag in AUTO_CLOSING_TAGS)
                else None
            )
        )
        target_open_count = open_tags[tag_to_close] - 1
        while 0 <= target_open_count < open_tags[tag_to_close]:
            open_tags[stack.pop().tag] -= 1
        if (
            tag
            and not is_closing
            and tag not in VOID_TAGS
            and (tag == "a" or not attributes.endswith("/"))
        ):
            stack.append(_build_child_context(stack[-1], tag, attributes, number))
            open_tags[tag] += 1

        if tag in BLOCK_TAGS or stack[-1].mark is not context.mark:
            if block := " ".join("".join(parts).split()):
                yield Line(
                    block,
                    (
                        min(non_link_length, len(block))
                        if 4 * non_link_length >= len(block)
                        else 0
                    ),
                    context,
                )
            parts, non_link_length = [], 0
        if tag in CONTAINER_TAGS:
            yield Line()


def _build_child_context(
    parent: ElementContext, tag: str, attributes: str, number: int
) -> ElementContext:
    attrs = {
        name: "".join(value) for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_main = tag == "main" or attrs.get("role") == "main"
    is_article = (
        is_main
        or tag == "article"
        or (attrs.get("itemprop") == "articlebody" and not parent.article)
    )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    strong_signals, weak_signals = _find_boilerplate_signals(tag, attrs)

    # Within an article's own header, only the headline counts as main text.
    mark = parent.mark
    headline_mark = parent.headline_mark
    if strong_signals or weak_signals:
        headline_mark = (
            (headline_mark or mark)
            if parent.article and strong_signals | weak_signals == {"header"}
            else None
        )
        mark = Mark(
            number,
            mark,
            mark.clearly + bool(strong_signals),
            mark.hints + (not strong_signals),
        )
    elif tag in HEADING_TAGS and headline_mark:
        mark = headline_mark
    return ElementContext(
        tag,
        number if tag in CONTAINER_TAGS else parent.container,
        number if is_article else parent.article,
        mark,
        headline_mark,
        parent.hidden or tag in NON_TEXT_TAGS or bool(is_hidden),
        parent.link
        or (
            tag == "a"
            and "href" in attrs
            and not (parent.article and parent.tag in HEADING_TAGS)
        ),
        parent.headline or tag == "h1",
    )


def _find_boilerplate_signals(
    tag: str, attrs: dict[str, str]
) -> tuple[set[str], set[str]]:
    """Return an element's strong and weak boilerplate signals. A keyword in the middle of a longer name, for example, is weak."""
    strong_signals = {tag} & BOILERPLATE_TAGS
    weak_signals = {tag} & {"form"}
    if attrs and tag not in ("html", "body", "main") and tag not in HEADING_TAGS:
        names = " ".join(
            attrs.get(attribute, "") for attribute in ("class", "id", "role")
        ).split()
        for words in (re.split(r"[^a-z]+", name) for name in names):
            if words[0] not in MODIFIER_KEYWORDS:
                weak_signals |= BOILERPLATE_KEYWORDS.intersection(words)
                if CONTENT_KEYWORDS.isdisjoint(names):
                    strong_signals |= BOILERPLATE_KEYWORDS & {words[0], words[-1]}
    return strong_signals, weak_signals
