"""Per-block features for a linear classifier that separates article content from boilerplate."""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from math import inf
from operator import mul
from typing import NamedTuple

from snaptrain.llm.html_blocks import HEADINGS, Block, Element, Page

# Tags, and keywords in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense adslot advert alert aside banner breadcrumb comment complementary consent"
    " contentinfo cookie copyright dialog discussion disqus feedback foot footer gdpr header legal"
    " login masthead menu modal nav navbar navigation newsletter notice pager pagination popup"
    " promo promotion recommended related replies reply respond responses share sharing side"
    " sidebar signup social sponsor subscribe toolbar topbar trending widget".split()
)
# Boilerplate keywords that also match as substrings, as in `usercomments`.
_BOILERPLATE_STEM = re.compile(
    r"advert|breadcrumb|comment(?!ary|ed)|cookie|footer|menu|sidebar|sponsor"
)
_ARTICLE_WORDS = frozenset("article content entry post story".split())
_PROSE_TAGS = HEADINGS | {"blockquote", "p", "pre"}
_TEXT_PART_TAGS = HEADINGS | {
    "caption",
    "dd",
    "dt",
    "figcaption",
    "li",
    "pre",
    "td",
    "th",
}
# Common notice phrases, followed by heading and label patterns that must match an entire block.
_NOTICE = re.compile(
    r"©|all rights reserved|cookies|newsletter|privacy policy|terms of (use|service)"
    r"|subscribe|sign (in|up)|log in",
    re.IGNORECASE,
)
_COMMENT_HEADING = re.compile(
    r"((\d+ |reader )?(comments?|kommentare|commentaires|comentarios)|leave a (comment|reply)"
    r"|related (articles|posts|stories))[\W\d]*",
    re.IGNORECASE,
)
_LABEL = re.compile(
    r"(advertisement|sponsored|anzeige|werbung|publicité|publicidad|share( this)?|read more|reply)"
    rf"\W*|{_COMMENT_HEADING.pattern}",
    re.IGNORECASE,
)
# Modifier and taxonomy classes, which describe an element's contents or topic, not its role.
_QUALIFIER = re.compile(
    r"(?<![a-z])(has|with|without|no|tag|category)[-_]\S+", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPEAKER = re.compile(r"\S{1,30}( \S{1,30}){0,2}: ")
_SENTENCE_ENDS = tuple('.!?…:"”»)。！？')

_PARAGRAPH_CHARS = 200
_BYLINE_CHARS = 60
_BLOCKS_PER_POST = 6
_MENU_BLOCKS = 3
_SCORE_WEIGHT_BY_LEVEL = (1, 0.5, 0.25)
_TITLE_BONUS = 3
_LEAD_BONUS = 2
_NAME_BONUS = 1.5


class Features(NamedTuple):
    """A block's feature values, each in [0, 1], or the classifier's log-odds weight for each."""

    constant: float
    length: float
    link_share: float
    ends_sentence: float
    has_prose_tag: float
    has_usual_look: float
    reads_as_notice: float
    is_label: float
    heads_no_prose: float
    in_frame: float
    in_thread: float
    in_body: float


def extract_block_features(page: Page) -> list[Features]:
    """Compute the features of each block in `page`."""
    page = _unlink_titles(page)
    boilerplate_mask = _coverage_mask(page, _find_boilerplate(page))
    thread_mask = _coverage_mask(page, _find_comments_and_teasers(page))
    prose_chars = [
        0 if in_boilerplate or in_thread else _count_non_link_chars(block)
        for block, in_boilerplate, in_thread in zip(
            page.blocks, boilerplate_mask, thread_mask
        )
    ]
    body = _find_article_body(page, prose_chars)
    boilerplate_headings = _find_boilerplate_headings(page, prose_chars)
    chars_by_style = Counter()
    for index in body:
        if (element := page.blocks[index].element).tag not in HEADINGS:
            chars_by_style[element.tag, element.style_class] += prose_chars[index]
    dominant_style = max(chars_by_style, key=chars_by_style.get, default=None)
    return [
        Features(
            constant=1,
            length=min(len(text) / _PARAGRAPH_CHARS, 1),
            link_share=link_share**2,
            ends_sentence=text.endswith(_SENTENCE_ENDS),
            has_prose_tag=element.tag in _PROSE_TAGS,
            has_usual_look=index in body
            and (element.tag, element.style_class) == dominant_style,
            reads_as_notice=len(text) < _PARAGRAPH_CHARS
            and _NOTICE.search(text) is not None,
            is_label=_LABEL.fullmatch(text) is not None,
            heads_no_prose=index in boilerplate_headings,
            in_frame=boilerplate_mask[index],
            in_thread=thread_mask[index],
            in_body=index in body,
        )
        for index, (text, element, link_share) in enumerate(page.blocks)
    ]


def _unlink_titles(page: Page) -> Page:
    """Zero the link density of an `h1` followed by link-free text, as titles often self-link."""
    blocks = [
        (
            block._replace(link_share=0)
            if block.element.tag == "h1" and not next_block.link_share
            else block
        )
        for block, next_block in pairwise(page.blocks)
    ]
    return page._replace(blocks=blocks + page.blocks[-1:])


def _count_non_link_chars(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _is_running_text(block: Block) -> bool:
    """Return whether a block contains prose rather than just links and separators."""
    is_sentence = block.link_share < 0.9 and block.text.endswith(_SENTENCE_ENDS)
    return (
        block.link_share <= 0.5
        or is_sentence
        or _count_non_link_chars(block) > _BYLINE_CHARS
    )


def _extract_name_words(element: Element) -> set[str]:
    if not element.names:
        return set()
    names = _QUALIFIER.sub("", element.names)
    return {
        *map(str.lower, _NAME_WORD.findall(names)),
        *_BOILERPLATE_STEM.findall(names.lower()),
    }


def _coverage_mask(page: Page, elements: list[Element]) -> list[bool]:
    """Return a mask of the blocks that are inside any of `elements`."""
    deltas = [0] * (len(page.blocks) + 1)
    for element in elements:
        deltas[element.start] += 1
        deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(deltas[:-1])]


def _any_in_range(sorted_indices: list[int], start: int, end: int) -> bool:
    return bisect_left(sorted_indices, start) < bisect_left(sorted_indices, end)


def _find_boilerplate(page: Page) -> list[Element]:
    """Return elements with a boilerplate tag or keyword, excluding article wrappers.

    An element such as `<div class="sidebar-layout">` is a wrapper if it contains `<main>`. A form
    or an element containing the title is also a wrapper if it has more text of its own than there
    is outside all marked elements.
    """
    main_ancestors = set()
    for element in reversed(page.elements):
        if element.tag in ("html", "body", "main") or element in main_ancestors:
            main_ancestors |= {element, element.parent}
    nearest_marked = {None: None}
    in_article = {None: False}
    for element in page.elements:
        words = _extract_name_words(element)
        markers = (words & _BOILERPLATE_WORDS) | ({element.tag} & _BOILERPLATE_TAGS)
        in_article[element] = in_article[element.parent] or element.tag in (
            "article",
            "main",
        )
        if in_article[element] or words & _ARTICLE_WORDS:
            markers.discard("header")
        is_marked = markers and element not in main_ancestors
        nearest_marked[element] = (
            element if is_marked else nearest_marked[element.parent]
        )
    own_chars, title_containers = Counter(), set()
    for block in page.blocks:
        own_chars[nearest_marked[block.element]] += _count_non_link_chars(block)
        if block.element.tag == "h1":
            title_containers.add(nearest_marked[block.element])

    def is_wrapper(element: Element) -> bool:
        signals = element in title_containers, element.tag == "form"
        threshold = max(own_chars[None], 0 if all(signals) else _PARAGRAPH_CHARS)
        return any(signals) and own_chars[element] > threshold

    return [
        element
        for element in page.elements
        if nearest_marked[element] is element and not is_wrapper(element)
    ]


def _find_comments_and_teasers(page: Page) -> list[Element]:
    """Find comments and teasers by their section heading, or as similar siblings with bylines."""
    sibling_groups, sections = defaultdict(list), []
    titles = [
        index for index, block in enumerate(page.blocks) if block.element.tag == "h1"
    ]
    for element in page.elements:
        if element.tag in ("article", "div", "li", "section"):
            text, first, _ = page.blocks[element.start]
            if (
                first.parent is element
                and _COMMENT_HEADING.fullmatch(text)
                and first.tag != "h1"
            ):
                sections.append(element)
            elif not _any_in_range(titles, element.start, element.end):
                sibling_groups[element.parent, element.tag, element.style_class].append(
                    element
                )
    return sections + [
        post
        for siblings in sibling_groups.values()
        for post in _find_thread_posts(page, siblings)
    ]


def _find_thread_posts(page: Page, siblings: list[Element]) -> list[Element]:
    """Return the `siblings` with bylines, if they are the majority and not embedded in prose."""
    posts = [element for element in siblings if _has_byline(page, element)]
    if len(posts) < 2 or 2 * len(posts) <= len(siblings):
        return []
    first, parent = posts[0], posts[0].parent
    spans_parent = first.start <= parent.start + 1 and posts[-1].end == parent.end
    if len(posts) == 2 and not (first.style_class or spans_parent):
        return []
    is_teaser = page.blocks[first.start].link_share == 1
    borders_paragraph = [
        _is_sibling_paragraph(page, index, parent)
        for index in (first.start - 1, parent.end)
    ]
    is_plain_list = first.tag == "li" and not first.names and not parent.names
    return (
        []
        if borders_paragraph[0]
        and (borders_paragraph[1] or is_plain_list)
        and not is_teaser
        else posts
    )


def _has_byline(page: Page, element: Element) -> bool:
    """Return whether `element` is short and starts or ends with a name, a date or a link."""

    def is_byline(block: Block) -> bool:
        is_short = len(block.text) < _BYLINE_CHARS and block.text[-1] != "."
        is_text_part = (
            block.element.tag in _TEXT_PART_TAGS and block.element is not element
        )
        return is_short and not is_text_part

    n_blocks = element.end - element.start
    first = page.blocks[element.start]
    last = page.blocks[element.end - 1]
    if n_blocks == 1:
        return first.link_share > 0 and _SPEAKER.match(first.text) is not None
    ends_with_byline = is_byline(last) and (
        last.link_share > 0 or any(map(str.isdigit, last.text))
    )
    return n_blocks <= _BLOCKS_PER_POST and (
        is_byline(first) or first.link_share == 1 or ends_with_byline
    )


def _is_sibling_paragraph(page: Page, index: int, element: Element) -> bool:
    """Return whether the block at `index` is a paragraph with the same parent as `element`."""
    if not 0 <= index < len(page.blocks):
        return False
    neighbour = page.blocks[index].element
    return neighbour.tag in ("p", "div") and neighbour.parent is element.parent


def _find_boilerplate_headings(page: Page, prose_chars: list[float]) -> set[int]:
    """Return indices of subheadings of non-empty sections with only links, boilerplate or posts."""
    is_prose = (
        n_chars > 0 and _is_running_text(block)
        for block, n_chars in zip(page.blocks, prose_chars)
    )
    prefix_sums = [0, *accumulate(is_prose)]
    boilerplate_headings = set()
    headings = [
        index
        for index, block in enumerate(page.blocks)
        if block.element.tag in HEADINGS
    ]
    for index, next_index in pairwise([*headings, len(page.blocks)]):
        heading = page.blocks[index].element
        end = min(next_index, heading.parent.end)
        if end == next_index < heading.parent.end and not prose_chars[next_index]:
            end += 1
        if (
            heading.tag != "h1"
            and end > index + 1
            and prefix_sums[end] == prefix_sums[index + 1]
        ):
            boilerplate_headings.add(index)
    return boilerplate_headings - set(_find_titles(page, prose_chars))


def _find_article_body(page: Page, prose_chars: list[float]) -> range:
    """Return the block range covering the top-scoring element, similar siblings and their title."""
    if not any(prose_chars):
        return range(0)
    main_mask = _coverage_mask(
        page, [element for element in page.elements if element.tag == "main"]
    )
    if any(main_chars := list(map(mul, prose_chars, main_mask))):
        prose_chars = main_chars
    titles = _find_titles(page, prose_chars)
    paragraphs = [
        index
        for index, block in enumerate(page.blocks)
        if prose_chars[index] > _BYLINE_CHARS and block.element.tag not in HEADINGS
    ]
    scores = _score_elements(page, prose_chars, titles)
    bonuses = _title_bonuses(page, paragraphs, titles)
    lead_offsets = (bisect_left(paragraphs, title) for title in titles)
    lead_paragraphs = sorted(
        index for offset in lead_offsets for index in paragraphs[offset : offset + 2]
    )

    def score_candidate(element: Element) -> float:
        has_article_word = not _ARTICLE_WORDS.isdisjoint(_extract_name_words(element))
        has_lead = _any_in_range(lead_paragraphs, element.start, element.end)
        return (
            scores[element]
            * bonuses[element]
            * _NAME_BONUS**has_article_word
            * _LEAD_BONUS**has_lead
        )

    parts = _find_article_parts(
        page, max(scores, key=score_candidate), titles, paragraphs
    )
    start, end = parts[0].start, parts[-1].end
    if not _any_in_range(titles, start, end) and _any_in_range(titles, 0, start):
        start = titles[bisect_left(titles, start) - 1]
    # Trim leading and trailing link blocks, which are menus inside the article's element.
    prose_indices = [
        index for index in range(start, end) if _is_running_text(page.blocks[index])
    ]
    return range(prose_indices[0], prose_indices[-1] + 1) if prose_indices else range(0)


def _find_article_parts(
    page: Page, best: Element, titles: list[int], paragraphs: list[int]
) -> list[Element]:
    """Return `best` and any siblings that appear to be parts of the same article."""
    is_marked = best.tag == "section" or best.style_class
    if (
        best.tag == "article"
        or not is_marked
        and _any_in_range(titles, best.start, best.end)
    ):
        return [best]
    parent = best.parent
    # Parts under a shared title may each have their own wrapper, such as a grid row.
    is_wrapped = is_marked and parent.parent and parent.parent.start in titles
    is_wrapped = is_wrapped and not _any_in_range(titles, parent.start, parent.end)

    def get_signature(element: Element) -> tuple:
        wrapper = element.parent
        parent_key = (
            (wrapper.parent, wrapper.tag, wrapper.style_class)
            if is_wrapped and wrapper
            else wrapper
        )
        return parent_key, element.tag, element.style_class

    candidates = [
        element
        for element in page.elements
        if get_signature(element) == get_signature(best)
    ]
    if is_marked:
        return candidates
    if not parent or parent.start not in titles:
        return [best]

    # Parts without a class must share a title and nest paragraphs no deeper than `best` does.
    def min_paragraph_depth(part: Element) -> float:
        part_paragraphs = paragraphs[
            bisect_left(paragraphs, part.start) : bisect_left(paragraphs, part.end)
        ]
        return min(
            (page.blocks[index].element.depth for index in part_paragraphs), default=inf
        )

    depth_limit = min_paragraph_depth(best)
    return [part for part in candidates if min_paragraph_depth(part) <= depth_limit]


def _find_titles(page: Page, prose_chars: list[float]) -> list[int]:
    """Return indices of `h1` titles, or else the first `h2`, skipping site names above a menu."""
    link_shares = [block.link_share for block in page.blocks]

    def starts_menu(index: int) -> bool:
        return sum(link_shares[index : index + _MENU_BLOCKS]) > _MENU_BLOCKS - 1

    first_menu = next(filter(starts_menu, range(len(link_shares))), None)

    def is_site_name(index: int) -> bool:
        has_tagline = first_menu == index + 2 and page.blocks[index + 1].text[-1] != "."
        return has_tagline or starts_menu(index + 1)

    for tag, limit in (("h1", None), ("h2", 1)):
        titles = [
            index
            for index, block in enumerate(page.blocks)
            if block.element.tag == tag
            and prose_chars[index]
            and not is_site_name(index)
        ]
        if titles:
            return titles[:limit]
    return []


def _score_elements(
    page: Page, prose_chars: list[float], titles: list[int]
) -> Counter[Element]:
    """Score candidate article containers by their number of prose characters.

    Prefer `<article>` elements that have a title or most of the page's prose. If there are none,
    add each block's count to its nearest ancestors with decreasing weight.
    """
    prefix_sums = [0, *accumulate(prose_chars)]
    scores = Counter()
    for element in page.elements:
        if element.tag == "article":
            n_chars = prefix_sums[element.end] - prefix_sums[element.start]
            if 2 * n_chars > prefix_sums[-1] or _any_in_range(
                titles, element.start - 1, element.end
            ):
                scores[element] = n_chars
    for block, n_chars in () if scores else zip(page.blocks, prose_chars):
        element = block.element
        while element.parent and element.end - element.start == 1:
            element = element.parent
        for weight in _SCORE_WEIGHT_BY_LEVEL[: element.depth + 1]:
            scores[element] += weight * n_chars
            element = element.parent
    return scores


def _title_bonuses(
    page: Page, paragraphs: list[int], titles: list[int]
) -> dict[Element, float]:
    """Return score multipliers that favour elements near a title.

    The bonus applies to the smallest subtree containing a title and at least one paragraph, and
    again to the smallest containing a title and at least two.
    """
    bonus_counts = Counter()
    for min_paragraphs in (1, 2):
        candidates = {page.blocks[index].element for index in titles}
        for element in filter(candidates.__contains__, reversed(page.elements)):
            n_paragraphs = bisect_left(paragraphs, element.end) - bisect_left(
                paragraphs, element.start
            )
            if n_paragraphs >= min_paragraphs:
                bonus_counts[element] += 1
            else:
                candidates.add(element.parent)
    bonuses = {None: 1.0}
    for element in page.elements:
        bonuses[element] = (
            bonuses[element.parent] * _TITLE_BONUS ** bonus_counts[element]
        )
    return bonuses
