"""Prune low-importance subtrees from a single page.

Entropy alone cannot detect ads that differ on every page, or any boilerplate on a single-page host. The site-level
content importance is therefore scaled by each element's role, as inferred from the markup.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from tickerchorus.llm.html.dom import TextBlock, Element, Page

# Prune subtrees that score below this fraction of the page's information-weighted mean importance.
IMPORTANCE_THRESHOLD = 0.5
PRESENTATION_WEIGHT = 0.1
# Minimum importance of text in an article or main element. If a page has such text, all other text scores zero.
ARTICLE_FLOOR = 0.45

# Tags and id, class or role tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header hidden masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe toolbar widget".split()
)


def main_text(page: Page, importance: Mapping[int, tuple[float, float]]) -> str:
    """Return the text left after pruning, given the presentation and content importance of the site's nodes.

    Text blocks are the leaves of the tree. An element's composite importance combines its own presentation score
    with its subtree's content score. A subtree with most of the page's information is kept, however noisy it is.
    """
    elements = page.elements
    presentation, content = zip(
        *(importance.get(element.node, (1.0, 1.0)) for element in elements)
    )
    leaves = list(_score_blocks(page, content))
    char_counts = [0] * len(elements)
    information = [0.0] * len(elements)
    for block, score in leaves:
        char_counts[block.element] += len(block.text)
        information[block.element] += score * len(block.text)
    for i in range(len(elements) - 1, 0, -1):
        char_counts[elements[i].parent] += char_counts[i]
        information[elements[i].parent] += information[i]
    if not information[0]:
        return ""

    threshold = (
        IMPORTANCE_THRESHOLD
        * sum(score * score * len(block.text) for block, score in leaves)
        / information[0]
    )
    keep_mask = [True]
    for i, element in enumerate(elements[1:], 1):
        composite = information[i] / max(char_counts[i], 1)
        if element.children:
            composite += PRESENTATION_WEIGHT * (presentation[i] - composite)
        keep_mask.append(
            keep_mask[element.parent]
            and (composite >= threshold or 2 * information[i] > information[0])
        )
    return "\n".join(
        block.text
        for block, score in leaves
        if keep_mask[block.element] and score >= threshold
    )


def _score_blocks(
    page: Page, content_scores: Sequence[float]
) -> Iterator[tuple[TextBlock, float]]:
    """Yield each non-boilerplate block with its element's content importance, scaled by role."""
    is_boilerplate, in_article = _classify_elements(page)
    blocks = [block for block in page.blocks if not is_boilerplate[block.element]]
    has_article = any(in_article[block.element] for block in blocks)
    for block in blocks:
        if in_article[block.element]:
            yield block, ARTICLE_FLOOR + (1 - ARTICLE_FLOOR) * content_scores[
                block.element
            ]
        else:
            yield block, (
                0.0
                if has_article
                else (1 - block.linked) * content_scores[block.element]
            )


def _classify_elements(page: Page) -> tuple[list[bool], list[bool]]:
    """Return two flags per element: whether it is boilerplate, and whether it is inside an article.

    Some pages wrap everything in a form or a class such as ``with-sidebar``, so ancestors of the main element are
    never boilerplate. If no text would remain, ancestors of the first article or h1 are exempted as a fallback.
    """
    anchors = [i for i, element in enumerate(page.elements) if element.tag == "main"]
    is_boilerplate, in_article = _classify_with_anchors(page.elements, anchors[:1])
    if all(is_boilerplate[block.element] for block in page.blocks):
        for tag in ("article", "h1"):
            anchors += [
                i for i, element in enumerate(page.elements) if element.tag == tag
            ]
        is_boilerplate, in_article = _classify_with_anchors(page.elements, anchors[:1])
    return (
        is_boilerplate,
        _mark_main_article(page.elements, is_boilerplate) or in_article,
    )


def _mark_main_article(
    elements: list[Element], is_boilerplate: list[bool]
) -> list[bool] | None:
    """Flag elements in articles with an h1, or return None if there are none. Other articles are teasers or comments."""
    nearest_article = [0]
    for i, element in enumerate(elements[1:], 1):
        nearest_article.append(
            i if element.tag == "article" else nearest_article[element.parent]
        )
    main_articles = {
        nearest_article[i]
        for i, element in enumerate(elements)
        if element.tag == "h1" and not is_boilerplate[i]
    } - {0}
    return (
        [article in main_articles for article in nearest_article]
        if main_articles
        else None
    )


def _classify_with_anchors(
    elements: list[Element], anchors: list[int]
) -> tuple[list[bool], list[bool]]:
    wrappers = set()
    for i in anchors:
        while i:
            wrappers.add(i)
            i = elements[i].parent
    is_boilerplate, in_article = [False], [False]
    for i, element in enumerate(elements[1:], 1):
        markers = _BOILERPLATE_NAMES.intersection(
            element.names
        ) | _BOILERPLATE_TAGS.intersection([element.tag])
        if in_article[element.parent]:
            # A header inside an article contains its headline, so it is not boilerplate.
            markers -= {"header"}
        is_boilerplate.append(
            is_boilerplate[element.parent] or (bool(markers) and i not in wrappers)
        )
        in_article.append(
            in_article[element.parent] or element.tag in ("article", "main")
        )
    return is_boilerplate, in_article
