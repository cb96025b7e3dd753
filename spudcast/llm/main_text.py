"""Extract the main article from a web page by scoring its HTML tree.

Elements marked as menus, adverts, comments or other boilerplate are excluded. Each remaining text
block is scored by length and comma count, and its score propagates to ancestor containers with
decreasing weight. A container's score is discounted by its link density. The highest-scoring
container is selected, along with any siblings that score well or contain prose.
"""

import re
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame

from spudcast.llm.batches import map_values, sanitise_text
from spudcast.llm.html_tree import HEADING_TAGS, PARAGRAPH_TAGS, Element, Page

# Tags, and words in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs"
    " comment commentlist comments complementary consent contentinfo cookie cookies copyright"
    " dialog disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice"
    " pager pagination popup promo related replies share sharing sidebar social sponsor sponsored"
    " subscribe".split()
)
# Words in a class, id or role that suggest article content, and their score multiplier. The
# multiplier also applies to paragraphs that share a container with the title.
ARTICLE_NAMES = frozenset("article content entry main post story".split())
ARTICLE_BONUS = 2

# The fraction of a block's score added to each enclosing container, nearest first.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
SIBLING_SCORE_RATIO = 0.2
MAX_LINK_DENSITY = 0.5

_CHARS_PER_POINT = 100
_MAX_LENGTH_POINTS = 3
_SENTENCE_CHARS = 25
_MAX_FORM_CHARS = 500
_ARTICLE_TAGS = ("article", "main")
_ARTICLE_PART_NAMES = ARTICLE_NAMES - {"main"}
_PROSE_TAGS = PARAGRAPH_TAGS | {"blockquote", "dl", "figure", "ol", "table", "ul"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" and "tag-cookies" do not describe the element's own role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")


class _Block(NamedTuple):
    owner: Element
    text: str


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add or replace ``text`` with the article extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order by two line feeds. The text is empty if the page is null, empty or all
    boilerplate. Score ties go to the first container. Rows are processed independently, without a
    shuffle.
    """
    return pages.withColumn(
        "text", map_values(main_text, sanitise_text("html"), "string")
    )


def main_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = Page(html)
    blocks = _extract_content_blocks(page)
    if not (scores := _score_containers(blocks)):
        return ""
    selected = _select_article_elements(page, blocks, scores)
    for element in page.elements:
        is_menu = element.block is element and element.link_density > MAX_LINK_DENSITY
        if element.parent in selected and (
            element.tag in PARAGRAPH_TAGS or not is_menu
        ):
            selected.add(element)
    return "\n\n".join(block.text for block in blocks if block.owner in selected)


def _tokenise_element_names(element: Element) -> set[str]:
    return {
        word.lower()
        for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", element.names))
    }


def _find_wrappers(page: Page) -> set[Element]:
    """Return the elements that contain both the title and most of the page's body text.

    Some frameworks wrap the whole page in a form, so fall back to long forms if there is no title.
    """
    prose_chars, title_ancestors = Counter(), set()
    for element, text in (part for block in page.blocks for part in block):
        prose_chars[element] += 0 if element.in_link else len(text.strip())
    root, *elements = page.elements
    for element in reversed(elements):
        prose_chars[element.parent] += (
            0 if element.tag in HEADING_TAGS else prose_chars[element]
        )
        if element.tag in ("h1", "main") or element in title_ancestors:
            title_ancestors.add(element.parent)
    forms = {
        form
        for form in elements
        if form.tag == "form" and prose_chars[form] > _MAX_FORM_CHARS
    }
    return {
        element
        for element in title_ancestors or forms
        if 2 * prose_chars[element] > prose_chars[root]
    }


def _find_boilerplate_elements(page: Page) -> set[Element]:
    """Return the elements marked as boilerplate and their descendants.

    Wrappers are exempt regardless of their names, as are headings in the article's own header.
    """
    wrappers = _find_wrappers(page)
    boilerplate = set()
    in_article = set()
    in_article_header = set()
    for element in page.elements[1:]:
        parent = element.parent
        names = _tokenise_element_names(element) if element.names else set()
        markers = BOILERPLATE_NAMES & names | BOILERPLATE_TAGS & {element.tag}
        if parent not in boilerplate and (not markers or element in wrappers):
            if parent in in_article or element.tag in _ARTICLE_TAGS:
                in_article.add(element)
        elif parent in in_article_header and element.tag in HEADING_TAGS:
            in_article.add(element)
        else:
            boilerplate.add(element)
            is_article_part = (
                parent in in_article
                or parent not in boilerplate
                and names & _ARTICLE_PART_NAMES
            )
            if markers <= {"header"} and (
                is_article_part or parent in in_article_header
            ):
                in_article_header.add(element)
    return boilerplate


def _extract_content_blocks(page: Page) -> list[_Block]:
    """Return the non-boilerplate blocks and add their lengths to all enclosing elements."""
    boilerplate = _find_boilerplate_elements(page)
    blocks = []
    for parts in page.blocks:
        parts = [
            (element, text) for element, text in parts if element not in boilerplate
        ]
        if words := "".join(text for _, text in parts).split():
            owner = parts[0][0].block
            blocks.append(_Block(owner, " ".join(words)))
            owner.chars += len(blocks[-1].text)
            link_text = "".join(text for element, text in parts if element.in_link)
            owner.link_chars += len(" ".join(link_text.split()))
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
    return blocks


def _score_containers(blocks: list[_Block]) -> dict[Element, float]:
    """Score each container that has text outside links."""
    raw_scores = Counter()
    title_containers = {
        _get_parent_container(owner) for owner, _ in blocks if owner.tag == "h1"
    }
    for owner, text in blocks:
        block_score = min(len(text) / _SENTENCE_CHARS, 1) + sum(
            map(text.count, ",،、，")
        )
        block_score += min(len(text) / _CHARS_PER_POINT, _MAX_LENGTH_POINTS)
        container = (
            _get_parent_container(owner) if owner.tag in PARAGRAPH_TAGS else owner
        )
        if container in title_containers and container.parent:
            block_score *= ARTICLE_BONUS
        for weight in ANCESTOR_WEIGHTS:
            raw_scores[container] += weight * block_score
            if not (container := _get_parent_container(container)):
                break
    scores = {}
    for container, raw_score in raw_scores.items():
        if container.link_density < 1:
            has_article_marker = (
                container.tag in _ARTICLE_TAGS
                or ARTICLE_NAMES & _tokenise_element_names(container)
            )
            bonus = ARTICLE_BONUS if has_article_marker else 1
            scores[container] = raw_score * bonus * (1 - container.link_density)
    return scores


def _get_parent_container(element: Element) -> Element | None:
    return element.parent and element.parent.block


def _expand_container(best: Element) -> Element:
    """Return the enclosing article, or else the outermost container with the same text."""
    ancestor = best
    while best.tag != "article" and (ancestor := _get_parent_container(ancestor)):
        is_prose_child = best.tag in _PROSE_TAGS and ancestor is _get_parent_container(
            best
        )
        if ancestor.tag == "article" or ancestor.chars == best.chars or is_prose_child:
            best = ancestor
    return best


def _select_article_elements(
    page: Page, blocks: list[_Block], scores: dict[Element, float]
) -> set[Element]:
    """Select the best container and siblings that hold its title, resemble it or score well."""
    best = _expand_container(max(scores, key=scores.get))
    min_score = SIBLING_SCORE_RATIO * max(scores.values())
    subtree_scores = Counter(scores) + Counter(
        {owner: min_score for owner, _ in blocks if owner.tag == "h1"}
    )
    for element in reversed(page.elements[1:]):
        subtree_scores[element.parent] = max(
            subtree_scores[element.parent], subtree_scores[element]
        )

    def should_include(sibling: Element) -> bool:
        if best.tag == "article" and sibling.tag != "article":
            return sibling.tag == "h1" and sibling.parent.tag == "main"
        is_similar = (
            sibling.tag == best.tag == "section" or "" != sibling.names == best.names
        )
        return (
            is_similar
            or sibling.tag in _PROSE_TAGS
            or subtree_scores[sibling] >= min_score
        )

    return {best} | {
        sibling
        for sibling in page.elements
        if sibling.block is sibling
        and _get_parent_container(sibling) is _get_parent_container(best)
        if sibling.link_density <= MAX_LINK_DENSITY / 2 and should_include(sibling)
    }
