"""Lenient parsing of a crawled HTML page into its block structure."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Content roles inferred from the markup: unclassified, article, outside the article, boilerplate.
PLAIN = "plain"
ARTICLE = "article"
OUTSIDE = "outside"
FURNITURE = "furniture"

# Deeper elements are merged into their ancestor at this depth, along with all their text.
MAX_DEPTH = 48
# Unclassified text with a link density above this ratio is a menu, unless it is a heading.
MENU_LINK_RATIO = 0.7
# A form, or a container such as "content-sidebar-wrap", is a page wrapper rather than boilerplate
# if it contains an article and most of the candidate main text. Without an article, it must exceed
# both this fraction and this many characters of that text.
WRAPPER_TEXT_RATIO = 0.9
WRAPPER_CHARS = 150

# HTML tags grouped by how they affect text extraction.
_CONTAINER_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section select summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = (
    "script|style|title|textarea|noscript|template|iframe|svg|object|canvas|audio|video"
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_TEXT_BLOCK_TAGS = frozenset("p li dd dt tr h2 h3 h4 h5 h6 blockquote pre".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _CONTAINER_TAGS - {"article", "div", "main", "section"}
_CLOSED_BY = {
    "p": _CONTAINER_TAGS - {"button", "select"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe toolbar""".split()
)
# As part of a longer name, these words may describe the layout of a page wrapper.
_LAYOUT_WORDS = frozenset("footer header menu nav navbar navigation sidebar".split())
_ARTICLE_NAMES = frozenset(
    "role=main itemprop=articlebody itemprop=article-body".split()
)
# A class such as "has-sidebar" or "tag-social" describes the page, not the element.
_STATE_WORDS = frozenset(
    "has no with without is open closed enabled tag category".split()
)

_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?P<unshown>{_NON_TEXT_TAGS})(?=[\s>])[^>]*+(?<!/)>.*?(?:</(?P=unshown)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"<]*+"|=\s*+'[^'<]*+'|=)*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE = re.compile(
    r"""(?i)(?<![\w-])(class|id|role|itemprop)\s*=\s*("[^"]*|'[^']*|[^\s"']+)"""
)
_HIDDEN = re.compile(r"""(?i)display\s*:\s*none|\shidden(?=\s*(?:=|/?$)|\s+[\w-]+=)""")
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_SEPARATORS = re.compile(r"\W+")
_DIGITS = re.compile(r"[0-9]+")
_CAMEL_CASE_BOUNDARY = re.compile(r"[A-Z](?<=[a-z].)(?=[a-z])")


def hash_to_long(*parts: object) -> int:
    """Return a hash of ``parts`` that fits in a Spark ``long``."""
    return xxhash.xxh3_64_intdigest(repr(parts)) >> 1


@dataclass(slots=True)
class Element:
    """An HTML element. ``path`` holds the site-wide ids of its ancestors, followed by its own id.

    ``boxes`` holds the ids of the candidate wrappers on that path. These are treated as boilerplate
    unless they turn out to wrap the page's main content.
    """

    tag: str
    label: str
    role: str
    path: tuple[int, ...]
    boxes: frozenset[int] = frozenset()
    in_article_tag: bool = False
    children: Counter = field(default_factory=Counter)


@dataclass(slots=True)
class _TextRun:
    """A contiguous run of text within one element."""

    element: Element
    parts: list[str] = field(default_factory=list)
    linked_chars: int = 0


def _decode_entities(text: str) -> str:
    """Decode HTML entities, first truncating very long numeric references that Python rejects."""
    return html.unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text


def _extract_element_names(attributes: str) -> list[str]:
    """Return an element's classes, id and roles, stripping digits as they vary between pages."""
    attributes = _DIGITS.sub("", attributes)
    names = [
        f"{attribute}={name}".lower()
        for attribute, value in _NAME_ATTRIBUTE.findall(attributes)
        for name in _CAMEL_CASE_BOUNDARY.sub(r"-\g<0>", value).lstrip("\"'").split()
    ]
    return sorted([*names, "hidden"] if _HIDDEN.search(attributes) else names)


def _classify_role(tag: str, names: list[str], parent: Element) -> tuple[str, bool]:
    """Return an element's role and whether that role applies only if it is a page wrapper."""
    # Ignore names on article headings, which repeat the heading text, and names in code blocks,
    # which are used for syntax highlighting.
    if parent.tag == "pre" or (tag in _HEADING_TAGS and parent.role == ARTICLE):
        return parent.role, False
    boilerplate_signals = {tag} & _BOILERPLATE_TAGS
    may_be_wrapper = parent.role == PLAIN and tag in ("div", "form", "section", "table")
    for name in names:
        attribute, *words = re.findall(r"[a-z]+", name)
        if attribute == "hidden":
            return FURNITURE, False
        if _STATE_WORDS.isdisjoint(words) and (
            matches := _BOILERPLATE_WORDS.intersection(words)
        ):
            boilerplate_signals |= matches
            may_be_wrapper &= matches <= _LAYOUT_WORDS and len(matches) < len(words)
    # A header inside an article contains the title, so it is not boilerplate.
    if boilerplate_signals - ({"header"} if parent.role == ARTICLE else set()):
        return (PLAIN, True) if may_be_wrapper else (FURNITURE, False)
    opens_article = tag == "article" and (
        parent.role != FURNITURE or parent.tag == "form"
    )
    return ARTICLE if opens_article else parent.role, False


def _is_menu(run: _TextRun, text: str) -> bool:
    if not run.linked_chars or run.element.tag in _HEADING_TAGS:
        return False
    return run.linked_chars > MENU_LINK_RATIO * len(_SEPARATORS.sub("", text))


class Page:
    """A parsed page: its block ``elements`` and its ordered text runs, each with its element.

    Inline markup is flattened. Elements at the same position on any two pages of a host get the
    same id, as do sibling paragraphs or list items. Within an article, unnamed headings, lists and
    tables count as their parent's text, so recurring ones are not mistaken for a site template. A
    run that ends a block has a trailing space.
    """

    def __init__(self, host: str, markup: str):
        self._open = [Element("", "body", PLAIN, (hash_to_long(host),))]
        self._open_tags: Counter = Counter()
        self.elements = {self._open[0].path[-1]: self._open[0]}
        self._runs: list[_TextRun] = []
        self._in_link = False
        position = 0
        for match in _MARKUP.finditer(markup):
            if match.start() > position:
                self._add_text(_decode_entities(markup[position : match.start()]))
            position = match.end()
            if tag := match["tag"]:
                self._add_tag(tag.lower(), match["attributes"], bool(match["end"]))
        self._add_text(_decode_entities(markup[position:]))

    def _add_text(self, text: str) -> None:
        if not self._runs or self._runs[-1].element.path != self._open[-1].path:
            self._runs.append(_TextRun(self._open[-1]))
        self._runs[-1].parts.append(text)
        if self._in_link:
            self._runs[-1].linked_chars += len(_SEPARATORS.sub("", text))

    def _add_tag(self, tag: str, attributes: str, is_end: bool) -> None:
        is_block = tag in _CONTAINER_TAGS or tag in ("br", "hr")
        if tag == "a" or (is_block and is_end):
            self._in_link = not is_end and "href" in attributes.lower()
        if is_end:
            while self._open_tags[tag] and self._close() != tag:
                pass
        else:
            while tag in _CLOSED_BY.get(self._open[-1].tag, ()):
                self._close()
        if is_block:
            self._add_text(" ")
        if not is_end and tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._begin(tag, _extract_element_names(attributes) if attributes else [])

    def _close(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def _begin(self, tag: str, names: list[str]) -> None:
        parent = self._open[-1]
        is_main = tag == "main" or not _ARTICLE_NAMES.isdisjoint(names)
        role, may_be_wrapper = (
            (ARTICLE, False) if is_main else _classify_role(tag, names, parent)
        )
        if (
            tag not in _CONTAINER_TAGS
            and role == parent.role
            and not self._open_tags[tag]
        ):
            return
        label = " ".join([tag, *names])
        if role == parent.role == ARTICLE and tag in _PROSE_TAGS and not names:
            path = parent.path
        elif len(parent.path) < MAX_DEPTH:
            parent.children[label] += 1
            sibling_index = 0 if tag in _TEXT_BLOCK_TAGS else parent.children[label]
            path = (*parent.path, hash_to_long(parent.path[-1], label, sibling_index))
        else:
            ancestor_ids = parent.path[: MAX_DEPTH - 1]
            in_candidate = may_be_wrapper or not parent.boxes.issubset(ancestor_ids)
            label = "..."
            path = (*ancestor_ids, hash_to_long(ancestor_ids[-1], role, in_candidate))
        candidate_ids = (
            frozenset()
            if is_main
            else parent.boxes | {path[-1]} if may_be_wrapper else parent.boxes
        )
        element = Element(
            tag,
            label,
            role,
            path,
            candidate_ids,
            parent.in_article_tag or tag == "article",
        )
        registered = self.elements.setdefault(path[-1], element)
        if registered.tag == tag:
            element.children = registered.children
        self._open.append(element)
        self._open_tags[tag] += 1

    def _frames(self, runs: list[tuple[Element, bool, str]]) -> set[int]:
        """Return the page wrapper ids, or an empty set if an article is outside all candidates."""
        if any(
            element.role == ARTICLE and not element.boxes
            for element in self.elements.values()
        ):
            return set()
        total_chars, chars_by_id, ids_with_article = 0, Counter(), set()
        for element, is_menu, text in runs:
            if element.role != FURNITURE and not is_menu:
                total_chars += (n_chars := len(text.strip()))
                chars_by_id.update(dict.fromkeys(element.boxes, n_chars))
                if element.role == ARTICLE:
                    ids_with_article |= element.boxes
        threshold = max(WRAPPER_CHARS, WRAPPER_TEXT_RATIO * total_chars)
        return {
            id_
            for id_ in chars_by_id
            if chars_by_id[id_]
            > (total_chars / 2 if id_ in ids_with_article else threshold)
        }

    def contents(self) -> list[tuple[Element, str, str]]:
        """Return the element, role and text of each text run.

        Unclassified text is ``OUTSIDE`` if the page declares an article that contains more than
        links. Text that is mostly links is also ``OUTSIDE``, unless it is inside that article.
        """
        texts = ((run, "".join(run.parts)) for run in self._runs)
        runs = [(run.element, _is_menu(run, text), text) for run, text in texts if text]
        wrapper_ids = self._frames(runs)
        article_elements = [
            element
            for element, is_menu, text in runs
            if element.role == ARTICLE
            and element.boxes <= wrapper_ids
            and not is_menu
            and text.strip()
        ]
        has_article_tag = any(element.in_article_tag for element in article_elements)

        def resolve_role(element: Element, is_menu: bool) -> str:
            if element.role == FURNITURE or not element.boxes <= wrapper_ids:
                return FURNITURE
            if element.role == PLAIN:
                return OUTSIDE if article_elements or is_menu else PLAIN
            in_article = article_elements and (
                element.in_article_tag or not has_article_tag
            )
            return OUTSIDE if is_menu and not in_article else ARTICLE

        return [
            (element, resolve_role(element, is_menu), text)
            for element, is_menu, text in runs
        ]
