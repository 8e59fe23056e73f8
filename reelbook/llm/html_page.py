"""Parse an HTML page, detect boilerplate and score elements by the amount of prose they contain."""

import re
from collections import defaultdict
from functools import reduce
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?|<!--(?:-?>|.*?-->|.*)|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_NUMBER = re.compile(r"(?<=&#)0*(\d{1,8})\d*")

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe noembed noframes".split()
}
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_CONTAINER_TAGS = set("article main section div td center form".split())
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    _HEADING_TAGS,
    "p pre blockquote address figure figcaption details summary hgroup fieldset legend dialog".split(),
    "header footer nav aside menu ul ol li dl dt dd table caption thead tbody tfoot tr th".split(),
)
# Any block tag closes an open paragraph or heading. These tags also close other elements with optional end tags.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}} | {
    tag: set(group) for group in (("dt", "dd"), ("td", "th")) for tag in group
}

# Boilerplate categories, each mapped to its tag names and the keywords that identify it in a class, id or role.
_BOILERPLATE = {
    "hidden": ("template svg button select dialog object video audio canvas", ""),
    "comments": (
        "",
        "comment comments commentlist disqus reply replies respond responses discussion",
    ),
    "menu": (
        "nav menu",
        "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar",
    ),
    "advert": (
        "",
        "ad ads adbox adslot adsense advert adverts advertisement advertising sponsor sponsored promo",
    ),
    "notice": (
        "",
        "notice notices cookie cookies consent gdpr alert alertdialog dialog modal popup disclaimer",
    ),
    "offer": (
        "",
        "share sharing social newsletter subscribe signup login related recommended",
    ),
    "footer": ("footer", "footer foot contentinfo copyright colophon"),
    "header": ("header", "header masthead topbar banner"),
    "sidebar": ("aside", "sidebar side aside complementary widget widgets rail"),
    "form": ("form", ""),
}
_BOILERPLATE_TAGS = {
    tag: category
    for category, (tags, _) in _BOILERPLATE.items()
    for tag in tags.split()
}
_BOILERPLATE_WORDS = {
    word: category
    for category, (_, words) in _BOILERPLATE.items()
    for word in words.split()
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+\d*+(?![a-z])|[A-Z]+\d*+(?![a-z])|[a-zA-Z\d]+")
# State classes, topic classes and serial numbers are page-specific and not part of the template.
_PAGE_CLASS = re.compile(r"(has|is|no|with|without|tag|category)[-_]")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d{3,}")


class _Tag(NamedTuple):
    name: str
    step: str
    furniture: str | None = None
    is_article: bool = False
    is_main: bool = False


class _Element:
    """A DOM element spanning the text runs from ``first_run`` to ``end_run``. Counts include its descendants."""

    chars = link_chars = links = 0
    prose = score = 0.0
    end_run = furniture = None
    has_blocks = has_paragraph = has_headline = has_article = has_main = is_dropped = (
        False
    )

    def __init__(self, tag: _Tag, parent: "_Element | None", first_run: int):
        self.tag = tag
        self.parent = parent
        self.first_run = first_run
        self.is_block = parent is None or tag.name in _BLOCK_TAGS or "-" in tag.name
        self.block = self if self.is_block else parent.block
        self.in_link = tag.name == "a" or (
            parent is not None and parent.in_link and tag.name != "p"
        )
        self.in_article = (
            tag.is_article or tag.is_main or (parent is not None and parent.in_article)
        )
        self.path_key = (
            _extend_path_key(parent.block.path_key, tag.step)
            if parent and self.is_block
            else 0
        )


class Page:
    """A parsed HTML page. Parsing accepts any text, takes linear time and closes elements roughly like a browser."""

    def __init__(self, html: str):
        self._elements = [_Element(_Tag("body", "body"), None, 0)]
        # (element, text) runs in document order. None marks a block boundary.
        self._runs: list[tuple[_Element, str] | None] = []
        self._parse(html)
        self._weigh()
        self._containers = [
            element
            for element in self._elements
            if _is_container(element) and not element.is_dropped
        ]
        self._best = max(
            (element for element in self._containers if element.score),
            key=lambda element: element.score,
            default=None,
        )

    def best_path(self) -> str | None:
        """Return the normalised path of the highest-scoring container, or None if the page has no prose."""
        element, steps = self._best, []
        while element:
            steps.append(element.tag.step)
            element = element.parent and element.parent.block
        return " ".join(reversed(steps)) or None

    def ballot(self) -> dict[int, str | None]:
        """Map each container's path hash to its path if it is the highest-scoring container, or to None otherwise."""
        candidates = dict.fromkeys(container.path_key for container in self._containers)
        return (
            candidates | {self._best.path_key: self.best_path()}
            if self._best
            else candidates
        )

    def has_path(self, path: str) -> bool:
        return bool(self._at(path))

    def blocks_at(self, path: str) -> list[str]:
        """Return the non-boilerplate text blocks at ``path``, including any preceding headline and lead paragraphs."""
        containers = self._at(path)
        if len(containers) > 1 and containers[0].tag.step in ("div", "td"):
            # Without a class or id, the path cannot distinguish the article from neighbouring containers.
            min_score = max(container.score for container in containers) / 2
            containers = [
                container for container in containers if container.score >= min_score
            ]
        if containers and not containers[0].has_headline:
            containers = self._opening(containers[0]) + containers
        return [block for element in containers for block in self._blocks(element)]

    def _parse(self, html: str) -> None:
        current, position, runs = self._elements[0], 0, self._runs
        open_by_tag: dict[str, list[_Element]] = defaultdict(list)

        def close_element(element: _Element) -> None:
            nonlocal current
            while current is not element.parent:
                open_by_tag[current.tag.name].pop().end_run = len(runs)
                if current.is_block:
                    runs.append(None)
                current = current.parent

        while position < len(html):
            markup = _MARKUP.search(html, position)
            if text := html[position : markup and markup.start()]:
                runs.append((current, text))
                current.chars += len(text.strip())
                current.link_chars += len(text.strip()) if current.in_link else 0
            if not markup:
                break
            position, (is_end_tag, name, attributes) = markup.end(), markup.groups("")
            name = name.lower()
            if not name or name in _VOID_TAGS:
                if name in ("br", "hr"):
                    runs.append((current, " "))
            elif is_end_tag:
                if open_by_tag[name] and (
                    open_by_tag[name][-1].is_block
                    or open_by_tag[name][-1].block is current.block
                ):
                    close_element(open_by_tag[name][-1])
            elif name in _RAW_TEXT_END:
                if not attributes.endswith("/"):
                    position = _RAW_TEXT_END[name].search(html, position).end()
            elif name in _BLOCK_TAGS or name == "a" or not attributes.endswith("/"):
                while name in _BLOCK_TAGS and _implicitly_closes(
                    name, current.block.tag.name
                ):
                    close_element(current.block)
                if (
                    name == "a"
                    and open_by_tag["a"]
                    and open_by_tag["a"][-1].block is current.block
                ):
                    close_element(open_by_tag["a"][-1])
                # Ignore attributes inside <pre>, where classes such as "comment" are only syntax highlighting.
                current = self._open(
                    _parse_tag(name, "" if open_by_tag["pre"] else attributes), current
                )
                open_by_tag[name].append(current)

    def _open(self, tag: _Tag, parent: _Element) -> _Element:
        element = _Element(tag, parent, len(self._runs))
        self._elements.append(element)
        if element.is_block:
            self._runs.append(None)
        return element

    def _weigh(self) -> None:
        """Score elements and flag boilerplate. Prose in nested containers counts half, but articles count all of it."""
        page_prose_chars = sum(
            element.chars - element.link_chars for element in self._elements
        )
        for element in self._elements:
            element.prose = element.score = element.chars - element.link_chars
        for element in self._elements[:0:-1]:
            tag, parent = element.tag, element.parent
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links + (tag.name == "a")
            parent.has_blocks |= element.has_blocks or element.is_block
            parent.has_paragraph |= element.has_paragraph or (
                tag.name == "p" and element.prose > element.link_chars
            )
            parent.has_headline |= element.has_headline or tag.name == "h1"
            parent.has_article |= element.has_article or tag.is_article
            parent.has_main |= element.has_main or tag.is_main
            element.furniture = _classify_boilerplate(element, page_prose_chars)
            if not element.furniture:
                parent.prose += element.prose
                parent.score += (
                    element.score / 2 if _is_container(element) else element.score
                )
                if tag.is_article:
                    element.score = 3 * element.prose
        for element in self._elements[1:]:
            element.is_dropped = bool(element.furniture) or element.parent.is_dropped
            # Keep the headline when dropping an article's header.
            if (
                element.tag.name == "h1"
                and element.parent.furniture == "header"
                and element.parent.in_article
            ):
                element.is_dropped = element.parent.parent.is_dropped

    def _at(self, path: str) -> list[_Element]:
        key = reduce(_extend_path_key, path.split(" ")[1:], 0)
        return [
            container for container in self._containers if container.path_key == key
        ]

    def _opening(self, container: _Element) -> list[_Element]:
        """Return the headline preceding a container, plus any sibling paragraphs or subheadings between them."""
        lead_blocks = []
        for element, text in filter(None, reversed(self._runs[: container.first_run])):
            if (
                text.isspace()
                or element.is_dropped
                or lead_blocks[-1:] == [element.block]
            ):
                continue
            lead_blocks.append(block := element.block)
            if block.tag.name == "h1" and not block.link_chars:
                return lead_blocks[::-1]
            if (
                block.tag.name not in ("p", "h2")
                or block.parent.block is not container.parent.block
            ):
                break
        return []

    def _blocks(self, container: _Element) -> list[str]:
        blocks = [[]]
        for run in self._runs[container.first_run : container.end_run]:
            if run is None:
                blocks.append([])
            elif not run[0].is_dropped:
                blocks[-1].append(
                    unescape(
                        _OVERLONG_NUMBER.sub(r"\1", run[1])
                        if "&#" in run[1]
                        else run[1]
                    )
                )
        return list(
            filter(None, (" ".join("".join(texts).split()) for texts in blocks))
        )


def _extend_path_key(path_key: int, step: str) -> int:
    return xxh64_intdigest(step.encode(), path_key) >> 1


def _implicitly_closes(start_tag: str, open_tag: str) -> bool:
    return (
        open_tag == "p"
        or open_tag in _HEADING_TAGS
        or open_tag in _IMPLIED_END_TAGS.get(start_tag, ())
    )


def _parse_tag(name: str, raw_attributes: str) -> _Tag:
    if not raw_attributes:
        return _Tag(
            name, name, _BOILERPLATE_TAGS.get(name), name == "article", name == "main"
        )
    attributes = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE.findall(raw_attributes)
    }
    classes = [
        css_class
        for css_class in attributes.get("class", "").split()
        if not _PAGE_CLASS.match(css_class)
    ]
    ids = attributes.get("id", "").split()
    role = attributes.get("role", "")
    step = ".".join([name, *sorted(classes)]) if classes else "#".join([name, *ids])
    # Heading and paragraph ids are anchors named after their topic, so exclude them from boilerplate detection.
    identifiers = " ".join(
        [*classes, role, *([] if name == "p" or name in _HEADING_TAGS else ids)]
    )
    categories = {
        _BOILERPLATE_TAGS.get(name),
        *(
            _BOILERPLATE_WORDS.get(word.lower())
            for word in _NAME_TOKEN.findall(identifiers)
        ),
    }
    if (
        "hidden" in attributes
        or "hidden" in classes
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    ):
        categories.add("hidden")
    boilerplate_category = next(
        (category for category in _BOILERPLATE if category in categories), None
    )
    is_article = (
        "article" in (name, role) or attributes.get("itemprop") == "articleBody"
    )
    return _Tag(
        name,
        _SERIAL_NUMBER.sub("*", step),
        boilerplate_category,
        is_article,
        "main" in (name, role),
    )


def _classify_boilerplate(element: _Element, page_prose_chars: int) -> str | None:
    """Return the tag's boilerplate category unless it wraps the main content. Unmarked link lists count as menus."""
    category = element.tag.furniture
    if not category:
        has_content = (
            element.has_paragraph or element.has_headline or element.has_article
        )
        is_list = element.tag.name in ("ul", "ol", "div", "td") and not has_content
        return (
            "menu"
            if is_list
            and element.links > 1
            and element.link_chars > 0.75 * element.chars
            else None
        )
    if element.has_main or element.tag.is_main:
        return None
    if 2 * (element.chars - element.link_chars) <= page_prose_chars:
        return category
    if category == "header":
        return None if element.has_article else category
    return (
        None
        if element.has_headline or (category == "form" and element.has_article)
        else category
    )


def _is_container(element: _Element) -> bool:
    """Return whether the element is a container. A bare ``div`` with only inline content counts as a paragraph."""
    tag = element.tag
    return not element.parent or (
        tag.name in _CONTAINER_TAGS and (element.has_blocks or tag.step != "div")
    )
