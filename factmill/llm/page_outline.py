"""Parse an HTML page into a tree of block elements and the text blocks they contain.

The parser tolerates unclosed tags like a browser does, and runs in linear time on any input.
"""

import functools
import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Node roles, based on tag and position: a main heading (HEADLINE), an ``article`` or ``main`` container (HOLDER), or
# article body text (PROSE), which is kept or dropped together with its enclosing element.
OTHER, HEADLINE, HOLDER, PROSE = range(4)

# Importance weights for elements whose markup strongly (_CALLED) or weakly (_HINTED) indicates boilerplate.
_CALLED, _HINTED = 0.25, 0.7

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|))*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"
    rf"|(script|style|title|textarea|noscript|template|iframe)(?=[\s>]){_ATTRIBUTES}(?<!/)>"
    r"(?:[^<]++|<(?!/\1[\s/>]))*+[^>]*>?"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by layout behaviour.
_BREAK_TAGS = {"br", "hr"}
_VOID_TAGS = {
    "area",
    "base",
    "col",
    "embed",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPH_TAGS = {*_HEADING_TAGS, "p", "li", "dt", "dd", "pre", "blockquote"}
_WRAPPER_TAGS = {"div", "section", "center"}
_BOILERPLATE_TAGS = {"nav", "menu", "header", "footer", "aside", "form", "dialog"}
_CONTROL_TAGS = {
    "button",
    "label",
    "select",
    "svg",
    "object",
    "canvas",
    "audio",
    "video",
}
_BLOCK_TAGS = {
    *_PARAGRAPH_TAGS,
    *_WRAPPER_TAGS,
    *_BOILERPLATE_TAGS,
    *"article main ul ol dl table caption thead tbody tfoot tr td th figure figcaption".split(),
    *"address details summary fieldset hgroup".split(),
}

# Maps a start tag to the open elements it implicitly closes, in addition to ``p``.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that commonly indicate boilerplate.
_BOILERPLATE_WORDS = "|".join(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead footer contentinfo copyright
    sidebar aside complementary widget related notice alert cookie cookies consent popup modal dialog ad ads advert
    adverts advertisement banner promo sponsor sponsored newsletter subscribe signup search share sharing social
    comment comments replies""".split()
)
# Keywords that only describe an element's layout or position.
_LAYOUT_WORDS = "list|box|bar|area|block|section|wrap|wrapper|container|slot|item|links|buttons|left|right|top|bottom"
# Classify a name by its last non-layout word: "reader-comments" and "commentlist" match, but "share-price" does not.
_STRONG_BOILERPLATE_HINT = re.compile(
    rf"\b(?:{_BOILERPLATE_WORDS})(?:-?(?:{_LAYOUT_WORDS}|[0-9]))*(?!\S)"
)
_WEAK_BOILERPLATE_HINT = re.compile(rf"\b(?:{_BOILERPLATE_WORDS})\b")
# Modifier classes such as "has-sidebar" or "tag-social" describe an element without identifying its type.
_MODIFIER_CLASS = re.compile(r"\S*\b(?:has|with|without|no|tag|category)[-_]\S*")


@dataclass(slots=True)
class Node:
    """A block element. Sibling paragraphs with the same tag and signature are merged into a single node."""

    key: int
    parent: int
    tag: str
    named: bool = False
    weight: float = 1.0
    style: int = 0
    role: int = OTHER
    chars: int = 0
    seen: dict[str, int] = field(default_factory=dict)


def _parse_attributes(source: str) -> tuple[str, float]:
    """Return an element's signature (id, class and role, with page-specific numbers normalised) and its weight."""
    attributes = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)
    }
    names = " ".join(
        attributes.get(name, "") for name in ("id", "class", "role")
    ).split()
    words = (
        re.findall("[A-Z]?[a-z]+|[A-Z]+|[0-9]+", name)
        for name in names
        if not _MODIFIER_CLASS.fullmatch(name)
    )
    hints = " ".join(map("-".join, words)).lower()
    weight = (
        _CALLED
        if _STRONG_BOILERPLATE_HINT.search(hints)
        else _HINTED if _WEAK_BOILERPLATE_HINT.search(hints) else 1.0
    )
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    return re.sub("[0-9]+", "0", " ".join(names)), 0.0 if is_hidden else weight


def _unescape_html(text: str) -> str:
    # Truncate long numeric references: int() rejects thousands of digits, and eight already exceed the Unicode range.
    return html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))


class PageParser:
    """HTML parser that caches parsed attributes, since they repeat across the pages of a site."""

    def __init__(self):
        self._attributes = functools.lru_cache(2**12)(_parse_attributes)

    def read(self, source: str) -> tuple[list[Node], list[tuple[int, str, int]]]:
        """Parse a page into nodes (parents first) and text blocks of (node index, text, link character count)."""
        nodes, blocks, index_by_key = [Node(0, -1, "")], [], {}
        stack, open_tags, text_parts, link_chars, link_depth, in_code = (
            [0],
            Counter(),
            [],
            0,
            0,
            False,
        )

        def flush_block() -> None:
            nonlocal link_chars
            if text_parts and (text := " ".join("".join(text_parts).split())):
                blocks.append((stack[-1], text, min(link_chars, len(text))))
                nodes[stack[-1]].chars += len(text) - blocks[-1][2]
            text_parts.clear()
            link_chars = 0

        def pop_element() -> str:
            tag = nodes[stack.pop()].tag
            open_tags[tag] -= 1
            return tag

        def push_element(tag: str, signature: str, weight: float) -> None:
            while tag in _BLOCK_TAGS and (
                (top := nodes[stack[-1]].tag) == "p"
                or top in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                pop_element()
            parent = nodes[stack[-1]]
            label = f"{tag} {signature}"
            parent.seen[label] = occurrence = (
                1 if tag in _PARAGRAPH_TAGS else parent.seen.get(label, 0) + 1
            )
            parent.style = xxhash.xxh3_64_intdigest(label, parent.style) >> 1
            key = xxhash.xxh3_64_intdigest(label, parent.key + occurrence) >> 1
            if index_by_key.setdefault(key, len(nodes)) == len(nodes):
                nodes.append(Node(key, stack[-1], tag, bool(signature), weight))
            stack.append(index_by_key[key])
            open_tags[tag] += 1

        parts = [None, None, None, None, *_MARKUP.split(source)]
        for closing, tag, attributes, text in zip(
            parts[1::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            tag = tag and tag.lower()
            if tag == "a":
                link_depth = 0 if closing else len(stack)
            if tag == "code" or tag in _BLOCK_TAGS:
                in_code = tag == "code" and not closing
            if not tag or tag in _VOID_TAGS or tag in ("html", "head", "body"):
                pass
            elif tag in _BREAK_TAGS:
                text_parts.append(" ")
            elif closing:
                if open_tags[tag] or tag in _BLOCK_TAGS:
                    flush_block()
                while open_tags[tag] and pop_element() != tag:
                    pass
            else:
                signature, weight = self._attributes(attributes)
                # Ignore boilerplate hints here: heading ids are anchors, and classes in code are syntax highlighting.
                if weight and (tag in _HEADING_TAGS or open_tags["pre"] or in_code):
                    weight = 1.0
                needs_node = (
                    weight <= _CALLED or tag in _CONTROL_TAGS or open_tags[tag]
                ) and not attributes.endswith("/")
                if tag in _BLOCK_TAGS or needs_node:
                    flush_block()
                    push_element(tag, signature, weight)
            if link_depth > len(stack):
                link_depth = 0
            if text:
                text_parts.append(_unescape_html(text) if "&" in text else text)
                link_chars += len(text_parts[-1]) if link_depth else 0
        flush_block()
        return nodes, blocks


def _subtree_totals(nodes: list[Node], values: list[int]) -> list[int]:
    for i in range(len(nodes) - 1, 0, -1):
        values[nodes[i].parent] += values[i]
    return values


def assign_roles(nodes: list[Node], use_markup: bool) -> None:
    """Set each node's ``role``, and set its ``weight`` to the minimum markup weight of the node and its ancestors.

    An element that contains the main heading and most of the text is not penalised for being a form or for a name such
    as "sidebar-left". An article's own header is not penalised either. If ``use_markup`` is false, only main headings
    get a role and all weights are reset to 1.
    """
    subtree_chars = _subtree_totals(nodes, [node.chars for node in nodes])
    main_tag_counts = _subtree_totals(
        nodes, [node.tag in ("h1", "main") for node in nodes]
    )
    in_article = [False] * len(nodes)
    in_main = [False] * len(nodes)
    for i, node in enumerate(nodes[1:], 1):
        node.role = HEADLINE if node.tag == "h1" else OTHER
        if not use_markup:
            node.weight = 1.0
            continue
        in_article[i] = in_article[node.parent] or node.tag == "article"
        in_main[i] = in_main[node.parent] or node.tag in ("article", "main")
        wraps_page = main_tag_counts[i] and 2 * subtree_chars[i] > subtree_chars[0]
        has_article_heading = main_tag_counts[i] and in_main[i]
        if node.weight and (wraps_page or has_article_heading):
            node.weight = 1.0
        is_exempt = (wraps_page and node.tag == "form") or (
            has_article_heading and node.tag == "header"
        )
        if node.tag in _CONTROL_TAGS or (
            node.tag in _BOILERPLATE_TAGS and not is_exempt
        ):
            node.weight = min(node.weight, _CALLED)
        if node.tag in ("article", "main"):
            node.role = HOLDER
        elif (
            in_article[i]
            and node.role == OTHER
            and node.weight == 1
            and node.tag not in _WRAPPER_TAGS
        ):
            node.role = PROSE if node.tag in _HEADING_TAGS or not node.named else OTHER
        node.weight = min(node.weight, nodes[node.parent].weight)
