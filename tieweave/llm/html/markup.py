"""HTML tag categories, and content and boilerplate hints derived from tags and attributes."""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

# Labels elements in training pages as content ("keep") or boilerplate ("drop"). The innermost label takes precedence.
ANNOTATION = "data-extract"

# Elements without content, and elements whose content is not rendered as page text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
OPAQUE_TAGS = "script style title noscript template textarea iframe svg canvas audio video object".split()

# Elements that delimit text blocks, grouped by structural role.
_BLOCK_GROUPS = (
    "p",
    "h1",
    "h2 h3 h4 h5 h6",
    "blockquote pre figure figcaption caption details summary",
    "li dt dd",
    "ul ol dl",
    "td th",
    "table thead tbody tfoot tr",
    "div section center hgroup",
    "article",
    "main",
    "html head body",
    "header",
    "form fieldset",
    "nav menu aside footer address dialog",
)
TEXT, PARAGRAPH, TITLE = 0, 1, 2
BLOCK_KINDS = {
    tag: kind
    for kind, group in enumerate(_BLOCK_GROUPS, PARAGRAPH)
    for tag in group.split()
}
INLINE = len(_BLOCK_GROUPS) + 1
ROOT = len(_BLOCK_GROUPS) + 2

# Open elements that a start tag closes implicitly.
CLOSED_BY_BLOCKS = frozenset("p head h1 h2 h3 h4 h5 h6".split())
_ALSO_CLOSED_BY = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
CLOSED_BY = {
    tag: CLOSED_BY_BLOCKS | set(closed_tags.split())
    for tag, closed_tags in _ALSO_CLOSED_BY.items()
}

# Punctuation that ends a sentence or clause.
PUNCTUATION = ".,。、"

# Maps each hint category to (tags, keywords common in class names, IDs and roles).
HINT_CATEGORIES = {
    "article": ("article", "article entry post story prose"),
    "content": ("main", "content main body text"),
    "menu": (
        "nav menu",
        "nav navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar skip toc",
    ),
    "header": ("header", "header head masthead logo brand"),
    "footer": (
        "footer address",
        "footer foot contentinfo copyright legal colophon imprint",
    ),
    "sidebar": (
        "aside",
        "side aside rail widget complementary related recommended popular trending teaser",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent gdpr notice banner alert modal popup overlay dialog disclaimer",
    ),
    "advert": (
        "",
        "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo",
    ),
    "comments": (
        "",
        "comment comments reply replies responses discussion disqus feedback",
    ),
    "form": ("form fieldset", "form search newsletter subscribe signup login"),
    "tools": ("", "share sharing social tags meta byline author print"),
    "control": ("button select label", "button btn"),
    "hidden": ("", "hidden invisible"),
}
HINT_FLAGS = {category: 1 << bit for bit, category in enumerate(HINT_CATEGORIES)}
CONTENT_MASK = HINT_FLAGS["article"] | HINT_FLAGS["content"]
BOILERPLATE_MASK = sum(HINT_FLAGS.values()) & ~CONTENT_MASK

# An inline element becomes a node only if it has one of these hints, as it may need to be removed from its block.
INLINE_BOILERPLATE_MASK = (
    HINT_FLAGS["advert"]
    | HINT_FLAGS["notice"]
    | HINT_FLAGS["control"]
    | HINT_FLAGS["hidden"]
)

_TAG_HINTS = {
    tag: HINT_FLAGS[category]
    for category, (tags, _) in HINT_CATEGORIES.items()
    for tag in tags.split()
}
_WORD_HINTS = {
    word: HINT_FLAGS[category]
    for category, (_, words) in HINT_CATEGORIES.items()
    for word in words.split()
}

# Neutral words that are often concatenated with a hint keyword, as in "topnav" and "adbox".
_FILLER_WORDS = "top bottom left right site page user inline bar box area block list section unit wrap wrapper container"
_WORD_HINTS |= dict.fromkeys(_FILLER_WORDS.split(), 0)
_MAX_WORD_LENGTH = max(map(len, _WORD_HINTS))

# Matches modifier classes such as "has-sidebar", which describe a property of the element rather than its role.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:has|with|without|no|category|tag|overflow)[-_]\S+"
)

_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@lru_cache(maxsize=1024)
def describe(tag: str, attributes: str) -> tuple[int, int, int | None]:
    """Return an element's hint bitmask, a hash of its tag and first class, and its annotation (or None)."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    hints = _TAG_HINTS.get(tag, 0)
    for name in attrs.keys() & _NAMING_ATTRIBUTES:
        for word in _WORD.findall(_DESCRIPTIVE_CLASS.sub("", attrs[name])):
            hints |= _get_word_hints(word.lower())
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _INVISIBLE_STYLE.search(attrs.get("style", ""))
    ):
        hints |= HINT_FLAGS["hidden"]
    style_hash = zlib.crc32(
        " ".join([tag, *attrs.get("class", "").split()[:1]]).encode()
    )
    return hints, style_hash, {"keep": 1, "drop": 0}.get(attrs.get(ANNOTATION))


@lru_cache(maxsize=4096)
def _get_word_hints(word: str) -> int:
    """Return the hint bitmask for a known word or a concatenation of two known words."""
    if word in _WORD_HINTS:
        return _WORD_HINTS[word]
    for split_index in range(_MAX_WORD_LENGTH + 1):
        if word[:split_index] in _WORD_HINTS and word[split_index:] in _WORD_HINTS:
            return _WORD_HINTS[word[:split_index]] | _WORD_HINTS[word[split_index:]]
    return 0
