"""Tokenize HTML into tags and text in linear time.

The standard library's parser takes quadratic time on unclosed tags and comments, so a single malformed page could
stall a task. Like a browser, this tokenizer treats unclosed constructs as extending to the end of the page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<slash>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
# End tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}\b|\Z", re.I)
    for name in ("script", "style", "textarea", "title")
}
# Truncate to eight digits, which already exceeds the Unicode range. Python rejects integers with thousands of digits.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Tag(NamedTuple):
    """A start or end tag. ``attributes`` is ``None`` for end tags. Tag and attribute names are lowercase."""

    name: str
    attributes: dict[str, str] | None


def tokens(page: str) -> Iterator[Tag | str]:
    """Yield a page's tags and the unescaped text between them, skipping comments, scripts and other raw text."""
    position = 0
    while position < len(page):
        match = _MARKUP.search(page, position)
        if text := page[position : match.start() if match else None]:
            yield html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        position = match.end() if match else len(page)
        if not match or not match["name"]:
            continue
        name, raw_attributes = match["name"].lower(), match["rest"]
        if not match["slash"]:
            yield Tag(
                name,
                {
                    key.lower(): value.strip("\"'")
                    for key, value in _ATTRIBUTE.findall(raw_attributes)
                },
            )
        if match["slash"] or raw_attributes.endswith("/"):
            yield Tag(name, None)
        elif name in _RAW_TEXT_ENDS:
            position = _RAW_TEXT_ENDS[name].search(page, position).start()
