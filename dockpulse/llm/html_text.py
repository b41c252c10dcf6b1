"""Extract visible text, title, meta tags and links from HTML, tolerating malformed nesting."""

import codecs
import html
import re
from typing import NamedTuple

_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
# Number of leading bytes that browsers scan for a charset declaration.
_CHARSET_SNIFF_BYTES = 1024

# Unclosed constructs match to the end of the input, so the patterns never need to backtrack.
_REST_OF_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+>?"""
_HIDDEN_CONTENT = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|(script|style|template|noscript|title)(?![\w-]){_REST_OF_TAG}"
    r"(.*?)(?:</\1\s*>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_TAG = re.compile(rf"<(/?[A-Za-z][^\s/>]*+|[!?])({_REST_OF_TAG})")
_ATTRIBUTE = re.compile(
    r"""([^\s=/>]++)\s*+(?:=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)

# Elements whose opening and closing tags produce a line break.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary "
    "table td th tr ul".split()
)
# Elements that link to another resource, mapped to the attribute that holds the URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}


class Page(NamedTuple):
    """Content extracted from an HTML page. Each link has its unresolved URL and source element."""

    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def decode(body: bytes, content_type: str) -> str:
    """Decode ``body`` using the charset from its BOM, header or markup, falling back to UTF-8."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    charset_match = _CHARSET.search(
        content_type.encode() + b" " + body[:_CHARSET_SNIFF_BYTES]
    )
    if charset_match and not body.startswith(codecs.BOM_UTF8):
        try:
            return body.decode(charset_match[1].decode(), "replace").encode().decode()
        except (LookupError, UnicodeError):
            return body.decode("utf-8", "replace")
    return body.decode("utf-8-sig", "replace")


def parse_page(markup: str) -> Page:
    """Parse HTML. The title and each block become one line of text, with whitespace collapsed."""
    sections = _HIDDEN_CONTENT.split(markup)
    hidden_elements = zip(sections[1::3], sections[2::3])
    titles = [
        content for tag, content in hidden_elements if tag and tag.lower() == "title"
    ]
    title = _normalize_text(titles[0]) if titles else None

    parts = _TAG.split("".join(sections[::3]))
    lines, metas, links = [[parts[0]]], [], []
    for tag, raw_attributes, text in zip(parts[1::3], parts[2::3], parts[3::3]):
        tag = tag.lower()
        if tag.lstrip("/") in _BLOCK_TAGS:
            lines.append([])
        elif tag == "meta":
            metas.append(_parse_attributes(raw_attributes))
        elif tag in _LINK_ATTRIBUTES and (
            url := _parse_attributes(raw_attributes).get(_LINK_ATTRIBUTES[tag])
        ):
            links.append(
                {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
            )
        if text:
            lines[-1].append(text)
    blocks = (_normalize_text("".join(line)) for line in lines if line)
    return Page("\n".join(filter(None, [title, *blocks])), title, metas, links)


def _normalize_text(text: str) -> str:
    return " ".join(_unescape(text).split())


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(raw_attributes)
    return {name.lower(): _unescape("".join(value)) for name, *value in matches}


def _unescape(text: str) -> str:
    """Unescape character references. Return ``text`` as is if one exceeds Python's digit limit."""
    try:
        return html.unescape(text)
    except ValueError:
        return text
