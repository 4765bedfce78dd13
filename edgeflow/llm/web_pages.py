"""Extract visible text and declared language from raw HTML, and host, domain and suffix from URLs.

Markup is parsed with Arrow's regular expressions, which run in linear time on any input.
"""

from __future__ import annotations

import html

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_MARKUP_PATTERN = r"(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script\s*>|$)|<style\b.*?(?:</style\s*>|$)|<[a-z/!?][^>]*(?:>|$)"

# Language declarations, in order of precedence.
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^>]*?[\s:]lang\s*=\s*["']?\s*(?P<code>[a-z]{2,3})[^a-z]""",
    r"""(?i)<meta\b[^>]*?content-language[^>]*?\scontent\s*=\s*["']?\s*(?P<code>[a-z]{2,3})[^a-z]""",
)

_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*?)\.?(?:[/?#:\s]|$)"
)
# Match the last two labels, or three for a country-code second-level domain such as co.uk.
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


def extract_visible_text(markup: pa.Array) -> pa.Array:
    """Strip tags, comments, scripts and styles, and unescape HTML character references."""
    stripped = pc.replace_substring_regex(markup, _MARKUP_PATTERN, " ")
    # Drop oversized numeric references: Python refuses to parse integers with thousands of digits, and no code point is that long.
    stripped = pc.replace_substring_regex(stripped, r"&#[0-9]{100}[0-9]*", " ")
    return pa.array(map(html.unescape, stripped.to_pylist()), pa.large_string())


def extract_declared_language(markup: pa.Array) -> pa.Array:
    """Return the primary subtag of the declared language, such as "pt" for pt-BR, or null if there is none."""
    language_codes = [
        pc.struct_field(pc.extract_regex(markup, pattern), "code")
        for pattern in _LANGUAGE_DECLARATION_PATTERNS
    ]
    return pc.utf8_lower(pc.coalesce(*language_codes))


def parse_url_parts(url: Column) -> list[Column]:
    """Return lowercase `host`, `domain` and `suffix` columns. All are empty strings if the URL has no host."""
    host = F.coalesce(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(""))
    domain = F.coalesce(
        F.nullif(F.regexp_extract(host, _DOMAIN_PATTERN, 1), F.lit("")), host
    )
    return [
        host.alias("host"),
        domain.alias("domain"),
        F.substring_index(host, ".", -1).alias("suffix"),
    ]
