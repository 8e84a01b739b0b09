"""Extract language signals from the visible text, markup and URL of raw web pages."""

from pyspark.sql import DataFrame

# Matches comments, scripts and styles (to the end of the page if unclosed), other tags and entities.
_MARKUP_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z)|[/!?a-z][^<>]*+>)|&#?\w++;"

# Capture the primary language code from the `html` element or a content-language meta tag.
_HTML_LANG_PATTERN = (
    r"(?i)<html\b[^<>]*?[\s:]lang\s*=\s*[\x22\x27]?([a-z]{2,3})(?![a-z])"
)
_META_LANG_PATTERN = r"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*[\x22\x27]?([a-z]{2,3})(?![a-z])"

# Captures a URL's host, excluding any scheme, user info and port.
_HOST_PATTERN = r"^\s*(?:(?:[a-zA-Z][\w+.-]*+:)?//)?(?:[^/?#@]*+@)?([^/?#:\s]*)"

# Matches a top-level domain, or a common second-level domain under a country code.
_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++)"


def parse_pages(pages_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `passthrough_cols` plus each page's visible `text`, `host` and `declared` language.

    `pages_df` needs `url` and `html`, which may be malformed or truncated. Missing values are null.
    """
    lang_exprs = (
        f"nullif(regexp_extract(html, r'{pattern}'), '')"
        for pattern in (_HTML_LANG_PATTERN, _META_LANG_PATTERN)
    )
    return pages_df.selectExpr(
        *passthrough_cols,
        f"regexp_replace(html, r'{_MARKUP_PATTERN}', ' ') AS text",
        f"nullif(trim(TRAILING '.' FROM lower(regexp_extract(url, r'{_HOST_PATTERN}'))), '') AS host",
        f"lower(coalesce({', '.join(lang_exprs)})) AS declared",
    )


def extract_suffix(host: str) -> str:
    """Build SQL for a host's domain suffix, such as `de` or `co.uk`; empty if it has no dots."""
    return rf"regexp_extract({host}, r'\.({_SUFFIX_PATTERN})$')"


def extract_domain(host: str) -> str:
    """Build SQL for a host's registered domain (suffix plus one label); empty if it has no dots."""
    return rf"regexp_extract({host}, r'(?:^|\.)([^.]++\.{_SUFFIX_PATTERN})$')"
