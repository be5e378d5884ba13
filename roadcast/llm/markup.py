"""Extract visible text and the declared language from raw HTML for language identification."""

from roadcast.functions.sql import Sql

# Unclosed comments, scripts, styles and tags match to the end of input, to avoid rescanning them.
_INVISIBLE_MARKUP_PATTERN = "|".join(
    [
        r"<!--.*?(?:-->|\z)",
        r"<(script|style)\b.*?(?:</\1\s*>|\z)",
        r"<[a-z/!?][^>]*>?",
        r"&#?\w{1,32};",
    ]
)
_LANG_ATTRIBUTE_PATTERN = r"<html\b[^<>]*?[\s:]lang\s*=\W{0,3}([a-z]{2,3})(?![a-z=])"
_LANG_HEADER_PATTERN = r"<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\W{0,3}([a-z]{2,3})(?![a-z=])"


def visible_text(html: Sql) -> Sql:
    """Replace every tag, comment, script, style and character entity with a space."""
    return f"regexp_replace({html}, r'(?is){_INVISIBLE_MARKUP_PATTERN}', ' ')"


def declared_language(html: Sql) -> Sql:
    """Extract the language code, without region, from `<html lang>` or else `Content-Language`."""
    candidates = [
        f"nullif(regexp_extract({html}, r'(?i){pattern}', 1), '')"
        for pattern in (_LANG_ATTRIBUTE_PATTERN, _LANG_HEADER_PATTERN)
    ]
    return f"lower(coalesce({', '.join(candidates)}))"
