"""SQL expressions for parsing and canonicalizing URLs."""

from string import ascii_letters, digits

from roadcast.functions.sql import Sql, let
from roadcast.llm.text import ascii_lower

_URL_PARTS_PATTERN = r"r'://([^/?#]*)([^?#]*)\??([^#]*)'"
# Tracking parameters identify the traffic source, not the requested resource.
_TRACKING_PARAM_PATTERN = "'(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)'"
# Characters that are equivalent to their percent-encoded form (RFC 3986).
_UNRESERVED = f"{ascii_letters}{digits}-._~"


def host(url: Sql) -> Sql:
    """Extract the lowercase host, from the first `://` to the next `/`, `?` or `#`, or ''."""
    return ascii_lower(_extract_url_part(url, 1))


def path(url: Sql) -> Sql:
    """Extract the path, from the end of the host to the next `?` or `#`, or '' if absent."""
    return _extract_url_part(url, 2)


def site(url: Sql) -> Sql:
    """Return the host without user info, a leading `www.`, a trailing dot or port 80 or 443."""
    return rf"regexp_replace({host(url)}, r'^(.*@)?(www\.)?|\.?(:80|:443)?\z', '')"


def canonical(url: Sql) -> Sql:
    """Canonicalize a URL to `site/path?query`, or to an empty string if it has no host.

    Removes the scheme, fragment, tracking parameters, dot segments, repeated and trailing slashes
    and unnecessary escapes, and sorts the remaining parameters. Path and query case is preserved.
    """
    raw_segments = f"filter(split({_normalize_percent_encoding(path(url))}, '/'), step -> step NOT IN ('', '.'))"
    parent_segments = "slice(above, 1, greatest(size(above) - 1, 0))"
    resolved_segments = f"""aggregate(
        steps,
        CAST(array() AS ARRAY<STRING>),
        (above, step) -> if(step = '..', {parent_segments}, array_append(above, step)))"""
    segments = let(
        "steps",
        raw_segments,
        f"if(array_contains(steps, '..'), {resolved_segments}, steps)",
    )
    parameters = f"""filter(
        split({_normalize_percent_encoding(_extract_url_part(url, 3))}, '&'),
        pair -> pair != '' AND pair NOT RLIKE {_TRACKING_PARAM_PATTERN})"""
    query = f"nullif(array_join(sort_array({parameters}), '&'), '')"
    canonical_url = (
        f"concat_ws('?', concat(name, '/', array_join({segments}, '/')), {query})"
    )
    return let("name", site(url), f"if(name = '', '', {canonical_url})")


def _extract_url_part(url: Sql, group_index: int) -> Sql:
    return f"regexp_extract(coalesce({url}, ''), {_URL_PARTS_PATTERN}, {group_index})"


def _normalize_percent_encoding(text: Sql) -> Sql:
    """Decode percent-encoded unreserved characters and uppercase all other escapes."""
    unreserved_hex = "|".join(f"{ord(character):02X}" for character in _UNRESERVED)
    return f"""array_join(transform(split({text}, '(?=%)'), piece -> CASE
        WHEN piece NOT RLIKE '^%[0-9A-Fa-f]{{2}}' THEN piece
        WHEN piece RLIKE '(?i)^%({unreserved_hex})'
            THEN string(unhex(substr(piece, 2, 2))) || substr(piece, 4)
        ELSE upper(left(piece, 3)) || substr(piece, 4)
    END), '')"""
