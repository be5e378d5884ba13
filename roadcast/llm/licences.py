"""Detect licences by hashing canonicalized text, following the SPDX matching guidelines.

Matching is exact after meaning-preserving normalization. Adding or changing a single word, such as
"not", produces a different digest, as a compliance check requires.
"""

from pyspark.sql import DataFrame

from roadcast.functions.sql import Sql, aggregate, compute_once, let
from roadcast.llm.rows import (
    KEY,
    join_sparse_lookup,
    broadcast_if_small,
    pack_columns,
    unpack_columns,
)

# Maps spelling variants to their canonical form. Stems also match inflected forms.
EQUIVALENTS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licence": "license",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# A copyright line must have a copyright symbol, a year or a placeholder. A line that merely starts
# with the word, as in "copyright notice and this permission notice", is part of the licence body.
_INDENT_PATTERN = r"^[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_PATTERN = r"(?:copyright[ \t:,]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\) *+\d{4})"
_LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t])"
# This phrase often follows the copyright on its own line, so it is also excluded from the body.
_RIGHTS_RESERVED_TEXT = "allrightsreserved"


def scan_licences(docs: DataFrame, known_licences: DataFrame) -> DataFrame:
    """Match each document and its sentences against the `(licence, text)` rows of `known_licences`.

    Adds two columns. `licence` is the licence matching the entire document, such as a LICENSE file,
    or null if there is none. `licences` is a sorted array of that licence and any that match an
    entire sentence, such as a notice. A line break also ends a sentence.

    Matching ignores case, punctuation, whitespace, comment and list markers and copyright lines,
    and normalizes the spellings in `EQUIVALENTS`. Only matching digests are shuffled.

    Texts that are null, empty or contain only ignored content never match. If several known texts
    share a canonical form, all are listed and `licence` is the first by name. Duplicate rows get
    the same result.
    """
    catalogue = (
        _canonicalize_texts(known_licences.where("licence IS NOT NULL"), "licence")
        .selectExpr("licence", f"sha2({_licence_body('canonical')}, 256) AS digest")
        .where("digest != sha2('', 256)")
        .distinct()
    )
    segments_expr = rf"array_prepend(array_distinct(split(canonical, '[CS\n]')), {_licence_body('canonical')})"
    digests = (
        _canonicalize_texts(docs, KEY)
        .selectExpr("key", f"posexplode({segments_expr}) AS (place, unit)")
        .selectExpr(
            "key", "place = 0 AS is_entire", compute_once(digest="sha2(unit, 256)")
        )
    )
    matches = aggregate(
        digests.join(broadcast_if_small(catalogue), "digest"),
        ["key"],
        "min(licence) FILTER (WHERE is_entire) AS licence",
        "sort_array(collect_set(licence)) AS licences",
    )
    return unpack_columns(
        join_sparse_lookup(pack_columns(docs, KEY), matches, "left"),
        licence="licence",
        licences="coalesce(licences, array())",
    )


def _canonicalize_texts(texts: DataFrame, passthrough_expr: Sql) -> DataFrame:
    """Normalize `text` into `canonical`, keeping only significant letters, digits and line breaks.

    The text is lowercased, so `C` can mark a copyright line and `S` a sentence boundary.
    """
    expr = f"regexp_replace(lower(text), r'(?md){_INDENT_PATTERN}{_COPYRIGHT_PATTERN}', 'C')"
    expr = (
        f"regexp_replace({expr}, r'(?md){_INDENT_PATTERN}{_LIST_MARKER_PATTERN}', '')"
    )
    expr = rf"regexp_replace({expr}, r'[.!?][ \t]', 'S')"
    expr = rf"regexp_replace(replace({expr}, '&', 'and'), r'[^\p{{L}}\p{{N}}\n]+', '')"
    for variant, replacement in EQUIVALENTS.items():
        expr = f"replace({expr}, '{variant}', '{replacement}')"
    return texts.selectExpr(passthrough_expr, "text").selectExpr(
        "*", compute_once(canonical=expr)
    )


def _licence_body(canonical: Sql) -> Sql:
    """Strip copyright lines and concatenate the rest, so line wrapping does not affect matching."""
    joined_expr = rf"regexp_replace({canonical}, r'C.*|[S\n]', '')"
    body_expr = f"if(joined = '{_RIGHTS_RESERVED_TEXT}', joined, replace(joined, '{_RIGHTS_RESERVED_TEXT}', ''))"
    return let("joined", joined_expr, body_expr)
