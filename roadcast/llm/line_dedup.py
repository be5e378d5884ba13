"""Deduplicate boilerplate lines across documents, such as menus, footers and cookie notices."""

from pyspark.sql import DataFrame

from roadcast.functions.sql import aggregate, compute_once
from roadcast.llm.rows import KEY, pack_columns, unpack_columns
from roadcast.llm.text import ascii_lower, lines, strip_whitespace
from roadcast.operators.joins import join_lookup
from roadcast.workspace import materialize

MIN_CHARS = 20
MIN_DOCUMENTS = 3

# Use two 64-bit hashes: a single hash would collide thousands of times across a trillion lines.
_DIGEST_COLUMNS = ["hash_a", "hash_b"]


def drop_shared_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove shared lines from `text`, and add `n_lines` (the original count) and `n_dropped`.

    Lines are compared after trimming whitespace and ASCII lowercasing. A line of at least
    `min_chars` code points that appears in `min_documents` or more documents is dropped from all of
    them except the one with the largest `doc_id`, which keeps every occurrence.

    Counting shuffles only hashes and uses partial aggregation, so a line in every document does not
    become a hot key. A null or empty text counts as one empty line and is returned empty. Duplicate
    rows count as one document and get the same result. Null ids sort first.
    """
    line_hashes = materialize(
        docs.selectExpr(KEY, "text")
        .selectExpr("key", f"posexplode({lines('text')}) AS (place, line)")
        .selectExpr("key", "place", f"{strip_whitespace('line')} AS line")
        .where(f"length(line) >= {min_chars}")
        .selectExpr("key", "place", f"{ascii_lower('line')} AS line")
        .selectExpr(
            "key.*", "place", "xxhash64(line) AS hash_a", "xxhash64(1, line) AS hash_b"
        )
    )
    doc_lines = line_hashes.select(*_DIGEST_COLUMNS, "doc_id", "text_hash").distinct()
    shared_lines = aggregate(
        doc_lines, _DIGEST_COLUMNS, "count(*) AS n_documents", "max(doc_id) AS keeper"
    ).where(f"n_documents >= {min_documents}")
    positions_to_drop = aggregate(
        join_lookup(line_hashes, shared_lines, _DIGEST_COLUMNS).where(
            "doc_id IS DISTINCT FROM keeper"
        ),
        ["struct(doc_id, text_hash) AS key"],
        "collect_set(place) AS dropped",
    )
    joined = join_lookup(
        pack_columns(docs, KEY), positions_to_drop, "key", "left"
    ).selectExpr(
        "given",
        "coalesce(dropped, array()) AS dropped",
        compute_once(parts=lines("given.text")),
    )
    retained_lines_expr = "transform(array_except(sequence(0, size(parts) - 1), dropped), place -> parts[place])"
    return unpack_columns(
        joined,
        text=rf"array_join({retained_lines_expr}, '\n')",
        n_lines="bigint(size(parts))",
        n_dropped="bigint(size(dropped))",
    )
