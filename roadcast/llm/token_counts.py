"""Count greedy longest-match word pieces in linear time, without materializing the pieces.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021), except that each failure
link stores only the number of pieces it pops.
"""

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from roadcast.llm.rows import pack_columns, unpack_columns

# The trie has at most one node per vocabulary byte, so this limits the broadcast size.
MAX_VOCABULARY_BYTES = 4 * 2**20

_MAX_CACHED_WORDS = 2**18
_MAX_CACHED_WORD_LENGTH = 64
_ROOT = 0
_COUNTS_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("n_words", "n_tokens", "n_unknown")]
)

# Per node: children keyed by byte, failure link (or None), and number of failure pops.
Automaton = tuple[list[dict[int, int]], list[int | None], list[int]]


class PieceCountCache(dict):
    """A bounded cache of `count_pieces` results, keyed by word.

    Long words are not cached, to avoid retaining encoded data or entire texts without spaces.
    """

    def __init__(self, automaton: Automaton, capacity: int = _MAX_CACHED_WORDS):
        self._automaton = automaton
        self._capacity = capacity

    def __missing__(self, word: bytes) -> int:
        count = count_pieces(self._automaton, word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= self._capacity:
                self.clear()
            self[word] = count
        return count


def count_tokens(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` to every row, without a shuffle.

    Text is split on ASCII whitespace. Each word is tokenized left to right into the longest
    matching `pieces`; the first must have a leading space, as in `vocabulary.read_pieces`. A word
    that cannot be tokenized is unknown and counts as one token. There is no limit on word length.

    Null and blank texts have zero counts. Rows are counted independently, regardless of ID.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(build_automaton(pieces))

    @arrow_udf("n_words BIGINT, n_tokens BIGINT, n_unknown BIGINT")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_piece_count = PieceCountCache(automaton.value).__getitem__

        def count_text(text: bytes | None) -> tuple[int, int, int]:
            counts = list(map(get_piece_count, (text or b"").split()))
            n_unknown = counts.count(0)
            return len(counts), sum(counts) + n_unknown, n_unknown

        for texts in batches:
            yield pa.array([count_text(text.as_py()) for text in texts], _COUNTS_TYPE)

    with_counts = pack_columns(docs, "binary(text) AS bytes").select(
        "given", count("bytes").alias("counts")
    )
    return unpack_columns(
        with_counts, **{field.name: f"counts.{field.name}" for field in _COUNTS_TYPE}
    )


def build_automaton(pieces: Iterable[bytes]) -> Automaton:
    """Build a trie of the pieces, with a failure link at each node.

    When the next byte has no transition, greedy matching pops the longest pieces off the consumed
    input until the remaining suffix is a path in the trie. The link points to that suffix's node.
    """
    pieces = set(pieces) - {b""}
    if sum(map(len, pieces)) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"a vocabulary may hold at most {MAX_VOCABULARY_BYTES} bytes")
    children, terminal_nodes = [{}], set()
    for piece in pieces:
        node = _ROOT
        for byte in piece:
            node = children[node].setdefault(byte, len(children))
            if node == len(children):
                children.append({})
        terminal_nodes.add(node)

    links = [None] * len(children)
    pops = [0] * len(children)
    queue = deque([_ROOT])
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                links[node], pops[node] = _ROOT, 1
                continue
            fallback, n_popped = links[parent], pops[parent]
            while fallback is not None and byte not in children[fallback]:
                fallback, n_popped = links[fallback], n_popped + pops[fallback]
            if fallback is not None:
                links[node], pops[node] = children[fallback][byte], n_popped
    return children, links, pops


def count_pieces(automaton: Automaton, word: bytes) -> int:
    """Count a word's pieces in a single pass, returning 0 if it cannot be tokenized."""
    children, links, pops = automaton
    node, count = _ROOT, 0
    for byte in b" " + word:
        while byte not in children[node]:
            node, count = links[node], count + pops[node]
            if node is None:
                return 0
        node = children[node][byte]
    while node != _ROOT:
        node, count = links[node], count + pops[node]
        if node is None:
            return 0
    return count
