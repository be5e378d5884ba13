"""Test the tokenizer automaton against greedy longest-match and another WordPiece implementation."""

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from roadcast.llm import queries
from roadcast.llm.token_counts import (
    PieceCountCache,
    build_automaton,
    count_pieces,
    count_tokens,
)
from roadcast.llm.vocabulary import read_pieces
from tests.llm.support import collect_sorted_by_id, make_documents_df, generate_text
from tests.support import rows

VOCABULARIES = st.sets(st.from_regex(rb" ?[abc]{0,4}", fullmatch=True), max_size=25)


@pytest.fixture(scope="module")
def vocabularies() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


def reference_token_count(pieces: set[bytes], word: bytes, longest: int = 64) -> int:
    remaining, count = b" " + word, 0
    while remaining:
        match_length = next(
            (
                n
                for n in range(min(len(remaining), longest), 0, -1)
                if remaining[:n] in pieces
            ),
            0,
        )
        if not match_length:
            return 0
        remaining, count = remaining[match_length:], count + 1
    return count


@settings(max_examples=300, deadline=None)
@given(
    VOCABULARIES, st.lists(st.from_regex(rb"[abc]{1,12}", fullmatch=True), max_size=8)
)
def test_automaton_matches_greedy_tokenization(pieces, words):
    automaton = build_automaton(pieces)
    for word in words:
        assert count_pieces(automaton, word) == reference_token_count(pieces, word)


def test_cache_size_is_bounded_for_many_or_long_words():
    cache = PieceCountCache(build_automaton([b" a", b"a"]), capacity=10)
    for length in [*range(1, 200), 100_000] * 2:
        assert cache[b"a" * length] == length
        assert sum(map(len, cache)) <= 10 * 64


def test_counts_match_hand_computed_values(spark):
    pieces = [b" a", b" abcdx", b"b", b"c", b"cdy", b"dz"]
    docs = make_documents_df(
        spark, ["abcdz", "abcdx\tabcd b\n", "a" + "b" * 500_000, " ", "", None]
    )
    counts = collect_sorted_by_id(
        count_tokens(docs, pieces), "n_words", "n_tokens", "n_unknown"
    )
    assert counts == [(1, 4, 0), (3, 3, 2), (1, 500_001, 0), *[(0, 0, 0)] * 3]


def test_counts_match_huggingface_wordpiece(spark, tmp_path):
    vocab = ["[UNK]", *"t th thing e ea w wh i s sh n l".split()]
    vocab += [
        f"##{piece}"
        for piece in "h t th ing er erer e a w ly y s sh nd d ou n g r".split()
    ]
    tokenizer = Tokenizer(
        models.WordPiece({token: token_id for token_id, token in enumerate(vocab)})
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "pieces.json"))
    (tmp_path / "pieces.txt").write_text("\n".join(vocab))
    pieces = read_pieces(str(tmp_path / "pieces.json"))
    assert pieces == read_pieces(str(tmp_path / "pieces.txt"))

    texts = [generate_text(seed) for seed in range(20)]
    counts = collect_sorted_by_id(
        count_tokens(make_documents_df(spark, texts), pieces), "n_tokens", "n_unknown"
    )
    assert counts == [
        (len(encoding.ids), encoding.ids.count(0))
        for encoding in map(tokenizer.encode, texts)
    ]


def test_json_and_tiktoken_formats_yield_same_pieces(vocabularies):
    json_path, tiktoken_path = (
        vocabularies / f"byte_bpe_50k.{suffix}" for suffix in ("json", "tiktoken")
    )
    assert read_pieces(str(json_path)) == read_pieces(str(tiktoken_path))


def test_rejects_vocabulary_with_end_of_word_markers(vocabularies):
    with pytest.raises(ValueError, match="ends of words"):
        read_pieces(str(vocabularies / "word_bpe_49k.json"))


def test_token_counts_query_matches_greedy_tokenization(
    spark, corpus_dir, corpus, vocabularies
):
    pieces = read_pieces(str(vocabularies / queries.VOCABULARY_FILE))
    texts = corpus.sql(
        "SELECT doc_id, encode(coalesce(text, '')) FROM documents"
    ).fetchall()
    expected = [
        (
            doc_id,
            len(text.split()),
            sum(reference_token_count(pieces, word) for word in text.split()),
            0,
        )
        for doc_id, text in texts
    ]
    assert rows(queries.token_counts(spark, corpus_dir)) == rows(expected)
