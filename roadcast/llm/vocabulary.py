"""Read pretrained tokenizer vocabularies. Word-initial pieces get a leading space."""

import base64
import json
from pathlib import Path

# Byte-level vocabularies store these bytes as is, and map all others to code points from 256 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
_TO_LATIN_1 = {256 + index: byte for index, byte in enumerate(_UNPRINTABLE)}


def read_pieces(path: str) -> set[bytes]:
    """Read the pieces in a local vocabulary file, inferring the format from its extension.

    - `.txt`: a WordPiece list, in which `##` marks a continuation piece.
    - `.json`: a `tokenizers` file with a WordPiece or a byte-level vocabulary.
    - `.tiktoken`: a base64-encoded piece and its rank on each line.
    - `.model`: a SentencePiece model.
    """
    readers = {
        ".txt": _read_wordpiece_vocab,
        ".json": _read_tokenizer_json,
        ".tiktoken": _read_tiktoken_vocab,
        ".model": _read_sentencepiece_model,
    }
    file = Path(path)
    if file.suffix not in readers:
        raise ValueError(f"{file.name} does not end in one of {', '.join(readers)}")
    return readers[file.suffix](file)


def _read_wordpiece_vocab(file: Path) -> set[bytes]:
    return {
        _encode_wordpiece(piece, "##")
        for piece in file.read_text("utf-8").split("\n")
        if piece
    }


def _read_tokenizer_json(file: Path) -> set[bytes]:
    tokenizer = json.loads(file.read_bytes())
    model = tokenizer["model"]
    if model.get("end_of_word_suffix"):
        raise ValueError(
            f"{file.name} marks the ends of words; word pieces mark their starts"
        )
    if prefix := model.get("continuing_subword_prefix"):
        return {_encode_wordpiece(piece, prefix) for piece in model["vocab"]}
    if (tokenizer.get("decoder") or {}).get("type") != "ByteLevel":
        raise ValueError(
            f"{file.name} holds neither a WordPiece nor a byte-level vocabulary"
        )
    special_tokens = {token["content"] for token in tokenizer["added_tokens"]}
    return {
        piece.translate(_TO_LATIN_1).encode("latin-1")
        for piece in {*model["vocab"]} - special_tokens
    }


def _read_tiktoken_vocab(file: Path) -> set[bytes]:
    return {
        base64.b64decode(line.split()[0]) for line in file.read_bytes().splitlines()
    }


def _read_sentencepiece_model(file: Path) -> set[bytes]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=str(file))
    pieces = set()
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            pieces.add(bytes([int(piece.strip("<>"), 16)]))
        elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
            pieces.add(piece.replace("▁", " ").encode())
    return pieces


def _encode_wordpiece(piece: str, continuation_prefix: str) -> bytes:
    is_continuation = (
        piece.startswith(continuation_prefix) and piece != continuation_prefix
    )
    return (
        piece.removeprefix(continuation_prefix) if is_continuation else f" {piece}"
    ).encode()
