"""Locate tokenizer files and load SentencePiece vocabularies."""

from __future__ import annotations

import os

from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"


def tokenizer_file(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {file_name}")
    return os.path.join(directory, file_name)


class PieceVocabulary:
    """The `ids` and `scores` of a SentencePiece model's regular pieces, plus `byte_ids` if it uses byte fallback."""

    def __init__(self, model_proto: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model_proto)
        self.size = processor.get_piece_size()
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        regular_ids = [
            piece_id
            for piece_id in range(self.size)
            if not any(check(piece_id) for check in special_checks)
        ]
        self.ids = {
            processor.id_to_piece(piece_id): piece_id for piece_id in regular_ids
        }
        self.scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in self.ids.items()
        }
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.byte_ids = byte_ids if all(map(processor.is_byte, byte_ids)) else None
