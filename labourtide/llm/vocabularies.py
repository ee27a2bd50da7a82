"""Readers for public tokenizer vocabulary files. The files are read once, on the driver."""

import base64
import math
import os
from pathlib import Path

import sentencepiece


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(tokenizer_dir, name)


def read_merge_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file into a mapping of tokens to merge ranks, which are also the token ids."""
    lines = filter(None, Path(path).read_bytes().splitlines())
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def read_piece_scores(path: str | Path) -> dict[str, float]:
    """Read the log probability of each non-special piece in a SentencePiece model.

    Unigram models store log probabilities directly. BPE models store integer ranks instead, so their pieces
    are assigned Zipf probabilities in id order.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id) for piece_id in piece_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(scores, start=1)
    }
