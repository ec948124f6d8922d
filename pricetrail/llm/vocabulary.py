"""Vocabulary loaders for published tokenizers, and their shared BPE merge algorithm."""

import base64
import heapq
import os
from collections.abc import Mapping
from pathlib import Path
from typing import AnyStr

import sentencepiece

SPACE_MARK = "▁"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_byte_ranks(path: str) -> dict[bytes, int]:
    """Read the rank of each piece from a ``.tiktoken`` file. The rank is also the token ID."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} lacks a piece for some byte, so it can't encode every text."
        )
    return ranks


def read_piece_ranks(path: str) -> dict[str, float]:
    """Read the merge rank of each normal piece from a SentencePiece BPE model. Lower ranks merge first.

    The model must use byte fallback and apply no normalization beyond escaping spaces and adding a dummy prefix.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = (
        index
        for index in range(len(model))
        if not any(check(index) for check in special_checks)
    )
    ranks = {model.id_to_piece(index): -model.get_score(index) for index in normal_ids}

    sample_text = " Ａ  ﬁne\tTokenisation \U0010fffd"
    pieces = merge_by_rank(f" {sample_text}".replace(" ", SPACE_MARK), ranks)
    expected = [
        [piece] if piece in ranks else [f"<0x{byte:02X}>" for byte in piece.encode()]
        for piece in pieces
    ]
    if model.encode(sample_text, out_type=str) != [
        token for tokens in expected for token in tokens
    ]:
        raise ValueError(
            f"{path} is not a BPE model with byte fallback that leaves texts unnormalised."
        )
    return ranks


def merge_by_rank(word: AnyStr, ranks: Mapping[AnyStr, float]) -> list[AnyStr]:
    """Tokenize ``word`` by merging adjacent pieces, lowest rank first and leftmost on ties, in O(n log n) time."""
    size = len(word)
    end_by_start = {start: start + 1 for start in range(size)}
    start_by_end = {start + 1: start for start in range(size)}
    merge_heap = []

    def push_candidate(middle: int) -> None:
        if (
            0 < middle < size
            and (rank := ranks.get(word[start_by_end[middle] : end_by_start[middle]]))
            is not None
        ):
            heapq.heappush(
                merge_heap, (rank, start_by_end[middle], middle, end_by_start[middle])
            )

    for middle in range(1, size):
        push_candidate(middle)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [word[start:end] for start, end in end_by_start.items()]
