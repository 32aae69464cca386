"""SentencePiece BPE model and an exact backtracking encoder for single words.

BPE repeatedly merges the adjacent pair that forms the highest-scoring piece, taking the leftmost on ties. A sequence
of pieces is a valid BPE encoding if and only if every adjacent pair, re-encoded on its own, gives the same two pieces
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoding can therefore be found with a
left-to-right search, and because each prefix has a unique encoding, no position is explored twice.
"""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from io import BytesIO
from itertools import pairwise
from math import inf
from pathlib import Path
from typing import Self

import ahocorasick

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
PAIR_CACHE_SIZE = 1 << 18


class PieceType(IntEnum):
    """Piece types, with the values used in SentencePiece model files."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
            if wire_type
            else read_varint()
        )


@dataclass(frozen=True)
class PieceModel:
    """BPE vocabulary in id order, with space markers replaced by spaces. ``scores`` covers only mergeable pieces."""

    pieces: list[str]
    kinds: list[int]
    scores: dict[str, float]
    adds_space: bool = True
    unknown_text: str = " \N{DOUBLE QUESTION MARK} "

    @classmethod
    def read(cls, model_file: str) -> Self:
        """Load a model file, raising ValueError if its settings would make the ids differ from SentencePiece's."""
        fields = list(_fields(Path(model_file).read_bytes()))
        entries = [
            dict(_fields(value)) for field_number, value in fields if field_number == 1
        ]
        trainer_spec, normalizer_spec, denormalizer_spec = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (2, 3, 5)
        )
        pieces = [entry[1].decode().replace(SPACE_MARKER, " ") for entry in entries]
        piece_types = [entry.get(3, PieceType.NORMAL.value) for entry in entries]
        unsupported = {
            "is not of the merge type": trainer_spec.get(3) != 2,
            "has no byte fallback": not trainer_spec.get(35),
            "puts spaces after words": trainer_spec.get(24),
            "has normalisation rules": normalizer_spec.get(2)
            or denormalizer_spec.get(2),
            "does not keep spaces as they are": normalizer_spec.get(4, True)
            or not normalizer_spec.get(5, True),
            "has unused pieces": PieceType.UNUSED in piece_types,
            "has pieces with unmarked spaces": any(
                b" " in entry[1] for entry in entries
            ),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(f"{model_file} {' and '.join(reasons)}")
        scores = {
            piece: struct.unpack("<f", entry.get(2, bytes(4)))[0]
            for piece, piece_type, entry in zip(pieces, piece_types, entries)
            if piece_type == PieceType.NORMAL
        }
        unknown_text = (
            trainer_spec[44].decode() if 44 in trainer_spec else cls.unknown_text
        )
        return cls(
            pieces,
            piece_types,
            scores,
            bool(normalizer_spec.get(3, True)),
            unknown_text,
        )

    @property
    def user_defined(self) -> list[str]:
        """User-defined pieces, such as chat turn markers, which are split out before BPE and never merged."""
        return [
            piece
            for piece, piece_type in zip(self.pieces, self.kinds)
            if piece_type == PieceType.USER_DEFINED
        ]

    def merged(self, text: str) -> list[str]:
        """Apply BPE merges to a text. Takes quadratic time, so it is only meant for inputs of one or two pieces."""
        symbols, get_score = list(text), self.scores.get
        while len(symbols) > 1:
            scores = [
                get_score(left + right, -inf) for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -inf:
                break
            index = scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)
        return symbols


class BacktrackingEncoder:
    """Splits words into the same pieces as BPE merging. Out-of-vocabulary characters are emitted individually."""

    def __init__(self, model: PieceModel):
        reachable = {
            piece
            for piece in model.scores
            if len(piece) > 1 and model.merged(piece) == [piece]
        }
        self._automaton = ahocorasick.Automaton()
        self._shorter = {}
        for piece in reachable:
            self._automaton.add_word(piece, (len(piece) - 1, piece))
            prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
            self._shorter[piece] = next(
                filter(reachable.__contains__, prefixes), piece[0]
            )
        self._automaton.make_automaton()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(
            lambda left, right: model.merged(left + right) == [left, right]
        )
        longest_first = sorted(model.user_defined, key=len, reverse=True)
        self._markers = (
            re.compile(f"({'|'.join(map(re.escape, longest_first))})")
            if longest_first
            else None
        )

    def split(self, word: str) -> list[str]:
        """Split a word into pieces, extracting user-defined pieces first by leftmost-longest match."""
        if not self._markers:
            return self._search(word)
        segments = enumerate(self._markers.split(word))
        return [
            piece
            for index, segment in segments
            for piece in ([segment] if index % 2 else self._search(segment))
        ]

    def _search(self, word: str) -> list[str]:
        """Greedily select the longest piece compatible with the previous one, backtracking when there is none."""
        longest_prefix = self._shorter
        is_compatible = self._compatible
        word_length = len(word)
        if word in longest_prefix:
            return [word]
        longest_match = [*word, None]
        # Among matches with the same start position, the automaton reports the longest last.
        for last_index, (last_offset, piece) in (
            self._automaton.iter(word) if longest_prefix else ()
        ):
            longest_match[last_index - last_offset] = piece
        failed_bitset = bytearray(word_length // 8 + 1)
        pieces = []
        pos = 0
        piece = longest_match[0]
        while pos < word_length:
            if piece is None:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                pos -= len(piece)
            end = pos + len(piece)
            if failed_bitset[end >> 3] >> (end & 7) & 1 or (
                pieces and not is_compatible(pieces[-1], piece)
            ):
                piece = longest_prefix.get(piece)
            else:
                pieces.append(piece)
                pos, piece = end, longest_match[end]
        return pieces
