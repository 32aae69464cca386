"""SentencePiece encoding and decoding that exactly matches the sentencepiece library.

Both directions are projections, so neither needs a shuffle. A merge cannot cross two bytes that are never adjacent in
any piece. Tasks split texts at all such boundaries, roughly into words, and encode each distinct word once.
"""

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from loadwright.llm.batches import (
    Columns,
    add_text_features,
    configure_arrow_batch_size,
    cache_per_worker,
)
from loadwright.llm.piece_model import (
    SPACE_MARKER,
    BacktrackingEncoder,
    PieceType,
    PieceModel,
)
from loadwright.llm.texts import (
    CHUNK_BYTES,
    UTF8_START_BYTE,
    TextBatch,
    sizes_to_bounds,
    window_starts,
)

MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_BYTES = 32
# Never occurs in valid UTF-8. Used as a placeholder for a control piece until the surrounding bytes are validated.
_CONTROL_BYTE = b"\xff"
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDCFF), "\N{REPLACEMENT CHARACTER}"
) | {0xDCFF: None}


def _parse_byte_piece(piece: str) -> int:
    """Return the byte value of a piece such as ``<0x0A>``."""
    return int(piece[1:-1], 16)


class _WordIdCache(dict):
    """Cache of packed ids by word. It stops growing once full, by which point it holds the frequent words."""

    def __init__(self, model: PieceModel):
        vocab = list(enumerate(zip(model.pieces, model.kinds)))
        self.split = BacktrackingEncoder(model).split
        self.ids = {
            piece: piece_id
            for piece_id, (piece, kind) in vocab
            if kind in (PieceType.NORMAL, PieceType.USER_DEFINED)
        }
        self.byte_ids = {
            _parse_byte_piece(piece): piece_id
            for piece_id, (piece, kind) in vocab
            if kind == PieceType.BYTE
        }

    def __missing__(self, word: bytes) -> bytes:
        piece_ids = array("i")
        for piece in self.split(word.decode()):
            if piece in self.ids:
                piece_ids.append(self.ids[piece])
            else:
                piece_ids.extend(self.byte_ids[byte] for byte in piece.encode())
        packed_ids = piece_ids.tobytes()
        if len(self) < MAX_CACHED_WORDS and len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = packed_ids
        return packed_ids


class _Encoder:
    def __init__(self, model: PieceModel):
        self.opening = b" " * model.adds_space
        self.word_ids = _WordIdCache(model)
        pieces = TextBatch.of(
            pa.array([*model.scores, *model.user_defined], pa.string())
        )
        pair_starts = window_starts(pieces.bounds, 2)
        self.parts = np.tile(UTF8_START_BYTE, (256, 1))
        self.parts[pieces.data[pair_starts], pieces.data[pair_starts + 1]] = False

    def _word_edges(self, texts: TextBatch) -> Iterator[np.ndarray]:
        """Yield word boundaries one chunk at a time, which keeps temporary arrays small for long texts."""
        last_boundary = 0
        for start in range(0, len(texts.data), CHUNK_BYTES):
            chunk = texts.data[start : start + CHUNK_BYTES + 1]
            is_word_end = np.zeros(min(len(chunk), CHUNK_BYTES), bool)
            is_word_end[: len(chunk) - 1] = self.parts.take(
                chunk[:-1].astype(np.uint16) << 8 | chunk[1:]
            )
            is_word_end[
                texts.bounds[
                    (texts.bounds > start) & (texts.bounds <= start + CHUNK_BYTES)
                ]
                - start
                - 1
            ] = True
            word_bounds = np.append(
                last_boundary, np.flatnonzero(is_word_end) + start + 1
            )
            last_boundary = word_bounds[-1]
            yield word_bounds

    def encode(self, texts: TextBatch) -> Columns:
        prefixed = TextBatch.of(
            pc.replace_substring(texts.to_arrow(), SPACE_MARKER, " ")
        ).wrap(self.opening, b"")
        texts = TextBatch.of(
            pc.if_else(texts.sizes > 0, prefixed.to_arrow(), texts.to_arrow())
        )
        id_chunks = [np.zeros(0, np.int32)]
        bounds = np.zeros(len(texts) + 1, np.int32)
        for word_bounds in self._word_edges(texts):
            unique_words, indices = TextBatch(
                texts.data[word_bounds[0] : word_bounds[-1]],
                word_bounds - word_bounds[0],
            ).distinct()
            packed_ids = list(
                map(
                    self.word_ids.__getitem__,
                    unique_words.to_numpy(zero_copy_only=False),
                )
            )
            encoded_words = TextBatch.of(
                pa.array(packed_ids, pa.large_binary()).take(indices)
            )
            id_chunks.append(encoded_words.data.view(np.int32))
            bounds += (
                encoded_words.bounds[np.searchsorted(word_bounds[:-1], texts.bounds)]
                // 4
            )
        return [pa.ListArray.from_arrays(bounds, np.concatenate(id_chunks))]


class _Decoder:
    """Decodes piece ids. ``surfaces`` holds every id's mid-text surface form, then every id's start-of-text form."""

    def __init__(self, model: PieceModel):
        def to_surface_form(piece: str, kind: int, prefix: str) -> bytes:
            if kind == PieceType.BYTE:
                return bytes([_parse_byte_piece(piece)]).replace(
                    _CONTROL_BYTE, "\N{REPLACEMENT CHARACTER}".encode()
                )
            if kind == PieceType.CONTROL:
                return _CONTROL_BYTE
            return (
                model.unknown_text
                if kind == PieceType.UNKNOWN
                else piece.removeprefix(prefix)
            ).encode()

        entries = list(zip(model.pieces, model.kinds))
        surfaces = [
            to_surface_form(*entry, prefix)
            for prefix in ("", " " * model.adds_space)
            for entry in entries
        ]
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.is_text = np.array(model.kinds) != PieceType.CONTROL
        self.unknown = model.kinds.index(PieceType.UNKNOWN)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self.is_text)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self.unknown)
        bounds = sizes_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
        text_positions = np.append(np.flatnonzero(self.is_text[ids]), len(ids))
        first_positions = text_positions[np.searchsorted(text_positions, bounds[:-1])]
        ids[first_positions[first_positions < bounds[1:]]] += vocab_size
        decoded_pieces = TextBatch.of(self.surfaces.take(ids))
        texts = TextBatch(decoded_pieces.data, decoded_pieces.bounds[bounds]).to_arrow()
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [
                    raw.decode(errors="surrogateescape").translate(
                        _INVALID_BYTE_REPLACEMENTS
                    )
                    for raw in texts.to_pylist()
                ]
            )


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add an ``ids`` column with each text's piece ids, without BOS or EOS ids.

    Null and empty texts produce an empty array, and long texts are not truncated. Out-of-vocabulary characters fall
    back to byte pieces, and tied merges are applied leftmost first. Duplicate rows are preserved, an existing ``ids``
    column is replaced, and empty input produces empty output.
    """
    get_encoder = cache_per_worker(docs.sparkSession, _Encoder, model)
    return add_text_features(
        docs, lambda texts: get_encoder().encode(texts), "ids array<int>"
    )


def decode_ids(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from the ``ids`` array.

    Null and empty arrays decode to an empty string, and control ids produce no text. Null and out-of-vocabulary ids
    decode to the unknown piece, and each byte piece that is not part of a valid character to U+FFFD. Duplicate rows
    are preserved, an existing ``decoded`` column is replaced, and empty input produces empty output.
    """
    configure_arrow_batch_size(df)
    get_decoder = cache_per_worker(df.sparkSession, _Decoder, model)

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return get_decoder().decode(id_lists)

    return df.withColumn("decoded", decode_udf("ids"))


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Apply :func:`encode_texts` followed by :func:`decode_ids`, using one Python worker per task instead of two."""
    get_encoder, get_decoder = (
        cache_per_worker(docs.sparkSession, codec_cls, model)
        for codec_cls in (_Encoder, _Decoder)
    )

    def encode_and_decode(texts: TextBatch) -> Columns:
        (ids,) = get_encoder().encode(texts)
        return ids, get_decoder().decode(ids)

    return add_text_features(docs, encode_and_decode, "ids array<int>, decoded string")
