"""Encode texts with a Hugging Face ``tokenizers`` file, caching ids per word to avoid repeated tokenization."""

import re
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from loadwright.llm.texts import TextBatch

MAX_CACHED_WORDS = 600_000
# No two of these letters combine under Unicode normalisation, so words made of them can be normalised per letter.
LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))
TRAILING_PUNCTUATION = '!"#$%&)*,.:;?'
PROBE_TEXT = f"Two  words,\tthen\r\nmore: don't (ÉTÉ) 1984 x_y a{TRAILING_PUNCTUATION} CamelCase {LATIN_LETTERS} end. "


class _WordIdCache(dict):
    """Cache of packed ids by word. It stops growing once full, by which point it holds the frequent words."""

    def __init__(self, tokenizer: Tokenizer, type_code: str):
        self.tokenizer = tokenizer
        self.tokenize_piece = tokenizer.model.tokenize
        self.type_code = type_code
        self.spellings = {
            ord(letter): normalized
            for letter in LATIN_LETTERS
            if (normalized := self._spelling(letter))
        }
        self.plain = re.compile(
            f"([a{''.join(map(chr, self.spellings))}]+)([{re.escape(TRAILING_PUNCTUATION)}]*)"
        )

    def _spelling(self, letter: str) -> str | None:
        """Return a mid-word letter after normalisation and pre-tokenization, or None unless the word is one piece."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        word = f"a{letter}a"
        pieces = (
            pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(word) if normalizer else word
            )
            if pre_tokenizer
            else []
        )
        return pieces[0][0][1:-1] if len(pieces) == 1 else None

    def encode(self, text: str) -> bytes:
        return array(
            self.type_code, self.tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if not (match := self.plain.fullmatch(text := word.decode())):
            ids = self.encode(text)
        elif punctuation_length := len(match[2]):
            ids = self[word[:-punctuation_length]] + self[word[-punctuation_length:]]
        else:
            tokens = self.tokenize_piece(text.translate(self.spellings))
            ids = array(self.type_code, [token.id for token in tokens]).tobytes()
        if len(self) < MAX_CACHED_WORDS and len(word) <= 32:
            self[word] = ids
        return ids


class Encoder:
    """Produces the same ids as the underlying tokenizer, without adding special tokens.

    If a tokenizer splits on whitespace and discards it, a text's ids are the concatenated ids of its words. When a
    probe text confirms this, each distinct word is encoded once, which is about ten times faster. Otherwise texts are
    encoded whole.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = special_as_text
        self.dtype = np.dtype(
            np.uint16 if tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        )
        self._word_ids = cache = _WordIdCache(tokenizer, self.dtype.char)
        has_wordlike_added_tokens = any(
            cache.plain.match(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        per_word_ids = b"".join(cache[word] for word in PROBE_TEXT.encode().split())
        self.splits_words = (
            per_word_ids == cache.encode(PROBE_TEXT) and not has_wordlike_added_tokens
        )

    def encode(self, texts: TextBatch, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all texts, each terminated by ``end_id``, and the bounds of each text."""
        if self.splits_words:
            words, bounds = texts.words()
            unique_words, indices = words.distinct()
            packed_ids = list(
                map(
                    self._word_ids.__getitem__,
                    unique_words.to_numpy(zero_copy_only=False),
                )
            )
            ids = TextBatch.of(pa.array(packed_ids, pa.large_binary()).take(indices))
        else:
            packed_ids = [
                self._word_ids.encode(text.decode())
                for text in texts.to_arrow().to_pylist()
            ]
            ids = TextBatch.of(pa.array(packed_ids, pa.large_binary()))
            bounds = np.arange(len(texts) + 1)
        bounds = ids.bounds[bounds] // self.dtype.itemsize
        return np.insert(
            ids.data.view(self.dtype), bounds[1:], end_id
        ), bounds + np.arange(len(bounds))


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, special_as_text: bool = False
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a function that tasks call to get an encoder. Only the driver needs the file.

    A Python worker retains a broadcast value for as long as its tasks use it. The encoder is stored inside that
    value so that its word cache is reused across tasks.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(
                broadcast.value["definition"], special_as_text
            )
        return broadcast.value["encoder"]

    return get_encoder
