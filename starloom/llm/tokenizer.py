"""Encodes batches of texts using a pretrained tokenizer file."""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from starloom.llm.arrays import to_binary_array, flatten_bytes, slices
from starloom.llm.frames import or_empty

TOKEN_ID_DTYPE = np.dtype("<u4")

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 32
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_LATIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")
# Approximate chunk size in characters, since the library uses hundreds of bytes of memory per input byte.
CHARACTERS_AT_ONCE = 10_000
# Safe split points: no token spans a visible character followed by whitespace, or an ASCII, kana, Han or Hangul
# letter or ASCII digit followed by punctuation that never appears in contractions or special tokens.
_TOKEN_BOUNDARY = re.compile(
    r"(?<=[^\s\u180E])(?=[ \t\r\n])"
    r"|(?<=[0-9A-Za-z\u3041-\u3096\u30A1-\u30FA\u4E00-\u9FA5\uAC00-\uD7A3])(?=[!-&(-/:;=?\[\]{}、。！，：；？])"
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file. They are shipped to the executors, so only the driver needs the file.

    ``splits_words`` declares that the tokenizer pre-tokenizes text into runs of letters, digits, punctuation
    and whitespace before merging, as byte-level BPE does. Each task then encodes a given word only once.
    """

    content: bytes = field(repr=False)
    library: str
    splits_words: bool = False

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, splits_words: bool = False
    ) -> Vocabulary:
        """Read a ``.json`` or ``.model`` file from ``folder``, which defaults to ``TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _LIBRARIES:
            raise ValueError(
                f"{name} is neither a tokenizers .json nor a sentencepiece .model file"
            )
        if splits_words and path.suffix == ".model":
            raise ValueError(
                "sentencepiece marks the start of a text, so it cannot encode word by word"
            )
        return cls(path.read_bytes(), _LIBRARIES[path.suffix], splits_words)

    @property
    def version(self) -> str:
        """A digest of everything that determines the token IDs: the file, the library and its version."""
        library_version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()


def _load_json_tokenizer(content: bytes):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _split_at_token_boundaries(text: str) -> Iterator[str]:
    """Chunk a long text with no word breaks, such as Chinese prose or a numeric table, at token boundaries."""
    start = 0
    while boundary := _TOKEN_BOUNDARY.search(text, start + CHARACTERS_AT_ONCE):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _WordTokenCache(dict):
    """Lazily caches packed token IDs by word. Frequent words appear early, so entries are never evicted.

    Normalising and pre-tokenizing a word costs three times as much as running the BPE model. A run of Latin
    letters needs no splitting and can be normalised per character, so it is passed directly to the model.
    """

    def __init__(self, tokenizer):
        def preprocess(text: str) -> str:
            normalised = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer is not None
                else text
            )
            return "".join(
                part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
            )

        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = {ord(letter): preprocess(letter) for letter in _LATIN_LETTERS}
        self._spelling[ord(" ")] = preprocess(" a").removesuffix(preprocess("a"))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if _LATIN_WORD.fullmatch(text):
            ids = _pack_token_ids(
                [
                    token.id
                    for token in self._model.tokenize(text.translate(self._spelling))
                ]
            )
        else:
            encodings = (
                self._tokenizer.encode(chunk, add_special_tokens=False)
                for chunk in _split_at_token_boundaries(text)
            )
            ids = b"".join(_pack_token_ids(encoding.ids) for encoding in encodings)
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


class Encoder:
    """A per-task tokenizer that encodes without special tokens, truncation or padding."""

    def __init__(self, vocabulary: Vocabulary):
        self._word_ids = None
        if vocabulary.library == "sentencepiece":
            from sentencepiece import SentencePieceProcessor

            self._ids_of = SentencePieceProcessor(model_proto=vocabulary.content).encode
        elif vocabulary.splits_words:
            self._word_ids = _WordTokenCache(_load_json_tokenizer(vocabulary.content))
        else:
            tokenizer = _load_json_tokenizer(vocabulary.content)
            self._ids_of = lambda text: tokenizer.encode(
                text, add_special_tokens=False
            ).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of non-null texts, and the offsets that delimit each text."""
        if self._word_ids is None:
            encoded = [
                _pack_token_ids(self._ids_of(text)) for text in texts.to_pylist()
            ]
            ids, offsets = flatten_bytes(pa.array(encoded, pa.large_binary()))
        else:
            words, first_word_indices = _split_at_word_boundaries(texts)
            dict_array = words.dictionary_encode()
            encoded = list(
                map(
                    self._word_ids.__getitem__,
                    dict_array.dictionary.to_numpy(zero_copy_only=False),
                )
            )
            ids, offsets = flatten_bytes(
                pa.array(encoded, pa.large_binary()).take(dict_array.indices)
            )
            offsets = offsets[first_word_indices]
        return ids.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries no token can span. Return the words and the index of each text's first word.

    Splits occur before a space or line feed that follows a visible character, between such a line feed
    and an ASCII letter, and between an ASCII letter and a period or comma.
    """
    data, offsets = flatten_bytes(texts)
    is_letter = (data | 0x20) - ord("a") < 26
    # Printable ASCII, or the last byte of a character in U+00C0 to U+07FF, a range with no whitespace.
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_line_feed = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & ((data == ord(" ")) | is_line_feed)[1:]
    is_boundary[2:-1] |= is_visible[:-2] & is_line_feed[1:-1] & is_letter[2:]
    is_boundary[1:-1] |= is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)


def token_count(text: str | Column, vocabulary: Vocabulary) -> Column:
    """Return the token count of each full text, excluding special tokens. Null text has zero tokens."""

    @arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(vocabulary)
            for row_slice in slices(batch):
                _, offsets = encoder.encode(batch[row_slice])
                yield pa.array(np.diff(offsets))

    return count_tokens_udf(or_empty(text))
