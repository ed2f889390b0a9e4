"""Encoding of text to token IDs using a ``tokenizers`` vocabulary file."""

import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_BYTES = 4

# Cache limits per Python worker (about 100 MB). Uncached words are re-encoded on every occurrence.
MAX_CACHED_WORDS = 690_000
MAX_CACHED_WORD_BYTES = 32

LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
PUNCTUATION = ".,;:!?"
PLAIN_WORD_PATTERN = re.compile(f"([{LETTERS}{LETTERS.upper()}]+)([{PUNCTUATION}]*)")

# A cached fast path is used only if it matches the full tokenizer's output on this text.
PROBE_TEXT = f" A  b,\tit's\n\n3.5\r\n(c)\x0bd\x0c- {LETTERS}{PUNCTUATION} {LETTERS.upper()} {'. '.join(LETTERS)} ".encode()


def default_tokenizer_file() -> str:
    """Return the path of the default vocabulary in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "give a tokenizer file, or set TOKENIZER_DIR to the folder that holds "
            + DEFAULT_TOKENIZER
        )
    return str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))


def token_ids_to_bytes(ids: list[int]) -> bytes:
    """Serialize token IDs as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordTokenCache(dict):
    def __init__(self, encode: Callable[[bytes], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: bytes) -> bytes:
        ids = self._encode(word)
        if len(self) < MAX_CACHED_WORDS and len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def of_text(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


class _PlainWordTokenCache(_WordTokenCache):
    """Token cache that lowercases plain words, splits off trailing punctuation and calls the model directly."""

    def __init__(self, encode: Callable[[bytes], bytes], tokenizer: Tokenizer):
        super().__init__(self._encode_word)
        self._encode_fully = encode
        self._model = tokenizer.model
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._symbols = {
            ord(letter): "".join(symbols for symbols, _ in pre_tokenize(letter))
            for letter in LETTERS
        }

    def _encode_word(self, word: bytes) -> bytes:
        match = PLAIN_WORD_PATTERN.fullmatch(word.decode(errors="replace"))
        if not match:
            return self._encode_fully(word)
        letters = match[1].lower()
        if letters != match[0]:
            return self[letters.encode()] + self[match[2].encode()]
        return token_ids_to_bytes(
            [
                token.id
                for token in self._model.tokenize(letters.translate(self._symbols))
            ]
        )


@lru_cache(maxsize=1)
def encoder(definition: str) -> Callable[[bytes], bytes]:
    """Build a function that encodes UTF-8 text to token IDs without adding special tokens.

    ``definition`` is the contents of a tokenizer file. If the tokenizer splits on whitespace and discards it, words are
    encoded independently and cached. This is several times faster, and faster still if the tokenizer is also
    case-insensitive. Other tokenizers fall back to encoding whole texts.
    """
    # Spark allocates one core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: bytes) -> bytes:
        return token_ids_to_bytes(
            tokenizer.encode_batch_fast(
                [text.decode(errors="replace")], add_special_tokens=False
            )[0].ids
        )

    caches = (
        [_PlainWordTokenCache(encode, tokenizer), _WordTokenCache(encode)]
        if tokenizer.pre_tokenizer
        else []
    )
    return next(
        (
            cache.of_text
            for cache in caches
            if cache.of_text(PROBE_TEXT) == encode(PROBE_TEXT)
        ),
        encode,
    )
