"""Encoding each distinct part of the texts once, with tokenizers whose tokens can be cut apart.

A token may begin with white space but never holds a space or line break behind another character. So a
text can be cut before every space or line break that follows such a character, and the tokens of its
parts, one after another, are the tokens of the text. Corpora repeat their words, so most parts are
already known.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, filterfalse
from struct import pack
from typing import Generic, TypeVar

import numpy as np
import regex
from tokenizers import Tokenizer

from candlewick.llm.bpe import SPLIT_PATTERN

PART = re.compile(r"\s*+\S++(?:[^\S \n]\s*+\S*+)*+|\s++")
SPACE_AFTER_SPACE = re.compile(r" (?<=\s )")
# The words of SPLIT_PATTERN in parts that are joined by null characters.
WORD_OR_END = regex.compile(r"\0|'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}\0]+"
                            r"|\s+(?![^\s\0])|\s+")
CHARACTERS_AT_ONCE = 1_000_000
WORDS_A_LINE = 500
KNOWN_CHARACTERS = 4_000_000
KNOWN_WORDS = 300_000
KEPT_CHARACTERS = 64  # longer words are encoded each time, so that memory is bounded

# Printable characters that stand for their own byte in a byte-level vocabulary; the other bytes are
# written as the characters from 256 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
WRITTEN = {byte: 256 + place for place, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}
SPACE = chr(WRITTEN[0x20])
NO_TEXT = 0xFF  # a byte that UTF-8 never holds
CHARACTERS = np.array([NO_TEXT, *(WRITTEN.get(byte, byte) for byte in range(1, 256))], "<u4")
NO_ID = 0xFFFFFFFF

Encoded = TypeVar("Encoded")


class KnownParts(Generic[Encoded]):
    """Encoded parts, kept from text to text up to ``KNOWN_CHARACTERS``."""

    def __init__(self, encode: Callable[[list[str]], Iterable[Encoded]]):
        """``encode`` gets each new part once."""
        self._encode = encode
        self._known: dict[str, Encoded] = {}
        self._held = 0

    def _look_up(self, rows: list[list[str]]) -> list[list[Encoded]]:
        if self._held > KNOWN_CHARACTERS:
            self._known.clear()
            self._held = 0
        new = list(set().union(*rows) - self._known.keys())
        self._held += sum(map(len, new))
        self._known.update(zip(new, self._encode(new)))
        known = self._known.__getitem__
        return [list(map(known, parts)) for parts in rows]

    def of_texts(self, texts: Iterable[str]) -> Iterator[list[list[Encoded]]]:
        """The encoded parts of every text, in order, in lists of about ``CHARACTERS_AT_ONCE``."""
        rows: list[list[str]] = []
        characters = 0
        for text in texts:
            rows.append(PART.findall(text))
            characters += len(text)
            if characters >= CHARACTERS_AT_ONCE:
                yield self._look_up(rows)
                rows, characters = [], 0
        if rows:
            yield self._look_up(rows)


class ByteLevelTokenizer:
    """A byte-level tokenizer that merges each distinct word once.

    Unless ``plain``, the strings of special tokens inside a text become these tokens.
    """

    def __init__(self, vocabulary: bytes, plain: bool):
        self._whole = Tokenizer.from_buffer(vocabulary)
        self._merge = self._whole.model.tokenize
        added = self._whole.get_added_tokens_decoder().values()
        self._special = [] if plain else [token.content for token in added]
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._words: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            written = word.replace(" ", SPACE)
        else:
            written = word.encode().decode("latin-1").translate(WRITTEN)
        ids = [token.id for token in self._merge(written)]
        packed = pack(f"<{len(ids)}I", *ids)
        if len(word) <= KEPT_CHARACTERS:
            if len(self._words) >= KNOWN_WORDS:
                self._words.clear()
            self._words[word] = packed
        return packed

    def has_special(self, text: str) -> bool:
        return any(token in text for token in self._special)

    def encode(self, part: str) -> bytes:
        """The ids of a part, four bytes each."""
        known = self._words.get
        if part[1:].isalpha() and (part[0] == " " or part[0].isalpha()):  # one word
            return known(part) or self._word(part)
        if self._special and self.has_special(part):
            ids = self._whole.encode(part, add_special_tokens=False).ids
            return pack(f"<{len(ids)}I", *ids)
        return b"".join([known(word) or self._word(word) for word in self._split(part)])

    def encode_all(self, parts: list[str]) -> list[bytes]:
        return [self.encode(part) for part in parts]

    def tokens(self) -> list[bytes]:
        """The bytes of each id."""
        byte_of = {chr(byte): byte for byte in PRINTABLE} | {
            chr(written): byte for byte, written in WRITTEN.items()}
        tokens = [b""] * self._whole.get_vocab_size()
        for entry, token_id in self._whole.get_vocab().items():
            tokens[token_id] = bytes(byte_of[character] for character in entry)
        return tokens


def cut(text: str) -> list[str]:
    """The parts of a text without null characters. Most can be cut before every space."""
    if SPACE_AFTER_SPACE.search(text):
        return PART.findall(text)
    return text.replace(" ", "\0 ").split("\0")


def between(ids: bytes, mark: int) -> list[bytes]:
    """The stretches of ids before, between and behind those that equal ``mark``."""
    marks = (np.flatnonzero(np.frombuffer(ids, "<u4") == mark) * 4).tolist()
    return [ids[start:stop] for start, stop in zip([0, *(at + 4 for at in marks)], [*marks, len(ids)])]


class TextEncoder:
    """Ids of whole texts, special tokens included.

    The new words of many texts are merged in one call of the tokenizers library, with a byte between them
    that no text and so no merge holds. Encoded parts and words are kept up to ``KNOWN_CHARACTERS``.
    """

    def __init__(self, vocabulary: bytes):
        self._tokenizer = ByteLevelTokenizer(vocabulary, plain=False)
        self._merge = Tokenizer(Tokenizer.from_buffer(vocabulary).model)
        self._end_of_word = self._merge.token_to_id(chr(NO_TEXT))
        self._forget()

    def _forget(self) -> None:
        self._known = {"\0": pack("<I", NO_ID)}  # stands between parts
        self._held = 0

    def _learn_words(self, words: list[str]) -> None:
        lines = ["\0".join([*words[at:at + WORDS_A_LINE], ""]) for at in range(0, len(words), WORDS_A_LINE)]
        written = [CHARACTERS[np.frombuffer(line.encode(), np.uint8)].tobytes().decode("utf-32-le")
                   for line in lines]
        ids = b"".join([np.array(line.ids, "<u4").tobytes()
                        for line in self._merge.encode_batch_fast(written, add_special_tokens=False)])
        self._known.update(zip(words, between(ids, self._end_of_word)))

    def _learn(self, parts: set[str]) -> None:
        self._held += sum(map(len, parts))
        single = {part for part in parts if part[1:].isalpha() and (part[0] == " " or part[0].isalpha())}
        parts = parts - single
        words = WORD_OR_END.findall("\0".join(parts))
        self._learn_words(list(single.union(words).difference(self._known)))
        ids = b"".join(map(self._known.__getitem__, words))
        self._known.update(zip(parts, between(ids, NO_ID)))

    def _encode(self, texts: list[str]) -> list[bytes]:
        if self._held > KNOWN_CHARACTERS:
            self._forget()
        # Texts with null characters or special tokens are rare: their parts are encoded one by one.
        rows = [[] if "\0" in text or self._tokenizer.has_special(text) else cut(text) for text in texts]
        self._learn(set(filterfalse(self._known.__contains__, chain.from_iterable(rows))))
        known = self._known.__getitem__
        return [b"".join(map(known, parts) if parts else map(self._tokenizer.encode, PART.findall(text)))
                for text, parts in zip(texts, rows)]

    def of_texts(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of every text, in order and four bytes each."""
        waiting: list[str] = []
        characters = 0
        for text in texts:
            waiting.append(text)
            characters += len(text)
            if characters >= CHARACTERS_AT_ONCE:
                yield from self._encode(waiting)
                waiting, characters = [], 0
        yield from self._encode(waiting)


@lru_cache(maxsize=1)
def text_encoder(vocabulary: bytes) -> TextEncoder:
    """An encoder that is kept from task to task of a worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each core has a task of its own
    return TextEncoder(vocabulary)
