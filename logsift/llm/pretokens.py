"""Encoding whole texts word by word, with a bounded cache of encoded words.

Byte-level BPE never joins bytes of two pre-split words, so a text's ids are those
of its words one after the other.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import islice

import numpy as np
import regex
from tokenizers import Tokenizer, pre_tokenizers

# How byte-level vocabularies split text: contractions, words, numbers, other
# symbols, each with one space before, and white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# The same for texts of ASCII and the Latin letters up to U+024F only, in the faster
# standard engine, with the classes spelled out.
_LATIN = "\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_IS_LATIN = re.compile(f"[\\x00-\\x7f{_LATIN}]*")
_LETTER, _SPACE = f"A-Za-z{_LATIN}", r" \t\n\r\x0b\x0c"
_LATIN_SPLIT = re.compile(
    f"'(?:[stmd]|re|ve|ll)| ?[{_LETTER}]+| ?[0-9]+| ?[^{_SPACE}{_LETTER}0-9]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
# Entries a process keeps; a full cache drops those not used lately. Longer words are not kept.
MAX_WORDS = 750_000
MAX_WORD_CHARS = 100
# Part of the entries that encoders use which encode missing words one at a time. A miss
# costs them little, and their processes also hold a table of transitions.
ONE_BY_ONE = 0.4


def split_words(text: str) -> list[str]:
    """The words of a text; joined, they are the text."""
    return (_LATIN_SPLIT if _IS_LATIN.fullmatch(text) else SPLIT).findall(text)


class WordEncoder(dict):
    """Maps words to their ids as little-endian 32-bit integers; subclasses encode the missing ones."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.special = {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}
        found = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.special_split = regex.compile(f"({found})") if found else None
        self.older: dict[str, bytes] = {}

    def forget_words(self) -> None:
        """Give back the memory of the encoded words."""
        self.clear()
        self.older = {}

    def keep(self, word: str, ids: bytes) -> bytes:
        if len(self) >= MAX_WORDS * ONE_BY_ONE / 2:
            # Words in use come back from the older half; the others go with it.
            self.older = dict(self)
            self.clear()
        if len(word) <= MAX_WORD_CHARS:
            self[word] = ids
        return ids

    def encode_words(self, words: list[str]) -> bytes:
        return b"".join([self[word] for word in words])

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; strings of special tokens become those tokens."""
        parts = self.special_split.split(text) if self.special_split else [text]
        return b"".join(
            self.special[part].to_bytes(4, "little") if part in self.special else self.encode_words(split_words(part))
            for part in parts
        )


# Stands between words that are encoded in one call.
BREAK = "\0"


class LibraryEncoder(WordEncoder):
    """Encodes words with the tokenizers library, many missing ones in one call.

    The missing words are joined to one text, which is split at the breaks between
    them only. That saves the library's overhead for each single word.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Words that hold the break themselves are encoded one by one.
        self.whole = Tokenizer.from_str(self.tokenizer.to_str())
        breaks = pre_tokenizers.Split(BREAK, "isolated")
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence([breaks, to_bytes])
        (self.break_id,) = self.tokenizer.encode(BREAK, add_special_tokens=False).ids

    def encode_missing(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each of the different `words`."""
        plain = [word for word in words if BREAK not in word]
        (encoded,) = self.tokenizer.encode_batch_fast([BREAK.join(plain)], add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4")
        ends = [*(np.flatnonzero(ids == self.break_id) * 4).tolist(), len(ids) * 4]
        starts, data = [0, *(end + 4 for end in ends[:-1])], ids.tobytes()
        found = {word: data[start:end] for word, start, end in zip(plain, starts, ends, strict=False)}
        for word in words:
            if BREAK in word:
                found[word] = np.array(self.whole.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return found

    def encode_words(self, words: list[str]) -> bytes:
        found = list(map(self.get, words))
        if None in found:
            places = [i for i, ids in enumerate(found) if ids is None]
            missing = {words[i] for i in places}
            new = {word: self.older[word] for word in missing if word in self.older}
            new |= self.encode_missing(list(missing - new.keys()))
            for i in places:
                found[i] = new[words[i]]
            if len(self) + len(new) > MAX_WORDS // 2:
                # Words in use come back from the older half; the others go with it.
                self.older = dict(self)
                self.clear()
            # The new words of one very long text may be more than the cache holds.
            kept = islice(new.items(), MAX_WORDS // 2)
            self.update({word: ids for word, ids in kept if len(word) <= MAX_WORD_CHARS})
        return b"".join(found)


@lru_cache(maxsize=1)
def library_encoder(tokenizer_json: str) -> LibraryEncoder:
    """The encoder, built once per process."""
    return LibraryEncoder(tokenizer_json)


@lru_cache(maxsize=1)
def token_sizes(tokenizer_json: str) -> np.ndarray:
    """Bytes of text that each token id stands for."""
    spec = json.loads(tokenizer_json)
    sizes = {i: len(token) for token, i in spec["model"]["vocab"].items()}
    sizes |= {t["id"]: len(t["content"].encode()) for t in spec["added_tokens"]}
    return np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)])
