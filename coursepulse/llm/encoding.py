"""Token ids of whole texts, with words encoded once per task.

Both supported tokenizer layouts cut a text into words before they merge bytes,
and a word's ids do not depend on its neighbours.  Natural text repeats its
words, so :class:`TextEncoder` cuts the text itself, keeps the ids of the words
it has met, and has only new ones merged, by the tokenizer's model alone.  Texts
with characters outside printable Latin-1, and tokenizers of any other layout, go
through the tokenizer whole.  Either way the ids are those of the tokenizer.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Iterable
from functools import cached_property

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

# How the byte-level layout cuts a text, as published with its vocabulary.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LOWER_CASE = ["NFC", "Replace", "Lowercase"]
# The letter that stands for each byte in such vocabularies: printable bytes are their own, others follow from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_LETTERS = "".join(chr(byte if byte in _PRINTABLE else 256 + _OTHERS.index(byte)) for byte in range(256))

# Beyond these characters libraries may differ on what a letter or a space is;
# "<|" may open the name of a special token.
_PLAIN = re.compile(r"[\t\n\r\x20-\x7e\xa1-\xff]*+")

# The letters and numbers among them.
_CLASSES = {r"\p{L}": "a-zA-Zªµº\xc0-\xd6\xd8-\xf6\xf8-\xff", r"\p{N}": "0-9²³¹¼½¾"}


def _plain_pattern(pattern: str) -> re.Pattern[str]:
    for name, members in _CLASSES.items():
        pattern = pattern.replace(name, members)
    return re.compile(pattern)


class TextEncoder:
    """Encodes texts with a tokenizer file; ids come as little-endian unsigned
    32-bit buffers, ready for checksums and numpy."""

    def __init__(self, path: str, cached_words: int = 450_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already fill the cores
        self.path = path
        self.cached_words = cached_words
        self.cache: dict[str, bytes] = {}
        self.words = None
        self.lower = False
        with open(path, encoding="utf-8") as file:
            layout = json.load(file)
        split, normalizer, model = layout["pre_tokenizer"] or {}, layout["normalizer"] or {}, layout["model"]
        if model["type"] != "BPE" or model["dropout"]:
            return
        if split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not normalizer:
            self.words = _plain_pattern(BYTE_LEVEL_WORDS)
        elif [n["type"] for n in normalizer.get("normalizers", [])] == LOWER_CASE:
            first = split["pretokenizers"][0]
            if first["type"] == "Split" and first["behavior"] == "Removed" and first["invert"]:
                self.words = _plain_pattern(first["pattern"]["Regex"])
                self.lower = True
        # Every word is merged once, so the model needs no memory of its own.
        merges = [tuple(merge) for merge in model["merges"]]
        suffix = {name: model[name] for name in ("end_of_word_suffix",) if model[name]}
        self.merger = Tokenizer(models.BPE(model["vocab"], merges, cache_capacity=0, **suffix))
        self.merger.pre_tokenizer = pre_tokenizers.Split(BYTE_LETTERS[0], "isolated")
        self.separator = self.merger.encode(BYTE_LETTERS[0]).ids[0]

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        texts, out = list(texts), []
        for start in range(0, len(texts), 256):
            part = [self._cut(text) for text in texts[start : start + 256]]
            self._learn(set().union(*[words for words in part if isinstance(words, list)]))
            known = self.cache.__getitem__
            out += [b"".join(map(known, words)) if isinstance(words, list) else self._whole(words) for words in part]
        return out

    def _cut(self, text: str) -> list[str] | str:
        if self.words is None or "<|" in text or not _PLAIN.fullmatch(text):
            return text
        return self.words.findall(text.lower() if self.lower else text)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        if len(self.cache) + len(words) > self.cached_words:
            self.cache.clear()
        new = list(words.difference(self.cache))
        # Lists of words are merged as one text each, with a character between them that no word has.
        lists = [new[i : i + 1000] for i in range(0, len(new), 1000)]
        lines = [codecs.charmap_decode("\0".join(names).encode("utf-8"), "strict", BYTE_LETTERS)[0] for names in lists]
        for names, encoding in zip(lists, self.merger.encode_batch_fast(lines, add_special_tokens=False)):
            ids = np.array(encoding.ids, "<u4")
            ends = np.append(np.flatnonzero(ids == self.separator), len(ids)) * 4
            buffer, start = ids.tobytes(), 0
            for name, end in zip(names, ends.tolist()):
                self.cache[name] = buffer[start:end]
                start = end + 4
