"""Greedy word-piece counts of texts, without building the pieces.

A vocabulary trie carries failure links: where a longest match ends, the link
leads to the trie node that has already read the characters left over, and the
node keeps how many tokens were finished on the way.  A word is then counted in
one pass over its characters.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.sources.tables import read_table

WORD_START = "▁"
_CHARACTERS = 0x110000


class PieceCounter:
    """Counts the greedy longest-match pieces of words over a vocabulary.

    A character that starts no piece of its own costs one token for each of its
    UTF-8 bytes.
    """

    def __init__(self, vocabulary: Iterable[str]):
        self.next: dict[int, int] = {}  # node * _CHARACTERS + character -> node
        accepted, parents, letters = {0: 0}, [0], [""]
        for piece in vocabulary:
            node = 0
            for depth, letter in enumerate(piece):
                step = node * _CHARACTERS + ord(letter)
                if step not in self.next:
                    self.next[step] = len(parents)
                    if depth == 0:
                        accepted[len(parents)] = len(letter.encode("utf-8", "replace"))
                    parents.append(node)
                    letters.append(letter)
                node = self.next[step]
            if piece:
                accepted[node] = 1
        depth = [0] * len(parents)
        for node in range(1, len(parents)):  # a parent is always numbered before its children
            depth[node] = depth[parents[node]] + 1
        self.link = [0] * len(parents)
        self.popped = [0] * len(parents)
        for node in sorted(range(1, len(parents)), key=depth.__getitem__):
            if node in accepted:
                self.popped[node] = accepted[node]
                continue
            at, popped = self.link[parents[node]], self.popped[parents[node]]
            letter = ord(letters[node])
            while at and at * _CHARACTERS + letter not in self.next:
                popped += self.popped[at]
                at = self.link[at]
            if at * _CHARACTERS + letter in self.next:
                at = self.next[at * _CHARACTERS + letter]
            else:  # no piece starts with this letter
                popped += len(letters[node].encode("utf-8", "replace"))
            self.link[node], self.popped[node] = at, popped

    def count(self, word: str) -> int:
        node = total = 0
        for letter in word:
            code = ord(letter)
            while (to := self.next.get(node * _CHARACTERS + code)) is None:
                if not node:
                    total += len(letter.encode("utf-8", "replace"))
                    to = 0
                    break
                total += self.popped[node]
                node = self.link[node]
            node = to
        while node:
            total += self.popped[node]
            node = self.link[node]
        return total


def read_vocabulary(model_file: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
    return [model.id_to_piece(i) for i in range(model.vocab_size()) if not any(test(i) for test in special)]


def count_tokens(documents: DataFrame, vocabulary: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_words, n_tokens)`` for every row.

    Words are what white space separates; each is counted with the vocabulary's
    word-start mark before it.  Null and blank texts have no words.
    """
    counter = PieceCounter(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            n_words, n_tokens = [], []
            for value in batch.column(1):
                words = (value.as_py() or "").split()
                if len(known) > 500_000:
                    known.clear()
                for word in set(words).difference(known):
                    known[word] = counter.count(WORD_START + word)
                n_words.append(len(words))
                n_tokens.append(sum(map(known.__getitem__, words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                [key, "n_words", "n_tokens"],
            )

    rows = documents.select(F.col(key), F.col(text))
    return rows.mapInArrow(count, f"`{key}` {rows.dtypes[0][1]}, n_words bigint, n_tokens bigint")


def run_count_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Word and token counts of every document."""
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(read_table(spark, folder, "documents"), vocabulary)
