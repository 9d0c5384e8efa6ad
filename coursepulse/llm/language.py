"""Language identification by known words, backing off to character n-grams.

The model holds how often each language uses its words.  A text's
score for a language is the sum of its words' log frequencies.  A word the
model doesn't know is scored by its longest character n-grams that it does
know, from four characters down to one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.sources.tables import read_table

UNDETERMINED = "und"
MAX_GRAM = 4
# Bound of the sample the model is fitted on, in equal shares for all languages.
MAX_DOCUMENTS = 5_000

# Letters and their accents; digits and signs are no part of a word.
WORD = r"\p{L}[\p{L}\p{M}]*+"
_WORD = regex.compile(WORD)
# Words a task remembers beyond those of the model.
TASK_WORDS = 300_000


def _grams(word: str, n: int) -> list[str]:
    padded = f" {word} " if n > 1 else word
    return [padded[i : i + n] for i in range(max(1, len(padded) - n + 1))]


@dataclass
class Frequencies:
    """Log frequencies by word (or n-gram) and language."""

    rows: dict[str, int]
    scores: np.ndarray


@dataclass
class LanguageModel:
    languages: list[str]
    words: Frequencies
    grams: list[Frequencies]  # by length, longest first

    def backoff(self, word: str) -> np.ndarray:
        for n, known in zip(range(MAX_GRAM, 0, -1), self.grams):
            if found := [known.rows[gram] for gram in _grams(word, n) if gram in known.rows]:
                return known.scores[found].mean(axis=0)
        return np.zeros(len(self.languages))


class _KnownWords(dict):
    """Row of scores of every word met so far; new words are scored by their n-grams."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words.rows)
        self.model = model
        self.scores = np.concatenate([model.words.scores, np.zeros((TASK_WORDS, len(model.languages)))])

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[row] = self.model.backoff(word)
        self[word] = row
        return row


def predict(model: LanguageModel, texts: Iterable[str | None], known: _KnownWords) -> Iterator[tuple[str, float]]:
    """``(language, score)`` per text."""
    for text in texts:
        words = _WORD.findall((text or "").lower())
        if not words or not model.languages:
            yield UNDETERMINED, 0.0
            continue
        rows = list(map(known.__getitem__, words))
        mean = known.scores[rows].mean(axis=0)
        odds = np.exp(mean - mean.max())
        best = int(mean.argmax())
        yield model.languages[best], float(odds[best] / odds.sum())


def _log_frequency(counts: dict[str, Counter], languages: list[str]) -> Frequencies:
    table = np.array([[by[name] for name in languages] for by in counts.values()], float).reshape(len(counts), len(languages))
    scores = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(table)))
    return Frequencies({name: row for row, name in enumerate(counts)}, scores)


def train(documents: DataFrame, text: str = "text", lang: str = "lang", max_documents: int = MAX_DOCUMENTS) -> LanguageModel:
    """Fit on labelled rows, about ``max_documents`` of them at most.

    Every language has an equal share of the sample, and one with fewer texts
    than that gives all of them, so rare languages are learnt as well.  Texts are
    chosen by their hash; copies of a text count once.  Rows without text or language are left out.
    """
    rows = documents.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna().withColumn("key", F.xxhash64("text"))
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("key").alias("n")).collect()
    if not sizes:
        return LanguageModel([], _log_frequency({}, []), [])
    share, parts = max(1, max_documents // len(sizes)), 1_000_000
    chosen = F.create_map(*[F.lit(x) for name, n in sizes for x in (name, parts * min(1.0, share / max(1, n)))])
    sample = rows.where(F.pmod("key", F.lit(parts)) < F.element_at(chosen, F.col("lang"))).dropDuplicates(["lang", "key"])
    words = sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))).alias("word"))
    counts = words.groupBy("lang", "word").count().orderBy("word", "lang").collect()
    languages = sorted(name for name, _ in sizes)
    by_word: dict[str, Counter] = defaultdict(Counter)
    by_gram: list[dict[str, Counter]] = [defaultdict(Counter) for _ in range(MAX_GRAM)]
    for name, word, count in counts:
        by_word[word][name] += count
        for n, table in zip(range(MAX_GRAM, 0, -1), by_gram):
            for gram in _grams(word, n):
                table[gram][name] += count
    return LanguageModel(languages, _log_frequency(by_word, languages), [_log_frequency(table, languages) for table in by_gram])


def language_of(text: Column, model: LanguageModel) -> Column:
    """``struct<lang_pred, score>`` of a text column.

    A null text or one without a letter is ``und`` with score 0.  The score is
    the chosen language's share of the likelihood of the text's average word.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def tell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _KnownWords(model)
        for batch in batches:
            if len(known) > len(model.words.rows) + TASK_WORDS:
                known = _KnownWords(model)
            found = list(predict(model, batch.to_pylist(), known))
            languages, scores = pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())
            yield pa.StructArray.from_arrays([languages, scores], ["lang_pred", "score"])

    return tell(text)


def held_out(key: Column, folds: int = 5) -> Column:
    """Whether a row is kept from training: one in ``folds``, by its id's checksum."""
    return F.crc32(key.cast("string")) % folds == 0


def run_identify(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, from a model that never saw the held-out fifth."""
    documents = read_table(spark, folder, "documents")
    model = train(documents.where(~held_out(F.col("doc_id"))))
    found = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
