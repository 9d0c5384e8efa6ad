import random
import re
from collections import Counter

import pytest
from corpus import ODD_TEXTS, documents, empty
from coursepulse.llm.phrases import count_phrases, find_collocations


def plain_counts(rows, max_words):
    """All phrases, counted by listing them."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    return counts, totals


def plain_collocations(counts, totals, min_count, top, max_words):
    often = {key: n for key, n in counts.items() if n >= min_count}
    by_lang = {}
    for (lang, words), a in often.items():
        around = [
            n for (other, longer), n in often.items()
            if other == lang and len(longer) > len(words) and any(longer[i : i + len(words)] == words for i in range(len(longer)))
        ]
        if len(words) == 1 or any(100 * n >= 50 * a for n in around):
            continue
        score, _, l, r = min(
            (10**6 * a * a // (often[lang, words[:k]] * often[lang, words[k:]]), k, often[lang, words[:k]], often[lang, words[k:]])
            for k in range(1, len(words))
        )
        by_lang.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted(
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, rows in by_lang.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)
    )


def made_up_rows(made, n=300):
    words = [f"w{i}" for i in range(12)] + ["É", "日本", "New York", "one two three four"]
    return [
        (made.choice(["en", "fr", None]), "".join(made.choice(words) + made.choice([" ", " ", "  ", "\t", ", ", ".", "\r\n"]) for _ in range(40)))
        for _ in range(n)
    ]


@pytest.mark.parametrize("max_words, shards, slots", [(3, 2, 1 << 16), (4, 3, 1 << 16), (3, 2, 64)])
def test_phrases_match_plain_counting(spark, max_words, shards, slots):
    rows = made_up_rows(random.Random(7)) + [("en", text) for text in ODD_TEXTS]
    frame = spark.createDataFrame(rows, "lang string, text string")
    frame = frame.withColumn("shard", frame.text).withColumn("size", frame.text)
    found = count_phrases(frame, max_words=max_words, min_count=10, shards=shards, slots=slots)
    counts, totals = plain_counts(rows, max_words)
    assert {(r.lang, tuple(r.phrase.split(" "))): r.n for r in found.where("size > 0").collect()} == {
        key: n for key, n in counts.items() if n >= 10
    }
    expected = plain_collocations(counts, totals, 10, 25, max_words)
    assert sorted(map(tuple, find_collocations(found, top=25).collect())) == expected


def test_scores_are_exact_beyond_64_bits(spark):
    big = 9_000_000_000_007
    counts = spark.createDataFrame(
        [("en", 0, "", 3 * big), ("en", 1, "a", big), ("en", 1, "b", big - 1), ("en", 2, "a b", big - 2)],
        "lang string, size int, phrase string, n bigint",
    )
    assert [tuple(row) for row in find_collocations(counts).collect()] == [
        ("en", 1, "a b", big - 2, big, big - 1, 3 * big, 10**6 * (big - 2) ** 2 // (big * (big - 1)))
    ]


def test_empty_table(spark):
    assert find_collocations(count_phrases(empty(spark))).count() == 0
    assert count_phrases(documents(spark, [None, "", "..."])).where("size > 0").count() == 0
