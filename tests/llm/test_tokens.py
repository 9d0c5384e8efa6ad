import os
import random
import zlib

import numpy as np
import pytest
from corpus import ODD_TEXTS, by_id, documents, empty
from coursepulse.llm.encoding import TextEncoder
from coursepulse.llm.packing import best_fit, cut_documents, pack
from coursepulse.llm.token_counts import PieceCounter, count_tokens
from coursepulse.llm.token_files import read_token_ids, summarize_token_ids, write_token_ids
from tokenizers import Tokenizer

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
HARD = ["  a  b\n\n c\t\td  ", "don't I'LL 's ' s''ll ... ..'s", "ÉCOLE ß²³½ªº×÷µ", "ΑΣ İ ﬁ é", "a b\x1cb\x85c", " \n a", "1234 5"]


def whole(path, text, end):
    ids = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *end], "<u4").tobytes()


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_cached_words_give_the_tokenizers_ids(path):
    texts = [text or "" for text in ODD_TEXTS] + HARD
    for cached_words in (3, 1000):
        assert TextEncoder(path, cached_words).encode(texts) == [whole(path, text, []) for text in texts]


def test_token_files_round_trip(spark, tmp_path):
    write_token_ids(documents(spark), f"{tmp_path}/ids", BYTES, end_id=2)
    rows, start = by_id(summarize_token_ids(spark, f"{tmp_path}/ids")), 0
    for doc_id, text in enumerate(ODD_TEXTS):
        ids = whole(BYTES, text, [2])
        assert tuple(rows[doc_id]) == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert read_token_ids(spark, f"{tmp_path}/ids").where("doc_id = 3").first().ids[-1] == 2
    write_token_ids(empty(spark), f"{tmp_path}/none", BYTES, end_id=2)
    assert summarize_token_ids(spark, f"{tmp_path}/none").count() == 0


def check_packing(rows, capacity):
    at = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == at.get(row.sequence_id, 0)
        at[row.sequence_id] = row.offset + row.length
    assert max(at.values(), default=0) <= capacity
    return len(at)


def test_pieces_hold_every_id_and_fill_rows(spark):
    rows = pack(cut_documents(documents(spark), WORDS, end_id=0)).collect()
    check_packing(rows, 2048)
    ids = {i: whole(WORDS, text, [0]) for i, text in enumerate(ODD_TEXTS)}
    assert sum(row.length for row in rows) * 4 == sum(map(len, ids.values()))
    for row in rows:
        assert row.start == 2048 * row.piece
        assert zlib.crc32(ids[row.doc_id][4 * row.start : 4 * (row.start + row.length)]) == row.ids_crc32
    assert pack(cut_documents(empty(spark), WORDS, end_id=0)).count() == 0


@pytest.mark.parametrize("low, high", [(1, 100), (51, 60), (30, 40), (1, 20)])
def test_rounds_over_many_partitions_stay_close_to_packing_in_one(spark, low, high):
    made = random.Random(7)
    lengths = [made.randint(low, high) for _ in range(3_000)]
    pieces = spark.createDataFrame(
        [(i, 0, 0, n, 0) for i, n in enumerate(lengths)], "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    )
    rows = pack(pieces, capacity=100, task_items=200).collect()
    assert len(rows) == len(lengths)
    assert check_packing(rows, 100) <= 1.03 * len(best_fit(lengths, 100)) + 1


def test_best_fit_takes_the_tightest_gap():
    assert best_fit([60, 50, 40, 50], 100) == [[0, 2], [1, 3]]
    assert best_fit([], 10) == []


def greedy(word, vocabulary):
    count, at, longest = 0, 0, max(map(len, vocabulary))
    while at < len(word):
        ends = [end for end in range(min(len(word), at + longest), at, -1) if word[at:end] in vocabulary]
        count += 1 if ends else len(word[at].encode())
        at = ends[0] if ends else at + 1
    return count


def test_automaton_counts_as_greedy_matching_does():
    made = random.Random(3)
    for _ in range(2_000):
        vocabulary = {"".join(made.choices("abcé", k=made.randint(1, 5))) for _ in range(10)}
        word = "".join(made.choices("abcéd", k=made.randint(0, 14)))
        assert PieceCounter(vocabulary).count(word) == greedy(word, vocabulary)


def test_token_counts_of_odd_rows(spark):
    vocabulary = ["▁", "▁O", "ne", "▁w", "word", "o", "rd", "x" * 7, "x"]
    rows = by_id(count_tokens(documents(spark), vocabulary))
    for doc_id, text in enumerate(ODD_TEXTS):
        words = (text or "").split()
        assert rows[doc_id].n_words == len(words)
        assert rows[doc_id].n_tokens == sum(greedy("▁" + word, set(vocabulary)) for word in words)
    assert count_tokens(empty(spark), vocabulary).count() == 0
