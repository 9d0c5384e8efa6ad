import hashlib
import random
import re
import string

import numpy as np
import pytest
import xxhash
from corpus import ODD_TEXTS, by_id, documents, empty
from coursepulse.llm.components import connected_components
from coursepulse.llm.decontamination import drop_contamination, find_contamination, find_phrases
from coursepulse.llm.exact_dedup import mark_exact_duplicates
from coursepulse.llm.line_dedup import drop_boilerplate
from coursepulse.llm.simhash import group_near_duplicates, near_links
from pyspark.sql import functions as F

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.mark.parametrize("hash_bits", [64, 2])
def test_exact_duplicates_match_comparison_of_whole_texts(spark, hash_bits):
    made = random.Random(5)
    sentences = ["".join(made.choices("ab é", k=400)) + "." for _ in range(12)]
    texts = ODD_TEXTS + ["".join(made.choices(sentences, k=6)) for _ in range(40)] + [ODD_TEXTS[10].upper(), None]
    texts += texts[-20:]
    rows = by_id(mark_exact_duplicates(documents(spark, texts), hash_bits=hash_bits))
    same = {}
    for doc_id, text in enumerate(texts):
        same.setdefault((text or "").translate(LOWER), []).append(doc_id)
    for text, ids in same.items():
        for doc_id in ids:
            digest = hashlib.sha256(text.encode()).hexdigest()
            assert tuple(rows[doc_id]) == (doc_id, max(ids), len(ids), doc_id == max(ids), digest)


def test_exact_duplicates_of_repeated_rows_and_empty_tables(spark):
    rows = mark_exact_duplicates(documents(spark).unionByName(documents(spark))).collect()
    assert len(rows) == len(ODD_TEXTS)
    assert mark_exact_duplicates(empty(spark)).count() == 0


def test_boilerplate_goes_by_host(spark):
    texts = [f"text {i}\n Accept cookies \nmore {i}" for i in range(40)] + [None, "", "Accept cookies", "a\n\nb"]
    docs = documents(spark, texts).drop("source").selectExpr("*", "if(doc_id % 4 = 0, 'rare', null) AS source")
    rows = by_id(drop_boilerplate(docs, max_ratio=0.5))
    assert rows[1].text == "text 1\nmore 1" and rows[1].n_dropped == 1 and rows[1].n_lines == 3
    assert rows[4].text == "text 4\nmore 4"  # ten of the eleven pages of that host
    assert rows[40].text is None and rows[41].text == "" and rows[43].text == "a\n\nb"
    assert rows[42].text == "Accept cookies"  # nothing else would be left of the page
    assert drop_boilerplate(empty(spark)).count() == 0


@pytest.mark.parametrize("n_pages, n_with", [(50, 9), (4, 4), (2, 2)])
def test_boilerplate_goes_from_hosts_of_any_size(spark, n_pages, n_with):
    texts = [f"text {i}\nmore {i}" + "\nAccept cookies" * (i < n_with) for i in range(n_pages)]
    rows = by_id(drop_boilerplate(documents(spark, texts).withColumn("source", F.lit("site"))))
    assert [rows[i].text for i in range(n_pages)] == [f"text {i}\nmore {i}" for i in range(n_pages)]


@pytest.mark.parametrize("n_others", [940, 5])
def test_lines_of_copied_articles_are_no_boilerplate(spark, n_others):
    article = [f"Sentence {i} of an article that many pages of the site copy." for i in range(10)]
    copies = ["\n".join([*article[: i % 10], f"Changed {i}.", *article[i % 10 + 1 :]]) for i in range(60)]
    digest = "\n".join(article + [f"Line {i} of a page that quotes the article among much else." for i in range(30)])
    own = copies + [digest] + [f"Page {i} has a text of its own.\nAnd a second line {i}." for i in range(n_others)]
    texts = [f"Home\n{text}\nImprint" for text in own]
    rows = by_id(drop_boilerplate(documents(spark, texts).withColumn("source", F.lit("site")), max_ratio=0.3))
    assert [rows[i].text for i in range(len(own))] == own


@pytest.mark.parametrize("n_template, n_own", [(10, 1), (5, 5), (3, 2)])
def test_templates_go_even_where_they_are_most_of_a_page(spark, n_template, n_own):
    template = [f"Entry {i} of a menu that is on every page" for i in range(n_template)]
    own = ["\n".join(f"Page {i} says {n}." for n in range(n_own)) for i in range(200)]
    texts = ["\n".join([*template[:2], text, *template[2:]]) for text in own]
    rows = by_id(drop_boilerplate(documents(spark, texts).withColumn("source", F.lit("site"))))
    assert [rows[i].text for i in range(len(own))] == own


def test_boilerplate_matches_plain_counting(spark):
    made = random.Random(6)
    pages = []
    for i in range(400):
        host = made.choice(["a", "b", None])
        shared = [f"{host} shares {n}" for n in range(12) if made.random() < n / 60]
        pages.append((i, host, [f"{i} says {n}" for n in range(14)] + shared))
    table = spark.createDataFrame([(i, host, "\n".join(lines)) for i, host, lines in pages], "doc_id int, source string, text string")
    rows = by_id(drop_boilerplate(table, max_ratio=0.1))
    for i, host, lines in pages:
        same = [other for _, name, other in pages if name == host]
        assert rows[i].text == "\n".join(line for line in lines if sum(line in other for other in same) <= 0.1 * len(same))


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_contamination_matches_a_scan_of_every_window(spark):
    made = random.Random(11)
    line = lambda n: " ".join(made.choices(["the", "The,", "of", "cat", "dög", "x1", "y_z", "q"], k=n))
    items = [(i, line(made.choice([3, 8, 10, 14, 20]))) for i in range(12)]
    texts = ODD_TEXTS + [line(60) for _ in range(20)]
    texts += [f"{line(30)} {made.choice(items)[1].upper()}! {line(5)}" for _ in range(20)]
    items += [(12, None), (13, "..."), (1, "again  again")]
    benchmark = spark.createDataFrame([(*item, "x") for item in items], "item_id bigint, text string, phrase string")
    rows = by_id(find_contamination(documents(spark, texts), benchmark))
    windows = {}
    for item, text in items:
        words = words_of(text)
        for at in range(max(1, len(words) - 9)) if words else []:
            windows.setdefault(tuple(words[at : at + 10]), set()).add(str(item))
    for doc_id, text in enumerate(texts):
        words, hit, found = words_of(text), set(), set()
        for n in {len(window) for window in windows}:
            for at in range(len(words) - n + 1):
                if names := windows.get(tuple(words[at : at + n])):
                    hit |= set(range(at, at + n))
                    found |= names
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(rows[doc_id]) == (doc_id, len(words), len(hit), len(found), digest, bool(hit))


def test_contamination_with_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id bigint, text string")
    assert find_contamination(empty(spark), benchmark).count() == 0
    assert not find_contamination(documents(spark), benchmark.where("false")).where("contaminated").count()


def test_contamination_of_rows_without_an_id_or_with_a_taken_one(spark):
    passage = "one two three four five six seven eight nine ten"
    rows = [(None, f"x {passage} y"), (None, "clean"), (3, passage), (3, "clean too"), (0, "clean"), (None, passage), (3, passage)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id bigint, text string, row string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    found = sorted((str(row.doc_id), row.n_words, row.n_hit) for row in find_contamination(docs, benchmark).collect())
    assert found == [("0", 1, 0), ("3", 2, 0), ("3", 10, 10), ("3", 10, 10), ("None", 1, 0), ("None", 10, 10), ("None", 12, 10)]
    left = drop_contamination(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(str(row.doc_id) + row.text for row in left.collect()) == ["0clean", "3clean too", "Noneclean"]


def test_proximity_allows_words_a_few_places_off(spark):
    docs = documents(spark, ["a rare fox ran far", "a rare red fox ran far", "a rare very very red fox ran", "fox only"])
    phrases = spark.createDataFrame([(1, ["rare", "fox", "ran"])], "phrase_id bigint, phrase array<string>")
    found = {(row.doc_id, row.exact) for row in find_phrases(docs, phrases, slop=1).collect()}
    assert found == {(0, True), (1, False)}
    assert {row.doc_id for row in find_phrases(docs, phrases).collect()} == {0}


def test_proximity_holds_at_the_start_of_a_text(spark):
    docs = documents(spark, ["x rare y", "foo x rare y", "rare x y", "x y", "y x", "x y rare"])
    phrases = spark.createDataFrame([(1, ["x", "y", "rare"])], "phrase_id bigint, phrase array<string>")
    found = {(row.doc_id, row.exact) for row in find_phrases(docs, phrases, slop=2).collect()}
    assert found == {(0, False), (1, False), (5, True)}  # in "rare x y", x is three places off


def bits_of(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def groups(bits, max_bits=2):
    """Smallest index that each fingerprint reaches, by comparing all of them."""
    label = list(range(len(bits)))
    while True:
        before = list(label)
        for i, a in enumerate(bits):
            label[i] = min(label[j] for j, b in enumerate(bits) if (a ^ b).bit_count() <= max_bits)
        if label == before:
            return label


def test_near_duplicates_match_comparison_of_all_pairs(spark):
    made = random.Random(2)
    long = [made.choice(string.ascii_letters) * made.randint(1, 6) for _ in range(600)]
    texts = ODD_TEXTS + [" ".join(long[:i] + ["changed"] + long[i:]) for i in range(0, 600, 20)]
    rows, bits = by_id(group_near_duplicates(documents(spark, texts))), [bits_of(text) for text in texts]
    for doc_id, first in enumerate(groups(bits)):
        assert tuple(rows[doc_id]) == (doc_id, f"{bits[doc_id]:016x}", first)
    assert len({row.component_id for row in rows.values()}) < len(texts) - 20
    assert group_near_duplicates(empty(spark)).count() == 0


def test_near_duplicates_without_ids(spark):
    long = " ".join(f"w{i}" for i in range(2000))
    rows = [(None, "a text of its own"), (None, long), (7, long + " end"), (5, long), (9, "something else")]
    found = group_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((row.doc_id or 0, row.component_id or 0) for row in found) == [(0, 0), (0, 5), (5, 5), (7, 5), (9, 9)]


@pytest.mark.parametrize("node_members", [20_000, 20])
def test_large_nodes_divide_without_losing_links(spark, node_members):
    made = np.random.default_rng(4)
    center, chain = (int(x) for x in made.integers(0, 2**63, 2))
    bits = {center ^ (1 << int(made.integers(64))) ^ (1 << int(made.integers(64))) for _ in range(300)}
    bits |= {chain := chain ^ (3 << i) for i in range(60)} | {int(x) for x in made.integers(0, 2**63, 100)}
    bits = sorted(bits)
    signed = [(b - (1 << 64) if b >> 63 else b, i) for i, b in enumerate(bits)]
    links = near_links(spark.createDataFrame(signed, "bits bigint, id bigint"), node_members=node_members)
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(bits))] == groups(bits)


def test_components_of_a_long_chain(spark):
    edges = spark.range(500).selectExpr("(id * 7) % 501 AS u", "((id + 1) * 7) % 501 AS v")
    found = connected_components(edges).collect()
    assert len(found) == 500 and {row.component for row in found} == {0}
