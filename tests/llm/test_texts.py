"""Operators on texts, against plain versions on small made-up documents."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from erpflow.llm import bpe, decontamination, line_dedup, near_dedup, quality, toxicity
from erpflow.llm.tables import stored

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
random.seed(3)
VOCABULARY = ["".join(random.choices("abcdeé", k=random.randint(2, 7))) for _ in range(400)]


def words(n, seed):
    return random.Random(seed).choices(VOCABULARY, k=n)


def frame(spark, texts, first=0):
    """Documents with clashing column names beside the texts."""
    rows = [(first + i, t, "score", "ids", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumnRenamed("lang", "found").withColumnRenamed("source", "__x")


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.default_vocabulary()


def near_copies():
    """Invented texts: exact copies, chains of edited copies, short, blank and missing ones."""
    texts = [None, "", " \n ", "one", "ONE", "one two", "a  b\tc", "x" * 50_000]
    for family in range(6):
        base = words(120, family)
        for copy in range(14):
            edited = list(base)
            for i in range(copy):
                edited[(i * 17 + copy) % 120] = f"new{family}{copy}{i % 3}"
            texts += [" ".join(edited)] * (1 + copy % 2)
    return texts + [" ".join(words(40, 100 + i)) for i in range(30)]


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates_match_all_pairs(spark, length):
    texts = near_copies()
    got = {r.doc_id: r for r in near_dedup.near_duplicates(frame(spark, texts), shingle_words=length).collect()}
    sets = []
    for t in texts:
        w = re.findall("[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + length]) for i in range(max(1, len(w) - length + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].kept for i in range(len(texts))] == [g == i for i, g in enumerate(group)]


def test_near_duplicates_send_no_growing_table_to_all_machines_and_shuffle_few_texts(spark, monkeypatch, capsys):
    plans = {}

    def explained(df, name):
        df.explain()
        plans[name] = capsys.readouterr().out
        return stored(df, name)

    monkeypatch.setattr(near_dedup, "stored", explained)
    near_dedup.near_duplicates(frame(spark, near_copies()), shingle_words=2).explain()
    plans["result"] = capsys.readouterr().out
    for name in ("shared-keys", "pairs", "members", "unsettled", "class-groups", "result"):
        assert "Join" in plans[name] and "Broadcast" not in plans[name], name
    # Below the shuffle of the texts, the bitmap has left out those that are not compared.
    assert "getbit" in plans["shingles"].split("Exchange hashpartitioning(id", 1)[1].split("Exchange", 1)[0]


def test_empty_tables_and_missing_ids(spark, vocabulary):
    docs = frame(spark, ["some words here"]).where("doc_id < 0")
    assert near_dedup.near_duplicates(docs).count() == 0
    assert line_dedup.drop_repeated_lines(docs).count() == 0
    assert bpe.encode(docs, vocabulary).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(None, "some words here")], "doc_id long, text string")
    assert decontamination.find(one, items).first().hit_spans == []
    assert near_dedup.near_duplicates(one).first().component_id is None
    assert line_dedup.drop_repeated_lines(one).first().text == "some words here"


def test_encoding_equals_the_tokenizers_library(spark, vocabulary):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", " ", "Don't  stop\n\n now ", "é漢字🙂" * 90, "<|endoftext|> a  <|endoftext|>b", "ab" * 700, " " * 600 + "x",
             "a1!" * 400, " ".join(words(900, 1)), "end  <|endoftext|>" * 60, " \t" * 300, "the" * 999 + "'s"]
    coded = bpe.encode(frame(spark, texts + texts), vocabulary, long_text=200, piece=64)
    rows = bpe.decode(coded, vocabulary).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        text = texts[row.doc_id % len(texts)] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids
        assert row.decoded == text


def test_long_texts_with_blank_lines_before_unspaced_stretches(spark, vocabulary):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["ab.\n\n" + "A" * 100_000, "ab.\n\n\n" + "漢字" * 40_000, "漢字。\n\n" * 20_000, "x;\r\n\t\t" * 12_000 + "y", "a\n\n b" * 20_000]
    for row in bpe.encode(frame(spark, texts), vocabulary).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == reference.encode(texts[row.doc_id], add_special_tokens=False).ids


def test_blank_lines_stay_and_short_blocks_of_an_overlapping_document_go(spark):
    passage, short = " ".join(words(40, 1)), " ".join(words(3, 2))
    texts = [f"{short}\n{passage}\nend", f"new\n\n{short}\n\n{passage}\n\n\nmore", f"{short}\nalone", f"{passage}\n\n{short}"]
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(frame(spark, texts)).collect()}
    assert [rows[i].text for i in range(4)] == [texts[0], "new\n\n\n\n\nmore", texts[2], f"\n{short}"]
    assert [rows[i].lines_removed for i in range(4)] == [0, 2, 0, 1]


def test_repeated_passages_go_from_the_later_document(spark):
    passage = [" ".join(words(20, s)) for s in (1, 2, 3)]
    own = [" ".join(words(12, s)) for s in range(10, 16)]
    texts = ["\n".join([own[0], *passage, own[1]]), "\n".join([own[2], *passage]),
             "\n".join([passage[2], passage[0], passage[1], own[3]]), "\n".join([own[0], own[4]]), "\n".join(passage), None, ""]
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(frame(spark, texts)).collect()}
    assert rows[0].text == texts[0]
    assert rows[1].text == own[2] and rows[1].lines_removed == 3
    assert rows[2].text == "\n".join([passage[2], own[3]])  # one line of 20 words is too short to be a passage
    assert rows[3].text == texts[3]  # a short shared line stays
    assert (rows[4].text, rows[5].text, rows[6].text) == ("", None, "")


@pytest.mark.parametrize("block", [500_000, 7])
def test_benchmark_passages_are_found_and_cut_out(spark, block):
    item, short = words(14, 50), ["rareword", "other"]
    items = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, "Rareword, OTHER!"), (3, None), (4, "..."), (None, "a b")],
                                  "item_id long, text string")
    texts = ["start " + ", ".join(item[2:13]).upper().replace("É", "é") + " end", " ".join(item[:9]), "a rareword other b. rareword", None]
    found = decontamination.find(frame(spark, texts), items, block=block)
    rows = sorted(found.collect(), key=lambda r: r.doc_id)
    assert [r.hit_items for r in rows] == [["1"], [], ["2"], []]
    assert {i for s in rows[0].hit_spans for i in range(s.start, s.end)} == set(range(1, 12))
    assert [r.n_words for r in rows] == [13, 9, 5, 0]
    clean = sorted(decontamination.cut_out(found).collect(), key=lambda r: r.doc_id)
    assert [r.text for r in clean] == ["start  end", texts[1], "a  b. rareword", None]
    assert short


def test_classifiers_on_unseen_documents(spark):
    """Made-up classes: shouted texts are bad, texts with invented insults toxic."""
    texts, labels = [None, "", "x " * 30_000], []
    for i in range(600):
        w = words(30 + i % 90, i)
        if i % 3 == 0:
            w = [x.upper() + "!!" for x in w]
        if i % 4 == 0:
            w[5::15] = ["zzscum"] * len(w[5::15])
        texts.append(" ".join(w))
        labels.append((i + 3, int(i % 3 > 0), int(i % 4 == 0)))
    docs = frame(spark, texts)
    table = spark.createDataFrame([*labels, (None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    seen = table.where("doc_id < 400 or doc_id is null")
    good = {r.doc_id: r.score for r in quality.score(docs, quality.train(docs, seen)).collect()}
    toxic = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, seen)).collect()}
    assert all(0 <= s <= 1 for s in [*good.values(), *toxic.values()]) and len(good) == len(toxic) == len(texts)
    unseen = [x for x in labels if x[0] >= 400]
    assert np.mean([(good[i] >= 0.5) == q for i, q, _ in unseen]) > 0.97
    assert np.mean([(toxic[i] >= 0.3) == t for i, _, t in unseen]) > 0.97


def test_rare_toxic_labels_do_not_make_rare_words_toxic(spark):
    """Made-up texts: one in fifty has an invented insult."""
    texts = [" ".join([*words(30, i), f"own{i}", *["zzscum"] * (i % 50 == 0)]) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 50 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = toxicity.train(frame(spark, texts), labels)
    for ratios in (model.stems, model.words):
        assert sum(ratios.values > 1) == 1 and sum(abs(ratios.values) > 0.1) == 1


def test_a_threat_of_ordinary_words_is_toxic(spark):
    """Made-up texts: all hold "you", "will" and "vanish", only toxic ones "will vanish"."""
    texts = [" ".join([*words(30, i), "you", *(["will", "vanish"] if i % 4 == 0 else ["vanish", "will"]), *words(30, i + 1000)])
             for i in range(400)]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400))


def test_classifiers_without_labels(spark):
    docs, labels = frame(spark, ["some text"]), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score(docs, quality.train(docs, labels)).first().score == pytest.approx(0.5)
    assert toxicity.score(docs, toxicity.train(docs, labels)).first().score == pytest.approx(0.5)


def test_digest_is_of_little_endian_ids(spark, vocabulary):
    row = bpe.encode(frame(spark, ["Hello"]), vocabulary).first()
    ids = np.frombuffer(row.ids, "<u4")
    assert hashlib.sha256(row.ids).hexdigest() == hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest()
