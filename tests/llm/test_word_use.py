"""Spelling variants, source divergence and language identification, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from erpflow.llm import divergence, language, spelling


def near(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced code point."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("filter_bytes", [spelling.FILTER_BYTES, 64])
def test_spelling_forms_match_all_pairs(spark, filter_bytes):
    rng = random.Random(4)
    counts = {"receive": 4000, "recieve": 3, "receve": 40, "recevé": 4, "receives": 40, "aaaaaaa": 30, "aaaaaaaa": 2, "漢字漢字漢字漢": 5,
              "漢字漢字漢字": 60, "x" * 5000: 90, "x" * 4999 + "y": 9, "x" * 4998 + "y": 1}
    for _ in range(300):
        counts["".join(rng.choices("abé", k=rng.randint(5, 8)))] = rng.choice([2, 9, 30, 400, 5000])
    rows = [(w, n - 1, 0) for w, n in counts.items()] + [(w, 1, 0) for w in counts] + [(None, 7, 0)]
    got = spelling.spelling_forms(spark.createDataFrame(rows, "word string, n long, form int"), filter_bytes=filter_bytes).collect()
    form, neighbours = {}, {w: [v for v in counts if near(w, v)] for w in counts}
    for w, found in neighbours.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if found and counts[best] >= 10 * counts[w] else None
    assert len(got) == len(counts)
    for r in got:
        root = r.word
        while form[root]:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form[r.word], root, counts[r.word], len(neighbours[r.word]), counts.get(form[r.word]))


def test_vocabulary_counts_whole_texts(spark):
    texts = [None, "", "123 __", "Überall überall ÜBERALL ÜberALL, straße's straßen", "straßen " * 50_000, "Straßen short rare_word"]
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    assert dict(spelling.vocabulary(docs).collect()) == {"Überall": 3, "straßen": 50_002}
    assert spelling.spelling_forms(spelling.vocabulary(docs.limit(0))).count() == 0


def expected_divergence(rows, min_docs, top):
    """The audit by plain counting."""
    counts, docs, out = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in ((a or "", b or "", re.sub("[A-Z]", lambda m: m[0].lower(), c or "")) for a, b, c in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    for lang, seen in docs.items():
        kept = [t for t, n in seen.items() if n >= min_docs]
        groups = {s: c for (own, s), c in counts.items() if own == lang}

        def shares(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10 ** 9 * (c[t] + 5) // total for t in kept}

        whole, p = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        for s in groups:
            parts = {"pair": [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in groups if o != s],
                     "term": [(whole[t] - p[s][t], t.encode()) for t in kept if groups[s][t] and p[s][t] > whole[t]]}
            for part, values in parts.items():
                ranked = sorted(values)[:top if part == "term" else None]
                out |= {(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("at_once", [256, 2])
def test_divergence_matches_plain_counting(spark, at_once):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdé漢🙂", k=rng.randint(1, 3))) for _ in range(150)]
    rows = [("en" if i % 3 else "fr", f"s{i % 7}", " ".join(rng.choices(vocabulary[i % 7:], k=40)) + " The THE") for i in range(120)]
    rows += [rows[0], (None, "s1", "alone"), (None, None, None), ("fr", "empty", ""), ("en", "s1", "often " * 50_000), ("xx", "only", None)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, source string, text string, n int, item int")
    got = divergence.divergence(docs, min_docs=8, top=20, at_once=at_once).collect()
    assert {tuple(r) for r in got} == expected_divergence(rows, 8, 20) and len(got) == len(set(got))
    assert divergence.divergence(docs.limit(0)).count() == 0


SYLLABLES = {"nord": "ang sk ja et en ung ver", "ost": "ang sk ja et ek oth ver", "sud": "io la que ar mo zza ti", "west": "io la que ar mo ção lh"}


def sentences(lang, n, seed):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    """Four invented languages, two and two of them alike."""
    rows = [(i, lang, sentences(lang, 8 + i % 50, i)) for i in range(150) for lang in SYLLABLES]
    odd = [(1000, "nord", None), (1001, "sud", ""), (1002, None, "12 ?! \n"), (1003, None, sentences("sud", 30_000, 1)), (1004, "ost", "")]
    docs = spark.createDataFrame([*rows, *odd, rows[0]], "doc_id long, lang string, text string").withColumnRenamed("doc_id", "score")
    model = language.train(docs.where("score % 2 = 0"))
    assert model.family[model.languages.index("nord")] == model.family[model.languages.index("ost")] != model.family[model.languages.index("sud")]
    got = language.predict(docs, model, score_col="sure").collect()
    assert len(got) == len(rows) + len(odd) + 1 and all(0 <= r.sure <= 1 for r in got)
    unseen = [r for r in got if r["score"] % 2 and r["score"] < 1000]
    assert sum(r.lang == r.lang_pred for r in unseen) > 0.97 * len(unseen)
    assert [r.lang_pred for r in sorted(got, key=lambda r: r["score"]) if r["score"] >= 1000] == ["und", "und", "und", "sud", "und"]


def test_one_or_no_language_to_learn_from(spark):
    docs = spark.createDataFrame([("en", "some words"), (None, "other words"), ("fr", None)], "lang string, text string")
    assert [r.lang_pred for r in language.predict(docs, language.train(docs)).collect()] == ["en", "en", "und"]
    assert {r.lang_pred for r in language.predict(docs, language.train(docs.where("lang is null"))).collect()} == {"und"}
