"""Vectors, URLs, licences and token counts on small made-up rows."""

import os

import numpy as np
import pytest

from erpflow.llm import licenses, token_counts, urls, vectors
from erpflow.session import scratch_path


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 16))
    points = np.concatenate([c + rng.normal(size=(40, 16)) * s for c, s in zip(centres, (0, .1, .2, .3, .4, 2))])
    rows = [(i, [float(np.float32(x)) for x in p], i) for i, p in enumerate(points)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0]]
    table = spark.createDataFrame([*rows, rows[3], *[(1000 + i, v, 0) for i, v in enumerate(odd)], (None, rows[0][1], 0)],
                                  "vec_id long, embedding array<float>, n_links int")
    got = vectors.near_duplicate_vectors(table, recall=1.0).collect()
    assert len(got) == len(rows) + len(odd) + 2
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    link = unit @ unit.T >= 0.9
    group = np.arange(len(rows))
    while not ((new := np.array([group[m].min() for m in link])) == group).all():
        group = new
    for r in got:
        if r.vec_id is None:
            assert r.component_id is None and not r.kept
        elif r.vec_id >= 1000:
            assert (r.n_links, r.component_id, r.kept) == (0, r.vec_id, True)
        else:
            assert (r.n_links, r.component_id) == (link[r.vec_id].sum() - 1, group[r.vec_id])


def test_vectors_are_linked_within_every_length(spark):
    rows = [(1, [1.0, 0.0, 0.0, 2.0]), (2, [2.0, 0.0, 0.0, 4.0]), (3, [1.0] * 8), (4, [1.0] * 8), (5, [1.0] * 7 + [1.1]), (6, [3.0]), (7, [5.0]), (8, [-1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(table).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (1, 6), 7: (1, 6), 8: (0, 8)}


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert vectors.near_duplicate_vectors(table).collect() == [(1, 0, 1, True)]


def test_url_rules_come_before_the_classifier(spark):
    given = {"HTTP://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
             "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
             "http://badexample.com/de/1": ("badexample.com", "/de/1", None, None),
             "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
             "http://x.org?/fr/": ("x.org", "", None, None), "no scheme": ("", "", None, None), None: ("", "", None, None),
             "": ("", "", None, None), "http://www.cheap-pills.test/en/1": ("www.cheap-pills.test", "/en/1", None, "block"),
             "http://blog.other-gardens.test/en/1": ("blog.other-gardens.test", "/en/1", None, "allow")}
    pages = spark.createDataFrame([(u, "x", "y") for u in given], "url string, host string, label string")
    rows = urls.judge(pages, urls.train(urls.labelled_urls(spark))).collect()
    assert len(rows) == len(given)
    for r in rows:
        host, path, rule, verdict = given[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_whole_licence_texts_without_a_title(spark):
    """Made-up owners before the usual texts."""
    owner = "Copyright (c) 2020, Some Owner\nAll rights reserved.\n\n"
    bsd, mit = (owner + licenses.FULL_TEXTS[f"{name}/full"] for name in ("BSD-3-Clause", "MIT"))
    files = {"a/LICENSE": bsd, "a/NOTICE": owner, "a/x.py": "code", "b/COPYING": mit, "b/x.py": "code", "c/x.c": f"/*\n{bsd}*/\nint x;",
             "c/y.py": "# " + mit.replace("\n", "\n# ") + "\nx = 1", "c/z.py": f"# {owner}", "d/LICENSE": licenses.FULL_TEXTS["GPL-3.0/full"]}
    got = {r.path: r.license for r in licenses.scan(spark.createDataFrame(list(files.items()), "path string, text string")).collect()}
    assert got == {"a/LICENSE": "BSD-3-Clause", "a/NOTICE": "Proprietary", "a/x.py": "BSD-3-Clause", "b/COPYING": "MIT", "b/x.py": "MIT",
                   "c/x.c": "BSD-3-Clause", "c/y.py": "MIT", "c/z.py": "Proprietary", "d/LICENSE": "GPL-3.0"}


def test_licence_tags_versions_and_unknown_texts(spark):
    """Made-up files around the usual texts."""
    full = {name: licenses.FULL_TEXTS[f"{name}/full"] for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-1.1", "BSD-3-Clause")}
    bsd = full["BSD-3-Clause"]
    files = {"a.py": ("# SPDX-License-Identifier: MIT\nx = 1", "MIT"), "a.c": ("/* SPDX-License-Identifier: GPL-2.0-only */", "GPL-2.0-only"),
             "a.rs": ("// SPDX-License-Identifier: (MIT OR Apache-2.0)", "(MIT OR Apache-2.0)"),
             **{f"{name}/COPYING": (text, name) for name, text in full.items()},
             "two/LICENSE": (bsd[:bsd.index("3. Neither")] + bsd[bsd.index("THIS SOFTWARE"):], "BSD-2-Clause"),
             "nine/LICENSE": (full["GPL-3.0"].replace("Version 3", "Version 9"), "unknown"), "nine/x.py": ("x = 1", "unknown"),
             "own/LICENSE": ("You need a license from the harbour office for each boat.", "unknown"),
             "h.c": ("/*\n" + licenses.FULL_TEXTS["GPL-2.0/header"] + "*/\nint x;", "GPL-2.0")}
    table = spark.createDataFrame([(path, text) for path, (text, _) in files.items()], "path string, text string")
    assert {r.path: r.license for r in licenses.scan(table).collect()} == {path: name for path, (_, name) in files.items()}


def test_no_files(spark):
    assert licenses.scan(spark.createDataFrame([], "path string, text string")).collect() == []


def test_licences_are_matched_and_inherited(spark):
    files = {"a/LICENSE": "Apache License, Version 2.0", "a/b/c/x.py": "code", "a/b/COPYING": "GNU General Public License, version 3\n",
             "a/y.py": None, "a/own.py": "code\nReleased under the MIT License.\nmore", "z.py": "", "q/license.txt": "nothing of the kind",
             "q/w.py": "we need a license for the boat and the dog and all other things"}
    rows = [(p, t, "l") for p, t in files.items()] + [(None, "All rights reserved.", "l"), ("z.py", "", "l")]
    got = {r.path: (r.license, r.origin) for r in licenses.scan(spark.createDataFrame(rows, "path string, text string, license string")).collect()}
    assert got == {"a/LICENSE": ("Apache-2.0", "notice"), "a/b/COPYING": ("GPL-3.0", "notice"), "a/b/c/x.py": ("GPL-3.0", "a/b"),
                   "a/y.py": ("Apache-2.0", "a"), "a/own.py": ("MIT", "notice"), "z.py": (None, None), "q/license.txt": (None, None),
                   "q/w.py": (None, None), None: ("Proprietary", "notice")}


def test_token_totals_follow_changes_and_count_a_batch_once(spark):
    path = scratch_path(spark, "ledger-test")
    rows = lambda *r: spark.createDataFrame([("web", lang, "t1", *x) for lang, *x in r],
                                            "source string, lang string, tokenizer string, change string, n_tokens long, old_n_tokens long")
    totals = lambda: {(r.lang): (r.documents, r.tokens) for r in token_counts.totals(spark, path).collect()}
    assert totals() == {}
    first = rows(("en", "insert", 10, None), ("en", "insert", 10, None), (None, "insert", None, None), ("fr", "insert", 5, None))
    assert token_counts.commit(spark, path, "1", first)
    assert not token_counts.commit(spark, path, "1", first)
    assert totals() == {"en": (2, 20), None: (1, 0), "fr": (1, 5)}
    assert token_counts.commit(spark, path, "2", rows(("en", "revise", 7, 10), ("fr", "delete", 5, None)))
    assert token_counts.commit(spark, path, "3", rows().limit(0))
    assert not token_counts.commit(spark, path, "3", first)
    assert totals() == {"en": (2, 17), None: (1, 0)}
    with pytest.raises(Exception, match="unknown change"):
        token_counts.commit(spark, path, "4", rows(("en", "drop", 1, None)))
    # Half of a batch is left behind, as by a crash before the write was finished.
    token_counts.deltas(first).write.parquet(f"{path}/batch-a%2F5/half")
    os.remove(f"{path}/batch-a%2F5/half/_SUCCESS")
    assert totals() == {"en": (2, 17), None: (1, 0)}
    assert token_counts.commit(spark, path, "a/5", first) and not token_counts.commit(spark, path, "a/5", first)
    assert totals() == {"en": (4, 37), None: (2, 0), "fr": (1, 5)}
