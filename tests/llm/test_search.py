"""Nearest vectors against brute force, and license statements in odd texts."""

import numpy as np

from hexgap.llm.licenses import TEMPLATES, find_licenses, patience, scan_licenses, words_of
from hexgap.llm.neighbours import nearest
from tests.llm.helpers import ODD_TEXTS, documents, prose


def brute_force(rows, queries, k):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows])
    out = {}
    for i, v in queries:
        scores = (vectors * np.array(v)).sum(axis=1)
        out[i] = [int(j) for j in ids[np.lexsort((ids, -scores))] if j != i][:k]
    return out


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_few_vectors_are_searched_whole(spark):
    draw = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(60, 4)))] + [(60 + i, [1.0, 0.0, 0.0, 0.0]) for i in range(30)]
    odd = [(900, None), (901, [0.0] * 4), (902, [float("nan"), 1.0, 1.0, 1.0]), (903, [None, 1.0, 1.0, 1.0]), (None, [1.0] * 4)]
    found = nearest(table(spark, rows + odd), table(spark, rows[::9] + odd), 5).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == brute_force(rows, rows[::9], 5)
    assert nearest(table(spark, []), table(spark, []), 5).count() == 0


def test_learned_partitions_find_nine_in_ten(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + 0.4 * draw.normal(size=16)).tolist()) for i in range(4000)]
    truth = brute_force(rows, rows[::50], 10)
    found = {}
    for r in nearest(table(spark, rows), table(spark, rows[::50]), 10, parts=8).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert np.mean([len(found[i] & set(t)) / 10 for i, t in truth.items()]) >= 0.9


def test_license_statements(spark):
    notice = TEMPLATES["MIT permission"]
    rows = [
        (1, " ".join(prose(1, 300)) + "\nLicensed under CC BY-NC 4.0.\n" + " ".join(prose(2, 40)) + " Licensed under CC BY-NC 4.0"),
        (2, notice.replace("obtaining", "getting").upper()),
        (3, "A license to the public, under which version 3 is released."),
        *((10 + i, t) for i, t in enumerate(ODD_TEXTS)),
    ]
    found = sorted((r.doc_id, r.license, r.start) for r in scan_licenses(documents(spark, rows)).collect())
    assert found == [(1, "CC-BY-NC-4.0", 300), (1, "CC-BY-NC-4.0", 345), (2, "MIT permission", 0)]


def test_patience_alignment_rises():
    a, b = "x a b c y d e".split(), "a b q c d z e".split()
    assert [a[i] for i, _ in patience(a, b)] == ["a", "b", "c", "d", "e"]
    assert all(a[i] == b[j] for i, j in patience(a, b))


def test_licenses_are_told_apart_by_name_and_version():
    split = {name: words_of(text) for name, text in TEMPLATES.items()}
    notices = {
        "Licensed under the Mozilla Public License, Version 2.0": "MPL-2.0",
        "Released under the BSD License": "BSD",
        "licensed under the GNU General Public License, version 2": "GPL-2.0",
        "licensed under the GNU General Public License, version 3.0": "GPL-3.0",
        "licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
        "Licensed under the MIT License": "MIT",
        "Licensed under CC BY 3.0": "CC-BY-3.0",
    }
    assert {n: [f[0] for f in find_licenses(f"Some words. {n}. More.", split, 0.8)] for n in notices} == {n: [name] for n, name in notices.items()}
    assert not find_licenses("Released under the Eclipse License", split, 0.8)


def test_full_license_texts_are_found():
    split = {name: words_of(text) for name, text in TEMPLATES.items()}
    for name, text in TEMPLATES.items():
        if name.endswith(" text"):
            assert [f[0] for f in find_licenses(f"Some words first. {text}", split, 0.8)] == [name]
