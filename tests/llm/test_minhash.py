"""Fingerprints follow the Jaccard similarity of the shingles, document by document."""

import pytest

from hexgap.llm.minhash import edited, fingerprint_edits, likeness, near_copies, signature
from hexgap.llm.queries import edited_text_fingerprints
from tests.llm.helpers import ODD_TEXTS, documents, prose


def jaccard(a, b):
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in (a.split(), b.split())]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


@pytest.mark.parametrize("changed", [0, 30, 200, 600, 1000])
def test_likeness_estimates_jaccard(changed):
    base = prose(1, 1000)
    a, b = " ".join(base), " ".join(prose(2, changed) + base[changed:])
    assert likeness(signature(a), signature(b)) == pytest.approx(jaccard(a, b), abs=0.15 if changed else 0)


def test_every_document_is_held_against_the_next(spark):
    texts = [*ODD_TEXTS, *(" ".join(prose(i, 60 * i)) for i in range(1, 40))]
    rows = [(7 * i * i, t) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in fingerprint_edits(documents(spark, rows).repartition(3)).collect()}
    assert len(found) == len(rows)
    order = sorted(rows, reverse=True, key=lambda r: r[0])
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1], strict=True):
        text, following, row = text or "", following or "", found[doc_id]
        changed = edited(text, following)
        assert (row.n_chars, row.edited) == (len(text), changed)
        assert (row.fingerprint, row.edited_fingerprint) == (signature(text).tobytes(), signature(changed).tobytes())
        assert row.near_edited == likeness(signature(text), signature(changed))
        assert row.near_next == likeness(signature(text), signature(following))


def test_odd_tables(spark):
    assert fingerprint_edits(documents(spark, [])).count() == 0
    alone = fingerprint_edits(documents(spark, [(1, "abcdef")])).collect()
    assert [(r.doc_id, r.edited, r.near_next) for r in alone] == [(1, "abcdab", 1.0)]
    repeated = [(None, "x y"), (5, "a"), (5, "a"), (5, None), (2, "b")]
    assert fingerprint_edits(documents(spark, repeated)).count() == 5


def direct_components(rows):
    """Smallest id reachable, with every pair of texts compared."""
    root = {i: i for i, _ in rows}
    for i, a in rows:
        for j, b in rows:
            if i < j and (a == b or not (a or "").split() and not (b or "").split() or jaccard(a or "", b or "") >= 0.8):
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    texts = [t for t in ODD_TEXTS if t is None or len(t) < 20_000]
    for group in range(6):
        base = prose(group, 300)
        for copy in range(12):  # every copy has changes of its own, up to too many
            words = base.copy()
            for i in range(copy * (group % 3 + 1) // 3):
                words[(37 * i + 11 * copy) % 300] = f"changed{copy}x{i}"
            texts.append(" ".join(words))
        half = base[:150] + prose(100 + group, 150)
        texts += [" ".join(half), " ".join(base)]
    rows = [(1000 - 3 * i, t) for i, t in enumerate(texts)]
    found = near_copies(documents(spark, rows).repartition(3)).collect()
    assert {r.doc_id: r.component_id for r in found} == direct_components(rows)
    assert len(found) == len(rows)


def test_near_copies_of_odd_tables(spark):
    assert near_copies(documents(spark, [])).count() == 0
    repeated = [(None, "x y"), (5, "a"), (5, "a"), (5, "b"), (2, "b"), (7, None), (6, " ")]
    found = sorted(near_copies(documents(spark, repeated)).collect(), key=str)
    assert [tuple(r) for r in found] == [(2, 2), (5, 2), (5, 5), (5, 5), (6, 6), (7, 6), (None, None)]


def test_fingerprints_name_near_copies_anywhere_in_the_table(spark, tmp_path):
    base = prose(1, 300)
    texts = {2: base, 4: prose(2, 300), 6: prose(3, 300), 9: [*base[:299], "changed"]}
    rows = [*((i, " ".join(t)) for i, t in texts.items()), (9, " ".join(prose(4, 300))), (None, " ".join(base))]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = edited_text_fingerprints(spark, str(tmp_path)).collect()
    assert sorted(((r.doc_id, r.component_id) for r in found), key=str) == [(2, 2), (4, 4), (6, 6), (9, 2), (9, 2), (None, None)]
