"""Shared passages are found, exact or changed, and other text is left alone."""

from hexgap.llm.passages import align, chain, fewest, find_repeats, without_passages
from tests.llm.helpers import ODD_TEXTS, documents, prose


def cleaned(spark, rows):
    return {r.doc_id: r for r in find_repeats(documents(spark, rows).repartition(3)).collect()}


def test_later_documents_lose_a_shared_passage(spark):
    shared = prose(99, 60)
    changed = [*shared[:30], "other", *shared[31:]]
    texts = {
        3: [*prose(1, 200), *shared, *prose(2, 100)],
        5: [*shared, *prose(3, 300)],
        8: [*prose(4, 80), *changed],
        9: prose(5, 400),
        11: [*prose(6, 60), *shared[:40], *prose(7, 60)],
    }
    found = cleaned(spark, [(i, " ".join(t)) for i, t in texts.items()])
    own = {i: " ".join(t) for i, t in texts.items()}
    assert {i for i, r in found.items() if r.passages} == {5, 8}
    assert found[5].text == " ".join(prose(3, 300)) and found[8].text.split() == prose(4, 80)
    assert all(found[i].text == own[i] and found[i].key == "x" for i in (3, 9, 11))
    assert [(p.start, p.end, p.first_doc_id) for p in found[8].passages] == [(80, 140, 3)]


def test_many_copies_and_odd_rows(spark):
    copy = " ".join(prose(1, 120))
    rows = [*((i, t) for i, t in enumerate(ODD_TEXTS)), *((100 + i, copy) for i in range(300)), (None, copy)]
    found = find_repeats(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    assert sum(r.text == copy for r in found) == 2  # the first, and the one without an id
    assert {r.doc_id: r.text for r in found if r.doc_id is not None and r.doc_id < 100} == dict(enumerate(ODD_TEXTS))
    assert find_repeats(documents(spark, [])).count() == 0


def test_chains_rise_in_both_texts():
    straight = [(i, i + 100) for i in range(0, 50, 10)]
    assert chain([*straight, (25, 3)]) == [straight, [(25, 3)]]
    assert sorted(map(len, chain([(0, 500), (10, 0)]))) == [1, 1]


def test_alignment_reaches_the_ends_of_the_passage():
    a, b = prose(1, 20) + prose(2, 70) + prose(3, 20), prose(4, 5) + prose(2, 70) + prose(5, 9)
    start, end, identity = align(a, b, [(40, 25), (60, 45)])
    assert (start, end, identity) == (20, 90, 1.0)


def test_removal_keeps_other_white_space():
    assert without_passages(" a  b\nc d ", [(1, 3)]) == " a  d "


def test_words_are_counted_alike_after_other_white_space(spark):
    shared = " ".join(prose(1, 120))
    before = "\u00a0".join(prose(2, 70)) + "\u2003" + "\x1f".join(prose(3, 30))
    found = cleaned(spark, [(1, " ".join(prose(4, 90)) + " " + shared), (2, f"{before} {shared}")])
    assert found[2].text == before + " "
    assert [(p.start, p.end, p.identity) for p in found[2].passages] == [(100, 220, 1.0)]


def test_a_repeat_whose_parts_occurred_first_elsewhere(spark):
    shared = prose(1, 60)
    texts = {1: [*shared[:34], *prose(2, 50)], 2: [*prose(3, 50), *shared[26:]], 5: [*prose(4, 70), *shared], 9: [*prose(5, 80), *shared]}
    found = cleaned(spark, [(i, " ".join(t)) for i, t in texts.items()])
    assert [(p.start, p.end, p.first_doc_id) for p in found[9].passages] == [(80, 140, 5)]
    assert not any(found[i].passages for i in (1, 2, 5))


def test_passages_with_evenly_changed_words_are_found(spark):
    rows = []
    for i, every in enumerate((5, 8, 10, 20)):
        shared = prose(10 + i, 200)
        changed = [f"changed{j}" if j % every == every - 1 else w for j, w in enumerate(shared)]
        rows += [(i, " ".join([*prose(20 + i, 60), *shared])), (10 + i, " ".join([*prose(30 + i, 70), *changed]))]
    found = cleaned(spark, rows)
    for i in range(4):
        assert [(p.start, p.first_doc_id) for p in found[10 + i].passages] == [(70, i)]
        assert found[10 + i].passages[0].end >= 269


def test_passages_that_others_cover_together_are_not_listed():
    def listed(*spans):
        return [(p["start"], p["end"]) for p in fewest([{"start": a, "end": b, "first_doc_id": i} for i, (a, b) in enumerate(spans)])]

    assert listed(*((i, 100 + i) for i in range(60))) == [(0, 100), (59, 159)]
    assert listed((0, 60), (5, 55), (50, 110), (40, 105), (100, 160), (300, 350)) == [(0, 60), (50, 110), (100, 160), (300, 350)]
    assert listed((0, 60), (60, 120), (121, 180)) == [(0, 60), (60, 120), (121, 180)]
    assert listed() == []
