"""Runs of periodic text equal those that a search of every start and period finds."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from hexgap.llm.periodic import MIN_LENGTH, collapse_runs, runs_of
from tests.llm.helpers import ODD_TEXTS, documents, prose


def all_runs(words):
    """(start, length, period) of every run, by trying every period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(MIN_LENGTH, 2 * q):
                found.setdefault((start, end - start), q)
            start = max(start + 1, end - q + 1)
    return sorted((s, n, q) for (s, n), q in found.items())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=80), max_size=4))
def test_few_different_words(texts):
    assert runs_of(texts) == [all_runs(t) for t in texts]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.text("abc", min_size=1, max_size=18), st.integers(1, 7), st.integers(0, 9)), max_size=6))
def test_nested_periods(parts):
    text = [c.encode() for part, times, more in parts for c in part * times + part[:more]]
    assert runs_of([text, text]) == [all_runs(text)] * 2


def test_long_periods():
    draw = random.Random(5)
    for _ in range(60):
        words = [w.encode() for w in prose(draw.randrange(999), draw.randint(1, 150))]
        inner = words[:9] * draw.randint(1, 12) + words
        text = inner * draw.randint(1, 4) + inner[: draw.randint(0, len(inner))] + words[::-1]
        assert runs_of([text]) == [all_runs(text)]


def test_texts_are_cut_to_one_period(spark):
    rows = [(1, "x y " + "a b c " * 6 + "z", ), (1, "x y " + "a b c " * 6 + "z"), (None, "w\t" * 12)]
    rows += [(10 + i, t) for i, t in enumerate(ODD_TEXTS)]
    found = collapse_runs(documents(spark, rows)).collect()
    assert [(r.doc_id, r.key) for r in found] == [(i, "x") for i, _ in rows]
    assert [(r.text, [tuple(x) for x in r.runs]) for r in found[:3]] == [("x y a b c z", [(2, 18, 3)])] * 2 + [("w", [(0, 12, 1)])]
    for row, (_, text) in zip(found[3:], rows[3:], strict=True):
        words = (text or "").encode().split()
        assert [tuple(x) for x in row.runs] == (all_runs(words) if len(words) < 1000 else [(0, 5000, 1)])
        assert row.runs or row.text == b" ".join(words).decode()


def test_one_word_many_times_and_no_rows(spark):
    assert runs_of([[b"a"] * 200_000]) == [[(0, 200_000, 1)]]
    assert collapse_runs(documents(spark, []).drop("key")).count() == 0
