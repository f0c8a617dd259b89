"""Stretches of text that repeat themselves at once, found word by word on diagonals.

The diagonal of a lag holds the words that equal the one ``lag`` places before
them. A word with an earlier occurrence opens or lengthens the diagonal of their
distance, and a diagonal that ends long enough is a run: words that go on
with a period of ``lag``. Common words would open a diagonal for every pair of
their occurrences. So an occurrence counts only where the words after it agree
too, and the farther back it lies, the more of them must: a run goes on for at
least its own period, so none is lost, and a text costs time in proportion to
its length, whatever it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hexgap.llm.tokens import slices

MIN_LENGTH = 12
CONTEXT = MIN_LENGTH // 2  # every run repeats at least this many words in a row
RUNS = "array<struct<start: long, length: long, period: long>>"
Run = tuple[int, int, int]


def _mixed(x):
    """Well spread 64-bit values for unsigned ones."""
    import numpy as np

    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def earlier_occurrences(words, texts):
    """Pairs (word position, lag to an earlier occurrence) that can belong to a run.

    ``words`` are numbers that stand for words and ``texts`` the number of the text
    that each is in. In each pass twice as many following words must agree, and
    lags up to twice their number are looked at. Where the nearest occurrence is
    less than half of that back, the word lies within a run of that shorter period,
    and the occurrences before it tell nothing new.
    """
    import numpy as np

    size, count = CONTEXT, len(words) - CONTEXT + 1
    if count < 1:
        return np.zeros((0, 2), np.int64)
    hashes = _mixed(texts[:count].astype(np.uint64))
    for i in range(CONTEXT):
        hashes = _mixed(hashes + words[i : i + count].view(np.uint64))
    at, found = np.arange(count), []
    while len(at):
        order = np.argsort(hashes, kind="stable")
        same = hashes[order[1:]] == hashes[order[:-1]]
        before = np.full(len(at), -1)
        before[order[1:][same]] = order[:-1][same]
        here = np.flatnonzero(before >= 0)
        there = before[here]
        lag = at[here] - at[there]
        near = 2 * lag <= size
        if size == CONTEXT:
            found.append(np.stack([at[here[near]], lag[near]], axis=1))
        here, there = here[~near], there[~near]
        while len(here):
            lag = at[here] - at[there]
            here, there, lag = here[lag < 2 * size], there[lag < 2 * size], lag[lag < 2 * size]
            found.append(np.stack([at[here], lag], axis=1))
            there = before[there]
            here, there = here[there >= 0], there[there >= 0]
        # Longer contexts can agree only where both their halves occur more than once.
        again = np.zeros(count + size, bool)
        again[at[order[1:][same]]] = again[at[order[:-1][same]]] = True
        value = np.zeros(count + size, np.uint64)
        value[at] = hashes
        at = at[again[at] & again[at + size]]
        hashes = _mixed(value[at] * np.uint64(3) + value[at + size])
        size *= 2
    pairs = np.concatenate(found)
    return pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]


def runs_on_diagonals(words: list[int], pairs: list[list[int]]) -> list[Run]:
    """Runs as (start, length, period), from pairs (position, lag) in order of position.

    ``words`` starts and ends with a value that occurs once.
    """
    ends: dict[int, int] = {}
    periods: dict[tuple[int, int], int] = {}
    for at, lag in pairs:
        if ends.get(lag, 0) > at:
            continue
        start = end = at
        while words[start - 1] == words[start - 1 - lag]:
            start -= 1
        while words[end] == words[end - lag]:
            end += 1
        ends[lag] = end
        if end - start >= max(lag, MIN_LENGTH - lag):
            stretch = (start - lag, end)
            periods[stretch] = min(lag, periods.get(stretch, lag))  # multiples of the period give the same stretch
    return sorted((start, end - start, lag) for (start, end), lag in periods.items())


def runs_of(texts: list[list[bytes]]) -> list[list[Run]]:
    """Runs of each text, a list of words."""
    import numpy as np

    numbers = {w: i for i, w in enumerate(set(chain.from_iterable(texts)))}
    ends = np.cumsum([len(t) + 1 for t in texts])
    words = np.empty(int(ends[-1]) + 1 if texts else 1, np.int64)
    words[0], start = -1, 1
    for i, text in enumerate(texts):
        words[start : start + len(text)] = np.fromiter(map(numbers.__getitem__, text), np.int64, len(text))
        start += len(text) + 1
        words[start - 1] = -2 - i
    of_text = np.searchsorted(ends, np.arange(len(words)))
    found: list[list[Run]] = [[] for _ in texts]
    pairs = earlier_occurrences(words, of_text)
    if len(pairs):
        for at, length, lag in runs_on_diagonals(words.tolist(), pairs.tolist()):
            i = int(of_text[at])
            found[i].append((at - 1 - (int(ends[i - 1]) if i else 0), length, lag))
    return found


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` without those that lie in a run after its first period."""
    kept = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        kept[start + period : start + length] = bytes(length - period)
    return [w for w, k in zip(words, kept, strict=True) if k]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, with each run in ``text`` cut to its first period, and ``runs``.

    Words are separated by ASCII white space; the new text joins them by single
    spaces. A run is a stretch of at least ``MIN_LENGTH`` words and two periods that
    can't go on either way. ``runs`` lists ``start`` (word number from 0), ``length``
    and ``period`` in order of start, then period. A null text counts as empty. Rows
    are judged one by one, so repeated rows and null ids don't matter. A column of
    ``docs`` that is called ``runs`` is replaced.
    """
    docs = docs.drop("runs")
    names = docs.columns
    schema = StructType([*docs.schema.fields, *StructType.fromDDL(f"runs {RUNS}").fields])
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            texts = [(t or b"").split() for t in batch.column("text").cast(pa.binary()).to_pylist()]
            runs = runs_of(texts)
            short = [b" ".join(without_repeats(t, r) if r else t) for t, r in zip(texts, runs, strict=True)]
            listed = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in own] for own in runs]
            text = pa.array(short, pa.binary()).cast(pa.string())
            yield pa.record_batch([*(text if n == "text" else batch.column(n) for n in names), pa.array(listed, run_type)], [*names, "runs"])

    return docs.mapInArrow(run, schema)
