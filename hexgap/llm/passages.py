"""Passages that documents share, exact or slightly changed, by collinear chaining.

Every run of ``SEED_WORDS`` words of a document is a seed. In a passage of
``MIN_WORDS`` words of which a fifth is changed, at least one such run is whole
wherever the changes lie, and seven seeds are. A seed is matched with its first
occurrence only (lowest ``doc_id``), which keeps the matches as many as the seeds
however often a passage is repeated. Parts of a passage may have occurred first in
different documents, so every run of ``MIN_WORDS`` words whose seeds point to several
places is matched with its own first occurrence too. Matches in the same order in both
documents are chained, with costs for the gaps between them, and chains are
aligned word by word with the text that they point to.

Documents are dealt into bundles of about ``BUNDLE_CHARS`` characters. A bundle sends
each of its distinct seeds once, in packed blocks, to the task that compares this share
of all seeds, and gets back the first places of those that other bundles have too. So a
seed that a third of all documents hold is sent once a bundle, not once a document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from operator import eq

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hexgap.llm.labelled import saved
from hexgap.llm.tokens import slices

SEED_WORDS = 4
MIN_SEEDS = 2
MIN_WORDS = 50
MIN_IDENTITY = 0.8
MAX_GAP = 60
MARGIN = 80
GAP_COST = 0.08
BLOCK = 128
BUNDLE_CHARS = 8_000_000
KEY_BITS = 40  # of a seed's key within its share of all seeds
MIX = 0x9E3779B97F4A7C15
WORD = re.compile(r"\S+")
FOUND = "array<struct<start: int, end: int, first_doc_id: long, identity: double>>"


def words_of(text: str) -> list[str]:
    """``text`` cut at all Unicode white space; every word position counts these words, as ``WORD`` does."""
    return text.split()


def mixed(parts: list):
    """One hash for each position from equally long arrays of hashes, in which their order counts."""
    import numpy as np

    out = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        out = (out + part + np.uint64(1)) * np.uint64(MIX)
        out ^= out >> np.uint64(31)
    return out


@lru_cache(maxsize=2)
def powers(bits: int):
    """The first powers of ``MIX`` and of its inverse, modulo 2**64."""
    import numpy as np

    return [np.cumprod(np.full(1 << bits, x, np.uint64)) for x in (MIX, pow(MIX, -1, 2**64))]


def word_hashes(words: list[str]):
    """A hash of each word, from sums over the bytes of all words times the powers of an odd number."""
    import numpy as np

    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    ends = np.append(np.flatnonzero(data == ord(" ")), len(data))
    starts = np.append(0, ends[:-1] + 1)
    rising, falling = powers(max(20, len(data).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(rising[: len(data)] * data))
    return (sums[ends] - sums[starts]) * falling[starts]


def seeds(text: str):
    """Hash of the seed at each word position of ``text``; none if it is too short for a passage."""
    import numpy as np

    words = words_of(text)
    if len(words) < MIN_WORDS:
        return np.zeros(0, np.uint64)
    hashes = np.concatenate([word_hashes(words[i : i + 100_000]) for i in range(0, len(words), 100_000)])
    return mixed([hashes[i : len(words) - SEED_WORDS + 1 + i] for i in range(SEED_WORDS)])


class PrefixMaximum:
    """Fenwick tree: highest value among the first positions, and who set it."""

    def __init__(self, size: int):
        self.best = [(float("-inf"), -1)] * (size + 1)

    def raise_to(self, position: int, value: float, who: int) -> None:
        position += 1
        while position < len(self.best):
            if self.best[position][0] < value:
                self.best[position] = (value, who)
            position += position & -position

    def before(self, position: int) -> tuple[float, int]:
        top = (float("-inf"), -1)
        while position:
            top = max(top, self.best[position])
            position -= position & -position
        return top


def chain(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Chains of (position, other position) matches that rise in both, best first.

    A match adds ``SEED_WORDS``; each word skipped on either side costs ``GAP_COST``.
    Every match is in one chain.
    """
    matches = sorted(matches)
    ranks = {o: i for i, o in enumerate(sorted({o for _, o in matches}))}
    tree = PrefixMaximum(len(ranks))
    scores: list[float] = []
    previous: list[int] = []
    start = 0
    for i, (at, other) in enumerate(matches):
        while matches[start][0] < at:  # matches at the same position don't follow one another
            a, o = matches[start]
            tree.raise_to(ranks[o], scores[start] + GAP_COST * (a + o), start)
            start += 1
        value, who = tree.before(ranks[other])
        gain = value - GAP_COST * (at + other)
        scores.append(SEED_WORDS + max(0.0, gain))
        previous.append(who if gain > 0 else -1)
    used = [False] * len(matches)
    chains = []
    for i in sorted(range(len(matches)), key=lambda i: (-scores[i], i)):
        own = []
        while i >= 0 and not used[i]:
            used[i] = True
            own.append(matches[i])
            i = previous[i]
        if own:
            chains.append(own[::-1])
    return chains


def document_chains(matches: list[tuple[int, int, int]]) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Chains of one document's matches (position, other document, other position).

    Matches with one document that lie close together form a group; a group of fewer
    than ``MIN_SEEDS`` is left out, as a passage shares more seeds than that.
    """
    by_other: dict[int, list[tuple[int, int]]] = {}
    for at, other, there in sorted(set(matches)):
        by_other.setdefault(other, []).append((at, there))
    for other, own in by_other.items():
        start = 0
        for end in range(1, len(own) + 1):
            if end < len(own) and own[end][0] - own[end - 1][0] <= MAX_GAP:
                continue
            if end - start >= MIN_SEEDS:
                for found in chain(own[start:end]):
                    if len(found) >= MIN_SEEDS:
                        yield other, found
            start = end


def is_sure(found: list[tuple[int, int]]) -> bool:
    """Whether the seeds of a chain alone make a passage, whatever words lie between them."""
    (i, j), (k, m) = found[0], found[-1]
    covered = SEED_WORDS
    for (a, b), (c, d) in zip(found, found[1:]):
        covered += min(c - a, SEED_WORDS) if c - a == d - b else min(c - a, d - b, SEED_WORDS)
    return k + SEED_WORDS - i >= MIN_WORDS and covered >= MIN_IDENTITY * (max(k - i, m - j) + SEED_WORDS)


def can_be_passage(seen_in, other: int, found: list[tuple[int, int]]) -> bool:
    """Whether enough seeds near a chain can be in document ``other`` too.

    ``seen_in`` has the first document of each seed of the text. A seed that occurred
    first in a later document than ``other`` is not in that one. Of the seeds in
    ``MIN_WORDS`` words, each changed word breaks at most ``SEED_WORDS``.
    """
    import numpy as np

    width = MIN_WORDS - SEED_WORDS + 1
    least = width - SEED_WORDS * round(MIN_WORDS * (1 - MIN_IDENTITY))
    near = seen_in[max(0, found[0][0] - width + 1) : found[-1][0] + width]
    count = np.cumsum(np.append(0, near <= other))
    return bool((count[width:] - count[:-width] >= least).any())


def needed(chains: list[tuple[int, list[tuple[int, int]]]]) -> list[tuple[int, list[tuple[int, int]]]]:
    """The chains of a document without those that lie within one that is sure to be a passage."""
    kept, sure = [], -1
    for other, found in sorted(chains, key=lambda c: (c[1][0][0], -c[1][-1][0], c[0])):
        if found[-1][0] > sure:
            kept.append((other, found))
            if is_sure(found):
                sure = found[-1][0]
    return kept


def extend(a: list[str], b: list[str], i: int, j: int, step: int) -> tuple[int, int]:
    """How far words go on matching from ``a[i]`` and ``b[j]``, and how many of them match.

    Single changed words are crossed where more than twice as many matches follow.
    """
    best = score = far = matched = n = 0
    best_matched = 0
    while 0 <= i < len(a) and 0 <= j < len(b) and score > best - 8:
        n += 1
        same = a[i] == b[j]
        matched += same
        score += 1 if same else -3
        if score > best:
            best, far, best_matched = score, n, matched
        i, j = i + step, j + step
    return far, best_matched


def align(words: list[str], other: list[str], anchors: list[tuple[int, int]]) -> tuple[int, int, float]:
    """Start, end and identity of the passage around ``anchors``, word positions in both texts.

    The passage ends with its outer anchors if it would match too little beyond them.
    """
    first, there = at, to = anchors[0]
    matched = 0
    for i, j in anchors:
        skip = max(at - i, to - j, 0)
        if skip < SEED_WORDS:
            a, b = words[at : i + skip], other[to : j + skip]
            matched += sum(map(eq, a, b)) if len(a) == len(b) else sum(m.size for m in SequenceMatcher(None, a, b, False).get_matching_blocks())
            at, to = i + SEED_WORDS, j + SEED_WORDS
            matched += sum(map(eq, words[i + skip : at], other[j + skip : to]))
    before, same_before = extend(words, other, first - 1, there - 1, -1)
    after, same_after = extend(words, other, at, to, 1)
    longest = max(at - first, to - there)
    identity = (matched + same_before + same_after) / (longest + before + after)
    if identity < MIN_IDENTITY:
        return first, at, matched / longest
    return first - before, at + after, identity


def fewest(passages: list[dict]) -> list[dict]:
    """As few of the passages as have all words of them, in order.

    Of many near copies, each shares passages of slightly different length with
    several earlier ones; one or two of these passages have all the words.
    """
    kept: list[dict] = []
    reached, longest = -1, None
    for p in sorted(passages, key=lambda p: (p["start"], -p["end"], p["first_doc_id"])):
        if longest and p["start"] > reached:  # the words up to here need one more passage
            kept.append(longest)
            reached, longest = longest["end"], None
        if p["start"] > reached:
            kept.append(p)
            reached = p["end"]
        elif p["end"] > (longest["end"] if longest else reached):
            longest = p
    return kept + [longest] if longest else kept


BLOCKS = "share int, bundle int, n int, places binary"


def packed(share: int, bundle: int, keys, docs, ats) -> tuple:
    """A row of ``BLOCKS``: keys of one share of all seeds with a document and a position each."""
    import numpy as np

    order = np.lexsort((ats, docs))
    low = np.ascontiguousarray(keys[order]).view(np.uint8).reshape(-1, 8)[:, : KEY_BITS // 8]
    steps = np.diff(docs[order], prepend=0), np.diff(ats[order], prepend=0)
    return share, bundle, len(keys), pa.compress(b"".join(x.tobytes() for x in (low, *steps)), "zstd", asbytes=True)


def unpacked(blocks: pa.Table):
    """Keys, documents and positions of all ``blocks``, and the number of the block that each is from."""
    import numpy as np

    out = [(np.zeros(0, np.int64),) * 3]
    width = KEY_BITS // 8
    sizes = blocks["n"].to_pylist()
    for share, n, data in zip(blocks["share"].to_pylist(), sizes, blocks["places"], strict=True):
        data = pa.decompress(data.as_buffer(), n * (width + 16), "zstd")
        keys = np.zeros((n, 8), np.uint8)
        keys[:, :width] = np.frombuffer(data, np.uint8, n * width).reshape(n, width)
        steps = np.frombuffer(data, np.int64, 2 * n, n * width).reshape(2, n)
        out.append((keys.view(np.int64).ravel() + (share << KEY_BITS), *steps.cumsum(axis=1)))
    return *map(np.concatenate, zip(*out, strict=True)), np.repeat(np.arange(len(sizes)), sizes)


def block_table(rows: list[tuple]) -> pa.Table:
    types = {"share": pa.int32(), "bundle": pa.int32(), "n": pa.int32(), "places": pa.binary()}
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, types.values(), strict=True)], list(types))


class Bundle:
    """Seeds of a bundle's texts, in order of document and position."""

    def __init__(self, texts: pa.Table, shares: int):
        import numpy as np

        self.texts = texts.sort_by([("doc_id", "ascending"), ("text_key", "ascending")])
        self.shares = shares
        found = [seeds(t.as_py()) for t in self.texts["text"]]
        sizes = [len(f) for f in found]
        self.keys = self.key(np.concatenate([np.zeros(0, np.uint64), *found]))
        self.rows = np.repeat(np.arange(len(found)), sizes)
        self.docs = np.repeat(self.texts["doc_id"].to_numpy(), sizes)
        self.ats = np.concatenate([np.zeros(0, np.int64), *map(np.arange, sizes)])

    def key(self, hashes):
        """Keys of ``hashes``: the share of all seeds they belong to, and ``KEY_BITS`` more."""
        import numpy as np

        return (hashes % np.uint64(self.shares << KEY_BITS)).astype(np.int64)

    def blocks(self, keys, index) -> pa.Table:
        """First places of ``keys`` in this bundle, a block for each share; ``index`` has their seeds' numbers."""
        import numpy as np

        if not len(keys):
            return block_table([])
        keys, first = np.unique(keys, return_index=True)
        cuts = np.flatnonzero(np.diff(keys >> KEY_BITS)) + 1
        bundle = self.texts["bundle"][0].as_py()
        parts = zip(np.split(keys, cuts), np.split(index[first], cuts), strict=True)
        return block_table([packed(int(k[0]) >> KEY_BITS, bundle, k, self.docs[i], self.ats[i]) for k, i in parts])

    def firsts(self, keys, index, answers: pa.Table):
        """For each key, the document and position where it occurred first, and whether another document has it."""
        import numpy as np

        unique, first, group = np.unique(keys, return_index=True, return_inverse=True)
        last = np.zeros(len(unique), np.int64)
        last[group] = index  # of equal keys, the last one stays
        docs, ats = self.docs[index[first]], self.ats[index[first]]
        shared = self.docs[last] > docs
        known, first_docs, first_ats, _ = unpacked(answers)
        place = np.searchsorted(unique, known)
        docs[place], ats[place], shared[place] = first_docs, first_ats, True
        return docs[group], ats[group], shared[group]

    def scattered_runs(self, docs, ats, shared):
        """Keys and seed numbers of the runs of ``MIN_WORDS`` words whose seeds all have been seen, but not in one piece."""
        import numpy as np

        last = MIN_WORDS - SEED_WORDS
        n = max(0, len(self.keys) - last)
        alone = np.cumsum(np.append(0, ~shared))
        turns = np.cumsum(np.append(0, (np.diff(docs) != 0) | (np.diff(ats) != 1)))
        found = (self.rows[:n] == self.rows[len(self.rows) - n :]) & (alone[last + 1 :][:n] == alone[:n]) & (turns[last:][:n] > turns[:n])
        index = np.flatnonzero(found)
        steps = (*range(0, last, SEED_WORDS), last)  # seeds at these distances cover all words of a run
        return self.key(mixed([self.keys[index + i].view(np.uint64) for i in steps])), index

    def chains(self, seeds_seen: pa.Table, runs_seen: pa.Table) -> Iterator[tuple]:
        """Row number, first document and matches of each chain."""
        import numpy as np

        docs, ats, shared = self.firsts(self.keys, np.arange(len(self.keys)), seeds_seen)
        runs, index = self.scattered_runs(docs, ats, shared)
        seen_in = np.where(shared, docs, np.iinfo(np.int64).max)
        row_starts = np.searchsorted(self.rows, np.arange(len(self.texts) + 1))
        # Within a piece that both texts have, every SEED_WORDS-th match and the outer ones are enough.
        same = (np.diff(docs) == 0) & (np.diff(ats) == 1) & (np.diff(self.rows) == 0)
        inner = np.append(False, same) & np.append(same, False)
        matched = np.flatnonzero((docs < self.docs) & ~(inner & (self.ats % SEED_WORDS > 0)))
        matches = [(self.rows[matched], self.ats[matched], docs[matched], ats[matched])]
        if len(runs):
            docs, ats, _ = self.firsts(runs, index, runs_seen)
            later = docs < self.docs[index]
            for step in (0, MIN_WORDS - SEED_WORDS):
                matches.append((self.rows[index][later], self.ats[index][later] + step, docs[later], ats[later] + step))
        rows, *places = map(np.concatenate, zip(*matches, strict=True))
        order = np.argsort(rows, kind="stable")
        starts = np.flatnonzero(np.diff(rows[order], prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(order)]):
            own = order[start:end]
            row = int(rows[own[0]])
            found = document_chains(list(zip(*(p[own].tolist() for p in places), strict=True)))
            in_row = seen_in[row_starts[row] : row_starts[row + 1]]
            for other, matches in needed([c for c in found if can_be_passage(in_row, *c)]):
                yield row, other, matches


def _seen_elsewhere(blocks: DataFrame) -> DataFrame:
    """For each bundle, blocks of those of its keys that other bundles have too, with their first places."""

    def run(blocks: pa.Table) -> pa.Table:
        import numpy as np

        keys, docs, ats, sender = unpacked(blocks)
        order = np.lexsort((ats, docs, keys))
        starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        sizes = np.diff(starts, append=len(keys))
        first = np.empty(len(keys), np.int64)
        first[order] = np.repeat(order[starts], sizes)
        several = np.empty(len(keys), bool)
        several[order] = np.repeat(sizes > 1, sizes)
        share, out = blocks["share"][0].as_py(), []
        ends = np.searchsorted(sender, np.arange(len(blocks) + 1))
        for bundle, start, end in zip(blocks["bundle"].to_pylist(), ends, ends[1:]):
            own = start + np.flatnonzero(several[start:end])
            if len(own):
                out.append(packed(share, bundle, keys[own], docs[first[own]], ats[first[own]]))
        return block_table(out)

    return saved(blocks.groupBy("share").applyInArrow(run, BLOCKS))


def _chains(docs: DataFrame) -> DataFrame:
    """Chains of each document: ``anchors`` and the blocks of the first document they lie in."""
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    shares = int(texts.agg(F.sum(F.length("text"))).first()[0] or 0) // BUNDLE_CHARS + 1
    bundle = F.pmod(F.xxhash64("doc_id"), F.lit(shares)).cast("int").alias("bundle")
    texts = texts.select("*", F.xxhash64("text").alias("text_key"), bundle)

    def first_seeds(texts: pa.Table) -> pa.Table:
        import numpy as np

        own = Bundle(texts, shares)
        return own.blocks(own.keys, np.arange(len(own.keys)))

    def first_runs(texts: pa.Table, seen: pa.Table) -> pa.Table:
        import numpy as np

        own = Bundle(texts, shares)
        return own.blocks(*own.scattered_runs(*own.firsts(own.keys, np.arange(len(own.keys)), seen)))

    def chained(texts: pa.Table, seen: pa.Table) -> pa.Table:
        own, out = Bundle(texts, shares), []
        ids, text_keys = (own.texts[c].to_pylist() for c in ("doc_id", "text_key"))
        of_runs = seen["of_runs"].combine_chunks()
        for row, other, found in own.chains(seen.filter(pc.invert(of_runs)), seen.filter(of_runs)):
            low, high = found[0][1] - MARGIN, found[-1][1] + SEED_WORDS + MARGIN
            out.append((ids[row], text_keys[row], other, [x for pair in found for x in pair], max(0, low // BLOCK), high // BLOCK + 1))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.int32()]
        names = ["doc_id", "text_key", "first_doc_id", "anchors", "from_block", "to_block"]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 6, types, strict=True)], names)

    bundles = texts.groupBy("bundle")
    seeds_seen = _seen_elsewhere(bundles.applyInArrow(first_seeds, BLOCKS))
    runs_seen = _seen_elsewhere(bundles.cogroup(seeds_seen.groupBy("bundle")).applyInArrow(first_runs, BLOCKS))
    seen = seeds_seen.withColumn("of_runs", F.lit(False)).union(runs_seen.withColumn("of_runs", F.lit(True)))
    schema = "doc_id long, text_key long, first_doc_id long, anchors array<int>, from_block int, to_block int"
    return bundles.cogroup(seen.groupBy("bundle")).applyInArrow(chained, schema)


def _first_texts(docs: DataFrame, chains: DataFrame) -> DataFrame:
    """The words of first documents in the blocks that chains ask for."""
    block = ["from_block", "to_block"]
    wanted = chains.groupBy(F.col("first_doc_id").alias("doc_id")).agg(F.collect_set(F.struct(*block)).alias("blocks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for doc_id, text, blocks in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "blocks")), strict=True):
                words = words_of(text or "")
                out += [(doc_id, b["from_block"], b["to_block"], " ".join(words[b["from_block"] * BLOCK : b["to_block"] * BLOCK])) for b in blocks]
            types = [pa.int64(), pa.int32(), pa.int32(), pa.string()]
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types, strict=True)], ["first_doc_id", *block, "words"])

    # All columns pass, so that this join and the last one share one shuffle of the texts.
    return docs.join(wanted, "doc_id").mapInArrow(run, "first_doc_id long, from_block int, to_block int, words string")


def without_passages(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words in ``spans`` and the white space after them."""
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for start, end in sorted(spans):
        if starts[start] > at:
            kept.append(text[at : starts[start]])
        at = max(at, starts[end])
    return "".join(kept) + text[at:]


def find_repeats(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, with ``text`` freed of passages that an earlier document has.

    A passage has at least ``MIN_WORDS`` words, of which ``MIN_IDENTITY`` match those of
    a document with a lower ``doc_id``. Column ``passages`` lists what was removed:
    word positions ``start`` and ``end``, ``first_doc_id`` and ``identity``, with as few
    passages as have all the words removed. The first
    document keeps its text, and other white space stays as it is. Rows without
    ``doc_id`` or ``text`` are returned unchanged, as are rows that share the lowest
    ``doc_id``. A column of ``docs`` that is called ``passages`` is replaced.
    """
    docs = docs.drop("passages").withColumn("doc_id", F.col("doc_id").cast("long"))
    known = docs.where("doc_id IS NOT NULL")
    chains = saved(_chains(known))
    place = ["first_doc_id", "from_block", "to_block"]
    pairs = chains.join(_first_texts(known, chains), place)
    chained = pairs.groupBy("doc_id").agg(F.collect_list(F.struct("text_key", "first_doc_id", "from_block", "anchors", "words")).alias("_chains"))
    names = docs.columns
    schema = StructType([*docs.schema.fields, *StructType.fromDDL(f"passages {FOUND}").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("first_doc_id", pa.int64()), ("identity", pa.float64())]))
        for batch in slices(batches):
            texts, found = batch.column("text").to_pylist(), []
            for i, (key, chained) in enumerate(zip(batch.column("_text_key").to_pylist(), batch.column("_chains").to_pylist(), strict=True)):
                own = []
                chained = [c for c in chained or [] if c["text_key"] == key]  # other rows may have the same doc_id
                words = words_of(texts[i]) if chained else []
                for c in chained:
                    shift = c["from_block"] * BLOCK
                    anchors = [(a, b - shift) for a, b in zip(c["anchors"][::2], c["anchors"][1::2], strict=True)]
                    start, end, identity = align(words, words_of(c["words"]), anchors)
                    if end - start >= MIN_WORDS and identity >= MIN_IDENTITY:
                        own.append({"start": start, "end": end, "first_doc_id": c["first_doc_id"], "identity": identity})
                if own:
                    texts[i] = without_passages(texts[i], [(p["start"], p["end"]) for p in own])
                found.append(fewest(own))
            columns = [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names]
            yield pa.record_batch([*columns, pa.array(found, found_type)], [*names, "passages"])

    joined = known.join(chained, "doc_id", "left").select(*names, "_chains", F.xxhash64("text").alias("_text_key"))
    cleaned = joined.mapInArrow(run, schema)
    return cleaned.union(docs.where("doc_id IS NULL").withColumn("passages", F.array().cast(FOUND)))
