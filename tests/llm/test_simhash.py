"""Near duplicates by fingerprint equal a comparison of all pairs."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hexgap.llm.components import components
from hexgap.llm.simhash import golay_keys, near_duplicates, near_links, simhash
from tests.llm.helpers import ODD_TEXTS, documents, prose


def direct_roots(keys, linked):
    """Smallest key reachable, by flooding."""
    root = {}
    for key in sorted(keys):
        todo = [key]
        while todo:
            at = todo.pop()
            if at not in root:
                root[at] = key
                todo += [k for k in keys if k not in root and linked(at, k)]
    return root


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def fingerprint_rows():
    draw = random.Random(5)
    centres = [draw.getrandbits(64) for _ in range(40)]
    return sorted({c ^ sum({1 << draw.randrange(64) for _ in range(draw.randint(0, 4))}) for c in centres for _ in range(12)})


def test_words_two_bits_apart_share_a_key():
    draw = random.Random(1)
    for _ in range(300):
        a = draw.getrandbits(64)
        b = a ^ sum(1 << i for i in draw.sample(range(64), draw.randint(0, 2)))
        keys, rows = golay_keys(np.array([a, b], np.uint64))
        assert set(keys[rows == 0]) & set(keys[rows == 1])
        assert len(keys) <= 36


@pytest.mark.parametrize("dense", [1, 50])
def test_links_connect_what_all_pairs_connect(spark, dense):
    prints = [signed(p) for p in fingerprint_rows()]
    links = near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), dense)
    found = {r.key: r.root for r in components(links).collect()}
    assert {p: found.get(p, p) for p in prints} == direct_roots(prints, lambda a, b: (a ^ b).bit_count() <= 2 if a ^ b >= 0 else ((a ^ b) + (1 << 64)).bit_count() <= 2)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two\tTHREE four\n two three four one two three"
    words = text.lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]), seed=42) for i in range(len(words) - 2)]
    bits = [sum(h >> b & 1 for h in hashes) * 2 > len(hashes) for b in range(64)]
    assert simhash(text, 3) == sum(1 << b for b, on in enumerate(bits) if on)
    assert simhash("Ä b", 3) == xxh64_intdigest("Ä b", seed=42)
    assert simhash(" ", 3) == 0


def test_documents_get_the_smallest_linked_id(spark):
    base = prose(1, 3000)
    near = [*base[:1500], "changed", *base[1501:]]
    texts = [*ODD_TEXTS, " ".join(base), " ".join(near), " ".join(base).upper(), " ".join(prose(2, 500))]
    rows = [(100 - i, t) for i, t in enumerate(texts)] + [(None, "The end."), (100, None)]
    found = near_duplicates(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    prints = {i: simhash(t or "", 3) for i, t in rows if i is not None}
    expected = direct_roots(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    for row in found:
        if row.doc_id is not None:
            assert (row.fingerprint, row.component_id) == (signed(prints[row.doc_id]), expected[row.doc_id])
    assert near_duplicates(documents(spark, [])).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 300)] + [(7, 7), (None, 3)]
    found = {r.key: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 300)}}
