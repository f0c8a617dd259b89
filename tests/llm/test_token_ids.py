"""Token ids equal the tokenizers library's; files and packed sequences give them back whole."""

import tempfile
from collections import defaultdict

import numpy as np
import pytest

from hexgap.llm.bpe import BoundaryEncoder, encode_documents
from hexgap.llm.packing import pack, pack_documents, sequence_sizes
from hexgap.llm.sequences import SequenceReader, read_sequences, write_sequences
from hexgap.llm.tokens import load_tokenizer, tokenizer_path
from tests.llm.helpers import ODD_TEXTS, documents, prose

TEXTS = [*ODD_TEXTS, *(" ".join(prose(i, 40 * i)) + ("," if i % 2 else ".\n") for i in range(1, 9))]


def library_ids(path, text):
    return load_tokenizer(path).encode(text or "", add_special_tokens=False).ids


def test_encoding_and_decoding_equal_the_library(spark):
    path = tokenizer_path("word_bpe_49k.json")
    rows = encode_documents(documents(spark, list(enumerate(TEXTS))), path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library_ids(path, TEXTS[row.doc_id])
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == load_tokenizer(path).decode(ids, skip_special_tokens=False)


# Made-up words beside all kinds of white space, marks and signs.
SPACED_TEXTS = ["a  b", " a \u00a0 b\u0085 c\u00a0", "it's we'LL 'd 're\n\n The end.\n", "x\x00y \x01 \x02z \x1f a\x1cb", "  ", " \t\n", "12 345,6%7 \u00ad\u00e9\u0301 \u2019s <|endoftext|> b<|endoftext|>"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_learned_together_keep_their_ids(name):
    path = tokenizer_path(name)
    encoder = BoundaryEncoder(path)
    texts = [*SPACED_TEXTS, *(t or "" for t in TEXTS)]
    assert [np.frombuffer(i, "<u4").tolist() for i in encoder.encode(texts)] == [library_ids(path, t) for t in texts]


def test_fragments_of_words_are_encoded_once_for_all_tasks():
    encoder = BoundaryEncoder(tokenizer_path("byte_bpe_50k.json"))
    encoder.encode([" ".join(prose(1, 500))])
    encoder.forget_rare()
    learned = []
    learn = encoder._learn_parts
    encoder._learn_parts = lambda fresh: learned.extend(fresh) or learn(fresh)
    encoder.encode([" ".join(prose(1, 500))])
    assert learned == []


def test_new_fragments_share_one_call_of_the_model():
    encoder = BoundaryEncoder(tokenizer_path("byte_bpe_50k.json"))
    model, calls = encoder.model, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return model.encode_batch_fast(texts, **options)

    encoder.model = encoder.inner_model = Counted()
    encoder.encode([" ".join(prose(1, 500)), " ".join(prose(2, 500))])
    assert calls == [1]


def test_words_met_again_are_remembered_and_others_forgotten():
    encoder = BoundaryEncoder(tokenizer_path("byte_bpe_50k.json"))
    learned = []
    learn = encoder._learn
    encoder._learn = lambda new: learned.extend(new) or learn(new)
    for text in ("often once", "often", "often once"):
        encoder.encode([text])
        encoder.forget_rare()
    assert sorted(learned) == [" once", " once", "often"]


def test_files_give_ids_back_in_document_order(spark):
    path = tokenizer_path("word_bpe_49k.json")
    folder = tempfile.mkdtemp(prefix="sequences-")
    docs = documents(spark, [(3 * i, t) for i, t in enumerate(TEXTS)]).repartition(3)
    files = write_sequences(docs, path, folder, end_id=2, length=16)
    rows = sorted(read_sequences(spark, folder).collect(), key=lambda r: r.doc_id)
    start = 0
    for i, row in enumerate(rows):
        expected = [*library_ids(path, TEXTS[i]), 2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (3 * i, start, expected)
        start += len(expected)
    first = files.orderBy("part").first()
    reader = SequenceReader(f"{first.path}.tokens.arrow")
    ids, mask = reader.sequence((first.n_tokens - 1) // 16)
    assert len(ids) == 16 and mask.sum() == (first.n_tokens - 1) % 16 + 1


def test_empty_tables(spark):
    path = tokenizer_path("word_bpe_49k.json")
    docs = documents(spark, [])
    folder = tempfile.mkdtemp(prefix="sequences-")
    write_sequences(docs, path, folder, end_id=2)
    assert read_sequences(spark, folder).count() == encode_documents(docs, path).count() == pack_documents(docs, path, 0).count() == 0


@pytest.mark.parametrize("lengths", [[1], [1024], [1025, 3, 3, 3000], [700] * 50, [5000, *range(1, 300)]])
def test_packing_places_every_token_once_without_padding(lengths):
    size, seen = defaultdict(int), defaultdict(int)
    for doc, start, n, sequence, offset in sorted(pack(lengths, 1024, 0.001), key=lambda p: (p[3], p[4])):
        assert offset == size[sequence] and n > 0
        size[sequence] += n
        seen[doc] += n
    assert [seen[d] for d in range(len(lengths))] == lengths
    assert all(n <= 1024 and n & (n - 1) == 0 for n in size.values())


def test_sequence_sizes():
    assert sequence_sizes(2048 + 37, 1024) == [1024, 1024, 32, 4, 1]


def test_packed_pieces_join_to_the_library_ids(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    pieces = defaultdict(list)
    for row in pack_documents(documents(spark, list(enumerate(TEXTS))).repartition(2), path, end_id=0, group_tokens=5000).collect():
        pieces[row.doc_id].append((row.start, np.frombuffer(row.ids, "<u4").tolist(), row.doc_tokens))
    for doc, text in enumerate(TEXTS):
        joined = [i for _, ids, _ in sorted(pieces[doc]) for i in ids]
        assert joined == [*library_ids(path, text), 0] and len(joined) == pieces[doc][0][2]
