"""Token ids of whole texts, with each distinct word encoded once per Python worker."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import compress
from operator import not_

import pyarrow as pa

# Unicode's white space. No token spans the end of a word and the white space after it.
WHITE = "\t-\r " + "".join(map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
SPACED = re.compile(f" [^{WHITE}]")
# Letters and signs whose Unicode classes have not changed since the first tokenizers; no control characters but white space.
LATIN = re.compile("[\t-\r -~\x85\xa0-\u024f]*")
# The published split pattern of byte-level vocabularies that keep white space.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Marks between fragments and after words, in the ids that stand for them too.
NEXT, END, INNER = "\0", "\1", "\2"
END_ID = 2**32 - 1


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of the tokenizer file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str):
    """The tokenizer in ``path``, without truncation or padding, on one thread (Spark runs the tasks)."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()  # the Python worker outlives the task


def blocks(texts: Iterable[str], chars: int = 2_000_000) -> Iterator[list[str]]:
    """Lists of successive texts of about ``chars`` characters, so that work lists stay small."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def latin_pattern(pattern: str) -> str:
    """``pattern`` for Latin texts, with their letters and numbers in place of the Unicode classes, which ``re`` doesn't know."""
    import regex

    for name in ("L", "N"):
        members = "".join(regex.findall(rf"\p{{{name}}}", "".join(map(chr, range(0x250)))))
        pattern = pattern.replace(rf"[\p{{{name}}}]", rf"\p{{{name}}}")
        pattern = re.sub(rf"(\[[^\]]*)\\p\{{{name}\}}", lambda m: m[1] + members, pattern).replace(rf"\p{{{name}}}", f"[{members}]")
    return pattern


def distinct_words(texts: list[str], with_spaces: bool):
    """The distinct words of all texts, each word's number among them, and where the words of each text begin and end.

    White space is dropped, or else begins the word after it (at the end of a text, it is a word).
    """
    import numpy as np

    joined = "".join(texts)
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    is_white = np.zeros(ord(max(WHITE)) + 2, bool)
    is_white[[ord(c) for c in re.findall(f"[{WHITE}]", "".join(map(chr, range(len(is_white)))))]] = True
    white = is_white.take(points, mode="clip")
    ends = np.cumsum([0, *map(len, texts)])
    first = np.zeros(len(points) + 1, bool)
    first[ends] = True  # the last one is no character
    after_white = np.append(False, white[:-1])
    starts = (white & ~after_white if with_spaces else ~white & after_white) | first[:-1]
    if not with_spaces:
        starts &= ~white
    of_text = np.searchsorted(np.flatnonzero(starts), ends)
    if not with_spaces:
        starts, joined = starts[~white], points[~white].tobytes().decode("utf-32-le")
    data = joined.encode()
    places = np.flatnonzero(starts)
    if len(data) > len(joined):  # places of characters become places of bytes
        places = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)[places]
    offsets = pa.py_buffer(np.append(places, len(data)).astype(np.int64))
    found = pa.LargeStringArray.from_buffers(len(places), offsets, pa.py_buffer(data)).dictionary_encode()
    return found.dictionary.to_numpy(zero_copy_only=False).tolist(), found.indices.to_numpy(), of_text


def byte_alphabet() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


def pieces(ids, end_id: int) -> list[bytes]:
    """The bytes of ``ids`` between occurrences of ``end_id``."""
    import numpy as np

    ends = 4 * np.flatnonzero(ids == end_id)
    data = ids.tobytes()
    return [data[start:end] for start, end in zip([0, *(ends + 4).tolist()], [*ends.tolist(), len(data)], strict=True)]


class TextEncoder:
    """Encodes texts as the tokenizers library does, reusing the ids of words seen before.

    Texts are cut into words at white space. Words of Latin characters are
    normalised and split into pre-tokens, many in one call, and pre-tokens into
    ``fragments``. The library's model encodes each distinct fragment once, many in
    one call; the library encodes any other word as a whole.
    ``keep`` bounds the number of remembered words; those not met for long go first.
    """

    def __init__(self, path: str, keep: int = 600_000):
        import regex
        from tokenizers import Tokenizer
        from tokenizers.models import BPE
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, self.keep = spec["model"], keep
        self.suffix = model["end_of_word_suffix"] or ""
        self.vocabulary: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.whole = load_tokenizer(path)
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.end_id = max(self.vocabulary.values()) + 1

        def model_with(**suffix: str) -> Tokenizer:
            # A token of its own stands between fragments; fragments are remembered here, not by the model.
            vocabulary = self.vocabulary | {END + "".join(suffix.values()): self.end_id}
            if suffix:
                vocabulary[END] = self.end_id + 1
            model = Tokenizer(BPE(vocabulary, merges, cache_capacity=0, **suffix))
            model.pre_tokenizer = CharDelimiterSplit(" ")
            return model

        self.inner_model = self.model = model_with()
        if self.suffix:
            self.model = model_with(end_of_word_suffix=self.suffix)
        split = next((p["pattern"]["Regex"] for p in spec["pre_tokenizer"].get("pretokenizers", []) if p["type"] == "Split"), None)
        self.split = re.compile(latin_pattern(f"{split}| " if split else BYTE_LEVEL_SPLIT)).findall
        self.with_spaces = not split  # the split pattern drops white space
        self.letters = byte_alphabet() | {0: NEXT, 1: END, 2: " "}
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def fragments(self, data):
        """UTF-8 bytes of marked pre-tokens, with ``NEXT`` wherever one can be cut, after ``INNER`` if words have a suffix."""
        return data

    def _marked(self, plain: list[str]) -> tuple[list[str], str]:
        """The words ``plain``, perhaps in another order, and their pre-tokens with ``NEXT`` between them and ``END`` between words."""
        normal = plain
        if self.whole.normalizer and not self.with_spaces:
            normal = self.whole.normalizer.normalize_str(" ".join(plain)).split(" ")
        # Letters alone, perhaps after a space, are one pre-token.
        is_letters = [t.isalpha() or (t[0] == " " and t[1:].isalpha()) for t in normal]
        is_other = list(map(not_, is_letters))
        marked = list(compress(normal, is_letters))
        other = list(compress(normal, is_other))
        names = [*compress(plain, is_letters), *compress(plain, is_other)]
        if other and self.with_spaces:
            # After a single space a new pre-token begins, and none within the word begins with a space.
            spaced = [w for w in other if SPACED.match(w)]
            rest = [w for w in other if not SPACED.match(w)]
            names[len(marked) :] = spaced + rest
            if spaced:
                marked.append(NEXT.join(self.split("".join(spaced))).replace(f"{NEXT} ", f"{END} "))
            marked += [NEXT.join(self.split(w)) for w in rest]
        elif other:
            marked.append(NEXT.join(self.split(" ".join(other))).replace(f"{NEXT} {NEXT}", END))
        return names, END.join(marked)

    def _learn_parts(self, fresh: list[str]) -> None:
        import numpy as np

        inner = [f for f in fresh if f[-1] == " "]
        for model, names, texts in (
            (self.inner_model, inner, [f[:-1] for f in inner]),
            (self.model, last := [f for f in fresh if f[-1] != " "], last),
        ):
            if names:
                (found,) = model.encode_batch_fast([f" {END} ".join(texts)], add_special_tokens=False)
                self.parts.update(zip(names, pieces(np.array(found.ids, "<u4"), self.end_id), strict=True))

    def _learn(self, new: list[str]) -> None:
        """Add the ids of the words ``new``."""
        import numpy as np

        latin, special = LATIN.fullmatch, self.special.search
        plain = [w for w in new if w.isascii() and w.isprintable() or latin(w)]
        if special("".join(plain)):
            plain = [w for w in plain if not special(w)]
        other = list(set(new).difference(plain))
        for word, found in zip(other, self.whole.encode_batch_fast(other, add_special_tokens=False), strict=True):
            self.known[word] = array("I", found.ids).tobytes()
        if not plain:
            return
        plain, marked = self._marked(plain)
        data = self.fragments(np.frombuffer(marked.encode(), np.uint8)).tobytes().decode("latin-1").translate(self.letters)
        parts = data.replace(END, NEXT + END + NEXT).split(NEXT)
        self.parts[END] = END_ID.to_bytes(4, "little")
        self._learn_parts(list(set(parts).difference(self.parts)))
        ids = np.frombuffer(b"".join(map(self.parts.__getitem__, parts)), "<u4")
        self.known.update(zip(plain, pieces(ids, END_ID), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        import numpy as np

        words, numbers, of_text = distinct_words(texts, self.with_spaces)
        found = list(map(self.known.get, words))
        if None in found:
            missing = [w for w, ids in zip(words, found, strict=True) if ids is None]
            before = list(map(self.older.get, missing))
            self.known.update((w, ids) for w, ids in zip(missing, before, strict=True) if ids is not None)
            new = [w for w, ids in zip(missing, before, strict=True) if ids is None]
            for start in range(0, len(new), 20_000):
                self._learn(new[start : start + 20_000])
            found = list(map(self.known.__getitem__, words))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        lengths = sizes[numbers]
        ends = np.append(0, np.cumsum(lengths))
        places = np.arange(ends[-1]) + np.repeat(starts[numbers] - ends[:-1], lengths)
        ids = np.frombuffer(b"".join(found), "<u4")[places].tobytes()
        limits = (4 * ends[of_text]).tolist()
        if 2 * len(self.known) > self.keep:
            self.forget_rare()
        return [ids[start:end] for start, end in zip(limits, limits[1:])]

    def forget_rare(self) -> None:
        """Forget the words that were not met since this was last called."""
        self.known, self.older = {}, self.known
        if len(self.parts) > self.keep:
            self.parts.clear()

    def decode(self, ids: list[list[int]]) -> list[str]:
        """Texts of id lists, special tokens included."""
        return self.whole.decode_batch(ids, skip_special_tokens=False)
