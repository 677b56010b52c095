"""Token ids of Arrow text columns, by a vocabulary file of the tokenizers library.

A tokenizer that drops white space and case gives a text the ids of its words, one
after another. Such texts are encoded through a table of the words met so far,
since words repeat far more often than texts do. Any other tokenizer encodes whole
texts.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from audiencelens.llm.words import text_bytes, words

# Words kept at most; the table has twice the slots.
MOST_WORDS = 1 << 21
TABLE_BITS = 22
# Words for which the tokenizer's normalizer does no more than lower the case:
# printable ASCII without the apostrophe (contractions) and "<" (special
# tokens), and the Latin-1 letters.
_PLAIN = re.compile("[!-&(-;=-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile("[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def tokenizer_path(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """``path``, or else the named file in the folder that TOKENIZER_DIR gives."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The character by which byte-level vocabularies write each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class WordTable:
    """Places of 64-bit word hashes: open addressing over numpy arrays."""

    def __init__(self) -> None:
        self.mask = np.uint64((1 << TABLE_BITS) - 1)
        self.keys = np.zeros(1 << TABLE_BITS, np.uint64)
        self.values = np.full(1 << TABLE_BITS, -1, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, -1 for those not in the table."""
        slots = (hashes & self.mask).astype(np.int64)
        out = self.values[slots]
        open_ = np.flatnonzero((self.keys[slots] != hashes) & (out >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & int(self.mask)
            at = slots[open_]
            out[open_] = self.values[at]
            open_ = open_[(self.keys[at] != hashes[open_]) & (self.values[at] >= 0)]
        return out

    def add(self, hashes: np.ndarray, places: np.ndarray) -> None:
        """Add distinct hashes that the table doesn't have."""
        slots = (hashes & self.mask).astype(np.int64)
        while len(hashes):
            free = self.values[slots] < 0
            self.values[slots[free]] = places[free]
            self.keys[slots[free]] = hashes[free]
            lost = self.keys[slots] != hashes
            hashes, places, slots = hashes[lost], places[lost], (slots[lost] + 1) & int(self.mask)


class TextEncoder:
    """Encodes text columns; one per worker process and vocabulary file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.vocab_size = self.tokenizer.get_vocab_size()
        letters = _byte_letters()
        self.letters = {c: "".join(letters[b] for b in chr(c).encode()) for c in range(128, 256)}
        added = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(added), re.IGNORECASE) if added else None
        whole = self._whole
        self.by_word = whole("Ab c,\n d") == whole("ab") + whole("c") + whole(",") + whole("D")
        sample = ["Word", "don", "End.", "x2y,", "Été", "(a-b)", "GRÖSSE!!", "a|b", "10.5"]
        self.plain = self.by_word and all(self._plain_ids(w) == whole(w) for w in sample)
        self._forget()

    def _forget(self) -> None:
        self.table = WordTable()
        self.ids = np.empty(1 << 20, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)
        self.count = 0

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _plain_ids(self, word: str) -> list[int]:
        out: list[int] = []
        for part in _PARTS.findall(word.lower()):
            shown = part if part.isascii() else part.translate(self.letters)
            out += [t.id for t in self.model.tokenize(shown)]
        return out

    def _word_ids(self, word: str) -> list[int]:
        return self._plain_ids(word) if self.plain and _PLAIN.fullmatch(word) else self._whole(word)

    def _added(self, found: list[str]) -> np.ndarray:
        """Append the ids of these words, and return their places."""
        ids = [self._word_ids(word) for word in found]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        first, last = self.count, self.count + len(found)
        total = int(self.ends[first] + sizes.sum())
        if last >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros(last + 1, np.int64)])
        if total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty(total, np.uint32)])
        self.ends[first + 1 : last + 1] = self.ends[first] + np.cumsum(sizes)
        self.ids[self.ends[first] : total] = [i for own in ids for i in own]
        self.count = last
        return np.arange(first, last)

    def _places(self, data: np.ndarray, found) -> np.ndarray:
        if self.count > MOST_WORDS // 2:
            self._forget()
        spelled = lambda k: data[found.start[k] : found.end[k]].tobytes().decode("utf-8", "replace")
        places = self.table.find(found.hash)
        new, at = np.unique(found.hash[places < 0], return_index=True)
        at = np.flatnonzero(places < 0)[at]
        for k in range(0, len(new), MOST_WORDS // 2):  # a slice of many new words fills several tables
            part = slice(k, k + MOST_WORDS // 2)
            self.table.add(new[part], self._added([spelled(i) for i in at[part]]))
        missing = places < 0
        places[missing] = self.table.find(found.hash[missing])
        if self.special:  # these depend on case, unlike the hashes
            spots = [m.start() for m in self.special.finditer(data)]
            if spots:
                own = np.unique(np.searchsorted(found.start, spots, side="right") - 1)
                places[own] = self._added([spelled(i) for i in own])
        return places

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (null: empty) in one array, and where each text
        begins, with the end of the last one. ``end_id`` closes each text."""
        if self.by_word:
            data, offsets = text_bytes(texts)
            found = words(data, offsets, end_marks=True)
            places = self._places(data, found)
            starts = self.ends[places]
            lengths = self.ends[places + 1] - starts
            stops = np.concatenate([[0], np.cumsum(lengths)])
            flat = self.ids[np.arange(stops[-1]) + np.repeat(starts - stops[:-1], lengths)]
            sizes = np.diff(stops[found.first])
        else:
            ids = [e.ids for e in self.tokenizer.encode_batch(texts.fill_null("").to_pylist(), add_special_tokens=False)]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for own in ids for i in own), np.uint32, int(sizes.sum()))
        if end_id is not None:
            flat = np.insert(flat, np.cumsum(sizes), np.uint32(end_id))
            sizes = sizes + 1
        return flat, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The process's encoder for a vocabulary file."""
    return TextEncoder(path)
