"""Byte-level BPE word by word, the part of encoding that runs inside tasks.

A byte-level tokenizer cuts a text into pieces before it merges bytes, and it
always cuts before a single space that a visible character follows. Texts can
therefore be split there, and each distinct word encoded once: the ids of a
text are the ids of its words in order.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

from sevpanel.llm.rolling import word_hashes

#: Words are handed to the tokenizer in strings of about this many characters or words.
RUN_CHARS, RUN_WORDS = 20_000, 2_000


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write byte b as chr(b) if printable, else as the next free character from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordCoder:
    """A tokenizer file with what word-wise encoding and decoding need."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(self.tokenizer.to_str())
        before = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        to_byte = _byte_of_char()
        size = 1 + max(self.tokenizer.get_vocab(with_added_tokens=True).values())
        self.pieces: list[bytes] = [b""] * size
        for piece, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.pieces[i] = bytes(to_byte[c] for c in piece) if all(c in to_byte for c in piece) else piece.encode()
        for content, i in added.items():
            self.pieces[i] = content.encode()
        self.lengths = np.array([len(p) for p in self.pieces], dtype=np.int64)
        # A special token may swallow or end a run of spaces, so no cut goes right before one.
        guard = "".join(f"(?!{re.escape(x)})" for x in added)
        self.cut = re.compile(rf" (?=\S){guard}")
        self.special_tokens = list(added)
        self.special = re.compile("|".join(map(re.escape, added))) if added else None

    def split(self, text: str) -> list[str]:
        """The words of a text, without the one space before all but the first."""
        return self.cut.split(text)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that each follow a space: one flat array, and where each word's ids end."""
        runs, run, size = [], [], 0
        for word in words:
            run.append(word)
            size += len(word) + 1
            if size >= RUN_CHARS:
                runs.append(run)
                run, size = [], 0
        if run:
            runs.append(run)
        coded = self.tokenizer.encode_batch_fast([" " + " ".join(r) for r in runs], add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, dtype=np.int32) for x in coded]) if coded else np.empty(0, np.int32)
        ends = np.cumsum(np.fromiter((len(w.encode()) + 1 for w in words), np.int64, len(words)))
        return ids, np.searchsorted(np.cumsum(self.lengths[ids]), ends, side="left") + 1

    def encode_text(self, text: str) -> np.ndarray:
        """Ids of a whole string as the tokenizer gives them."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of a sequence of ids; bytes that are no UTF-8 become U+FFFD."""
        pieces = self.pieces
        return b"".join([pieces[i] for i in ids.tolist()]).decode("utf-8", "replace")


class TextCoder:
    """Encodes batches of texts; remembers the ids of up to about ``most`` words.

    Texts are cut before a single space or line break between two visible
    characters, and the ids of each word, with what it was cut at, are looked up
    by its 64-bit hash. When there are too many words, those met least go, at
    least half of all.
    """

    def __init__(self, coder: WordCoder, most: int = 500_000):
        self.coder, self.most = coder, most
        self.bits = (4 * most).bit_length()
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)
        self.hashes, self.met = np.empty(0, np.uint64), np.empty(0, np.int64)
        self._index(self.hashes, 0)
        # Bytes that surely begin or end a visible character and no special token; a cut needs one on either side.
        special = coder.special_tokens
        visible = np.ones(256, bool)
        visible[[*range(0x21), 0x7F]] = False
        self.opens, self.closes = visible.copy(), visible & (np.arange(256) < 0x80)
        self.opens[[0xC2, 0xE1, 0xE2, 0xE3, *(x.encode()[0] for x in special)]] = False  # some of these begin wide spaces
        self.closes[[x.encode()[-1] for x in special]] = False

    def _index(self, hashes: np.ndarray, first: int) -> None:
        """Enter new words, numbered from ``first``, into the hash table; with 0, start it afresh."""
        if not first:
            self.keys, self.numbers = np.zeros(1 << self.bits, np.uint64), np.zeros(1 << self.bits, np.int32)
        left, numbers = hashes, np.arange(first, first + len(hashes), dtype=np.int32)
        slot = (left >> np.uint64(64 - self.bits)).astype(np.int64)
        while len(left):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = left[free]
            placed = self.keys[slot] == left
            self.numbers[slot[placed]] = numbers[placed]
            left, numbers, slot = left[~placed], numbers[~placed], (slot[~placed] + 1) & ((1 << self.bits) - 1)

    def _numbers_of(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words, -1 for new ones."""
        out = np.full(len(hashes), -1, np.int64)
        at, slot = np.arange(len(hashes)), (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        while len(at):
            keys = self.keys[slot]
            found = keys == hashes[at]
            out[at[found]] = self.numbers[slot[found]]
            on = ~found & (keys != 0)
            at, slot = at[on], (slot[on] + 1) & ((1 << self.bits) - 1)
        return out

    def _ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of known words one after the other, and how many each has."""
        sizes = self.ends[numbers + 1] - self.ends[numbers]
        ends = np.cumsum(sizes)
        return self.ids[np.arange(sizes.sum()) + np.repeat(self.ends[numbers] - (ends - sizes), sizes)], sizes

    def forget(self) -> None:
        """Keep the words met most, half of ``most`` at the most."""
        least = 2
        while np.count_nonzero(self.met >= least) > self.most // 2:
            least *= 2
        kept = np.flatnonzero(self.met >= least)
        self.ids, sizes = self._ids_of(kept)
        self.ends, self.met, self.hashes = np.concatenate([[0], np.cumsum(sizes)]), self.met[kept], self.hashes[kept]
        self._index(self.hashes, 0)

    def _learn(self, data: bytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        """Encode new words, each with the space or line break before it."""
        words = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        runs = [b"".join(words[i : i + RUN_WORDS]).decode() for i in range(0, len(words), RUN_WORDS)]
        coded = self.coder.tokenizer.encode_batch_fast(runs, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, np.int32) for x in coded])
        last = np.searchsorted(np.cumsum(self.coder.lengths[ids]), np.cumsum(ends - starts), side="left") + 1
        self.ids, self.ends = np.concatenate([self.ids, ids]), np.concatenate([self.ends, self.ends[-1] + last])
        known, self.hashes, self.met = len(self.hashes), np.concatenate([self.hashes, hashes]), np.pad(self.met, (0, len(hashes)))
        if 2 * len(self.hashes) > 1 << self.bits:
            self.bits = (2 * len(self.hashes)).bit_length()
            hashes, known = self.hashes, 0
        self._index(hashes, known)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each text has."""
        if len(self.hashes) > self.most:
            self.forget()
        whole = [(t or "").encode() for t in texts]
        # Every text gets a line break in front, whose id is dropped again. Those that begin otherwise than with a visible character are encoded whole.
        apart = {i: self.coder.encode_text(texts[i]) for i, t in enumerate(whole) if t and not self.opens[t[0]]}
        for i in apart:
            whole[i] = b""
        data = b"\n" + b"\n".join(whole)
        array = np.frombuffer(data, np.uint8)
        firsts = np.cumsum([0, *(len(t) + 1 for t in whole)])[:-1]
        cut = np.zeros(len(array), bool)
        cut[1:-1] = ((array[1:-1] == 0x20) | (array[1:-1] == 0x0A)) & self.closes[array[:-2]] & self.opens[array[2:]]
        cut[firsts] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(array))[: len(starts)]
        hashes = np.maximum(word_hashes(array, starts, ends), np.uint64(1))
        numbers = self._numbers_of(hashes)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            fresh, at = np.unique(hashes[new], return_index=True)
            self._learn(data, starts[new[at]], ends[new[at]], fresh)
            numbers[new] = self._numbers_of(hashes[new])
        self.met += np.bincount(numbers, minlength=len(self.met))
        ids, sizes = self._ids_of(numbers)
        edges = np.concatenate([[0], np.cumsum(sizes)])[np.append(np.searchsorted(starts, firsts), len(starts))]
        ids, lengths = np.delete(ids, edges[:-1]), np.diff(edges) - 1
        if apart:
            begins = np.cumsum(lengths) - lengths
            ids = np.insert(ids, np.concatenate([np.full(len(x), begins[i]) for i, x in apart.items()]), np.concatenate(list(apart.values())))
            lengths[list(apart)] = [len(x) for x in apart.values()]
        return ids, lengths


@lru_cache(maxsize=2)
def word_coder(path: str) -> WordCoder:
    """One coder for each file and Python process."""
    return WordCoder(path)


@lru_cache(maxsize=2)
def text_coder(path: str) -> TextCoder:
    """One text coder for each file and Python process, with what it has learned in earlier tasks."""
    return TextCoder(word_coder(path))
