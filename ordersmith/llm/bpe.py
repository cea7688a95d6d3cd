"""Byte-pair encoding and decoding with a compiled automaton.

The merges of a vocabulary are compiled into a deterministic automaton over tokens.
It starts with one state that every single character returns to.  Then each merge
``x y -> xy`` adds its gadget, in order: the state after ``x`` becomes a copy that no
longer lets ``y`` follow, and an arc ``xy`` is added wherever ``x`` may start and ``y``
could follow.  What the finished automaton accepts are exactly the token sequences
that byte-pair encoding produces, one for each word.

A second table reads the letters of a word and names the tokens that end at each one.
Just one of them has an arc from the state at its start, since the letters up to there
are a word with one encoding, too.  So a word is encoded in a single pass from left to
right, in time proportional to its length.  Decoding emits the labels of the arcs.

The arcs a state lost are kept, not those it has: numbered along the tree of left
parts, the tokens lost with one merge form one interval.
"""

from __future__ import annotations

import json
import re
import unicodedata
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from ordersmith.llm.texts import with_text_columns

#: Encoded words kept per process; the store is emptied when it is full.
MEMORY_WORDS = 300_000


def _byte_letters() -> dict[int, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class MergeAutomaton:
    """Encodes and decodes as the vocabulary file's own library does, without added tokens.

    Reads byte-level BPE vocabularies in the tokenizers JSON format whose texts are
    composed (NFC), lower-cased and split by one pattern, and whose words end in a
    suffix.  Strings of special tokens inside a text become those tokens.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        splits = [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        self.pattern, self.suffix = splits[0]["pattern"]["Regex"] if len(splits) == 1 else "", model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not self.pattern or not self.suffix or kinds != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("expected a BPE vocabulary with one split pattern, a suffix of words, and composed and lower-cased texts")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids: dict[str, int] = model["vocab"]
        self.labels = [""] * (max(*self.ids.values(), *self.special.values()) + 1)
        for label, i in chain(self.ids.items(), self.special.items()):
            self.labels[i] = label
        self._compile([tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]])
        self._start()

    def _compile(self, merges: list[tuple[str, str]]) -> None:
        """Add the merges' gadgets one by one."""
        count = len(self.labels)
        state_of = [0] * count  # the state each token leads to
        came_from, lost, lost_at = [0], [-1], [-1]  # a state is another one without some arcs
        grown: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by left part: when, token
        whole = set()
        for turn, (left, right) in enumerate(merges):
            x, y, xy = self.ids[left], self.ids[right], self.ids[left + right]
            state_of[xy] = state_of[y]
            came_from.append(state_of[x])
            lost.append(y)
            lost_at.append(turn)
            state_of[x] = len(lost) - 1
            grown[x].append((turn, xy))
            whole.add(xy)
        # number the tokens along the tree of left parts, later merges first
        place, end = [0] * count, [0] * count
        following = 0
        stack = [(token, False) for token in range(count) if token not in whole]
        while stack:
            token, over = stack.pop()
            if over:
                end[token] = following
                continue
            place[token], following = following, following + 1
            stack.append((token, True))
            stack.extend((child, False) for _, child in grown[token])  # popped from the last merge on
        # a merge takes away its right part, and the tokens that grow from it later
        low, high = np.zeros(len(lost), np.int64), np.zeros(len(lost), np.int64)
        for state in range(1, len(lost)):
            y, turn = lost[state], lost_at[state]
            earlier = [end_child for when, end_child in grown[y] if when < turn]
            low[state], high[state] = place[y], place[earlier[-1]] if earlier else end[y]
        self.place, self.state_of, self.came_from = place, state_of, came_from
        self.low, self.high = low.tolist(), high.tolist()

    def _start(self) -> None:
        letters = _byte_letters()
        self._letters = {b: chr(c) for b, c in letters.items()}
        self._split = regex.compile(self.pattern)
        self._marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._closed: dict[int, tuple[list[int], list[int]]] = {}
        self._blank = regex.compile(r"\s+")
        self._ending = ahocorasick.Automaton()  # the tokens that end at each letter
        for label, token in self.ids.items():
            if label == self.suffix:
                continue  # no word is empty
            last = label.endswith(self.suffix)
            self._ending.add_word(label, (len(label) - last * len(self.suffix), token, last))
        self._ending.make_automaton()
        self._words, self._parts = _Memory(self.encode_word), _Memory(self._encode_part)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_split", "_marks", "_closed", "_blank", "_ending", "_words", "_parts", "_letters")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _lost(self, state: int) -> tuple[list[int], list[int]]:
        """The intervals of tokens that can't follow in ``state``, joined and sorted."""
        if state not in self._closed:
            parts, at = [], state
            while at:
                parts.append((self.low[at], self.high[at]))
                at = self.came_from[at]
            starts, ends = [], []
            for low, high in sorted(parts):
                if ends and low <= ends[-1]:
                    ends[-1] = max(ends[-1], high)
                else:
                    starts.append(low)
                    ends.append(high)
            self._closed[state] = (starts, ends)
        return self._closed[state]

    def encode_word(self, word: str) -> tuple[int, ...]:
        """The only accepted path that spells ``word``."""
        letters = word.encode("utf-8").decode("latin-1").translate(self._letters)
        size, end_of_all = len(letters), len(letters) + len(self.suffix)
        states, arcs = [0] + [-1] * size, [(0, 0)] * (size + 1)  # by letter: the state there, and the arc that leads to it
        closed, place = self._closed, self.place
        for at, (length, token, last) in self._ending.iter(letters + self.suffix):
            end = at + 1
            if last:
                if end < end_of_all:
                    continue  # the word itself holds the suffix's letters
                end = size
            elif end >= size:
                continue
            if states[end] < 0:
                state, number = states[end - length], place[token]
                starts, ends = closed.get(state) or self._lost(state)
                i = bisect_right(starts, number) - 1
                if i < 0 or number >= ends[i]:  # the state has an arc labelled with the token
                    states[end], arcs[end] = self.state_of[token], (end - length, token)
        path, end = [], size
        while end:
            end, token = arcs[end]
            path.append(token)
        return tuple(reversed(path))

    def encode(self, text: str) -> list[int]:
        """The token ids of a whole text."""
        if self._marks and any(mark in text for mark in self.special):
            parts = self._marks.split(text)
            return list(chain.from_iterable([self.special[p]] if p in self.special else self._plain(p) for p in parts))
        return self._plain(text)

    def _plain(self, text: str) -> list[int]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # a final sigma is not told apart
        # str.split would also split at these controls, which are no white space to the pattern
        parts = self._blank.split(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        return list(chain.from_iterable(map(self._parts.__getitem__, parts)))

    def _encode_part(self, part: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable(map(self._words.__getitem__, self._split.findall(part.lower()))))

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs, separated by spaces."""
        return " ".join(map(self.labels.__getitem__, ids))


class _Memory(dict):
    """Strings encoded before; a missing one is encoded and kept."""

    def __init__(self, encode: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, text: str) -> tuple[int, ...]:
        ids = self.encode(text)
        if len(self) >= MEMORY_WORDS:
            self.clear()
        if len(text) < 64:
            self[text] = ids
        return ids


def encode_and_decode(docs: DataFrame, vocabulary_file: str, column: str = "text") -> DataFrame:
    """Replace the texts of ``docs`` by ``token_ids`` and by what those decode to, ``decoded``.

    The vocabulary is read and compiled once, where the job starts.  Null texts
    count as empty ones: no tokens, decoded to ''.  Repeated rows give equal results
    and an empty table an empty one; columns named like the new ones are replaced.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        automaton = docs.sparkSession.sparkContext.broadcast(MergeAutomaton(file.read()))

    def compute(texts: list[str]) -> list[pa.Array]:
        ids = [automaton.value.encode(text) for text in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        values = np.fromiter(chain.from_iterable(ids), np.int32, int(ends[-1]))
        decoded = [automaton.value.decode(row) for row in ids]
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(values)), pa.array(decoded, pa.string())]

    fields = [StructField("token_ids", ArrayType(IntegerType())), StructField("decoded", StringType())]
    return with_text_columns(docs, fields, compute, column, drop_text=True)
