"""Token ids of whole texts, with each distinct word tokenised once.

Works with byte-level tokenizers that lower-case their input and never join
characters across white space: a text's ids are then those of its words in order.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillflow.llm.text import hash_spans, slices, word_spans

#: Distinct words that are remembered; beyond that, all are learned anew.
REMEMBERED = 3_000_000
#: Letters below this one are left as they are by Unicode composition.
_LATIN_END = "ƀ"
_PUNCTUATION = string.punctuation.encode()
#: Byte-level vocabularies write each byte as a letter: printable ones as themselves, the rest from 256 up.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


class WordTokens:
    """Turns batches of texts into word numbers and token ids."""

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.tokens, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.marks: dict[str, list[int]] = {}

    def _word_ids(self, word: bytes) -> list[int]:
        """Ids of one word; Latin letters go straight to the tokenizer's model, which is faster."""
        letters = word.rstrip(_PUNCTUATION)
        if letters.isalpha():
            ids = [t.id for t in self.model.tokenize(letters.decode())]
        else:
            text = letters.decode("utf-8", "replace").lower()
            if not text.isalpha() or max(text) >= _LATIN_END:
                return self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
            ids = [t.id for t in self.model.tokenize(text.encode().decode("latin-1").translate(_BYTE_LETTERS))]
        if len(letters) < len(word):
            ids += self._mark_ids(word[len(letters) :].decode())
        return ids

    def _mark_ids(self, marks: str) -> list[int]:
        if marks not in self.marks:
            self.marks[marks] = [t.id for t in self.model.tokenize(marks)]
        return self.marks[marks]

    def _numbers(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Numbers of distinct words in ascending order of hash; unseen words are tokenised."""
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            text = data.tobytes()
            found = [self._word_ids(text[a:b]) for a, b in zip(starts[new].tolist(), ends[new].tolist())]
            first = len(self.starts) - 1
            self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum([len(x) for x in found])))
            self.tokens = np.concatenate((self.tokens, np.fromiter((t for x in found for t in x), np.uint32)))
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.number = np.insert(self.number, at[new], np.arange(first, first + len(found)))
            at = np.searchsorted(self.hashes, hashes)
        return self.number[at]

    def encode(self, texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Word numbers, comparable within this call, and token ids of every text."""
        if len(self.hashes) > REMEMBERED:
            self._clear()
        words, tokens = [], []
        for _, part in slices(texts):
            data, starts, ends, rows = word_spans(part)
            hashes, first, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
            numbers = self._numbers(hashes, data, starts[first], ends[first])[which]
            lengths = self.starts[numbers + 1] - self.starts[numbers]
            stops = np.concatenate(([0], np.cumsum(lengths)))
            ids = self.tokens[np.repeat(self.starts[numbers] - stops[:-1], lengths) + np.arange(stops[-1])]
            words += np.split(numbers, rows[1:-1])
            found = np.split(ids, stops[rows[1:-1]])
            # a text may hold a special token, which only counts in the case it is written in
            for i in np.flatnonzero(pc.match_substring(part, "<|").to_numpy(zero_copy_only=False)).tolist():
                found[i] = np.array(self.tokenizer.encode(part[i].as_py(), add_special_tokens=False).ids, np.uint32)
            tokens += found
        return words, tokens
