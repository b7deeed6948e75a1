"""Token ids of whole texts, for tokenizers that drop white space.

No token of such a tokenizer crosses a space, so a text's ids are those of its words in
turn. Each distinct word is encoded once and looked up by its hash from then on.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from examflow.llm.words import split_words, text_blocks

BLOCK_BYTES = 2 << 20
KNOWN_WORDS = 2 << 20
_MARKER = b"\x1e"
_GROUP = 100


class WordEncoder:
    """Turns texts into ids, each ``kind`` wide and little-endian.

    Known words are kept as sorted hashes; word i has the ids from ``starts[i]`` on, ``counts[i]`` of them.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        letters, mark = "abcdefghijklmnopqrstuvwxyz", self.tokenizer.encode(_MARKER.decode(), add_special_tokens=False).ids
        split = self.tokenizer.pre_tokenizer and self.tokenizer.pre_tokenizer.pre_tokenize_str(letters)
        self.plain = bool(split) and [part for part, _ in split] == [letters]
        self.mark = mark[0] if len(mark) == 1 else None
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.starts, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, self.kind)

    def encode(self, texts: pa.Array, end: int) -> list[bytes]:
        """Ids of each text, followed by ``end``; a null is an empty text."""
        found: list[bytes] = []
        for block in text_blocks(texts, BLOCK_BYTES):
            words = split_words(block, fold_case=False)
            distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            self._learn(distinct, block.data, words.starts[first], words.ends[first])
            known = np.searchsorted(self.hashes, distinct)[which]
            counts = self.counts[known]
            ends = np.cumsum(counts, dtype=np.int64)
            # Each id's place in the store: its word's first one, and its number within the word.
            ids = self.ids[np.repeat(self.starts[known] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]
            cuts = np.append(0, ends)[words.bounds]
            ids = np.insert(ids, cuts[1:], end)
            cuts = (cuts + np.arange(len(cuts))) * self.kind.itemsize
            raw = ids.tobytes()
            found += [raw[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        return found

    def _learn(self, distinct: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode those of a block's distinct words that are not known yet."""
        if len(self.hashes) > KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != distinct[inside]
        if not new.any():
            return
        raw = data.tobytes()
        codes = self._encode_words([raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())])
        counts = np.fromiter(map(len, codes), np.int32, len(codes))
        ids = np.fromiter(chain.from_iterable(codes), self.kind, int(counts.sum()))
        self.hashes = np.insert(self.hashes, at[new], distinct[new])
        self.starts = np.insert(self.starts, at[new], len(self.ids) + np.cumsum(counts) - counts)
        self.counts = np.insert(self.counts, at[new], counts)
        self.ids = np.append(self.ids, ids)

    def _encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word. Encoding words one by one costs most, so others are encoded together.

        Words of small letters go straight to the model where the tokenizer leaves them as
        they are. The rest go in groups with a marker word between them, whose id tells them
        apart; words that contain the marker's character are encoded by themselves.
        """
        codes: list[list[int]] = [[]] * len(words)
        mixed, alone = [], []
        for i, word in enumerate(words):
            if self.plain and word.isalpha() and word.islower():
                codes[i] = [token.id for token in self.tokenizer.model.tokenize(word.decode())]
            else:
                (alone if _MARKER in word or self.mark is None else mixed).append(i)
        groups = [mixed[i:i + _GROUP] for i in range(0, len(mixed), _GROUP)]
        between = f" {_MARKER.decode()} ".encode()
        texts = [between.join(words[i] for i in group).decode() for group in groups]
        for group, code in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids, start = code.ids, 0
            for i in group[:-1]:
                stop = ids.index(self.mark, start)
                codes[i], start = ids[start:stop], stop + 1
            codes[group[-1]] = ids[start:]
        for i, code in zip(alone, self.tokenizer.encode_batch_fast([words[i].decode() for i in alone], add_special_tokens=False)):
            codes[i] = code.ids
        return codes


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this process, which keeps its known words from task to task."""
    return WordEncoder(tokenizer_json)
