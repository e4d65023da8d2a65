"""Whole texts to token ids with a tokenizer file, encoding every distinct word once per worker."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Words kept per worker (about 100 bytes each); beyond it the table starts anew.
KEPT_WORDS = 900_000
#: A word with the white space before it. Byte-level BPE never joins text across such an end.
_WORD = re.compile(r"\s*\S+|\s+")
#: Characters that Python takes for white space and the tokenizer does not.
_ODD_SPACE = re.compile("[\x1c-\x1f]")


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer given as its JSON text.

    Special tokens' strings in a text are ordinary text. Results equal the tokenizer's own on whole
    texts, because its splitting rule always cuts where a word ends.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self._sizes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        for token, i in vocabulary.items():  # a token's letters stand for one byte each
            self._sizes[i] = len(token)
        self._known: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, words: list[str]) -> None:
        """Encode new words; those that begin with white space and end without go in one text."""
        inner = [word for word in words if word[0].isspace() and not word[-1].isspace()]
        ids = self._encode("".join(inner))
        stops = np.searchsorted(np.cumsum(self._sizes[ids]), np.cumsum([len(word.encode()) for word in inner])) + 1
        data, stops = ids.tobytes(), (4 * stops).tolist()
        self._known.update(zip(inner, map(data.__getitem__, map(slice, [0, *stops], stops))))
        for word in set(words).difference(inner):
            self._known[word] = self._encode(word).tobytes()

    def __call__(self, text: str) -> np.ndarray:
        if _ODD_SPACE.search(text):
            return self._encode(text)
        words = _WORD.findall(text)
        if new := set(words).difference(self._known):
            if len(self._known) + len(new) > KEPT_WORDS:
                self._known = {}
                new = set(words)
            self._learn(list(new))
        return np.frombuffer(b"".join(map(self._known.__getitem__, words)), np.uint32)


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition."""
    return WordEncoder(definition)


def read_definition(path: str) -> str:
    """The tokenizer's JSON text, read where the job starts and sent to the tasks with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()
