"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

WORD_BPE = "word_bpe_49k.json"
# Words whose ids a task remembers; beyond that it starts anew, so memory stays bounded.
REMEMBERED = 1_000_000
# New words handed to the tokenizer at once.
CHUNK = 1 << 14


def tokenizer_path(name: str = WORD_BPE, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# Words whose parts are counted here; all others go to the tokenizer one by one.
_PLAIN = re.compile("[!-~À-ÿ]+")
# The parts that the tokenizer's own split pattern finds in such words, in lower case.
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


def _latin(text: str) -> bool:
    """Whether a text has only characters up to U+00FF, whose lower case stands alone and needs no composing."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class WordEncoder:
    """Encodes texts as little-endian 32-bit ids, remembering the ids of words seen before.

    It suits the word-end BPE files, which lower-case, drop white space and never join
    text across it: the ids of a text are then those of its words in a row. Only blanks and line
    breaks split here; the tokenizer itself treats the rest.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self._ends_part = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_part[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, without special tokens; NULL counts as empty."""
        known = self._known
        split = [(t.lower() if _latin(t) else t).replace("\n", " ").split(" ") if t else [] for t in texts]
        new = set().union(*split).difference(known)
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = set().union(*split)
        plain = [w for w in new if _PLAIN.fullmatch(w) and "<|" not in w]
        for at in range(0, len(plain), CHUNK):
            self._learn(plain[at : at + CHUNK])
        for word in new.difference(plain):
            known[word] = np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def _learn(self, words: list[str]) -> None:
        """Encode many words as one text; the tokens that end a part of a word tell where each word ends."""
        [coded] = self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(coded.ids, "<u4")
        ends = np.concatenate(([0], np.flatnonzero(self._ends_part[ids]) + 1))
        parts = np.cumsum([0, *(len(_PARTS.findall(w.lower())) for w in words)])
        cuts, coded = (4 * ends[parts]).tolist(), ids.tobytes()
        for word, start, end in zip(words, cuts, cuts[1:]):
            self._known[word] = coded[start:end]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process, kept between its tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)
