"""Token ids of texts from a tokenizer file, as compact byte strings."""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np

#: A blank before a visible character always starts a new token of a byte-level
#: vocabulary, so the words between such blanks can be encoded one by one.
_CUT = re.compile(r" (?=\S)")

#: After a letter, these always start a new token too.
_MARKS = ".,!?;:%$&#*|"

_encoders: dict[tuple[str, int], Encoder] = {}


class Encoder:
    """Encodes texts with a byte-level tokenizer of the ``tokenizers`` library.

    Ids come as little-endian unsigned 32-bit numbers.  Most words recur, so the
    ids of up to ``remembered`` words are kept; the tokenizer encodes all others,
    many at once.  Strings that are special tokens of the vocabulary get its ids for
    them; the tokenizer encodes texts that hold one as they are.
    """

    def __init__(self, path: str, remembered: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self._tokenizer.get_vocab()
        # Each character of an entry of a byte-level vocabulary stands for one byte.
        self._bytes_of = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._bytes_of[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words: dict[str, bytes] = {}  # words after a blank, without it
        self._starts: dict[str, bytes] = {}  # text without a blank before it
        self._remembered = remembered

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        coded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, "<u4") for one in coded]

    def _encode_words(self, words: list[str], per_text: int = 100) -> Iterator[bytes]:
        """The ids of each word with a blank before it: ``per_text`` words at a time are
        encoded as one text, and the ids are cut where the bytes of a word end."""
        ids = np.concatenate(self._plain([" " + " ".join(words[i:i + per_text]) for i in range(0, len(words), per_text)]))
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        cuts = (4 * np.searchsorted(np.cumsum(self._bytes_of[ids]), ends) + 4).tolist()
        raw = ids.tobytes()
        return (raw[a:b] for a, b in zip([0, *cuts], cuts, strict=False))

    def _start(self, text: str) -> bytes:
        if text not in self._starts:
            if len(self._starts) >= self._remembered // 10:
                self._starts = {}
            self._starts[text] = self._plain([text])[0].tobytes()
        return self._starts[text]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; none for a null or empty text."""
        pending, size = [], 0
        for text in texts:
            if text and any(token in text for token in self._special):
                yield from self._encode_split(pending)
                yield self._plain([text])[0].tobytes()
                pending, size = [], 0
                continue
            pending.append((text or "").split(" "))
            size += len(pending[-1])
            if size > 100_000:
                yield from self._encode_split(pending)
                pending, size = [], 0
        yield from self._encode_split(pending)

    def _encode_split(self, texts: list[list[str]]) -> Iterator[bytes]:
        if len(self._words) > self._remembered:
            self._words = {}
        known = self._words
        gc.disable()  # nothing here holds cycles, and collections would walk all words again and again
        starts = [words.pop(0) for words in texts]
        missing = set().union(*texts).difference(known)
        # Blanks before other white space belong to it, so texts with such places are cut more carefully.
        wrong = {word for word in missing if not word or word[0].isspace()}
        if wrong:
            for i, words in enumerate(texts):
                if not wrong.isdisjoint(words):
                    starts[i], *texts[i] = _CUT.split(" ".join([starts[i], *words]))
            missing = set().union(*texts).difference(known)
        stems = {}
        for word in missing:
            stem = word.rstrip(_MARKS)
            stems[word] = stem if stem[-1:].isalpha() else word
        new = list(set(stems.values()).difference(known))
        if new:
            known.update(zip(new, self._encode_words(new), strict=True))
        for word, stem in stems.items():
            if stem is not word and len(stem) < len(word):
                known[word] = known[stem] + self._start(word[len(stem):])
        gc.enable()
        for start, words in zip(starts, texts, strict=True):
            yield self._start(start) + b"".join(map(known.__getitem__, words))


def encoder(path: str) -> Encoder:
    """The encoder for a tokenizer file, one per worker process."""
    key = (path, os.getpid())
    if key not in _encoders:
        _encoders[key] = Encoder(path)
    return _encoders[key]
