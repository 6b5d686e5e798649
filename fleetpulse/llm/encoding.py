"""Token ids of many texts, encoding each distinct word once.

Tokenizers that split text before words do not look across a word's edge, so
a text's ids are those of its words put together. Arrow finds the distinct
words of a batch, the tokenizer encodes those it has not seen lately, and
numpy lays the ids out. A text with unusual spacing is encoded as a whole.
"""

from __future__ import annotations

import os
from array import array
from codecs import charmap_decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS_KNOWN = 200_000  # distinct words whose ids a Python worker remembers
SLICE_CHARS = 1_000_000  # text laid out at once
SHORT = 40  # characters up to which a word that is not all letters is remembered
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # punctuation that may follow a run of letters


def tokenizer_path(name: str) -> str:
    """The file `name` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> str:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in printable]
    return "".join(chr(b if b in printable else 256 + rest.index(b)) for b in range(256))


class Encoder:
    """Encodes texts with the tokenizer in a JSON file; strings of special tokens count as text.

    For byte-level vocabularies whose pattern puts a run of letters, with or
    without the space before it, and a run of punctuation after it apart.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model, self._normalizer = self._tokenizer.model, self._tokenizer.normalizer
        self._known: dict[str, bytes | None] = {}
        self._marks = {"": b""}
        self._letters = _byte_letters()
        self._newline = self._whole("\n")
        self._space = " " if self._whole(" a") != self._whole("a") else ""

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _spaced(self, word: str) -> bytes | None:
        """Ids of a word with the line break or else the space before it; None if it has other blanks at an end."""
        bare = word.removeprefix("\n")
        if not bare or bare[0].isspace() or bare[-1].isspace():
            return None
        return self._newline + self._whole(bare) if word[0] == "\n" else self._whole(self._space + bare)

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of runs of letters, each with the line break or else the space before it.

        None if normalising adds an accent of its own, as to some capitals: punctuation after it joins it.
        """
        runs = [w.removeprefix("\n") for w in words]
        if self._normalizer:
            rare = [r for r in runs if not r.isascii()]
            normal = self._normalizer.normalize_str(" ".join(rare)).split(" ") if rare else []
            changed = dict(zip(rare, normal, strict=True))
            runs = [changed.get(r) or r.lower() for r in runs]
        lines = "\n".join(r if w[0] == "\n" else self._space + r for w, r in zip(words, runs))
        written = charmap_decode(lines.encode(), "strict", self._letters)[0].split(self._letters[10])
        for word, run, letters in zip(words, runs, written):
            if not run.isalpha():
                self._known[word] = None
                continue
            ids = array("I", [token.id for token in self._model.tokenize(letters)]).tobytes()
            self._known[word] = self._newline + ids if word[0] == "\n" else ids

    def _words(self, words: list[str]) -> list[bytes | None]:
        """Ids of distinct words as `_spaced` gives them."""
        if len(self._known) + len(self._marks) >= WORDS_KNOWN:
            self._known.clear()
            self._marks = {"": b""}
        known, marks = self._known, self._marks
        ids, new = [*map(known.get, words)], {}
        places, runs, ends = [], [], []  # apart, as a tuple for each word would keep the garbage collector busy
        for i, word in enumerate(words):
            if ids[i] is None:
                run = word.rstrip(MARKS)
                if run.removeprefix("\n").isalpha():
                    places.append(i)
                    runs.append(run)
                    ends.append(word[len(run) :])
                    if run not in known:
                        new[run] = None
                else:
                    ids[i] = self._spaced(word)
                    if ids[i] and len(word) <= SHORT:
                        known[word] = ids[i]
        if new:
            self._learn([*new])
        for i, run, mark in zip(places, runs, ends):
            if known[run] is None:
                ids[i] = self._spaced(words[i])
                continue
            if (after := marks.get(mark)) is None:
                after = self._whole(mark)
                if len(mark) <= SHORT:
                    marks[mark] = after
            ids[i] = known[run] + after
        return ids

    def _slice(self, texts: pa.Array) -> list[np.ndarray]:
        break_, nothing = (pa.scalar(x, texts.type) for x in ("\n", ""))
        marked = pc.binary_join_element_wise(break_, pc.replace_substring(texts, "\n", " \n"), nothing)
        words = pc.split_pattern(marked, " ")
        distinct = words.flatten().dictionary_encode()
        ids = self._words(distinct.dictionary.to_numpy(zero_copy_only=False).tolist())
        odd = np.array([x is None for x in ids])
        ids = [x or b"" for x in ids]
        size = np.array([*map(len, ids)]) // 4
        table = np.frombuffer(b"".join(ids), np.uint32)

        which = distinct.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(size[which])])
        from_table = np.repeat((np.cumsum(size) - size)[which] - ends[:-1], size[which])
        flat = table[from_table + np.arange(ends[-1])]
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        starts = ends[bounds]
        added = len(self._newline) // 4  # of the line break put before each text
        out = [flat[a + added : b] for a, b in zip(starts[:-1], starts[1:])]
        for i in np.flatnonzero(np.add.reduceat(odd[which], bounds[:-1])):
            out[i] = np.frombuffer(self._whole(texts[int(i)].as_py()), np.uint32)
        return out

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers, in order; null counts as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        chars = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(texts):
            done = chars[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(chars, done + SLICE_CHARS, "right")))
            yield from self._slice(texts[at:end])
            at = end


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file; it keeps its words between tasks."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
