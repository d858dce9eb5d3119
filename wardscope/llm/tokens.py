"""Turn texts into token ids with a public tokenizer that splits at white space.

Words repeat, so each worker encodes a word once and keeps its ids; the words that it has not met
for longest make room for others. Many texts are encoded together: Arrow splits them and numbers
their distinct words, so only these are looked up.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "word_bpe_49k.json"
# Characters at which Python splits words but the tokenizer doesn't, and a letter that Python
# lower-cases by its neighbours.
UNUSUAL = "\x1c\x1d\x1e\x1f\u03a3"
# Full stops and commas that are part of a longer run of signs, which is one unit.
SIGN_RUN = re.compile(r"[.,](?:(?=[^\w\s]|_)|(?<=[^\w\s].)|(?<=_.))")
# The parts of a lower-case ASCII word that the tokenizer encodes apart.
PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-z]+|[0-9]|[^a-z0-9]+")
# The sign that stands for each byte of a word in the tokenizer's vocabulary.
SIGNS = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = dict(zip(sorted(set(range(256)) - set(SIGNS)), range(256, 512)))
KEPT_WORDS = 600_000
# Characters of the texts that are encoded together.
CHUNK_CHARS = 1 << 21


def tokenizer_definition(folder: str | None = None) -> str:
    """The tokenizer's JSON from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class Words(dict):
    """Numbers of words; a word not seen before gets the next number and is noted in ``new``."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


class WordTokenizer:
    """Encodes texts to ids exactly as the tokenizer does without special tokens."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.steady: set[str] = set()
        self.words, self.chunk = Words(), 0
        # Ids of all words in the order of their numbers, where each word's end, and when it was last met.
        self.ids, self.ends = np.empty(1 << 16, dtype=np.uint32), np.zeros(1 << 16, dtype=np.int64)
        self.met = np.zeros(1 << 16, dtype=np.int64)

    def forget(self) -> None:
        """Keep the half of the words that was met last."""
        met = self.met[:len(self.words)]
        kept = np.sort(np.argsort(-met, kind="stable")[:KEPT_WORDS // 2])
        starts, lengths = self.ends[kept], self.ends[kept + 1] - self.ends[kept]
        self.ids[:lengths.sum()] = self.ids[ragged(starts, lengths)]
        self.ends[1:len(kept) + 1] = np.cumsum(lengths)
        self.met[:len(kept)] = met[kept]
        words, self.words = list(self.words), Words()
        self.words.update((words[old], new) for new, old in enumerate(kept.tolist()))

    def encode_plain(self, text: str) -> np.ndarray:
        # The batch method leaves out the places of tokens in the text, which takes a quarter less time.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def stays(self, text: str) -> bool:
        """Whether the tokenizer's normalizer leaves the words of ``text`` as they are."""
        for letter in set(text) - self.steady:
            if self.tokenizer.normalizer.normalize_str(letter) == letter:
                self.steady.add(letter)
        return self.steady.issuperset(text) and unicodedata.is_normalized("NFC", text)

    def encode_words(self, words: list[str]) -> Iterator[list[int]]:
        """Ids of each word.

        ASCII words and words of letters go straight to the tokenizer's model, which is several
        times faster, cut into the parts and written in the signs that it would get.
        """
        tokenize = self.model.tokenize
        for word in words:
            if word.isascii() and word.isprintable():
                parts = (word,) if word.isalpha() else PARTS.findall(word)
            elif word.isalpha() and self.stays(word):
                parts = (word.encode().decode("latin-1").translate(BYTE_SIGNS),)
            else:
                yield self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids
                continue
            yield [token.id for part in parts for token in tokenize(part)]

    def learn(self) -> None:
        """Encode the new words and append their ids in the order of their numbers."""
        new, self.words.new = self.words.new, []
        known = len(self.words) - len(new)
        encoded = list(self.encode_words(new))
        lengths = np.fromiter(map(len, encoded), np.int64, len(new))
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32, int(lengths.sum()))
        filled = int(self.ends[known])
        while len(self.ids) < filled + len(ids):
            self.ids = np.concatenate((self.ids, np.empty_like(self.ids)))
        while len(self.ends) <= len(self.words):
            self.ends = np.concatenate((self.ends, np.zeros_like(self.ends)))
            self.met = np.concatenate((self.met, np.zeros_like(self.met)))
        self.ids[filled:filled + len(ids)] = ids
        self.ends[known + 1:len(self.words) + 1] = filled + np.cumsum(lengths)

    def spaced(self, text: str | None) -> str:
        """The text with white space between all words that the tokenizer sees."""
        # Arrow may leave the last word uncut where white space follows it.
        text = (text or "").lower().strip()
        return text if SIGN_RUN.search(text) else text.replace(".", " .").replace(",", " ,")

    def encode_together(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        if len(self.words) > KEPT_WORDS:
            self.forget()
        unusual = {k for k, text in enumerate(texts) if text and any(c in text for c in UNUSUAL)}
        split = pc.utf8_split_whitespace(pa.array(
            ["" if k in unusual else self.spaced(text) for k, text in enumerate(texts)], pa.large_string()))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.words.__getitem__, distinct), np.int64, len(distinct))
        if self.words.new:
            self.learn()
        self.chunk += 1
        self.met[numbers] = self.chunk
        places = words.indices.to_numpy()
        starts = self.ends[numbers]
        lengths = (self.ends[numbers + 1] - starts)[places]
        ids = self.ids[ragged(starts[places], lengths)]
        ends = np.concatenate(([0], np.cumsum(lengths)))[split.offsets.to_numpy()]
        for k, text in enumerate(texts):
            yield self.encode_plain(text) if k in unusual else ids[ends[k]:ends[k + 1]]

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each whole text; none for null."""
        chunk, size = [], 0
        for text in texts:
            chunk.append(text)
            size += len(text or "")
            if size >= CHUNK_CHARS:
                yield from self.encode_together(chunk)
                chunk, size = [], 0
        if chunk:
            yield from self.encode_together(chunk)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of runs that begin at ``starts``, one after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per worker process, kept between tasks."""
    return WordTokenizer(definition)
