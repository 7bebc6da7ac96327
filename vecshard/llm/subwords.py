"""Fast whole-text encoding with a public byte-level BPE vocabulary.

A space before a visible character and a single line break always start a new piece
for this kind of tokenizer, so a text's ids are those of its words put together.
Each distinct word is encoded once per worker by a public library and kept.
Texts with other white space, or with a special token's string, go to the library whole.
"""

from __future__ import annotations

import base64
import os
from itertools import chain, islice

import numpy as np

MODEL_FILE = "byte_bpe_50k.json"
#: The same vocabulary as ranks for the faster ``tiktoken``, and how it cuts texts into pieces.
RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_WORDS = 1_000_000
OTHER_ASCII_SPACES = "\t\v\f\r\x1c\x1d\x1e\x1f"
OTHER_SPACES = OTHER_ASCII_SPACES + "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
_encoders: dict[str, "SubwordEncoder"] = {}


def encoder(path: str | None = None, file: str = MODEL_FILE, kept_words: int = KEPT_WORDS) -> "SubwordEncoder":
    """The process's encoder for a vocabulary file; default: ``file`` in ``$TOKENIZER_DIR``.

    It stays in memory with up to ``kept_words`` words, about 150 bytes each.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], file)
    if path not in _encoders:
        _encoders[path] = SubwordEncoder(path)
    _encoders[path].kept_words = kept_words
    return _encoders[path]


class _Places(dict):
    """Word -> its number; a new word gets the next number and waits to be encoded."""

    def __init__(self):
        self.waiting: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.waiting.append(word)
        return number


class SubwordEncoder:
    def __init__(self, path: str, kept_words: int = KEPT_WORDS):
        self.kept_words = kept_words
        if path.endswith(".tiktoken"):
            self._load_ranks(path)
        else:
            self._load_tokenizer(path)
        self.places = _Places()
        self.ids, self.first = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int64)
        self.used, self.known = 0, 0

    def _load_tokenizer(self, path: str) -> None:
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        vocabulary = library.get_vocab(with_added_tokens=True)
        self.plain = lambda text: library.encode_batch_fast([text], add_special_tokens=False)[0].ids
        self.special = [t.content for t in library.get_added_tokens_decoder().values()]
        self._mark({i: t[0] == "Ġ" or t == "Ċ" for t, i in vocabulary.items()})

    def _load_ranks(self, path: str) -> None:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.plain = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.special = []
        self._mark({i: t[:1] == b" " or t == b"\n" for t, i in ranks.items()})

    def _mark(self, starts: dict[int, bool]) -> None:
        """Note which ids begin a word with its space or line break."""
        self.size = max(starts) + 1
        self.starts_word = np.zeros(self.size, bool)
        self.starts_word[[i for i, begins in starts.items() if begins]] = True

    def _forget_rare(self) -> None:
        """Keep the words met first, which are mostly the frequent ones."""
        self.known = min(self.known, self.kept_words // 2)
        self.used = int(self.first[self.known])
        early = _Places()
        early.update(islice(self.places.items(), self.known))
        self.places = early

    def _learn(self) -> None:
        """Encode the waiting words in one call; each begins with a space or a line break."""
        words = [w if w[0] == "\n" else " " + w for w in self.places.waiting]
        self.places.waiting = []
        ids = np.array(self.plain("".join(words)), np.int32)
        begins = np.flatnonzero(self.starts_word[ids])
        if len(begins) != len(words):
            raise ValueError("the vocabulary does not start a new piece at every space")
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while self.known + len(words) + 1 > len(self.first):
            self.first = np.concatenate([self.first, np.zeros_like(self.first)])
        self.ids[self.used: self.used + len(ids)] = ids
        self.first[self.known: self.known + len(words)] = begins + self.used
        self.known, self.used = self.known + len(words), self.used + len(ids)
        self.first[self.known] = self.used

    def _words(self, text: str) -> list[str] | None:
        """Words of a text with plain white space, the first of each line with its break; else None."""
        if not text or "  " in text or "\n\n" in text or " \n" in text or "\n " in text or text[0] in " \n" or text[-1] in " \n":
            return None
        if any(s in text for s in self.special) or any(c in text for c in (OTHER_ASCII_SPACES if text.isascii() else OTHER_SPACES)):
            return None
        return ("\n" + text.replace("\n", " \n")).split(" ")

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and how many each text has with it."""
        if len(self.places) > self.kept_words:
            self._forget_rare()
        pieces = [self._words(t) for t in texts]
        counts = np.array([len(p) if p else 1 for p in pieces], np.int64)
        numbers = np.fromiter(map(self.places.__getitem__, chain.from_iterable(p or ("\n",) for p in pieces)), np.int64, int(counts.sum()))
        if self.places.waiting:
            self._learn()
        lengths = self.first[numbers + 1] - self.first[numbers]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.first[numbers] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        sizes = np.add.reduceat(lengths, np.cumsum(counts) - counts) if len(texts) else counts
        whole = [i for i, p in enumerate(pieces) if p is None and texts[i]]
        # Every text starts with a line break of ours: one place to the left, its last place is free for the end id.
        ids = np.roll(ids, -1)
        ids[np.cumsum(sizes) - 1] = end_id
        if whole:
            parts = np.split(ids, np.cumsum(sizes)[:-1])
            for i in whole:
                parts[i] = np.array([*self.plain(texts[i]), end_id], np.int32)
            ids, sizes = np.concatenate(parts), np.array([len(p) for p in parts], np.int64)
        return ids, sizes
