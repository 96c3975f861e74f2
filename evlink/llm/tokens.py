"""Token ids of whole texts by a byte-level BPE tokenizer, at the speed of a dictionary look-up."""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np

# A space between two characters other than white space always begins a new pre-token.
_UNSAFE = re.compile(r" (?:\s|\Z)")
_PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CACHE_ENTRIES = 700_000


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts with the vocabulary of a tokenizers file of the GPT-2 kind (byte-level BPE,
    ids in the order of merges, pre-tokens that keep their leading space).

    Texts are cut at single spaces, where no token can cross, and each distinct piece is encoded
    once. Texts with other white space after a space are encoded whole. Both give the ids that the
    tokenizers library gives for the whole text. The file's added tokens, like ``<|endoftext|>``, have
    their own ids wherever their strings occur.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        vocabulary, added = content["model"]["vocab"], {t["content"]: t["id"] for t in content["added_tokens"]}
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in vocabulary.items() if all(c in byte_of for c in t)}
        ranks = {t: i for t, i in ranks.items() if t.decode("utf-8", "replace") not in added}
        self._encode = tiktoken.Encoding("vocabulary", pat_str=_PRE_TOKENS, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary
        self._ids: dict[str, bytes] = {}
        self._added = added
        self._cut = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        self.bytes_of = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in added.items()}
        self.id_bytes = np.zeros(max(self.bytes_of) + 1, np.int64)
        for i, token in self.bytes_of.items():
            self.id_bytes[i] = len(token)

    def encode(self, text: str) -> np.ndarray:
        """The ids as unsigned 32-bit integers."""
        if self._cut and any(t in text for t in self._added):
            parts = [[self._added[p]] if p in self._added else self._plain(p) for p in self._cut.split(text)]
            return np.concatenate([np.asarray(p, np.uint32) for p in parts])
        return self._plain(text)

    def _plain(self, text: str) -> np.ndarray:
        if "\0" in text or _UNSAFE.search(text):
            return np.array(self._encode(text), np.uint32)
        pieces, known = text.replace(" ", "\0 ").split("\0"), self._ids
        try:
            return np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.uint32)
        except KeyError:
            if len(known) > _CACHE_ENTRIES:
                known.clear()
            for p in pieces:
                if p not in known:
                    known[p] = array("I", self._encode(p)).tobytes()
            return np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.uint32)


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """One encoder per file and Python worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
