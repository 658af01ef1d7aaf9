"""Token ids of texts, and the bytes behind each id, for vocabularies on disk."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder keeps a step to go back to for each character of white space, and has room for a million.
LONG_GAP = re.compile(r"\s{200000}")


class ByteEncoder:
    """Byte-level BPE from the JSON content of a tokenizer file.

    Such files write each byte as a printable character; in vocabularies whose
    ids follow the order of the merges, the id is also the merge rank. Texts
    with huge gaps go to the slower library that such files are written for.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ranks = {bytes(byte_of[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
        self.fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=special)
        self.spec = tokenizer_json

    def ids(self, text: str, specials: bool = True) -> np.ndarray:
        """Ids of a text. With ``specials``, the names of special tokens inside it stand for these tokens."""
        if len(text) > 200_000 and LONG_GAP.search(text):
            slow = Tokenizer.from_str(self.spec)
            slow.encode_special_tokens = not specials
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, allowed_special="all" if specials else set(), disallowed_special=())

    def pieces(self) -> list[bytes]:
        """The bytes of each id; special tokens have none."""
        out = [b""] * (max(self.ranks.values()) + 1)
        for piece, i in self.ranks.items():
            out[i] = piece
        return out


def sentence_pieces(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id of a SentencePiece model, which writes spaces as U+2581 and single bytes as <0xHH>."""
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]


class PieceTable:
    """Looks up byte strings by number, many at once."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.pieces = pa.array(pieces, pa.large_binary())
        self.lengths = np.array([len(p) for p in pieces], np.int64)

    def join(self, numbers: np.ndarray) -> memoryview:
        """The strings of ``numbers``, one after another."""
        if not len(numbers):
            return memoryview(b"")
        return memoryview(self.pieces.take(pa.array(numbers)).buffers()[2])
