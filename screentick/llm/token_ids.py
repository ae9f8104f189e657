"""Token ids of whole texts with a byte-level BPE of the tokenizers library.

The tokenizer splits a text before each space that stands in front of a word,
between a letter and a punctuation mark, and around a lone line break, whatever
stands further away. Texts are cut at
those places and each distinct piece is encoded once: its ids are kept in a
table that is indexed by the piece's 64-bit hash. The table has a fixed number
of slots and is emptied when its ids take too much memory.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from screentick.llm import text_arrays as ta

DEFAULT_FILE = "byte_bpe_50k.json"
SLOT_BITS = 20
MOST_KEPT_IDS = 1 << 22

_JOINED = 300

_BYTES = np.arange(256)
# Bytes that neither are white space nor begin a white space character beyond ASCII.
_SOLID = (_BYTES > 0x20) & ~np.isin(_BYTES, (0xC2, 0xE1, 0xE2, 0xE3))
_ASCII_SOLID = (_BYTES > 0x20) & (_BYTES < 0x7F)
_LETTER = np.isin(_BYTES, list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
# Punctuation that always begins a token after a letter; an apostrophe may not.
_MARK = np.isin(_BYTES, list(b",.;:!?()[]{}#*$%&|<>\"+-=/"))


def default_tokenizer() -> str:
    """Path of the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@functools.cache
def encoder(path: str) -> "PieceEncoder":
    """The process's encoder for a tokenizer file, with the pieces it knows so far."""
    return PieceEncoder(path)


class PieceEncoder:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._special = [token.content.encode() for token in added]
        (self._break,) = self._tokenizer.encode("\n", add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(1 << SLOT_BITS, np.uint64)
        self._starts = np.zeros(1 << SLOT_BITS, np.int32)
        self._lengths = np.zeros(1 << SLOT_BITS, np.int32)
        self._ids = np.zeros(1 << 16, np.uint32)
        self._used = 0

    def encode(self, column: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and each text's border in them; null counts as empty.

        With ``end_id``, that id follows the ids of every text.
        """
        data, borders = ta.text_bytes(column)
        parts, counts = [], [np.zeros(1, np.int64)]
        for first, last in ta.slices(borders):
            part = data[borders[first] : borders[last]]
            ids, lengths = self._encode_slice(part, borders[first : last + 1] - borders[first], end_id)
            parts.append(ids)
            counts.append(lengths)
        return np.concatenate(parts or [np.zeros(0, np.uint32)]), np.cumsum(np.concatenate(counts))

    def _encode_slice(self, data, borders, end_id):
        raw = data.tobytes()
        if any(token in raw for token in self._special):
            return self._encode_whole(raw, borders, end_id)
        if self._used > MOST_KEPT_IDS:
            self._forget()
        starts, plain = _pieces(data, borders)
        ends = np.append(starts[1:], len(data))
        pieces = ta.hash_runs(data, starts, ends)
        slots = (pieces >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        missing = np.flatnonzero(self._keys[slots] != pieces)
        at, lengths = self._starts[slots], self._lengths[slots]
        if len(missing):
            new, one, back = np.unique(pieces[missing], return_index=True, return_inverse=True)
            one = missing[one]
            new_starts, new_lengths = self._learn(raw, starts[one], ends[one], plain[one])
            at[missing], lengths[missing] = new_starts[back], new_lengths[back]
            slots = slots[one]
            self._keys[slots], self._starts[slots], self._lengths[slots] = new, new_starts, new_lengths
        ids = self._ids[ta.ranges(at, lengths)]
        sums = np.append(0, np.cumsum(lengths))
        bounds = sums[np.searchsorted(starts, borders)]
        if end_id is None:
            return ids, np.diff(bounds)
        return np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1

    def _encode_whole(self, raw, borders, end_id):
        texts = [raw[s:e].decode() for s, e in zip(borders[:-1], borders[1:])]
        tail = [] if end_id is None else [end_id]
        ids = [x.ids + tail for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.array([len(x) for x in ids], np.int64)
        return np.concatenate([np.array(x, np.uint32) for x in ids]), lengths

    def _learn(self, raw, starts, ends, plain) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct pieces and keep their ids; returns where each one's ids lie."""
        at, lengths = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        # Pieces without inner white space are encoded many at a time, a line break after each.
        simple = np.flatnonzero(plain)
        joined = [
            b"\n".join([raw[s:e] for s, e in zip(starts[group].tolist(), ends[group].tolist())] + [b""]).decode()
            for group in np.array_split(simple, len(simple) // _JOINED + 1)
        ]
        flat = self._keep(joined)
        breaks = np.flatnonzero(self._ids[flat : self._used] == self._break) + flat
        at[simple] = np.append(flat, breaks + 1)[: len(simple)]
        lengths[simple] = breaks[: len(simple)] - at[simple]
        for i in np.flatnonzero(~plain):
            at[i] = self._keep([raw[starts[i] : ends[i]].decode()])
            lengths[i] = self._used - at[i]
        return at, lengths

    def _keep(self, texts: list[str]) -> int:
        """Add the ids of texts to the kept ones; returns where they start."""
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in found])
        if self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids[: self._used], np.zeros(self._used // 4 + 2 * len(ids), np.uint32)])
        start = self._used
        self._used += len(ids)
        self._ids[start : self._used] = ids
        return start


def _pieces(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where the tokenizer always splits, text borders included.

    Also tells which pieces hold no white space but for a leading space.
    """
    begin = np.zeros(len(data) + 1, bool)
    solid = _SOLID[data]
    letter = _LETTER[data]
    if len(data) > 1:
        begin[:-2] = (data[:-1] == 0x20) & solid[1:]
        begin[1:-1] |= letter[:-1] & _MARK[data[1:]]
        lone = np.flatnonzero(data[1:-1] == 0x0A) + 1
        lone = lone[_ASCII_SOLID[data[lone - 1]] & solid[lone + 1]]
        begin[lone] = begin[lone + 1] = True
    begin[borders] = True
    begin[-1] = False
    starts = np.flatnonzero(begin)
    plain = np.ones(len(starts), bool)
    spaces = np.flatnonzero(~solid)
    at = np.searchsorted(starts, spaces, "right") - 1
    plain[at[(data[spaces] != 0x20) | (spaces != starts[at])]] = False
    plain[(data[starts] == 0x20) & (np.append(starts[1:], len(data)) - starts == 1)] = False
    return starts, plain
