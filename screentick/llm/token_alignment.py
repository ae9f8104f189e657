"""How the tokens of two tokenizers correspond, text by text and over a corpus.

Tokenizer A is a byte-level BPE of the tokenizers library, B a BPE with byte
fallback of sentencepiece. Both cover the same bytes: the text with a space
before it. All tokens of both are sorted by start; a group of corresponding
tokens ends where a token starts at or beyond the furthest end so far. Within a
group, tokens are linked where their bytes overlap.

Both tokenizers always cut before a lone space in front of a word, and at some
other places. Texts are split there, and each distinct piece is tokenised and aligned once per process
and kept; texts are then put together from their pieces.

How many documents link an id pair is counted over the whole corpus. Looking
those counts up would send the commonest pairs to a few tasks, so pairs that
hold more than a fixed share of all entries go to every task (their number is
bounded by that share), and only the others are shuffled.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from screentick.llm import text_arrays as ta
from screentick.llm.tables import corpus_table, id_and_text, stored
from screentick.llm.token_ids import default_tokenizer

PIECE_MODEL = "piece_bpe_32k.model"
# At most so many id pairs are common enough to be sent to every task.
MOST_COMMON_PAIRS = 1 << 20

SLOT_BITS = 20
MOST_KEPT_LINKS = 1 << 23
_UNUSED = 1 << SLOT_BITS  # a place for results that nobody asks for
_JOINED_BYTES = 5_000
_SPACE_SIGN = "▁"

_BYTES = np.arange(256)
# Bytes that neither are white space nor begin a white space character beyond ASCII.
_SOLID = (_BYTES > 0x20) & ~np.isin(_BYTES, (0xC2, 0xE1, 0xE2, 0xE3))
_ASCII_SOLID = (_BYTES > 0x20) & (_BYTES < 0x7F)
_LETTER = np.isin(_BYTES, list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_MARKS = b",.;:!?()[]{}\"+-=/"

_ALIGNED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,"
    " pairs array<long>, times array<int>"
)


def default_piece_model() -> str:
    """Path of the 32k sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, have the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


def coalesce(
    a_starts: np.ndarray, a_ends: np.ndarray, b_starts: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group tokens A and B whose byte ranges hang together.

    Returns the order of all tokens (A first, then B, numbered on), sorted by
    group and then A before B, whether each of them begins a group, and its kind.
    """
    starts, ends = np.r_[a_starts, b_starts], np.r_[a_ends, b_ends]
    of_b = np.arange(len(starts)) >= len(a_starts)
    order = np.lexsort((of_b, starts))
    reach = np.maximum.accumulate(ends[order])
    begins = np.ones(len(order), bool)
    begins[1:] = starts[order][1:] >= reach[:-1]
    group = np.cumsum(begins)
    # Stable: within a group, A's tokens in order and then B's.
    order = order[np.lexsort((of_b[order], group))]
    return order, begins, of_b[order]


def overlaps(
    a_starts: np.ndarray, a_ends: np.ndarray, b_starts: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (A token, B token) that share a byte, in order of the A tokens."""
    first = np.searchsorted(b_ends, a_starts, "right")
    many = np.searchsorted(b_starts, a_ends, "left") - first
    return np.repeat(np.arange(len(a_starts)), many), ta.ranges(first, many)


@functools.cache
def aligner(byte_bpe: str, piece_model: str) -> "PieceAligner":
    """The process's aligner for two tokenizer files, with the pieces it knows so far."""
    return PieceAligner(byte_bpe, piece_model)


class PieceAligner:
    def __init__(self, byte_bpe: str, piece_model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_file(byte_bpe)
        self._a.encode_special_tokens = True
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        alphabet = byte_level_alphabet()
        vocabulary = self._a.get_vocab(with_added_tokens=True)
        self._a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self._a_bytes[i] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any(_SPACE_SIGN in p.lstrip(_SPACE_SIGN) or "\n" in p for p in pieces):
            raise ValueError(f"{piece_model} has pieces that reach over a word's start or a line break")
        after_letter = {p[i] for p in pieces for i in range(1, len(p)) if p[i - 1].isalpha()}
        self._marks = np.isin(_BYTES, [c for c in _MARKS if chr(c) not in after_letter])
        self._b_bytes = [
            bytes([int(p[1:-1], 16)]) if self._b.is_byte(i) else p.replace(_SPACE_SIGN, " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.b_size = len(pieces)
        self._a_lengths, self._b_lengths = (np.array([len(x) for x in y], np.int64) for y in (self._a_bytes, self._b_bytes))
        # Each id's number with the sign that may follow it: the next token of its kind, the next kind.
        self._labels_of = np.array(
            [b"%d%s" % (i, sign) for size, last in ((len(self._a_bytes), b"|"), (self.b_size, b";")) for sign in (b",", last) for i in range(size)],
            object,
        )
        self._forget()

    def _forget(self) -> None:
        size = _UNUSED + 1
        self._keys = np.zeros(size, np.uint64)
        self._counts = np.zeros((size, 3), np.int32)  # tokens A, tokens B, groups; all 0 if the bytes differ
        self._label = np.full(size, b"", object)
        self._starts, self._lengths = np.zeros(size, np.int32), np.zeros(size, np.int32)
        self._links = np.zeros(1 << 16, np.int64)
        self._used = 0

    def align(self, texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Counts (A, B, groups, links) and the digest of the groups of each text.

        Then, for all texts one after another, their distinct linked id pairs
        (``a * b_size + b``) and how often each occurs, and where each text's begin.
        """
        nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        known = texts.cast(pa.large_string()).fill_null("")
        spaced = pc.if_else(pc.equal(known, nothing), nothing, pc.binary_join_element_wise(space, known, nothing))
        data, borders = ta.text_bytes(spaced)
        starts = self._piece_starts(data, borders)
        ends = np.append(starts[1:], len(data))
        text = np.searchsorted(borders, starts, "right") - 1
        last_piece = np.append(text[1:] != text[:-1], True)[: len(starts)]
        counts = np.zeros((len(texts), 4), np.int64)
        broken = np.zeros(len(texts), bool)
        digests = [hashlib.sha256() for _ in range(len(texts))]
        found = []
        for first, last in _parts(starts, ends, text):
            slots = self._slots(data[starts[first] : ends[last - 1]], starts[first:last] - starts[first], ends[first:last] - starts[first])
            of, kept = text[first:last], self._counts[slots]
            broken[of[kept[:, 0] == 0]] = True
            bounds = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
            here = of[bounds]
            counts[here, :3] += np.add.reduceat(kept, bounds, axis=0, dtype=np.int64)
            labels = self._label[slots].tolist()
            for i, a, b in zip(here.tolist(), bounds.tolist(), [*bounds[1:].tolist(), len(of)]):
                joined = b"".join(labels[a:b])
                digests[i].update(joined[:-1] if last_piece[first + b - 1] else joined)
            lengths = self._lengths[slots]
            pairs = self._links[ta.ranges(self._starts[slots], lengths)]
            found.append(_distinct(np.repeat(of, lengths), pairs))
        owner, pairs, times = (np.concatenate(x) for x in zip((np.zeros(0, np.int64),) * 3, *found))
        if len(owner) and np.any((owner[1:] == owner[:-1]) & (pairs[1:] <= pairs[:-1])):  # a text of several parts
            owner, pairs, times = _distinct(owner, pairs, times)
        keep = ~broken[owner]
        owner, pairs, times = owner[keep], pairs[keep], times[keep]
        counts[broken] = 0
        counts[:, 3] = np.bincount(owner, times, minlength=len(texts))
        shas = [d.hexdigest() if n else "" for d, n in zip(digests, counts[:, 0].tolist())]
        return counts, shas, pairs, times, np.searchsorted(owner, np.arange(len(texts) + 1))

    def _piece_starts(self, data: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Text borders and places where both tokenizers cut.

        Those are a lone space in front of a word, a mark after a letter, and
        both sides of a lone line break.
        """
        begin = np.zeros(len(data) + 1, bool)
        if len(data) > 2:
            solid = _SOLID[data]
            begin[1:-2] = (data[:-2] != 0x20) & (data[1:-1] == 0x20) & solid[2:]
            begin[1:-1] |= _LETTER[data[:-1]] & self._marks[data[1:]]
            lone = np.flatnonzero(data[1:-1] == 0x0A) + 1
            lone = lone[_ASCII_SOLID[data[lone - 1]] & solid[lone + 1]]
            begin[lone] = begin[lone + 1] = True
        begin[borders] = True
        begin[-1] = False
        return np.flatnonzero(begin)

    def _slots(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of every piece in the kept ones; unknown pieces are learned."""
        if self._used > MOST_KEPT_LINKS:
            self._forget()
        hashes = ta.hash_runs(data, starts, ends)
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        missing = np.flatnonzero(self._keys[slots] != hashes)
        if len(missing) == 0:
            return slots
        new, one, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
        one = missing[one]
        # Pieces that want the same slot in this call get places of their own behind the table.
        wanted = slots[one]
        taken = np.isin(wanted, slots[self._keys[slots] == hashes])
        _, firsts = np.unique(wanted, return_index=True)
        extra = np.ones(len(one), bool)
        extra[firsts] = False
        extra |= taken
        places = wanted.copy()
        places[extra] = _UNUSED + 1 + np.arange(extra.sum())
        self._reach(_UNUSED + 1 + int(extra.sum()))
        raw = data.tobytes()
        self._learn([raw[s:e] for s, e in zip(starts[one].tolist(), ends[one].tolist())], places)
        self._keys[places[~extra]] = new[~extra]
        slots[missing] = places[back]
        return slots

    def _reach(self, size: int) -> None:
        if size > len(self._label):
            more = size - len(self._label)
            self._counts = np.concatenate([self._counts, np.zeros((more, 3), np.int32)])
            self._label = np.concatenate([self._label, np.full(more, b"", object)])
            self._starts, self._lengths = (np.concatenate([x, np.zeros(more, np.int32)]) for x in (self._starts, self._lengths))

    def _learn(self, pieces: list[bytes], places: np.ndarray) -> None:
        """Tokenise and align distinct pieces, many at a time, and keep the results at ``places``.

        A piece that begins within a word gets one before it after which both
        tokenizers cut; a piece whose white space could join its neighbour's
        stands at the end or start of what is tokenised together.
        """
        sign = _SPACE_SIGN.encode()
        run: list[bytes] = []
        at: list[int] = []
        size = 0
        for piece, place in zip(pieces, places.tolist()):
            if sign in piece:  # B would take the sign for a space
                self._keep_broken(place)
                continue
            before = b"" if piece[0] == 0x20 else b" a" if piece[0] == 0x0A or self._marks[piece[0]] else b" a\n"
            open_start = piece[0] == 0x20 and not (len(piece) > 1 and _SOLID[piece[1]])
            if run and (open_start or size > _JOINED_BYTES or run[-1][-1] == 0x20):
                self._align_pieces(run, np.array(at))
                run, at, size = [], [], 0
            if before:
                run.append(before)
                at.append(_UNUSED)
            run.append(piece)
            at.append(place)
            size += len(piece)
        if run:
            self._align_pieces(run, np.array(at))

    def _keep_broken(self, place: int) -> None:
        self._counts[place] = self._lengths[place] = 0
        self._label[place] = b""

    def _align_pieces(self, pieces: list[bytes], places: np.ndarray) -> None:
        raw = b"".join(pieces)
        text = raw.decode()
        a = np.array(self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        b = np.array(self._b.encode(text[1:]), np.int64)
        borders = np.cumsum([0, *map(len, pieces)])
        a_ends, b_ends = np.cumsum(self._a_lengths[a]), np.cumsum(self._b_lengths[b])
        if b"".join([self._a_bytes[i] for i in a.tolist()]) != raw or b"".join([self._b_bytes[i] for i in b.tolist()]) != raw:
            if len(pieces) > 2:
                for i in range(len(pieces)):
                    first = i - (places[i - 1] == _UNUSED) if i else i
                    self._align_pieces(pieces[first : i + 1], places[first : i + 1])
            else:
                self._keep_broken(places[-1])
            return
        spans = a_ends - self._a_lengths[a], a_ends, b_ends - self._b_lengths[b], b_ends
        order, begins, of_b = coalesce(*spans)
        # A token is the last of its kind in its group if another kind or group follows.
        last = np.append((of_b[1:] != of_b[:-1]) | begins[1:], True)
        ids = np.r_[a, b][order]
        sizes = len(self._a_bytes), self.b_size
        labels = self._labels_of[ids + np.where(of_b, 2 * sizes[0] + last * sizes[1], last * sizes[0])].tolist()
        # Every piece begins a group, so its tokens stand together in the order of the groups.
        token_starts = np.r_[spans[0], spans[2]][order]
        group_starts = token_starts[begins]
        first_group = np.searchsorted(group_starts, borders)
        first_token = np.append(np.flatnonzero(begins), len(order))[first_group]
        self._label[places] = _objects([b"".join(labels[s:e]) for s, e in zip(first_token[:-1].tolist(), first_token[1:].tolist())])
        of_a, linked = overlaps(*spans)
        links = a[of_a] * self.b_size + b[linked]
        first_a, first_b = np.searchsorted(spans[0], borders), np.searchsorted(spans[2], borders)
        first_link = np.searchsorted(of_a, first_a)
        self._counts[places] = np.stack([np.diff(first_a), np.diff(first_b), np.diff(first_group)], axis=1)
        if self._used + len(links) > len(self._links):
            self._links = np.concatenate([self._links[: self._used], np.zeros(self._used // 2 + 2 * len(links), np.int64)])
        self._links[self._used : self._used + len(links)] = links
        self._starts[places], self._lengths[places] = self._used + first_link[:-1], np.diff(first_link)
        self._used += len(links)


def _objects(values: list) -> np.ndarray:
    out = np.empty(len(values), object)
    out[:] = values
    return out


def _parts(starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of pieces of about a slice's size; only longer texts are divided."""
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + ta.SLICE_BYTES, "right")))
        if last < len(starts) and text[first] != text[last]:
            last = int(np.searchsorted(text, text[last]))
        yield first, last
        first = last


def _distinct(owner: np.ndarray, pairs: np.ndarray, times: np.ndarray | None = None):
    """Distinct (owner, pair), in order, and how often each occurs."""
    if len(owner) == 0:
        return (np.zeros(0, np.int64),) * 3
    base = int(owner.min())
    keys = (owner - base << 40) | pairs
    if times is None:
        keys.sort()
    else:
        order = np.argsort(keys, kind="stable")
        keys, times = keys[order], times[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    many = np.diff(np.append(first, len(keys))) if times is None else np.add.reduceat(times, first)
    keys = keys[first]
    return (keys >> 40) + base, keys & ((1 << 40) - 1), many


def aligned_texts(docs: DataFrame, byte_bpe: str, piece_model: str) -> DataFrame:
    """Each text's counts, digest of groups and distinct linked id pairs; ``row`` is unique."""

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        tool = aligner(byte_bpe, piece_model)
        for batch in batches:
            counts, shas, pairs, times, begins = tool.align(batch.column("text"))
            begins = pa.array(begins.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(row, row + batch.num_rows)),
                    batch.column("doc_id"),
                    *(pa.array(np.ascontiguousarray(x)) for x in counts.T),
                    pa.array(shas, pa.string()),
                    pa.ListArray.from_arrays(begins, pa.array(pairs)),
                    pa.ListArray.from_arrays(begins, pa.array(times.astype(np.int32))),
                ],
                names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
            )
            row += batch.num_rows

    return docs.mapInArrow(aligned, _ALIGNED)


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """In how many documents each id pair is linked, and whether no pair of its A id is in more."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("count")), "pair-counts")
    a_id = F.expr(f"pair div {b_size}L")
    # One row for each id of A's vocabulary at most.
    most = counts.groupBy(a_id.alias("a")).agg(F.max("count").alias("most"))
    return counts.join(F.broadcast(most), a_id == F.col("a")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def align_tokenizers(
    docs: DataFrame, byte_bpe: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document on how the tokens of its text correspond.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and
    linked token pairs. ``count_sum`` adds up, over the links, in how many
    documents of the corpus their id pair is linked; ``n_best`` counts the links
    that are their A id's most widespread. ``groups_sha256`` is the digest of
    the groups written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts whose tokens don't spell them, have zeros
    and an empty digest. Repeated rows count as documents of their own; a null
    id stays null, and an empty table gives an empty result.
    """
    aligned = stored(aligned_texts(id_and_text(docs, id_col, text_col), byte_bpe, piece_model), "aligned-texts")
    b_size = sentencepiece.SentencePieceProcessor(model_file=piece_model).get_piece_size()
    counts = stored(pair_counts(aligned, b_size), "pair-ranks")
    total = counts.agg(F.sum("count")).first()[0] or 0
    # No more than MOST_COMMON_PAIRS pairs can each hold that share of the total.
    common = F.broadcast(counts.filter(F.col("count") * MOST_COMMON_PAIRS >= total))
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    sums = [F.sum(F.col("times") * F.col("count")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best")]
    of_common = links.join(common, "pair").groupBy("row").agg(*sums)
    of_others = links.join(common, "pair", "left_anti").join(counts, "pair").groupBy("row").agg(*sums)
    added = of_common.unionByName(of_others).groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return aligned.drop("pairs", "times").join(added, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, a 50k byte-level vocabulary against a 32k sentencepiece one."""
    return align_tokenizers(corpus_table(spark, data_dir, "documents"), default_tokenizer(), default_piece_model())
