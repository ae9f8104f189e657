"""Packing documents into sequences without changing their order.

The documents of a task stand one after another, and the stream is cut into
windows of at most a sequence's length. Windows are padded up to that length,
except those whose length is a power of two. Cuts between documents are free;
a cut after a sentence costs a penalty, and one within a long sentence a larger
one. Dynamic programming over all places for a cut finds the windows with
the least padding plus penalties:

    cost(j) = penalty(j) + min over i of cost(i) + padding(i, j)

For a padded window the padding is ``size - (j - i)``, so the best ``i`` is the
one with the least ``cost(i) + i`` within reach, which a monotone queue keeps at
its head. Windows of a power of two are looked up besides.

Nothing is shuffled: each task packs the batches of documents that it reads,
and only the last window of a batch has no say in where it ends.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from screentick.llm.tables import corpus_table, id_and_text
from screentick.llm.token_ids import default_tokenizer, encoder

SEQUENCE_TOKENS = 1024
END_ID = 0
# Padding tokens that a cut after a sentence, or within one, is worth avoiding.
SENTENCE_PENALTY = 8
INNER_PENALTY = 24
# Sentences of more than twice so many tokens can be cut within, after every so many.
INNER_STEP = 32
# Shorter windows than two to this power are always padded.
LEAST_POWER = 5

_PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


@functools.cache
def sentence_signs(tokenizer: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token id: may it end a sentence, does it hold a line break, does it begin with white space."""
    vocabulary = Tokenizer.from_file(tokenizer).get_vocab(with_added_tokens=True)
    ends, breaks, begins = np.zeros((3, max(vocabulary.values()) + 1), bool)
    # In byte-level vocabularies the signs stand for a space and a line break.
    for token, i in vocabulary.items():
        ends[i] = re.search(r"[.!?][\"')\]]*$", token) is not None
        breaks[i] = "Ċ" in token
        begins[i] = token[0] in "ĠĊ"
    return ends, breaks, begins


def cut_places(
    ids: np.ndarray, borders: np.ndarray, signs: tuple[np.ndarray, np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream may be cut, from 0 to its end, and each one's penalty."""
    ends, breaks, begins = signs
    allowed = np.zeros(len(ids) + 1, bool)
    allowed[1:-1] = breaks[ids[:-1]] | (ends[ids[:-1]] & begins[ids[1:]])
    allowed[borders] = True
    places = np.flatnonzero(allowed)
    gaps = np.diff(places)
    long = np.flatnonzero(gaps > 2 * INNER_STEP)
    inner = [np.arange(places[i] + INNER_STEP, places[i + 1], INNER_STEP) for i in long]
    penalties = np.full(len(places), SENTENCE_PENALTY)
    penalties[np.searchsorted(places, borders)] = 0
    if inner:
        inner = np.concatenate(inner)
        at = np.searchsorted(places, inner)
        places, penalties = np.insert(places, at, inner), np.insert(penalties, at, INNER_PENALTY)
    return places, penalties


def best_windows(places: np.ndarray, penalties: np.ndarray, sequence_tokens: int) -> np.ndarray:
    """The places to cut at, first and last included, with the least padding plus penalties.

    No two neighbouring places may be further apart than a sequence is long.
    """
    count = len(places)
    # Windows of a power of two: for each place, the places that far before it.
    index = np.full(int(places[-1]) + 1, -1)
    index[places] = np.arange(count)
    ends, begins = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for power in range(LEAST_POWER, sequence_tokens.bit_length()):
        far = np.arange(np.searchsorted(places, 1 << power), count)
        before = index[places[far] - (1 << power)]
        ends.append(far[before >= 0])
        begins.append(before[before >= 0])
    ends, begins = np.concatenate(ends), np.concatenate(begins)
    order = np.argsort(ends, kind="stable")
    exact = begins[order].tolist()
    of = np.searchsorted(ends[order], np.arange(count + 1)).tolist()
    at = places.tolist()
    costs, keys, back = [0] * count, [0] * count, [0] * count
    # Places by ascending cost(i) + i, from head to tail; those before the head are out of reach.
    queue, head, tail = [0] * count, 0, 1
    least, reach = 0, sequence_tokens  # the head's cost(i) + i, and where windows from it must end
    for j, place, penalty, first, last in zip(range(1, count), at[1:], penalties[1:].tolist(), of[1:], of[2:]):
        while place > reach:
            head += 1
            least, reach = keys[queue[head]], at[queue[head]] + sequence_tokens
        best = queue[head]
        cost = least + sequence_tokens - place
        if first != last:
            for i in exact[first:last]:
                if costs[i] < cost:
                    cost, best = costs[i], i
        costs[j] = cost = cost + penalty
        back[j] = best
        keys[j] = key = cost + place
        while tail > head and keys[queue[tail - 1]] >= key:
            tail -= 1
        if tail == head:
            least, reach = key, place + sequence_tokens
        queue[tail] = j
        tail += 1
    cuts = [count - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return places[cuts[::-1]]


def pack_in_order(
    docs: DataFrame,
    tokenizer: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document piece with the sequence and the offset it is packed at.

    Documents keep the order in which the table holds them, and a document's
    pieces follow each other. Sequence numbers are unique but not gapless.
    Null and empty texts are a lone end token. Repeated rows are packed as
    often as they occur; a null id stays null, and an empty table gives an
    empty result.
    """
    if sequence_tokens < 2 * INNER_STEP:
        raise ValueError(f"a sequence holds at least {2 * INNER_STEP} tokens")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        signs = sentence_signs(tokenizer)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            ids, borders = encoder(tokenizer).encode(batch.column("text"), end_id)
            cuts = best_windows(*cut_places(ids, borders, signs), sequence_tokens)
            starts = np.union1d(borders, cuts)
            starts, lengths = starts[:-1], np.diff(starts)
            doc = np.searchsorted(borders, starts, "right") - 1
            window = np.searchsorted(cuts, starts, "right") - 1
            raw = memoryview(ids.astype("<u4").tobytes())
            checks = [zlib.crc32(raw[4 * s : 4 * (s + n)]) for s, n in zip(starts.tolist(), lengths.tolist())]
            columns = [
                starts - borders[doc], lengths, np.array(checks, np.int64), np.diff(borders)[doc],
                sequence + window, starts - cuts[window],
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), *map(pa.array, columns)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )
            sequence += len(cuts) - 1

    return id_and_text(docs, id_col, text_col).mapInArrow(packed, _PIECES)


def ordered_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, in their order, packed into sequences of 1024 tokens."""
    return pack_in_order(corpus_table(spark, data_dir, "documents"), default_tokenizer())
