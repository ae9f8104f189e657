"""Benchmark questions in documents, also with other numbers, names and units.

Words become templates: numbers, names and units turn into typed placeholders,
and case and punctuation go. Windows of the template are joined by hash. As
templates of different sentences may agree, a match must also be consistent:
wherever the question repeats a value, the document repeats one too, and
different values stay different. Windows that break this don't count.

A capital at the start of a sentence may or may not make a name, so both
readings are tried. Windows of the plain words are joined too: they find copies
in other case, and wording that is mostly numbers and names.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentick.llm import text_arrays as ta
from screentick.llm.key_filter import key_filter, may_hold, row_key, without_rows
from screentick.llm.tables import corpus_table, stored

WINDOW_WORDS = 8
# Share of a question's windows that a document must hold.
LEAST_SHARE = 0.5

# Units that may be swapped in a question.
_UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg lb lbs oz ml l litre litres liter liters meter meters metre metres mile miles inch inches "
    "foot feet yard yards gram grams pound pounds ounce ounces second seconds minute minutes hour hours day days week weeks "
    "month months year years dollar dollars euro euros cent cents percent kmh mph".split()
)
# As patterns of Arrow, where \p{L} and \p{N} are letters and digits of any script.
_EDGES = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"
_NUMBER = r"^[^\p{L}\p{N}_]*\p{Nd}[\p{Nd}.,:/-]*(st|nd|rd|th|%)?[^\p{L}\p{N}_]*$"
_CAPITALISED = r"^\p{Lu}[^\p{Lu}\p{Lt}]*\p{Ll}[^\p{Lu}\p{Lt}]*$"
_KNOWN_BITS = 19

_NAME, _NUMERIC, _UNIT = (np.uint64(x) for x in (1, 2, 3))
# Set in the hashes of numbers and units, which may be equal by chance.
_CHANCE = 1


def _template_words(words: pa.Array) -> np.ndarray:
    """For each word its placeholder (0 for none), the hash of the word itself, and whether it ends a sentence.

    Words of punctuation only have the hash 0.
    """
    bare = pc.replace_substring_regex(words, _EDGES, "")
    own = pc.utf8_lower(bare)
    flag = lambda values: values.to_numpy(zero_copy_only=False)
    number, unit = flag(pc.match_substring_regex(words, _NUMBER)), flag(pc.is_in(own, pa.array(sorted(_UNITS))))
    kind = np.where(number, _NUMERIC, np.where(unit, _UNIT, np.where(flag(pc.match_substring_regex(bare, _CAPITALISED)), _NAME, 0)))
    data, borders = ta.text_bytes(own)
    hashes = (ta.hash_runs(data, borders[:-1], borders[1:]) | np.uint64(3)) - np.uint64(1) + np.where(number | unit, _CHANCE, 0).astype(np.uint64)
    some = borders[1:] > borders[:-1]
    ends = flag(pc.match_substring_regex(words, "[.!?:;]$"))
    return np.stack([np.where(some, kind, 0), np.where(some, hashes, 0), ends], axis=1).astype(np.uint64)


class _KnownWords:
    """Template words met before, in a table of fixed size that their hashes index."""

    def __init__(self):
        self.keys = np.zeros(1 << _KNOWN_BITS, np.uint64)
        self.words = np.zeros((1 << _KNOWN_BITS, 3), np.uint64)

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The template word of each run of bytes; those not known are worked out together."""
        hashes = ta.hash_runs(data, starts, ends)
        slots = (hashes >> np.uint64(64 - _KNOWN_BITS)).astype(np.int64)
        found = self.words[slots]
        missing = np.flatnonzero(self.keys[slots] != hashes)
        if len(missing):
            new, one, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            one = missing[one]
            lengths = ends[one] - starts[one]
            offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
            text = data[ta.ranges(starts[one], lengths)]
            words = _template_words(pa.StringArray.from_buffers(len(one), pa.py_buffer(offsets), pa.py_buffer(text)))
            found[missing] = words[back]
            self.keys[slots[one]], self.words[slots[one]] = new, words
        return found


class _Templates:
    """Template words of a slice of texts; words of punctuation only are left out."""

    _known = _KnownWords()

    def __init__(self, data: np.ndarray, borders: np.ndarray):
        starts, ends, firsts = ta.find_words(data, borders)
        kind, own, last = self._known.look_up(data, starts, ends).T
        first = np.ones(len(kind), bool)
        first[1:] = last[:-1] == 1
        first[firsts[:-1][firsts[:-1] < len(kind)]] = True
        text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        some = own != 0
        kind, self.values, self.text = kind[some], own[some], text[some]
        # A capital at the start of a sentence may make a name.
        self.doubtful = (kind == _NAME) & first[some]
        self.slots = np.where(self.doubtful, np.uint64(0), kind)
        self.words = np.where(self.slots > 0, ta.mix(self.slots), self.values)
        self.counts = np.bincount(self.text, minlength=len(firsts) - 1)
        self.place = np.arange(len(self.text)) - (np.cumsum(self.counts) - self.counts)[self.text]

    def windows(self, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]]:
        """Windows that lie in one text: first word, hash, whether a template exists, and the doubtful names.

        The plain words come first, with None for the names. Then come the
        templates, once for each choice of doubtful words to read as names
        (their numbers in the window); at most half of one may be placeholders.
        """
        at = np.flatnonzero(self.place + size <= self.counts[self.text])
        factors = ta.mix(np.arange(size, 2 * size, dtype=np.uint64)) | np.uint64(1)

        def sums(words: np.ndarray) -> np.ndarray:
            total = np.zeros(len(at), np.uint64)
            for i in range(size):
                total += words[at + i] * factors[i]
            return total

        slots, doubts = (np.append(0, np.cumsum(x)) for x in (self.slots > 0, self.doubtful))
        filled, before = slots[at + size] - slots[at], doubts[at]
        doubts = doubts[at + size] - before
        fits = 2 * filled <= size
        yield at, ta.mix(sums(self.values)), fits, None
        # Without placeholders a template is the plain words.
        at, filled, before, doubts = at[fits], filled[fits], before[fits], doubts[fits]
        template, names = sums(self.words), np.flatnonzero(self.doubtful)
        change = ta.mix(np.full(len(names), _NAME)) - self.values[names]
        some = filled > 0
        yield at[some], ta.mix(template[some]), np.ones(some.sum(), bool), np.zeros((some.sum(), 0), np.int64)
        for last in range(doubts.max(initial=0)):
            held = np.flatnonzero((doubts > last) & (2 * (filled + 1) <= size))
            for more in range(min(last, size // 2 - 1) + 1):
                held = held[2 * (filled[held] + more + 1) <= size]
                for others in combinations(range(last), more) if len(held) else ():
                    chosen = before[held, None] + np.array([*others, last])
                    added = change[chosen] * factors[names[chosen] - at[held, None]]
                    yield at[held], ta.mix(template[held] + added.sum(axis=1, dtype=np.uint64)), np.ones(len(held), bool), names[chosen]

    def slot_values(self, at: np.ndarray, size: int, names: np.ndarray | None) -> pa.Array:
        """For each word of each window the value behind its placeholder, or 0."""
        every = at[:, None] + np.arange(size)
        values = np.zeros(every.shape, np.uint64)
        if names is not None:
            filled = self.slots[every] > 0
            np.put_along_axis(filled, names - at[:, None], True, axis=1)
            values[filled] = self.values[every[filled]]
        return pa.ListArray.from_arrays(np.arange(0, values.size + 1, size, dtype=np.int32), values.reshape(-1).view(np.int64))


_WINDOWS = "id long, place long, hash long, templated boolean, slots array<long>"


def template_windows(texts: DataFrame, window: int, short: list[int], wanted: np.ndarray | None = None) -> DataFrame:
    """Windows of ``id``, ``text``, plain and as templates, and plain ones of the ``short`` sizes.

    With a key filter, only those that it may hold; without one, short windows
    are whole texts. ``templated`` tells whether a template of the window exists.
    """
    table = None if wanted is None else texts.sparkSession.sparkContext.broadcast(wanted)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, borders = ta.text_bytes(batch.column("text"))
            for first, last in ta.slices(borders):
                found = _Templates(data[borders[first] : borders[last]], borders[first : last + 1] - borders[first])
                for size in [window, *short]:
                    # The plain windows come first.
                    for at, hashes, templated, names in islice(found.windows(size), None if size == window else 1):
                        if table is not None:
                            held = may_hold(table.value, hashes)
                        else:
                            held = (found.counts[found.text[at]] == size) | (size == window)
                        at, hashes, templated = at[held], hashes[held], templated[held]
                        names = names if names is None else names[held]
                        if not len(at):
                            continue
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch.column("id").take(pa.array(first + found.text[at])),
                                pa.array(found.place[at]),
                                pa.array(hashes.view(np.int64)),
                                pa.array(templated),
                                found.slot_values(at, size, names),
                            ],
                            names=["id", "place", "hash", "templated", "slots"],
                        )

    return texts.select("id", "text").mapInArrow(windows, _WINDOWS)


def _consistent(pairs: dict[tuple[int, int], set[int]]) -> set[tuple[int, int]]:
    """Pairs of an item's and a document's value that stand for each other, given their places.

    Where a value has several partners, the one at most places counts. Of
    equally common ones none does, but numbers and units may be equal by chance,
    so the first of theirs counts.
    """
    ranks = {pair: (len(at), -min(at) if pair[0] & _CHANCE else 0) for pair, at in pairs.items()}
    best: dict[tuple[int, int], tuple[tuple[int, int], int]] = {}
    for pair, rank in ranks.items():
        for side in enumerate(pair):
            top, ties = best.get(side, (rank, 0))
            best[side] = (rank, 1) if rank > top else (top, ties + (rank == top))
    return {pair for pair, rank in ranks.items() if all(best[side] == (rank, 1) for side in enumerate(pair))}


def _agreeing(matches: pd.Series) -> pd.DataFrame:
    """How many places of each match agree: word for word, and with consistent values.

    Only the windows with an inconsistent value are left out, unless they agree word for word.
    """
    counts = []
    for windows in matches:
        pairs, found = defaultdict(set), []
        for window in windows:
            place, values = window["place"], list(zip(window["theirs"], window["ours"]))
            for i, pair in enumerate(values):
                if pair[0]:
                    pairs[pair].add(place + i)
            found.append((place, window["templated"], {pair for pair in values if pair[0]}))
        good = _consistent(pairs)
        exact = {place for place, _, values in found if all(theirs == ours for theirs, ours in values)}
        templated = {place for place, has, values in found if has and (place in exact or values <= good)}
        counts.append((len(exact), len(templated)))
    return pd.DataFrame(counts, columns=["exact", "templated"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, least_share: float = LEAST_SHARE) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``share``.

    ``share`` is the part of the item's windows that stand in the document in
    the same order and with consistent values; or, if that is more, the part
    that stands there word for word, where windows of mostly numbers and names
    count as well. Items of fewer than ``window`` words must stand in the
    document with all their words and values. Null texts and those without a
    word never match. Rows with equal ids count as one document or item.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    # Written first, so that Spark knows its size when it joins it to the documents.
    every = template_windows(benchmark, window, list(range(1, window)))
    items = stored(every.dropDuplicates(["id", "place", "hash"]), "benchmark-windows")
    short = [row.size for row in items.select(F.size("slots").alias("size")).filter(F.col("size") < window).distinct().collect()]
    found = template_windows(docs, window, short, key_filter(items, "hash"))
    pairs = found.alias("d").join(items.alias("b"), "hash").select(
        F.col("d.id").alias("doc_id"),
        F.col("b.id").alias("item_id"),
        (F.col("d.place") - F.col("b.place")).alias("shift"),
        F.struct("b.place", "b.templated", F.col("b.slots").alias("theirs"), F.col("d.slots").alias("ours")).alias("window"),
    )
    # One occurrence has one shift, and no more windows than the item.
    matches = pairs.groupBy("doc_id", "item_id", "shift").agg(F.collect_set("window").alias("windows"))
    totals = items.groupBy(F.col("id").alias("total_id")).agg(
        F.count_distinct("place").alias("total"), F.count_distinct(F.when(F.col("templated"), F.col("place"))).alias("templates")
    )
    enough = F.size("windows") >= least_share * F.when(F.col("templates") > 0, F.col("templates")).otherwise(F.col("total"))
    agreeing = F.pandas_udf(_agreeing, "exact int, templated int")
    return (
        matches.join(totals, F.col("item_id").eqNullSafe(F.col("total_id")))
        .filter(enough)
        .withColumn("n", agreeing("windows"))
        .withColumn("share", F.greatest(F.col("n.exact") / F.col("total"), F.try_divide("n.templated", "templates")))
        .groupBy("doc_id", "item_id")
        .agg(F.max("share").alias("share"))
        .filter(F.col("share") >= least_share)
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    # Ids may be missing or shared by different texts.
    keyed = docs.select(row_key().alias("doc_id"), "text")
    items = benchmark.select(row_key("item_id").alias("item_id"), "text")
    return without_rows(docs, find_leaks(keyed, items).select("doc_id"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_leaks(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
