"""Quality rules for documents, and their divergence from the usual text of their language.

Counts of words, symbols, repeated lines and repeated word windows catch the
plain cases. The rest are compared with all documents of their language: the
shares of character classes and of the language's commonest words, by
Jensen-Shannon distance. Everything is a column expression, so it runs inside
Spark's own engine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screentick.llm.tables import corpus_table, stored

WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# Shorter texts have too few words for shares to mean much.
LEAST_WORDS_TO_COMPARE = 40
MOST_CLASS_DISTANCE = 0.25
MOST_WORD_DISTANCE = 0.46
COMMON_WORDS = 12
COMMON_WORD_CHARS = 5

_SPACE = r"[\x20\x09-\x0D]+"
_CLASSES = {"upper": r"\p{Lu}", "digits": r"\p{Nd}", "stops": r"[.,;:!?'\"()-]", "symbols": r"[^\p{L}\p{M}\p{Nd}.,;:!?'\"()\s-]"}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _sum(values: Column, kind: str = "long") -> Column:
    return F.aggregate(values, F.lit(0).cast(kind), lambda total, x: total + x)


def text_words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), _SPACE), lambda word: word != "")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def repeated_words(words: Column, size: int = WINDOW_WORDS) -> Column:
    """Words in windows of ``size`` words that occur more than once in the text."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))

    def windows(hashes: Column) -> Column:
        starts = F.when(F.size(hashes) >= size, F.sequence(F.lit(0), F.size(hashes) - size)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(size))))

    def covered(windows: Column) -> Column:
        # The low bits of each hash give way to its place, so that one sort brings equal windows together.
        bits = F.ceil(F.log2(F.size(windows) + F.lit(1))).cast("int")
        keys = F.sort_array(F.transform(windows, lambda x, i: F.call_function("shiftleft", x, bits).bitwiseOR(i.cast("long"))))

        def places(keys: Column) -> Column:
            same = lambda a, b: F.coalesce(F.call_function("shiftright", a.bitwiseXOR(b), bits) == 0, F.lit(False))
            twice = F.filter(keys, lambda x, i: same(x, F.get(keys, i + 1)) | ((i > 0) & same(x, F.get(keys, i - 1))))
            mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
            return F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(mask)))

        return _let(
            _let(keys, places),
            lambda at: _sum(F.transform(at, lambda x, i: F.least(F.lit(size), F.coalesce(F.get(at, i + 1) - x, F.lit(size))))),
        )

    return _let(
        _let(hashes, windows),
        lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(covered(found)),
    )


def jensen_shannon(counts: Column, reference: Column) -> Column:
    """Distance from 0 to 1 between two histograms of non-negative counts; null if one is empty."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0) / 2

    shares = lambda x: _let(_sum(x, "double"), lambda total: F.transform(x, lambda n: F.when(total > 0, n / total)))
    divergence = _sum(F.zip_with(shares(counts), shares(reference), lambda p, q: part(p, q) + part(q, p)), "double")
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def common_words(docs: DataFrame, many: int = COMMON_WORDS) -> DataFrame:
    """The ``many`` commonest short words of each language, over all documents: ``lang``, ``common``."""
    short = F.filter(text_words(F.col("text")), lambda word: F.length(word) <= COMMON_WORD_CHARS)
    counts = docs.select("lang", F.explode(short).alias("word")).groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    top = counts.withColumn("rank", rank).filter(F.col("rank") <= many)
    return top.groupBy("lang").agg(F.sort_array(F.collect_list("word")).alias("common"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts and verdict for each whole text of ``doc_id``, ``text`` and ``lang``.

    ``base_failed`` marks texts that are too short or repeat themselves;
    ``kept`` those that pass this and the comparison with their language. Texts
    below ``LEAST_WORDS_TO_COMPARE`` words are not compared. Null texts have no
    words. Documents without a language are compared with each other. Repeated
    rows stay.
    """
    docs = docs.select(
        F.col("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")
    )
    # Written first, so that Spark knows its size when it joins it to the texts.
    common = stored(common_words(docs), "common-words")

    def word_counts(words: Column) -> Column:
        short = F.filter(words, lambda x: (F.length(x) <= COMMON_WORD_CHARS) & F.array_contains("common", x))
        counts = _let(short, lambda short: F.transform("common", lambda word: F.size(F.filter(short, lambda x: x == word))))
        return _let(counts, lambda counts: F.concat(counts, F.array((F.size(words) - _sum(counts)).cast("int"))))

    measures = _let(
        text_words(F.col("text")),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
            word_counts(words).alias("word_counts"),
        ),
    )
    classes = [F.regexp_count("text", F.lit(pattern)) for pattern in _CLASSES.values()]
    measured = (
        docs.join(common, "lang", "left")
        .withColumn("common", F.coalesce("common", F.array().cast("array<string>")))
        .select(
            "doc_id",
            "lang",
            measures.alias("m"),
            F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            repeated_lines(F.col("text")).alias("n_dup_lines"),
            F.array(*classes).alias("classes"),
        )
        .select("doc_id", "lang", "m.*", "n_symbols", "n_dup_lines", "classes")
    )
    measured = stored(measured, "document-measures")
    rest = F.greatest(F.col("word_chars") - _sum(F.col("classes")), F.lit(0)).cast("int")
    measured = measured.withColumn("classes", F.concat("classes", F.array(rest)))

    # Every document weighs the same in its language's reference, however long it is.
    def mean_shares(name: str, size: int) -> Column:
        total = F.greatest(_sum(F.col(name)), F.lit(1))
        return F.array(*(F.avg(F.coalesce(F.get(name, F.lit(i)), F.lit(0)) / total) for i in range(size)))

    reference = measured.filter("n_words > 0").groupBy("lang").agg(
        mean_shares("classes", len(_CLASSES) + 1).alias("usual_classes"), mean_shares("word_counts", COMMON_WORDS + 1).alias("usual_words")
    )
    repeated = F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT
    unusual = (F.col("n_words") >= LEAST_WORDS_TO_COMPARE) & (
        (F.col("class_distance") > MOST_CLASS_DISTANCE) | (F.col("word_distance") > MOST_WORD_DISTANCE)
    )
    return (
        measured.join(reference, "lang", "left")
        .withColumn("class_distance", jensen_shannon(F.col("classes"), F.col("usual_classes")))
        .withColumn("word_distance", jensen_shannon(F.col("word_counts"), F.slice("usual_words", 1, F.greatest(F.size("word_counts"), F.lit(1)))))
        .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repeated)
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(unusual, F.lit(False)))
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
            "class_distance",
            "word_distance",
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of all documents."""
    return judge_documents(corpus_table(spark, data_dir, "documents"))
