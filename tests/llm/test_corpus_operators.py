"""Corpus operators on small made-up texts, against brute force, round trips and worked examples."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from screentick.llm import (
    benchmark_leaks,
    language,
    near_duplicates,
    packing,
    page_text,
    quality,
    repeated_passages,
    text_arrays,
    token_files,
    toxicity,
    web_archives,
)
from screentick.llm.token_ids import PieceEncoder, default_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of and river stone walks under bright morning light while seven quiet birds sing above old town roofs".split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Random texts with copies, near copies, shared passages, and odd rows."""
    rnd = random.Random(3)
    passage = " ".join(rnd.choices(WORDS, k=70))
    texts = [" ".join(rnd.choices(WORDS, k=rnd.randint(1, 300))) for _ in range(60)]
    texts += [texts[3], texts[3], texts[4] + " end", f"{texts[5]} {passage} x", f"y {passage}\n{texts[6]}", "short one", "short one"]
    texts += [None, "", " \n\t ", "é\n\nñ  ü", "a<|endoftext|> b", "word " * 3000, "Line\nLine\nline\nLine"]
    return [(i, text, "en", "s", len(text or "")) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def test_cached_token_ids_equal_the_tokenizers(rows):
    plain = Tokenizer.from_file(default_tokenizer())
    odd = ["a  b", "a \n b", "x\n\ny", " lead", "trail ", "don't  won't", "1 2\t4", "a　 d", "x\r\ny", "🙂 🙂\n🙂", "a \x85b", "ab,cd.'ef"]
    texts = [text for _, text, *_ in rows] + odd
    ids, borders = PieceEncoder(default_tokenizer()).encode(pa.array(texts), 0)
    for i, text in enumerate(texts):
        expected = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert ids[borders[i] : borders[i + 1]].tolist() == expected, text


def plain_ids(rows):
    """Ids of each whole text as the tokenizer itself gives them, and the end id."""
    plain = Tokenizer.from_file(default_tokenizer())
    return {i: plain.encode(text or "", add_special_tokens=False).ids + [0] for i, text, *_ in rows}


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_fills_sequences_without_holes(docs, rows):
    got = packing.pack_documents(docs, default_tokenizer(), sequence_tokens=256).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert set(pieces) == {r[0] for r in rows}
    for parts in pieces.values():
        parts.sort()
        assert all(length == 256 for _, _, length in parts[1:])
        assert [start for _, start, _ in parts] == [sum(x[2] for x in parts[:i]) for i in range(len(parts))]
    assert len(sequences) <= 1.1 * sum(r.length for r in got) / 256 + 1
    ids = plain_ids(rows)
    assert all(r.ids_crc32 == checksum(ids[r.doc_id][r.start : r.start + r.length]) for r in got)


def test_best_fit_takes_the_smallest_gap():
    # 6 opens a sequence, 5 another; 4 fits the first exactly, 3 the second.
    runs = packing.best_fit_runs({6: 1, 5: 1, 4: 1, 3: 1}, 10)
    assert [(length, first, offset) for length, _, _, first, _, offset in runs] == [(6, 0, 0), (5, 1, 0), (4, 0, 6), (3, 1, 5)]


@pytest.mark.parametrize("many", [0, 1, 1024, 5000])
def test_token_file_round_trip(many):
    ids = np.random.default_rng(many).choice(np.r_[np.arange(300), 50_000, 4_000_000_000], many).astype(np.uint32)
    content = token_files.encode_file(7, np.array([3]), np.array([True]), np.array([many]), ids)
    shard, doc_ids, _, counts, found = token_files.decode_file(content + b"\n")
    assert (shard, doc_ids.tolist(), counts.tolist()) == (7, [3], [many])
    assert (found == ids).all()


def test_token_files_keep_id_order(spark, docs, rows, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "ids"), default_tokenizer(), file_tokens=500)
    got = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == list(range(docs.count()))
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:i]) for i in range(len(got))]
    ids = plain_ids(rows)
    assert [(r.n_tokens, r.ids_crc32) for r in got] == [(len(ids[r.doc_id]), checksum(ids[r.doc_id])) for r in got]


def test_archives_survive_segments_and_record_lines(spark, tmp_path):
    # Payloads that hold a record's first line, end in line breaks, or repeat.
    texts = ["a\r\n\r\nWARC/1.1\r\nb", "WARC/1.1\r\n", "x" * 5000 + "é", "end\r\n", "same", "same", None, ""]
    pages = spark.createDataFrame([(i, f"http://h/{i}", t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    web_archives.write_archives(pages, str(tmp_path / "warc"), segment_bytes=1000)
    chunks = web_archives.read_chunks(spark, str(tmp_path / "warc")).collect()
    for i, text in enumerate(texts):
        own = sorted((c for c in chunks if c.page_id == i), key=lambda c: c.chunk)
        if own[-1].record_type == "response":
            assert b"".join(bytes(c.data) for c in own).decode() == (text or "")
        assert own[-1].payload_bytes == len((text or "").encode()) and own[-1].last
        assert own[-1].payload_digest == base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
    assert {c.page_id: c.refers_to for c in chunks if c.record_type == "revisit"} == {4: 5, 6: 7}


def test_archives_keep_every_payload_of_a_repeated_page_id(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "same"), (1, "u", "other"), (2, "u", "same")], "page_id long, url string, html string")
    web_archives.write_archives(pages, str(tmp_path / "warc"))
    chunks = web_archives.read_chunks(spark, str(tmp_path / "warc")).collect()
    assert sorted((c.page_id, c.record_type, bytes(c.data)) for c in chunks) == [
        (1, "response", b"other"), (1, "revisit", b""), (2, "response", b"same"),
    ]


def test_repeated_passages_match_brute_force(docs, rows):
    first = {}
    for i, text, *_ in rows:
        w = words(text)
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        w = words(text)
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(50)}
        assert got[i].n_removed == len(gone)
        assert words(got[i].text) == [x for k, x in enumerate(w) if k not in gone]


def test_a_very_common_passage_is_split_over_tasks(spark):
    passage = " ".join(random.Random(8).choices(WORDS, k=50))
    docs = spark.createDataFrame([(i, f"{passage} {i}") for i in range(4000)], "doc_id long, text string").repartition(8)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10000",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = repeated_passages.repeated_windows(docs)
        assert len(found.collect()) == 3999
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_hashes_of_long_texts_do_not_depend_on_stretches(monkeypatch):
    data = np.frombuffer(b"one two three " * 50 + b"x" * 300 + b" one two", np.uint8)
    borders = np.array([0, len(data)])
    starts, ends, _ = text_arrays.find_words(data, borders)
    words = text_arrays.hash_runs(data, starts, ends)
    windows = text_arrays.window_hashes(words, 5)
    assert words[0] == words[-2] == words[3] and len(set(words.tolist())) == 4
    monkeypatch.setattr(text_arrays, "STRETCH", 16)
    assert (text_arrays.hash_runs(data, starts, ends) == words).all()
    assert (text_arrays.window_hashes(words, 5) == windows).all()


def test_every_language_is_learned_from_as_many_texts(spark):
    rows = [(i, "the river and the stone", "en") for i in range(3000)] + [(i, "der Fluss und der Stein", "de") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(docs, most_rows=40)
    assert model[0] == ["de", "en"]
    odd = spark.createDataFrame([(1, "der Stein und"), (2, "the stone and")], "doc_id long, text string")
    assert [r.lang_pred for r in language.identify_language(odd, model).orderBy("doc_id").collect()] == ["de", "en"]


def test_near_duplicates_match_brute_force(docs, rows):
    sets = {i: frozenset(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) for i, t, *_ in rows if (w := words(t))}
    links = {i: {j for j in sets if j != i and len(s & sets[j]) >= 0.8 * len(s | sets[j])} for i, s in sets.items()}
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(docs).collect()}
    for i, *_ in rows:
        assert got[i].n_links == len(links.get(i, ()))
        assert all(got[j].class_id == got[i].class_id for j in links.get(i, ()))
    assert got[60].class_id == got[61].class_id == 3


def test_quality_counts_match_brute_force(docs, rows):
    got = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    for i, text, *_ in rows:
        w, seen, repeats = words(text), set(), 0
        for line in (text or "").split("\n"):
            repeats += line in seen and bool(words(line))
            seen.add(line)
        windows = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        covered = {k + j for k in range(len(w) - 7) if windows[tuple(w[k : k + 8])] > 1 for j in range(8)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(w), sum(map(len, w)), repeats, len(covered),
        )


def test_leaks_are_found_with_other_values_but_only_consistent_ones(spark):
    item = "So then Tom has 3 apples and Tom buys 5 more apples for 7 dollars, how many apples does he have now?"
    docs = [
        (1, f"Before. {item} After."),
        (2, "So then Bob has 4 apples and Bob buys 9 more apples for 2 euros, how many apples does he have now?"),
        (3, "So then Bob has 4 apples and Jim buys 4 more apples for 2 euros, how many apples does he have now?"),
        (4, "Nothing of the kind stands in this text, which only talks about apples now and then."),
        (5, None),
    ]
    found = benchmark_leaks.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(9, item), (8, None)], "item_id long, text string")
    )
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 9), (2, 9)]


def leaks(spark, docs, items):
    found = benchmark_leaks.find_leaks(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    )
    return sorted((r.doc_id, r.item_id) for r in found.collect())


def test_leaks_are_found_with_names_at_sentence_starts_and_in_other_case(spark):
    items = [
        "Tom has 3 apples. Tom buys 5 more apples. Tom pays 7 dollars for them. How many apples does Tom have now?",
        "Der Hund von Anna frisst am Morgen den Kuchen und die Wurst vom Tisch der Familie Weber.",
    ]
    docs = [items[0].replace("Tom", "Bob"), items[0].lower(), items[1].lower(), items[1].upper(), "Tom has apples. How many does he have?"]
    assert leaks(spark, docs, items) == [(0, 0), (1, 0), (2, 1), (3, 1)]


def test_one_inconsistent_value_does_not_hide_a_leak(spark):
    items = [
        "A farmer keeps 3 goats behind the old barn near the river and gives each of them a bucket of fresh water every morning "
        "before he walks back to the house where 3 children wait for breakfast at the long kitchen table, how many buckets are filled?",
        "On the first shelf Anna puts 4 red books and on the second shelf below it she puts 4 blue ones, how many are there?",
    ]
    docs = [items[0].replace("3 children", "4 children"), items[1].replace("4 red", "6 red").replace("4 blue", "9 blue").replace("Anna", "Mia")]
    assert leaks(spark, docs, items) == [(0, 0), (1, 1)]


def test_short_items_and_sums_are_found_as_they_stand(spark):
    items = ["What is 12 plus 30?", "12 + 30 + 41 + 7 + 19 + 23 + 5 + 64 + 8 + 11 ="]
    docs = [f"First: {items[0]} Then more.", "First: What is 12 plus 31? Then more.", f"Add {items[1]} 220", "Add 1 + 2 + 3 + 4 + 5 + 6 + 7 + 8 + 9 + 10 = 55"]
    assert leaks(spark, docs, items) == [(0, 0), (2, 1)]


def test_pipeline_tells_documents_apart_by_id_and_text(spark, tmp_path):
    rnd = random.Random(5)
    one, two, three, four, item = (" ".join(rnd.choices(WORDS, k=60)) for _ in range(5))
    rows = [(1, one), (1, one), (None, two), (None, two), (None, one), (2, three), (2, f"{three} end"), (3, f"x {item}"), (3, four)]
    rows += [(None, f"y {item}"), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text or "")) for i, text in rows], SCHEMA)
    spark.createDataFrame([(None, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    found = Counter((r.doc_id, r.text) for r in kept.collect())
    assert set(found.values()) == {1}
    assert {(1, one), (None, two), (3, four), (None, None)} < set(found) and (None, one) not in found
    assert sum(i == 2 for i, _ in found) == 1
    clean = corpus_pipeline.drop_benchmark_leaks(spark, kept, str(tmp_path))
    assert {(r.doc_id, r.text) for r in clean.collect()} == {x for x in found if item not in (x[1] or "")}


def test_passages_are_cut_from_documents_without_an_id(spark):
    passage = " ".join(random.Random(6).choices(WORDS, k=70))
    docs = spark.createDataFrame([(None, f"a {passage}", "en", "s", 1), (4, f"b {passage}", "en", "s", 1)], SCHEMA)
    got = corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
    assert {(r.doc_id, r.text.strip()) for r in got} == {(None, "a"), (4, f"b {passage}")}


def test_main_text_leaves_out_everything_around_the_article():
    source = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><div class="cookie-notice">Cookies</div>
    <div class="content-7"><h1>Head&nbsp;line</h1><p>First <a href=x>link</a>
    text &lt;b&gt;.<br>More<p>Second</p><form>Search</form><div class="comments"><p>Nice!</p></div></div><footer>(c)</footer></body>"""
    blocks = page_text.page_blocks(source)
    assert page_text.text_at(blocks, None) == "Head line\n\nFirst link text <b>. More\n\nSecond"
    assert page_text.page_blocks("") == [] and page_text.text_at([], "/body") == ""


def test_quotes_in_tags_count_only_as_values():
    source = """<article><p data-x=don't title="a > b">One isn't lost.</p><p class = 'x>y' it's>Two</p><p a="1" b='2'>Three</p></article>"""
    assert page_text.text_at(page_text.page_blocks(source), None) == "One isn't lost.\n\nTwo\n\nThree"
    # A tag that never ends is read in one go, however many values it has.
    assert page_text.page_blocks("<p " + "a=\"b\" " * 5000) is not None


def test_wrappers_named_like_asides_keep_the_page():
    article = "<article><h1>Head</h1><p>Some longer text about the river.</p></article>"
    plain = "<div class=text><p>Some longer text about the river.</p></div><div class=sidebar><p>Aside</p></div>"
    for inner, expected in (article, "Head\n\nSome longer text about the river."), (plain, "Some longer text about the river."):
        for wrapper in "<div class='content has-sidebar'>{}</div>", "<form id=aspnetForm>{}<form>Search</form></form>":
            source = f"<body><nav>Menu</nav>{wrapper.format(inner)}<footer>(c)</footer></body>"
            assert page_text.text_at(page_text.page_blocks(source), None) == expected
    source = f"<body>{article}<div id=comments><article><p>{'I think so too. ' * 4}</p></article></div></body>"
    assert "think" not in page_text.text_at(page_text.page_blocks(source), None)


def test_headline_and_intro_outside_the_inner_container_are_kept():
    inner = f"<div class=entry><p>{'Long text about the river. ' * 40}</p></div>"
    for tag in "article", "div":
        source = f"<body><div><a href=x>More</a></div><{tag}><h1>Head</h1><p>Intro</p>{inner}<p>Closing</p></{tag}></body>"
        blocks = page_text.page_blocks(source)
        got = page_text.text_at(blocks, page_text.best_path(blocks)[0]).split("\n\n")
        assert [got[0], got[1], got[-1], len(got)] == ["Head", "Intro", "Closing", 4]


def test_language_held_out_accuracy(spark):
    samples = {"en": WORDS, "fr": "le la été rivière pierre marche sous matin lumière oiseaux chantent vieux toits ville".split()}
    rnd = random.Random(1)
    data = [(i, " ".join(rnd.choices(samples[lang], k=30)), lang) for i in range(60) for lang in [("en", "fr")[i % 2]]]
    rows = spark.createDataFrame(data, "doc_id long, text string, lang string")
    model = language.train_language_model(rows.filter("doc_id < 40"))
    got = language.identify_language(rows.filter("doc_id >= 40"), model).collect()
    assert all(r.lang_pred == ("en", "fr")[r.doc_id % 2] and 0.5 < r.score <= 1 for r in got)
    odd = spark.createDataFrame([(1, None), (2, "12 !?")], "doc_id long, text string")
    assert [tuple(r)[1:] for r in language.identify_language(odd, model).collect()] == [("und", 0.0)] * 2


def test_toxicity_held_out_accuracy(spark):
    # Made-up insults stand in for toxic wording.
    rnd = random.Random(2)
    text = lambda toxic: " ".join(rnd.choices(WORDS, k=60) + ["blorkface", "zugwort"] * toxic + rnd.choices(WORDS, k=20))
    model = toxicity.fit_toxicity([(text(i % 2), i % 2) for i in range(300)])
    data = [(i, text(i % 2)) for i in range(60)] + [(100, None), (102, "")]
    got = toxicity.score_toxicity(spark.createDataFrame(data, "doc_id long, text string"), model).collect()
    assert all(r.predicted == r.doc_id % 2 for r in got)
    assert toxicity.fit_toxicity([("only ordinary", 0)]) is None


def test_labelled_texts_are_a_bounded_sample_with_full_counts(spark):
    docs = spark.createDataFrame([(i, f"text {i // 2}") for i in range(40)] + [(50, "x" * 30), (51, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 6)) for i in range(40)] + [(50, 1), (51, 0), (60, None), (None, 1)], "doc_id long, toxic int")
    every, totals = toxicity.labelled_texts(docs, labels, longest=20)
    assert totals == (35, 7) and sorted(every) == sorted((f"text {i}", int(i < 3)) for i in range(20))
    some, totals = toxicity.labelled_texts(docs, labels, most=8, longest=20)
    assert totals == (35, 7) and len(some) <= 8 and set(some) < set(every)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert packing.pack_documents(none, default_tokenizer()).count() == 0
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert quality.judge_documents(none).count() == 0
    assert language.identify_language(none, language.train_language_model(none)).count() == 0
    assert toxicity.score_toxicity(none, None).count() == 0
    assert page_text.extract_main_text(pages).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks.find_leaks(none, items).count() == 0
