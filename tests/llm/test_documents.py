"""Operators on documents against plain Python versions, on small texts made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

import corpus_pipeline
from martlet.llm import (
    decontamination,
    jaccard_join,
    language_model,
    lexicon,
    personal_data,
    quality_classifier,
    quality_rules,
    sentence_pieces,
    sharding,
    token_counts,
    token_files,
)
from martlet.llm.arrays import IdMemo, Places, Texts, in_order, mixed, words
from martlet.llm.boosting import fit
from martlet.llm.components import connected_components

ODD = [None, "", " ", "\n\n", "a", "  two  words\t", "é ñ x 日本 \U0001f600", "x" * 5000, "same text here\nsame text here\n", "▁a"]
SPACES = "[^\x20\x09-\x0d]+"


def _prose(seed: int, size: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["ka", "lo", "mi", "ten", "sur", "a"], k=draw.randint(1, 4))) for _ in range(size))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = [_prose(k, 30 + 7 * k) for k in range(20)]
    near = [" ".join(word if k != 40 else "changed" for k, word in enumerate(text.split())) for text in base[8:]]
    return [*ODD, *base, *near, base[3], base[3], base[4] + "\n" + base[4]]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with their positions as ids, and columns whose names the operators use themselves."""
    rows = [(k, text, 1.0, "x", k) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, word string, block long").repartition(3)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.where("false")


@pytest.fixture(scope="module")
def pieces():
    return sentence_pieces.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def _by_id(frame) -> dict:
    return {row.doc_id: row for row in frame.collect()}


def test_counting_rules_equal_plain_counts(documents, texts, spark):
    trusted = spark.createDataFrame([(k,) for k in range(12, 20)], "doc_id long")
    found = _by_id(quality_rules.judge(documents, trusted))
    for k, text in enumerate(texts):
        words, lines = re.findall(SPACES, text or ""), [x for x in (text or "").split("\n") if re.search(SPACES, x)]
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {i + j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(8)}
        row = found[k]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)), text
        assert row.kept == (not row.base_failed and row.score >= quality_rules.MIN_SCORE)
    kept = quality_rules.kept_documents(documents, trusted)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {k for k, r in found.items() if r.kept}


def test_likelihood_ratio_separates_junk(spark):
    good = [(k, _prose(k, 400)) for k in range(200)]
    junk = [(500 + k, " ".join(f"{w.upper()}!!%%" for w in _prose(k, 100).split())) for k in range(30)]
    trusted = spark.createDataFrame([(k,) for k in range(150)], "doc_id long")
    found = _by_id(quality_rules.judge(spark.createDataFrame(good + junk, "doc_id long, text string"), trusted))
    assert {k for k, row in found.items() if row.kept} == {k for k, _ in good}


def test_forest_expression_equals_arrays_and_learns(spark):
    draw = np.random.default_rng(1)
    rows = draw.random((2000, 3))
    labels = (rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.3)
    forest = fit(rows[:1500], labels[:1500], trees=20, depth=3)
    chance = forest.probability(rows[1500:])
    assert ((chance > 0.5) == labels[1500:]).mean() > 0.95
    frame = spark.createDataFrame(rows[1500:1520].tolist(), "a double, b double, c double")
    got = [row[0] for row in frame.select(forest.probability_column([F.col(x) for x in "abc"])).collect()]
    assert np.allclose(got, chance[:20])
    assert np.allclose(fit(rows[:5], np.ones(5)).probability(rows[:2]), 5.5 / 6)


def test_forest_of_counted_rows_equals_repeated_rows():
    draw = np.random.default_rng(4)
    rows, times = draw.integers(0, 90, (300, 3)), draw.integers(1, 9, 300)
    labels = (rows[:, 0] > 40) ^ (rows[:, 1] > 70)
    counted, repeated = fit(rows, labels, trees=8, times=times), fit(rows.repeat(times, 0), labels.repeat(times), trees=8)
    assert (counted.feature == repeated.feature).all() and (counted.split == repeated.split).all()
    assert np.allclose(counted.probability(rows), repeated.probability(rows))


def test_classifier_on_held_out_texts(spark):
    rows = [(k, _prose(k, 50) if k % 2 else " | ".join(_prose(k, 50).split()), k % 2) for k in range(200)]
    frame = spark.createDataFrame([*rows, (None, None, None), (201, "", None)], "doc_id long, text string, label int")
    forest = quality_classifier.fit_classifier(frame.select("doc_id", "text"), frame.where("doc_id < 120").select("doc_id", "label"))
    found = quality_classifier.score(frame, forest).collect()
    assert len(found) == 202 and all(0 <= row.score <= 1 for row in found)
    assert all(row.predicted == row.doc_id % 2 for row in found if row.doc_id is not None and 120 <= row.doc_id < 200)


def test_token_files_round_trip(documents, texts, spark, scratch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(documents, f"{scratch}/tokens", file)
    found, tokenizer, start = _by_id(token_files.read_tokens(spark, f"{scratch}/tokens")), Tokenizer.from_file(file), 0
    sums = _by_id(token_files.with_checksum(token_files.read_tokens(spark, f"{scratch}/tokens")))
    for k, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (found[k].ids, found[k].start, found[k].n_tokens) == (ids, start, len(ids))
        assert sums[k].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_of_odd_words(spark, scratch):
    # Words made up to look like control tokens, and with the character that separates words while they are encoded.
    texts = ["ten, ten. ten it's, don't! Ten's.", "<|endoftext|>, x<|endoftext|>. <|endoftext|", "a\u0001b \u0001 ten", "é, e\u0301, Ａ. ...a, a,,", ", . a"]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), f"{scratch}/odd", file)
    found, tokenizer = _by_id(token_files.read_tokens(spark, f"{scratch}/odd")), Tokenizer.from_file(file)
    assert [found[k].ids for k in range(len(texts))] == [tokenizer.encode(text, add_special_tokens=False).ids + [1] for text in texts]


def test_a_word_is_encoded_once_whatever_mark_closes_it():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        _, parts_closing = token_files._word_ids(file.read())
    content = np.frombuffer(b"ten, ten. ten ten! a.", np.uint8)
    found = token_files.without_closing(words(Texts(content, np.array([0, len(content)]))))
    assert parts_closing and len(set(found.hashes().tolist())) == 5 and found.per_text().tolist() == [9]


def test_word_memo_with_few_places():
    def lengths(data, start, end):
        return end - start, np.concatenate([data[a:b] for a, b in zip(start, end)]).astype(np.int32)

    memo, draw = IdMemo(lengths, bits=3, limit=200), random.Random(4)
    for _ in range(30):
        text = " ".join(str(draw.randint(1, 40)) for _ in range(50)).encode()
        found = words(Texts(np.frombuffer(text, np.uint8), np.array([0, len(text)])))
        size, ids = memo.look_up(found.texts.data, found.start, found.end, found.hashes())
        assert size.tolist() == [len(word) for word in text.split()] and bytes(ids.tolist()) == text.replace(b" ", b"")


def test_pieces_equal_the_library_and_decode_to_the_text(documents, texts, pieces):
    scores = {i: score for _, i, score in pieces.rows}
    model = sentencepiece.SentencePieceProcessor(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    lowest = min(scores.values())
    library = Tokenizer(models.Unigram([(model.id_to_piece(i), scores.get(i, lowest)) for i in range(len(model))], 0, True))
    encoded = sentence_pieces.encode(documents, pieces)
    found, counts = _by_id(sentence_pieces.decode(encoded, pieces)), _by_id(token_counts.count_tokens(documents, pieces))
    for k, text in enumerate(texts):
        assert found[k].text == (text or "") and counts[k].n_tokens == len(found[k].ids)
        if text and "▁" not in text:
            assert found[k].ids == library.encode("▁" + text.replace(" ", "▁"), add_special_tokens=False).ids


def test_pieces_of_very_long_words(spark, pieces):
    texts = ["ab" * 10_000, "=" * 6_001, "日本語の文" * 2_000, "the" * 700 + "é\u0001" * 300]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = _by_id(sentence_pieces.decode(sentence_pieces.encode(frame, pieces), pieces))
    counts = _by_id(token_counts.count_tokens(frame, pieces))
    assert [found[k].text for k in range(len(texts))] == texts
    assert [len(found[k].ids) for k in range(len(texts))] == [counts[k].n_tokens for k in range(len(texts))]


def test_pieces_are_found_without_moving_texts_or_words(documents, pieces, capsys):
    sentence_pieces.decode(sentence_pieces.encode(documents.coalesce(1), pieces), pieces).explain()
    encoded = capsys.readouterr().out.partition("MapInArrow")
    assert encoded[1] and "Exchange" not in encoded[0] and encoded[2].count("Exchange") <= 1


def test_pieces_take_one_python_worker_per_task(documents, pieces, capsys):
    sentence_pieces.decode(sentence_pieces.encode(documents, pieces), pieces).explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan


def test_decoding_ids_that_are_no_whole_text(spark, pieces):
    # Ids made up for the test: parts of characters, unknown ids and nulls.
    parts = [b" \xe6\x97", b" a\xe6\x97\xa5\xff\xe6b", b" \xf0\x9f\x98 \xc0\x80", b" \x00,", b""]
    rows = [(k, [pieces.first_byte + byte for byte in part]) for k, part in enumerate(parts)]
    rows += [(10, None), (11, [None, pieces.first_byte + 32, -1, 10**9, pieces.first_byte + 65])]
    found = _by_id(sentence_pieces.decode(spark.createDataFrame(rows, "doc_id long, ids array<int>"), pieces))
    assert [found[k].text for k in range(len(parts))] == [part[1:].decode(errors="replace") for part in parts]
    assert found[10].text is None and found[11].text == "A"


def test_word_memory_is_not_copied_to_grow():
    memo = IdMemo(lambda data, start, end: (end - start, np.arange((end - start).sum(), dtype=np.int32)), 10, 1 << 18)
    kept = memo.ids
    for k in range(8):
        memo.look_up(np.zeros(1 << 16, np.uint8), np.array([0]), np.array([1 << 16]), np.array([k + 1 << 54], np.uint64))
    assert memo.ids is kept


def test_pieces_of_long_words_in_small_parts(pieces, monkeypatch):
    content = np.frombuffer(("the theory of=日本語é" * 50).encode(), np.uint8)
    lattice, span = sentence_pieces.Lattice(pieces), (np.array([0]), np.array([len(content)]))
    whole = lattice.best(content, *span)
    monkeypatch.setattr(sentence_pieces, "PART", 7)
    parts = lattice.best(content, *span)
    assert whole[0].tolist() == parts[0].tolist() == [len(whole[1])] and whole[1].tolist() == parts[1].tolist()


def test_personal_data(spark):
    # Addresses and numbers made up for the test.
    rows = [(1, None), (2, ""), (3, "é a@b.co, 1.2.3.4 and 999.1.1.1"), (4, "4111 1111 1111 1111 x 4111 1111 1111 1112"),
            (5, "+1 (555) 010-9999 now"), (6, "7" * 3000), (7, "no data in 2019-2021")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r.doc_id: r.spans for r in found.select("doc_id", personal_data.listed("base_spans").alias("spans")).collect()}
    assert spans == {1: "", 2: "", 3: "email:2:8,ip:10:17", 4: "card:0:19", 5: "phone:0:17", 6: "", 7: ""}
    redacted = {r.doc_id: r.text for r in personal_data.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert redacted[1] is None and redacted[3] == "é [EMAIL], [IP] and 999.1.1.1" and redacted[5] == "[PHONE] now"


def test_personal_data_that_no_strict_pattern_knows(spark):
    # Numbers, addresses and the secret are made up for the test.
    draw = random.Random(2)
    rows = [(k, f"{_prose(k, 5)} +1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)} and "
                f"{draw.randint(11, 250)}.{draw.randint(11, 250)}.{draw.randint(11, 250)}.{draw.randint(11, 250)} {_prose(k, 3)}", "s", 1)
            for k in range(300)]
    rows += [(900, "Call (555) 123-4567 or 555-765-4321.", "s", 1), (901, "From 2019-2021, since 2021-01-05, order 123456789", "s", 1),
             (902, 'token = "0123456789abcdef0123"', "s", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, spans string, base_spans int")
    found = _by_id(personal_data.find_personal_data(table.select("doc_id", "text")).select("doc_id", personal_data.listed("spans").alias("spans")))
    assert found[900].spans == "phone:5:19,phone:23:35" and found[901].spans == "" and found[902].spans == "secret:0:29"
    redacted = personal_data.redact(table)
    assert redacted.columns == table.columns
    assert _by_id(redacted)[900] == (900, "Call [PHONE] or [PHONE].", "s", 1)


@pytest.mark.parametrize("stage", [False, True])
def test_personal_data_is_learnt_from_every_known_number(spark, monkeypatch, stage):
    # Addresses and phone numbers made up for the test, 140 and 10 in each of 200 texts.
    text = F.concat_ws(" and ", F.transform(F.sequence(F.lit(1), F.lit(150)), lambda k: F.when(
        k > 140, F.format_string("+1 %s %s", k, F.col("doc_id") + 1000)).otherwise(F.format_string("10.%s.%s.77", k, F.col("doc_id")))))
    learnt = []

    def counted(rows, labels, **options):
        learnt.append(options.get("times", np.ones(len(rows))))
        return fit(rows, labels, **options)

    monkeypatch.setattr(personal_data, "fit", counted)
    table = spark.range(200).withColumnRenamed("id", "doc_id").select("doc_id", text.alias("text"))
    if stage:
        clean = corpus_pipeline.redact_personal_data(spark, table, "").agg(F.min("text"), F.max("text")).first()
        assert all(text.count("[IP]") == 140 and text.count("[PHONE]") == 10 for text in clean)
    else:
        assert personal_data.fit_judge(table)[1] < 1
    assert 0.78 * 30_000 < learnt[0].sum() < 0.82 * 30_000


def test_every_known_number_counts_for_the_judge_and_its_threshold(spark, monkeypatch):
    # Addresses and phone numbers made up for the test.
    learnt = []

    def counted(rows, labels, **options):
        learnt.append(int(options["times"].sum()))
        return fit(rows, labels, **options)

    monkeypatch.setattr(personal_data, "fit", counted)
    rows = [(f"+1 555 {1000 + k} and 10.{100 + k % 150}.7.77",) for k in range(250)]
    assert personal_data.fit_judge(spark.createDataFrame(rows, "text string"))[1] < 1
    assert learnt[-1] == 500 and sum(500 - count for count in learnt[:-1]) == 500


def test_components(spark):
    links = [(k, k + 1) for k in range(1, 30)] + [(50, 40), (60, 40), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 1 for k in range(1, 31)} | {40: 40, 50: 40, 60: 40}


def test_near_duplicates_equal_all_pairs(documents, texts):
    sets = []
    for text in texts:
        words = [w.lower() for w in re.findall(SPACES, text or "")]
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    parent = list(range(len(sets)))
    for b, right in enumerate(sets):
        for a, left in enumerate(sets[:b]):
            if left and right and 100 * len(left & right) >= 75 * len(left | right):
                low, high = sorted((parent[a], parent[b]))
                parent = [low if p == high else p for p in parent]
    found = _by_id(jaccard_join.near_duplicates(documents))
    assert [(found[k].n_shingles, found[k].component_id) for k in range(len(sets))] == [(len(s), p) for s, p in zip(sets, parent)]


def test_near_duplicates_that_meet_only_in_crowded_entries(spark):
    """Each text links with the common beginning alone (3 of 4 shingles), which isn't the smallest document."""
    start = "one two three four five six seven"
    rows = [(k, start if k == 150 else f"{start} end{k}") for k in range(300)]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 300 and {row.component_id for row in found} == {0}


def test_leaks_with_and_without_edits(spark):
    items = [(k, _prose(1000 + k, 40)) for k in range(20)] + [(90, None), (91, " ")]
    draw, rows = random.Random(5), [(500, None), (501, ""), (502, _prose(3, 300))]
    for k, text in items[:20]:
        letters = list(text)
        for _ in range(k % 2 * len(letters) // 25):
            letters[draw.randrange(len(letters))] = "q"
        rows.append((k, f"{_prose(k, 50)} {''.join(letters).upper()} {_prose(k + 50, 9)}"))
    found = decontamination.leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id long, text string")).collect()
    assert all(row.doc_id == row.item_id for row in found)
    assert {row.doc_id for row in found if row.edits == 0} == set(range(0, 20, 2)) and len(found) >= 19


def test_shards_are_even_and_keep_groups(spark):
    nodes = spark.range(1000).select(F.col("id").alias("node"), F.array(F.when(F.col("id") < 300, 0).otherwise(
        F.floor(F.col("id") / 4))).alias("keys"), F.lit("x").alias("payload"))
    rows = sharding.balanced_shards(nodes, 7).collect()
    slots = {shard: sorted(r.slot for r in rows if r.shard == shard) for shard in range(7)}
    assert all(found == list(range(len(found))) and len(found) in (142, 143) for found in slots.values())
    groups = {}
    for row in rows:
        groups.setdefault(row["keys"][0], set()).add(row.shard)
    assert sum(len(shards) > 1 for shards in groups.values()) < 40
    assert sharding.balanced_shards(nodes.limit(0), 7).count() == 0


def test_language_model_counts_and_order(documents, texts):
    learn = F.col("doc_id") % 3 != 0
    found = _by_id(language_model.score(documents.withColumn("learn", learn)))
    words = [[w.lower() for w in re.findall(SPACES, text or "")] + [None] for text in texts]
    counts = Counter(w for k, some in enumerate(words) if k % 3 for w in some)
    total, distinct = sum(counts.values()), len(counts)
    for k, some in enumerate(words):
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in some)
        assert (found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (len(some), sum(counts[w] > 0 for w in some), total)
        assert abs(found[k].base_score - base) < 1e-6 and found[k].score < 0
    assert found[15].score / len(words[15]) > found[7].score  # familiar words against 5,000 times one letter


def test_language_model_reads_across_words_and_beats_word_counts(spark):
    draw, rows = random.Random(3), []
    words = {topic: ["".join(draw.choices(letters, k=draw.randint(3, 8))) for _ in range(400)]
             for topic, letters in {"a": "abcdegh", "b": "lmnoprs"}.items()}
    for k in range(400):
        topic = "ab"[k % 2]
        rows.append((k, " ".join(draw.choices(words[topic], range(400, 0, -1), k=60)), topic, k % 5 != 0))
    line = " ".join(words["a"][:20])
    shuffled = " ".join(draw.sample(line.split() * 5, 100))
    rows += [(900, " ".join([line] * 5), None, False), (901, shuffled, None, False), (902, None, "a", None)]
    found = _by_id(language_model.score(spark.createDataFrame(rows, "doc_id long, text string, topic string, learn boolean")))
    held_out = [row for k, row in found.items() if k < 400 and k % 5 == 0]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    assert found[900].score > 0.5 * found[901].score and abs(found[900].base_score - found[901].base_score) < 1e-6


def test_known_words_are_mixed_of_several_predictions(spark):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdegh", k=draw.randint(4, 9))) for _ in range(400)]
    rows = [(k, " ".join(draw.sample(words, 100)), True) for k in range(100)]
    rows += [(900, " ".join(draw.choices(words[:10], k=300)), False)]
    found = _by_id(language_model.score(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")))
    # Ten known words in any order: their counts alone don't tell that the text keeps to them.
    assert found[900].n_known == 301 and found[900].score > 0.7 * found[900].base_score


def test_mixed_words_equal_a_plain_reading():
    draw = np.random.default_rng(8)
    row = np.repeat([3, 4, 9], [150, 1, 70])
    chances = np.log10(draw.random((len(row), 3)))
    chances[::4, 2], chances[5] = -np.inf, [-900, -901, -np.inf]
    expected = []
    for text in (3, 4, 9):
        earned = later = language_model.FIRST_SHARES
        for place, each in enumerate(chances[row == text]):
            earned = later if place % language_model.TURN == 0 else earned
            parts = earned / earned.sum() * 10 ** (each - each.max())
            expected.append(each.max() + math.log10(parts.sum()))
            later = later + parts / parts.sum()
    assert np.allclose(language_model.mixed_words(chances, row), expected)


def test_guesses_equal_a_plain_reading():
    draw = random.Random(9)
    texts = [draw.choices(range(5), k=draw.randint(1, 40)) for _ in range(30)]
    code = mixed(np.array([word + 7 for text in texts for word in text], np.uint64))
    row = np.repeat(np.arange(30), [len(text) for text in texts])
    at, right, chance = language_model.guesses(code, row)
    expected = []
    for k, text in enumerate(texts):
        after: dict = {}
        for i, word in enumerate(text):
            before = tuple([None, None, *text][i:i + 2])
            guess = after.get(before, after.get(before[1:]))
            if guess is not None:
                expected.append((int(np.searchsorted(row, k)) + i, guess == word))
            after[before] = after[before[1:]] = word
    assert list(zip(at.tolist(), right.tolist())) == expected and ((chance > 0) & (chance < 1)).all()


def test_words_that_begin_alike_share_the_work_of_spelling():
    some = ["water", "waters", "wa", "heat", "water", "é" * 9]
    (first, count, letters), = language_model.Letters.of(pa.array(some))
    spelt = [f"{word} ".encode() for word in some]
    assert (first, count) == (0, 6)
    assert len(letters.byte) == len({word[:k] for word in spelt for k in range(1, len(word) + 1)})
    assert letters.byte[letters.which].tobytes() == b"".join(spelt)

    def counted(words, uses):
        counts = np.zeros((2, language_model._OFFSETS[-1]), np.float32)
        for part in language_model._count(iter([pa.RecordBatch.from_pydict({"word": words, "uses": uses})])):
            counts[:, part.column("slot").to_numpy()] = [part.column("zeros"), part.column("ones")]
        return counts

    together = counted(some, [1, 2, 1, 3, 1, 1])
    assert (together == sum(counted([word], [uses]) for word, uses in zip(some, [1, 2, 1, 3, 1, 1]))).all()
    model = language_model.Model(together)
    model.learn(pa.array(some), np.ones(6, np.int64))
    assert np.allclose(model.log10(pa.array(some)), [model.log10(pa.array([word]))[0] for word in some])
    zero, one = np.split(model.without[0], 2)
    assert np.allclose(one, np.log((np.maximum(together[1] - 1.0, 0) + 0.05) / (together[0] + 0.05)))
    assert np.allclose(zero, np.log((together[1] + 0.05) / (np.maximum(together[0] - 1.0, 0) + 0.05)))


def test_hashes_are_ordered_and_found():
    draw = np.random.default_rng(4)
    spread = mixed(draw.integers(0, 300, 2000).astype(np.uint64))
    # Keys that only differ in their last bits, and no keys.
    for keys in (spread, spread >> np.uint64(56), spread[:0]):
        assert (in_order(keys) == np.argsort(keys, kind="stable")).all()
    known = np.unique(spread)
    assert (known[Places(known).of(spread)] == spread).all() and len(Places(known[:0]).of(spread[:0])) == 0


def test_distinct_words_keep_the_topic_of_their_first_use_that_counts():
    draw = random.Random(5)
    texts = [" ".join(draw.choices("abcdefgh", k=draw.randint(0, 9))) for _ in range(60)]
    blocks, learn = draw.choices(range(3), k=60), draw.choices([-1, -1, 4, 7], k=60)
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array(blocks, pa.int32()), pa.array(learn, pa.int32())], ["text", "block", "learn"])
    expected: dict = {}
    for text, block, topic in zip(texts, blocks, learn):
        for word in text.split():
            uses, about = expected.get((block, word), (0, -1))
            expected[block, word] = uses + (topic >= 0), about if about >= 0 else topic
    found = [row for part in lexicon._distinct(language_model._split, iter([batch])) for row in part.to_pylist()]
    assert {(row["block"], row["word"]): (row["uses"], row["topic"]) for row in found} == expected and len(found) == len(expected)


def test_empty_tables(empty, pieces, spark, scratch):
    ids = spark.createDataFrame([], "doc_id long")
    items = spark.createDataFrame([], "item_id long, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(empty, f"{scratch}/none", file)
    for frame in (quality_rules.judge(empty, ids), sentence_pieces.encode(empty, pieces), token_counts.count_tokens(empty, pieces),
                  personal_data.redact(empty), jaccard_join.near_duplicates(empty), decontamination.leaks(empty, items),
                  language_model.score(empty.withColumn("learn", F.lit(True))), token_files.read_tokens(spark, f"{scratch}/none")):
        assert frame.count() == 0
