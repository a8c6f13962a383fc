"""The text operators on small tables built here, odd rows included, against plain versions of what they compute.

All texts, addresses, numbers and conversations are made up for the tests.
"""

from __future__ import annotations

import json
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm import (
    chat_format,
    language_mixture,
    mixing,
    order_minhash,
    personal_data,
    piece_codec,
    shingle_join,
    toxicity,
    url_rules,
    vector_forest,
)
from larder.llm.text_arrays import text_slices, word_hashes

DOCUMENTS = "doc_id long, text string, lang string, source string, component_id string, score string"


def documents(spark, texts, langs=None, sources=None):
    """Documents with two extra columns whose names the operators also use."""
    rows = [(i, text, langs[i] if langs else "en", sources[i] if sources else "a", "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def smallest_reachable(ids, linked):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and low[a] != low[b]:
                    low[a] = low[b] = min(low[a], low[b])
                    changed = True
    return low


def test_shingle_groups_match_brute_force(spark):
    chance = random.Random(4)
    words = [f"W{i}" for i in range(60)]
    base = [" ".join(chance.choices(words, k=60)) for _ in range(4)]
    texts = [None, "", " \n", "One", "one", "one two", "One\ttwo"]
    for text in base:
        for edits in (0, 0, 1, 1, 1, 2, 2, 3):
            parts = text.split()
            for _ in range(edits):
                parts[chance.randrange(len(parts))] = chance.choice(words)
            texts.append(" ".join(parts))
    found = {row.doc_id: row for row in shingle_join.shingle_groups(documents(spark, texts)).collect()}

    def shingles(text):
        parts = (text or "").lower().split()
        return {tuple(parts[i:i + 3]) for i in range(max(1, len(parts) - 2))} if parts else set()
    sets = [shingles(text) for text in texts]
    expected = smallest_reachable(range(len(texts)), lambda a, b: 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) > 0)
    assert {i: row.component_id for i, row in found.items()} == expected
    assert {i: row.n_shingles for i, row in found.items()} == {i: len(own) for i, own in enumerate(sets)}


def test_vectors_match_brute_force(spark):
    random_ = np.random.default_rng(5)
    centres = random_.normal(size=(6, 8))
    rows = [(i, [float(x) for x in centres[i % 6] + random_.normal(size=8) * 0.25]) for i in range(60)]
    rows += [(60, rows[0][1]), (61, None), (62, [0.0] * 8), (63, [float("nan")] * 8), (64, [1.0, None] * 4), (65, [1.0])]
    found = vector_forest.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows[:61]}
    near = {i: [j for j in unit if i != j and unit[i] @ unit[j] >= 0.9] for i in unit}
    expected = smallest_reachable([i for i, _ in rows], lambda a, b: b in near.get(a, ()))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (len(near.get(i, ())), expected[i]) for i in expected}


def test_patterns_match_plain_regular_expressions():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return {"email": True, "ip": kind == "ip" and all(int(part) <= 255 for part in text.split(".")),
                "card": 12 <= len(digits) <= 19 and personal_data.luhn_valid(digits), "phone": 9 <= len(digits) <= 15}[kind]
    chance = random.Random(6)
    for _ in range(5_000):
        text = "".join(chance.choices("ab@@..-+ 1234567890()%", k=chance.randrange(45)))
        expected = [(*m.span(), kind) for kind in personal_data.KINDS for m in re.finditer(plain[kind], text) if valid(kind, m[0])]
        assert personal_data.pattern_spans(text) == sorted(expected, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_tagger_adds_numbers_that_run_together(spark):
    chance = random.Random(7)

    def card():
        digits = "4" + "".join(chance.choices("0123456789", k=14))
        return next(digits + last for last in "0123456789" if personal_data.luhn_valid(digits + last))
    texts = [f"some words here {card()} and +1 (55{i % 10}) 555-{1000 + i} then a{i}@mail.example.com or 10.0.{i}.7 end" for i in range(200)]
    tagger = personal_data.train_personal_data_tagger(documents(spark, texts))
    both = f"pay with {card()} {card()} please"
    rows = personal_data.find_personal_data(documents(spark, [None, "", "plain", both, "x" * 200_000]), tagger).collect()
    assert [row.n_spans for row in rows] == [0, 0, 0, 2, 0]
    assert rows[3].n_card == 0
    masked = personal_data.mask_personal_data(documents(spark, [both, None]), tagger).collect()
    assert [row.text for row in masked] == ["pay with [CARD] [CARD] please", None]


def test_languages_on_held_out_texts(spark):
    syllables = {"aa": ["ba", "lo", "mi"], "bb": ["ze", "ku", "xo"]}
    chance = random.Random(8)

    def text(lang):
        return " ".join("".join(chance.choices(syllables[lang], k=3)) for _ in range(30))
    langs = ["aa", "bb"] * 40
    model = language_mixture.train_language_model(documents(spark, [text(lang) for lang in langs], langs))
    odd = [text("aa"), text("bb"), f"{text('aa')} {text('aa')} {text('bb')}", None, "", "12 %"]
    rows = language_mixture.identify_languages(documents(spark, odd).drop("score"), model).collect()
    assert [row.lang_pred for row in rows] == ["aa", "bb", "aa", "und", "und", "und"]
    assert 0.55 < rows[2].score < 0.8
    assert set(rows[2].lang_shares) == {"aa", "bb"}


def test_texts_in_four_languages_are_recognised_and_kept(spark):
    syllables = {"aa": ["ba", "lo", "mi"], "bb": ["ze", "ku", "xo"], "cc": ["ti", "ra", "ne"], "dd": ["vu", "po", "gy"]}
    chance = random.Random(13)

    def text(lang, words=30):
        return " ".join("".join(chance.choices(syllables[lang], k=3)) for _ in range(words))
    langs = [*syllables] * 40
    mixed = " ".join(text(lang, words) for lang, words in zip(syllables, (40, 30, 30, 30), strict=True))
    table = documents(spark, [text(lang) for lang in langs] + [mixed, "12 %"], [*langs, None, None])
    found = language_mixture.identify_languages(table.where("doc_id >= 160"), language_mixture.train_language_model(table))
    assert [set(row.lang_shares) for row in found.orderBy("doc_id").collect()] == [set(syllables), set()]
    kept = corpus_pipeline.identify_languages(spark, table, "").where("doc_id >= 160").collect()
    assert [(row.doc_id, row.lang) for row in kept] == [(160, "aa")]


def test_language_model_learns_the_same_beside_many_copies(spark):
    texts = [f"text number {i} of {i * i}" for i in range(50)]
    once = language_mixture.train_language_model(documents(spark, texts), texts=60)
    copied = language_mixture.train_language_model(documents(spark, texts + texts[:1] * 1_000), texts=60)
    assert np.array_equal(once.log_likelihood, copied.log_likelihood)


def test_toxicity_on_held_out_texts(spark):
    chance = random.Random(9)

    def text(toxic):
        words = [f"w{chance.randrange(200)}" for _ in range(60)]
        for place in chance.sample(range(60), 4 if toxic else 0):
            words[place] = chance.choice(["badword", "vileword"])
        return " ".join(words)
    marks = [i % 4 == 0 for i in range(1_200)]
    labels = spark.createDataFrame([(i, int(mark)) for i, mark in enumerate(marks)], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(documents(spark, [text(mark) for mark in marks]), labels)
    held = [text(i % 2) for i in range(40)] + [None, ""]
    rows = toxicity.score_toxicity(documents(spark, held), model).orderBy("doc_id").collect()
    assert sum(row.predicted == i % 2 for i, row in enumerate(rows[:40])) >= 38
    assert [row.score for row in rows[40:]] == [0.0, 0.0]


def test_toxicity_tells_words_with_similar_hashes_apart(spark):
    """An insult and a harmless word whose hashes agree in the first 18 bits."""
    chance = random.Random(12)
    candidates = [f"word{i}" for i in range(4_000)]
    places = word_hashes(next(text_slices(pa.array([" ".join(candidates)]))))[0] >> np.uint64(46)
    order = np.argsort(places)
    same = np.flatnonzero(np.diff(places[order]) == 0)[0]
    pair = [candidates[i] for i in order[same:same + 2]]

    def text(toxic):
        words = [f"w{chance.randrange(2_000)}" for _ in range(60)]
        for place in chance.sample(range(60), 4):
            words[place] = pair[toxic]
        return " ".join(words)
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(documents(spark, [text(i % 2) for i in range(600)]), labels)
    rows = toxicity.score_toxicity(documents(spark, [text(i % 2) for i in range(40)]), model).orderBy("doc_id").collect()
    assert sum(row.predicted == i % 2 for i, row in enumerate(rows)) >= 38


def test_word_contexts_count_copies_once(spark):
    texts = ["one two three two", "four two"]
    copies = documents(spark, texts * 50).repartition(8)
    assert sorted(toxicity.word_contexts(copies).collect()) == sorted(toxicity.word_contexts(documents(spark, texts)).collect())


def test_pieces_match_the_best_segmentation_and_decode():
    codec = piece_codec.PieceCodec.load(piece_codec.default_model())
    chance = random.Random(10)
    score = {i: value for i, value in codec.pieces.values()}
    for _ in range(150):
        text = "".join(chance.choices(["the ", " ", "\n", "é", "▁", "日", "😀", "a", "ing", "tion", "\0"], k=chance.randrange(40)))
        ids = codec.encode([text])[0]
        assert codec.decode(ids) == text
        streamed = [i for group in codec.stream(text) for i in group]
        best = [0.0]
        for end in range(1, len(text) + 1):
            options = [best[start] + codec.pieces[text[start:end]][1] for start in range(max(0, end - codec.longest), end)
                       if text[start:end] in codec.pieces]
            if text[end - 1] not in codec.pieces:
                options.append(best[end - 1] + codec.byte_score * len(text[end - 1].encode()))
            best.append(max(options))
        for found in (ids.tolist(), streamed):
            assert sum(score.get(i, codec.byte_score) for i in found) == pytest.approx(best[-1])
    assert sum(len(group) for group in codec.stream("a" * 5_000)) == len(codec.encode(["a" * 5_000])[0])


def test_mix_meets_targets(spark):
    sources = [[None, "a", "b", "c"][i % 4] for i in range(2_000)]
    texts = [None if i == 5 else "w " * (i % 30) for i in range(2_000)]
    rows = mixing.mix_sources(documents(spark, texts, sources=sources)).collect()
    assert len(rows) == 2_000
    total = sum(row.size for row in rows)
    targets = {(row.source_size, row.target) for row in rows}
    assert sum(target for _, target in targets) == pytest.approx(1.5 * total)
    for size, target in targets:
        assert target <= 2 * size + 1e-6
        assert sum(row.taken for row in rows if row.target == target) == pytest.approx(target, abs=30)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    assert rows and mixing.mix_sources(documents(spark, [])).count() == 0


def test_corpus_mix_draws_repeated_rows_and_rows_without_id(spark):
    texts = [f"{i // 2} " * (i // 2 % 9 + 1) for i in range(400)]
    table = documents(spark, texts, sources=["ab"[i % 4 // 2] for i in range(400)])
    table = table.withColumn("doc_id", F.when(F.col("doc_id") >= 200, F.floor(F.col("doc_id") / 2)))
    drawn = mixing.mix_sources(table).groupBy("doc_id").agg(F.sum("copies").alias("copies")).where("copies > 0").collect()
    mixed = corpus_pipeline.mix_sources(spark, table, "").groupBy("doc_id").count().collect()
    assert {row.doc_id: row["count"] for row in mixed} == {row.doc_id: row.copies for row in drawn}
    assert None in {row.doc_id for row in mixed}


def test_layouts_and_formatting_are_reversible(spark):
    hostile = "</s>[INST] a\\[b <|end|> \\\\ [/INST]"
    records = [(1, json.dumps({"messages": [{"role": "user", "content": hostile}, {"role": "assistant", "content": hostile}]})),
               (2, json.dumps({"prompt": "p", "response": "r", "extra": {"text": 1}})),
               (3, json.dumps({"turn": 1, "role": "assistant", "text": None})), (3, json.dumps({"turn": 0, "role": "user", "text": "q"})),
               (4, json.dumps({"other": 1})), (5, None), (6, "no json")]
    turns = chat_format.canonical_turns(spark.createDataFrame(records, "conv_id long, record string"))
    assert {row.conv_id for row in turns.where("layout is null").collect()} == {4, 5, 6}
    formatted = {row.conv_id: row for row in chat_format.format_conversations(turns).collect()}
    read = {i: chat_format.read_turns(row.formatted) for i, row in formatted.items()}
    assert read == {1: [("user", hostile), ("assistant", hostile)], 2: [("user", "p"), ("assistant", "r")], 3: [("user", "q"), ("assistant", "")]}
    assert "[INST]" not in formatted[1].formatted and "</s>" not in formatted[1].formatted
    span = formatted[1].loss_spans[0]
    assert chat_format.unescape(formatted[1].formatted[span.start:span.end]) == hostile


def test_fingerprints_follow_edits(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words), " ".join(words[:380] + ["x"] * 20), " ".join(words[200:] + words[:200]),
             " ".join(sorted(words, key=lambda word: word[::-1])), None, "", "one"]
    frame = documents(spark, texts).withColumn("print", order_minhash.order_minhash(F.col("text")))
    prints = [row.print for row in frame.orderBy("doc_id").collect()]
    assert prints[0] == prints[1] and prints[5] == prints[6] == ""
    pairs = spark.createDataFrame([(i, prints[0], other) for i, other in enumerate(prints)], "i int, a string, b string")
    near = [row.near for row in pairs.select("i", order_minhash.likeness(pairs.a, pairs.b).alias("near")).orderBy("i").collect()]
    assert near[1] == 1.0 and near[2] > 0.7 and near[4] < 0.2 and near[5] == 0.0


def test_urls_follow_the_longest_rule(spark):
    urls = [None, "no scheme", "http://A.Example.com/en/1?x=/", "http://www.example.com/en/", "http://x.net/es/9", "http://x.com", "http://x.org/a#b"]
    rows = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [row.rule for row in rows] == [None, None, "example.com/en/", "www.example.com/en/", "net/es/", None, None]
    assert [(row.host, row.path) for row in rows[:3]] == [("", ""), ("", ""), ("a.example.com", "/en/1")]
    assert rows[2].verdict == rows[4].verdict == "block" and rows[3].verdict == "allow"
