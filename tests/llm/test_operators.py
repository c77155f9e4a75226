"""Every operator against a plain version, on small made-up rows with nulls, copies and odd texts."""

import collections
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stackline.llm import language, language_model, licenses, mixing, near_text, near_vectors, packing, personal_data, quality, toxicity
from stackline.sources.tables import read_table

SPACE = r"[^\x20\x09-\x0D]+"
# Made-up text; the second half of the columns only clashes with names that the operators use.
COLUMNS = "doc_id long, text string, source string, lang string, id long, size string, row string, block string, n_words int"


def frame(spark, texts, sources=("b", "a", None)):
    rows = [(i, t, s, None, 0, "x", "x", "x", 1) for (i, t), s in zip(texts, itertools.cycle(sources), strict=False)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["alpha", "Beta", "gamma,", "délta", "x", "the", "of", "#9", "stone", "river"]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    made += [t + " changed" for t in made[:20]] + made[:10]
    made += [None, "", " \n\t", "one", "One", "a b c d", "line one\nline one\n\nline one ", "é" * 300, "x y z \x1c w", "word " * 30_000]
    return list(enumerate(made))


def shingles(text):
    words = [w.lower() if w.isascii() else "".join(c.lower() if c.isascii() else c for c in w) for w in re.findall(SPACE, text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("percent", [80, 85])
def test_near_texts_equal_all_pairs(spark, texts, percent):
    sets = {i: shingles(t) for i, t in texts}
    top = {i: i for i in sets}
    for _ in range(3):
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                top[a] = top[b] = min(top[a], top[b])
    found = near_text.near_duplicates(frame(spark, texts), near_text.Similarity(percent=percent, tile_texts=8)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), top[i]) for i, s in sets.items()}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_one_of_each_group_stays(spark, texts):
    docs = frame(spark, texts)
    kept = near_text.keep_one_of_each(docs.union(docs))
    assert kept.columns == docs.columns
    groups = near_text.near_duplicates(docs).where("kept")
    assert sorted(r[0] for r in kept.select("doc_id").collect()) == sorted(r[0] for r in groups.select("doc_id").collect())


def test_quality_counts(spark, texts):
    for r in quality.quality_measures(frame(spark, texts)).collect():
        text = dict(texts)[r["doc_id"]] or ""
        words = re.findall(SPACE, text)
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = collections.Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(SPACE, x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert (r["n_symbols"], r["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_compression_rejects_noise_and_keeps_prose(spark, data_root):
    rng = random.Random(5)
    noise = " ".join("".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=60)) for _ in range(60))
    prose = spark.read.parquet(os.path.join(data_root, "sf0.001", "verse_lines.parquet")).limit(80).toPandas()["value"]
    docs = frame(spark, [(1, noise), (2, "\n".join(dict.fromkeys(prose)))])
    assert [r["doc_id"] for r in quality.keep_prose(docs).collect()] == [2]


def test_short_noise_is_dropped_and_short_prose_stays(spark):
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    rng = random.Random(8)
    sizes = [120, 150, 199, 299, 300, 499, 600, 999, 1_000, 1_900]
    # Made-up noise, in words of eight letters.
    noise = [" ".join("".join(rng.choices(letters, k=8)) for _ in range(n // 9 + 1))[:n] for n in sizes]
    prose = [
        "All human beings are born free and equal in dignity and rights. They are endowed with reason and conscience and should act towards one another in a spirit of brotherhood.",
        "Alle Menschen sind frei und gleich an Würde und Rechten geboren. Sie sind mit Vernunft und Gewissen begabt und sollen einander im Geist der Brüderlichkeit begegnen.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и должны поступать в отношении друг друга в духе братства.",
        "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα. Είναι προικισμένοι με λογική και συνείδηση, και οφείλουν να συμπεριφέρονται μεταξύ τους με πνεύμα αδελφοσύνης.",
        "يولد جميع الناس أحرارا متساوين في الكرامة والحقوق. وقد وهبوا عقلا وضميرا وعليهم أن يعامل بعضهم بعضا بروح الإخاء.",
        "सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतन्त्रता और समानता प्राप्त है। उन्हें बुद्धि और अन्तरात्मा की देन प्राप्त है और परस्पर उन्हें भाईचारे के भाव से बर्ताव करना चाहिए।",
        "모든 인간은 태어날 때부터 자유로우며 그 존엄과 권리에 있어 동등하다. 인간은 천부적으로 이성과 양심을 부여받았으며 서로 형제애의 정신으로 행동하여야 한다.",
    ]
    docs = frame(spark, list(enumerate(noise + prose)))
    assert sorted(r["doc_id"] for r in quality.keep_prose(docs).collect()) == list(range(len(noise), len(noise + prose)))


def test_exact_spans_equal_plain_patterns():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choices("1234.. @@ab-+()_5", k=rng.randint(0, 40)))
        plain = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        plain += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            if 16 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0:
                plain.append(("card", *m.span()))
        plain += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
        assert personal_data.exact_spans(text) == plain


def test_numbers_of_any_length_are_no_address():
    assert personal_data.exact_spans("0" * 5_000 + "1.2.3.4") == [("ip", 0, 5_007)]
    assert [k for k, *_ in personal_data.exact_spans("9" * 5_000 + ".2.3.4")] == []


def test_only_letters_make_a_language(spark):
    learned = language.learn_languages(frame(spark, [(1, "the river and the stone")]).withColumn("lang", F.lit("en")))
    odd = ["\U0001f600 \U0001f680", "° ± ²", "٣٤٥", "１２３", "。、", "", None, "12 \u0301", "ℂ", "ⁿ", "ж"]
    got = [r["lang_pred"] for r in language.identify(frame(spark, list(enumerate(odd))), learned, F.col("doc_id")).orderBy("doc_id").collect()]
    assert got == ["und"] * 8 + ["en"] * 3


def test_personal_data_is_masked(spark):
    # Invented addresses and keys.
    made = [(i, f"mail joe{i}@example.com or use password=a8f3{i:02}b7c9d1e2f4a6 in version 2024 today") for i in range(50)] + [(98, None), (99, "nothing here")]
    docs = frame(spark, made)
    masked = {r["doc_id"]: r["text"] for r in personal_data.redact(docs, personal_data.learn_spans(docs)).collect()}
    assert masked[7] == "mail <email> or use password=<secret> in version 2024 today"
    assert (masked[98], masked[99]) == (None, "nothing here")


def test_grouped_accounts_and_plain_passwords_are_masked(spark):
    # Invented keys and passwords, and account numbers from the format's public examples.
    made = [(i, f"use password=a8f3{i:02}b7c9d1e2f4a6 in version 2024 today") for i in range(50)]
    made += [
        (90, "pay to DE89 3704 0044 0532 0130 00 today"), (91, "BE68 5390 0754 7034 THE END"), (92, "pay to DE89370400440532013000."),
        (93, "my password=correcthorsebattery now"), (94, "License: Creative Commons"),
    ]
    docs = frame(spark, made)
    masked = {r["doc_id"]: r["text"] for r in personal_data.redact(docs, personal_data.learn_spans(docs)).collect()}
    assert [masked[i] for i in range(90, 95)] == [
        "pay to <secret> today", "<secret> THE END", "pay to <secret>.", "my password=<secret> now", "License: Creative Commons",
    ]


def test_mix_meets_its_targets(spark, texts):
    docs = frame(spark, texts)
    rows = mixing.mix_sources(docs).select("row.*", F_size(), "source_size", "target", "copies").collect()
    assert len(rows) == len(texts)
    sizes = collections.Counter()
    for r in rows:
        assert r["words"] == len(re.findall(SPACE, r["text"] or "")) and 0 <= r["copies"] <= 2
        sizes[r["source"]] += r["words"]
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights, targets, open_ = dict(zip(order, (5, 2, 1), strict=True)), {}, set(order)
    left = 1.5 * sum(sizes.values())
    while open_:
        level = left / sum(weights[s] for s in open_)
        over = {s for s in open_ if level * weights[s] > 2 * sizes[s]}
        targets |= {s: 2 * sizes[s] if s in over else level * weights[s] for s in over or open_}
        left -= sum(2 * sizes[s] for s in over)
        open_ = open_ - over if over else set()
    for s in order:
        taken = sum(r["copies"] * r["words"] for r in rows if r["source"] == s)
        assert all(math.isclose(r["target"], targets[s]) for r in rows if r["source"] == s)
        assert abs(taken - targets[s]) <= max(20, 0.02 * targets[s]) or s == rows_with_giant(rows)


def F_size():
    from pyspark.sql import functions as F

    return F.col("size").alias("words")


def rows_with_giant(rows):
    """The source of the one text of 30,000 words, which can only be taken whole."""
    return max(rows, key=lambda r: r["words"])["source"]


def fewest(items, capacity):
    items, best = sorted(items, reverse=True), [len(items)]

    def place(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(items):
            best[0] = len(rooms)
            return
        for k in range(len(rooms)):
            if rooms[k] + items[i] <= capacity:
                place(i + 1, [*rooms[:k], rooms[k] + items[i], *rooms[k + 1 :]])
        place(i + 1, [*rooms, items[i]])

    place(0, [])
    return best[0]


def test_dominance_never_costs_a_sequence():
    rng = np.random.default_rng(0)
    for _ in range(300):
        capacity = int(rng.integers(5, 30))
        counts = np.bincount(rng.integers(1, capacity + 1, int(rng.integers(1, 8))), minlength=capacity + 1)
        items, rest = np.repeat(np.arange(capacity + 1), counts).tolist(), counts.copy()
        fixed = sum(times for _, times in packing.reduce_by_dominance(rest))
        left = np.repeat(np.arange(capacity + 1), rest).tolist()
        assert fixed + (fewest(left, capacity) if left else 0) == fewest(items, capacity)


def test_packed_sequences_hold_all_tokens(spark, texts):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode
    rows = packing.pack_documents(frame(spark, texts), capacity=64, keep_ids=True).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        assert r["length"] == len(r["ids"]) and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        by_doc[r["doc_id"]].append((r["piece"], r["start"], r["ids"]))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts:
        pieces = sorted(by_doc[i])
        assert [x for _, _, ids in pieces for x in ids] == [*encode(text or "", add_special_tokens=False).ids, 0]
        assert [s for _, s, _ in pieces] == [64 * k for k in range(len(pieces))]
    for places in by_sequence.values():
        places.sort()
        assert all(o == sum(n for _, n in places[:k]) for k, (o, _) in enumerate(places)) and sum(n for _, n in places) <= 64


def test_token_ids_do_not_depend_on_what_was_known(monkeypatch):
    import pyarrow as pa
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    encode = Tokenizer.from_str(definition).encode
    rng = random.Random(6)
    made = ["".join(rng.choices("ab\x01é \n#1", k=rng.randint(0, 30))) for _ in range(60)]
    for kept in (packing.KEPT_BYTES, 0):
        monkeypatch.setattr(packing, "KEPT_BYTES", kept)
        words = packing.WordTokenizer(definition)
        for texts in (made[:30], made[20:], [None, ""]):
            ids, starts = words.encode_texts(pa.array(texts, pa.string()), 0)
            got = [ids[a:b].tolist() for a, b in itertools.pairwise(starts)]
            assert got == [[*encode(t or "", add_special_tokens=False).ids, 0] for t in texts]


def test_pipeline_runs_from_end_to_end(spark, tmp_path):
    rng = random.Random(12)
    words = [a + b for a in "the of and river stone light walks over under green".split() for b in ("", "s", "er", "ing")]
    made = [" ".join(rng.choices(words, k=rng.randint(40, 200))) + "." for _ in range(60)]
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate([*made, *made[:10], None, "", "mail joe@example.com " * 3])]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    for name, kept in (("some", rows), ("none", [])):
        folder = str(tmp_path / name)
        spark.createDataFrame(kept, schema).write.parquet(f"{folder}/documents.parquet")
        packed = corpus_pipeline.run(spark, folder).collect()
        assert {r["doc_id"] for r in packed} <= set(range(60))
        assert all(len(r["ids"]) == r["length"] <= 2048 for r in packed)
        assert bool(packed) == bool(kept)


def test_pipeline_ends_in_token_ids(spark, texts):
    rows = corpus_pipeline.pack_sequences(spark, frame(spark, texts), "").collect()
    assert len({r["doc_id"] for r in rows}) == len(texts)
    assert all(len(r["ids"]) == r["length"] and zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] for r in rows)


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 16))
    vectors = np.concatenate([base, base[:15] + rng.normal(scale=0.08, size=(15, 16)), base[:5] * 7]).tolist()
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v, 1) for i, v in enumerate([*vectors, *odd])]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int"), block=9).collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    low = np.arange(len(unit))
    for _ in range(len(unit)):
        low = np.minimum(low, np.where(links, low, len(unit)).min(axis=1))
    expected = {i: (int(links[i].sum()), int(low[i])) if i < len(unit) else (0, i) for i, _, _ in rows}
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected


@pytest.mark.parametrize("size", [24, 1_100])
def test_tiles_equal_double_precision(size):
    rng = np.random.default_rng(3)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    left = unit(rng.normal(size=(700, size)))
    # Cosines right at the threshold, equal vectors, single components, and one vector with a large rounding error.
    side = rng.normal(size=(200, size))
    side = unit(side - (side * left[:200]).sum(axis=1, keepdims=True) * left[:200])
    edge = 0.95 + rng.choice([-1e-9, 1e-9], (200, 1))
    rough = np.full((1, size), 0.5 / 127)
    rough[0, 0] = 1
    right = np.concatenate([edge * left[:200] + np.sqrt(1 - edge**2) * side, left[200:300], np.eye(size)[:20], unit(rough)])
    assert (near_vectors.linked(left, right, 0.95) == (left @ right.T >= 0.95)).all()
    assert near_vectors.linked(left, right[:0], 0.95).shape == (700, 0)


def test_license_blocks_equal_all_runs_of_words(spark):
    notices = (("a", "one two three four five six seven eight nine ten"), ("b", "two four six, two eight"), ("c", "Ten nine"))
    join = licenses.NoticeJoin(notices=notices, phrases=(), containment=0.75)
    rng = random.Random(5)
    words = "one two three four five six seven eight nine ten other".split()
    made = [(i, " ".join(rng.choices(words, [1] * 10 + [rng.choice([1, 8])], k=rng.choice([1, 4, 12, 60])))) for i in range(300)] + [(300, None), (301, "")]
    made += [(302, made[5][1]), (303, made[5][1])]

    def best(text, notice):
        own, template = (text or "").split(), licenses.notice_words(notice)
        size = math.ceil(len(template) / 0.75)
        return max(len({*own[i : i + size]} & {*template}) / len({*template}) for i in range(len(own) + 1))

    want = {}
    for i, text in made:
        shares = [(label, best(text, notice)) for label, notice in notices]
        reached = [(label, share) for label, share in shares if share >= 0.75]
        want[i] = ",".join(label for label, _ in reached), max((share for _, share in reached), default=0.0)
    got = {r["doc_id"]: (r["labels"], r["score"]) for r in licenses.license_labels(frame(spark, made), join).collect()}
    assert got == want and len({labels for labels, _ in want.values()}) > 4


def test_words_of_a_notice_far_apart_are_none(spark):
    header = "You may not use this file except in compliance with the License.\n# You may obtain a copy of the License at"
    made = [(1, "The report was released by MIT under pressure. The driving license was lost."), (2, f"# {header} example.org")]
    got = {r["doc_id"]: (r["labels"], r["score"]) for r in licenses.license_labels(frame(spark, made)).collect()}
    assert got == {1: ("", 0.0), 2: ("apache", 1.0)}


def test_license_places_and_notices(spark):
    made = [
        (1, "Under the MIT License, or the mit\nlicense."), (2, "Licensed under CC BY-NC 4.0."), (3, None), (4, "a license by the license"),
        (5, "filler " * 500 + "Redistribution and use in source and binary forms, with or without modification, are permitted. " + "filler " * 500),
    ]
    got = {r["doc_id"]: tuple(r)[2:] for r in licenses.license_labels(frame(spark, made)).collect()}
    assert got == {1: (2, 2, 6, "mit", "mit", 1.0), 2: (0, None, None, "", "cc", 1.0), 3: (0, None, None, "", "", 0.0), 4: (0, None, None, "", "", 0.0), 5: (0, None, None, "", "bsd", 1.0)}


def test_base_scores_equal_plain_counts(spark, texts):
    docs = frame(spark, texts)
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in texts}
    counts = collections.Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    for r in language_model.score_texts(docs, docs["doc_id"] % 3 != 0).collect():
        words = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words), rel_tol=1e-9)
        assert r["score"] < 0


def test_language_model_learns_the_order_of_words(spark):
    # Made up: words are swapped for others with the same ending, as often seen.
    a, b = "red tram old hill", "wed cram bold mill"
    made = [(i, (a, b)[i % 2]) for i in range(1, 200)] + [(0, f"{a} {b}"), (-1, "red cram old mill wed tram bold hill")]
    docs = frame(spark, made)
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, docs["doc_id"] > 0).collect()}
    assert math.isclose(got[0]["base_score"], got[-1]["base_score"], rel_tol=1e-9)
    assert got[0]["score"] > got[-1]["score"] + 2


def test_language_model_chances_sum_to_one():
    rng = np.random.default_rng(5)
    odds = language_model.turn_odds(language_model.class_chances(rng.normal(size=(language_model.BUCKETS, language_model.CLASSES))), rng.uniform(1, 9, 1 << language_model.TURNS))
    weights = rng.normal(size=(language_model.TURNS, 1 << language_model.WEIGHT_BITS)).astype(np.float32)
    # Every leaf once as the third word of a text that begins with the same two.
    leaf = np.arange(1 << language_model.TURNS, dtype=np.uint64)
    hashes, classes = np.zeros((len(leaf), 3), np.uint64), np.full((len(leaf), 3), 7)
    hashes[:, 0], hashes[:, 1], hashes[:, 2] = 11, 12, leaf << np.uint64(64 - language_model.WORD_TURNS)
    classes[:, 2] = leaf >> np.uint64(language_model.WORD_TURNS)
    tokens = hashes.reshape(-1), classes.reshape(-1), np.full(hashes.size, 7 * language_model.CLASSES + 7), np.arange(0, hashes.size, 3)
    found = language_model.leaf_chances(tokens, odds, weights).reshape(-1, 3)[:, 2]
    assert math.isclose(np.exp(found).sum(), 1, rel_tol=1e-4)


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    truth = read_table(spark, folder, "documents").select("doc_id", "lang").join(read_table(spark, folder, "labels"), "doc_id", "left")
    toxic = toxicity.document_toxicity(spark, folder).join(truth, "doc_id").where("held_out and toxic is not null").toPandas()
    assert toxic[toxic.toxic == 1].predicted.mean() > 0.85 and toxic[toxic.toxic == 0].predicted.mean() < 0.01
    lang = language.document_languages(spark, folder).join(truth, "doc_id").where("held_out").toPandas()
    assert (lang.lang == lang.lang_pred).mean() > 0.98
    scores = language_model.document_scores(spark, folder).where("held_out").toPandas()
    assert scores.score.sum() > 0.95 * scores.base_score.sum()


def test_grammar_weighs_denied_quoted_and_aimed_words():
    import pyarrow as pa

    model = toxicity.ToxicityModel({toxicity.word_hash("idiot"): 4.0}, {})
    plain, aimed, denied, quoted, threat, calm = model.clause_scores(pa.array(["what an idiot", "you are an idiot", "he is not an idiot", "she said idiot", "i will kill you", "kill the lights"]))
    assert denied < quoted < plain < aimed and threat > 0 and calm == 0
    short, curly, full = model.clause_scores(pa.array(["he isn't an idiot", "he isn\u2019t an idiot", "he is not an idiot"]))
    assert short == curly == full


def test_empty_tables(spark):
    empty = frame(spark, [(1, "x")]).limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        quality.keep_prose(empty), near_text.keep_one_of_each(empty), personal_data.redact(empty, personal_data.learn_spans(empty)), mixing.repeat_rows(empty),
        packing.pack_documents(empty), near_vectors.near_vectors(vectors), licenses.license_labels(empty), language_model.score_texts(empty, empty["doc_id"] > 0),
        language.identify(empty, language.learn_languages(empty), empty["doc_id"]), toxicity.toxicity_scores(empty, toxicity.learn_toxicity(empty, labels), empty["doc_id"]),
    ]
    assert [r.count() for r in results] == [0] * len(results)
