"""Phrases against plain counting, on small made-up texts."""

import collections
import random
import re

import pytest

from stackline.llm import phrases


def plain(rows, least, most):
    counts, total = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for i in range(len(words)) for n in range(1, 5) if i + n <= len(words))
    found = collections.defaultdict(list)
    often = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    for (lang, *words), a in often.items():
        around = [b for (other, *longer), b in often.items() if other == lang and len(longer) > len(words) and any(longer[i : i + len(words)] == words for i in range(len(longer)))]
        if any(100 * b >= 80 * a for b in around):
            continue
        cuts = [(2_000_000 * a // (counts[lang, *words[:k]] + counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found[lang].append((-score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]]))
    return sorted((lang, i, p.decode(), -a, left, right, total[lang], -s) for lang, own in found.items() for i, (s, a, p, left, right) in enumerate(sorted(own)[:most], 1))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    words = ["red", "Red", "stone", "river", "of", "the", "of", "the", "é", "a\x01", "\x1fb", "ab"]
    made = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ! "]) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    made += ["One fixed passage of many words that never changes, not once"] * 12 + ["a a a a a a a a a a"] * 4
    made += [None, "", " ", "...", "x", "the river " * 3_000]
    return [(rng.choice(["en", "en", "fr", None]), t) for t in made]


def test_phrases_equal_plain_counts(spark, rows):
    docs = spark.createDataFrame([(i, lang, t, 1, "x") for i, (lang, t) in enumerate(rows)], "doc_id long, lang string, text string, n int, phrase string")
    for least, most in ((3, 2_000), (12, 7)):
        got = phrases.collocations(docs.repartition(3), phrases.Mining(least=least, most=most)).drop("passage").collect()
        assert sorted(map(tuple, got)) == plain(rows, least, most)


def test_set_wording_is_joined(spark):
    text = "one fixed passage of many words that never changes"
    docs = spark.createDataFrame([("en", text)] * 5 + [("en", "many words that count")] * 2, "lang string, text string")
    counts = phrases.phrase_counts(docs, phrases.Mining(least=2))
    got = {r["phrase"]: r["passage"] for r in phrases.passages(counts, 4).collect()}
    first, second = "one fixed passage of many words that", "many words that never changes"
    words = [text.split()[i : i + 4] for i in range(6)]
    assert got == {" ".join(w): first if i < 4 else second for i, w in enumerate(words)}


def test_no_rows(spark):
    for texts in ([], [("en", None), (None, ""), ("en", ".")]):
        assert phrases.collocations(spark.createDataFrame(texts, "lang string, text string")).count() == 0
