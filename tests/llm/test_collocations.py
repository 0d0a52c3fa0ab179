"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from rillet.llm.collocations import SCORE, frequent_phrases, mine_collocations

SCHEMA = "doc_id long, text string, lang string, words int, f string, n long"


def brute_force(rows, max_words, least, share, top):
    count, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for m in range(1, max_words + 1):
                count[lang or "und"].update(tuple(words[i : i + m]) for i in range(len(words) - m + 1))
    out = []
    for lang, f in count.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in found.items():
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if not any(len(q) > len(p) and 100 * b >= share * a and inside(q) for q, b in found.items()):
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows.sort()
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(rows[:top], start=1)]
    return sorted(out)


def made_up_texts():
    rng = random.Random(11)
    words = ["a", "B", "c", "É", "日本", "x" * 40, "don't", "e-f"]
    weights = [9, 7, 5, 4, 3, 2, 1, 1]
    text = lambda n: "".join(rng.choices(words, weights)[0] + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\v"]) for _ in range(n))
    rows = [(text(rng.randrange(0, 60)), rng.choice(["en", "fr", None])) for _ in range(150)]
    rows += [("the Same pair again", "en")] * 300 + [(None, "en"), ("", None), ("...", "fr"), (" \t", "de"), ("one", "de"), (text(9000), "en")]
    return rows


@pytest.mark.parametrize("max_words, least, top", [(3, 10, 2000), (4, 3, 25), (2, 1, 7)])
def test_against_brute_force(spark, max_words, least, top):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, *r, 1, "f", 1) for i, r in enumerate(rows)], SCHEMA).repartition(5)
    got = mine_collocations(docs, max_words, least, 50, top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, max_words, least, 50, top)


def test_suffixes_combined_on_the_way(spark):
    docs = spark.createDataFrame([(text, lang or "und") for text, lang in made_up_texts()], "text string, lang string").repartition(9)
    several, once = (sorted(map(str, frequent_phrases(docs, 3, 4, most).collect())) for most in (50, 1 << 20))
    assert several == once and len(once) > 100


def test_no_texts(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mine_collocations(spark.createDataFrame([(1, None, None, 1, "", 1)], SCHEMA)).count() == 0


def test_scores_beyond_64_bits(spark):
    big = spark.sql("select 3000000000000L a, 4000000000000L l, 5000000000001L r")
    assert big.selectExpr(SCORE).first()[0] == 10**6 * 3000000000000**2 // (4000000000000 * 5000000000001)
