"""Language identification, fingerprints and url verdicts."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from rillet.llm.fingerprints import edit_sensitivity
from rillet.llm.language_id import CodeLengths, LanguageModel, language_column, train_language_model
from rillet.llm.url_filter import judge_urls


def test_languages_of_unseen_texts(spark):
    rng = random.Random(3)
    parts = {"aa": ["ko", "ri", "ma", "tu"], "bb": ["sch", "en", "ung", "ver"]}  # made-up languages
    make = lambda p: " ".join("".join(rng.choice(p) for _ in range(3)) for _ in range(30))
    rows = [(i, make(parts[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 ?!", None), (902, "", "bb")], "doc_id long, text string, lang string")
    model = train_language_model(docs.where("doc_id < 40"))
    got = {r.doc_id: r.f for r in docs.select("doc_id", language_column(model, F.col("text")).alias("f")).collect()}
    assert all(got[i].lang_pred == lang and 0.5 < got[i].score <= 1 for i, _, lang in rows)
    assert {got[i].lang_pred for i in (900, 901, 902)} == {"und"}
    none = train_language_model(docs.where("false"))
    assert docs.select(language_column(none, F.col("text"))["lang_pred"].alias("p")).distinct().collect() == [("und",)]


def test_code_lengths_of_seen_and_unseen_contexts():
    """Bits equal those of a plain walk over all contexts, and the table grows with the contexts seen."""
    rng = np.random.default_rng(2)
    grams = [np.unique(rng.integers(97, 109, (300, 4)) @ (1 << np.array([24, 16, 8, 0]))).astype(np.uint32) for _ in range(2)]
    counts = [rng.integers(1, 9, len(g)) for g in grams]
    lengths = CodeLengths(LanguageModel(("aa", "bb"), tuple(grams), tuple(counts)))
    text = rng.integers(97, 111, 400).astype(np.uint8)
    symbols = [0, 0, 0, *lengths.symbol[text].tolist()]

    def bits(seen, context, symbol):
        after = {}
        for gram, n in seen:
            if gram[3 - len(context) : 3] == context:
                after[gram[3]] = after.get(gram[3], 0) + n
        total, kinds = sum(after.values()), len(after)
        if symbol in after:
            return np.log2((total + kinds) / after[symbol])
        shorter = bits(seen, context[1:], symbol) if context else np.log2(lengths.size)
        return shorter + (np.log2((total + kinds) / kinds) if total else 0)

    want = []
    for g, n in zip(grams, counts):
        seen = [(tuple(lengths.symbol[list(int(x).to_bytes(4, "big"))].tolist()), int(k)) for x, k in zip(g, n)]
        want.append(sum(bits(seen, tuple(symbols[i : i + 3]), symbols[i + 3]) for i in range(len(text))))
    assert np.allclose(lengths.bits(text, np.array([0])), [want], rtol=1e-5)
    assert lengths.table.nbytes < 2_000_000


def test_fingerprints(documents, texts):
    got = {r.doc_id: r for r in edit_sensitivity(documents).collect()}
    order = sorted(texts, reverse=True)
    for at, i in enumerate(order):
        text, after = texts[i] or "", texts[order[(at + 1) % len(order)]] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[1].fingerprint == got[2].fingerprint and got[2].near_next == 1
    assert got[3].near_next > 0.8 and got[17].near_next < 0.2 and 0.1 < got[17].near_edited < 0.7


def test_url_verdicts(spark):
    pages = [
        (1, "http://good.com/a", '<a href="http://Friend.org/x">'),
        (2, "http://bad.net/es/", ""),
        (3, "http://links-bad.org/p", '<a href=//bad.net/es/1><a href="//bad.net/fr">'),
        (4, "http://friend.org", None),
        (5, None, None),
        (6, "http://WWW.example.com/en/?x", ""),
        (7, "http://m.example.com/en/1", ""),
        (8, "http://xcom/", ""),
    ]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in got} == {
        1: ("com/", "allow"),
        2: ("net/es/", "block"),
        3: (None, "block"),
        4: (None, "allow"),
        5: (None, "allow"),
        6: ("www.example.com/en/", "allow"),
        7: ("example.com/en/", "block"),
        8: (None, "allow"),
    }


def test_distrust_of_all_that_link_to_a_blocked_host(spark):
    """Scores equal those of a plain walk over the same links, and five linkers are blocked like one."""
    links = {f"only{i}.org": {"bad.net": 1} for i in range(5)}
    links |= {"mixed.org": {"bad.net": 1, "good.com": 9}, "good.com": {"friend.org": 2}, "far.org": {"only1.org": 1}}
    pages = [(host, f"http://{host}/", "".join(f'<a href="http://{to}/x">' * n for to, n in out.items())) for host, out in links.items()]
    pages += [("bad.net", "http://bad.net/es/", ""), ("friend.org", "http://friend.org/", None)]
    rows = [(i, url, html) for i, (_, url, html) in enumerate(pages)]
    got = {r.host: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    trust = seed_trust = {h: float(h == "good.com") for h, _, _ in pages}
    distrust = seed_distrust = {h: float(h == "bad.net") for h, _, _ in pages}
    weight = {(a, b): n / sum(out.values()) for a, out in links.items() for b, n in out.items()}
    for _ in range(60):
        trust = {h: 0.3 * seed_trust[h] + 0.7 * sum(trust[a] * w for (a, b), w in weight.items() if b == h) for h in trust}
        distrust = {h: 0.3 * seed_distrust[h] + 0.7 * sum(distrust[b] * w for (a, b), w in weight.items() if a == h) for h in distrust}
    for host, row in got.items():
        assert abs(row.trust - trust[host]) < 1e-3 and abs(row.distrust - distrust[host]) < 1e-3
    assert {h for h, r in got.items() if r.verdict == "block"} == {"bad.net", *(f"only{i}.org" for i in range(5))}
