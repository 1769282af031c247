"""Whitening, the source audit and the URL filter on small tables with odd rows, against
brute force. All contents are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tilescope.llm import divergence, url_filter, whitening
from tilescope.llm.url_filter import Rule


@pytest.mark.parametrize("eigenvalues", [[5.0, 4, 3, 2, 1, 0.5], [3.0, 3, 3, 1, 1, 0], [2.0] * 6, [7.0, 7 - 1e-9, 1e-6, 0, 0, 0]])
def test_leading_components_of_known_matrices(eigenvalues):
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((6, 6)))
    matrix = turn @ np.diag(eigenvalues) @ turn.T
    matrix = (matrix + matrix.T) / 2
    for shift in (0.25, 1.5, 3.5, 6):
        assert whitening.eigenvalues_above(matrix, shift) == sum(e > shift for e in eigenvalues)
    values, vectors = whitening.leading_components(matrix, 5)
    assert np.allclose(values, [e for e in eigenvalues if e > 0][:5], atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)


def test_whitening_matches_a_direct_computation(spark):
    rng = np.random.default_rng(5)
    data = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) * 3 + 40).tolist()
    data += [data[0]] * 200  # one vector in many rows counts once
    rows = [(i, v, 0.5) for i, v in enumerate(data)]
    rows += [(900, None, 0.5), (901, [1.0, None, 1.0], 0.5), (902, [float("nan")] * 6, 0.5),
             (903, [float("inf")] + [0.0] * 5, 0.5), (904, [], 0.5), (905, [1.0, 2.0], 0.5), (None, data[1], 0.5)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened double")
    out = whitening.whiten(table, 4).toPandas()
    steps = np.floor(np.array(data) * 64).astype(np.int64)
    fit = np.unique(steps, axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    assert len(out) == 4 * (len(data) + 1) and set(out["vec_id"].dropna()) == set(range(len(data)))
    assert set(out["n"]) == {300} and out["identity_error"].max() < 1e-9
    for component in range(1, 5):
        part = out[out["component"] == component].dropna(subset="vec_id").sort_values("vec_id")
        want = (steps - fit.mean(axis=0)) @ vectors[:, -component] / np.sqrt(values[-component])
        got = part["whitened"].to_numpy()
        assert np.allclose(got * np.sign(got[0] * want[0]), want, atol=1e-9)
        assert np.allclose(part["explained"], values[-component] / np.trace(covariance))
        assert part["deviation"].tolist() == ((300 * steps - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert whitening.whiten(table.limit(0)).count() == 0


def test_deviation_beyond_a_long_is_null():
    model = whitening.Whitening(10 ** 9, np.zeros(2, np.int64), np.eye(2), np.ones(2))
    assert model.deviations(np.array([[3, 0], [4, 0]])) == [9 * 10 ** 18, None]


def audit(rows):
    """The audit with whole numbers of any size, one group after another."""
    terms_of, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        terms_of[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = []
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= 3]
        groups = {s: c for (other, s), c in terms_of.items() if other == lang}

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 1) // total for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // q

        share, whole = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for source, p in share.items():
            pairs = [(sum(apart(p[t], q[t]) for t in kept), s) for s, q in share.items() if s != source]
            terms = [(apart(p[t], whole[t]), t) for t in kept if groups[source][t] and p[t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, 200)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
                out += [(lang, source, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(64, 4096), (2, 5)])
def test_source_audit_matches_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(divergence, "GROUP_BLOCK", blocks[0])
    monkeypatch.setattr(divergence, "TERM_BLOCK", blocks[1])
    monkeypatch.setattr(divergence, "COUNTER_TERMS", 20)
    rng = random.Random(4)
    words = ["Word", "word", "ÉTÉ", "été", "don't", "a1b", "日本", "x_y", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(rng.choice(["en", "en", "fr"]), f"site{min(rng.randrange(12), 7)}", " ".join(rng.choices(words, k=rng.randrange(30))))
            for _ in range(120)]
    rows += [(None, None, None), ("en", None, "word " * 500), ("en", "quiet", ""), ("de", "alone", "once"), ("xx", "a", "b"), ("xx", "c", None)]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "lang string, source string, text string, term string")
    got = divergence.audit_sources(docs)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(r) for r in got.collect()) == audit(rows)


def test_source_audit_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.audit_sources(docs).count() == 0


RULES = [Rule("com", "/", "allow"), Rule("shop.com", "/en/", "block"), Rule("www.shop.com", "/en/", "allow"), Rule("net", "/x/", "block")]
URLS = [("https://WWW.Shop.com/en/1?a=/", "www.shop.com", "/en/1", "www.shop.com/en/"), ("http://a.shop.com/en/", "a.shop.com", "/en/", "shop.com/en/"),
        ("http://shop.com/EN/", "shop.com", "/EN/", "com/"), ("http://workshop.com/en/", "workshop.com", "/en/", "com/"),
        ("http://shop.com", "shop.com", "", None), ("ftp://n.net/x/#y/", "n.net", "/x/", "net/x/"), ("http://n.net#/x/", "n.net", "", None),
        ("n.net/x/", "", "", None), ("", "", "", None), (None, "", "", None), ("http://é.org/ü\n/z", "é.org", "/ü\n/z", None)]


def test_longest_rule_decides(spark):
    pages = spark.createDataFrame([(i, u[0], "own") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    rows = url_filter.judge_urls(pages, RULES).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"]) for r in rows] == [u[1:] for u in URLS]
    verdicts = {r.name: r.verdict for r in RULES}
    assert all(r["verdict"] == verdicts[r["rule"]] for r in rows if r["rule"])
    assert all(r["verdict"] == ("allow" if r["score"] >= 0 else "block") for r in rows if not r["rule"])
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0
    assert {r["verdict"] for r in url_filter.judge_urls(pages, RULES[:1]).collect()} == {"allow"}


def test_model_judges_urls_that_no_rule_fits(spark):
    rng = random.Random(6)

    def url(host, wanted):
        return f"https://{host}/{rng.choice(['guide', 'manual', 'lesson'] if wanted else ['casino', 'bonus', 'jackpot'])}/{rng.randrange(10 ** 6)}"

    pages = [(i, url(("good.com", "bad.com", "new.org")[i % 3], i % 3 == 0 or i % 2 == 0 and i % 3 == 2)) for i in range(1500)]
    pages += [(i, pages[1][1]) for i in range(1500, 2200)]  # one blocked URL in a third of all rows
    table = spark.createDataFrame(pages, "page_id long, url string")
    rules = [Rule("good.com", "/", "allow"), Rule("bad.com", "/", "block")]
    rows = [r for r in url_filter.judge_urls(table, rules).collect() if r["rule"] is None]
    right = sum((r["verdict"] == "allow") == (r["page_id"] % 2 == 0) for r in rows)
    assert len(rows) == 500 and right >= 490


def test_shares_of_the_next_byte_add_up_to_one():
    model = url_filter.RunModel()
    _, _, runs = url_filter._runs(["abcab", "abd", "xyz", "ab"])
    for keys in runs:
        found, n = np.unique(keys, return_counts=True)
        model.add(found, np.stack([n, np.arange(len(n)) % 2]))
    for context in (b"xab", b"\xffab", b"qq"):
        keys = np.arange(256) + (int.from_bytes(context, "big") << 8)
        shares = model.shares([keys & (256 ** length - 1) for length in range(1, len(runs) + 1)])
        assert np.allclose(shares.sum(axis=1), 1)
    assert np.argmax(model.shares([np.arange(256) + (0x6162 << 8) & (256 ** n - 1) for n in range(1, 7)])[0]) in b"cd\xfe"
