"""Encoding, line removal, quality, language model, near-duplicates and leaks on
small tables with odd rows, against brute force. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tilescope.llm import byte_bpe, class_lm, decontaminate, line_dedup, quality, queries, simhash

LONG = "word salad " * 20_000
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, LONG), (5, "It's 42 Äpfel \U0001f600　don't  stop<|endoftext|>\n\n"),
       (5, "It's 42 Äpfel \U0001f600　don't  stop<|endoftext|>\n\n"), (None, "no id here"), (7, "a" * 5000)]


def test_encoding_equals_tiktoken_and_round_trips(documents):
    ranks = queries.byte_bpe_ranks()
    wanted = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.encode_documents(documents(ODD), ranks).collect()
    texts = dict(ODD)
    assert len(rows) == len(ODD)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        ids = wanted.encode_ordinary(text)
        assert row["ids"] == ids and row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_boilerplate_goes_but_its_first_occurrence_stays(documents):
    footer = "  All rights invented. "
    rows = [(i, f"unique line {i}\n{footer}\n\nunique end {i}") for i in range(12)]
    docs = documents([*rows, (50, None), (51, ""), (None, footer), (52, footer), (52, footer)])
    out = {r["doc_id"]: r for r in line_dedup.remove_boilerplate(docs, 4).collect()}
    assert out[0]["text"] == rows[0][1] and out[0]["removed_lines"] == 0
    for i in range(1, 12):
        assert out[i]["text"] == f"unique line {i}\n\nunique end {i}" and out[i]["removed_lines"] == 1
    assert out[50]["text"] is None and out[51]["text"] == "" and out[None]["text"] == footer
    assert out[52]["text"] == "" and out[52]["removed_lines"] == 1
    assert out[1]["score"] == "own"
    assert line_dedup.remove_boilerplate(docs, 5).where("removed_lines > 0").count() == 0  # four sites only


def test_blank_and_repeated_lines_of_any_number(documents):
    """Lines that end in a carriage return, and one text of very many equal lines."""
    rows = [(i, f"unique {i}\r\n\r\nInvented footer\r\n \t\r\nlast {i}") for i in range(8)]
    docs = documents([*rows, (20, "\n".join(["Invented footer"] * 20_000 + ["end"]))]).withColumn("surplus", F.lit("own"))
    out = {r["doc_id"]: r for r in line_dedup.remove_boilerplate(docs).collect()}
    assert out[0]["text"] == rows[0][1]
    assert all(out[i]["text"] == f"unique {i}\r\n\r\n \t\r\nlast {i}" for i in range(1, 8))
    assert out[20]["text"] == "end" and out[20]["removed_lines"] == 20_000 and out[20]["surplus"] == "own"


def test_threshold_follows_the_number_of_sites(spark):
    def sites(n):
        return line_dedup.site_threshold(spark.range(n).select(F.col("id").cast("string").alias("source")))
    assert [sites(n) for n in (0, 1, 4, 12, 20, 500)] == [3, 3, 3, 6, 10, 10]


def test_sites_are_counted_exactly_near_the_threshold(spark):
    rows = [(line, f"s{site}", line * 1000 + site, 0) for line in range(30) for site in range(line + 1) for _ in "ab"]
    occurrences = spark.createDataFrame(rows, "line long, site string, doc_id long, position int")
    found = {r["line"] for r in line_dedup.boilerplate_lines(occurrences, 12).collect()}
    assert found == set(range(11, 30))


def test_quality_is_learned_from_labels(spark, documents):
    rng = random.Random(1)
    words = ["stone", "river", "quiet", "walks", "under", "morning", "light", "and", "the", "old"]
    good = [" ".join(rng.choices(words, k=60)).capitalize() + "." for _ in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in rng.choices(words, k=60)) for _ in range(150)]
    docs = documents([*enumerate(good + bad), (900, None), (901, ""), (902, LONG), (None, "x")])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 3] + [(1, None), (None, 1)],
                                   "doc_id long, quality int")
    scored = quality.score_documents(docs, quality.fit_quality(docs, labels), "rating")
    assert scored.columns == [*docs.columns, "rating"] and scored.count() == 304
    held_out = scored.where("doc_id < 300 and doc_id % 3 = 0").collect()
    assert all((r["rating"] >= 0.5) == (r["doc_id"] < 150) for r in held_out)
    assert scored.where("rating between 0 and 1").count() == 304
    untaught = quality.score_documents(docs, quality.fit_quality(docs, labels.limit(0)), "rating")
    assert {r["rating"] for r in untaught.select("rating").collect()} == {0.5}


def test_packed_size_covers_the_whole_text():
    rng = random.Random(5)
    start = " ".join(str(rng.random()) for _ in range(300))[:4096]
    varied = " ".join(str(rng.random()) for _ in range(5000))[:70_000]
    packed = quality.FEATURES.index("packed_size")
    assert quality.features(start + "again " * 10_000)[packed] < 0.5 * quality.features(start + varied)[packed]
    assert quality.features(start + varied + "again " * 9000)[packed] < 0.8 * quality.features(start + varied)[packed]


def test_base_score_equals_brute_force_and_rare_words_are_joined(documents, monkeypatch):
    monkeypatch.setattr(class_lm, "COMMON_WORDS", 5)
    rng = random.Random(2)
    texts = [" ".join(rng.choices([f"W{i}" for i in range(40)], k=rng.randrange(1, 30))) for _ in range(40)]
    rows = [*enumerate(texts), (100, None), (101, "never seen\x0bbefore"), (102, " W1 w1"), (None, "w2")]
    out = class_lm.score_documents(documents(rows), F.coalesce(F.col("doc_id") < 30, F.lit(False))).collect()
    counts = Counter(w for text in texts[:30] for w in class_lm.words_of(text))
    tokens, types = sum(counts.values()) + 30, len(counts) + 1
    size = math.log10(tokens + 0.5 * (types + 1))
    assert len(out) == len(rows)
    for row in out:
        words = class_lm.words_of(dict(rows)[row["doc_id"]])
        expected = sum(math.log10(counts[w] + 0.5) - size for w in words) + math.log10(30.5) - size
        assert row["base_score"] == pytest.approx(expected)
        assert row["n_known"] == 1 + sum(w in counts for w in words) and row["n_tokens"] == len(words) + 1
        assert row["train_tokens"] == tokens and row["score"] < 0


def test_class_model_beats_word_counts_on_texts_with_word_order(documents):
    rng = random.Random(3)
    groups = [[f"{g}{i}" for i in range(30)] for g in "abcd"]
    texts = [" ".join(rng.choice(groups[i % 4]) for i in range(rng.randrange(4), 60)) for _ in range(200)]
    out = class_lm.score_documents(documents(enumerate(texts)), F.col("doc_id") % 5 != 1).where("not learned").collect()
    assert len(out) == 40 and all(r["score"] > r["base_score"] + 10 for r in out)


def test_words_beyond_the_commonest_get_classes_of_their_own(documents, monkeypatch):
    monkeypatch.setattr(class_lm, "ITEM_WORDS", 4)
    monkeypatch.setattr(class_lm, "COMMON_WORDS", 100)
    rng = random.Random(4)
    texts = [" ".join(f"{'the a' if k % 2 else 'of b'}{int(150 ** rng.random())}ing" for k in range(40))
             for _ in range(300)]
    out = class_lm.score_documents(documents(enumerate(texts)), F.col("doc_id") % 5 != 1).where("not learned").collect()
    gain = sum(r["score"] - r["base_score"] for r in out) / sum(r["n_tokens"] for r in out)
    assert gain > 0.55  # four kinds of words in strict order are worth log10(4)


def _fingerprint(text, shingle=3):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [simhash.xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_their_definition_and_spark_hash(spark):
    for text in [None, "", "One", "one two", "One two THREE", "a b c d e f a b c", "É é x\x0by z w"]:
        assert simhash.fingerprint(text, 3) == _fingerprint(text)
    value = spark.sql("select xxhash64('one two three')").first()[0]
    assert simhash.fingerprint("One\ttwo three", 3) == value % (1 << 64)


@pytest.mark.parametrize("pair_limit", [64, 1])
def test_links_give_the_components_of_all_close_pairs(spark, monkeypatch, pair_limit):
    monkeypatch.setattr(simhash, "PAIR_LIMIT", pair_limit)
    rng = random.Random(4)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(8):
            prints.add(value)
            for bit in rng.sample(range(64), rng.choice([1, 2, 3])):
                value ^= 1 << bit
    prints = sorted(prints)
    group = {p: p for p in prints}

    def root(p):
        return p if group[p] == p else root(group[p])

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if (a ^ b).bit_count() <= 2:
                group[root(a)] = root(b)
    table = spark.createDataFrame([(simhash._signed(p),) for p in prints], "fp long")
    links = [(r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in simhash.link_fingerprints(table).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    found = {p: p for p in prints}

    def find(p):
        return p if found[p] == p else find(found[p])

    for a, b in links:
        found[find(a)] = find(b)
    pairs = [(a, b) for i, a in enumerate(prints) for b in prints[:i]]
    assert all((root(a) == root(b)) == (find(a) == find(b)) for a, b in pairs)


def test_near_duplicates_keep_one_document(documents):
    text = " ".join(f"w{i}" for i in range(100))
    docs = documents([(9, text), (3, text.upper()), (5, "other words entirely here"), (7, None), (8, " "), (None, text)])
    groups = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicate_groups(docs, 3).collect()}
    assert groups == {(9, 3), (3, 3), (5, 5), (7, 7), (8, 7), (None, 3)}
    kept = simhash.drop_near_duplicates(docs, 3)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {3, 5, 7, None}


def test_leaks_are_found_despite_edits(spark, documents):
    rng = random.Random(5)

    def prose(n):
        return " ".join("".join(rng.choices("aeiourstln", k=rng.randrange(2, 9))) for _ in range(n))

    items = [(i, prose(rng.randrange(5, 60))) for i in range(30)]
    rows, leaked = [], set()
    for i, text in items:
        changed = list(text)
        for _ in range(decontaminate.edit_budget(len(text))):
            at = rng.randrange(len(changed))
            changed[at:at + 1] = rng.choice(["", "#", changed[at] + "#"])
        rows.append((i, f"{prose(40)} {''.join(changed).upper()}\n{prose(40)}"))
        leaked.add((i, i))
    rows += [(100 + i, prose(200)) for i in range(20)] + [(200, None), (201, ""), (202, items[3][1])]
    benchmark = spark.createDataFrame([*items, (77, None), (78, "short")], "item_id long, text string")
    docs = documents(rows)
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == leaked | {(202, 3)}
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert {r["doc_id"] for r in kept.collect()} == {*range(100, 120), 200, 201}


def test_leak_search_matches_brute_force_for_items_of_any_length():
    """Every item against every text by full alignment; short items as whole words."""
    rng = random.Random(12)

    def fewest_edits(item, text):
        cost = np.zeros(len(text) + 1, int)
        steps = np.arange(len(text) + 1)
        data = np.frombuffer(text, np.uint8)
        for i, byte in enumerate(item, 1):
            moved = np.minimum(np.append(i, cost[:-1] + (data != byte)), cost + 1)
            cost = np.minimum.accumulate(moved - steps) + steps
        return cost.min()

    items = [(i, bytes(rng.choices(b"abcd ", k=size)).strip() or b"a") for i, size in enumerate([*range(1, 90), 120, 200])]
    texts = [b"", b"a", bytes(rng.choices(b"abcd ", k=400))]
    for _, item in items:
        changed = bytearray(item)
        for _ in range(rng.randrange(int(0.08 * len(item)) + 2)):
            changed[rng.randrange(len(changed)):][:1] = b""
            at = rng.randrange(len(changed) + 1)
            changed[at:at + rng.randrange(2)] = rng.choice([b"", b"x"])
        texts.append(b"xyz " + bytes(changed) + b" zyx")
    texts = [b" ".join(t.split()) for t in texts]
    items = [(i, b" ".join(t.split())) for i, t in items]
    found = {(t, i) for index in decontaminate.indexes(items) for t, i, _ in index.leaks(texts)}
    wanted = {(t, i) for t, text in enumerate(texts) for i, item in items
              if (b" " + item + b" " in b" " + text + b" " if len(item) <= 6
                  else fewest_edits(item, text) <= decontaminate.edit_budget(len(item)))}
    assert found == wanted and len(found) > 80


def test_long_runs_of_one_character_are_counted_in_pieces(monkeypatch):
    monkeypatch.setattr(decontaminate, "PIECE_GRAMS", 5_000)
    blanks = [(i, f"the made-up capital of country {i} is {'_' * 40} and nothing else".encode()) for i in range(20)]
    text = b"_" * 8_000 + b" " + blanks[7][1]
    found = [x for index in decontaminate.indexes(blanks) for x in index.leaks([text])]
    assert (0, 7, 0) in found


def test_banded_alignment_equals_full_alignment():
    rng = random.Random(6)
    for _ in range(60):
        item = bytes(rng.choices(b"abc", k=rng.randrange(1, 12)))
        text = bytes(rng.choices(b"abc", k=rng.randrange(0, 25)))
        cost = np.zeros(len(text) + 1, dtype=int)
        for byte in item:
            moved = [cost[0] + 1]
            for j, other in enumerate(text):
                moved.append(min(cost[j] + (byte != other), cost[j + 1] + 1, moved[j] + 1))
            cost = np.array(moved)
        assert decontaminate.banded_edits(item, text, -len(item), len(text)) == cost.min()


def test_empty_tables_give_empty_results(spark, documents):
    docs = documents([(1, "x")]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert byte_bpe.encode_documents(docs, queries.byte_bpe_ranks()).count() == 0
    assert line_dedup.remove_boilerplate(docs, 3).count() == 0
    assert quality.score_documents(docs, quality.fit_quality(docs, labels)).count() == 0
    assert class_lm.score_documents(docs, F.lit(True)).count() == 0
    assert simhash.drop_near_duplicates(docs, 3).count() == 0
    assert decontaminate.drop_contaminated(docs, benchmark).count() == 0
    assert os.environ["TOKENIZER_DIR"]
