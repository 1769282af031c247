"""Conversations, archives, page texts and vectors on small tables with odd rows,
against brute force. All contents are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tilescope.llm import conversations, main_text, neighbours, web_archive
from tilescope.session import work_dir


def _chat(spark, talks):
    rows = [(conv, turn, "user" if turn % 2 == 0 else "assistant", text, "x")
            for conv, texts in talks.items() for turn, text in enumerate(texts)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")


def test_only_maximal_conversations_remain(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PART_TURNS", 3)
    long = [f"made-up turn {i}" for i in range(10)]
    talks = {1: long[:1], 2: long[:4], 3: long, 4: long, 5: long[:3] + ["another end"], 6: [None, ""], 7: ["<|im_end|>"]}
    chats = _chat(spark, talks)
    chats = chats.unionByName(chats.where("conv_id = 2")).unionByName(_chat(spark, {99: ["x"]}).withColumn(
        "conv_id", F.lit(None).cast("long")))
    rows = conversations.render_conversations(chats).orderBy("conv_id", "part").collect()
    text = {}
    for row in rows:
        text[row["conv_id"]] = text.get(row["conv_id"], "") + row["rendered"]
    assert set(text) == {3, 5, 6, 7}
    assert text[3] == "".join(f"<|im_start|>{'user' if i % 2 == 0 else 'assistant'}\n{t}<|im_end|>\n"
                              for i, t in enumerate(long))
    assert [r["part"] for r in rows if r["conv_id"] == 3] == [0, 1, 2, 3]
    assert {r["copies"] for r in rows if r["conv_id"] == 3} == {2}
    assert text[6] == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert text[7].count("<|im_end|>") == 1
    assert conversations.render_conversations(chats.limit(0)).count() == 0


def test_archives_are_read_back_in_index_order(spark):
    tricky = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    pages = [(1, "http://b.example/x", "same"), (2, "https://www.a.example/y?q=1", "same"), (3, None, None), (4, "", ""),
             (5, "http://[broken", tricky), (6, "http://a.example/ a\nb", "<p>" + "long " * 50_000), (7, "http://c.example", "same")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = web_archive.capture_histories(table, work_dir(spark, "test_archive")).collect()
    assert len(rows) == len(pages)
    contents = {i: (html or "").encode() for i, _, html in pages}
    keeper = {data: max(i for i, other in contents.items() if other == data) for data in contents.values()}
    for row in rows:
        data = contents[row["page_id"]]
        assert row["payload_bytes"] == len(data)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        full = keeper[data] == row["page_id"]
        assert (row["record_type"], row["refers_to"]) == (("response", None) if full else ("revisit", keeper[data]))
    keys = [(r["url_key"], r["captured_at"], r["page_id"]) for r in rows]
    assert keys == sorted(keys)
    assert web_archive.capture_histories(table.limit(0), work_dir(spark, "test_archive")).count() == 0


def test_archives_are_bounded_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "ARCHIVE_BYTES", 1 << 18)
    sizes = [10, 20_000, 100_000, 131_072, 131_072, 131_072, 131_073, 600_000]
    table = spark.createDataFrame([(i, f"http://a.example/{i}", chr(97 + i) * size) for i, size in enumerate(sizes)],
                                  "page_id long, url string, html string").coalesce(1)
    rows = web_archive.capture_histories(table, work_dir(spark, "test_archive")).collect()
    assert sorted((r["page_id"], r["payload_bytes"]) for r in rows) == list(enumerate(sizes))
    held = {}
    for row in rows:
        held.setdefault(row["archive"], []).append(row["payload_bytes"])
    assert all(sum(payloads) <= 1 << 18 or len(payloads) == 1 for payloads in held.values())
    assert len(held) < len(rows)


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(7)
    for width in range(12):
        runs = [sorted(rng.choices(range(20), k=rng.randrange(6))) for _ in range(width)]
        merged = list(web_archive.loser_tree_merge(runs, key=lambda x: (x,)))
        assert merged == sorted(x for run in runs for x in run)


STORY = "The ferry left the made-up harbour an hour late, and nobody on the quay seemed to mind the wait at all."
PAGES = [
    # A marked article among everything that does not belong to it.
    (f"""<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><header>Site name</header>
     <nav><a href=/>Home</a></nav><div class="cookie-notice">{STORY} cookies</div><div class="layout has-sidebar">
     <article><header><h1>Late &amp; slow</h1></header><p>{STORY}<p>Short.<br>Next <b>bold</b>\n line</p>
     <div class="ad-slot">{STORY}</div><ul><li>One</li><li>Two</li></ul><form>Sign <input></form></article></div>
     <section id="comments"><article><p>{STORY} I agree.</p></article></section><aside>{STORY}</aside>
     <footer>Imprint</footer>""", f"Late & slow\n{STORY}\nShort. Next bold line\nOne\nTwo"),
    # No marked article: text density decides.
    (f"""<body><div><a href=1>a</a> <a href=2>b</a> <a href=3>c</a></div><h1>Head</h1><div class=text><p>{STORY}</p><p>Tiny.</p>
     <p>{STORY}</p></div><div><a href=4>d</a><a href=5>e</a></div></body>""", f"Head\n{STORY}\nTiny.\n{STORY}"),
    ("<article><p>Only this</article>", "Only this"), ("plain &lt;text&gt;", "plain <text>"),
    ("<article><p>cut off <b", "cut off"), ("<nav>menu</nav>", ""), (None, ""), ("", ""),
]


def test_main_text_of_made_up_pages(spark):
    table = spark.createDataFrame([(i, None, html) for i, (html, _) in enumerate(PAGES)],
                                  "page_id long, url string, html string")
    rows = {r["page_id"]: r for r in main_text.extract_main_text(table).collect()}
    for i, (_, text) in enumerate(PAGES):
        assert rows[i]["text"] == text and rows[i]["n_chars"] == len(text)
    assert main_text.extract_main_text(table.limit(0)).count() == 0


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 100)
    monkeypatch.setattr(neighbours, "PIECE_ROWS", 40)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 7)
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((8, 48)) * 2
    data = [(centres[i % 8] + rng.standard_normal(48)).tolist() for i in range(700)]
    data[100:200] = [data[100]] * 100  # many equal vectors
    rows = [*enumerate(data), (1000, None), (1050, [0.0] * 48), (1100, [float("nan")] * 48), (1150, [None] * 48),
            (1200, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = neighbours.nearest_vectors(table, F.col("vec_id") % 50 == 0, 5).collect()
    matrix = np.array(data)
    lengths = np.sqrt((matrix ** 2).sum(axis=1))
    found, wanted = 0, 0
    for query in range(0, 700, 50):
        scores = (matrix * matrix[query]).sum(axis=1) / (lengths * lengths[query])
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:5]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in out if r["query_id"] == query)
        assert [m[0] for m in mine] == [1, 2, 3, 4, 5]
        assert all(abs(score - scores[i]) < 1e-12 for _, i, score in mine)
        found += len(set(best) & {m[1] for m in mine})
        wanted += 5
    assert len(out) == wanted and found >= 0.9 * wanted
    few = neighbours.nearest_vectors(table.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0, 5)
    assert few.count() == 2
    assert neighbours.nearest_vectors(table.limit(0), F.lit(True), 5).count() == 0


def test_each_length_is_searched_and_sparse_lists_are_made_up_for(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 2)  # lists hold fewer vectors than are asked for
    monkeypatch.setattr(neighbours, "REACH", 0.1)
    rng = np.random.default_rng(9)
    rows = [(i, rng.standard_normal(3 + i % 2).tolist()) for i in range(60)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = neighbours.nearest_vectors(table, F.col("vec_id") < 10, 5).collect()
    assert len(out) == 50
    assert all(r["query_id"] % 2 == r["vec_id"] % 2 and r["query_id"] != r["vec_id"] for r in out)


QUAY = STORY.replace("ferry", "slow train")
LESS_COMMON_PAGES = [
    (f"<html><head><title>T</title><p>{STORY}</p>", STORY),  # the head and body tags may be left out
    (f"<p>{STORY}<p><button>Press<p>{QUAY}", f"{STORY}\n{QUAY}"),
    ("<article><table><tr><th>Name<th>Age<tr><td>Bo<td>7</table></article>", "Name\nAge\nBo\n7"),
    (f"<article><p>{STORY}</p><p class='advert'>Buy</p><p>One <span class='ad'>Buy now</span> two</p></article>", f"{STORY}\nOne two"),
    (f"<article><p>{STORY}</p><section id='related-work'><p>{QUAY}</p></section><div class='related-posts'>{STORY}</div></article>",
     f"{STORY}\n{QUAY}"),
    (f"<body><section><h2>Long</h2><p>{STORY * 5}</p></section><section><h2>Short</h2><p>Tiny.</p></section><div><a href=1>x</a></div>",
     f"Long\n{STORY * 5}\nShort\nTiny."),
    ("<table>" + "<td><div>word " * 20_000, "\n".join(["word"] * 20_000)),  # takes time and memory in proportion
]


def test_main_text_of_less_common_pages():
    for html, text in LESS_COMMON_PAGES:
        assert main_text.main_text(html) == text
