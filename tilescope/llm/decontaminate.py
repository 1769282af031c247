"""Finding near-verbatim benchmark passages in documents.

An item of ``m`` characters counts as leaked where the document holds it within
``EDIT_SHARE`` * ``m`` edits. Texts are compared in lower case with white space as
one space, in UTF-8 bytes.

The q-gram lemma keeps this cheap and exact: an edit spoils at most one of the
grams that tile a document at every ``q``-th byte, so a leaked item of ``m``
bytes with at most ``e`` edits keeps at least ``(m - e - q + 1) // q - e`` of
them, all close to one diagonal (place in the document minus place in the
item). Grams have eight bytes, or four for items under ``LONG_BYTES``, where that
bound would vanish. Shared grams are counted in overlapping diagonal bands. Regions that reach
the bound are counted once more with the grams at every byte, what remains is
aligned by banded dynamic programming, and alignments within the edit budget are
reported.

Items of up to ``WORD_BYTES`` bytes have no edit to spare; they count where the document
holds them as whole words. Null and blank items are left out. Shared grams are counted
in pieces of ``PIECE_GRAMS``, so a long run of one character stays within bounded memory.

The items go to the tasks in blocks of at most about ``BLOCK_BYTES``; every
document is compared with every block. Null and empty documents hold nothing.
Rows with a null document id are reported with it. Repeated rows give repeated
findings. Empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilescope.operators.sizes import measured

EDIT_SHARE = 0.08
#: Items with fewer bytes are found by grams of four bytes, others by grams of eight.
LONG_BYTES = 63
#: Items that are looked up as whole words: with a space on either side they fit into one number.
WORD_BYTES = 6
#: Shared grams that are counted at once.
PIECE_GRAMS = 2_000_000
BLOCK_BYTES = 8_000_000
#: Bytes of documents that are looked up together.
SCAN_BYTES = 2_000_000
_FOLD = np.uint64(0x9E3779B97F4A7C15)
_BITS = 22


def normalise(text: str | None) -> bytes:
    return " ".join((text or "").lower().split()).encode("utf-8", "replace")


def _surviving(size: int, edits: int, gram: int) -> int:
    """Grams that must survive ``edits`` edits of an item of ``size`` bytes."""
    return (size - edits - gram + 1) // gram - edits


def edit_budget(size: int) -> int:
    return int(EDIT_SHARE * size)


def _grams(data: np.ndarray, starts: np.ndarray, gram: int) -> np.ndarray:
    """The ``gram`` bytes, four or eight, from each start as one number."""
    windows = np.lib.stride_tricks.sliding_window_view(data, gram)[starts]
    return windows.view(f"<u{gram}").ravel().astype(np.uint64)


class WordIndex:
    """Items so short that they must occur unchanged, as whole words."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.ids: dict[bytes, list[int]] = {}
        for item, text in items:
            self.ids.setdefault(b" " + text + b" ", []).append(item)
        self.codes = {size: np.array([int.from_bytes(w, "little") for w in self.ids if len(w) == size], np.uint64)
                      for size in {len(w) for w in self.ids}}

    def leaks(self, texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
        for i, text in enumerate(texts):
            data = np.frombuffer(b" " + text + b" ", np.uint8).astype(np.uint64)
            for size, wanted in self.codes.items():
                if len(data) < size:
                    continue
                codes = np.zeros(len(data) - size + 1, np.uint64)
                for place in range(size):
                    codes |= data[place:place + len(codes)] << np.uint64(8 * place)
                for code in np.intersect1d(codes, wanted).tolist():
                    for item in self.ids[code.to_bytes(size, "little")]:
                        yield i, item, 0


class ItemIndex:
    """The grams of one block of benchmark items."""

    def __init__(self, items: list[tuple[int, bytes]], gram: int):
        self.items, self.gram = items, gram
        sizes = [len(text) for _, text in items]
        self.budgets = np.array([edit_budget(n) for n in sizes], dtype=np.int64)
        self.needed = np.array([max(1, _surviving(n, edit_budget(n), gram)) for n in sizes], dtype=np.int64)
        self.width = int(self.budgets.max(initial=0)) + 1
        self.grams = [_byte_grams(text, gram) for _, text in items]
        grams = [_grams(np.frombuffer(text, np.uint8), np.arange(len(text) - gram + 1), gram) for _, text in items]
        every = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)])[order].astype(np.int64)
        self.codes, self.first, self.times = np.unique(every[order], return_index=True, return_counts=True)
        self.likely = np.zeros(1 << _BITS, dtype=bool)
        self.likely[(self.codes * _FOLD) >> np.uint64(64 - _BITS)] = True

    def regions(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, lowest diagonal, highest diagonal) of the regions that
        share enough grams; diagonals count from the start of the text."""
        tiles = [np.arange(0, len(t) - self.gram + 1, self.gram) for t in texts]
        if not len(self.codes) or not sum(map(len, tiles)):
            return
        offsets = np.cumsum([0, *(len(t) for t in texts)])
        starts = np.concatenate([t + o for t, o in zip(tiles, offsets)])
        source = np.repeat(np.arange(len(texts)), [len(t) for t in tiles])
        codes = _grams(np.frombuffer(b"".join(texts), np.uint8), starts, self.gram)
        hit = np.flatnonzero(self.likely[(codes * _FOLD) >> np.uint64(64 - _BITS)])
        at = np.minimum(np.searchsorted(self.codes, codes[hit]), len(self.codes) - 1)
        same = self.codes[at] == codes[hit]
        hit, at = hit[same], at[same]
        upto = np.cumsum(self.times[at])
        counted = []
        first = 0
        while first < len(hit):
            start = upto[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(upto, start + PIECE_GRAMS, side="right")))
            counted.append(self._bands(source[hit[first:last]], starts[hit[first:last]] - offsets[source[hit[first:last]]], at[first:last]))
            first = last
        for text, item, _, shared, low, high in _merged(counted):
            if shared >= self.needed[item]:
                yield int(text), int(item), int(low), int(high)

    def _bands(self, text: np.ndarray, start: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Columns (text, item, band, shared grams, lowest and highest diagonal) for the grams
        found at ``start`` of each text, given their places ``at`` among the items' grams."""
        times = self.times[at]
        which = np.repeat(np.arange(len(at)), times)
        posting = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + self.first[at][which]
        text, item = text[which], self.item[posting]
        diagonal = start[which] - self.place[posting]
        # Bands of twice the largest budget, each starting halfway through the one before.
        half = diagonal // self.width
        return _merged([np.stack([text, item, band, np.ones_like(text), diagonal, diagonal], axis=1) for band in (half, half - 1)])

    def leaks(self, texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(text, item id, edits) of every item that a text holds, once each."""
        best: dict[tuple[int, int], int] = {}
        for text, item, low, high in self.regions(texts):
            budget = int(self.budgets[item])
            if best.get((text, item), budget + 1) == 0:
                continue
            wanted, low, high = self.items[item][1], low - budget, high + budget
            if not _shares_enough(self.grams[item], texts[text][max(0, low):max(0, high + len(wanted))], budget, self.gram):
                continue
            edits = banded_edits(wanted, texts[text], low, high)
            if edits <= min(budget, best.get((text, item), budget)):
                best[text, item] = edits
        for (text, item), edits in best.items():
            yield text, self.items[item][0], edits


def _merged(parts: list[np.ndarray]) -> np.ndarray:
    """Bands of the same text and item in one row each."""
    rows = np.concatenate([*parts, np.zeros((0, 6), np.int64)])
    if not len(rows):
        return rows
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(rows[:, :3], axis=0) != 0).any(axis=1)]))
    return np.column_stack([rows[new, :3], np.add.reduceat(rows[:, 3], new), np.minimum.reduceat(rows[:, 4], new),
                            np.maximum.reduceat(rows[:, 5], new)])


def _byte_grams(text: bytes, gram: int) -> list[bytes]:
    return [text[i:i + gram] for i in range(len(text) - gram + 1)]


def _shares_enough(item: list[bytes], stretch: bytes, edits: int, gram: int) -> bool:
    """Whether the stretch has as many of the item's grams, counted at every
    byte, as ``edits`` edits must leave: each spoils at most ``gram`` of them."""
    there = set(_byte_grams(stretch, gram))
    return sum(map(there.__contains__, item)) >= len(item) - gram * edits


def indexes(items: list[tuple[int, bytes]]) -> list[WordIndex | ItemIndex]:
    """The items by length, each kind under the index that finds all of its leaks."""
    words = [i for i in items if 0 < len(i[1]) <= WORD_BYTES]
    short = [i for i in items if WORD_BYTES < len(i[1]) < LONG_BYTES]
    long = [i for i in items if len(i[1]) >= LONG_BYTES]
    return [*([WordIndex(words)] if words else []), *([ItemIndex(short, 4)] if short else []), *([ItemIndex(long, 8)] if long else [])]


def banded_edits(item: bytes, text: bytes, low: int, high: int) -> int:
    """Fewest edits that turn some stretch of ``text`` into ``item``, among
    alignments whose diagonals stay from ``low`` to ``high``."""
    if item in text[max(0, low):max(0, high) + len(item)]:
        return 0
    width = high - low + 1
    wanted = np.frombuffer(item, np.uint8)
    # Outside the text nothing matches: 256 is no byte.
    window = np.full(len(item) + width, 256, dtype=np.int64)
    start, end = max(0, low), min(len(text), low + len(window))
    if end > start:
        window[start - low:end - low] = np.frombuffer(text, np.uint8)[start:end]
    steps = np.arange(width)
    cost = np.zeros(width, dtype=np.int64)
    for i, byte in enumerate(wanted):
        moved = cost + (window[i:i + width] != byte)
        moved[:-1] = np.minimum(moved[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(moved - steps) + steps
    return int(cost.min())


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """The benchmark's items in blocks of bounded size."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()
        yield [(r["item_id"], text) for r in rows if (text := normalise(r["text"]))]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) and ``benchmark`` (item_id, text) to (doc_id,
    item_id, edits), one row for each item that a document holds."""
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def scan(items: list[tuple[int, bytes]]) -> DataFrame:
        shared = context.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = indexes(shared.value)
            for batch in batches:
                ids, rows, pending, first, size = batch.column(0), [], [], 0, 0
                for at, text in enumerate(batch.column(1)):
                    pending.append(normalise(text.as_py()))
                    size += len(pending[-1])
                    if size >= SCAN_BYTES or at == batch.num_rows - 1:
                        rows += [(ids[first + i].as_py(), item, edits) for index in found for i, item, edits in index.leaks(pending)]
                        pending, first, size = [], at + 1, 0
                columns = zip(*rows, strict=True) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["doc_id", "item_id", "edits"])

        return texts.mapInArrow(run, "doc_id long, item_id long, edits long")

    return reduce(DataFrame.unionByName, map(scan, _blocks(benchmark)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Columns are
    unchanged; rows without an id stay, since no finding can name them."""
    leaked = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(measured(leaked), "doc_id", "left_anti").select(docs.columns)
