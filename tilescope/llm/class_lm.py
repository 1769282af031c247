"""Scoring texts with a class-based n-gram language model.

Each word belongs to one class, and a text's probability is the product, over
its words and a final end token, of the transition from the class before and
the word's emission from its own class.

1. ``count_words`` counts every word of the training texts. The ``COMMON_WORDS``
   commonest ones go to every task. All other words stay in tables, so what the
   driver and the tasks hold doesn't grow with the number of different words.
2. First classes come from ``ITEMS`` units, the commonest words and the endings of
   all others: ``exchange_classes`` moves one unit at a time to the class that
   raises the likelihood of the units' neighbour counts most.
3. Sweeps over all common words and endings follow. Their neighbours are counted
   by class in all training texts, and ``best_classes`` moves each by the same
   gain, until the likelihood no longer rises.
4. ``rare_classes`` does the same once for every other training word, where Spark
   has brought its neighbour counts together. Only words never seen in training
   keep the class of their ending.
5. ``score_documents`` scores whole texts. Steps between common words are summed
   where the text is read; for all others the words' counts and classes arrive by
   joins, which no common word can skew.

Transitions are smoothed with the classes' overall shares, and every class keeps
a share for words never seen in training.

Null and empty texts consist of the end token alone. Repeated rows get equal
scores and count once each in training. Rows with a null id are scored and take
part in training. Without training texts every count is zero. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilescope.session import ensure_checkpoint_dir, work_dir

#: Words and endings that are clustered first, with the end token and a unit for all other endings.
ITEMS = 1024
ITEM_WORDS = 700
CLASSES = 48
SWEEPS = 8
#: Most sweeps over the common words.
WORD_SWEEPS = 5
#: Words in a run of numbered texts.
LINE_WORDS = 2_000_000
#: Bytes of a word's ending.
ENDING = 3
#: Words that every task holds with their counts.
COMMON_WORDS = 100_000
#: Strength of the overall class shares in a transition.
PRIOR = 5.0
#: Added to every word count.
ADD = 0.5
#: Different words that a task counts before it hands them on.
COUNTER_WORDS = 200_000
#: Texts that are scored before they are handed on.
SCORED_TEXTS = 500
END, REST = 0, 1


def words_of(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("text").cast("string"))


def count_words(docs: DataFrame) -> DataFrame:
    """``docs`` (text) to (word binary, n), without the end tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                if len(counts) > COUNTER_WORDS:
                    yield flush()
        yield flush()

    return _texts(docs).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _common_threshold(counts: DataFrame, limit: int) -> int:
    """The smallest count that at most ``limit`` words reach."""
    sizes = counts.select(F.least("n", F.lit(100_000)).alias("n")).groupBy("n").count().orderBy(F.desc("n")).collect()
    total, least = 0, 100_001
    for n, words in sizes:
        total += words
        if total > limit:
            break
        least = n
    return least


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int) -> np.ndarray:
    """Assigns each unit of the neighbour table ``pairs`` (before, after) to a
    class. Unit ``END`` has class 0 to itself."""
    size = len(pairs)
    weight = pairs.sum(axis=0) + pairs.sum(axis=1)
    order = np.argsort(-weight, kind="stable")
    order = order[order != END]
    label = np.zeros(size, dtype=np.int64)
    label[order] = 1 + np.arange(len(order)) % (classes - 1)
    onehot = np.eye(classes)[label]
    table = onehot.T @ pairs @ onehot
    for _ in range(sweeps):
        moved = 0
        for unit in order:
            after = np.bincount(label, pairs[unit], classes)
            before = np.bincount(label, pairs[:, unit], classes)
            own, old = pairs[unit, unit], label[unit]
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            right, left = table.sum(axis=1), table.sum(axis=0)
            n_after, n_before = after.sum() + own, before.sum() + own
            gain = (_xlogx(table + after) - _xlogx(table)).sum(axis=1)
            gain += (_xlogx(table + before[:, None]) - _xlogx(table)).sum(axis=0)
            here = np.diag(table)
            gain += (_xlogx(here + after + before + own) - _xlogx(here + after) - _xlogx(here + before) + _xlogx(here))
            gain -= _xlogx(right + n_after) - _xlogx(right) + _xlogx(left + n_before) - _xlogx(left)
            gain[0] = -np.inf
            new = old if gain[old] >= gain.max() - 1e-9 else int(gain.argmax())
            label[unit] = new
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            moved += new != old
        if moved <= size // 200:
            break
    return label


@dataclass
class ClassModel:
    """What every task needs. Units are the end token, the rest, endings of words and then
    the common words, the commonest first; all other words share the unit of their ending."""

    units: dict[bytes, int]  # by common word
    endings: dict[bytes, int]
    word_counts: np.ndarray  # of the common words
    label: np.ndarray  # class by unit
    transition: np.ndarray  # log10 of class given the class before
    emission_base: np.ndarray  # log10 of a class's smoothed size
    tokens: int
    types: int
    texts: int

    @property
    def first_word(self) -> int:
        return 2 + len(self.endings)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Each word's unit."""
        numbers = np.fromiter(map(self.units.get, words, repeat(-1)), np.int64, len(words))
        others = np.flatnonzero(numbers < 0)
        numbers[others] = [self.endings.get(words[i][-ENDING:], REST) for i in others.tolist()]
        return numbers


def _number_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """``docs`` as long runs of units (line binary), an end token around every text; written."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, pending, size = shared.value, [np.zeros(1, np.int32)], 0

        def flush() -> pa.RecordBatch:
            line = np.concatenate(pending).astype(np.int32).tobytes()
            return pa.RecordBatch.from_arrays([pa.array([line], pa.binary())], ["line"])

        for batch in batches:
            for text in batch.column(0):
                pending += [model.numbers(words_of(text.as_py())).astype(np.int32), np.zeros(1, np.int32)]
                size += len(pending[-2]) + 1
                if size > LINE_WORDS:
                    yield flush()
                    pending, size = [np.zeros(1, np.int32)], 0
        if size:
            yield flush()

    lines = _texts(docs).mapInArrow(run, "line binary").checkpoint()
    shared.destroy()
    return lines


def _pair_counts(lines: DataFrame, group: np.ndarray, groups: int) -> np.ndarray:
    """How often each group of words follows each other; ``group`` is by unit."""
    shared = lines.sparkSession.sparkContext.broadcast(group)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, counts = shared.value, np.zeros(groups * groups, dtype=np.int64)
        for batch in batches:
            for line in batch.column(0):
                path = group[np.frombuffer(line.as_py(), np.int32)].astype(np.int64)
                counts += np.bincount(path[:-1] * groups + path[1:], minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["pair", "n"])

    rows = lines.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    shared.destroy()
    table = np.zeros(groups * groups)
    table[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return table.reshape(groups, groups)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def best_classes(keys: np.ndarray, counts: np.ndarray, label: np.ndarray,
                 table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words in ``keys`` and the class of each that raises the likelihood of
    the class neighbours ``table`` most while all other words stay. A key is
    word * 2 * classes + the class after it, or + classes + the class before it."""
    classes = len(table)
    around = np.concatenate([table.T, table])  # by neighbour cell, then by the word's own class
    plain, sizes = _xlogx(around), np.stack([table.sum(axis=1), table.sum(axis=0)])
    numbers, cells = keys // (2 * classes), keys % (2 * classes)
    starts = np.flatnonzero(np.diff(numbers, prepend=-1))
    words, chosen = numbers[starts], np.empty(len(starts), np.int64)
    ends = np.append(starts[1:], len(keys))
    first = 0
    while first < len(words):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + 50_000, side="right")))
        a, b = starts[first], ends[last - 1]
        cell, n, at = cells[a:b], counts[a:b, None].astype(float), starts[first:last] - a
        old = label[words[first:last]].astype(np.int64)
        own = np.repeat(old, ends[first:last] - starts[first:last])
        gain = _xlogx(around[cell] + n) - plain[cell]
        row = np.arange(len(cell))
        gain[row, own] = plain[cell, own] - _xlogx(np.maximum(around[cell, own] - n[:, 0], 0))
        gain = np.add.reduceat(gain, at, axis=0)
        totals = [np.add.reduceat(n[:, 0] * side, at) for side in (cell < classes, cell >= classes)]
        row = np.arange(len(old))
        for size, total in zip(sizes, totals, strict=True):
            loss = _xlogx(size + total[:, None]) - _xlogx(size)
            loss[row, old] = _xlogx(size[old]) - _xlogx(np.maximum(size[old] - total, 0))
            gain -= loss
        gain[:, sizes[1] == 0] = -np.inf  # all words would move there at once
        gain[:, 0] = -np.inf
        best = gain.argmax(axis=1)
        chosen[first:last] = np.where(gain[row, old] >= gain[row, best] - 1e-9, old, best)
        first = last
    return words, chosen


def _sweep(lines: DataFrame, label: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Every unit's best class, given the classes ``label`` of all units."""
    spark, classes = lines.sparkSession, len(table)
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast((label, table))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = shared.value[0]
        for batch in batches:
            for line in batch.column(0):
                numbers = np.frombuffer(line.as_py(), np.int32).astype(np.int64)
                path = label[numbers]
                keys = np.concatenate([numbers[:-1] * 2 * classes + path[1:],
                                       numbers[1:] * 2 * classes + classes + path[:-1]])
                keys, n = np.unique(keys[keys >= 2 * classes], return_counts=True)
                block = keys // (2 * classes) % blocks
                order = np.argsort(block, kind="stable")
                found, starts = np.unique(block[order], return_index=True)
                parts = np.split(order, starts[1:]) if len(found) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.int64()), pa.array([keys[p].tobytes() for p in parts], pa.binary()),
                     pa.array([n[p].astype(np.int32).tobytes() for p in parts], pa.binary())], ["block", "keys", "n"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for batch in batches:
            keys += [np.frombuffer(x.as_py(), np.int64) for x in batch.column(1)]
            n += [np.frombuffer(x.as_py(), np.int32) for x in batch.column(2)]
        words, chosen = best_classes(*_summed(np.concatenate(keys), np.concatenate(n).astype(np.int64)), *shared.value)
        yield pa.RecordBatch.from_arrays([pa.array([words.astype(np.int32).tobytes()], pa.binary()),
                                          pa.array([chosen.astype(np.int8).tobytes()], pa.binary())], ["words", "chosen"])

    moved = label.copy()
    for words, chosen in (lines.mapInArrow(count, "block long, keys binary, n binary").repartition("block")
                          .mapInArrow(choose, "words binary, chosen binary").collect()):
        moved[np.frombuffer(words, np.int32)] = np.frombuffer(chosen, np.int8)
    shared.destroy()
    return moved


def _likelihood(table: np.ndarray) -> float:
    return float(_xlogx(table).sum() - _xlogx(table.sum(axis=0)).sum() - _xlogx(table.sum(axis=1)).sum())


def rare_classes(docs: DataFrame, model: ClassModel, table: np.ndarray) -> DataFrame:
    """The training words without a unit of their own: (word, n, class, cells). ``cells`` holds
    how often each class stands before the word, and each class of a common word after it."""
    classes, first_word = len(table), model.first_word
    shared = docs.sparkSession.sparkContext.broadcast((model, table))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, found = shared.value[0], Counter()

        def flush() -> pa.RecordBatch:
            words, cells = zip(*found, strict=True) if found else ((), ())
            batch = pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(cells, pa.int32()),
                                                pa.array(found.values(), pa.int64())], ["word", "cell", "n"])
            found.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                words = words_of(text.as_py())
                units = np.concatenate([[END], model.numbers(words), [END]])
                path = model.label[units].tolist()
                rare = (units > END) & (units < first_word)
                found.update((words[i - 1], classes + path[i - 1]) for i in np.flatnonzero(rare).tolist())
                found.update((words[i - 1], path[i + 1]) for i in np.flatnonzero(rare[:-1] & ~rare[1:]).tolist())
                if len(found) > COUNTER_WORDS:
                    yield flush()
        yield flush()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, table = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            words, cells = batch.column(0).to_pylist(), batch.column(2)
            entries = cells.flatten()
            own = model.label[[model.endings.get(w[-ENDING:], REST) for w in words]]
            place = np.repeat(np.arange(len(words)), cells.value_lengths().to_numpy())
            keys = place * 2 * classes + entries.field("cell").to_numpy()
            _, chosen = best_classes(keys, entries.field("n").to_numpy(), own, table)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(chosen, pa.int32()), cells],
                                             ["word", "n", "class", "cells"])

    cells = "cells array<struct<cell: int, n: bigint>>"
    # Dealt by word, so that both groupings need no further shuffle.
    around = (_texts(docs).mapInArrow(count, "word binary, cell int, n long").repartition("word").groupBy("word", "cell")
              .agg(F.sum("n").alias("n")).groupBy("word").agg(F.collect_list(F.struct("cell", "n")).alias("cells")))
    # Every word has a class before it, so these sums are the words' counts.
    before = F.filter("cells", lambda c: c["cell"] >= classes)
    total = F.aggregate(before, F.lit(0).cast("long"), lambda sum_, c: sum_ + c["n"])
    rare = around.select("word", total.alias("n"), "cells").mapInArrow(
        choose, f"word binary, n long, class int, {cells}").checkpoint()
    shared.destroy()
    return rare


def fit_class_model(docs: DataFrame, counts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """Learns classes and transitions from ``docs`` (text), whose words ``counts`` holds:
    the model and the table of rare words, see ``rare_classes``."""
    texts = docs.count()
    least = _common_threshold(counts, COMMON_WORDS)
    common = counts.where(F.col("n") >= least).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    words = common["word"].to_pylist()
    top = counts.sparkSession.createDataFrame([(w,) for w in words[:ITEM_WORDS]], "word binary")
    ending = F.when(F.octet_length("word") > ENDING, F.expr(f"substring(word, -{ENDING}, {ENDING})")).otherwise(
        F.col("word"))
    largest = (counts.join(F.broadcast(top), "word", "left_anti").groupBy(ending.alias("ending"))
               .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ending").limit(ITEMS - ITEM_WORDS - 2).collect())
    endings = {bytes(r["ending"]): 2 + i for i, r in enumerate(largest)}
    first_word = 2 + len(endings)
    items = first_word + min(ITEM_WORDS, len(words))
    # Common words beyond the first ones start with their ending.
    start = np.concatenate([np.arange(items), [endings.get(w[-ENDING:], REST) for w in words[ITEM_WORDS:]]]).astype(np.int64)

    model = ClassModel({w: first_word + i for i, w in enumerate(words)}, endings, common["n"].to_numpy().astype(float),
                       np.zeros(len(start), np.int8), np.zeros((1, 1)), np.zeros(1), 0, 0, texts)
    lines = _number_texts(docs, model)
    classes = min(CLASSES, items)
    label = exchange_classes(_pair_counts(lines, start, items), classes, SWEEPS)[start].astype(np.int8)
    table = _pair_counts(lines, label, classes)
    for _ in range(WORD_SWEEPS):
        moved = _sweep(lines, label, table)
        after = _pair_counts(lines, moved, classes)
        if _likelihood(after) <= _likelihood(table):
            break
        label, table = moved, after
    model.label = label

    rare = rare_classes(docs, model, table)
    # Steps between common words come from the lines, all others from the rare words' neighbours.
    apart = label.astype(np.int64)
    apart[REST:first_word] = classes
    table = _pair_counts(lines, apart, classes + 1)[:classes, :classes]
    members = np.bincount(label[[END, *range(first_word, len(label))]], minlength=classes)
    mass = np.bincount(label[first_word:], model.word_counts, classes)
    mass[0] = texts
    for row in rare.groupBy("class").agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n")).collect():
        members[row["class"]] += row["words"]
        mass[row["class"]] += row["n"]
    for own, cell, n in (rare.select("class", F.inline("cells")).groupBy("class", "cell").agg(F.sum("n")).collect()):
        table[(own, cell) if cell < classes else (cell - classes, own)] += n
    model.tokens, model.types = int(mass.sum()), int(members.sum()) if texts else 0
    share = (mass + 1) / (mass.sum() + classes)
    model.transition = np.log10((table + PRIOR * share) / (table.sum(axis=1, keepdims=True) + PRIOR))
    model.emission_base = np.log10(mass + ADD * (members + 1))
    model.emission_base[0] = np.log10(texts + ADD)  # the end token is the only member of its class
    return model, rare


def _with_class(steps: DataFrame, rare: DataFrame, side: str) -> DataFrame:
    """``steps`` with the learned class of the word on that side, where a rare word stands there."""
    word, own = f"{side}_word", f"{side}_class"
    learned = rare.select(F.col("word").alias(word), F.col("class").alias("_learned"), F.col("n").alias(f"{side}_n"))
    joined = steps.where(F.col(word).isNotNull()).join(learned, word, "left").withColumn(own, F.coalesce("_learned", own))
    return joined.drop("_learned").unionByName(steps.where(F.col(word).isNull()), allowMissingColumns=True)


def score_documents(docs: DataFrame, learn: Column) -> DataFrame:
    """Scores every text of ``docs`` (doc_id, text), learning from the rows where
    ``learn`` holds: (doc_id, learned, n_tokens, n_known, train_tokens,
    base_score, score, perplexity). ``base_score`` is the log10 probability by
    word counts alone, ``score`` the model's."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    learned = F.coalesce(learn, F.lit(False))
    training = docs.where(learned)
    counts = count_words(training).checkpoint()
    model, rare = fit_class_model(training, counts)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        log_counts = np.log10(model.word_counts + ADD)
        end = np.log10(model.texts + ADD)
        moves = model.transition - model.emission_base
        for batch in (b.slice(i, SCORED_TEXTS) for b in batches for i in range(0, b.num_rows, SCORED_TEXTS)):
            rows, steps, offsets, named = [], [[] for _ in range(4)], [0], [None]
            for text in batch.column(2):
                words = words_of(text.as_py())
                units = np.concatenate([[END], model.numbers(words), [END]])
                path = model.label[units].astype(np.int64)
                seen = units[units >= model.first_word] - model.first_word
                other = (units > END) & (units < model.first_word)
                apart = other[:-1] | other[1:]
                at = np.flatnonzero(apart)
                # Where ``named`` holds each other word; 0, a null, stands for common words.
                place = np.where(other, len(named) - 1 + np.cumsum(other), 0)
                named += [words[i - 1] for i in np.flatnonzero(other).tolist()]
                for column, values in zip(steps, (place[at], path[at], place[at + 1], path[at + 1]), strict=True):
                    column.append(values)
                offsets.append(offsets[-1] + len(at))
                rows.append((len(words) + 1, len(seen) + (model.texts > 0), log_counts[seen].sum() + end,
                             moves[path[:-1][~apart], path[1:][~apart]].sum()))
            names = pa.array(named, pa.binary())
            before, before_class, after, after_class = [pa.array(np.concatenate(c).astype(np.int32)) for c in steps]
            moved_by = pa.StructArray.from_arrays([names.take(before), before_class, names.take(after), after_class],
                                                  ["before_word", "before_class", "after_word", "after_class"])
            n, known, seen, moved = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(known, pa.int64()),
                 pa.array(seen, pa.float64()), pa.array(moved, pa.float64()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), moved_by)],
                ["doc_id", "learned", "n_tokens", "known", "seen", "moves", "steps"])

    scored = docs.select("doc_id", learned.alias("learned"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, learned boolean, n_tokens long, known long, seen double, moves double, "
             "steps array<struct<before_word: binary, before_class: int, after_word: binary, after_class: int>>")
    # Written by column, which takes far less room than a checkpoint of these nested rows.
    path = f"{work_dir(spark, 'language_model')}/scored"
    scored.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    shared.destroy()
    scored = spark.read.parquet(path)
    moves = model.transition - model.emission_base
    table = spark.createDataFrame([(i, j, float(m)) for i, row in enumerate(moves) for j, m in enumerate(row)],
                                  "before_class int, after_class int, move double")
    steps = _with_class(_with_class(scored.select("row", F.inline("steps")), rare, "before").drop("before_n"), rare, "after")
    counted = F.when(F.col("after_word").isNotNull(), F.log10(F.coalesce("after_n", F.lit(0)) + ADD)).otherwise(0.0)
    tail = steps.join(F.broadcast(table), ["before_class", "after_class"]).groupBy("row").agg(
        F.sum(counted).alias("tail"), F.sum("move").alias("tail_moves"),
        F.count_if(F.col("after_n") > 0).alias("tail_known"))
    numerators = F.col("seen") + F.coalesce("tail", F.lit(0.0))
    size = float(np.log10(model.tokens + ADD * (model.types + 1)))
    return scored.drop("steps").join(tail, "row", "left").select(
        "doc_id", "learned", "n_tokens", (F.col("known") + F.coalesce("tail_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (numerators - F.col("n_tokens") * F.lit(size)).alias("base_score"),
        (numerators + F.col("moves") + F.coalesce("tail_moves", F.lit(0.0))).alias("score"),
    ).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
