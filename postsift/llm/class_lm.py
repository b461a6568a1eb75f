"""A class-based bigram language model with classes found by exchange clustering.

``P(word | previous) = P(class | previous class) * P(word | class)``. Every word
of the training texts has a class. The exchange algorithm clusters the most
frequent words first: each moves to the class that most raises the likelihood of
the bigrams, until none moves. Then all words move in rounds, each to the class
under which the classes of its neighbours are most likely. Every class leaves
room for unseen words, so the probabilities of all known words and one unknown
word sum to one after every history.

Words are told apart by 64-bit hashes of their lower-cased bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsift.llm.texts import Block, blocks, lowered, mixed, prefix_sums, span_hashes, words
from postsift.session import stored

# The end of a text is a token; its own class also stands before the first word.
END = int(mixed(np.zeros(1, np.uint64) + np.uint64(1)).view(np.int64)[0])
MERGE_ROWS = 1 << 21


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts in order, each text closed by ``END``, and each text's first place."""
    data = lowered(block.data)
    starts, ends = words(block)
    hashes = span_hashes(prefix_sums(data), starts, ends).view(np.int64)
    upto = np.searchsorted(starts, block.bounds[1:], "left")
    return np.insert(hashes, upto, END), np.append(0, upto + np.arange(1, len(upto) + 1))


def _counted(batches: Iterator[pa.RecordBatch], keys: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Counts of each of the ``keys`` of the tokens, summed over the partition in memory of bounded size."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        for block in blocks(batch.column(0)):
            held.append(np.unique(keys(tokens(block)[0]), return_counts=True))
            if sum(len(w) for w, _ in held) > MERGE_ROWS:
                held = [_merged(held)]
                if len(held[0][0]) > MERGE_ROWS // 2:
                    yield _record(word=held[0][0], n=held[0][1])
                    held = []
    if held:
        w, n = _merged(held)
        yield _record(word=w, n=n)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
    return found, np.bincount(at, np.concatenate([n for _, n in parts]), len(found)).astype(np.int64)


def _record(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def exchange_classes(bigrams: np.ndarray, classes: int, fixed: int, sweeps: int = 15) -> np.ndarray:
    """The class of each word, from counts ``bigrams[previous, next]``.

    The last ``fixed`` words keep a class each, numbered after the others.
    Words start dealt over the classes in the given order.
    """
    n = len(bigrams)
    free = n - fixed
    k = min(classes, max(free, 0))
    of = np.append(np.arange(free) % max(k, 1), k + np.arange(fixed))
    member = np.eye(k + fixed)[of]
    table = member.T @ bigrams @ member

    def value(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1e-300))

    for _ in range(sweeps):
        moved = 0
        for w in range(free):
            own, loop = of[w], bigrams[w, w]
            member[w, own] = 0
            out, into = bigrams[w] @ member, bigrams[:, w] @ member
            table[own] -= out
            table[:, own] -= into
            table[own, own] -= loop
            gain = (value(table[:k] + out) - value(table[:k])).sum(1)
            gain += (value(table[:, :k] + into[:, None]) - value(table[:, :k])).sum(0)
            both = np.arange(k)
            diagonal = table[both, both]
            gain += (value(diagonal + out[:k] + into[:k] + loop) - value(diagonal + out[:k])
                     - value(diagonal + into[:k]) + value(diagonal))
            # Whatever the choice, the word's neighbours keep their bigrams with it.
            rows, columns = (table.sum(1) + into)[:k], (table.sum(0) + out)[:k]
            gain -= (value(rows + out.sum() + loop) - value(rows)) + (value(columns + into.sum() + loop) - value(columns))
            best = int(gain.argmax())
            if gain[best] <= gain[own] + 1e-9:
                best = own
            moved += best != own
            of[w] = best
            table[best] += out
            table[:, best] += into
            table[best, best] += loop
            member[w, best] = 1
        if not moved:
            break
    return of


class Lookup(NamedTuple):
    """Classes of some words, by their sorted hashes."""

    words: np.ndarray
    classes: np.ndarray

    def find(self, seq: np.ndarray) -> np.ndarray:
        """The class of each word, or -1."""
        at = np.minimum(np.searchsorted(self.words, seq), len(self.words) - 1)
        return np.where(self.words[at] == seq, self.classes[at], -1)


class Cells(NamedTuple):
    """A word and the class of a neighbour in one number.

    The low bits hold the neighbour's class, plus ``size`` if it stands before
    the word; the others are the word's.
    """

    size: int

    @property
    def bits(self) -> int:
        return (2 * self.size - 1).bit_length()

    def of(self, words: np.ndarray, before: bool, classes: np.ndarray | int = 0) -> np.ndarray:
        return (words >> self.bits << self.bits) + (self.size * before + classes)

    def known(self, texts: DataFrame, lookup: Lookup) -> DataFrame:
        """(word, n): how often each cell occurs with a neighbour that ``lookup`` has."""
        shared = texts.sparkSession.sparkContext.broadcast(lookup)

        def keys(seq: np.ndarray) -> np.ndarray:
            previous, classes = np.append(END, seq[:-1]), shared.value.find(seq)
            before = np.append(shared.value.find(np.array([END])), classes[:-1])
            return np.concatenate([self.of(previous, False, classes)[classes >= 0],
                                   self.of(seq, True, before)[before >= 0]])

        return texts.mapInArrow(lambda batches: _counted(batches, keys), "word long, n long")

    def others(self, texts: DataFrame, lookup: Lookup, classes: DataFrame, settled: bool = False) -> DataFrame:
        """(word, n): the cells of all other neighbours. None of these is common, so no key of the join is hot.

        ``settled`` asks for one cell of each bigram of two such words, as ``settled_table`` needs them.
        """
        shared = texts.sparkSession.sparkContext.broadcast(lookup)

        def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in blocks(batch.column(0)):
                    seq = tokens(block)[0]
                    previous, rare = np.append(END, seq[:-1]), shared.value.find(seq) < 0
                    before = np.append(False, rare[:-1])
                    if settled:
                        rare, before = rare & before, np.zeros(len(seq), bool)
                    yield _record(word=np.concatenate([seq[rare], previous[before]]), cell=np.concatenate(
                        [self.of(previous[rare], False), self.of(seq[before], True)]))

        return texts.mapInArrow(pairs, "word long, cell long").join(
            classes.select("word", "class").hint("shuffle_hash"), "word").select(
            (F.col("cell") + F.col("class")).alias("word"), F.lit(1).cast("long").alias("n"))

    def moved(self, cells: DataFrame, classes: DataFrame, table: np.ndarray | None) -> DataFrame:
        """``classes`` (word, n, class) after each word moved to its best class by the bigrams of classes ``table``.

        Without a table no word moves, and cells count on whichever side the
        neighbour stands. Rows of class -1 hold the new bigram counts: ``word`` is
        the place in the table.
        """
        size, bits = self.size, self.bits
        if table is not None:
            smooth = table + 0.1
            fit = np.concatenate([np.log(smooth / smooth.sum(1, keepdims=True)).T, np.log(smooth / smooth.sum(0))])
            fit = fit[:, :size - 1].astype(np.float32)

        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, own = [], []
            for batch in batches:
                word, n, of = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                held.append((word[of < 0], n[of < 0]))
                own.append(np.stack([word, n, of])[:, of >= 0])
            if not own:
                return
            words_ = np.concatenate(own, 1)
            word, n, of = words_[:, np.argsort(words_[0])]
            cell, times = _merged(held)
            at, key = np.searchsorted(word >> bits, cell >> bits), cell & ((1 << bits) - 1)
            firsts = np.flatnonzero(np.diff(at, prepend=-1))
            for low in range(0, len(firsts) if table is not None else 0, 1 << 14):
                own_firsts = firsts[low:low + (1 << 14)]
                upto = firsts[low + (1 << 14)] if low + (1 << 14) < len(firsts) else len(at)
                scores = fit[key[own_firsts[0]:upto]] * times[own_firsts[0]:upto, None].astype(np.float32)
                of[at[own_firsts]] = np.add.reduceat(scores, own_firsts - own_firsts[0]).argmax(1)
            of[word == END] = size - 1
            after = key < size
            found = np.bincount(of[at[after]] * size + key[after], times[after], size * size)
            if table is None:
                found += np.bincount((key[~after] - size) * size + of[at[~after]], times[~after], size * size)
            yield _record(word=np.arange(size * size), n=found.astype(np.int64), **{"class": np.full(size * size, -1)})
            if table is not None:
                yield _record(word=word, n=n, **{"class": of})

        rows = cells.withColumn("class", F.lit(-1).cast("long")).unionByName(classes)
        return rows.repartition(F.shiftright("word", bits)).mapInArrow(move, "word long, n long, class long")

    def table(self, moved: DataFrame) -> np.ndarray:
        """The bigram counts of classes in a result of ``moved``."""
        found = moved.where("class = -1").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
        table = np.zeros(self.size ** 2)
        table[found["word"].to_numpy(np.int64)] = found["n"]
        return table.reshape(self.size, -1)

    def settled_table(self, texts: DataFrame, lookup: Lookup, classes: DataFrame) -> np.ndarray:
        """The bigram counts of classes once words no longer move.

        Each bigram makes one cell. If ``lookup`` has both words, the cell is that of a
        stand-in for all words of the first one's class, so few rows are shuffled.
        """
        spark = texts.sparkSession
        shared = spark.sparkContext.broadcast(lookup)

        def keys(seq: np.ndarray) -> np.ndarray:
            previous, after = np.append(END, seq[:-1]), shared.value.find(seq)
            before = np.append(shared.value.find(np.array([END])), after[:-1])
            both, first, second = (before >= 0) & (after >= 0), (before < 0) & (after >= 0), (before >= 0) & (after < 0)
            return np.concatenate([self.of(before[both] << self.bits, False, after[both]),
                                   self.of(previous[first], False, after[first]),
                                   self.of(seq[second], True, before[second])])

        near = texts.mapInArrow(lambda batches: _counted(batches, keys), "word long, n long").unionByName(
            self.others(texts, lookup, classes, settled=True))
        stand_ins = spark.range(self.size).select(
            F.shiftleft("id", self.bits).alias("word"), F.lit(0).cast("long").alias("n"), F.col("id").alias("class"))
        return self.table(self.moved(near, classes.unionByName(stand_ins), None))


@dataclass
class ClassModel:
    """``lookup`` has the frequent words' classes, ``counts`` and ``emit`` their counts and log10 P(word | class).

    The last class is that of the end of a text. ``step`` has log10 P(class |
    previous class); its last row follows an unseen word, its last column is the
    probability of one. ``sizes`` are the classes' denominators.
    """

    lookup: Lookup
    counts: np.ndarray
    emit: np.ndarray
    step: np.ndarray
    sizes: np.ndarray
    total: int
    types: int
    discount: float

    def local_scores(self, block: Block) -> dict[str, np.ndarray | pa.Array]:
        """Each text's sums over the words known here, and its other words with their neighbours' classes."""
        seq, first = tokens(block)
        at = np.minimum(np.searchsorted(self.lookup.words, seq), len(self.lookup.words) - 1)
        here = self.lookup.words[at] == seq
        classes = np.where(here, self.lookup.classes[at], -1)
        previous = np.append(len(self.sizes) - 1, classes[:-1])
        following = np.append(classes[1:], -1)
        score = np.where(here, self.emit[at], 0) + np.where(here & (previous >= 0), self.step[previous, classes], 0)
        known = here & (self.counts[at] > 0)
        base = np.where(here, np.log10(self.counts[at] + 0.1), 0)
        rare = np.flatnonzero(~here)
        ends = np.searchsorted(rare, first)
        others = pa.StructArray.from_arrays([pa.array(x[rare]) for x in (seq, previous, following)],
                                            names=["word", "previous", "following"])
        return {"n_tokens": np.diff(first), "known": np.add.reduceat(known.astype(np.int64), first[:-1]),
                "base": np.add.reduceat(base, first[:-1]), "score": np.add.reduceat(score, first[:-1]),
                "rare": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), others)}

    def rare_score(self, n: Column, of: Column, previous: Column, following: Column) -> Column:
        """log10 P(word | previous), and of the next word's class if that is known; a null ``n`` is an unseen word."""
        steps, width = F.lit(self.step.ravel().tolist()), len(self.step)
        emit = F.when(n.isNull(), 0.0).otherwise(F.log10((n - self.discount) / F.get(F.lit(self.sizes.tolist()), of.cast("int"))))
        return (emit + F.get(steps, (previous * width + of).cast("int"))
                + F.when(following >= 0, F.get(steps, (of * width + following).cast("int"))).otherwise(0.0))


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The words of the highest counts, at most ``most``; words of equal count are in or out together."""
    sizes = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words"))
    upto = F.sum("words").over(Window.orderBy(F.desc("n")))
    least = sizes.withColumn("upto", upto).where(F.col("upto") <= most).agg(F.min("n")).first()[0]
    return counts.where(F.col("n") >= least) if least else counts.limit(0)


def train(texts: DataFrame, text_col: str, clustered: int = 1000, classes: int = 40,
          frequent: int = 250_000, rounds: int = 2) -> tuple[ClassModel, DataFrame]:
    """The model and the table (word, n, class) of all words of ``texts``.

    Every word counts and has a class. The ``clustered`` most frequent words
    start the classes; then all words move, in ``rounds``. The driver receives
    the ``frequent`` most frequent words and the bigram counts of the
    ``clustered``, whatever the input's size.
    """
    spark, texts = texts.sparkSession, texts.select(text_col)
    counts = stored(texts.mapInArrow(lambda batches: _counted(batches, lambda seq: seq), "word long, n long").groupBy(
        "word").agg(F.sum("n").alias("n")), "word-counts")
    total, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(clustered).toPandas()
    names = np.append(top["word"].to_numpy(np.int64), END)
    closed, opened = len(names) - 1, len(names)
    order = np.argsort(names)
    shared = spark.sparkContext.broadcast(Lookup(names[order], order))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((opened + 1) ** 2, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                core = shared.value.find(tokens(block)[0])
                core[core < 0] = opened
                held += np.bincount(np.append(closed, core[:-1]) * (opened + 1) + core, minlength=len(held))
        cells = np.flatnonzero(held)
        yield _record(cell=cells, n=held[cells])

    found = texts.mapInArrow(pairs, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    bigrams = np.zeros((opened + 1) ** 2)
    bigrams[found["cell"].to_numpy(np.int64)] = found["n"]
    bigrams = bigrams.reshape(opened + 1, -1)
    cells = Cells(max(1, min(classes, closed)) + 1)
    of = np.append(exchange_classes(bigrams, classes, fixed=2)[:closed], cells.size - 1)
    member = np.eye(cells.size)[of]
    table = member.T @ bigrams[:opened, :opened] @ member

    lookup, placed = Lookup(names[order], of[order]), counts.withColumn(
        "class", F.when(F.col("word") == END, cells.size - 1).otherwise(0).cast("long"))
    for turn in range(rounds):
        near = cells.known(texts, lookup)
        if turn:
            near = near.unionByName(cells.others(texts, lookup, placed))
        moved = stored(cells.moved(near, placed, table), "word-classes")
        table, placed = cells.table(moved), moved.where("class >= 0")
        top = _most_frequent(placed.where(F.col("word") != END), frequent).toPandas().sort_values("word")
        at = np.searchsorted(top["word"].to_numpy(np.int64), END)
        lookup = Lookup(*(np.insert(top[c].to_numpy(np.int64), at, x) for c, x in (("word", END), ("class", cells.size - 1))))

    table = cells.settled_table(texts, lookup, placed)
    ends = int(table[:, -1].sum())
    numbers = np.insert(top["n"].to_numpy(np.int64), at, ends)
    words_ = placed.where(F.col("word") != END)
    ones, twos = words_.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    discount = min(0.9, max(0.1, ones / (ones + 2 * twos))) if ones else 0.5
    sizes, kinds = np.ones(cells.size), np.zeros(cells.size)
    for c, n, own in words_.groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect():
        sizes[c], kinds[c] = n + 1, own
    share = (table.sum(0) + 0.1) / (table.sum(0) + 0.1).sum()
    step = np.vstack([(table + 5 * share) / (table.sum(1, keepdims=True) + 5), share])
    unseen = np.append((discount * kinds + 1)[:-1] / sizes[:-1], 0.0)
    step = np.log10(np.column_stack([step, step @ unseen]))
    emit = np.where(lookup.words == END, 0.0, np.log10(np.maximum(numbers - discount, 0.1) / sizes[lookup.classes]))
    return ClassModel(lookup, numbers, emit, step, sizes, total, types, discount), placed


LOCAL = "n_tokens long, known long, base double, score double, rare array<struct<word: long, previous: long, following: long>>"


def score(docs: DataFrame, id_col: str, text_col: str, model: ClassModel, counts: DataFrame) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs``.

    ``score`` is the log10 probability of the text and its end under the model,
    ``base_score`` that under smoothed word counts. Null texts count as empty.
    Words outside the model's frequent ones are looked up by a join; none of
    them is common, so no key is hot.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                sums = shared.value.local_scores(block)
                ids = batch.column(0).slice(block.first, len(block.bounds) - 1)
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c) if isinstance(c, np.ndarray) else c
                                                         for c in sums.values())], names=["id", *sums])

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sums = stored(texts.mapInArrow(local, f"id {id_type}, {LOCAL}").withColumn(
        "row", F.monotonically_increasing_id()), "text-scores")
    rare = sums.select("row", F.posexplode("rare").alias("at", "token")).select("row", "at", "token.*").join(
        counts, "word", "left").withColumn("class", F.coalesce("class", F.lit(len(model.sizes))))
    last = F.lag("class").over(Window.partitionBy("row").orderBy("at"))
    rare = rare.withColumn("previous", F.when(F.col("previous") >= 0, F.col("previous")).otherwise(last))
    looked_up = rare.groupBy("row").agg(
        F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("more_base"),
        F.sum(model.rare_score(*map(F.col, ("n", "class", "previous", "following")))).alias("more_score"))
    norm = float(np.log10(model.total + 0.1 * (model.types + 1)))
    zero = F.lit(0)
    return sums.join(looked_up, "row", "left").select(
        "id", "n_tokens", (F.col("known") + F.coalesce("more_known", zero)).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", zero) - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", zero)).alias("score"))
