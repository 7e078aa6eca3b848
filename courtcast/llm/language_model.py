"""Log-probabilities of texts under a hashed maximum-entropy language model.

A word's probability is that of its class, which follows from its spelling,
times that of the word within its class. Both are softmaxes. The class has
hashed features of the word before (the word itself and its class) and of the
class of the word before that one (skipping one); the word within its class has
the class of the word before.

How often each word stood before and after each class is all that training
needs to know of the texts. These counts are a table with every word of the
corpus, so the model grows with it. Every update round goes over that whole
table: tasks climb the gradient for the weights of their own words and return
that of the weights all words share, which has a fixed size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtcast.llm.text_batches import text_slices
from courtcast.session import cut_lineage

CLASSES = 64
#: A word's code is 50 bits of its hash, then its class; the last 7 bits are free for a neighbour's class and side.
NEIGHBOURS = 2 * CLASSES
#: What stands before a text, as a word of class 0.
START = 1 << 60
#: At most this many of the commonest words are sent to all tasks.
HEAD_WORDS = 1 << 17
#: Pairs of a word and a class seen less often have no weight of their own, as it would only fit single texts.
LEAST_SEEN = 2
#: Strength of the pull of every weight towards zero.
RIDGE = 1.0
ROUNDS = 4
#: Gradient steps on a word's own weights in each round.
STEPS = 5
#: Words before a position whose class weights are held at a time.
BLOCK = 1 << 13
#: Text worked on at a time; every word of it takes some 200 bytes of arrays.
SLICE_BYTES = 4 << 20
#: Distinct pairs a task gathers before it passes them on.
GATHERED_PAIRS = 1 << 21
#: The token that closes a text; no word is empty.
END = ""
#: Words' own weights are kept as whole multiples of this.
UNIT = np.float32(1 / 1024)
_WEIGHT = np.dtype([("key", "u1"), ("weight", "<i2")])


def word_class(word: str) -> int:
    """Class 0 has the end of a text alone; other words part by their last letters."""
    return 0 if word == END else 1 + zlib.crc32(word[-2:].encode()) % (CLASSES - 1)


def class_of(codes: np.ndarray) -> np.ndarray:
    """The classes within word codes."""
    return (codes >> 7) & (CLASSES - 1)


def word_codes(words: list[str]) -> np.ndarray:
    """Code of every word. Working it out takes no longer than looking it up would."""
    endings: dict[str, int] = {}
    for ending in {w[-2:] for w in words}:
        endings[ending] = word_class(ending)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words), np.uint64, len(words))
    codes = (hashes >> np.uint64(1)).view(np.int64) & -(NEIGHBOURS * CLASSES)
    return codes | np.fromiter((endings[w[-2:]] for w in words), np.int64, len(words)) << 7


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the distinct words, which of them stands at each position, and the offsets of the texts, each closed by an end token."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    # A closing space splits off one empty word; a text without words is that word already.
    closed = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(texts, "", " "))
    split = pc.ascii_split_whitespace(closed)
    coded = split.flatten().dictionary_encode()
    offsets = split.offsets.to_numpy().astype(np.int64)
    return word_codes(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), coded.indices.to_numpy(), offsets - offsets[0]


def places(codes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where each code is in ``known`` (sorted codes), or the length of ``known``."""
    at = np.searchsorted(known, codes)
    return np.where(np.append(known, -1)[at] == codes, at, len(known))


def earlier(values: np.ndarray, offsets: np.ndarray, start: int) -> np.ndarray:
    """For each position the value of the one before it in its text, or ``start``."""
    before = np.roll(values, 1)
    before[offsets[:-1]] = start
    return before


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sums of their values; fast where ``keys`` are a few sorted runs."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values[:0]


def packed(numbers: np.ndarray) -> bytes:
    """Compressed 64-bit integers, after how many they are."""
    return len(numbers).to_bytes(8, "little") + pa.compress(numbers.tobytes(), "zstd", asbytes=True)


def unpacked(numbers: bytes) -> np.ndarray:
    """What ``packed`` was given."""
    return np.frombuffer(pa.decompress(numbers[8:], 8 * int.from_bytes(numbers[:8], "little"), "zstd", asbytes=True), np.int64)


def count_neighbours(texts: DataFrame, text_col: str) -> DataFrame:
    """How often each word stood after and before each class, over all ``texts``.

    Rows hold sorted ``pairs`` and how often each was ``seen``, as compressed
    64-bit integers, with all pairs of a word in one row. A pair is a word's code with the class
    before it, or with CLASSES plus the class after it. Negative pairs count
    classes two places apart.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, seen = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _, part in text_slices(batches, text_col, SLICE_BYTES):
            words, at, offsets = text_words(part)
            codes = words[at]
            before = earlier(codes, offsets, START)
            group = class_of(codes)
            last = class_of(before)
            skipped = -1 - (earlier(last, offsets, 0) * CLASSES + group)
            more = np.unique(np.concatenate([codes | last, before | CLASSES | group, skipped]), return_counts=True)
            pairs, seen = summed(np.concatenate([pairs, more[0]]), np.concatenate([seen, more[1]]))
            if len(pairs) > GATHERED_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(seen)], names=["pair", "seen"])
                pairs, seen = pairs[:0], seen[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(seen)], names=["pair", "seen"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = seen = np.zeros(0, np.int64)
        for batch in batches:
            pairs = np.concatenate([pairs, batch["pair"].to_numpy()])
            seen = np.concatenate([seen, batch["seen"].to_numpy()])
            # The last word may go on in the next batch.
            whole = np.searchsorted(pairs, pairs[-1] & -NEIGHBOURS) if len(pairs) else 0
            if whole:
                yield row(pairs[:whole], seen[:whole])
                pairs, seen = pairs[whole:], seen[whole:]
        if len(pairs):
            yield row(pairs, seen)

    def row(pairs: np.ndarray, seen: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([packed(x)], pa.binary()) for x in (pairs, seen)], names=["pairs", "seen"])

    # All pairs of a word meet in one shuffle and are summed up there; a word has few, however frequent it is.
    return (texts.select(text_col).mapInArrow(count, "pair long, seen long")
            .withColumn("word", F.col("pair").bitwiseAND(F.lit(-NEIGHBOURS))).repartition("word")
            .groupBy("word", "pair").agg(F.sum("seen").alias("seen")).select("pair", "seen")
            .sortWithinPartitions("pair").mapInArrow(pack, "pairs binary, seen binary"))


class Words:
    """The words of a row of neighbour counts, with matrices of how often each class stood before and after them."""

    def __init__(self, pairs: bytes, seen: bytes):
        pairs, seen = unpacked(pairs), unpacked(seen)
        self.skips = pairs[pairs < 0], seen[pairs < 0]
        pairs, seen = pairs[pairs >= 0], seen[pairs >= 0]
        codes = pairs & -NEIGHBOURS
        first = np.diff(codes, prepend=-1) != 0
        self.codes, owner = codes[first], np.cumsum(first) - 1
        near = np.zeros((len(self.codes), NEIGHBOURS))
        near[owner, pairs & (NEIGHBOURS - 1)] = seen
        self.before, self.after = near[:, :CLASSES], near[:, CLASSES:]
        self.group = class_of(self.codes)
        self.count = self.before.sum(1)
        # As contexts, the start of a text has nothing before it, and its end has nothing after it.
        self.contexts = np.where(self.group[:, None] > 0, self.before, 0)
        self.contexts[self.codes == START, 0] = self.after[self.codes == START].sum(1)


def ascent(seen: np.ndarray, expected: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A step along the gradient of the ridge-penalised likelihood, scaled by its curvature and at most 1."""
    return np.clip((seen - expected - RIDGE * weights) / (expected + RIDGE), -1, 1)


def climb(words: Words, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's own weights for the class after it, and how often the model then expects (last, skipped, next) classes.

    ``shared`` has the weights of the class before and of the class skipped,
    by next class. The expected counts have its shape.
    """
    # Scores are logarithms of shares and a few bounded steps, so no exponential overflows. As they are sums,
    # the totals over next classes are matrix products of exponentials.
    by_last, by_skipped = np.exp(shared)
    own = np.zeros((len(words.codes), CLASSES))
    weighted = words.after >= LEAST_SEEN
    some = weighted.any(1)
    # Words without weights differ by class only.
    plain = np.zeros((CLASSES, CLASSES))
    np.add.at(plain, words.group[~some], words.contexts[~some])
    plain /= by_last @ by_skipped.T
    expected = np.stack([by_last * (plain @ by_skipped), by_skipped * (plain.T @ by_last)])
    if some.any():
        group, weighted = words.group[some], weighted[some]
        n, seen = words.contexts[some].astype(np.float32), words.after[some].astype(np.float32)
        by_last, by_skipped = by_last.astype(np.float32)[group], by_skipped.astype(np.float32)
        weights = np.zeros_like(seen)
        for step in range(STEPS + 1):
            lift = by_last * np.exp(weights)
            times = n / (lift @ by_skipped.T)
            sums = lift * (times @ by_skipped)
            if step < STEPS:
                weights += np.where(weighted, ascent(seen, sums, weights), np.float32(0))
        np.add.at(expected[0], group, sums)
        expected[1] += by_skipped * (times.T @ lift)
        own[some] = weights
    return own, expected


def _add_up(counts: DataFrame, work, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of the arrays of a fixed ``shape`` that ``work`` makes of the words of each row."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for pairs, seen in zip(batch["pairs"], batch["seen"]):
                total += work(Words(pairs.as_py(), seen.as_py()))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], names=["at", "value"])

    found = counts.mapInArrow(part, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.ravel()[found["at"].to_numpy()] = found["value"].to_numpy()
    return total


class Model:
    """What all words share: counts and weights by class, of a fixed size."""

    def __init__(self, counts: DataFrame, rounds: int = ROUNDS):
        def observe(words: Words) -> np.ndarray:
            seen = np.zeros((3, CLASSES, CLASSES))
            np.add.at(seen[0], words.group, words.after)
            np.add.at(seen[1].reshape(-1), -1 - words.skips[0], words.skips[1])
            for i, n in enumerate((words.count, words.count > 0, words.count == 1)):
                seen[2, i] = np.bincount(words.group, n, CLASSES)
            return seen

        seen = _add_up(counts, observe, (3, CLASSES, CLASSES))
        self.follows, (self.size, self.distinct, once) = seen[0], seen[2, :3]
        # In every class the share of words seen once is what unseen words can expect.
        self.discount = (once + 0.5) / (self.distinct + 1)
        self.unseen = self.discount * (self.distinct + 1) / (self.size + self.discount)
        share = (self.size + 0.5) / (self.size + 0.5).sum()
        lift = np.log((seen[:2] + 5 * share) / (seen[:2].sum(2, keepdims=True) + 5) / share)
        self.shared = lift * np.array([1, 0.5])[:, None, None]
        self.shared[0] += np.log(share)
        start = self.shared.copy()
        for _ in range(rounds):
            shared = self.shared
            expected = _add_up(counts, lambda words: climb(words, shared)[1], shared.shape)
            # Both kinds of features are active in every position, so each goes half the way.
            self.shared = shared + ascent(seen[:2], expected, shared - start) / 2
        self.scale = np.zeros((CLASSES, CLASSES))
        self.scale = np.log1p(_add_up(counts, self.excess, self.scale.shape))

    def share(self, count: np.ndarray, group: np.ndarray) -> np.ndarray:
        """A word's share of its class by its count; unseen words have one share together."""
        return np.where(count > 0, (count - self.discount[group]) / (self.size[group] + self.discount[group]), self.unseen[group])

    def within(self, words: Words) -> np.ndarray:
        """Each word's own weights for the class before it: with one such feature a position, their best values are a formula."""
        expected = self.share(words.count, words.group)[:, None] * self.follows[:, words.group].T
        return np.where(words.before >= LEAST_SEEN, np.log((words.before + RIDGE) / (expected + RIDGE)), 0)

    def excess(self, words: Words) -> np.ndarray:
        """What the weights add to the sum of the shares of each class, by class and class before."""
        more = np.zeros((CLASSES, CLASSES))
        known = words.count > 0
        np.add.at(more, words.group[known], (self.share(words.count, words.group)[:, None] * np.expm1(self.within(words)))[known])
        return more


def word_weights(counts: DataFrame, model: Model) -> DataFrame:
    """Every ``word`` with its count ``n`` and its own weights, packed as ``near``."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, seen in zip(batch["pairs"], batch["seen"]):
                words = Words(pairs.as_py(), seen.as_py())
                weights = np.rint(np.hstack([model.within(words), climb(words, model.shared)[0]]) / UNIT)
                word, key = np.nonzero(weights)
                packed = np.empty(len(word), _WEIGHT)
                packed["key"], packed["weight"] = key, weights[word, key]
                ends = np.searchsorted(word, np.arange(len(words.codes) + 1)) * _WEIGHT.itemsize
                near = pa.Array.from_buffers(pa.binary(), len(words.codes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(packed)])
                yield pa.RecordBatch.from_arrays([pa.array(words.codes), pa.array(words.count.astype(np.int64)), near], names=["word", "n", "near"])

    return counts.mapInArrow(weigh, "word long, n long, near binary")


def unpack_weights(words: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes in order, counts, and a matrix of weights in UNITs; a last row of zeros stands for all other words."""
    words = words.sort_by("word").combine_chunks()
    near = np.zeros((len(words) + 1, NEIGHBOURS), np.int16)
    values = words["near"].to_numpy().tolist()
    packed = np.frombuffer(b"".join(values), _WEIGHT)
    near[np.repeat(np.arange(len(values)), [len(v) // _WEIGHT.itemsize for v in values]), packed["key"]] = packed["weight"]
    return words["word"].to_numpy(), np.append(words["n"].to_numpy(), 0), near


def commonest(words: DataFrame) -> int:
    """The smallest count that no more than HEAD_WORDS words reach, by steps of a sixteenth of a power of two."""
    steps = words.where("n > 0").groupBy(F.floor(F.log2("n") * 16).alias("step")).count().orderBy(F.desc("step")).collect()
    total, least = 0, 1 << 62
    for step, n in steps:
        total += n
        if total > HEAD_WORDS:
            break
        least = int(np.ceil(2 ** (step / 16) - 1e-9))
    return least


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text by a model of the texts for which ``training`` holds.

    Returns ``id_col``, ``held_out`` (not in training), ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` and
    ``score``: base-10 log-probabilities under smoothed word counts and under
    the model. Only A-Z are lower-cased; words stand between ASCII white space,
    and every text ends with one more token. Null reads as empty. Without
    training texts every word is unseen and the scores stay finite. Repeated
    rows count as often as they occur; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(True)).alias("train"), F.coalesce(text_col, F.lit("")).alias("text"))
    slices = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SLICE_BYTES
    rows = rows.withColumn("slice", F.pmod(F.xxhash64("id", "text"), F.lit(slices)))
    counts = cut_lineage(count_neighbours(rows.where("train"), "text"))
    model = Model(counts)
    words = cut_lineage(word_weights(counts, model))
    least = commonest(words)
    shared = spark.sparkContext.broadcast(unpack_weights(words.where(F.col("n") >= least).union(words.where(F.col("word") == START)).toArrow()))
    total = int(model.size.sum())
    size = total + 0.5 * (model.distinct.sum() + 1)

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = shared.value[0]
        for part, texts in text_slices(batches, "text", SLICE_BYTES):
            codes, at, offsets = text_words(texts)
            rare = (places(codes, head) == len(head))[at]
            owner = np.repeat(part["slice"].to_numpy(), np.diff(offsets))[rare]
            at = np.unique(owner * len(codes) + at[rare])
            yield pa.RecordBatch.from_arrays([pa.array(at // len(codes)), pa.array(codes[at % len(codes)])], names=["slice", "word"])

    def score(part: pa.Table, rare: pa.Table) -> pa.Table:
        head, head_n, head_near = shared.value
        tail, tail_n, tail_near = unpack_weights(rare)
        codes, at, offsets = text_words(part["text"].combine_chunks())
        # The start of a text is one more word, before its first.
        codes, before = np.append(codes, START), earlier(at, offsets, len(codes))
        slot, spot, kind = places(codes, head), places(codes, tail), class_of(codes)
        count = head_n[slot] + tail_n[spot]
        group, last = kind[at], kind[before]
        skipped = earlier(last, offsets, 0)
        own = (head_near[slot[at], last] + tail_near[spot[at], last]).astype(np.float32)
        own += head_near[slot[before], CLASSES + group] + tail_near[spot[before], CLASSES + group]
        logs = np.log(model.share(count, kind))[at] - model.scale[group, last] + own * UNIT
        logs += model.shared[0][last, group] + model.shared[1][skipped, group]
        # The sum over all next classes depends on the word before and the class skipped.
        by_last, by_skipped = np.exp(model.shared).astype(np.float32)
        totals = np.empty((len(codes), CLASSES), np.float32)
        for lo in range(0, len(codes), BLOCK):
            some = slice(lo, lo + BLOCK)
            lift = np.exp((head_near[slot[some], CLASSES:] + tail_near[spot[some], CLASSES:]) * UNIT)
            totals[some] = np.log((lift * by_last[kind[some]]) @ by_skipped.T)
        logs -= totals[before, skipped]
        starts = offsets[:-1]
        return pa.table([part["id"], pc.invert(part["train"]), pa.array(np.diff(offsets)), pa.array(np.add.reduceat((count > 0)[at].astype(np.int64), starts)),
                         pa.array(np.full(len(part), total)), pa.array(np.add.reduceat(np.log10((count + 0.5) / size)[at], starts)),
                         pa.array(np.add.reduceat(logs, starts) / np.log(10))], names=fields.names)

    fields = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("held_out", T.BooleanType()),
                           *(T.StructField(c, T.LongType()) for c in ("n_tokens", "n_known", "train_tokens")),
                           *(T.StructField(c, T.DoubleType()) for c in ("base_score", "score"))])
    needed = rows.select("slice", "text").mapInArrow(rare_words, "slice long, word long").repartition("word").distinct()
    # One shuffle by word serves the removal of repeats and the join. Spark takes this table for small, as it can't see what the tasks make of a text.
    joined = needed.hint("merge").join(words.where((F.col("n") < least) & (F.col("n") > 0)), "word").select("slice", "word", "n", "near")
    return rows.groupBy("slice").cogroup(joined.groupBy("slice")).applyInArrow(score, fields)
