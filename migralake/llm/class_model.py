"""Score texts with a class-based n-gram model (Brown classes).

Each word belongs to a class. A text's probability is the product, over its words, of the
probability of the word's class after the class before it and of the word within its class.

Classes come from exchange clustering. The most frequent words are moved one by one to the
class that fits their neighbours best, until few move. Every other word then joins the
class that fits its own neighbours. From there on the whole vocabulary is exchanged in
parallel: in each round every word, frequent or not, moves to the class that fits the
classes its neighbours had in the round before. Words seen at
most once in training form a class of their own, which also stands for unseen words, and
so does the end of a text.

Texts are parsed once, into blocks that hold numbers instead of words. A block sends each
distinct word once, as a 64-bit hash with its count or its neighbours' classes, to the word's
bucket, and gets back the total count or the class, so the vocabulary may be of any size
and no word is hot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import as_bytes, documents, forget_finished_steps, lower_ascii, mix, slices, text_bytes, written, written_meanwhile

CLASSES = 40
# Words that start the classes, moved one at a time.
FIRST_WORDS = 800
SWEEPS = 12
# Rounds in which all words are exchanged.
ROUNDS = 3
BUCKET_BYTES = 16 << 20

# Behind the classes of words stand those of rare words and of the end of a text.
RARE, END = CLASSES, CLASSES + 1
SIDES = END + 1
_END_WORD = b"\n"  # never part of a word
_END_HASH = np.uint64(xxhash.xxh3_64_intdigest(_END_WORD))
# Bytes of a word's hash that are sent to ask for its class. Counts go by the whole hash.
MARK_BYTES = 5
# Words of a bucket whose neighbours are added up at a time.
CHUNK_WORDS = 1 << 15

_BLOCKS = "block long, ids array<long>, training binary, lengths binary, words binary, tokens binary"


def _planes(values: np.ndarray) -> bytes:
    """Numbers below 2**32 with their lowest bytes first, then the next ones: bytes that are mostly 0 take next to no room when compressed."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _whole(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _shortened(hashes: np.ndarray) -> np.ndarray:
    """The lowest ``MARK_BYTES`` bytes of each hash. Within a bucket they still tell words apart well enough to choose classes."""
    return np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)[:, :MARK_BYTES]


def _marks(packed: bytes) -> np.ndarray:
    short = np.frombuffer(packed, np.uint8).reshape(-1, MARK_BYTES)
    whole = np.zeros((len(short), 8), np.uint8)
    whole[:, :MARK_BYTES] = short
    return whole.view("<u8").ravel()


class _Numbers(dict):
    """Numbers words in the order in which they come."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _parse(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Texts as the numbers of their words, an end behind each. Words are hashes, ordered by bucket."""
    for i, part in enumerate(slices(batches, "text")):
        numbers, tokens, lengths = _Numbers(), [], []
        for text in as_bytes(part.column("text")):
            words = lower_ascii(text or b"").split()
            tokens += words
            tokens.append(_END_WORD)
            lengths.append(len(words) + 1)
        tokens = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
        words = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
        order = np.lexsort((words, words % np.uint64(buckets)))
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order))
        yield pa.RecordBatch.from_arrays(
            [pa.array([(TaskContext.get().partitionId() << 32) + i]), pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
             *[pa.array([a], pa.binary()) for a in (part.column("training").to_numpy(zero_copy_only=False).tobytes(), np.array(lengths).tobytes(),
                                                    words[order].tobytes(), _planes(place[tokens]))]],
            names=["block", "ids", "training", "lengths", "words", "tokens"])


class Block:
    """The texts of one block, with what the buckets have said about their words so far. Columns that a step doesn't need may be absent."""

    def __init__(self, row: dict):
        self.number, self.ids = row["block"], row.get("ids")
        self.tokens, self.lengths = _whole(row["tokens"]).astype(np.int64), np.frombuffer(row["lengths"], np.int64)
        self.training = np.frombuffer(row["training"], bool)
        self.trained = self.tokens[np.repeat(self.training, self.lengths)]
        if "words" in row:
            self.words = np.frombuffer(row["words"], np.uint64)
        if "totals" in row:
            self.totals = np.frombuffer(row["totals"], np.int64)
        if "kinds" in row:
            # RARE, END, or 0 for words that have a class of their own; the buckets are asked about no others.
            self.classes = np.frombuffer(row["kinds"], np.uint8).astype(np.int64)
            self.open = self.classes == 0
        if "marks" in row:
            self.marks, self.ends = _marks(row["marks"]), np.cumsum(_whole(row["shares"])).tolist()
        if "classes" in row:
            self.classes[self.open] = np.frombuffer(b"".join(row["classes"] or []), np.uint8)

    @classmethod
    def each(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield cls({c: batch.column(c)[i].as_py() for c in batch.schema.names})


def _by_bucket(words: np.ndarray, buckets: int) -> list[tuple[int, int, int]]:
    """Each bucket with the first of its words and the one behind its last."""
    bucket = words % np.uint64(buckets)
    cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(words)]
    return [(int(bucket[a]), a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a]


def _replies(replies: DataFrame, name: str) -> DataFrame:
    """Per block, what all buckets said, in the order of its words."""
    said = replies.where("block is not null").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", "reply"))).alias("r"))
    return written(said.select("block", F.col("r.reply").alias(name)), name)


def _count_words(blocks: DataFrame, buckets: int) -> tuple[DataFrame, tuple[int, int, int], np.ndarray]:
    """``blocks`` with each word's total count in training; tokens, words and words seen once; the most frequent words."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in Block.each(batches):
            count = np.bincount(block.trained, minlength=len(block.words)).astype(np.uint32)
            sent = _by_bucket(block.words, buckets)
            yield pa.RecordBatch.from_arrays(
                [pa.array([b for b, *_ in sent], pa.int32()), pa.array([block.number] * len(sent), pa.int64()),
                 *[pa.array([v[a:b].tobytes() for _, a, b in sent], pa.binary()) for v in (block.words, count)]], names=["bucket", "block", "words", "n"])

    def add(rows: pa.Table) -> pa.Table:
        parts = [np.frombuffer(w, np.uint64) for w in rows.column("words").to_pylist()]
        words, place = np.unique(np.concatenate(parts), return_inverse=True)
        total = np.bincount(place, np.frombuffer(b"".join(rows.column("n").to_pylist()), np.uint32)).astype(np.int64)
        ends = np.cumsum([len(p) for p in parts])
        best = np.lexsort((words, -total))
        best = best[(total[best] > 1) & (words[best] != _END_HASH)][:FIRST_WORDS]
        summary = [int(total.sum()), int(np.count_nonzero(total)), int(np.count_nonzero((total == 1) & (words != _END_HASH)))]
        n, longs = len(parts), pa.list_(pa.int64())
        return pa.table({"bucket": pa.array([rows.column("bucket")[0].as_py()] * (n + 1), pa.int32()),
                         "block": pa.array([*rows.column("block").to_pylist(), None], pa.int64()),
                         "reply": pa.array([*(total[place[e - len(p):e]].tobytes() for e, p in zip(ends.tolist(), parts, strict=True)), None], pa.binary()),
                         "summary": pa.array([None] * n + [summary], longs), "words": pa.array([None] * n + [words[best].view(np.int64).tolist()], longs),
                         "n": pa.array([None] * n + [total[best].tolist()], longs)})

    replies = written(blocks.mapInArrow(send, "bucket int, block long, words binary, n binary").groupBy("bucket")
                      .applyInArrow(add, "bucket int, block long, reply binary, summary array<long>, words array<long>, n array<long>"), "word-counts")
    summaries = replies.where("block is null")
    sizes = summaries.agg(*[F.coalesce(F.sum(F.col("summary")[i]), F.lit(0)) for i in range(3)]).first()
    best = summaries.select(F.explode(F.arrays_zip("words", "n")).alias("w")).orderBy(F.desc("w.n"), "w.words").limit(FIRST_WORDS).collect()

    def sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [np.frombuffer(w, np.uint64) for w in batch.column("words").to_pylist()]
            totals = [b"".join(t) for t in batch.column("said").to_pylist()]
            kinds = [np.where(w == _END_HASH, END, np.where(np.frombuffer(t, np.int64) > 1, 0, RARE)).astype(np.uint8).tobytes() for w, t in zip(words, totals, strict=True)]
            own = [w[np.frombuffer(k, np.uint8) == 0] for w, k in zip(words, kinds, strict=True)]
            made = {"totals": totals, "kinds": kinds, "marks": [_shortened(w).tobytes() for w in own],
                    "shares": [_planes(np.bincount((w % np.uint64(buckets)).astype(np.int64), minlength=buckets)) for w in own]}
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *[pa.array(v, pa.binary()) for v in made.values()]], names=[*batch.schema.names[:-1], *made])

    counted = written(blocks.join(_replies(replies, "said"), "block").mapInArrow(sort_out, f"{_BLOCKS}, totals binary, kinds binary, marks binary, shares binary"), "counted-texts")
    return counted, tuple(sizes), np.array([r["w"]["words"] for r in best], np.int64).view(np.uint64)


def _numbers_of(words: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each word in ``known`` (which is sorted), -1 for all others."""
    if not len(known):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, values[at], -1)


def _summed(blocks: DataFrame, cells: int, count: Callable[[Block], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of what ``count`` says about each: a vector of ``cells`` numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for block in Block.each(batches):
            total += count(block)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["cell", "n"])

    rows = blocks.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(cells, np.int64)
    total[rows.column("cell").to_numpy()] = rows.column("n").to_numpy()
    return total


def _neighbour_counts(blocks: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often each frequent word (and, last, the end of a text) follows each other one in training."""
    size, known = len(words) + 1, np.append(words, _END_HASH)
    order = np.argsort(known)

    def count(block: Block) -> np.ndarray:
        own = _numbers_of(block.words, known[order], order)[block.trained]
        before = np.append(size - 1, own)[:len(own)]
        good = (own >= 0) & (before >= 0)
        return np.bincount(before[good] * size + own[good], minlength=size * size)

    return _summed(blocks, size * size, count).reshape(size, size)


def _class_pairs(blocks: DataFrame) -> np.ndarray:
    """How often each class follows each other one in training."""
    def count(block: Block) -> np.ndarray:
        own = block.classes[block.trained]
        return np.bincount(np.append(END, own)[:len(own)] * SIDES + own, minlength=SIDES * SIDES)

    return _summed(blocks, SIDES * SIDES, count).reshape(SIDES, SIDES)


def affinity(pairs: np.ndarray) -> np.ndarray:
    """Log ratio of how often classes follow each other to how often chance would have it."""
    smooth = pairs + 0.1
    return np.log(smooth * smooth.sum() / (smooth.sum(1)[:, None] * smooth.sum(0)))


def exchange_classes(follows: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> tuple[np.ndarray, np.ndarray]:
    """Move each word to its best class in turn; the last row and column are the end of a text, which stays apart.

    Returns the class of each word and the counts between classes (the end being the last class).
    """
    n = len(follows) - 1
    own = np.append(np.arange(n) % classes, classes)
    member = np.eye(classes + 1, dtype=np.int64)[own]
    pairs = member.T @ follows @ member
    for _ in range(sweeps):
        moved = 0
        for w in range(n):
            after = np.bincount(own, follows[w], classes + 1)
            before = np.bincount(own, follows[:, w], classes + 1)
            twice, old = follows[w, w], own[w]
            after[old] -= twice
            before[old] -= twice
            pairs[old] -= after.astype(np.int64)
            pairs[:, old] -= before.astype(np.int64)
            pairs[old, old] -= twice
            fit = affinity(pairs)
            new = int(np.argmax((fit @ after + before @ fit + twice * np.diag(fit))[:classes]))
            pairs[new] += after.astype(np.int64)
            pairs[:, new] += before.astype(np.int64)
            pairs[new, new] += twice
            own[w] = new
            moved += new != old
        if moved <= n // 100:
            break
    return own[:-1], pairs


def _classify(blocks: DataFrame, fit: np.ndarray, words: np.ndarray, classes: np.ndarray) -> DataFrame:
    """The class of every word that has one of its own, as ``block`` and ``classes``.

    Each word gets the class that fits its neighbours' classes: those in ``blocks``, or at
    first those of the given ``words``, which then keep theirs.
    """
    first = "classes" not in blocks.columns
    known = _marks(_shortened(words).tobytes())
    order = np.argsort(known)
    known, given = known[order], classes[order]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in Block.each(batches):
            set_class = block.classes
            if first:
                set_class = np.where(set_class == END, END, -1)
                set_class[block.open] = _numbers_of(block.marks, known, given)
            place = np.where(block.open, np.cumsum(block.open) - 1, -1)
            own, near = place[block.trained], set_class[block.trained]
            # The classes behind a word are 0 to SIDES - 1, those in front of it follow.
            keys = np.concatenate([k[good] for k, good in (
                (own[:-1] * 2 * SIDES + near[1:], (own[:-1] >= 0) & (near[1:] >= 0)),
                (own[1:] * 2 * SIDES + SIDES + near[:-1], (own[1:] >= 0) & (near[:-1] >= 0)))])
            keys, times = np.unique(keys, return_counts=True)
            start = np.searchsorted(keys, np.arange(len(block.marks) + 1) * 2 * SIDES)
            sent = [(bucket, a, b) for bucket, (a, b) in enumerate(zip([0, *block.ends], block.ends)) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array([b for b, *_ in sent], pa.int32()), pa.array([block.number] * len(sent), pa.int64()),
                 pa.array([_shortened(block.marks[a:b]).tobytes() for _, a, b in sent], pa.binary()), pa.array([_planes(np.diff(start[a:b + 1])) for _, a, b in sent], pa.binary()),
                 pa.array([(keys[start[a]:start[b]] % (2 * SIDES)).astype(np.uint8).tobytes() for _, a, b in sent], pa.binary()),
                 pa.array([_planes(times[start[a]:start[b]]) for _, a, b in sent], pa.binary())], names=["bucket", "block", "words", "sizes", "near", "times"])

    def choose(rows: pa.Table) -> pa.Table:
        parts = [_marks(w) for w in rows.column("words").to_pylist()]
        distinct, place = np.unique(np.concatenate(parts), return_inverse=True)
        of = np.repeat(place, np.concatenate([_whole(s) for s in rows.column("sizes").to_pylist()]))
        near = np.frombuffer(b"".join(rows.column("near").to_pylist()), np.uint8)
        times = np.concatenate([_whole(t) for t in rows.column("times").to_pylist()])
        turn = np.argsort(of, kind="stable")
        of, near, times = of[turn], near[turn], times[turn]
        # Words without neighbours that have a class yet are dealt out, so that they can be told apart later.
        own = (mix(distinct) % np.uint64(CLASSES)).astype(np.int64)
        for low in range(0, len(distinct), CHUNK_WORDS):
            a, b = np.searchsorted(of, [low, low + CHUNK_WORDS])
            n = min(CHUNK_WORDS, len(distinct) - low)
            total = np.bincount((of[a:b] - low) * 2 * SIDES + near[a:b], times[a:b], n * 2 * SIDES).reshape(n, 2, SIDES)
            best = np.argmax((total[:, 0] @ fit.T + total[:, 1] @ fit)[:, :CLASSES], axis=1)
            own[low:low + n] = np.where(total.any(axis=(1, 2)), best, own[low:low + n])
        if first:
            kept = _numbers_of(distinct, known, given)
            own = np.where(kept >= 0, kept, own)
        reply, ends = own.astype(np.uint8)[place], np.cumsum([len(p) for p in parts])
        return pa.table({"bucket": rows.column("bucket"), "block": rows.column("block"),
                         "reply": pa.array([reply[e - len(p):e].tobytes() for e, p in zip(ends.tolist(), parts, strict=True)], pa.binary())})

    replies = blocks.mapInArrow(send, "bucket int, block long, words binary, sizes binary, near binary, times binary").groupBy("bucket")
    return _replies(replies.applyInArrow(choose, "bucket int, block long, reply binary"), "classes")


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text by a class model learned from the rows where ``training`` holds.

    Words are separated by ASCII white space, with A-Z in lower case; the end of a text
    counts as a token. Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (single words with one added to each
    count) and ``score``. A null or blank text is just its end. Repeated rows are counted and
    scored one by one. Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    buckets = int(max(text_bytes(docs, text) // BUCKET_BYTES, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    given = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    with written_meanwhile(given.mapInArrow(partial(_parse, buckets=buckets), _BLOCKS), "parsed-texts") as parsed:
        blocks, (n, vocabulary, once), words = _count_words(parsed, buckets)
    forget_finished_steps(spark)
    own, pairs = exchange_classes(_neighbour_counts(blocks, words))
    # No word is known to be rare yet.
    fit = np.insert(np.insert(affinity(pairs), RARE, 0, axis=0), RARE, 0, axis=1)
    # Each pass reads only what it needs of the blocks.
    counted, asking = blocks.select("block", "training", "lengths", "tokens", "kinds"), blocks.drop("ids", "words", "totals")
    classes = _classify(asking, fit, words, own)
    for _ in range(ROUNDS):
        pairs = _class_pairs(counted.join(classes, "block", "left"))
        forget_finished_steps(spark)
        classes = _classify(asking.join(classes, "block", "left"), affinity(pairs), words, own)
        forget_finished_steps(spark)
    pairs = _class_pairs(counted.join(classes, "block", "left"))
    forget_finished_steps(spark)
    in_class, share = np.maximum(pairs.sum(0), 1), (pairs.sum(0) + 1) / (pairs.sum() + SIDES)
    follow = np.log10((pairs + SIDES * share) / (pairs.sum(1)[:, None] + SIDES))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in Block.each(batches):
            count, own = block.totals, block.classes
            base = np.log10((count + 1) / (n + vocabulary + 1))
            # As many rare words again are taken to be unseen.
            within = np.where(own == RARE, -np.log10(2 * once + 1), np.where(own == END, 0.0, np.log10(np.maximum(count, 1) / in_class[own])))
            steps = own[block.tokens]
            whole = within[block.tokens] + follow[np.append(END, steps)[:len(steps)], steps]
            start = np.cumsum(block.lengths) - block.lengths
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.ids, pa.int64()), pa.array(block.training), pa.array(block.lengths), pa.array(np.add.reduceat(count[block.tokens] > 0, start, dtype=np.int64)),
                 pa.array(np.full(len(start), n)), pa.array(np.add.reduceat(base[block.tokens], start)), pa.array(np.add.reduceat(whole, start))],
                names=["doc_id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return blocks.drop("words", "marks", "shares").join(classes, "block", "left").mapInArrow(score, "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def run_class_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class model's probability of each document, learned from six documents in seven."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(documents(spark, source_dir), ~held_out).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
