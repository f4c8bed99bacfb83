"""Log probabilities of texts under a hierarchical Pitman-Yor model of word pairs.

Every word is a context with a restaurant of its own: its customers are the
words that followed it, and every table they open sends one customer to the
parent, which all contexts share and where each dish has one table. Gibbs sweeps
seat all customers anew; texts are scored by the predictive probability
averaged over the last seatings, each taken with its own totals.

Texts are cut into parts of a few megabytes, kept as packed arrays. A part asks
for totals of its pairs and words: they are added up by ranges of hashes, and
each part gets the totals of what it asked for. So a frequent word costs one
entry per part, and nothing is sent once per token. The tables of a pair are drawn
by its hash, so every part that has the pair sees the same seating.
"""

from __future__ import annotations

import io
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructType

from hearth.llm.ragged import byte_slices, split_words

#: Stands for the start of a text as a context and for its end as a dish.
EDGE = 0
#: Tokens for which there is one range of hashes.
BUCKET_TOKENS = 1_500_000
#: Texts are taken in parts of this size, which bounds what a task holds per word.
SLICE_BYTES = 8 << 20
BURN_IN = 3
SEATINGS = 4
STRENGTH = 5.0
#: From so many expected new tables on, their number is drawn from the normal distribution.
MANY_TABLES = 30
#: Pairs seated side by side; their numbers stay in the processor's cache.
SEATED_AT_ONCE = 16_384

#: Packed arrays on their way to a ``part`` of the texts or a range of hashes, from ``source``.
PACKED = "part long, kind int, source long, stats array<long>, data binary"
PACKED_ARROW = pa.schema(
    [("part", pa.int64()), ("kind", pa.int32()), ("source", pa.int64()), ("stats", pa.list_(pa.int64())), ("data", pa.binary())]
)
TEXTS, PAIRS, WORDS = 0, 1, 2


def _from_planes(dtype: str, planes: bytes) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(dtype).ravel()


class _PlanePickler(pickle.Pickler):
    """Writes all first bytes of an array's numbers, then all second ones and so on, which packs better."""

    def reducer_override(self, value: object) -> object:
        if isinstance(value, np.ndarray) and value.dtype.itemsize > 1 and len(value):
            planes = np.ascontiguousarray(value).view(np.uint8).reshape(len(value), -1).T
            return _from_planes, (value.dtype.str, planes.tobytes())
        return NotImplemented


def _pack(part: int, source: int, stats: list[int], content: object) -> dict:
    written = io.BytesIO()
    _PlanePickler(written, 5).dump(content)
    return {"part": part, "kind": TEXTS, "source": source, "stats": stats, "data": zstandard.compress(written.getbuffer(), 1)}


def _unpack(rows: pa.Table | pa.RecordBatch, kind: int = TEXTS) -> list[tuple[int, object]]:
    """Sources and contents of one kind, by source."""
    # Only what is asked for is copied out of the rows, which hold many megabytes of other kinds.
    chosen = rows.filter(pc.equal(rows.column("kind"), kind)).select(["source", "data"]).to_pylist()
    return [(r["source"], pickle.loads(zstandard.decompress(r["data"]))) for r in sorted(chosen, key=lambda r: r["source"])]


def _totals(rows: pa.Table, kind: int) -> list[np.ndarray]:
    """The totals a part asked for, in the order of its hashes."""
    return [np.concatenate(column) for column in zip(*(content for _, content in _unpack(rows, kind)), strict=True)]


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def _pair_hash(context: np.ndarray, dish: np.ndarray) -> np.ndarray:
    return _mix(_mix(context) + dish)


def _binomial(trials: np.ndarray, chance: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Successes among ``trials``, told by two uniform numbers each."""
    mean, drawn = trials * chance, np.zeros(len(trials))
    left = np.arange(len(trials))
    if mean.max(initial=0) >= MANY_TABLES:
        many, left = np.flatnonzero(mean >= MANY_TABLES), np.flatnonzero(mean < MANY_TABLES)
        normal = np.sqrt(-2 * np.log1p(-u[many])) * np.cos(2 * np.pi * v[many])
        drawn[many] = np.rint(mean[many] + np.sqrt(mean[many] * (1 - chance[many])) * normal).clip(0, trials[many])
        trials, chance, u = trials[left], chance[left], u[left]
    mass = np.exp(trials * np.log(1 - chance))
    below, odds, k = mass, chance / (1 - chance), 0
    while len(left):
        more = np.flatnonzero((u > below) & (k < trials))
        left, mass, below, odds, trials, u = (c[more] for c in (left, mass, below, odds, trials, u))
        k += 1
        mass = mass * odds * ((trials - k + 1) / k)
        below = below + mass
        drawn[left] = k
    return drawn


def _in_order(values: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """``values`` (from 0, up to ``end``) sorted, and where each stood."""
    bits = len(values).bit_length()
    if end.bit_length() + bits > 63:
        order = np.argsort(values, kind="stable")
        return values[order], order
    # Numbers that hold value and position sort much faster than positions by value.
    both = np.sort(values << bits | np.arange(len(values)))
    return both >> bits, both & (1 << bits) - 1


def by_customers(customers: np.ndarray) -> np.ndarray:
    """The pairs with several customers, by falling number of them."""
    several = np.flatnonzero(customers > 1)
    most = int(customers.max(initial=0))
    return several[_in_order(most - customers[several], most)[1]]


def seat(
    customers: np.ndarray, opening: np.ndarray, discount: float, pairs: np.ndarray, sweep: int, several: np.ndarray | None = None
) -> np.ndarray:
    """Tables at which the customers of each of ``pairs`` sit when seated anew.

    ``opening`` is the weight of a new table. Customers come one by one at
    first and later in groups that double, within which the odds stand still.
    Who seats the same customers often finds ``several`` once, by :func:`by_customers`.
    """
    tables = np.minimum(customers, 1).astype(float)
    several = by_customers(customers) if several is None else several
    for start in range(0, len(several), SEATED_AT_ONCE):
        at = several[start : start + SEATED_AT_ONCE]
        tables[at] = _seat_in_step(customers[at], opening[at], discount, pairs[at] + np.uint64(sweep << 32))
    return tables


def _seat_in_step(customers: np.ndarray, opening: np.ndarray, discount: float, pairs: np.ndarray) -> np.ndarray:
    """Tables of pairs by falling number of customers: those with customers left are always the first ones."""

    def draw(number: int) -> np.ndarray:
        return (_mix(pairs[:left] + np.uint64(number)) >> np.uint64(11)).astype(np.int64) * 2.0**-53

    tables, fewest_first = np.ones(len(customers)), customers[::-1]
    left, seated, step = len(customers), 1, 0
    while left:
        a, t, group = opening[:left], tables[:left], max(seated // 8, 1)
        chance, u = a / (a + seated - discount * t), draw(2 * step + 1)
        if group == 1:
            t += u > 1 - chance
        else:
            v = draw(2 * step + 2) if group >= MANY_TABLES else u
            t += _binomial(np.minimum(group, customers[:left] - seated), chance, u, v)
        seated, step = seated + group, step + 1
        left = len(customers) - int(np.searchsorted(fewest_first, seated, "right"))
    return tables


def _distinct(values: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The different ``values`` (from 0, below ``end``) in order, and the place of each value among them."""
    values, position = _in_order(values, end)
    new = np.append(True, values[1:] != values[:-1])[: len(values)]
    place = np.empty(len(values), np.int64)
    place[position] = np.cumsum(new) - 1
    return values[new], place


@dataclass
class Model:
    """Discount of every restaurant, and how many different words were learned."""

    discount: float
    types: int

    def opening(self, context_tables: np.ndarray, dish_tables: np.ndarray, everywhere: int) -> np.ndarray:
        """Weight of a new table for a dish in a context; the parent's own parent is uniform."""
        spread = (STRENGTH + self.discount * self.types) / (self.types + 1)
        parent = (np.maximum(dish_tables - self.discount, 0) + spread) / (everywhere + STRENGTH)
        return (STRENGTH + self.discount * context_tables) * parent


@dataclass
class Texts:
    """Tokens of a part: the place of each among ``words``, the sorted hashes of all its words. Each text ends with EDGE."""

    words: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray
    held_out: np.ndarray
    ids: pa.Array

    def __getstate__(self) -> dict:
        """Tokens are written as the ranks of their words by frequency, which are small numbers mostly."""
        by_count = np.argsort(-np.bincount(self.tokens, minlength=len(self.words)), kind="stable").astype(np.uint32)
        rank = np.empty_like(by_count)
        rank[by_count] = np.arange(len(rank))
        return self.__dict__ | {"tokens": rank[self.tokens], "by_count": by_count}

    def __setstate__(self, state: dict) -> None:
        by_count = state.pop("by_count")
        self.__dict__.update(state, tokens=by_count[state["tokens"]])

    def pairs(self) -> tuple[np.ndarray, ...]:
        """Hash, context, dish and learned customers of each different pair, by hash; and the pair of every token."""
        context = np.concatenate([[0], self.tokens[:-1]]).astype(np.int64)
        pair, place = _distinct(context * len(self.words) + self.tokens, len(self.words) ** 2)
        context, dish = np.divmod(pair, len(self.words))
        hashes = _pair_hash(self.words[context], self.words[dish])
        order = np.argsort(hashes)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        place = rank[place]
        learned = np.bincount(place, np.repeat(~self.held_out, self.lengths), len(order)).astype(np.int64)
        return hashes[order], context[order], dish[order], learned, place


@dataclass
class Seats:
    """Pairs that a part seats for all parts, and what pairs with one customer add to the tables of its words."""

    words: np.ndarray
    customers: np.ndarray
    single_dish: np.ndarray
    single_context: np.ndarray
    context: np.ndarray
    dish: np.ndarray
    shared: np.ndarray

    def ask(self, tables: np.ndarray) -> tuple[np.ndarray, ...]:
        """Hashes of the words, with their tables as dishes and as contexts."""
        dish, context = (np.bincount(of, tables, len(self.words)) for of in (self.dish, self.context))
        return self.words, self.single_dish + dish.astype(np.int64), self.single_context + context.astype(np.int64)


def _cut_texts(docs: DataFrame) -> DataFrame:
    """Parts of the texts, each with the number of its learned tokens."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, texts in byte_slices(batch.column("text"), SLICE_BYTES):
                found = split_words(texts)
                lengths = np.diff(found.offsets) + 1
                ends = np.cumsum(lengths) - 1
                different = replace(found, codes=np.arange(len(found.distinct))).hashes()
                words, place = np.unique(np.append(np.uint64(EDGE), different), return_inverse=True)
                tokens = np.full(lengths.sum(), place[0], np.uint32)
                inner = np.ones(len(tokens), bool)
                inner[ends] = False
                tokens[inner] = place[1:][found.codes]
                rows = pa.array(np.arange(start, start + len(texts)))
                held_out = batch.column("held_out").take(rows).to_numpy(zero_copy_only=False).astype(bool)
                content = Texts(words, tokens, lengths, held_out, batch.column("doc_id").take(rows))
                learned = int(lengths[~held_out].sum())
                yield pa.RecordBatch.from_pylist([_pack(part, part, [learned], content)], PACKED_ARROW)
                part += 1

    return docs.select("doc_id", "text", "held_out").mapInArrow(cut, PACKED)


def _to_ranges(part: int, ranges: int, hashes: np.ndarray, *values: np.ndarray) -> list[dict]:
    """Sorted hashes and their values, cut by ranges of hashes."""
    cuts = np.searchsorted(hashes, np.arange(ranges + 1, dtype=object) * 2**64 // ranges) if ranges > 1 else [0, len(hashes)]
    spans = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return [_pack(i, part, [], [c[s] for c in (hashes, *values)]) for i, s in enumerate(spans) if s.start < s.stop]


def _add_up(asked: DataFrame, ranges: int, kind: int) -> DataFrame:
    """Totals of all parts' values by hash, sent back to each part that asked; for pairs also whether it is the first that did.

    ``stats`` describes the first value's totals: their sum, and how many are above 0, 1 and 2.
    """

    def add(rows: pa.Table) -> pa.Table:
        source = rows.column("part")[0].as_py()
        parts, contents = zip(*_unpack(rows), strict=True)
        hashes, *values = (np.concatenate(c) for c in zip(*contents, strict=True))
        _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        totals = [np.bincount(place, v).astype(np.int64) for v in values]
        stats = [int(totals[0].sum()), *(int((totals[0] > n).sum()) for n in (0, 1, 2))]
        is_first = np.zeros(len(hashes), bool)
        is_first[first] = True
        ends = np.cumsum([len(c[0]) for c in contents])[:-1]
        columns = [is_first] * (kind == PAIRS) + [t[place] for t in totals]
        answers = zip(*(np.split(c, ends) for c in columns), strict=True)
        packed = [_pack(p, source, stats if i == 0 else [0] * 4, a) for i, (p, a) in enumerate(zip(parts, answers, strict=True))]
        return pa.Table.from_pylist([row | {"kind": kind} for row in packed], PACKED_ARROW)

    return asked.repartition(ranges, "part").groupBy("part").applyInArrow(add, PACKED).checkpoint()


@contextmanager
def _short_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made meanwhile remove their shuffle files once they end; what they found is in checkpoints."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _stats(rows: DataFrame, count: int) -> list[int]:
    return list(rows.agg(*[F.coalesce(F.sum(F.get("stats", F.lit(i))), F.lit(0)) for i in range(count)]).first())


def _each(rows: DataFrame, ask: Callable[[int, object], list[dict]]) -> DataFrame:
    """``ask(part, content)`` for every row on its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                for part, content in _unpack(batch.slice(i, 1)):
                    yield pa.RecordBatch.from_pylist(ask(part, content), PACKED_ARROW)

    return rows.mapInArrow(run, PACKED)


def _open(rows: pa.Table) -> pa.Table:
    """What a part seats: the pairs with several customers that no earlier part has."""
    [(part, texts)] = _unpack(rows)
    _, context, dish, learned, _ = texts.pairs()
    first, customers = _totals(rows, PAIRS)
    size = len(texts.words)
    single, shared = (customers == 1) & (learned == 1), first & (customers > 1)
    heard = np.bincount(dish, learned, size).astype(np.int64)
    alone = [np.bincount(of[single], minlength=size) for of in (dish, context)]
    seats = Seats(texts.words, heard, *alone, context[shared], dish[shared], customers[shared])
    return pa.Table.from_pylist([_pack(part, part, [], seats)], PACKED_ARROW)


def _reseat(model: Model, sweep: int, everywhere: int, ranges: int) -> Callable[[pa.Table], pa.Table]:
    """Seat a part's customers anew by the totals of the sweep before, and ask for those of this one.

    The last sweep of the burn-in also asks for the customers of each word.
    """

    def ask(rows: pa.Table) -> pa.Table:
        [(part, own)] = _unpack(rows)
        dish, context, *_ = _totals(rows, WORDS)
        opening = model.opening(context[own.context], dish[own.dish], everywhere)
        hashes = _pair_hash(own.words[own.context], own.words[own.dish])
        tables = seat(own.shared, opening, model.discount, hashes, sweep)
        customers = [own.customers] * (sweep == BURN_IN)
        return pa.Table.from_pylist(_to_ranges(part, ranges, *own.ask(tables), *customers), PACKED_ARROW)

    return ask


def _learn(texts: DataFrame, parts: int, ranges: int) -> tuple[DataFrame, list[DataFrame], list[int], Model]:
    """Totals of the pairs; those of the words after each sweep, and all tables then; and the model."""

    def ask_pairs(part: int, content: Texts) -> list[dict]:
        hashes, _, _, learned, _ = content.pairs()
        return _to_ranges(part, ranges, hashes, learned)

    pairs = _add_up(_each(texts, ask_pairs), ranges, PAIRS)
    _, some, several, many = _stats(pairs, 4)
    once, twice = some - several, several - many
    discount = float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.95))
    seats = texts.unionByName(pairs).repartition(parts, "part").groupBy("part").applyInArrow(_open, PACKED).checkpoint()

    def ask_first(part: int, content: Seats) -> list[dict]:
        return _to_ranges(part, ranges, *content.ask(np.ones(len(content.shared))))

    totals = [_add_up(_each(seats, ask_first), ranges, WORDS)]
    everywhere, types = _stats(totals[0], 2)
    everywhere, model = [everywhere], Model(discount, types)
    for sweep in range(1, BURN_IN + SEATINGS + 1):
        ask_again = _reseat(model, sweep, everywhere[-1], ranges)
        asked = seats.unionByName(totals[-1]).repartition(parts, "part").groupBy("part").applyInArrow(ask_again, PACKED)
        totals.append(_add_up(asked, ranges, WORDS))
        everywhere.append(_stats(totals[-1], 1)[0])
    return pairs, totals, everywhere, model


def score_texts(docs: DataFrame, by_token: bool = False) -> DataFrame:
    """Score every text by a model of those not held out.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; other columns are not
    read. Returns, per row, ``doc_id``, ``held_out``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score`` (log10 probability by additively smoothed word counts) and
    ``score`` (log10 probability by the model); with ``by_token`` also
    ``token_scores``, the model's for each token. A null text counts as empty. All
    words unknown to the training texts count as one word. Without training
    texts every word has the same probability.
    """
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    with _short_shuffles(docs.sparkSession):
        texts = _cut_texts(docs).checkpoint()
        parts, (tokens,) = max(1, texts.count()), _stats(texts, 1)
        pairs, totals, everywhere, model = _learn(texts, parts, max(1, -(-tokens // BUCKET_TOKENS)))

    schema = StructType().add("doc_id", docs.schema["doc_id"].dataType).add("held_out", "boolean")
    for name in ("n_tokens", "n_known", "train_tokens"):
        schema = schema.add(name, "long")
    schema = schema.add("base_score", "double").add("score", "double")
    if by_token:
        schema = schema.add("token_scores", ArrayType(DoubleType()))
    arrow = to_arrow_schema(schema)

    def score(rows: pa.Table) -> pa.Table:
        [(_, own)] = _unpack(rows)
        hashes, context, dish, _, place = own.pairs()
        _, customers = _totals(rows, PAIRS)
        probability, several = np.zeros(len(hashes)), by_customers(customers)
        dish_tables, context_tables, heard = _totals(rows, WORDS + BURN_IN)
        opening = model.opening(context_tables[context], dish_tables[dish], everywhere[BURN_IN])
        for sweep in range(BURN_IN + 1, BURN_IN + SEATINGS + 1):
            tables = seat(customers, opening, model.discount, hashes, sweep, several)
            dish_tables, context_tables = _totals(rows, WORDS + sweep)
            opening = model.opening(context_tables[context], dish_tables[dish], everywhere[sweep])
            probability += (customers - model.discount * tables + opening) / SEATINGS
        # A word is a context as often as it is a dish: something follows each, if only the end.
        scores = np.log10(probability / (heard[context] + STRENGTH))[place]
        heard = heard[own.tokens]
        base = np.log10((heard + 0.1) / (tokens + 0.1 * (model.types + 1)))
        starts = np.cumsum(own.lengths) - own.lengths
        sums = [np.add.reduceat(c, starts) for c in ((heard > 0).astype(np.int64), base, scores)]
        columns = [own.ids, own.held_out, own.lengths, sums[0], np.full(len(starts), tokens), *sums[1:]]
        if by_token:
            columns.append(np.split(scores, starts[1:]))
        arrays = [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)]
        return pa.Table.from_arrays(arrays, schema=arrow)

    gathered = texts.unionByName(pairs)
    for sweep in range(BURN_IN, BURN_IN + SEATINGS + 1):
        gathered = gathered.unionByName(totals[sweep].withColumn("kind", F.lit(WORDS + sweep)))
    return gathered.repartition(parts, "part").groupBy("part").applyInArrow(score, schema)
