"""Score texts with a language model that mixes several predictions of each decision.

A text is a sequence of words, with A-Z as a-z, and an end. For every word, one bit first decides whether it
is the word that followed the same two words, or the same word, when they last stood in this text. Three
predictors tell how often such a guess came true so far: after these two words, after this word, and in
the whole text. A logistic mixer combines them; its weights are chosen by how often the context was seen and
are learnt online along the text. The mix is refined by how often such chances came true.

Every word that wasn't guessed is spelt bit by bit, whether the training texts hold it or not: hashed contexts of one, two
and three bytes and of the word so far predict each bit, mixed in the same way. Two more predictions know whole words: their counts in the
training texts and their earlier uses in this text. Known words belong to the topic, such as a language, whose texts use them
most, and count for more where the text has kept to that topic. The three predictions are mixed by shares that
are learnt online along the text. Every distinct word of the training texts is counted, and the table of words stays in Spark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.arrays import Places, Texts, chunks, in_order, mixed, starts, within, words
from martlet.llm.lexicon import look_up
from martlet.llm.storage import stored

#: Bits of each context's share of the spelling table. It tells how words are built, for which short contexts do, and these
#: are few however large the corpus is; what is known of the words themselves is kept per word.
TABLE_BITS = (16, 18, 19, 19)
_OFFSETS = np.concatenate([[0], np.cumsum([1 << bits for bits in TABLE_BITS])])
_SHIFTS = np.array([[64 - bits] for bits in TABLE_BITS], np.uint64)
LEVELS = 7
BUCKETS = 24
RATE = 1.0
#: Bytes of words that the mixer learns from in one step.
STEP_BYTES = 1 << 15
#: Bytes of words that are counted or spelt at once.
BATCH_BYTES = 1 << 18
#: Words of a text after which its mixer learns from them.
TURN = 64
TEXT_RATE = 0.02
#: Topics that words are sorted into, and one more for new words.
TOPICS = 63
#: Words of a text that weigh as much as what the whole corpus says about topics.
TOPIC_WORTH = 5.0
#: How many guesses the first estimate of a predictor is worth, and that estimate.
PRIOR, FIRST_CHANCE = 2.0, 0.03
#: Words that the first shares of the three predictions are worth: by counts, by spelling, and by earlier uses in the text.
FIRST_SHARES = np.array([16.0, 0.5, 1.5])
#: Distinct words per task while counts are gathered; each task sends one table at most.
WORDS_PER_TABLE = 1_000_000

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def _level(seen: np.ndarray) -> np.ndarray:
    """0 for no earlier sight, then by powers of four."""
    return np.minimum(np.ceil(np.log2(seen + 1) / 2), LEVELS - 1).astype(np.int64)


def _first_weights() -> np.ndarray:
    """Trust the longest context that was seen often, and the shorter ones where it wasn't."""
    trust = np.linspace(0, 1, LEVELS) ** 0.5
    word, three = (grid.ravel() for grid in np.meshgrid(trust, trust, indexing="ij"))
    rest = (1 - word) * (1 - three)
    return np.stack([0.3 * rest, 0.7 * rest, (1 - word) * three, word], 1)


@dataclass
class Letters:
    """The letters of a batch of words, once for all words that begin alike up to and with that letter.

    ``contexts``: hashes of what each letter is predicted by; ``byte``: the letter; ``which``: for every byte of the words,
    its letter; ``word``: and its word.
    """

    contexts: np.ndarray
    byte: np.ndarray
    which: np.ndarray
    word: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, size: int = BATCH_BYTES) -> Iterator[tuple[int, int, Letters]]:
        """Batches of words, each with its first row and number of rows."""
        for first, texts in chunks(column, size=size):
            data = np.insert(texts.data, texts.bounds[1:], 32)
            bounds = texts.bounds + np.arange(len(texts.bounds))
            word = np.repeat(np.arange(len(texts)), np.diff(bounds))
            place = np.arange(len(data)) - bounds[word]
            terms = mixed(data.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(8)))
            total = np.cumsum(terms)
            total -= (total - terms)[bounds[word]]
            order = in_order(total)
            new = starts(total[order])
            which = np.empty(len(data), np.int64)
            which[order] = np.cumsum(new) - 1
            one = order[new]
            before = []
            for back in (1, 2, 3):
                before.append(np.where(place[one] >= back, data[one - back], 0).astype(np.uint64) << np.uint64(8 * back - 8))
            contexts = np.stack([before[0], before[0] | before[1], before[0] | before[1] | before[2], total[one] - terms[one]])
            yield first, len(texts), cls(mixed(contexts + np.arange(1, 5, dtype=np.uint64)[:, None]), data[one], which, word)

    def bits(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each of the letters' eight bits: its table slots, one row per context, and its value."""
        node = np.ones(len(self.byte), np.uint64)
        for place in range(7, -1, -1):
            bit = (self.byte >> np.uint8(place)) & np.uint8(1)
            yield (mixed(self.contexts + node) >> _SHIFTS).view(np.int64) + _OFFSETS[:-1, None], bit.astype(np.int64)
            node = node * np.uint64(2) + bit

    def uses(self, uses: np.ndarray) -> np.ndarray:
        """How often each letter is used, of the words' uses."""
        return np.bincount(self.which, uses[self.word], len(self.byte))


@dataclass
class Model:
    """``counts``: zeros and ones seen per slot; ``weights`` and ``came_true`` per gate."""

    counts: np.ndarray
    weights: np.ndarray = field(default_factory=_first_weights)
    came_true: np.ndarray = field(default_factory=lambda: np.zeros((LEVELS, BUCKETS, 2)))

    def __post_init__(self):
        self.odds = np.log((self.counts[1] + 0.05) / (self.counts[0] + 0.05))
        self.level = _level(self.counts.sum(0)).astype(np.uint8)

    @cached_property
    def without(self) -> tuple[np.ndarray, np.ndarray]:
        """Odds and level of every slot with one zero taken out of its counts, and then those with one one taken out."""
        odds, level = [], []
        for bit in (0, 1):
            seen = self.counts.astype(float)
            seen[bit] = np.maximum(seen[bit] - 1, 0)
            odds.append(np.log((seen[1] + 0.05) / (seen[0] + 0.05)))
            level.append(_level(seen.sum(0)).astype(np.uint8))
        return np.concatenate(odds), np.concatenate(level)

    def mix(self, odds: np.ndarray, level: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, ...]:
        """Inputs, gate, and the mixed chance of a one with its odds."""
        inputs = odds[slots]
        gate = level[slots[3]].astype(np.int64) * LEVELS + level[slots[2]]
        total = np.clip(sum(each * weights[gate] for each, weights in zip(inputs, self.weights.T.copy())), -16, 16)
        return inputs, gate, 1 / (1 + np.exp(-total)), total

    def learn(self, column: pa.Array, uses: np.ndarray) -> None:
        """Learn from words while one use of the word itself is taken out of the counts."""
        odds, level = self.without
        for first, count, letters in Letters.of(column, STEP_BYTES):
            use = letters.uses(uses[first:first + count])
            came_true, weight, change = np.zeros(self.came_true.size), np.zeros(LEVELS ** 2), np.zeros((4, LEVELS ** 2))
            for slots, bit in letters.bits():
                inputs, gate, chance, total = self.mix(odds, level, slots + bit * _OFFSETS[-1])
                came_true += np.bincount((gate // LEVELS * BUCKETS + _bucket(total)) * 2 + bit, use, len(came_true))
                weight += np.bincount(gate, use * (0.05 + (inputs ** 2).mean(0)), len(weight))
                error = use * (bit - chance)
                for k in range(4):
                    change[k] += np.bincount(gate, error * inputs[k], len(weight))
            self.came_true += came_true.reshape(self.came_true.shape)
            self.weights += RATE * (change / np.maximum(weight, 1)).T

    def log10(self, column: pa.Array) -> np.ndarray:
        """log10 of each word's probability, with its closing space."""
        parts = []
        false, true = self.came_true.reshape(-1, 2).T.copy()
        seen = true + false + 8
        for _, count, letters in Letters.of(column):
            likely = np.ones(len(letters.byte))
            for slots, bit in letters.bits():
                _, gate, chance, total = self.mix(self.odds, self.level, slots)
                # The mean of the mixed chance and of how often such a chance came true.
                place = gate // LEVELS * BUCKETS + _bucket(total)
                one = np.clip((chance + (true[place] + 8 * chance) / seen[place]) / 2, 1e-7, 1 - 1e-7)
                likely *= np.where(bit == 1, one, 1 - one)
            parts.append(np.bincount(letters.word, np.log10(likely)[letters.which], count))
        return np.concatenate(parts or [np.zeros(0)])


def _bucket(odds: np.ndarray) -> np.ndarray:
    return np.clip((odds + 12) * BUCKETS / 24, 0, BUCKETS - 1).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros((2, _OFFSETS[-1]), np.float32)
    for batch in batches:
        uses = batch.column("uses").to_numpy()
        for first, count, letters in Letters.of(batch.column("word")):
            use = np.tile(letters.uses(uses[first:first + count]).astype(np.float32), 4)
            for slots, bit in letters.bits():
                np.add.at(seen.ravel(), (slots + bit * _OFFSETS[-1]).ravel(), use)
    used = np.flatnonzero(seen.any(0))
    for part in np.array_split(used, max(1, len(used) // 100_000)):
        yield pa.RecordBatch.from_arrays([pa.array(part), *(pa.array(seen[k][part].astype(float)) for k in (0, 1))], ["slot", "zeros", "ones"])


def _gathered(words: DataFrame) -> np.ndarray:
    """Zeros and ones seen per slot over all ``words``."""
    table = (words.mapInArrow(_count, "slot long, zeros double, ones double")
             .groupBy("slot").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")).toArrow())
    counts = np.zeros((2, _OFFSETS[-1]), np.float32)
    for value, name in enumerate(("zeros", "ones")):
        counts[value, table.column("slot").to_numpy()] = table.column(name).to_numpy()
    return counts


def fit_speller(lexicon: DataFrame) -> Model:
    """Train on the distinct words (word, uses) of the training texts, each once: new words resemble rare ones.

    Each task learns the mixer's weights along its own words, with a word's own use left out of the
    counts, and the weights are averaged. The speller's size is fixed, so it is sent to every task.
    """
    known = lexicon.where("uses > 0").select("word", F.lit(1).cast("long").alias("uses"))
    known = known.coalesce(max(1, math.ceil(known.count() / WORDS_PER_TABLE)))
    model = Model(_gathered(known))
    sent = known.sparkSession.sparkContext.broadcast(model.counts)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, size = Model(sent.value), 0
        for batch in batches:
            own.learn(batch.column("word"), batch.column("uses").to_numpy())
            size += batch.num_rows
        if size:
            yield pa.RecordBatch.from_pydict({"size": [size], "weights": [own.weights.ravel()], "came_true": [own.came_true.ravel()]})

    learnt = known.mapInArrow(learn, "size long, weights array<double>, came_true array<double>").collect()
    if learnt:
        model.weights = np.average([row.weights for row in learnt], 0, [row.size for row in learnt]).reshape(model.weights.shape)
        model.came_true = np.sum([row.came_true for row in learnt], 0).reshape(model.came_true.shape)
    return model


class _Earlier:
    """For each place, what the earlier places with the same key tell."""

    def __init__(self, keys: np.ndarray, order: np.ndarray | None = None):
        self.order = in_order(keys) if order is None else order
        self.first = starts(keys[self.order])
        self.seen = within(self.first)

    def _placed(self, values: np.ndarray) -> np.ndarray:
        result = np.empty_like(values)
        result[self.order] = values
        return result

    def last(self) -> np.ndarray:
        """The last one, or -1."""
        return self._placed(np.where(self.first, -1, np.roll(self.order, 1)))

    def count(self) -> np.ndarray:
        return self._placed(self.seen)

    def share(self, right: np.ndarray, worth: float, chance: np.ndarray | float) -> np.ndarray:
        """The share of them that was right, where ``chance`` is worth so many more."""
        right = right[self.order]
        total = np.cumsum(right) - right
        came = total - total[np.arange(len(right)) - self.seen]
        return (self._placed(came) + worth * chance) / (self.count() + worth)


def _odds(chance: np.ndarray) -> np.ndarray:
    return np.log(chance / (1 - chance))


def guesses(code: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words for which the text offers a guess, whether it is right, and the mixed chance that it is.

    ``code`` holds the words' hashes and ``row`` their texts, in order. Nothing is carried from text to text.
    """
    nothing = np.zeros(0, np.int64)
    if not len(code):
        return nothing, nothing.astype(bool), nothing.astype(float)
    own = mixed(row.astype(np.uint64) + np.uint64(1))
    place = within(starts(row))
    earlier = [np.where(place >= back, np.roll(code, back), np.uint64(back)) for back in (1, 2)]
    after_one = mixed(own * np.uint64(5) + earlier[0])
    after_two = mixed(after_one + earlier[1] * np.uint64(3))
    one, two = (_Earlier(keys).last() for keys in (after_one, after_two))
    last = np.where(two >= 0, two, one)
    at = np.flatnonzero(last >= 0)
    right = code[last[at]] == code[at]
    # The texts stand in order, so the last of the three needs no sorting.
    contexts = [_Earlier(after_two[at]), _Earlier(after_one[at]), _Earlier(row[at], np.arange(len(at)))]
    inputs = np.stack([_odds(context.share(right.astype(np.int64), PRIOR, FIRST_CHANCE)) for context in contexts])
    chance = _mixed_online(inputs, np.minimum(contexts[0].count(), 3), right, row[at])
    bucket = np.clip(_odds(chance) * 2 + 12, 0, 23).astype(np.uint64)
    refined = _Earlier(mixed(own[at] + bucket)).share(right.astype(np.int64), 8, chance)
    return at, right, (chance + refined) / 2


def topic_shift(topic: np.ndarray, row: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """How much likelier each word's topic is after the words before it in its text than in the corpus, as log10."""
    seen = _Earlier(mixed((row * len(shares) + topic).astype(np.uint64))).count()
    return np.log10((seen / shares[topic] + TOPIC_WORTH) / (within(starts(row)) + TOPIC_WORTH))


def _turns(row: np.ndarray) -> tuple[np.ndarray, int, np.ndarray, list[slice]]:
    """Number each place's text, and count the texts; order the places by turn, and tell each turn's slice of that order."""
    first = starts(row)
    text, turn = np.cumsum(first) - 1, within(first) // TURN
    order = np.argsort(turn.astype(np.min_scalar_type(turn.max(initial=0))), kind="stable")
    bounds = np.append(0, np.cumsum(np.bincount(turn)))
    return text[order], int(first.sum()), order, [slice(*pair) for pair in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _mixed_online(inputs: np.ndarray, gate: np.ndarray, right: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Mix the inputs of each guess; a text's weights learn after every ``TURN`` guesses, all texts side by side."""
    text, texts, order, turns = _turns(row)
    weights = np.full((len(inputs), texts * 4), 1 / len(inputs))
    inputs, own, right = inputs[:, order], text * 4 + gate[order], right[order]
    mix = np.empty(len(row))
    for part in turns:
        odds = sum(each[own[part]] * some[part] for each, some in zip(weights, inputs))
        mix[part] = np.clip(1 / (1 + np.exp(-odds)), 1e-5, 1 - 1e-5)
        error = TEXT_RATE * (right[part] - mix[part])
        for each, some in zip(weights, inputs):
            np.add.at(each, own[part], error * some[part])
    chance = np.empty(len(row))
    chance[order] = mix
    return chance


def mixed_words(chances: np.ndarray, row: np.ndarray) -> np.ndarray:
    """log10 of each word's chance, mixed of one row of predictions per word, ``chances``, which are log10 too.

    A prediction's share in a text is what it has had in the chances of the words before; a text's shares are renewed after every
    ``TURN`` words, all texts side by side. ``row`` holds the words' texts, in order.
    """
    text, texts, order, turns = _turns(row)
    earned = np.repeat(FIRST_SHARES[:, None], texts, 1)
    chances = [each[order] for each in chances.T]
    top = reduce(np.maximum, chances)
    chances = [np.exp((each - top) * math.log(10)) for each in chances]
    total = np.empty(len(row))
    for part in turns:
        own = text[part]
        shares = earned / earned.sum(0)
        each = [share[own] * chance[part] for share, chance in zip(shares, chances)]
        total[part] = sum(each)
        for k, some in enumerate(each):
            np.add.at(earned[k], own, some / total[part])
    mix = np.empty(len(row))
    mix[order] = top + np.log10(total)
    return mix


def used_before(code: np.ndarray, row: np.ndarray) -> np.ndarray:
    """log10 of the share that each word has in the words before it in its text; minus infinity for its first use."""
    seen = _Earlier(mixed(mixed(row.astype(np.uint64) + np.uint64(1)) + code)).count()
    return np.log10(seen / (within(starts(row)) + 1), out=np.full(len(row), -np.inf), where=seen > 0)


def _split(texts: Texts) -> tuple[np.ndarray, ...]:
    found = words(texts)
    return _FOLD[texts.data], found.start, found.end, found.row, found.hashes(fold=True)


def score(documents: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte) of every document.

    ``documents`` has doc_id, text and learn; the model learns from rows where ``learn`` is true. A column ``topic`` may
    tell the language or subject of these; it isn't read for other rows. Tokens are
    words and one end per document. ``base_score`` is the log10 probability under word counts with one
    added to each, ``score`` the mixing model's. Null and empty texts are an end alone. Repeated rows and
    null doc_ids are kept, and a null ``learn`` is false.
    """
    topic = F.pmod(F.xxhash64("topic"), F.lit(TOPICS)).cast("int") if "topic" in documents.columns else F.lit(0)
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.when(F.col("learn"), topic).otherwise(-1).alias("learn"))
    ends = rows.where("learn >= 0").count()
    totals = {}

    def values(lexicon: DataFrame) -> DataFrame:
        lexicon = stored(lexicon)
        uses, distinct, once, twice = lexicon.where("uses > 0").agg(
            F.coalesce(F.sum("uses"), F.lit(0)), F.count("*"), F.count_if(F.col("uses") == 1), F.count_if(F.col("uses") == 2)).first()
        tokens = uses + ends
        # What known words give up for new ones, a part of a use each, as words seen once and twice suggest.
        given = min(max((once + 1) / (once + 2 * twice + 2), 0.05), 0.95)
        totals.update(tokens=tokens, distinct=distinct + (ends > 0))
        new = math.log10((given * distinct + 1) / (tokens + 1))
        shares = np.full(TOPICS + 1, 1e-9)
        for row in lexicon.where("uses > 0").groupBy("topic").agg(F.sum("uses").alias("uses")).collect():
            shares[row.topic] = row.uses / (tokens + 1)
        shares[TOPICS] = 10 ** new
        totals.update(shares=shares)
        sent = lexicon.sparkSession.sparkContext.broadcast(fit_speller(lexicon))

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                count = batch.column("uses").to_numpy()
                spelt = sent.value.log10(batch.column("word"))
                chance = np.where(count > 0, np.log10(np.maximum(count - given, given) / (tokens + 1)), new + spelt)
                about = np.where(count == 0, TOPICS, batch.column("topic").to_numpy()).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(count), pa.array(chance), pa.array(spelt), pa.array(about)],
                                                 [*batch.schema.names, "count", "chance", "spelt", "about"])

        return lexicon.mapInArrow(
            scored, "key long, word string, uses long, topic int, blocks array<long>, count long, chance double, spelt double, about int")

    def combine(texts: pa.Table, lexicon: pa.Table) -> pa.Table:
        tokens, distinct = totals["tokens"], totals["distinct"]
        floor = math.log10(tokens + distinct + 1)
        keys = lexicon.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        places = Places(keys[order])
        count, chance, spelt = (lexicon.column(name).to_numpy()[order] for name in ("count", "chance", "spelt"))
        known, plain = count > 0, np.log10(count + 1.0)
        topic = lexicon.column("about").to_numpy()[order].astype(np.int64)
        parts = []
        for batch in texts.combine_chunks().to_batches():
            for first, some in chunks(batch.column("text")):
                found = words(some)
                code = found.hashes(fold=True)
                at = places.of(code)
                size = found.per_text()
                base = found.per_text(plain[at]) - floor * size + math.log10(ends + 1) - floor
                guessed, right, likely = guesses(code, found.row)
                each = np.zeros(len(code))
                each[guessed] = np.log10(np.where(right, likely, 1 - likely))
                spelled = np.ones(len(code), bool)
                spelled[guessed[right]] = False
                counted = chance[at] + topic_shift(topic[at], found.row, totals["shares"])
                chances = np.stack([counted, spelt[at], used_before(code, found.row)], 1)
                each[spelled] += mixed_words(chances[spelled], found.row[spelled])
                total = found.per_text(each) + math.log10((ends + 1) / (tokens + 2))
                length = np.maximum(np.diff(some.bounds), 1)
                columns = [size + 1, np.bincount(found.row, known[at], len(some)).astype(np.int64) + (ends > 0),
                           np.full(len(some), tokens), base, total, -total / math.log10(2) / length]
                parts.append(pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(some)), *map(pa.array, columns)], SCORES.names))
        return pa.Table.from_batches(parts, SCORES)

    return look_up(rows, _split, values, combine, "doc_id long, n_tokens long, n_known long, train_tokens long, "
                   "base_score double, score double, bits_per_byte double")


SCORES = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()),
                    ("base_score", pa.float64()), ("score", pa.float64()), ("bits_per_byte", pa.float64())])
