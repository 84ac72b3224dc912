"""Log-probabilities of texts under an n-gram model of the corpus, by a weighted backoff automaton.

Counts: each chunk of documents sends every distinct n-gram once, with its occurrences in the
training documents.  Parts of the key range add these up and answer every chunk with the totals of
its own n-grams.  No cut-off applies, and nothing is broadcast but two totals, so the model grows
with the corpus and no task holds more of it than its chunk needs.

Scores: a chunk's n-grams become the states and arcs of an automaton.  A state stands for the last
words read; its arcs carry the smoothed log-probabilities of the words seen after them.  Where no
arc fits the next word, the failure arc leads to the state with one word less, at a price.  One
walk from left to right scores a text.

Smoothing: n-grams of two words and more are mixed with the next shorter ones, which count as
``PRIOR`` further observations of a context.  Single words give up ``DISCOUNT`` of an occurrence
each to the class of all unknown words, so that the shares of all words and this class sum to 1.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.llm import chunks as ck
from editscope.llm import tokens as tk
from editscope.llm.quality import is_held_out

#: Words of an n-gram.
ORDER = 2
PRIOR = 1000.0
DISCOUNT = 0.6
#: Text bytes in a chunk; one task holds a chunk, or one text if that is longer, and its automaton.
CHUNK_BYTES = 4 << 20

_U64 = np.uint64
#: Stands for the end of a text, as a token of its own.
_END = _U64(0xE4D0F7E87)
_COUNTS, _TOKENS, _TYPES = "__counts", "__tokens", "__types"
_SENT = f"{ck.CHUNK} int, {ck.PART} int, {ck.KEYS} binary, {_COUNTS} binary"
_ANSWER = f"{ck.CHUNK} int, {ck.PART} int, {_COUNTS} binary, {_TOKENS} long, {_TYPES} long"


def _pack(counts: np.ndarray) -> bytes:
    return ck.planes(counts.astype(np.min_scalar_type(counts.max())))


def _unpack(data: bytes, n: int) -> np.ndarray:
    return ck.from_planes(data, f"u{len(data) // n}").astype(np.int64)


class Grams:
    """The n-grams of some texts: distinct keys, and the key that ends at each token.

    ``at[k]`` has, for each token, the place in ``keys`` of the k + 1 tokens that end there; -1
    where the text begins later.  The lowest bit of a key tells single tokens from longer n-grams.
    """

    def __init__(self, texts: pa.ChunkedArray, order: int) -> None:
        hashes, counts = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
        for block in tk.blocks(texts):
            found = tk.words(block, lower=True)
            hashes.append(np.insert(found.hashes, found.bounds[1:], _END))
            counts.append(found.counts + 1)
        tokens, self.lengths = np.concatenate(hashes), np.concatenate(counts)
        self.stops = np.cumsum(self.lengths)
        starts = np.repeat(self.stops - self.lengths, self.lengths)
        place = np.arange(len(tokens))
        rolling = tk.Rolling(tokens)
        keys, self.at = [], np.full((order, len(tokens)), -1)
        for k in range(order):
            ends = place[place - starts >= k]
            keys.append(rolling.spans(ends - k, ends + 1) & ~_U64(1) | _U64(k == 0))
        self.keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        done = 0
        for k in range(order):
            inside = place - starts >= k
            self.at[k, inside] = inverse[done:done + len(keys[k])]
            done += len(keys[k])

    def counts(self, training: np.ndarray) -> np.ndarray:
        """Occurrences of each key in the texts that are marked."""
        learned = self.at[:, np.repeat(training, self.lengths)]
        return np.bincount(learned[learned >= 0], minlength=len(self.keys))


class Automaton:
    """States and arcs for the n-grams of a chunk, from their counts in all training texts.

    State 0 has read nothing; state g + 1 has read the n-gram at place g of the keys.
    """

    def __init__(self, grams: Grams, counts: np.ndarray, tokens: int, types: int) -> None:
        order, size = len(grams.at), len(counts)
        chance, shorter, target = np.zeros(size), np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        self.width = size
        arcs, places = [], []
        ending = np.zeros(grams.at.shape[1], dtype=bool)
        ending[grams.stops - 1] = True
        for k in range(order):
            key, place = np.unique(grams.at[k], return_index=True)
            key, place = key[key >= 0], place[key >= 0]
            seen = counts[key] > 0
            if k == 0:
                unknown = DISCOUNT * types / tokens if tokens else 1.0
                chance[key] = np.where(seen, (counts[key] - DISCOUNT) / max(tokens, 1), unknown)
                state = np.zeros(len(key), dtype=np.int64)
            else:
                context, shorter[key] = grams.at[k - 1][place - 1], grams.at[k - 1][place] + 1
                chance[key] = (counts[key] + PRIOR * chance[shorter[key] - 1]) / (counts[context] + PRIOR)
                key, place, context = key[seen], place[seen], context[seen]
                state = context + 1
            # The longest state that an arc can lead to has one word less than the longest n-gram.
            leads = key + 1 if k < order - 1 else shorter[key]
            target[key] = np.where(ending[place] | (counts[key] == 0), 0, leads)
            arcs.append(state * size + grams.at[0][place])
            places.append(key)
        with np.errstate(divide="ignore"):
            self.weight = np.log10(chance).tolist()
        self.price = [0.0, *np.log10(PRIOR / (counts + PRIOR)).tolist()]
        self.shorter, self.target = [0, *shorter.tolist()], target.tolist()
        self.arcs = dict(zip(np.concatenate(arcs).tolist(), np.concatenate(places).tolist()))

    def walk(self, words: list[int]) -> float:
        """Log-probability of a text, given as its tokens' places in the keys."""
        find, weight, price, shorter, target, width = self.arcs.get, self.weight, self.price, self.shorter, self.target, self.width
        state, total = 0, 0.0
        for word in words:
            arc = find(state * width + word)
            while arc is None:
                total += price[state]
                state = shorter[state]
                arc = find(state * width + word)
            total += weight[arc]
            state = target[arc]
        return total


def _add_up(table: pa.Table) -> pa.Table:
    """Answer each chunk with the totals of its keys; one row also has the part's tokens and their types."""
    lists = [ck.from_planes(x.as_py(), "u8") for x in table[ck.KEYS]]
    sizes = [len(x) for x in lists]
    keys, place = np.unique(np.concatenate(lists), return_inverse=True)
    counts = np.concatenate([_unpack(x.as_py(), n) for x, n in zip(table[_COUNTS], sizes)])
    total = np.zeros(len(keys), dtype=np.int64)
    np.add.at(total, place, counts)
    single = total[(keys & _U64(1)).astype(bool)]
    once = np.arange(len(sizes)) == 0
    return pa.table({
        ck.CHUNK: table[ck.CHUNK], ck.PART: table[ck.PART],
        _COUNTS: pa.array([_pack(x) for x in np.split(total[place], np.cumsum(sizes)[:-1])], pa.binary()),
        _TOKENS: np.where(once, single.sum(), 0), _TYPES: np.where(once, np.count_nonzero(single), 0)})


def score_texts(documents: DataFrame, training_col: str, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER,
                chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Score every text under a model learned from the rows where ``training_col`` is true.

    Returns one row per input row: the id, ``n_tokens``, ``n_known`` (tokens that the training texts
    have), ``train_tokens`` (all tokens of these), ``base_score`` (log10 probability by single words, each
    counted once more than it occurs) and ``score`` (log10 probability by the automaton).  Tokens are runs without
    ASCII white space, A-Z lower-cased, and one end for each text; a null text has only its end.
    Without training texts, every token is unknown for sure and scores 0.  Repeated rows are
    learned from, and scored, as often as they occur.
    """
    narrow = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(training_col, F.lit(False)).alias("training"))
    size = narrow.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(math.ceil(size / chunk_bytes), int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    chunked = narrow.withColumn(ck.CHUNK, F.pmod(F.xxhash64("id", "text"), F.lit(parts)).cast("int"))

    def send(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        grams = Grams(table["text"], order)
        counts, at = grams.counts(table["training"].to_numpy()), ck.part_bounds(grams.keys, parts)
        sent = ck.keys_table(key[0].as_py(), grams.keys, parts)
        return sent.append_column(_COUNTS, pa.array([_pack(counts[at[k]:at[k + 1]]) for k in sent[ck.PART].to_pylist()], pa.binary()))

    def score(table: pa.Table, answer: pa.Table) -> pa.Table:
        grams = Grams(table["text"], order)
        counts, at = np.zeros(len(grams.keys), dtype=np.int64), ck.part_bounds(grams.keys, parts)
        for part, data in zip(answer[ck.PART].to_pylist(), answer[_COUNTS]):
            counts[at[part]:at[part + 1]] = _unpack(data.as_py(), at[part + 1] - at[part])
        tokens, types = answer[_TOKENS][0].as_py(), answer[_TYPES][0].as_py()
        model = Automaton(grams, counts, tokens, types)
        own = counts[grams.at[0]]
        first = grams.stops - grams.lengths
        base = np.add.reduceat(np.log10(own + 1), first) - grams.lengths * math.log10(tokens + types + 1)
        scores = [model.walk(grams.at[0][a:b].tolist()) for a, b in zip(first, grams.stops)]
        return pa.table({"id": table["id"], "n_tokens": grams.lengths, "n_known": np.add.reduceat((own > 0).astype(np.int64), first),
                         "train_tokens": np.full(len(first), tokens), "base_score": base, "score": pa.array(scores, pa.float64())})

    answers = chunked.groupBy(ck.CHUNK).applyInArrow(send, _SENT).groupBy(ck.PART).applyInArrow(_add_up, _ANSWER)
    totals = answers.agg(F.sum(_TOKENS).alias(_TOKENS), F.sum(_TYPES).alias(_TYPES))
    answers = answers.withColumns({c: totals.select(c).scalar() for c in (_TOKENS, _TYPES)})
    id_type = documents.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    found = chunked.groupBy(ck.CHUNK).cogroup(answers.groupBy(ck.CHUNK)).applyInArrow(score, schema)
    return found.withColumnRenamed("id", id_col)


def modelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of the documents outside the held-out seventh."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = is_held_out(7, 2)
    found = score_texts(documents.withColumn("training", ~held_out), "training")
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
