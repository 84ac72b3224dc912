"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts up to ``ORDER`` bytes long.  A text's code length in a
language is the sum, over its bytes, of the bits that the longest known context needs for the next
byte; where a context has not been followed by that byte, an escape is paid and the next shorter
context is asked.  The language with the shortest code wins.

Spark counts the contexts over all training texts.  The counts are then frozen, turned into tables
of code lengths and shared with the tasks that score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editscope.llm import tokens as tk
from editscope.llm.quality import is_held_out
from editscope.session import ensure_checkpoint_dir

#: Longest context in bytes.
ORDER = 3
#: Context-and-byte pairs times languages that are shared with the tasks at once.
PART_VALUES = 1 << 21
UNKNOWN = "und"

_LINE_FEED = 0x0A


def grams(block: tk.Block) -> np.ndarray:
    """Each byte with the ``ORDER`` bytes before it, A-Z lower-cased; line feeds stand before a text."""
    data = tk.lower_case(block.data).astype(np.uint32)
    out = data.copy()
    for back in range(1, ORDER + 1):
        before = np.empty_like(data)
        before[back:] = data[:-back] if back < len(data) else data[:0]
        for k in range(back):
            at = block.offsets[:-1] + k
            before[at[at < block.offsets[1:]]] = _LINE_FEED
        out |= before << np.uint32(8 * back)
    return out


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of a task, one row per language and gram."""
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            for block in tk.blocks(batch.filter(pc.equal(batch["lang"], lang))["text"]):
                keys, counts = np.unique(grams(block), return_counts=True)
                if lang in held:
                    keys, counts = _sum_by_key(np.r_[held[lang][0], keys], np.r_[held[lang][1], counts])
                held[lang] = keys, counts
    for lang, (keys, counts) in held.items():
        for at in range(0, len(keys), 1 << 16):
            part = slice(at, at + (1 << 16))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys[part])), pa.array(keys[part].astype(np.int64)),
                                              pa.array(counts[part].astype(np.int64))], ["lang", "gram", "n"])


class CodeLengths:
    """Bits that each language needs for a byte after its context, for all orders."""

    def __init__(self, languages: list[str], lang: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> None:
        self.languages = languages
        self.known, self.bits, self.contexts, self.escapes = [], [], [], []
        shorter = None
        for order in range(ORDER + 1):
            tail = keys & ((1 << 8 * (order + 1)) - 1)
            known, row = np.unique(tail, return_inverse=True)
            n = np.zeros((len(known), len(languages)))
            np.add.at(n, (row, lang), counts)
            contexts, of = np.unique(known >> 8, return_inverse=True)
            total, distinct = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, of, n)
            np.add.at(distinct, of, n > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                # A context that a language has never seen passes on to the next shorter one for free.
                escape = np.where(total > 0, np.log2((total + distinct) / distinct), 0)
                lower = np.full(n.shape, 8.0) if shorter is None else shorter[np.searchsorted(self.known[-1], known & ((1 << 8 * order) - 1))]
                bits = np.where(n > 0, np.log2((total + distinct)[of] / n), escape[of] + lower)
            self.known.append(known.astype(np.uint32))
            self.bits.append(bits.astype(np.float32))
            self.contexts.append(contexts.astype(np.uint32))
            self.escapes.append(escape.astype(np.float32))
            shorter = bits

    def of(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Code lengths of grams: one row per gram, one column per language."""
        if order < 0:
            return np.full((len(keys), len(self.languages)), 8, dtype=np.float32)
        keys = keys & np.uint32((1 << 8 * (order + 1)) - 1)
        at = np.minimum(np.searchsorted(self.known[order], keys), len(self.known[order]) - 1)
        out = self.bits[order][at]
        new = np.flatnonzero(self.known[order][at] != keys)
        if len(new):
            context = keys[new] >> np.uint32(8)
            at = np.minimum(np.searchsorted(self.contexts[order], context), len(self.contexts[order]) - 1)
            escape = np.where((self.contexts[order][at] == context)[:, None], self.escapes[order][at], 0)
            out[new] = escape + self.of(keys[new], order - 1)
        return out

    def texts(self, texts: pa.Array) -> np.ndarray:
        """Code length of each text in each language."""
        out = [np.zeros((0, len(self.languages)))]
        for block in tk.blocks(texts, 1 << 18):
            total = np.zeros((len(block.data) + 1, len(self.languages)))
            np.cumsum(self.of(grams(block)), axis=0, out=total[1:])
            out.append(np.diff(total[block.offsets], axis=0))
        return np.concatenate(out)


def _counted(documents: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """How often each language has each gram, over all texts that have a language."""
    ensure_checkpoint_dir(documents.sparkSession)
    return documents.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text <> ''") \
        .mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint()


def _code_lengths(counted: DataFrame) -> CodeLengths | None:
    table = counted.toArrow()
    if not len(table):
        return None
    languages, lang = np.unique(table["lang"].to_numpy().astype(str), return_inverse=True)
    return CodeLengths(languages.tolist(), lang, table["gram"].to_numpy(), table["n"].to_numpy())


def learn(documents: DataFrame, text_col: str = "text", lang_col: str = "lang") -> CodeLengths | None:
    """The model of all languages at once, from all texts that have a language; None if there are none."""
    return _code_lengths(_counted(documents, text_col, lang_col))


def learn_in_parts(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", part_values: int = PART_VALUES) -> Iterator[CodeLengths]:
    """The same model as parts of some languages each, in the order of their names.

    No gram is left out.  Languages do not share counts, so parts give the code lengths of the
    whole.  A part with more than ``part_values`` numbers has one language, which has to fit in a
    task's memory.
    """
    counted = _counted(documents, text_col, lang_col)
    parts: list[list[str]] = []
    held = 0
    for lang, n in sorted(map(tuple, counted.groupBy("lang").count().collect())):
        if not parts or (held + n) * (len(parts[-1]) + 1) > part_values:
            parts.append([])
            held = 0
        parts[-1].append(lang)
        held += n
    for languages in parts:
        yield _code_lengths(counted.where(F.col("lang").isin(languages)))


def identify_languages(documents: DataFrame, model: CodeLengths | Iterable[CodeLengths] | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Return each document's id, its likeliest language ``lang_pred`` and that language's probability ``score``.

    ``model`` is whole or in parts; with parts, documents are gone through once for each.
    Texts that are null or have no letter get ``und`` and 0, as does every text without a model.
    Equal code lengths go to the first language by name.
    """
    id_type = documents.schema[id_col].dataType.simpleString()
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    out = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), letters.alias("letters"), F.lit(UNKNOWN).alias("lang_pred"),
                           F.lit(float("inf")).alias("bits"), F.lit(0.0).alias("mass"))
    parts = iter([] if model is None else [model] if isinstance(model, CodeLengths) else model)
    part = next(parts, None)
    while part is not None:
        following = next(parts, None)
        carried = ["id"] if following is None else ["id", "text", "letters"]
        schema = f"id {id_type}, " + "text string, letters boolean, " * (following is not None) + "lang_pred string, bits double, mass double"
        out = out.mapInArrow(_identifier(documents.sparkSession.sparkContext.broadcast(part), carried), schema)
        if following is not None:  # one part at a time in a task's memory
            ensure_checkpoint_dir(documents.sparkSession)
            out = out.checkpoint()
        part = following
    return out.select(F.col("id").alias(id_col), "lang_pred", F.when(F.col("mass") > 0, 1 / F.col("mass")).otherwise(0.0).alias("score"))


def _identifier(shared: Broadcast[CodeLengths], carried: list[str]):
    """Update the best language, its code length, and all languages' likelihood as a multiple of the best one's."""
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            usable = batch["letters"].to_numpy(zero_copy_only=False)
            names = np.array(batch["lang_pred"].to_pylist(), dtype=object)
            least, mass = batch["bits"].to_numpy().copy(), batch["mass"].to_numpy().copy()
            if usable.any():
                bits = model.texts(batch.filter(batch["letters"])["text"])
                before, low = least[usable], bits.min(axis=1)
                now = np.minimum(before, low)
                mass[usable] = mass[usable] * np.exp2(np.maximum(now - before, -1000)) + np.exp2(np.maximum(now[:, None] - bits, -1000)).sum(axis=1)
                names[usable] = np.where(low < before, np.array(model.languages, dtype=object)[bits.argmin(axis=1)], names[usable])
                least[usable] = now
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in carried), pa.array(names, pa.string()), pa.array(least), pa.array(mass)],
                                             [*carried, "lang_pred", "bits", "mass"])

    return identify


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the languages outside the held-out third."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_languages(documents, learn_in_parts(documents.where(~is_held_out(3, 1))))
    return found.select("doc_id", is_held_out(3, 1).alias("held_out"), "lang_pred", "score")
