"""Language identification by cross-parsing entropy.

For each language a suffix automaton of labelled text knows every passage that occurs in
it. A text is parsed from left to right into the longest passages that a language knows;
the fewer passages it takes, the closer the text is to that language. The number of
passages, times the bits that name one of them in the labelled text, divided by the text's
length, is the cross-parsing estimate of its entropy under that language; the smallest wins.

The automata are small tables, and all texts of a batch walk through them side by side.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.batches import text_parts

#: Labelled texts per language, and bytes of them, that the automata are built from at most.
SAMPLE_TEXTS = 64
SAMPLE_BYTES = 24_000
#: A longer text is parsed in stretches of so many bytes, each of them from anew.
STRETCH = 1024
UNKNOWN = "und"

#: ASCII letters in lower case, all other ASCII characters as a space; bytes of other characters stay.
_FOLD = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads exactly the substrings of ``text``; state 0 starts."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in text:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in steps[at]:
            steps[at][byte] = new
            at = link[at]
        if at >= 0:
            to = steps[at][byte]
            if length[to] == length[at] + 1:
                link[new] = to
            else:  # `to` also ends longer passages: split off those that end here
                split = len(steps)
                steps.append(dict(steps[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and steps[at].get(byte) == to:
                    steps[at][byte] = split
                    at = link[at]
                link[to] = link[new] = split
        last = new
    return steps


@dataclass
class LanguageParser:
    languages: list[str]
    bits: np.ndarray  # per language: bits that name a place in its labelled text
    symbols: bytes  # symbol of each byte
    table: np.ndarray  # per state and symbol: twice the next row's start, plus 1 where a new passage begins
    starts: np.ndarray  # per language: the first state's row

    @classmethod
    def fit(cls, texts: dict[str, bytes]) -> "LanguageParser":
        languages = sorted(texts)
        folded = [texts[k].translate(_FOLD) for k in languages]
        used = sorted(set(b"".join(folded)))
        width = len(used) + 1  # symbol 0: bytes that no language has
        symbols = bytearray(256)
        for k, byte in enumerate(used, 1):
            symbols[byte] = k
        parts, starts, rows = [], [], 0
        for text in folded:
            steps = suffix_automaton(text)
            first = rows * width
            known = np.zeros((len(steps), width), np.int64)
            for state, to in enumerate(steps):
                for byte, target in to.items():
                    known[state, symbols[byte]] = target
            anew = 2 * (first + known[0] * width) + 1
            parts.append(np.where(known > 0, 2 * (first + known * width), anew).astype(np.int32).ravel())
            starts.append(first)
            rows += len(steps)
        return cls(languages, np.log2([len(t) + 2 for t in folded]), bytes(symbols),
                   np.concatenate(parts), np.array(starts, np.int32))

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Passages that each text (column) takes in each language (row)."""
        codes = np.frombuffer(b"".join(texts).translate(_FOLD).translate(self.symbols), np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        pieces = -(-lengths // STRETCH)
        owner = np.repeat(np.arange(len(texts)), pieces)
        within = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
        begin = np.repeat(np.cumsum(lengths) - lengths, pieces) + within
        size = np.minimum(lengths[owner] - within, STRETCH)
        order = np.argsort(-size, kind="stable")
        begin, size, owner = begin[order], size[order], owner[order]
        state = np.repeat(self.starts[:, None], len(owner), axis=1)
        count = np.ones(state.shape, np.int32)
        for step in range(int(size[0]) if len(size) else 0):
            going = int(np.searchsorted(-size, -step))  # pieces longer than `step`
            if going < state.shape[1]:
                state = np.ascontiguousarray(state[:, :going])
            to = self.table[state + codes[begin[:going] + step]]
            count[:, :going] += to & 1
            state = to >> 1
        return np.stack([np.bincount(owner, c, len(texts)) for c in count])

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score per text; the score is the best language's share when each
        language weighs its entropy to the power -8."""
        has = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], bool)
        raw = [t.encode() if t else b"" for t in texts]
        rate = self.phrases(raw) * self.bits[:, None] / np.maximum(1, np.fromiter(map(len, raw), float, len(raw)))
        best = rate.argmin(axis=0)
        rate = np.maximum(rate, 1e-12)  # of an empty text
        share = 1 / ((rate / rate.min(axis=0)) ** -8).sum(axis=0)
        return [self.languages[k] if h else UNKNOWN for k, h in zip(best, has)], np.where(has, share, 0.0)


def shared_sample(texts: list[bytes], size: int) -> bytes:
    """At most about ``size`` bytes of the texts, each with an equal share; what short ones leave goes to the others."""
    share, left = {}, size
    for rank, k in enumerate(sorted(range(len(texts)), key=lambda k: len(texts[k]))):
        share[k] = min(len(texts[k]), left // (len(texts) - rank))
        left -= share[k]
    return b"".join(text[:share[k]] + b" " for k, text in enumerate(texts))


def fit_languages(documents: DataFrame, learn: Column, sample_texts: int = SAMPLE_TEXTS,
                  sample_bytes: int = SAMPLE_BYTES) -> LanguageParser | None:
    """Build the automata from a sample of at most ``sample_texts`` labelled texts of each language.

    The texts of a language share ``sample_bytes`` among them, so a long one gives only a part
    and can't take the place of others. Both bounds hold for the learning sample alone.

    ``documents`` has doc_id, text and lang; ``learn`` says which rows may teach. Which
    texts are taken depends on a hash of their ids. Returns None when no row can teach.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (documents.select("doc_id", "lang").where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & learn)
              .withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= sample_texts).groupBy("doc_id").agg(F.min("turn").alias("turn")))
    rows = (documents.select("doc_id", "lang", "text").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
            .join(F.broadcast(chosen), "doc_id").select("lang", "text", "turn").toArrow().to_pylist())
    texts: dict[str, list[bytes]] = {}
    for r in sorted(rows, key=lambda r: (r["turn"], r["text"])):
        texts.setdefault(r["lang"], []).append(r["text"].encode())
    texts = {lang: shared_sample(of, sample_bytes) for lang, of in texts.items()}
    return LanguageParser.fit(texts) if texts else None


def identify_languages(documents: DataFrame, parser: LanguageParser | None) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row, from the whole text alone.

    A text that is NULL or has no letter is ``und`` with score 0, as is every text when there
    is no parser. Rows with the same id or text each get their own result.
    """
    if parser is None:
        return documents.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = documents.sparkSession.sparkContext.broadcast(parser)
    rows = documents.select("doc_id", "text")
    schema = documents.select("doc_id").schema.add("lang_pred", "string").add("score", "double")

    def identified(batches):
        for batch in text_parts(batches):
            languages, score = shared.value.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(score, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(identified, schema)
