"""Naming the language of a text, word first.

A word seen in training counts by its log frequency in each language. An unseen word backs
off to its character n-grams, the longest known ones first. Word and n-gram frequencies are
counted by Spark on a bounded random sample of labelled texts; the model keeps the most
frequent entries, so its size does not depend on the corpus. Every text is scored whole.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.lookup import Lookup
from orderlens.llm.stored import stored

UNKNOWN = "und"
LONGEST_GRAM = 5
# Letters only, as in training; numerals such as ½, ² and Ⅷ are none.
_WORD = regex.compile(r"\p{L}+")


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies by word and by n-gram, one number per language."""

    languages: list[str]
    words: dict[str, list[float]]
    grams: dict[str, list[float]]

    def score(self, word: str) -> list[float]:
        """The word's log frequency per language; equal numbers if nothing in it is known."""
        if word in self.words:
            return self.words[word]
        marked = f"<{word}>"
        for n in range(LONGEST_GRAM, 0, -1):
            known = [g for i in range(len(marked) - n + 1) if (g := self.grams.get(marked[i:i + n]))]
            if known:
                return [sum(x) / len(known) for x in zip(*known)]
        return [0.0] * len(self.languages)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  sample_rows: int = 20_000, entries: int = 50_000) -> LanguageModel:
    """Counts words and n-grams per language on random labelled rows, at most about twice ``sample_rows``.

    Every language has an equal share of ``sample_rows`` or all its rows, and frequent ones have
    more. ``entries`` bounds the (word, language) and the (n-gram, language) counts that the
    model keeps; every language has an equal share of them too, its most frequent first. Rows without text or language are left out; with no rows
    left, the model knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    total = sum(sizes.values())
    parts = {lang: min(1.0, max(sample_rows / total, sample_rows / len(sizes) / n)) for lang, n in sizes.items()}
    sampled = rows.sampleBy("lang", parts, seed=7) if parts else rows
    words = stored(
        sampled.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("entry"))
        .where("entry != ''").groupBy("lang", "entry").count(), "language-words")
    marked = F.concat(F.lit("<"), "entry", F.lit(">"))
    starts = F.explode(F.sequence(F.lit(1), F.length("marked")))
    grams = (
        words.select("lang", "count", marked.alias("marked"))
        .select("lang", "count", "marked", starts.alias("start"))
        .select("lang", "count", F.explode(F.array(*[
            F.when(F.length("marked") - F.col("start") + 1 >= n, F.col("marked").substr(F.col("start"), F.lit(n)))
            for n in range(1, LONGEST_GRAM + 1)])).alias("entry"))
        .where("entry is not null and entry not in ('<', '>')").groupBy("lang", "entry").agg(F.sum("count").alias("count")))
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())

    def most_frequent(counts: DataFrame) -> list:
        # The sample is bounded, so one task can rank the entries of a language.
        rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "entry"))
        return (counts.withColumn("rank", rank).where(F.col("rank") <= max(entries // max(len(languages), 1), 1))
                .drop("rank").collect())

    return LanguageModel(languages, _log_frequencies(most_frequent(words), languages),
                         _log_frequencies(most_frequent(grams), languages))


def _log_frequencies(counts: list, languages: list[str]) -> dict[str, list[float]]:
    """Smoothed log frequencies: half a count is added to every entry in every language."""
    place = {lang: i for i, lang in enumerate(languages)}
    table: dict[str, list[float]] = {}
    totals = [0.0] * len(languages)
    for r in counts:
        table.setdefault(r["entry"], [0.5] * len(languages))[place[r["lang"]]] += r["count"]
        totals[place[r["lang"]]] += r["count"]
    totals = [t + 0.5 * len(table) for t in totals]
    return {entry: [log(c / t) for c, t in zip(row, totals)] for entry, row in table.items()}


class _ChunkScores:
    """Summed word scores of stretches of text, as rows of one growing table."""

    def __init__(self, model: LanguageModel):
        self.model, self.width = model, len(model.languages) + 1
        self.rows = array("d")
        self.numbers = Lookup(self._add)

    def _add(self, chunk: str) -> int:
        words = _WORD.findall(chunk.lower())
        scores = [sum(x) for x in zip(*map(self.model.score, words))] if words else [0.0] * (self.width - 1)
        self.rows.extend([*scores, len(words)])
        return len(self.rows) // self.width - 1

    def total(self, text: str) -> np.ndarray:
        """The scores of all words of a text, and last their number."""
        if len(self.rows) > 2_000_000:
            self.numbers.clear()
            self.rows = array("d")
        chunks = text.split()
        picked = np.fromiter(map(self.numbers.__getitem__, chunks), np.int64, len(chunks))
        return np.frombuffer(self.rows).reshape(-1, self.width)[picked].sum(0) if chunks else np.zeros(self.width)


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text",
                     lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the predicted language of each whole text and a score from 0 to 1.

    The score is the language's share of the likelihood per word (geometric mean), so it does
    not creep to 1 as texts grow. Texts that are null or hold no letter get ``und`` and 0, as
    does every text if the model knows no language. Between equal languages the first by name
    wins. Columns of the same names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = _ChunkScores(shared.value)
        languages = shared.value.languages
        for texts in batches:
            names, shares = [], []
            for t in texts:
                *sums, n = scores.total(t.as_py() or "")
                if not n or not languages:
                    names.append(UNKNOWN)
                    shares.append(0.0)
                    continue
                means = np.array(sums) / n
                best = int(means.argmax())
                names.append(languages[best])
                shares.append(float(1 / np.exp(means - means[best]).sum()))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(shares, pa.float64())],
                                             ["lang", "score"])

    return (docs.withColumn("predicted_", predicted(F.col(text)))
            .withColumns({lang: F.col("predicted_.lang"), score: F.col("predicted_.score")}).drop("predicted_"))
