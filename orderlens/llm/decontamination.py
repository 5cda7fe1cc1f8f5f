"""Finding benchmark questions in training documents, also with other numbers and names.

Texts become templates: numbers, units and names turn into typed placeholders, and what
stood there is kept as the values of slots. Windows of template words meet in a hash join.
Every capitalised word counts as a name, also at the start of a sentence; questions are looked
up with plain words in their place as well, for copies in lower case.
A window counts only if its slots agree with the rest of its passage: a value of the question
must stand for one value of the document throughout. Similar phrases elsewhere have no say.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.hashing import window_hashes, word_hash
from orderlens.llm.lookup import Lookup
from orderlens.llm.stored import stored

WINDOW = 5
# By how many words the windows of one passage may be shifted against the question, as when names
# get longer or words are added. The whole document counts as a passage too.
SLACKS = (1, 8, 64)
# Bits of the filter that spares the join most windows of documents. Its size is fixed.
FILTER_BITS = 24
# Units of measurement and money, singular; a final s is ignored.
UNITS = frozenset(
    "mm cm m km inch inche foot feet ft yard mile mg g kg gram kilogram ounce oz pound lb ton tonne ml l liter litre "
    "gallon second sec minute min hour hr day week month year degree percent % $ € £ dollar cent euro meter metre "
    "kilometer kilometre centimeter centimetre mph kph watt volt joule".split())
NUMBER, UNIT, NAME = (word_hash(kind) for kind in (b"<number>", b"<unit>", b"<name>"))
_EDGES = re.compile(r"^[^\w%$€£]+|[^\w%$€£]+$")
_NUMBER = re.compile(r"[$€£]?\d[\d.,:/]*(?:st|nd|rd|th)?%?")
_WINDOWS = "array<struct<place: int, hash: bigint, slots: array<string>>>"
_ARROW_WINDOWS = pa.list_(pa.struct([("place", pa.int32()), ("hash", pa.int64()), ("slots", pa.list_(pa.string()))]))


def _features(word: str) -> tuple[int, int]:
    """The word's hash in a template with names, and in one without; 0 for mere punctuation."""
    bare = _EDGES.sub("", word)
    if not bare:
        return 0, 0
    lower = bare.lower()
    if _NUMBER.fullmatch(bare):
        return NUMBER, NUMBER
    if lower in UNITS or lower.removesuffix("s") in UNITS:
        return UNIT, UNIT
    plain = word_hash(lower.encode("utf-8", "replace"))
    return NAME if bare[0].isupper() and not bare.isupper() else plain, plain


class Words(Lookup):
    """Row numbers of words in a table of their features."""

    def __init__(self):
        super().__init__(self._add)
        self.named, self.plain = array("Q"), array("Q")

    def _add(self, word: str) -> int:
        for column, value in zip((self.named, self.plain), _features(word)):
            column.append(value)
        return len(self.plain) - 1

    def trim(self) -> None:
        if len(self.plain) > self.limit:
            self.clear()
            self.named, self.plain = array("Q"), array("Q")


def template(text: str | None, words: Words, names: bool = True) -> tuple[list[str], np.ndarray]:
    """The words of a text and the hashes of their template: placeholders for numbers, units and, if asked for, names."""
    words.trim()
    found = (text or "").split()
    if not found:
        return [], np.empty(0, np.uint64)
    rows = np.fromiter(map(words.__getitem__, found), np.int64, len(found))
    hashes = np.frombuffer(words.named if names else words.plain, np.uint64)[rows]
    kept = np.flatnonzero(hashes)
    return [found[i] for i in kept] if len(kept) < len(found) else found, hashes[kept]


def _windows(filter_bits: np.ndarray | None):
    """The windows of each text: of questions (without a filter) with and without names, else only those that the filter lets through."""
    @F.arrow_udf(_WINDOWS)
    def windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = Words()
        holders = np.array([NUMBER, UNIT, NAME], np.uint64)
        for texts in batches:
            out = []
            for t in texts:
                rows = []
                for names in (True, False) if filter_bits is None else (True,):
                    found, hashes = template(t.as_py(), words, names)
                    joined = window_hashes(hashes, WINDOW)
                    hits = np.arange(len(joined))
                    if filter_bits is not None and len(joined):
                        bit = joined >> np.uint64(64 - FILTER_BITS)
                        hits = np.flatnonzero(filter_bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                    rows += [{"place": i, "hash": int(joined[i].view(np.int64)), "slots": [
                        _EDGES.sub("", found[j]).lower() for j in range(i, i + WINDOW) if hashes[j] in holders]}
                        for i in hits.tolist()]
                out.append(rows)
            yield pa.array(out, _ARROW_WINDOWS)
    return windows


def _filter(windows: DataFrame) -> np.ndarray:
    """A bit for each leading part of a hash that occurs; gathered as at most 2^18 numbers of 64 bits."""
    bit = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    rows = windows.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for r in rows.toLocalIterator():
        out[r["word"]] = r["bits"]
    return out.view(np.uint8)


def _passages(shift: Column) -> Column:
    """The passages of a window that stands ``shift`` words later than in the question.

    Passages of one slack overlap by half, so that none is cut at every border.
    """
    starts = [(slack, F.floor((shift + half) / slack) * slack - half) for slack in SLACKS for half in sorted({0, slack // 2})]
    return F.array(*[F.struct(F.lit(slack).alias("slack"), start.cast("long").alias("start"))
                     for slack, start in [(0, F.lit(0)), *starts]])


def find_leaks(docs: DataFrame, questions: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", question: str = "text", least_share: float = 0.8) -> DataFrame:
    """One row per document and benchmark question in it: doc_id, item_id, share, changed_slots.

    ``share`` is the part of the question's different template windows (five words each) that
    the document's best passage holds with consistent slots, at least ``least_share``;
    ``changed_slots`` counts the slot values there that differ from the question's. Questions under five words
    identify nothing and are never found, as are null texts. Equal questions are each reported.

    Tables of matches grow with the documents, and as files they can be a hundred times smaller than in
    memory. They meet in merge joins, so that none is gathered on the driver for a broadcast.
    """
    asked = questions.select(F.col(item_id).alias("item_id"), F.explode(_windows(None)(F.col(question))).alias("w")).select(
        "item_id", "w.hash", F.col("w.place").alias("asked_at"), F.col("w.slots").alias("asked"))
    # Equal windows of a question count once, as the first of them; each has up to two hashes.
    windows = stored(
        asked.groupBy("item_id", "hash").agg(F.min_by(F.struct("asked_at", "asked"), "asked_at").alias("w")).select(
            "item_id", "hash", "w.asked_at", "w.asked", F.col("w.asked_at").alias("window")), "questions")
    sizes = windows.groupBy("item_id").agg(F.count_distinct("window").alias("all_windows"))
    hits = stored(
        docs.select(F.col(doc_id).alias("doc_id"), F.explode(_windows(_filter(windows))(F.col(text))).alias("w"))
        .select("doc_id", "w.hash", "w.place", "w.slots").join(windows, "hash").drop("hash"), "template-hits")
    pair = ["doc_id", "item_id"]
    enough = (hits.groupBy(*pair).agg(F.count_distinct("window").alias("found")).join(sizes, "item_id")
              .where(F.col("found") >= F.col("all_windows") * least_share).select(*pair, "all_windows"))
    hits = stored(hits.join(enough.hint("merge"), pair), "template-matches").withColumn(
        "passage", F.explode(_passages(F.col("place") - F.col("asked_at"))))
    pair.append("passage")
    held = hits.groupBy(*pair).agg(F.count_distinct("window").alias("held"), F.first("all_windows").alias("all_windows"))
    held = held.where(F.col("held") >= F.col("all_windows") * least_share).select(*pair)
    hits = stored(hits.join(held.hint("merge"), pair), "passages")
    hits = hits.withColumn("n_slots", F.size("asked"))
    slots = hits.select(*pair, "window", "n_slots", F.posexplode(F.arrays_zip("asked", "slots")).alias("slot", "s")).select(
        *pair, "window", "n_slots", "slot", F.col("s.asked").alias("asked"), F.col("s.slots").alias("stands"))
    values = (slots.groupBy(*pair, "asked", "stands").count()
              .groupBy(*pair, "asked").agg(F.max_by("stands", F.struct("count", "stands")).alias("meant")))
    changed = values.groupBy(*pair).agg(F.count_if(F.col("asked") != F.col("meant")).alias("changed_slots"))
    # A window is consistent if one of its occurrences has the meant value in every slot.
    fitting = (slots.join(values.hint("merge"), [*pair, "asked"]).where("stands = meant").groupBy(*pair, "window", "n_slots")
               .agg(F.count_distinct("slot").alias("fitting")))
    consistent = (hits.select(*pair, "window", "all_windows", "n_slots").distinct()
                  .join(fitting.hint("merge"), [*pair, "window", "n_slots"], "left").where(F.coalesce("fitting", F.lit(0)) >= F.col("n_slots")))
    return (consistent.groupBy(*pair, "all_windows").agg(F.count_distinct("window").alias("found"))
            .withColumn("share", F.col("found") / F.col("all_windows")).where(F.col("share") >= least_share)
            .join(changed.hint("merge"), pair, "left").withColumn("changed_slots", F.coalesce("changed_slots", F.lit(0)))
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("share", (-F.col("changed_slots")).alias("same"))).alias("best"))
            .select("doc_id", "item_id", "best.share", (-F.col("best.same")).alias("changed_slots")))
