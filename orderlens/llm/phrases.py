"""Mining phrases: words that follow each other more often than their parts do elsewhere.

Three passes over the texts count words, then pairs of frequent words, then triples and
quadruples whose pairs are all frequent; nothing rarer can be part of a phrase, so no count
is lost. Each task packs its counts of word sequences into sorted counting filters
(``counting_filter``), dealt by the leading bits of their entries, and the filters of all
tasks are merged part by part. Scores are computed from the merged counts by joins.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm import counting_filter as cf
from orderlens.llm.lookup import Lookup
from orderlens.llm.stored import stored

# Upper-case ASCII becomes lower-case, a tab a space, and what ends a piece a byte that no text holds.
_BREAK = b"\xff"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + _BREAK * 10)

# Known words and pairs are kept as one bit per slot; a shared slot only lets a rare sequence be counted in vain.
_SLOT_BITS = 25
_SEQUENCES_A_FILTER = 2_000_000
_WORDS_A_COUNTER = 300_000


def split_words(text: bytes) -> list[bytes]:
    """The words of a text, with a break wherever a piece ends."""
    return text.translate(_PLAIN).replace(_BREAK, b" " + _BREAK + b" ").split()


def mine_phrases(docs: DataFrame, min_count: int = 30, absorb_percent: int = 80, top: int = 2000,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The best ``top`` phrases of two to four words of each language.

    A text is lower-cased (A-Z), split into pieces at ``. , ; : ! ?`` and line ends, and
    these into words at spaces and tabs. A phrase occurs at least ``min_count`` times
    within pieces, overlaps included. Cut in two it scores 2,000,000 * a / (l + r), rounded
    down, from its own count and those of both parts; the lowest cut counts, of equal ones
    the first. A phrase goes if a longer one that contains it occurs at least
    ``absorb_percent`` percent as often. Order: score and count descending, then the phrase.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language) and score.
    Null or empty texts have no words, a null language is ``und``, repeated rows count each
    time, and an empty table has no phrases. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text"))
    words, salt = _distinct_hashes(_count_words(texts))
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    frequent = stored(words.where(F.col("count") >= min_count), "frequent-words")
    parts = max(1, (totals.agg(F.sum("n")).first()[0] or 0) // _SEQUENCES_A_FILTER)
    known = _slots(frequent, "id")
    pairs = stored(_count_sequences(texts, (2,), salt, known, None, parts, min_count), "frequent-pairs")
    longer = stored(_count_sequences(texts, (3, 4), salt, known, _slots(pairs, "mix"), parts, min_count), "longer-phrases")
    counted = pairs.unionByName(longer).select("lang", "ids", "count").unionByName(
        frequent.select("lang", F.array("id").alias("ids"), "count"))
    phrases = _without_absorbed(counted.where(F.size("ids") > 1), absorb_percent)
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    # Ties at the last place stay until their words are known.
    best = stored(_score(phrases, counted).withColumn("place", F.rank().over(by_score)).where(F.col("place") <= top), "best")
    ranked = _spell(best, frequent).withColumn("rank", F.row_number().over(by_score.orderBy(F.desc("score"), F.desc("a"), "phrase")))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _count_words(texts: DataFrame) -> DataFrame:
    """(lang, word, count) of every word."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                counters[lang.as_py()].update(split_words(text.as_py() or b""))
                if sum(map(len, counters.values())) > _WORDS_A_COUNTER:
                    yield from _word_rows(counters)
                    counters.clear()
        yield from _word_rows(counters)

    found = texts.mapInArrow(counted, "lang string, word binary, count long")
    return found.groupBy("lang", F.col("word").cast("string").alias("word")).agg(F.sum("count").alias("count"))


def _word_rows(counters: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    for lang, counter in counters.items():
        counter.pop(_BREAK, None)
        yield pa.record_batch({
            "lang": pa.array([lang] * len(counter), pa.string()), "word": pa.array(counter.keys(), pa.binary()),
            "count": pa.array(counter.values(), pa.int64())})


def _hash(word: Column, salt: str) -> Column:
    return F.xxhash64(F.concat(F.lit(salt), word))


def _distinct_hashes(counts: DataFrame) -> tuple[DataFrame, str]:
    """Word counts with a 64-bit ``id`` per word, and the salt under which no two words share one."""
    counts = stored(counts, "words")
    for salt in map(str, range(100)):
        words = counts.withColumn("id", _hash(F.col("word"), salt))
        other = _hash(F.col("word"), f"{salt}/")  # words that agree in both hashes, 128 bits, are the same
        shared = words.groupBy("id").agg(F.min(other).alias("low"), F.max(other).alias("high")).where("low != high")
        if shared.isEmpty():
            return words, salt
    raise RuntimeError("no salt gives every word an id of its own")


def _slots(rows: DataFrame, column: str) -> bytes:
    """One bit for each slot that a 64-bit number of ``column`` falls into: 4 MB, whatever the number of rows."""
    slot = F.shiftrightunsigned(column, 64 - _SLOT_BITS) + 1
    pages = rows.groupBy(F.bitmap_bucket_number(slot).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    page_bytes = 4096
    found = bytearray(1 << _SLOT_BITS - 3)
    for p in pages:
        found[(p.page - 1) * page_bytes:p.page * page_bytes] = p.bits
    return bytes(found)


def _in_slots(bits: np.ndarray, mixes: np.ndarray) -> np.ndarray:
    slot = mixes >> np.uint64(64 - _SLOT_BITS)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _sequences(ids: np.ndarray, size: int, pairs: np.ndarray | None) -> np.ndarray:
    """The permuted ids of every run of ``size`` words without a 0, all of whose pairs are known."""
    runs = np.lib.stride_tricks.sliding_window_view(ids, size) if len(ids) >= size else np.empty((0, size), np.uint64)
    fits = runs.all(axis=1)
    if pairs is not None:
        known = _in_slots(pairs, cf.permute(np.column_stack([ids[:-1], ids[1:]]))[:, 0]) if len(ids) > 1 else fits
        for i in range(size - 1):
            fits &= known[i:i + len(fits)]
    return cf.permute(runs[fits])


def _count_sequences(texts: DataFrame, sizes: tuple[int, ...], salt: str, known_words: bytes,
                     known_pairs: bytes | None, parts: int, min_count: int) -> DataFrame:
    """(lang, ids, mix, count) of the sequences that occur ``min_count`` times; ``mix`` is the first permuted id."""
    shared = texts.sparkSession.sparkContext.broadcast((known_words, known_pairs))
    part_bits = np.uint64((parts - 1).bit_length())

    def filters(lang: str, size: int, found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        keys = np.concatenate(found)
        keys, counts = cf.tally(keys, np.ones(len(keys), np.int64))
        part = (keys[:, 0] >> (np.uint64(64) - part_bits) if part_bits else np.zeros(len(keys), np.uint64)).astype(np.int64)
        ends = np.flatnonzero(np.diff(part, append=-1)) + 1
        rows = [{"lang": lang, "words": size, "part": int(part[end - 1])} | cf.pack(keys[start:end], counts[start:end])
                for start, end in zip([0, *ends], ends)]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("lang", pa.string()), ("words", pa.int32()), ("part", pa.int64()), ("entries", pa.int32()),
                        *[(c, pa.binary()) for c in ("quotients", "remainders", "counts", "large")]])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, pair_bits = (None if b is None else np.frombuffer(b, np.uint8) for b in shared.value)

        def id_of(word: bytes) -> int:
            """The word's id, or 0 for a break or a word too rare to be in a phrase."""
            h = xxhash.xxh64_intdigest(salt.encode() + word, 42)
            slot = h >> 64 - _SLOT_BITS
            return h if word != _BREAK and bits[slot >> 3] >> (slot & 7) & 1 else 0

        ids = Lookup(id_of, limit=300_000)
        found, held = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                words = split_words(text.as_py() or b"")
                own = np.fromiter(map(ids.__getitem__, words), np.uint64, len(words))
                ids.trim()
                for size in sizes:
                    keys = _sequences(own, size, pair_bits)
                    if len(keys):
                        found[lang.as_py(), size].append(keys)
                        held += len(keys)
                if held > _SEQUENCES_A_FILTER:
                    for key in list(found):
                        yield from filters(*key, found.pop(key))
                    held = 0
        for key in list(found):
            yield from filters(*key, found.pop(key))

    def merged(key: tuple, table: pa.Table) -> pa.Table:
        lang, size = key[0].as_py(), key[1].as_py()
        keys, counts = cf.merge(zip(*[table[c].to_pylist() for c in ("entries", "quotients", "remainders", "counts", "large")]), size)
        often = counts >= min_count
        keys, counts = keys[often], counts[often]
        ends = pa.array(np.arange(len(keys) + 1) * size, pa.int32())
        return pa.table({"lang": pa.array([lang] * len(keys), pa.string()),
                         "ids": pa.ListArray.from_arrays(ends, cf.restore(keys).ravel().view(np.int64)),
                         "mix": np.ascontiguousarray(keys[:, 0]).view(np.int64), "count": counts})

    packed_rows = texts.mapInArrow(packed, f"lang string, words int, part long, {cf.FILTER_COLUMNS}")
    return packed_rows.groupBy("lang", "words", "part").applyInArrow(merged, "lang string, ids array<long>, mix long, count long")


def _without_absorbed(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases without those that nearly always occur inside one same longer phrase."""
    size = F.size("ids")
    inner = F.expr("flatten(transform(sequence(2, size(ids) - 1), k -> "
                   "transform(sequence(1, size(ids) - k + 1), i -> slice(ids, i, k))))")
    longer = (phrases.where(size > 2).select("lang", F.explode(inner).alias("ids"), "count")
              .groupBy("lang", "ids").agg(F.max("count").alias("longer")))
    wide = "decimal(24,0)"  # a count times 100 may pass 64 bits
    absorbed = F.col("longer").cast(wide) * 100 >= F.col("count").cast(wide) * percent
    return phrases.join(longer, ["lang", "ids"], "left").where(~F.coalesce(absorbed, F.lit(False))).drop("longer")


def _score(phrases: DataFrame, counted: DataFrame) -> DataFrame:
    """lang, ids, a, l, r and score of each phrase at its weakest cut."""
    cuts = phrases.select("lang", "ids", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.expr("slice(ids, 1, k)"), "rest": F.expr("slice(ids, k + 1, size(ids) - k)")})
    first = counted.select("lang", F.col("ids").alias("first"), F.col("count").alias("l"))
    rest = counted.select("lang", F.col("ids").alias("rest"), F.col("count").alias("r"))
    scored = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).withColumn(
        "score", F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0)) div cast(l + r as decimal(20,0))"))
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return scored.groupBy("lang", "ids", "a").agg(weakest).select("lang", "ids", "a", "cut.l", "cut.r", "cut.score")


def _spell(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Adds ``phrase``, the words of ``ids`` joined by spaces."""
    places = phrases.select("lang", "ids", F.posexplode("ids").alias("at", "id"))
    spelled = places.join(words.select("lang", "id", "word"), ["lang", "id"]).groupBy("lang", "ids").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    return phrases.join(spelled, ["lang", "ids"])
