"""Phrases whose words occur together more often than by chance, mined shard by shard and counted exactly."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.session import bounded_broadcast, checkpoint_root, cut_lineage
from lakeworks.sources.tables import read_table

MIN_COUNT, MAX_WORDS, TOP = 100, 5, 2000
UNKNOWN = "und"
# The bytes that end a piece become a word of their own, which no text can hold: a full stop.
_PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"." * 9)
SHARD_WORDS, SORTED_AT_ONCE = 4_000_000, 300_000
# The set of candidates is a bitmap of 2^26 bits (8 MB), however many candidates there are.
SLOT_BITS = 26
KNOWN_WORDS = 3
PAGE_BYTES = 4096  # size of one value of bitmap_construct_agg
SALTS = 64


class Numbers(dict):
    """Words numbered in the order in which they are first looked up; the end of a piece is 0."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def number_words(text: str, numbers: Numbers) -> np.ndarray:
    """The numbers of a text's words, lower-cased (A-Z), with 0 at the end of each piece."""
    words = text.encode("utf-8", "surrogatepass").translate(_PIECES).replace(b".", b" . ").split()
    return np.fromiter(map(numbers.__getitem__, words + [b"."]), np.int32, len(words) + 1)


def count_phrases(ids: np.ndarray, max_words: int, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Phrases of one word, of two, and so on: their length, where each first starts, and how often it occurs.

    Each length comes in one or more parts.

    ``wanted`` says of each phrase (length, first place, count) whether to keep it. A longer phrase is
    counted only if both its parts without the last and without the first word were kept.
    """
    places, keys = np.flatnonzero(ids), ids[ids > 0].astype(np.int64)
    for length in range(1, max_words + 1):
        codes, kept_before = np.zeros(len(ids) + 1, np.int32), 0
        # Phrases are sorted in parts, which bounds the memory and the size of what is yielded.
        parts = 1 + len(places) // SORTED_AT_ONCE
        for part in range(parts):
            mine = slice(None) if parts == 1 else keys % parts == part
            where = places[mine]
            _, first, own, counts = np.unique(keys[mine], return_index=True, return_inverse=True, return_counts=True)
            kept = wanted(length, where[first], counts)
            yield length, where[first][kept], counts[kept]
            codes[where] = np.where(kept, kept_before + np.cumsum(kept), 0)[own]
            kept_before += int(kept.sum())
        places = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0))
        if not len(places):
            return
        keys = codes[places].astype(np.int64) * (kept_before + 1) + codes[places + 1]


def phrase_hashes(ids: np.ndarray, places: np.ndarray, length: int, word_hashes: np.ndarray, lang: str) -> np.ndarray:
    """A hash of 32 bits of each phrase's language and words: short to send, and phrases that share one are only counted together."""
    mixed = np.full(len(places), xxhash.xxh3_64_intdigest(lang, seed=length), np.uint64)
    for offset in range(length):
        mixed = (mixed ^ word_hashes[ids[places + offset]]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(32)).astype(np.uint32).view(np.int32)


class PhraseSet:
    """Phrases as a bitmap of 2^bits bits, one for the top bits of a phrase's hash. It may hold more than was put in, never less."""

    def __init__(self, bits: int):
        self.bits, self.bitmap = bits, np.zeros((1 << bits) // 8, np.uint8)

    def add(self, hashes: DataFrame) -> None:
        """Put in every ``hash``; what comes to the driver is at most the bitmap's size."""
        number = F.shiftrightunsigned("hash", 32 - self.bits).cast("long") + 1  # bitmap functions count from 1
        pages = hashes.groupBy(F.bitmap_bucket_number(number).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
        for row in pages.collect():
            start = (row.page - 1) * PAGE_BYTES
            page = np.frombuffer(row.bits, np.uint8)[:len(self.bitmap) - start]
            self.bitmap[start:start + len(page)] |= page

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes.view(np.uint32) >> np.uint32(32 - self.bits)
        return (self.bitmap[slots >> np.uint32(3)] >> (slots & np.uint32(7)).astype(np.uint8) & 1).astype(bool)


class Shard:
    """Texts of one language, as word numbers."""

    def __init__(self, lang: str, total: int | None):
        self.lang, self.total, self.numbers, self.parts, self.words = lang, total, Numbers(), [], 0

    def add(self, text: str) -> None:
        ids = number_words(text, self.numbers)
        self.parts.append(ids)
        self.words += int(np.count_nonzero(ids))

    def contents(self) -> tuple[np.ndarray, np.ndarray]:
        """All word numbers, and the hash of each number's word."""
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.numbers), np.uint64, len(self.numbers))
        return np.concatenate(self.parts), hashes


def shards(batches, shard_words: int) -> Iterator[Shard]:
    """The rows of a task as one shard per language, or several where the task holds over ``shard_words`` words."""
    held: dict[str, Shard] = {}
    for batch in batches:
        columns = batch.to_pydict()
        for lang, total, text in zip(columns["lang"], columns.get("total", repeat(None)), columns["text"]):
            held.setdefault(lang, Shard(lang, total)).add(text)
            if sum(s.words for s in held.values()) >= shard_words:
                yield from held.values()
                held = {}
    yield from held.values()


def hashed_counts(texts: DataFrame, length: int, known: Broadcast, shard_words: int) -> DataFrame:
    """``lang``, ``hash`` and ``count`` of the phrases of ``length`` words in each shard, if all shorter phrases in them are known."""
    def count(batches) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_words):
            ids, words = shard.contents()

            def wanted(size, places, _):
                return np.ones(len(places), bool) if size == length else known.value.holds(phrase_hashes(ids, places, size, words, shard.lang))

            for size, places, counts in count_phrases(ids, length, wanted):
                if size == length:
                    hashes = phrase_hashes(ids, places, size, words, shard.lang)
                    order = np.argsort(hashes)  # sorted numbers compress better
                    yield pa.RecordBatch.from_pydict({"lang": pa.repeat(shard.lang, len(places)), "hash": hashes[order], "count": counts[order].astype(np.int32)})

    return texts.mapInArrow(count, "lang string, hash int, count int")


def locally_frequent(texts: DataFrame, min_count: int, max_words: int, known: Broadcast, known_words: int, shard_words: int) -> DataFrame:
    """Hashes of the phrases of over ``known_words`` words that are frequent in some shard, if all shorter ones in them are known.

    The local support is ``min_count`` times the shard's share of its language's words. A phrase below it in
    every shard is below ``min_count`` in all of them together, so no frequent phrase is missed.
    """
    def mine(batches) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_words):
            ids, words = shard.contents()
            support = min_count * shard.words / shard.total * (1 - 1e-12)  # rounding must not lift it above a whole number

            def wanted(length, places, counts):
                return counts >= support if length > known_words else known.value.holds(phrase_hashes(ids, places, length, words, shard.lang))

            for length, places, _ in count_phrases(ids, max_words, wanted):
                if length > known_words:
                    yield pa.RecordBatch.from_pydict({"hash": phrase_hashes(ids, places, length, words, shard.lang)})

    return texts.mapInArrow(mine, "hash int")


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                  max_words: int = MAX_WORDS, shard_words: int = SHARD_WORDS, slot_bits: int = SLOT_BITS) -> DataFrame:
    """Every phrase of up to ``max_words`` words that occurs ``min_count`` times or more in its language.

    Returns ``lang``, ``phrase`` (words joined by spaces), ``count`` and ``total``, the language's words.

    Each task mines its own texts at a support lowered to their share of the language. The union of what is
    frequent somewhere is kept as a bitmap of fixed size. Then all tasks count the phrases in that set, and the
    counts are added up. A phrase that shares its bit with a candidate is counted like one and fails the support.

    Copies of a text often lie in one shard, and the more shards there are, the fewer copies make all their phrases
    frequent there. So phrases of up to ``KNOWN_WORDS`` words, the bulk of all, are counted over all shards first, length by length, and
    only phrases made of frequent ones are mined. That keeps the candidates few at any number of shards.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    candidates, frequent = PhraseSet(slot_bits), F.col("count") >= min_count
    words = cut_lineage(hashed_counts(texts, 1, spark.sparkContext.broadcast(candidates), shard_words).groupBy("lang", "hash").agg(F.sum("count").alias("count")))
    totals = cut_lineage(words.groupBy("lang").agg(F.sum("count").alias("total")))
    candidates.add(words.filter(frequent))
    for length in range(2, min(KNOWN_WORDS, max_words) + 1):
        counted = hashed_counts(texts, length, spark.sparkContext.broadcast(candidates), shard_words).select("hash", "count")
        candidates.add(counted.groupBy("hash").agg(F.sum("count").alias("count")).filter(frequent))
    if max_words > KNOWN_WORDS:
        sized = texts.join(bounded_broadcast(totals), "lang").select("lang", "total", "text")
        candidates.add(locally_frequent(sized, min_count, max_words, spark.sparkContext.broadcast(candidates), KNOWN_WORDS, shard_words))
    known = spark.sparkContext.broadcast(candidates)

    def count(batches) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_words):
            ids, hashes = shard.contents()
            words = list(shard.numbers)
            for length, places, counts in count_phrases(ids, max_words, lambda size, places, _: known.value.holds(phrase_hashes(ids, places, size, hashes, shard.lang))):
                phrases = [b" ".join(map(words.__getitem__, ids[p:p + length])).decode("utf-8", "surrogatepass") for p in places]
                yield pa.RecordBatch.from_pydict({"lang": pa.repeat(shard.lang, len(phrases)), "phrase": pa.array(phrases, pa.string()), "count": counts})

    counted = texts.mapInArrow(count, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return cut_lineage(counted.filter(frequent).join(bounded_broadcast(totals), "lang").select("lang", "phrase", "count", "total"))


def joined(words: Column, first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, first, length), " ")


def score_collocations(counts: DataFrame, absorb_percent: int = 100) -> DataFrame:
    """Phrases of two words or more with the score of their weakest cut.

    A cut after word k divides the phrase's count by the one expected of its two parts if they met by chance,
    times 1,000 and rounded down. Phrases that occur in a longer one for ``absorb_percent`` of their count or more are left out.
    ``counts`` is the result of :func:`phrase_counts`.
    """
    words = F.split("phrase", " ")
    phrases = counts.withColumn("words", words).filter(F.size("words") > 1).select("lang", "total", "phrase", F.col("count").alias("a"), "words")
    # If a phrase occurs in a much longer one, it occurs as often or more in one that is longer by a word.
    longer = (phrases.filter(F.size("words") > 2)
              .select("lang", "a", F.explode(F.array(joined(F.col("words"), 1, F.size("words") - 1), joined(F.col("words"), 2, F.size("words") - 1))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longest")))
    own = phrases.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(F.col("longest") * 100 < F.col("a") * absorb_percent, F.lit(True)))
    cuts = own.select("lang", "total", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "total", "phrase", "a", "k", joined(F.col("words"), 1, F.col("k")).alias("left"),
        joined(F.col("words"), F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(count)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(38,0)") for c in ("a", "total", "l", "r")}
    scored = cuts.withColumns({"top": F.lit(1000).cast("decimal(38,0)") * exact["a"] * exact["total"], "bottom": exact["l"] * exact["r"]})
    weakest = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct(F.expr("top div bottom").alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_collocations(docs: DataFrame, top: int = TOP, **options) -> DataFrame:
    """The ``top`` collocations of each language: lang, rank, phrase, its count a, those of its parts l and r, words n, and score.

    Ordered by score and count, both descending, then by phrase. Null languages count as ``und``, null texts as
    empty; repeated rows count as often as they occur. ``options`` are those of :func:`phrase_counts`.
    """
    scored = score_collocations(phrase_counts(docs, **options))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # No task sorts a whole language: its phrases are first reduced in parts.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= top)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def run_mine_collocations(spark, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the documents."""
    return mine_collocations(read_table(spark, root, "documents"))


# The same result in DuckDB, counting every phrase.
MINE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS w
  FROM documents),
f AS (
  SELECT lang, phrase, count(*) AS f FROM (
    SELECT lang, array_to_string(w[i:i + k - 1], ' ') AS phrase FROM (
      SELECT lang, w, k, unnest(range(1, len(w) - k + 2)) AS i FROM pieces, range(1, 6) AS ks(k) WHERE len(w) >= k))
  GROUP BY ALL),
n AS (SELECT lang, sum(len(w)) AS n FROM pieces GROUP BY lang),
c AS (SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS w FROM f WHERE f >= 100 AND contains(phrase, ' ')),
inside AS (
  SELECT lang, array_to_string(w[i:i + k - 1], ' ') AS phrase, max(a) AS longer FROM (
    SELECT lang, a, w, k, unnest(range(1, len(w) - k + 2)) AS i FROM c, range(2, 5) AS ks(k) WHERE k < len(w))
  GROUP BY ALL),
cuts AS (
  SELECT lang, phrase, a, k, array_to_string(w[:k], ' ') AS first, array_to_string(w[k + 1:], ' ') AS rest
  FROM c ANTI JOIN (SELECT i.lang, i.phrase FROM inside i JOIN c USING (lang, phrase) WHERE 100 * longer >= 100 * a) USING (lang, phrase),
    range(1, 5) AS ks(k) WHERE k < len(w)),
scored AS (
  SELECT cuts.lang, cuts.phrase, a, x.f AS l, y.f AS r, n, CAST((1000::HUGEINT * a * n) // (x.f::HUGEINT * y.f) AS BIGINT) AS score,
    row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY (1000::HUGEINT * a * n) // (x.f::HUGEINT * y.f), k) AS weakest
  FROM cuts JOIN f x ON x.lang = cuts.lang AND x.phrase = first JOIN f y ON y.lang = cuts.lang AND y.phrase = rest JOIN n ON n.lang = cuts.lang)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, CAST(n AS BIGINT) AS n, score
FROM scored WHERE weakest = 1 QUALIFY rank <= 2000
"""
