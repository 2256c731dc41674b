"""Phrases whose words occur together far more often than apart.

Every word position yields one record: the word and the next two of its piece.  Sorted in prefix order, the
records that begin with a phrase are neighbours, so one pass over that stream counts all words, pairs and
triples at once.  The frequent counts are then kept in two orders, by a phrase's first part and by
its last, and merge-joined in step: the first gives each cut's left count, the second its right count, and
both the longer phrases that contain a shorter one.

Ranges are cut anywhere, also between records that begin with the same word, so a word that begins a third of
all records is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources.tables import table_path
from .arrow_text import slices

LEAST_COUNT = 10
COVERED_PERCENT = 50
TOP_PHRASES = 2000

# Larger slices repeat more of their phrases, which are then counted before the shuffle.
PHRASE_SLICE_BYTES = 8 << 20

WORDS = ["w1", "w2", "w3"]
KEY = ["lang", *WORDS]
COUNTS = "lang string, w1 string, w2 string, w3 string, n bigint"
_COUNTS = pa.schema([*((name, pa.string()) for name in KEY), ("n", pa.int64())])

# On the way to its range, a record is one text: no word holds a line feed.
RECORDS = "record string, n bigint"
_RECORDS = pa.schema([("record", pa.string()), ("n", pa.int64())])
_BREAK = "\n"

# What each byte is: part of a word, white space between words, or the end of a piece.
_IN_WORD, _SPACE, _END = 0, 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t")] = _SPACE
_KINDS[list(b".,;:!?\n\v\f\r")] = _END


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Codes of all words in order, 0 after each piece, and the vocabulary in byte order ("" is 0)."""
    # A line feed between texts ends the last piece of each.
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], pc.ascii_lower(texts).cast(pa.binary())), b"\n")
    raw = np.concatenate([np.frombuffer(joined[0].as_buffer(), np.uint8), np.array([10], np.uint8)])
    kinds = _KINDS[raw]
    inside = kinds == _IN_WORD
    # A piece's end is a word of no letters, so that it has a place in the order.
    starts = np.flatnonzero((inside & np.concatenate([[True], ~inside[:-1]])) | (kinds == _END))
    lengths = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
    lengths[kinds[starts] == _END] = 0
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    letters = raw[inside]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    order = pc.array_sort_indices(coded.dictionary)
    rank = np.empty(len(order), np.int64)
    rank[order.to_numpy()] = np.arange(len(order))
    return rank[coded.indices.to_numpy()], coded.dictionary.take(order).cast(pa.binary()).cast(pa.string())


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct records of each slice with their number, in prefix order."""
    for batch in slices(batches, PHRASE_SLICE_BYTES):
        for lang in batch["lang"].unique():
            codes, vocabulary = _words(batch["text"].filter(pc.equal(batch["lang"], lang)))
            first = codes
            second = np.append(first[1:], 0)
            third = np.where(second > 0, np.append(second[1:], 0), 0)
            real = first > 0
            keys = [k[real] for k in (first, second, third)]
            if not len(keys[0]):
                continue
            order = np.lexsort(keys[::-1])
            keys = [k[order] for k in keys]
            new = np.concatenate([[True], np.logical_or.reduce([k[1:] != k[:-1] for k in keys])])
            at = np.flatnonzero(new)
            count = np.diff(np.append(at, len(order)))
            words = (vocabulary.take(pa.array(k[at])) for k in keys)
            yield pa.RecordBatch.from_arrays([pc.binary_join_element_wise(lang, *words, _BREAK), pa.array(count)], schema=_RECORDS)


def _phrase_counts(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Counts of words, pairs and triples in one sorted range of records, and of all words of a language.

    Rare phrases are left out.  Those at the range's edges may go on in the next range; they stay
    whatever their count is.
    """
    # Per phrase length: key, count and whether the run began at the range's first record.
    running: list[tuple[tuple, int, bool] | None] = [None] * len(KEY)

    def rows(closed: list[tuple[tuple, int]]) -> pa.RecordBatch:
        # A record that ends early is no phrase of the words that it lacks.
        padded = [(*key, *[""] * (len(KEY) - len(key)), n) for key, n in closed if len(key) == 1 or key[-1]]
        return pa.RecordBatch.from_pylist([dict(zip(_COUNTS.names, row)) for row in padded], schema=_COUNTS)

    for batch in batches:
        if not batch.num_rows:
            continue
        parts, n = pc.split_pattern(batch["record"], _BREAK).flatten(), batch["n"].to_numpy()
        columns = [parts.take(pa.array(np.arange(i, len(parts), len(KEY)))) for i in range(len(KEY))]
        changed = np.zeros(batch.num_rows - 1, bool)
        closed = []
        for level, column in enumerate(columns):
            changed |= pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy(zero_copy_only=False)
            starts = np.concatenate([[0], np.flatnonzero(changed) + 1])
            sums = np.add.reduceat(n, starts)
            key_at = lambda row: tuple(c[int(row)].as_py() for c in columns[: level + 1])
            edge = running[level] is None
            if running[level] is not None:
                key, count, edge = running[level]
                if key == key_at(0):
                    sums[0] += count
                else:
                    if edge or count >= least:
                        closed.append((key, count))
                    edge = False
            keep = sums >= least
            keep[0] |= edge
            keep[-1] = False
            closed += [(key_at(starts[i]), int(sums[i])) for i in np.flatnonzero(keep)]
            running[level] = (key_at(starts[-1]), int(sums[-1]), edge and len(starts) == 1)
        yield rows(closed)
    yield rows([run[:2] for run in running if run is not None])


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Rows (lang, w1, w2, w3, n): how often each phrase of one to three words occurs, if ``least`` times or more.

    Unused words are empty.  The row without any word counts all words of its language.  A line feed in a language's
    name becomes a space.
    """
    checkpoint_root(docs.sparkSession)
    lang = F.translate(F.coalesce("lang", F.lit("und")), _BREAK, " ")
    texts = docs.select(lang.alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = texts.mapInArrow(_records, RECORDS).repartitionByRange("record").sortWithinPartitions("record")
    found = in_order.mapInArrow(partial(_phrase_counts, least=least), COUNTS)
    return found.groupBy(*KEY).agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("w1") == "")).checkpoint()


def collocations(
    docs: DataFrame, least: int = LEAST_COUNT, covered_percent: int = COVERED_PERCENT, top: int | None = TOP_PHRASES
) -> DataFrame:
    """Rows (lang, rank, phrase, a, l, r, n, score): each language's most tightly bound phrases of two or three words.

    Letters A-Z are lower-cased; ``.,;:!?`` and line ends end a piece, and phrases lie within one.
    ``a`` counts the phrase, ``l`` and ``r`` the parts of the cut with the lowest score
    1,000,000 * a * a / (l * r), the earliest on ties, and ``n`` all words of the language.  A phrase that mostly
    occurs inside one longer phrase, ``covered_percent`` of the time or more, is left out.  A null text is empty and a
    null language is ``und``; without phrases the result is empty.
    """
    counts = phrase_counts(docs, least)
    part = F.struct(*WORDS)

    def words_of(*names: str) -> F.Column:
        return F.struct(*(F.col(name).alias(word) if name else F.lit("").alias(word) for name, word in zip(names, WORDS)))

    cuts = F.array(
        F.struct(F.lit(1).alias("k"), words_of("w1", "", "").alias("left"), words_of("w2", "w3", "").alias("right")),
        F.struct(F.lit(2).alias("k"), words_of("w1", "w2", "").alias("left"), words_of("w3", "", "").alias("right")),
    )
    phrases = counts.where("w2 != ''").select("lang", part.alias("phrase"), F.col("n").alias("a"), F.explode(cuts).alias("cut"))
    phrases = phrases.where("cut.k = 1 OR phrase.w3 != ''").select("lang", "phrase", "a", "cut.*")
    # In prefix order a phrase stands beside its first part, in suffix order beside its last.
    by_left = counts.select("lang", part.alias("left"), F.col("n").alias("l")).hint("merge")
    by_right = counts.select("lang", part.alias("right"), F.col("n").alias("r")).hint("merge")
    joined = phrases.join(by_left, ["lang", "left"]).join(by_right, ["lang", "right"])
    a, l, r = (F.col(c).cast("decimal(18,0)").alias(c) for c in "alr")
    exact = joined.select("lang", "phrase", "k", "left", "right", a, l, r).withColumn("score", F.expr("(1000000 * a * a) div (l * r)"))
    lowest = exact.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # Both cuts of a triple leave one pair whole: these are the pairs that lie inside it.
    inside = phrases.where("phrase.w3 != ''").select("lang", F.when(F.col("k") == 1, F.col("right")).otherwise(F.col("left")).alias("phrase"), "a")
    longest = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = lowest.join(longest.hint("merge"), ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
    )
    words = F.concat_ws(" ", "phrase.w1", "phrase.w2", F.when(F.col("phrase.w3") != "", F.col("phrase.w3")))
    numbers = (F.col(c).cast("bigint").alias(c[-1]) for c in ("a", "cut.l", "cut.r"))
    listed = own.select("lang", words.alias("phrase"), *numbers, "cut.score")
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = listed.withColumn("rank", F.row_number().over(best_first))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    # One row per language.
    totals = counts.where("w1 = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most tightly bound phrases of each language of the documents."""
    return collocations(spark.read.parquet(table_path(folder, "documents")))


# The same rows in SQL, for texts that a single machine can count.
DOCUMENT_COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
    unnest(string_split_regex(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents
),
lists AS (SELECT lang, list_filter(string_split_regex(piece, '[\x20\x09]+'), lambda w: w != '') AS w FROM pieces),
totals AS (SELECT lang, CAST(sum(len(w)) AS BIGINT) AS n FROM lists GROUP BY lang),
places AS (SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM lists),
records AS (SELECT lang, w[i] AS w1, coalesce(w[i + 1], '') AS w2, coalesce(w[i + 2], '') AS w3 FROM places),
f AS (
  SELECT lang, w1, '' AS w2, '' AS w3, count(*) AS c FROM records GROUP BY ALL HAVING c >= 10
  UNION ALL SELECT lang, w1, w2, '', count(*) AS c FROM records WHERE w2 != '' GROUP BY ALL HAVING c >= 10
  UNION ALL SELECT lang, w1, w2, w3, count(*) AS c FROM records WHERE w3 != '' GROUP BY ALL HAVING c >= 10
),
cuts AS (
  SELECT *, 1 AS k, w1 AS l1, '' AS l2, w2 AS r1, w3 AS r2 FROM f WHERE w2 != ''
  UNION ALL SELECT *, 2, w1, w2, w3, '' FROM f WHERE w3 != ''
),
scored AS (
  SELECT c.*, l.c AS l, r.c AS r, (1000000::HUGEINT * c.c * c.c) // (l.c::HUGEINT * r.c) AS score
  FROM cuts c JOIN f l ON l.lang = c.lang AND l.w1 = l1 AND l.w2 = l2 AND l.w3 = ''
  JOIN f r ON r.lang = c.lang AND r.w1 = r1 AND r.w2 = r2 AND r.w3 = ''
),
lowest AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, w1, w2, w3 ORDER BY score, k) = 1),
covered AS (
  SELECT lang, w1, w2, max(c) AS longer
  FROM (SELECT lang, w1, w2, c FROM f WHERE w3 != '' UNION ALL SELECT lang, w2, w3, c FROM f WHERE w3 != '') GROUP BY lang, w1, w2
),
own AS (
  SELECT o.lang, rtrim(o.w1 || ' ' || o.w2 || ' ' || o.w3, ' ') AS phrase, c AS a, l, r, score
  FROM lowest o LEFT JOIN covered v ON v.lang = o.lang AND v.w1 = o.w1 AND v.w2 = o.w2 AND o.w3 = ''
  WHERE longer IS NULL OR 100 * longer < 50 * c
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase,
  a, l, r, n, CAST(score AS BIGINT) AS score
FROM own JOIN totals USING (lang) QUALIFY rank <= 2000
"""
