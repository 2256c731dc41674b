"""Language identification by rank-order profiles.

A profile lists the most frequent letter n-grams (one to three letters, word boundaries included) in
order.  A document gets the language whose profile is the least out of place against the document's
own list: each of its n-grams adds how far its rank is from its rank in the profile, or the
full length of a profile if it isn't in there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .arrow_text import slices

PROFILE_SIZE = 400
SAMPLE_PER_LANGUAGE = 2_000
UNDETERMINED = "und"

_LETTER_BITS = np.uint64(21)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it isn't a letter."""
    table = np.zeros(0x110000, np.uint64)
    for point in range(0x110000):
        if (sign := chr(point)).isalpha():
            table[point] = ord(sign.lower()[0])
    return table


def frequent_grams(text: str, size: int = PROFILE_SIZE) -> np.ndarray:
    """The text's most frequent n-grams as numbers, most frequent first; ties by number."""
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)
    letters = _letters()[points]
    # Of a run of other characters one stays, as the boundary of the words beside it.
    letters = letters[np.concatenate([[True], (letters[1:] != 0) | (letters[:-1] != 0)])]
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    pairs = (letters[:-1] << _LETTER_BITS) | letters[1:]
    triples = ((a << _LETTER_BITS | b) << _LETTER_BITS | c)[b != 0]
    grams, counts = np.unique(np.concatenate([letters[letters != 0], pairs, triples + np.uint64(1 << 63)]), return_counts=True)
    return grams[np.lexsort((grams, -counts))[:size]]


@dataclass(frozen=True)
class Profiles:
    """For each n-gram of any profile, its rank in each language's profile."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def of(cls, lists: dict[str, list[int]], size: int = PROFILE_SIZE) -> "Profiles":
        languages = sorted(lists)
        grams = np.unique(np.array([g for x in lists.values() for g in x], np.uint64))
        ranks = np.full((len(grams), len(languages)), -1, np.int64)
        for k, language in enumerate(languages):
            ranks[np.searchsorted(grams, np.array(lists[language], np.uint64)), k] = np.arange(len(lists[language]))
        return cls(languages, grams, ranks, size)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The least distant language, and 1 less its distance as a share of the largest possible one."""
        own = frequent_grams(text or "", self.size)
        if not len(own) or not self.languages or not (own < np.uint64(1 << 21)).any():
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == own)[:, None], self.ranks[at], -1)
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.languages[best], float(1 - apart[best] / (self.size * len(own)))


def learn_profiles(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, size: int = PROFILE_SIZE) -> Profiles:
    """Learn a profile per value of ``lang`` from documents (doc_id, text, lang).

    About ``per_language`` documents of each language are read, chosen by a hash of their id; each adds
    its own most frequent n-grams once per document, weighted by rank.  Rows with a null language
    or text teach nothing.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return Profiles.of({}, size)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, max(1, n // per_language))])

    def grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                own = frequent_grams(text, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(own)), pa.array(own.view(np.int64)), pa.array(size - np.arange(len(own)))], ["lang", "gram", "weight"]
                )

    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), share[F.col("lang")]) == 0).select("lang", "text")
    totals = chosen.mapInArrow(grams, "lang string, gram bigint, weight bigint").groupBy("lang", "gram").agg(F.sum("weight").alias("weight"))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("weight"), "gram"))
    lists: dict[str, list[int]] = {lang: [] for lang in counts}
    for row in totals.withColumn("nth", nth).where(F.col("nth") <= size).orderBy("lang", "nth").collect():
        lists[row["lang"]].append(row["gram"] % (1 << 64))
    return Profiles.of(lists, size)


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of each document; ``und`` and 0 for a null text or one without letters."""
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [profiles.predict(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], schema=schema
            )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def held_out() -> Column:
    """Every fourth document, by a checksum of its id, is kept from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def drop_undetermined(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, with all their columns.

    It can't be told without letters, nor if no profile is nearer than the largest distance, as for a script of which
    no document was labelled.
    """
    profiles = learn_profiles(docs.where(~held_out()))

    def told(texts: pa.Array) -> pa.Array:
        return pa.array([profiles.predict(text.as_py())[1] > 0 for text in texts], pa.bool_())

    return docs.where(F.arrow_udf(told, "boolean")("text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with profiles learned from three quarters of them."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    found = identify_languages(docs, learn_profiles(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
