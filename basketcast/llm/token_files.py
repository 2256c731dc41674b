"""Token ids in Parquet files that can be read in part.

Documents are tokenized in ascending id order and written with their ids as a list column.  The files
keep small row groups and pages with page indexes, dictionary or delta encoding is chosen by the
Parquet 2 writer, and each row tells where it starts in its file.  A reader can so fetch
lengths and positions without touching tokens, or the tokens of a few documents alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_output_dir
from ..sources.tables import table_path
from .arrow_text import ragged_take, running_sum, slices, split_words
from .word_ids import WordIds

END_ID = 2
ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 64 << 10
# Words that a worker doesn't remember are encoded once in each slice, so larger slices save work.
ENCODED_BYTES = 6 << 20
WORDS_A_CALL = 256
ENDINGS = ".,;:!?"

FILE_COLUMNS = "doc_id bigint, part int, offset bigint, n_tokens bigint, token_ids array<int>"
_FILE = pa.schema(
    [("doc_id", pa.int64()), ("part", pa.int32()), ("offset", pa.int64()), ("n_tokens", pa.int64()), ("token_ids", pa.list_(pa.int32()))]
)


@lru_cache(maxsize=2)
def _words(path: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    from tokenizers import Tokenizer

    return WordIds(partial(word_ids, Tokenizer.from_file(path)))


def word_ids(tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return (bounds, ids) of words without white space, encoded many at a time.

    A word's closing punctuation is a token run of its own when a letter comes before it, so
    only the different stems and endings are encoded.
    """
    slots: dict[str, int] = {"": 0}
    used = []
    for word in words:
        stem = word.rstrip(ENDINGS)
        if not stem or not stem[-1].isalpha():
            stem = word
        used.append(slots.setdefault(stem, len(slots)))
        used.append(slots.setdefault(word[len(stem) :], len(slots)))
    parts = list(slots)[1:]
    counts, ids = [np.zeros(1, np.int64)], [np.zeros(0, np.int32)]
    for i in range(0, len(parts), WORDS_A_CALL):
        call = parts[i : i + WORDS_A_CALL]
        encoding = tokenizer.encode(" ".join(call), add_special_tokens=False)
        starts = running_sum(np.fromiter(map(len, call), np.int64, len(call)) + 1)
        counts.append(np.diff(np.searchsorted([o[0] for o in encoding.offsets], starts)))
        ids.append(np.array(encoding.ids, np.int32))
    lengths = np.concatenate(counts)
    starts, used = running_sum(lengths)[:-1], np.array(used, np.int64)
    taken = lengths[used]
    return running_sum(taken)[::2], np.concatenate(ids)[ragged_take(starts[used], taken)]


def encode(texts: pa.Array, path: str, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
    """Return (bounds, ids) of whole texts, each followed by ``end_id``.

    The tokenizer never joins characters across white space, so each different word of a batch is
    encoded once and its ids are reused.
    """
    bounds, codes, vocabulary = split_words(texts, lower=False)
    starts, lengths, ids = _words(path).of(vocabulary)
    ends = np.arange(len(texts)) + bounds[1:]
    codes = np.insert(codes, bounds[1:], len(vocabulary))
    lengths = np.append(lengths, 1)[codes]
    tokens = np.append(ids, np.int32(end_id))[ragged_take(np.append(starts, len(ids))[codes], lengths)]
    return np.concatenate([[0], np.cumsum(lengths)[ends]]), tokens


def write_tokens(docs: DataFrame, path: str, out: str, end_id: int = END_ID) -> None:
    """Write the token files of ``docs`` to the new folder ``out``; ``path`` names the tokenizer file.

    A null text has the end id alone; documents without an id come first, and rows that repeat an id
    follow each other.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, offset = TaskContext.get().partitionId(), 0
        for batch in slices(batches, ENCODED_BYTES):
            bounds, tokens = encode(batch["text"], path, end_id)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(np.full(len(lists), part, np.int32)), pa.array(offset + bounds[:-1]), pa.array(np.diff(bounds)), lists],
                schema=_FILE,
            )
            offset += len(tokens)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        ordered.mapInArrow(rows, FILE_COLUMNS)
        .write.option("parquet.writer.version", "v2")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("compression", "zstd")
        .parquet(out)
    )


def read_tokens(spark: SparkSession, out: str) -> DataFrame:
    """Read token files: doc_id, start (ids of all documents before it), n_tokens, token_ids."""
    files = spark.read.schema(FILE_COLUMNS).parquet(out)
    # One row per written partition.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    firsts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    return files.join(F.broadcast(firsts), "part").select("doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "token_ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lists = batch["token_ids"]
            data = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            at = lists.offsets.to_numpy() * 4
            crc = [zlib.crc32(data[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(crc, pa.int64())], schema=schema)

    return tokens.mapInArrow(rows, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize every document into files with the tokenizer in ``TOKENIZER_DIR`` and sum up what they hold."""
    out = new_output_dir(spark, "tokens")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(spark.read.parquet(table_path(folder, "documents")), path, out)
    return checksums(read_tokens(spark, out))
