"""SentencePiece encoding that shares work between words, and decoding.

A text is a sequence of marked words (a word with the marks that stand for the spaces before it), and
pieces never cross from one into the next.  The different marked words of a batch are sorted,
which makes them a trie in depth-first order: going from one to the next, the forward table of their
common prefix is kept and only the new signs are worked out.  The table has, for each prefix, the last
piece of its best segmentation, from which the pieces are read backwards.

The model ranks merges, so the best segmentation is the one that merging in rank order gives.  Of such
segmentations one property makes the forward pass exact: a sequence of pieces is the best one
precisely if every two neighbours are the best segmentation of their own text.  They are if no merge ever joins
them, and only the parts along their touching edges could: how a piece's edges grow is worked out once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import table_path
from .arrow_text import ragged_take, running_sum, slices
from .word_ids import WordIds, joined

MARK = "▁"
KNOWN_PAIRS = 200_000
KNOWN_WORDS = 200_000

CODED = "doc_id bigint, n_tokens bigint, token_ids array<int>, decoded string"
_CODED = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("token_ids", pa.list_(pa.int32())), ("decoded", pa.string())])


class Codec:
    """Encoder and decoder for a merge-ranked model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.ids: dict[str, int] = {}
        self.rank: dict[str, float] = {}
        self.byte_ids = [0] * 256
        signs: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                signs.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                signs.append(b"")
            else:
                self.ids[piece], self.rank[piece] = i, model.get_score(i)
                signs.append(piece.replace(MARK, " ").encode())
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("pieces that go across words are not supported")
        # A sign that only stands alone ends a word as well.
        alone = "".join(re.escape(s) for s in "\n\t" if not any(s in p for p in self.ids if len(p) > 1))
        self.word = re.compile(f"{MARK}*[^{MARK}{alone}]+|{MARK}+" + (f"|[{alone}]" if alone else ""))
        # For the last two signs of a piece, the lengths that such pieces have.
        lengths: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 1:
                lengths.setdefault(piece[-2:], set()).add(len(piece))
        self.lengths = {ending: sorted(n, reverse=True) for ending, n in lengths.items()}
        self.signs = pa.array(signs, pa.binary())
        # Per piece: the parts at its last and at its first sign while it is put together, each with the rank at
        # which it becomes part of the next one.
        self.endings: dict[str, list[tuple[str, float]]] = {}
        self.beginnings: dict[str, list[tuple[str, float]]] = {}
        # For each piece that merging can reach, which pieces may stand before it; the start of a word may.
        self.follows = {piece: {"": True} for piece in self.ids if self.merged(piece) == [piece]}
        self.room = KNOWN_PAIRS
        self.known = WordIds(self._encode_new, KNOWN_WORDS)

    def merged(self, text: str, least: int = 1) -> list[str]:
        """Merge neighbours in rank order, the leftmost of equal ones first, until ``least`` parts are left."""
        parts = list(text)
        while len(parts) > least:
            best, at = None, -1
            for i in range(len(parts) - 1):
                rank = self.rank.get(parts[i] + parts[i + 1])
                if rank is not None and (best is None or rank > best):
                    best, at = rank, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _last_piece(self, word: str, end: int, last: list[str]) -> str:
        """The last piece of the best segmentation of ``word[:end]``, given those of its prefixes."""
        for length in self.lengths.get(word[end - 2 : end], ()) if end > 1 else ():
            if length <= end:
                piece = word[end - length : end]
                follows = self.follows.get(piece)
                if follows is None:
                    continue
                before = last[end - length - 1] if length < end else ""
                apart = follows.get(before)
                if apart is None:
                    apart = self._apart(before, piece)
                    if self.room > 0:
                        follows[before], self.room = apart, self.room - 1
                if apart:
                    return piece
        return word[end - 1]

    def _grow(self, piece: str) -> None:
        """Work out the edges of a piece from those of the two parts that merge last."""
        if len(piece) < 2:
            self.endings[piece] = self.beginnings[piece] = [(piece, -np.inf)]
            return
        first, second = self.merged(piece, 2)
        for side, part in ((self.beginnings, first), (self.endings, second)):
            if part not in side:
                self._grow(part)
            side[piece] = [*side[part][:-1], (part, self.rank[piece]), (piece, -np.inf)]

    def _apart(self, before: str, piece: str) -> bool:
        """Whether no merge ever joins ``piece`` and the piece ``before`` it."""
        if before + piece in self.rank:
            return False
        if piece not in self.beginnings:
            self._grow(piece)
        if before not in self.endings:
            self._grow(before)
        left, right = iter(self.endings[before]), iter(self.beginnings[piece])
        (a, a_ends), (b, b_ends) = next(left), next(right)
        while True:
            joint = self.rank.get(a + b)
            # Of equal merges the leftmost comes first.
            if joint is not None and joint > a_ends and joint >= b_ends:
                return False
            if a_ends == b_ends == -np.inf:
                return True
            if a_ends >= b_ends:
                a, a_ends = next(left)
            else:
                b, b_ends = next(right)

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Ids of marked words, walking the trie of the sorted words."""
        coded, before, last = {}, "", []
        for word in sorted(words):
            shared = 0
            for old, new in zip(before, word):
                if old != new:
                    break
                shared += 1
            del last[shared:]
            for end in range(shared + 1, len(word) + 1):
                last.append(self._last_piece(word, end, last))
            ids, end = [], len(word)
            while end:
                piece = last[end - 1]
                code = self.ids.get(piece)
                if code is None:
                    ids += [self.byte_ids[b] for b in reversed(piece.encode("utf-8", "replace"))]
                else:
                    ids.append(code)
                end -= len(piece)
            ids.reverse()
            coded[word], before = ids, word
        return coded

    def _encode_new(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return (bounds, ids) of the parts of a text between spaces."""
        words = [self.word.findall(MARK + p) for p in parts]
        coded = self.encode_words(set(chain.from_iterable(words)))
        return joined([coded[p[0]] if len(p) == 1 else [i for w in p for i in coded[w]] for p in words])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return (bounds, ids) of whole texts."""
        texts = pc.fill_null(texts, "")
        # Of several spaces all but the first become marks, so that they stay with the next word.
        marked = pc.replace_substring_regex(texts, "^ ", MARK)
        marked = pc.replace_substring(pc.replace_substring(marked, "  ", " " + MARK), MARK + " ", MARK * 2)
        lists = pc.split_pattern(marked, " ")
        flat = lists.flatten().dictionary_encode()
        starts, lengths, ids = self.known.of(flat.dictionary)
        codes = flat.indices.to_numpy(zero_copy_only=False)
        counts = np.diff(lists.offsets.to_numpy())
        lengths = lengths[codes] * np.repeat(pc.not_equal(texts, "").to_numpy(zero_copy_only=False), counts)
        return running_sum(lengths)[lists.offsets.to_numpy()], ids[ragged_take(starts[codes], lengths)]

    def decode(self, bounds: np.ndarray, ids: np.ndarray) -> list[str]:
        """Texts of ids; bytes that are no valid UTF-8 become replacement characters."""
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), self.signs.take(pa.array(ids)))
        return [t.decode("utf-8", "replace").removeprefix(" ") for t in pc.binary_join(lists, b"").to_pylist()]


@lru_cache(maxsize=1)
def codec(path: str) -> Codec:
    return Codec(path)


def encode_and_decode(docs: DataFrame, path: str) -> DataFrame:
    """Rows (doc_id, n_tokens, token_ids, decoded) of whole texts; ``path`` names the model file.

    Null and empty texts have no ids.  ``decoded`` is the text that the ids stand for: the source,
    with a space for each mark sign (U+2581) that it held itself.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bounds, ids = codec(path).encode(batch["text"])
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(np.diff(bounds)), lists, pa.array(codec(path).decode(bounds, ids), pa.string())], schema=_CODED
            )

    return docs.select("doc_id", "text").mapInArrow(rows, CODED)


def model_path() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, and decode it again."""
    return encode_and_decode(spark.read.parquet(table_path(folder, "documents")), model_path())
