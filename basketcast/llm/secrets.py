"""Find credentials in texts by rules and by learned formats.

Three rules find the well-known shapes: values assigned to a telling name, access key ids and long
hexadecimal strings.  What they find also labels credentials by kind, and from a bounded sample of
each kind a probabilistic automaton is inferred (``formats``).  All candidates are then scored by how
likely such a format produces them: what the rules found, to tell real keys from placeholders, and every
other long mixed run of letters and digits, so that keys without a telling name are found too.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .arrow_text import slices
from .formats import IMPOSSIBLE, Automaton, learn

# The rules, in the order in which spans that start together are listed.
RULES = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
LEARNED = "format"
ORDER = {kind: i for i, kind in enumerate([*RULES, LEARNED])}
MIN_ASSIGNED = 6

# Runs that may be credentials: long, with letters and digits.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
LETTER, DIGIT = re.compile(r"[A-Za-z]"), re.compile(r"[0-9]")

TEACHING_CHARS = 200
SAMPLE_CREDENTIALS = 400
MIN_EXAMPLES = 20

RESULT = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, likelihoods array<double>"


def rule_matches(text: str) -> Iterator[tuple[int, int, str, str]]:
    """(start, end, kind, credential) of each rule match, per kind from left to right."""
    for kind, rule in RULES.items():
        if kind == "assign" and ":" not in text and "=" not in text:
            continue
        for m in rule.finditer(text):
            value = m[2] if kind == "assign" else m[0]
            if kind != "assign" or len(value) >= MIN_ASSIGNED:
                yield m.start(), m.end(), kind, value


def likelihood(value: str, automata: list[tuple[Automaton, float]]) -> float | None:
    """Of the learned format that suits ``value`` best; None if none can produce it."""
    best = max((a.score(value) for a, _ in automata), default=IMPOSSIBLE)
    return None if best == IMPOSSIBLE else best


def format_matches(text: str, taken: list, automata: list[tuple[Automaton, float]]) -> Iterator[tuple[int, int, str, str]]:
    """Candidates that no span in ``taken`` touches and that some learned format makes likely."""
    if not DIGIT.search(text):
        return
    for m in CANDIDATE.finditer(text):
        if not (LETTER.search(m[0]) and DIGIT.search(m[0])) or any(s < m.end() and m.start() < e for s, e, *_ in taken):
            continue
        if any(a.score(m[0]) >= least for a, least in automata):
            yield m.start(), m.end(), LEARNED, m[0]


def _in_order(spans: list[tuple[int, int, str, str]]) -> list[tuple[int, int, str, str]]:
    return sorted(spans, key=lambda s: (s[0], ORDER[s[2]]))


def _joined(spans: list[tuple[int, int, str, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind, _ in spans)


def learn_formats(docs: DataFrame, credentials: int = SAMPLE_CREDENTIALS) -> list[tuple[Automaton, float]]:
    """Infer one automaton, and its least accepted score, per kind of which the rules find enough values.

    All documents are read, so a kind that is rare among them is learned too; at most ``credentials``
    different values of each kind, chosen by a hash, come to the driver.  Values of over ``TEACHING_CHARS``
    characters, mostly encoded files, are no examples of a format.
    """

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            matches = (m for t in batch["text"].to_pylist() if t for m in rule_matches(t))
            found = {(kind, value) for _, _, kind, value in matches if len(value) <= TEACHING_CHARS}
            yield pa.RecordBatch.from_pylist([{"kind": k, "value": v} for k, v in sorted(found)], schema=labelled)

    labelled = pa.schema([("kind", pa.string()), ("value", pa.string())])
    values = docs.select("text").mapInArrow(label, "kind string, value string").distinct()
    nth = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value"))
    by_kind = defaultdict(list)
    for row in values.withColumn("nth", nth).where(F.col("nth") <= credentials).collect():
        by_kind[row["kind"]].append(row["value"])
    examples = [sorted(by_kind[kind]) for kind in RULES if len(by_kind[kind]) >= MIN_EXAMPLES]
    return [learn(some) for some in examples]


def find_secrets(docs: DataFrame, automata: list[tuple[Automaton, float]]) -> DataFrame:
    """One row per document with its counts per rule, a digest of the rules' spans, and all spans with their likelihoods.

    Spans are ``kind:start:end`` in code points, end exclusive, by start.  Likelihoods are mean logarithms per
    character, null where no learned format can produce the credential.  A null text counts as
    empty: no spans, and the digest of the empty string.  Rows that repeat an id are scanned each.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in RULES), ("base_sha256", pa.string()), ("spans", pa.string()), ("likelihoods", pa.list_(pa.float64()))]
    )

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns: list[list] = [[] for _ in schema.names[1:]]
            for text in batch["text"].to_pylist():
                base = _in_order(list(rule_matches(text or "")))
                count = Counter(kind for _, _, kind, _ in base)
                spans = _in_order(base + list(format_matches(text or "", base, automata))) if automata else base
                digest = hashlib.sha256(_joined(base).encode()).hexdigest()
                row = [*(count[k] for k in RULES), digest, _joined(spans), [likelihood(value, automata) for *_, value in spans]]
                for column, value in zip(columns, row):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))], schema=schema
            )

    return docs.select("doc_id", "text").mapInArrow(scan, RESULT)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, by rules and by formats learned from the same documents."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return find_secrets(docs, learn_formats(docs))
