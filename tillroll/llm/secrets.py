"""Credentials left in texts, told from examples by how many owners hold them.

Three patterns find secrets wherever they stand: values assigned to names such as
``password`` or ``api_key``, access key ids, and long hexadecimal numbers.  Any
other random-looking string is a candidate.  What settles candidates is the whole
corpus: a string that many owners hold was copied from documentation or a
tutorial, while one that few owners hold is likely to be theirs and live.  Only
hashes of the strings are grouped, and a string that very many rows hold is
combined in each task before it is sent.

``find_secrets`` names the repository and the owner of each text by columns of
the table.  Spans count code points, their end is exclusive.

Defined cases: a null text is empty; texts are read whole, however long; a null
repository or owner counts as one more; repeated rows each keep their row and
count once towards the spread of a secret; an empty table gives no rows; other
columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root
from tillroll.sources.tables import read_table

KINDS = ("assign", "access", "hex", "owned")
ASSIGNED = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
RANDOM = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
LEAST_ASSIGNED = 12
WORD = re.compile(r"[a-z]{8}|[A-Z]{8}")
MANY_OWNERS = 5
SPAN = "struct<start:int,kind:int,end:int,secret:binary>"


def looks_random(text: str) -> bool:
    """Letters and digits mixed, no run that reads as a word, and at least three bits a character."""
    digits = sum(c.isdigit() for c in text)
    if digits < 3 or sum(c.isalpha() for c in text) < 3 or WORD.search(text):
        return False
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()) >= 3


def spans_of(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, secret) of all patterns and candidates of one text."""
    found = [(m.start(), 0, m.end(), m[1]) for m in ASSIGNED.finditer(text) if len(m[1]) >= LEAST_ASSIGNED]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEXADECIMAL.finditer(text)]
    found.sort()
    others, place = [], 0
    for m in RANDOM.finditer(text):
        while place < len(found) and found[place][2] <= m.start():
            place += 1
        taken = place < len(found) and found[place][0] < m.end()
        if not taken and looks_random(m[0]):
            others.append((m.start(), 3, m.end(), m[0]))
    return sorted(found + others)


def scan(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` but ``text``, and ``spans``, each with a hash of its secret."""
    rest = [c for c in docs.columns if c != "text"]
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("secret", pa.binary())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [
                    {"start": start, "kind": kind, "end": end, "secret": hashlib.blake2b(secret.encode(), digest_size=16).digest()}
                    for start, kind, end, secret in spans_of(text.as_py() or "")
                ]
                for text in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(spans, pa.list_(span))], names=[*rest, "spans"]
            )

    kinds = "".join(f"{c} {docs.schema[c].dataType.simpleString()}, " for c in rest)
    return docs.select(*rest, "text").mapInArrow(search, f"{kinds}spans array<{SPAN}>")


def secret_spread(found: DataFrame) -> DataFrame:
    """secret, ``owners`` and ``repositories``: how many distinct ones of each hold it."""
    held = found.select("owner", "repository", F.explode("spans.secret").alias("secret")).distinct()
    per_owner = held.groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
    return per_owner.groupBy("secret").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories")
    )


def find_secrets(docs: DataFrame, repository: Column, owner: Column, many_owners: int = MANY_OWNERS) -> DataFrame:
    """doc_id, ``spans`` and ``copied``, the hashes of those secrets that at least ``many_owners`` owners hold.

    A span is (start, kind, end, secret), its kind a place in ``KINDS``.  Strings
    that only their randomness made candidates are left out once they are copied.
    """
    checkpoint_root(docs.sparkSession)
    found = (
        scan(docs.select("doc_id", repository.alias("repository"), owner.alias("owner"), "text"))
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    copied = secret_spread(found).where(F.col("owners") >= many_owners).select("secret")
    per_row = (
        found.select("row", F.explode(F.array_distinct("spans.secret")).alias("secret"))
        .join(copied, "secret")
        .groupBy("row")
        .agg(F.collect_list("secret").alias("copied"))
    )
    known = F.coalesce("copied", F.array().cast("array<binary>"))
    kept = F.filter("spans", lambda s: (s["kind"] < 3) | ~F.array_contains(F.col("copied"), s["secret"]))
    return found.join(per_row, "row", "left").withColumn("copied", known).select("doc_id", kept.alias("spans"), "copied")


def _named(spans: Column) -> Column:
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, per kind, and how many of them many sources share.

    A document counts as a repository and its source as the owner.
    """
    found = find_secrets(read_table(spark, data_dir, "documents"), F.col("doc_id"), F.col("source"))
    of_kind = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < 3)
    shared = F.filter("spans", lambda s: F.array_contains(F.col("copied"), s["secret"]))
    return found.select(
        "doc_id",
        *(of_kind(k).alias(f"n_{KINDS[k]}") for k in range(3)),
        F.sha2(_named(base), 256).alias("base_sha256"),
        _named(F.col("spans")).alias("spans"),
        F.size(shared).cast("long").alias("n_copied"),
    )
