"""Packing tokenised documents into fixed-length training sequences.

Each task keeps a fixed number of open windows.  A document's full windows are
cut off first; what remains goes to the open window that it fills best.  When
none has room, the fullest window is topped up with the head of the remainder
and emitted, so windows leave a task full.  The windows still open at the end
of each task are then merged, ``MERGED_TASKS`` tasks at a time, which leaves at
most one padded sequence for each such group.

Every document is followed by one separator token.  Tokenising is the main
cost, and its result is written once, with the pieces, to the shared work
folder; retried tasks rewrite the same pieces because they read the same files.

Defined cases: a null or empty text is the separator alone; repeated rows are
packed as rows of their own; a null doc_id stays null; other columns are
ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.text import IS_WORD, byte_sums, slices, span_hashes, texts
from tillroll.session import new_output_dir
from tillroll.sources.tables import read_table

WINDOW = 1024
OPEN_WINDOWS = 16
SEPARATOR = 0
END_OF_TEXT = "<|endoftext|>"
MERGED_TASKS = 64
SLICE_BYTES = 2 << 20
PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, is_open boolean"
)
# White space beyond the ASCII kind, which the tokenizer's split pattern also joins into runs.
_WIDE_SPACE = re.compile(
    rb"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
)


def _may_hold_wide_space(data: np.ndarray) -> bool:
    """A quick look that spares most texts the search for the full pattern."""
    leads = (b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80")
    raw = data.tobytes()
    return bool((data - 0x1C < 4).any()) or any(lead in raw for lead in leads)


class PartTokenizer:
    """Tokenises texts part by part, each distinct part once as long as it is remembered.

    A part is a word with the white space before it.  A token never spans the
    place where white space follows a word, so parts tokenise alone as they do
    in the text.  Wide white space can join runs across that place; a text with
    any is a single part.  New parts go through the tokenizer in one call, kept
    apart by its end-of-text token.
    """

    def __init__(self, vocabulary: str, most_parts: int = 2_000_000):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.end_id = self.tokenizer.token_to_id(END_OF_TEXT)
        self.most_parts = most_parts
        self._forget()

    def _forget(self) -> None:
        self.names, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.array([SEPARATOR], np.uint32)

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the given spans in a row, and the number of each."""
        lengths = ends - starts + len(END_OF_TEXT)
        upto = np.cumsum(lengths)
        joined = np.empty(upto[-1], np.uint8)
        mark = np.frombuffer(END_OF_TEXT.encode(), np.uint8)
        marks = (upto - len(mark))[:, None] + np.arange(len(mark))
        joined[marks] = mark
        body = np.ones(len(joined), bool)
        body[marks] = False
        joined[body] = data[np.repeat(starts - np.cumsum(ends - starts) + ends - starts, ends - starts) + np.arange(body.sum())]
        text = joined.tobytes().decode()
        if text.count(END_OF_TEXT) == len(starts):
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            at = np.flatnonzero(ids == self.end_id)
            return np.delete(ids, at), np.diff(at, prepend=-1) - 1
        spans = [data[s:e].tobytes().decode() for s, e in zip(starts.tolist(), ends.tolist())]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(spans, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found])

    def _learn(self, data: np.ndarray, names: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if len(self.names) + len(names) > self.most_parts:
            self._forget()
        ids, sizes = self._encode(data, starts, ends)
        at = np.searchsorted(self.names, names)
        self.starts = np.insert(self.starts, at, len(self.pool) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.names = np.insert(self.names, at, names)
        self.pool = np.concatenate((self.pool, ids))

    def _known(self, names: np.ndarray) -> np.ndarray:
        if not len(self.names):
            return np.zeros(len(names), bool)
        return self.names[np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)] == names

    def ids(self, docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, a separator after each, and where each text's ids start and end."""
        edges = np.concatenate(([0], np.cumsum([len(d) for d in docs])))
        data = np.concatenate(docs)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = IS_WORD[data[:-1]] & ~IS_WORD[data[1:]]
        for d, start in zip(docs, edges) if _may_hold_wide_space(data) else ():
            if _WIDE_SPACE.search(d):
                cut[start : start + len(d)] = False
        cut[edges] = True
        cuts = np.flatnonzero(cut)
        names = span_hashes(byte_sums(data), cuts[:-1], cuts[1:])
        distinct, first, which = np.unique(names, return_index=True, return_inverse=True)
        new = ~self._known(distinct)
        if new.any():
            self._learn(data, distinct[new], cuts[first[new]], cuts[first[new] + 1])
            if not (known := self._known(distinct)).all():  # what was remembered has been dropped
                self._learn(data, distinct[~known], cuts[first[~known]], cuts[first[~known] + 1])
        at = np.searchsorted(self.names, distinct)
        ends = np.searchsorted(cuts, edges)[1:]  # behind each text's last part comes the separator, first in the pool
        starts = np.insert(self.starts[at][which], ends, 0)
        sizes = np.insert(self.sizes[at][which], ends, 1)
        upto = np.concatenate(([0], np.cumsum(sizes)))
        taken = np.repeat(starts - upto[:-1], sizes) + np.arange(upto[-1])
        return self.pool[taken], upto[np.concatenate(([0], ends + np.arange(1, len(docs) + 1)))]


class _Windows:
    """The open windows of one task: pieces are placed best-fit and full windows emitted."""

    def __init__(self, first_id: int, window: int, most: int):
        self.next_id, self.window, self.most = first_id, window, most
        self.open: dict[int, tuple[int, list]] = {}  # sequence id: tokens held, pieces
        self.done: list[tuple] = []

    def _put(self, seq: int, piece: tuple, length: int) -> None:
        held, pieces = self.open[seq]
        pieces.append((*piece, seq, held))
        if held + length == self.window:
            self.done += [(*p, False) for p in pieces]
            del self.open[seq]
        else:
            self.open[seq] = (held + length, pieces)

    def _new(self) -> int:
        self.next_id += 1
        self.open[self.next_id - 1] = (0, [])
        return self.next_id - 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        n, at = len(ids), 0
        while at < n:
            left = n - at
            fits = [(held, seq) for seq, (held, _) in self.open.items() if held + left <= self.window]
            if left >= self.window or not fits and len(self.open) < self.most:
                seq, size = self._new(), min(left, self.window)
            elif fits:
                seq, size = max(fits)[1], left
            else:
                held, seq = max((held, seq) for seq, (held, _) in self.open.items())
                size = self.window - held
            self._put(seq, (doc_id, at, size, ids[at : at + size].tobytes(), n), size)
            at += size

    def rows(self, final: bool = False) -> pa.RecordBatch:
        done, self.done = self.done, []
        if final:
            done += [(*p, True) for _, pieces in self.open.values() for p in pieces]
        schema = pa.schema([
            ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
            ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("is_open", pa.bool_()),
        ])
        columns = list(zip(*done)) or [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


@lru_cache(maxsize=1)
def part_tokenizer(vocabulary: str) -> PartTokenizer:
    """One tokenizer for all tasks of a worker process, so that later tasks find parts already known."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task a core
    return PartTokenizer(vocabulary)


def _packer(vocabulary: str, window: int, open_windows: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = part_tokenizer(vocabulary)
        windows = _Windows(TaskContext.get().partitionId() << 32, window, open_windows)
        for part in slices(batches, "text", SLICE_BYTES):
            ids, at = tokenizer.ids(list(texts(part.column("text"))))
            for doc_id, start, end in zip(part.column("doc_id").to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                windows.add(doc_id, ids[start:end])
            yield windows.rows()
        yield windows.rows(final=True)

    return pack


def _merge(window: int):
    """Lay the pieces of open windows end to end and cut them into sequences anew."""

    def merge(table):
        rows = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist()
        merged, at = [], 0
        names = list(dict.fromkeys(row["sequence_id"] for row in rows))  # no more sequences than there were
        for row in rows:
            cut = 0
            while cut < row["length"]:
                size = min(row["length"] - cut, window - at % window)
                merged.append(row | {
                    "start": row["start"] + cut, "length": size, "ids": row["ids"][4 * cut : 4 * (cut + size)],
                    "sequence_id": names[at // window], "offset": at % window,
                })
                cut, at = cut + size, at + size
        return pa.Table.from_pylist(merged, schema=table.schema)

    return merge


def pack(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """One row per piece: its document, place there, token ids (little-endian 32-bit), sequence and offset in it."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = f.read()
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _packer(vocabulary, window, open_windows), PIECES
    )
    folder = new_output_dir(spark, "packed")
    pieces.write.partitionBy("is_open").parquet(folder)
    written = spark.read.schema(PIECES).parquet(folder)
    group = F.shiftright("sequence_id", 32) / MERGED_TASKS
    merged = (
        written.where("is_open")
        .groupBy(F.floor(group))
        .applyInArrow(_merge(window), PIECES)
    )
    return written.where("not is_open").unionByName(merged).drop("is_open")


def packed_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole corpus; each piece with a checksum of its ids instead of the ids.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and defaults to the environment's ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    packed = pack(read_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json")
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
