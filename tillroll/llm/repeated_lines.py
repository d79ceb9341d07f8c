"""Lines that repeat with small edits, by a segment-partition edit join.

Two different lines are linked if few characters have to be inserted, deleted or
replaced between them: one for every ``chars_per_edit`` characters of the shorter
line, and at most ``edits``.  Cut a line into one segment more than that: whatever the edits, one segment survives in the other line, at a place
that can shift by no more than the edits around it.  So each line's segments are
indexed under its length, and probed with the substrings of every line up to
``edits`` longer that can match.  Lines that meet are screened by a parity
sketch of their characters, of which an edit changes at most two bits.  The rest
come together with their texts, and each pair is verified where its smallest
common key puts it, by a bit-parallel edit distance within the band that the edits
allow.  A task reports what each line is linked to in one row, not in one per
pair, so many lines from one template cost rows in proportion to their number.

Equal lines are one line from the start, whatever their number.  Linked lines
form a class, and the class is named by its first occurrence.  A class can chain
lines that differ more, so a line counts as repeated only if an equal line, or one
that it is linked to itself, occurs earlier.

Defined cases: lines are split at line feeds; a line without a word is left
alone and not listed; lines under ``chars_per_edit`` characters match equal lines
only, as no edit is allowed for them; a null or empty text has no lines; rows with a null doc_id are left out of
``line_classes`` and whole in ``drop_repeated_lines``; other columns pass
through ``drop_repeated_lines`` and are ignored elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.near_duplicates import confirmed_pairs
from tillroll.llm.postings import SLICE_BYTES, exchange, groups, packed, unpacked
from tillroll.llm.sieve import make_sieve
from tillroll.llm.text import IS_WORD, mix, running_sums, slices, span_hashes, texts
from tillroll.session import checkpoint_root
from tillroll.sources.tables import read_table

EDITS = 2
CHARS_PER_EDIT = 10
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_CELLS = 4 << 20  # characters compared at once
_PAIRS = 1 << 16  # pairs verified at once, or those of one block
_IS_INDEX = np.uint64(1 << 39)
_MET = pa.schema([("key", pa.int64()), ("line", pa.int64()), ("text", pa.string()), ("doc_id", pa.int64()), ("line_no", pa.int32())])


class _Lines:
    """The lines with a word of one slice of documents, as spans of code points."""

    def __init__(self, part: pa.RecordBatch):
        docs = [t.tobytes() + b"\n" for t in texts(part.column("text"))]
        data = b"".join(docs)
        self.codes = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
        heads = np.concatenate(([0], np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)))
        doc_ends = heads[np.cumsum([len(d) for d in docs])]
        ends = np.flatnonzero(self.codes == 10)
        starts = np.concatenate(([0], ends[:-1] + 1))
        doc = np.searchsorted(doc_ends, ends, side="right")
        first = np.searchsorted(doc, np.arange(len(docs)))
        words = np.concatenate(([0], np.cumsum(IS_WORD[np.minimum(self.codes, 255)])))
        held = words[ends] > words[starts]
        self.starts, self.ends, self.doc = starts[held], ends[held], doc[held]
        self.number = (np.arange(len(ends)) - first[doc])[held]
        self.sums = running_sums((self.codes.astype(np.uint64) + np.uint64(1)) * _SPREAD)
        self.ids = span_hashes(self.sums, self.starts, self.ends).view(np.int64)

    def text(self, i: int) -> str:
        return self.codes[self.starts[i] : self.ends[i]].tobytes().decode("utf-32-le")


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", SLICE_BYTES):
        lines = _Lines(part)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(lines.doc)), pa.array(lines.number.astype(np.int32)), pa.array(lines.ids)],
            names=["doc_id", "line_no", "line"],
        )


def _parities(tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64 parity bits per span: is the number of tokens that hash to the bit odd?"""
    bits = np.uint64(1) << (mix(tokens) >> np.uint64(58))
    upto = np.concatenate((np.zeros(1, np.uint64), np.bitwise_xor.accumulate(bits)))
    return upto[ends] ^ upto[starts]


def segment(length: np.ndarray, i: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the i-th of ``parts`` nearly equal segments; the last ones take the remainder."""
    base, longer = length // parts, length % parts
    return i * base + np.maximum(0, i - (parts - longer)), base + (i >= parts - longer)


def probes(edits: int) -> Iterator[tuple[int, int, int]]:
    """(length difference, segment, shift) of every substring that has to be looked up."""
    for shorter in range(edits + 1):
        for i in range(edits + 1):
            for shift in range(max(-i, shorter - edits + i), min(i, shorter + edits - i) + 1):
                yield shorter, i, shift


def allowed_edits(length: np.ndarray, edits: int, chars_per_edit: int) -> np.ndarray:
    """How many edits may lie between a line of this length and a longer one."""
    return np.minimum(edits, length // chars_per_edit)


def _segment_keys(lines: _Lines, starts: np.ndarray, shorter: np.ndarray, i: int, shift: int, few: int, edits: int) -> np.ndarray:
    """The keys of what lies, moved by ``shift``, where lines of length ``shorter`` have their i-th segment."""
    at, size = segment(shorter, i, few + 1)
    found = span_hashes(lines.sums, starts + at + shift, starts + at + shift + size)
    return mix(found + (shorter * (edits + 1) + i).astype(np.uint64))


def _fits(length: np.ndarray, shorter: np.ndarray, i: int, shift: int, few: int) -> np.ndarray:
    at, size = segment(shorter, i, few + 1)
    return (at + shift >= 0) & (at + shift + size <= length)


def _meetings(docs: DataFrame, edits: int, chars_per_edit: int) -> DataFrame:
    """(key, line): lines that share a segment where one must survive with a line whose sketch agrees."""

    def send(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            lines = _Lines(part)
            _, chosen = np.unique(lines.ids, return_index=True)
            chosen = chosen[(lines.ends - lines.starts)[chosen] >= chars_per_edit]
            starts, length = lines.starts[chosen], (lines.ends - lines.starts)[chosen]
            sketch = _parities(lines.codes.astype(np.uint64), starts, lines.ends[chosen])
            owners, numbers, keys = [], [], []
            for few, (shorter, i, shift) in ((few, probe) for few in range(1, edits + 1) for probe in probes(few)):
                fits = (allowed_edits(length - shorter, edits, chars_per_edit) == few) & _fits(length, length - shorter, i, shift, few)
                found = _segment_keys(lines, starts[fits], length[fits] - shorter, i, shift, few, edits)
                own = _IS_INDEX if shorter == shift == 0 else np.uint64(0)
                keys.append((found & ~_IS_INDEX) | own)
                owners.append(lines.ids[chosen][fits])
                numbers.append(sketch[fits])
            key = np.concatenate(keys)
            yield packed(0, ((key >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64), np.concatenate(owners), np.concatenate(numbers), key, 5)

    def receive(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, sketch, code = unpacked(batches, 0, 5, places=False)
        key = code & ~_IS_INDEX
        order = np.lexsort((owner, key))
        once = np.ones(len(order), bool)  # a line that many slices hold counts once per key
        once[1:] = (owner[order][1:] != owner[order][:-1]) | (key[order][1:] != key[order][:-1])
        indexed = np.zeros(len(order), bool)
        if len(order):  # of equal entries any may be the index entry: a line of one repeated character probes its own segments
            indexed[order[once]] = np.logical_or.reduceat((code & _IS_INDEX > 0)[order], np.flatnonzero(once))
        order = order[once]
        _, starts, lengths = groups(key[order])
        met = np.zeros(len(owner), bool)
        for start, n in zip(starts[lengths > 1].tolist(), lengths[lengths > 1].tolist()):
            mine = order[start : start + n]
            rows = mine[indexed[mine]]
            for first in range(0, len(rows), max(1, _CELLS // n)):
                block = rows[first : first + max(1, _CELLS // n)]
                near = np.bitwise_count(sketch[block][:, None] ^ sketch[mine][None, :]) <= 2 * edits
                near &= block[:, None] != mine[None, :]
                met[block[near.any(1)]] = True
                met[mine[near.any(0)]] = True
        yield pa.RecordBatch.from_arrays([pa.array(key[met].view(np.int64)), pa.array(owner[met])], names=["key", "line"])

    return exchange(docs, send, receive, "key long, line long")


def _smallest_common_key(lines: _Lines, a: np.ndarray, b: np.ndarray, edits: int, chars_per_edit: int) -> np.ndarray:
    """For each pair of lines the smallest key under which both were sent, or the largest number."""
    length = lines.ends - lines.starts
    short, long = np.where(length[a] <= length[b], a, b), np.where(length[a] <= length[b], b, a)
    allowed, longer = allowed_edits(length[short], edits, chars_per_edit), length[long] - length[short]
    least = np.full(len(a), 2**64 - 1, np.uint64)
    for few, (shorter, i, shift) in ((few, probe) for few in range(1, edits + 1) for probe in probes(few)):
        at = np.flatnonzero((allowed == few) & (longer == shorter) & _fits(length[long], length[short], i, shift, few))
        for index, probe in ((short, long), (long, short))[: 2 if shorter == 0 else 1]:
            own = _segment_keys(lines, lines.starts[index[at]], length[short[at]], i, 0, few, edits)
            same = own == _segment_keys(lines, lines.starts[probe[at]], length[short[at]], i, shift, few, edits)
            least[at[same]] = np.minimum(least[at[same]], own[same] & (_IS_INDEX - np.uint64(1)))
    return least


def within_edits(left: list[np.ndarray], right: list[np.ndarray], edits: int) -> np.ndarray:
    """For each pair of code-point arrays: is their edit distance at most ``edits`` (up to 31)?

    All pairs advance together, one character of ``right`` at a time.  Bits hold
    the differences between vertical neighbours of the distance matrix inside
    the band around its diagonal; the top bit is the band's lowest row.  The
    distance is followed down that row's diagonal until it meets the end of
    ``left``, and along the last row from there.
    """
    m, n = np.array([len(x) for x in left]), np.array([len(x) for x in right])
    width = 2 * edits + 1
    # One row per position; left is shifted by the band, with characters that match nothing around it.
    a = np.full((max(m.max(), n.max()) + width, len(left)), 0xFFFFFFFF, np.uint32)
    b = np.full((n.max(), len(left)), 0xFFFFFFFE, np.uint32)
    for i, (x, y) in enumerate(zip(left, right)):
        a[edits : edits + len(x), i], b[: len(y), i] = x, y
    one, top = np.uint64(1), 63
    up = np.full(len(left), (2**64 - 1) << (top - edits) & (2**64 - 1), np.uint64)
    down = np.zeros(len(left), np.uint64)
    distance = np.full(len(left), edits)
    turn = m - edits  # from this column on, the last row is followed
    for j in range(n.max()):
        same = np.zeros(len(left), np.uint64)
        for t in range(width):
            same |= (a[j + t] == b[j]).astype(np.uint64) << np.uint64(top - width + 1 + t)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | ~(diagonal | up), diagonal & up
        row = np.clip(top - 1 - (j - turn), 0, 63).astype(np.uint64)
        along = ((right_up >> row) & one).astype(np.int64) - ((right_down >> row) & one).astype(np.int64)
        step = np.where(j < turn, 1 - (diagonal >> np.uint64(top)).astype(np.int64), along)
        distance += np.where(j < n, step, 0)
        shifted = diagonal >> one
        up, down = right_down | ~(shifted | right_up), shifted & right_up
    return (distance <= edits) & (np.abs(m - n) <= edits)


def _close(lines: _Lines, a: np.ndarray, b: np.ndarray, edits: int, chars_per_edit: int) -> np.ndarray:
    """For each pair of lines: are there no more edits between them than allowed?"""
    lengths = lines.ends - lines.starts
    allowed = allowed_edits(np.minimum(lengths[a], lengths[b]), edits, chars_per_edit)
    order = np.lexsort((lengths[a], allowed))
    good = np.zeros(len(a), bool)
    first = np.searchsorted(allowed[order], 1)
    while first < len(order):
        few, last = allowed[order[first]], first + 1
        while last < len(order) and allowed[order[last]] == few and (last + 1 - first) * lengths[a[order[last]]] <= _CELLS:
            last += 1
        now = order[first:last]
        left, right = ([lines.codes[lines.starts[i] : lines.ends[i]] for i in side[now].tolist()] for side in (a, b))
        good[now] = within_edits(left, right, int(few))
        first = last
    return good


class _Links:
    """What the links found so far make of the lines of one task."""

    def __init__(self, rank: np.ndarray):
        self.rank = rank  # the lines' places in the order of their first occurrences
        self.count, self.near, self.root = np.zeros(len(rank), np.int64), np.full(len(rank), len(rank)), np.arange(len(rank))

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        for one, other in ((a, b), (b, a)):
            self.count += np.bincount(one, minlength=len(self.count))
            np.minimum.at(self.near, one, self.rank[other])
        while (apart := self.root[a] != self.root[b]).any():
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(self.root[a], self.root[b]), np.minimum(self.root[a], self.root[b]))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def _near_pairs(lines: _Lines, who: np.ndarray, keys: np.ndarray, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of (a, b, key): pairs of lines under one key that their sketches do not rule out."""
    codes = lines.codes.astype(np.uint64)
    single = _parities(codes, lines.starts, lines.ends)
    double = _parities(codes[:-1] << np.uint64(32) | codes[1:], lines.starts, lines.ends - 1)  # an edit changes at most four bits
    order, starts, lengths = groups(keys)
    held, size = [], 0
    for start, n in zip(starts.tolist(), lengths.tolist()):
        mine = np.unique(who[order[start : start + n]])
        for first in range(0, len(mine), max(1, _CELLS // n)):
            block = mine[first : first + max(1, _CELLS // n)]
            near = np.bitwise_count(single[block][:, None] ^ single[mine][None, :]) <= 2 * edits
            near &= np.bitwise_count(double[block][:, None] ^ double[mine][None, :]) <= 4 * edits
            i, j = np.nonzero(near & (block[:, None] < mine[None, :]))
            held.append((block[i], mine[j], np.full(len(i), keys[order[start]])))
            size += len(i)
            if size >= _PAIRS:
                yield tuple(np.concatenate(x) for x in zip(*held))
                held, size = [], 0
    if size:
        yield tuple(np.concatenate(x) for x in zip(*held))


def linked_lines(docs: DataFrame, edits: int = EDITS, chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """What the lines with links, by their hashes, are linked to; a line may have several rows.

    Columns: line; root, a line of the same class; n_links, of which the sum over
    the line's rows counts; near_doc_id and near_line_no, of which the smallest is
    the first occurrence of a line that it is linked to.
    """
    met = _meetings(docs, edits, chars_per_edit).checkpoint()
    wanted = make_sieve(met.select("line"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            lines = _Lines(part)
            doc_ids = part.column("doc_id").to_numpy()[lines.doc]
            held = np.flatnonzero(wanted.passes(lines.ids))
            held = held[np.lexsort((lines.number[held], doc_ids[held], lines.ids[held]))]
            ids, at = np.unique(lines.ids[held], return_index=True)
            at = held[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array([lines.text(i) for i in at], pa.string()), pa.array(doc_ids[at]), pa.array(lines.number[at].astype(np.int32))],
                names=["line", "text", "doc_id", "line_no"],
            )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, _MET)
        if not rows.num_rows:
            return
        ids, at, who = np.unique(rows["line"].to_numpy(), return_index=True, return_inverse=True)
        distinct = rows.select(["text", "doc_id", "line_no"]).take(pa.array(at))
        lines, doc_ids, numbers = _Lines(distinct), distinct["doc_id"].to_numpy(), distinct["line_no"].to_numpy()
        by_place = np.lexsort((numbers, doc_ids))
        links = _Links(np.argsort(by_place))
        for a, b, key in _near_pairs(lines, who, rows["key"].to_numpy().view(np.uint64), edits):
            here = _smallest_common_key(lines, a, b, edits, chars_per_edit) == key  # a pair may meet under several keys
            a, b = a[here], b[here]
            close = _close(lines, a, b, edits, chars_per_edit)
            links.add(a[close], b[close])
        linked = np.flatnonzero(links.count)
        near = by_place[links.near[linked]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (ids[linked], ids[links.root[linked]], links.count[linked], doc_ids[near], numbers[near])],
            names=["line", "root", "n_links", "near_doc_id", "near_line_no"],
        )

    found = docs.mapInArrow(fetch, "line long, text string, doc_id long, line_no int").groupBy("line").agg(
        F.first("text").alias("text"), F.min(F.struct("doc_id", "line_no")).alias("first")
    )
    together = met.join(found, "line").select("key", "line", "text", "first.*").repartition("key")
    return together.mapInArrow(link, "line long, root long, n_links long, near_doc_id long, near_line_no int")


def line_classes(docs: DataFrame, edits: int = EDITS, chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """One row per line with a word: its class, how many other texts it is linked to, and whether to keep it.

    Columns: doc_id, line_no (from 0), class_doc_id and class_line_no (the
    class's first occurrence by doc_id and line), n_copies, n_links and kept (no
    equal or linked line occurs earlier).
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    links = linked_lines(docs, edits, chars_per_edit).checkpoint()
    members = components(links.select(F.col("line").alias("a"), F.col("root").alias("b")))

    lines = docs.mapInArrow(_occurrences, "doc_id long, line_no int, line long")
    distinct = lines.groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count(F.lit(1)).alias("n_copies"))
    known = distinct.join(members, distinct["line"] == members["node"], "left").where("n_copies > 1 or node is not null").checkpoint()
    heads = known.where("component is not null").groupBy("component").agg(F.min("first").alias("head"))
    place = F.struct(F.col("near_doc_id").alias("doc_id"), F.col("near_line_no").alias("line_no"))
    near = links.groupBy("line").agg(F.sum("n_links").alias("n_links"), F.min(place).alias("near"))
    named = known.join(heads, "component", "left").join(near, "line", "left").select(
        F.col("line").alias("_line"), "n_copies", "n_links", F.coalesce("head", "first").alias("head"), F.least("first", F.coalesce("near", "first")).alias("before")
    )
    here = F.struct("doc_id", "line_no")
    joined = lines.join(named.repartition("head"), lines["line"] == named["_line"], "left").withColumn("head", F.coalesce("head", here))
    return joined.select(
        "doc_id", "line_no",
        F.col("head.doc_id").alias("class_doc_id"), F.col("head.line_no").alias("class_line_no"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.coalesce("before", here) == here).alias("kept"),
    )


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS, chars_per_edit: int = CHARS_PER_EDIT, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without lines that an earlier one holds, give or take ``edits``.

    Only a copy of one earlier document is left whole, for whole-document
    deduplication to settle: most of its lines would go, and it shares
    ``percent`` percent of its shingles of ``words`` words with what is left of
    the document that holds most of them.  Other documents lose every repeated
    line, and their text is empty if that is all they hold.
    """
    elsewhere = ~F.col("kept") & (F.col("class_doc_id") != F.col("doc_id"))
    gone = (
        line_classes(docs, edits, chars_per_edit)
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(
            F.collect_list(F.when(~F.col("kept"), F.col("line_no"))).alias("_gone"),
            F.count(F.lit(1)).alias("_n"),
            F.mode(F.when(elsewhere, F.col("class_doc_id")), True).alias("_like"),
        )
        .where(F.size("_gone") > 0)
        .checkpoint()
    )
    alike = gone.where((2 * F.size("_gone") > F.col("_n")) & F.col("_like").isNotNull()).select(F.col("_like").alias("a"), F.col("_doc").alias("b"))
    # A document that may be left whole itself is no measure for others.
    alike = alike.join(alike.select(F.col("b").alias("a")), "a", "left_anti").checkpoint()
    compared = docs.join(alike.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "doc_id", "left_semi")
    stripped = _without_lines(compared, gone.join(alike, gone["_doc"] == alike["b"], "left_anti"))
    copies = confirmed_pairs(stripped, alike, words, percent).select("b").distinct()
    return _without_lines(docs, gone.join(copies, gone["_doc"] == copies["b"], "left_anti"))


def _without_lines(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents without the lines that ``gone`` (_doc, _gone) numbers."""
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    gone = gone.select("_doc", "_gone")
    return docs.join(gone, docs["doc_id"] == gone["_doc"], "left").withColumn("text", text).select(*docs.columns)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near-equal lines over the whole corpus."""
    return line_classes(read_table(spark, data_dir, "documents"))
