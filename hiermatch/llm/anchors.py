"""Anchors: places in a sequence that its content chooses, so that equal stretches hold them at equal places.

The hash of every short run of symbols is taken; a place is an anchor if its hash is the smallest of some
window of ``length`` symbols. Two equal windows therefore share an anchor at the same distance from their
start, and only windows around anchors whose hash occurs twice in the corpus need a closer look.

Anchors travel packed, many to a row, into buckets by hash. What repeats within a batch is settled in a bucket of
its own batch; one item of each kind goes on, so that a phrase of every text doesn't end up in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiermatch.llm.tables import TEXTS_PER_BATCH, stored

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse among the 64-bit numbers
INVERSE = pow(BASE, -1, 1 << 64)
ITEMS_PER_BUCKET = 1_500_000
BROADCAST_BYTES = 100_000_000
PACKED = "bucket int, doc_ids binary, tags binary, owner binary, place binary, hash binary"
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base, np.zeros(0, np.uint64))
    if len(known) < n:
        factors = np.full(max(n, 1 << 16), base, np.uint64)
        factors[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(factors)
    return known[:n]


def run_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` symbols (themselves 64-bit hashes)."""
    if len(symbols) < size:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * powers(BASE, len(symbols)))])
    mixed = (sums[size:] - sums[:-size]) * powers(INVERSE, len(symbols) - size + 1)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _sliding(best: Callable, values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values, size = best(values[:-size], values[size:]), size * 2
    rest = width - size
    return best(values[:-rest], values[rest:]) if rest else values


def smallest_in_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    return _sliding(np.minimum, hashes, width) if len(hashes) >= width else np.zeros(0, np.uint64)


def anchor_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places whose hash is the smallest in some window of ``width`` hashes; all of them where they tie."""
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    smallest = np.pad(smallest_in_windows(hashes, width), width - 1)
    return np.flatnonzero(_sliding(np.maximum, smallest, width) == hashes)


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), TEXTS_PER_BATCH):
            yield batch.slice(at, TEXTS_PER_BATCH)


def pack(batch: pa.RecordBatch, owner: np.ndarray, place: np.ndarray, hashes: np.ndarray, key: np.ndarray,
         bucket_bits: int) -> pa.RecordBatch:
    """One row for each bucket that the items fall into by their ``key``; ``owner`` is the row of ``batch``.

    Of items with equal hashes only the first two (by document, then place) go there: the second shows that the first
    is repeated. All of them go to a bucket below zero, where they meet each other, but few items of other batches.
    """
    ids, tags = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("doc_id", "tag"))
    rank = np.argsort(np.lexsort((tags, ids)))
    order = np.lexsort((place, rank[owner], hashes))
    same = hashes[order][1:] == hashes[order][:-1]
    first = np.insert(~same, 0, True)
    firsts = order[first | np.insert(first[:-1], 0, False)]
    repeated = order[np.append(same, False) | np.insert(same, 0, False)]
    # keys are minima, so most are small: mixed again, they fill all buckets evenly
    mixed = (key[firsts] * np.uint64(BASE)) >> np.uint64(64 - bucket_bits) if bucket_bits else np.zeros(len(firsts))
    item = np.concatenate([firsts, repeated])
    bucket = np.concatenate([mixed.astype(np.int32), np.full(len(repeated), -1 - int(tags[0]) % (1 << bucket_bits), np.int32)])
    order = np.lexsort((owner[item], bucket))
    item, bucket = item[order], bucket[order]
    next_bucket = np.insert(bucket[1:] != bucket[:-1], 0, True)
    named = next_bucket | np.insert(owner[item][1:] != owner[item][:-1], 0, True)
    cuts, name = np.flatnonzero(next_bucket), np.cumsum(named) - 1
    sizes = np.diff(np.append(cuts, len(item)))
    own_name = name - np.repeat(name[cuts], sizes)

    def packed(values: np.ndarray, starts: np.ndarray, kind: type) -> pa.Array:
        values, ends = values.astype(kind), [*starts[1:].tolist(), len(values)]
        return pa.array([values[a:b].tobytes() for a, b in zip(starts.tolist(), ends)], pa.binary())

    names = owner[item][named]
    return pa.record_batch({"bucket": pa.array(bucket[cuts]), "doc_ids": packed(ids[names], name[cuts], np.int64),
                            "tags": packed(tags[names], name[cuts], np.int64), "owner": packed(own_name, cuts, np.uint16),
                            "place": packed(place[item], cuts, np.uint32), "hash": packed(hashes[item], cuts, np.uint64)})


def unpack(bucket: pa.Table) -> tuple[np.ndarray, ...]:
    """``doc_ids, tags`` and, for each item, its owner (a place in these), place and hash."""
    column = lambda name, kind: [np.frombuffer(b, kind) for b in bucket.column(name).to_pylist()]
    doc_ids, owner = column("doc_ids", np.int64), column("owner", np.uint16)
    base = np.cumsum([0, *map(len, doc_ids)])
    return (np.concatenate(doc_ids), np.concatenate(column("tags", np.int64)),
            np.concatenate([o + b for o, b in zip(owner, base)]), np.concatenate(column("place", np.uint32)),
            np.concatenate(column("hash", np.uint64)))


def by_owner(owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings the items of each owner together, the owners, and where their items begin and end."""
    order = np.argsort(owner, kind="stable")
    owners, cuts = np.unique(owner[order], return_index=True)
    return order, owners, np.append(cuts, len(order))


def bucket_bits(items: float) -> int:
    return min(30, max(0, int(np.ceil(np.log2(max(items, 1) / ITEMS_PER_BUCKET)))))


def repeated_anchors(rows: DataFrame, symbols: Callable[[str], np.ndarray], length: int, run: int,
                     copies: bool = True) -> DataFrame:
    """``doc_id, tag, anchors``: where each text of ``rows`` (doc_id, tag, text) has anchors that occur twice.

    ``symbols`` turns a text into 64-bit hashes of its symbols; ``anchors`` lists places, some of them twice.
    Buckets give a row for each place; rows for each text would grow with the number of buckets too.
    Without ``copies``, the document with the smallest id stands for all that have its text.
    """
    bits = bucket_bits(rows.agg(F.sum(F.length("text").cast("double"))).first()[0] or 0) - 5

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            if not copies:
                first = batch.to_pandas()[["doc_id", "tag"]].sort_values("doc_id").drop_duplicates("tag").index
                batch = batch.take(pa.array(np.sort(first)))
            places, hashes = [], []
            for text in batch.column("text"):
                runs = run_hashes(symbols(text.as_py()), run)
                places.append(anchor_places(runs, length - run + 1))
                hashes.append(runs[places[-1]])
            owner = np.repeat(np.arange(len(places)), [len(p) for p in places])
            if len(owner):
                hashes = np.concatenate(hashes)
                yield pack(batch, owner, np.concatenate(places), hashes, hashes, max(0, bits))

    def repeated(bucket: pa.Table) -> pa.Table:
        doc_ids, tags, owner, place, hashes = unpack(bucket)
        if copies:
            order = np.argsort(hashes)
        else:
            text = tags[owner].astype(np.uint64) * np.uint64(BASE) + place  # a place in a text, whoever holds it
            order = np.lexsort((doc_ids[owner], text, hashes))
            order = order[np.insert((hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1]), 0, True)]
        same = hashes[order][1:] == hashes[order][:-1]
        hit = order[np.append(same, False) | np.insert(same, 0, False)]
        return pa.table({"doc_id": doc_ids[owner[hit]], "tag": tags[owner[hit]], "anchor": place[hit].astype(np.int32)})

    found = rows.mapInArrow(emit, PACKED).groupBy("bucket").applyInArrow(repeated, "doc_id bigint, tag bigint, anchor int")
    return stored(found.groupBy("doc_id", "tag").agg(F.collect_list("anchor").alias("anchors")))


def with_marks(rows: DataFrame, marks: DataFrame, how: str, shuffled: bool = False) -> DataFrame:
    """``rows`` joined with ``marks`` (stored, one row per document) by document.

    Marks of up to ``BROADCAST_BYTES`` are broadcast, so that the texts stay where they are; larger ones are shuffled.
    With ``shuffled`` they always are, and the job needs the same share of disk at every size.
    """
    named = marks.withColumnsRenamed({"doc_id": "__id", "tag": "__tag"})
    if shuffled:
        named = named.hint("merge")
    else:
        column = F.col(marks.columns[-1])
        item = 8 if "struct" in dict(marks.dtypes)[marks.columns[-1]] else 4
        if (marks.agg(F.sum(F.size(column) * item + 32)).first()[0] or 0) <= BROADCAST_BYTES:
            named = F.broadcast(named)
    return rows.join(named, (rows["doc_id"] == named["__id"]) & (rows["tag"] == named["__tag"]),
                     how).drop("__id", "__tag")


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id, tag, text``: null ids count as -1; the tag is a hash of the text."""
    return docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("doc_id"),
                       F.xxhash64("text").alias("tag"), "text")
