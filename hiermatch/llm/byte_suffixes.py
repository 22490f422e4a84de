"""Repeated byte strings, by comparing hashes of the windows around sampled places.

Content chooses the samples (see ``anchors``): equal strings of the full length hold a sample at the same
distance from their start. That leaves a few samples per hundred bytes, of which only those that occur
twice go on. Equal surroundings of samples are counted once, before they are shuffled. Then, for one
distance to the sample at a time, the windows that start there are hashed to 64 bits and the hashes sorted;
equal neighbours are repeats. All surroundings of one sampled run of bytes are compared in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiermatch.llm.anchors import BASE, INVERSE, keyed, repeated_anchors, with_marks
from hiermatch.llm.tables import stored, texts

RUN = 32
CONTEXTS_PER_BUCKET = 30_000
LETTERS = np.array([xxhash.xxh3_64_intdigest(bytes([b])) for b in range(256)], np.uint64)


def byte_hashes(text: str) -> np.ndarray:
    return LETTERS[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]


def _surroundings(length: int, with_text: bool):
    """Task code: every repeated sample with the bytes that windows over it can hold, or with its coordinates."""
    before = length - RUN

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                part, out = batch.slice(at, 100), []
                for doc_id, tag, text, anchors in zip(*(part.column(c).to_pylist() for c in ("doc_id", "tag", "text", "anchors"))):
                    data = text.encode("utf-8", "surrogatepass")
                    for p in sorted(set(anchors)):
                        left = min(p, before)
                        around = data[p - left:p + length]
                        name = xxhash.xxh3_128_digest(around, left)
                        out.append((name, xxhash.xxh3_64_intdigest(data[p:p + RUN]) >> 34, left, around) if with_text
                                   else (name, doc_id, tag, p))
                if out:
                    names, kinds = (("name", "run", "before", "around"), (pa.binary(), pa.int32(), pa.int32(), pa.binary())) if with_text else (
                        ("name", "doc_id", "tag", "place"), (pa.binary(), pa.int64(), pa.int64(), pa.int32()))
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=list(names))

    return emit


def _repeated(length: int):
    """Task code: which bytes around each sample lie in strings of ``length`` that occur twice."""
    def compare(bucket: pa.Table) -> pa.Table:
        around, left = bucket.column("around").to_pylist(), bucket.column("before").to_numpy().astype(np.int64)
        times = bucket.column("times").to_numpy()
        size = np.array([len(a) for a in around])
        starts = np.cumsum(size) - size
        data = np.frombuffer(b"".join(around), np.uint8)
        low, high = np.full(len(size), length, np.int64), np.full(len(size), -1, np.int64)
        state, base, inverse = None, np.uint64(BASE), np.uint64(INVERSE)
        top = np.uint64(pow(BASE, length - 1, 1 << 64))
        hashes = np.zeros(len(size), np.uint64)
        begun = np.zeros(len(size), bool)
        for back in range(length - RUN + 1):  # distance of the window's start before the sample
            fits = (left >= back) & (size - left + back >= length)
            at = starts + left - back
            moved = fits & begun
            hashes[moved] = (hashes[moved] - LETTERS[data[at[moved] + length]]) * inverse + LETTERS[data[at[moved]]] * top
            for k in np.array_split(np.flatnonzero(fits & ~begun), 1 + int((fits & ~begun).sum()) // 5_000):
                value = np.zeros(len(k), np.uint64)
                for j in range(length):
                    value = value * base + LETTERS[data[at[k] + j]]
                hashes[k] = value
            begun |= fits
            own = np.flatnonzero(fits)
            order = own[np.argsort(hashes[own])]
            same = hashes[order][1:] == hashes[order][:-1]
            hit = np.concatenate([order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order,
                                  own[times[own] > 1]])
            low[hit] = np.minimum(low[hit], back)
            high[hit] = back
        found = np.flatnonzero(high >= 0)
        # windows over one sample overlap, so what they cover is one stretch
        return pa.table({"name": bucket.column("name").take(pa.array(found)), "start": pa.array((-high[found]).astype(np.int32)),
                         "stop": pa.array((length - low[found]).astype(np.int32))})

    return compare


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    A byte goes if a string of ``length`` bytes that covers it starts anywhere else too, in the same document
    or another; all its copies go. ``kept`` holds the other bytes. Repeated rows are copies of each other;
    null ids count as -1, null texts as empty. An empty table gives no rows.
    """
    rows = keyed(texts(docs))
    marked = with_marks(rows, repeated_anchors(rows, byte_hashes, length, RUN), "inner").select("doc_id", "tag", "text", "anchors")
    contexts = (marked.mapInArrow(_surroundings(length, True), "name binary, run int, before int, around binary")
                .groupBy("name", "run", "before", "around").agg(F.count("*").alias("times")))
    places = marked.mapInArrow(_surroundings(length, False), "name binary, doc_id bigint, tag bigint, place int")
    buckets = max(1, marked.count() * 20 // CONTEXTS_PER_BUCKET)
    repeated = contexts.withColumn("bucket", F.pmod("run", F.lit(buckets))).groupBy("bucket").applyInArrow(
        _repeated(length), "name binary, start int, stop int")
    spans = stored(places.join(repeated, "name").groupBy("doc_id", "tag").agg(F.collect_set(
        F.struct((F.col("place") + F.col("start")).alias("start"), (F.col("place") + F.col("stop")).alias("stop"))).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
                gone = np.zeros(len(data) + 1, bool)
                for span in spans or []:
                    gone[span["start"]:span["stop"]] = True
                gone = gone[:-1]
                runs = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((doc_id, len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(),) * 4 + (pa.binary(),))],
                                  names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_marks(rows, spans, "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
