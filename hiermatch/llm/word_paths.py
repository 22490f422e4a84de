"""Repeated passages of words, as paths of a de Bruijn graph.

Every run of ``length`` words is an edge between the runs of one word less that it begins and ends with.
Edges that occur once cannot be part of a repeated passage; anchors rule most of them out before anything
is shuffled. The rest meet in buckets by the anchor they cover, which neighbouring edges share, and each learns
the coordinates of an earlier occurrence. Edges that follow each other, and whose earlier occurrences follow each
other too, form one path: first within a bucket, then along the whole document. So a passage is one span with one
source, however long it is. Exact copies of a text are known by its hash and take no part in this.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiermatch.llm.anchors import (PACKED, bucket_bits, by_owner, keyed, pack, repeated_anchors, run_hashes,
                                   small_batches, smallest_in_windows, unpack, with_marks)
from hiermatch.llm.tables import stored, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUN = 8
#: Edges in a row with earlier occurrences in a row: where both begin (in words), how many, and in which document.
PIECE = np.dtype([("place", "<u4"), ("source_place", "<u4"), ("edges", "<u4"), ("source", "<i8")])
_HASHES: dict[bytes, int] = {}


def word_hashes(text: str) -> np.ndarray:
    if len(_HASHES) > 500_000:
        _HASHES.clear()
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    for word in set(words):
        if word not in _HASHES:
            _HASHES[word] = xxhash.xxh3_64_intdigest(word)
    return np.array([_HASHES[w] for w in words], np.uint64)


def _edges(length: int, bits: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            places, hashes, keys = [], [], []
            for text, anchors in zip(batch.column("text"), batch.column("anchors").to_pylist()):
                words = word_hashes(text.as_py())
                runs = run_hashes(words, length)
                marks = np.zeros(len(runs) + length + 1, np.int64)
                marks[np.array(anchors) + 1] = 1
                seen = np.cumsum(marks)
                last = np.arange(len(runs)) + length - RUN + 1
                places.append(np.flatnonzero(seen[last] > seen[:len(runs)]))
                hashes.append(runs[places[-1]])
                keys.append(smallest_in_windows(run_hashes(words, RUN), length - RUN + 1)[places[-1]])
            owner = np.repeat(np.arange(len(places)), [len(p) for p in places])
            if len(owner):
                yield pack(batch, owner, np.concatenate(places), np.concatenate(hashes), np.concatenate(keys), bits)

    return emit


def _sources(bucket: pa.Table) -> pa.Table:
    """For the edges that have occurred before: their places and those of the first occurrence in this bucket."""
    doc_ids, tags, owner, place, hashes = unpack(bucket)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    hit = order[np.append(same, False) | np.insert(same, 0, False)]
    hit = hit[np.lexsort((place[hit], tags[owner[hit]], doc_ids[owner[hit]], hashes[hit]))]
    starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(hit)), bool), hashes[hit][1:] != hashes[hit][:-1]]))
    first = hit[np.repeat(starts, np.diff(np.append(starts, len(hit))))]
    later = (doc_ids[owner[first]] != doc_ids[owner[hit]]) | (tags[owner[first]] != tags[owner[hit]]) | (place[first] != place[hit])
    hit, first = hit[later], first[later]
    order = np.lexsort((place[hit], owner[hit]))
    hit, first = hit[order], first[order]
    own, at, source, source_at = owner[hit], place[hit].astype(np.int64), owner[first], place[first].astype(np.int64)
    starts = _breaks(own, at, source, source_at)
    pieces = np.zeros(len(starts), PIECE)
    pieces["place"], pieces["source_place"], pieces["source"] = at[starts], source_at[starts], doc_ids[source[starts]]
    pieces["edges"] = np.diff(np.append(starts, len(hit)))
    _, owners, cuts = by_owner(own[starts])
    return pa.table({"doc_id": doc_ids[owners], "tag": tags[owners], "edges": pa.array(
        [pieces[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})


def _breaks(owner: np.ndarray, place: np.ndarray, source: np.ndarray, source_place: np.ndarray) -> np.ndarray:
    """Where a path begins: the edge doesn't follow the one before it, here or at the source."""
    new = np.ones(len(place), bool)
    new[1:] = (np.diff(owner) != 0) | (np.diff(place) != 1) | (np.diff(source) != 0) | (np.diff(source_place) != 1)
    return np.flatnonzero(new)


def compact(pieces: list[bytes], length: int) -> np.ndarray:
    """Paths ``start, stop, source, source_start`` (in words) of one document; each edge counts with its first source."""
    p = np.frombuffer(b"".join(pieces), PIECE)
    edges = p["edges"].astype(np.int64)
    step = np.arange(edges.sum()) - np.repeat(np.cumsum(edges) - edges, edges)
    place, source_place = (np.repeat(p[c].astype(np.int64), edges) + step for c in ("place", "source_place"))
    source = np.repeat(p["source"], edges)
    order = np.lexsort((source_place, source, place))
    order = order[np.diff(place[order], prepend=-1) != 0]
    place, source, source_place = place[order], source[order], source_place[order]
    starts = _breaks(np.zeros(len(place)), place, source, source_place)
    ends = np.append(starts[1:], len(place))[:len(starts)] - 1
    return np.stack([place[starts], place[ends] + length, source[starts], source_place[starts]], axis=1)


def later_copies(rows: DataFrame) -> DataFrame:
    """``doc_id, tag, copy_of``: documents whose whole text a document with a smaller id (``copy_of``) has too."""
    # two hashes of 64 bits tell texts apart, also among billions
    ids = rows.select("doc_id", "tag", F.xxhash64(F.lit(1), "text").alias("check")).distinct()
    first = ids.groupBy("tag", "check").agg(F.min("doc_id").alias("copy_of"), F.max("doc_id").alias("last"))
    return ids.join(first.where("last > copy_of"), ["tag", "check"]).where("doc_id > copy_of").select("doc_id", "tag", "copy_of")


def without_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, paths, kept``.

    A word goes if a window of ``length`` words that covers it has occurred before: in a document with a
    smaller id, or earlier in the same one. ``paths`` lists the repeated passages, each with an earlier occurrence;
    ``kept`` holds the other words, with a space between. Rows that agree in id and text are one document;
    null ids count as -1, null texts as empty. An empty table gives no rows.
    """
    rows = keyed(texts(docs))
    anchors = repeated_anchors(rows, word_hashes, length, RUN, copies=False)
    marked = 4 * (anchors.agg(F.sum(F.size("anchors"))).first()[0] or 0)  # a few edges cover each anchor
    edges = with_marks(rows, anchors, "inner", shuffled=True).select("doc_id", "tag", "text", "anchors").mapInArrow(
        _edges(length, bucket_bits(marked)), PACKED)
    pieces = edges.groupBy("bucket").applyInArrow(_sources, "doc_id bigint, tag bigint, edges binary")
    sources = stored(pieces.unionByName(later_copies(rows), allowMissingColumns=True).groupBy("doc_id", "tag").agg(
        F.min("copy_of").alias("copy_of"), F.collect_list("edges").alias("edges")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, copy_of, edges in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "copy_of", "edges"))):
                words = WORD.findall(text)
                if copy_of is None:
                    paths = compact(edges or [], length)
                else:
                    paths = np.array([[0, len(words), copy_of, 0]] if len(words) >= length else [], np.int64)
                gone = np.zeros(len(words), bool)
                for start, stop, *_ in paths.tolist():
                    gone[start:stop] = True
                out.append((doc_id, len(words), int(gone.sum()), paths.tolist(),
                            " ".join([w for w, g in zip(words, gone.tolist()) if not g])))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.string())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                  names=["doc_id", "n_words", "n_removed", "paths", "kept"])

    return with_marks(rows, sources, "left", shuffled=True).select("doc_id", "text", "copy_of", "edges").mapInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, paths array<array<bigint>>, kept string")
