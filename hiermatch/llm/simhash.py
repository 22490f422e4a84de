"""Near duplicates by SimHash and meet-in-the-middle ball hashing.

Two fingerprints within ``max_distance`` bits have a common point halfway between them. Every
fingerprint therefore emits all variants within half the distance; fingerprints that meet on a
variant are candidates, and their distance is checked. For an odd distance such as 3 one side has to
go one bit further than the other. An odd number of flips changes the parity of the bit count, so only
fingerprints of even parity take the further step; and of three bits two lie in the same half of the
fingerprint, so it suffices to flip pairs within a half. That makes 65 variants for one parity and 1057
for the other, and no pair is missed.

Variants travel packed, many to a row, into buckets of bounded size. Where many fingerprints meet on
one variant they are linked in a star, not in pairs: all that came at most half the distance lie within
the distance of each other, so the star joins exactly what the pairs would.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiermatch.llm.components import connected_components
from hiermatch.llm.tables import stored, texts

BITS = 64
SEED = 42
VARIANTS_PER_BUCKET = 500_000
FINGERPRINTS_PER_BATCH = 500
SPREAD = np.uint64(0x9E3779B97F4A7C15)  # odd: multiplying by it permutes the 64-bit numbers


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the word shingles, repeats included: a bit is set where over half the hashes set it."""
    words = text.encode().lower().split()  # on bytes: lowers A-Z and splits at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-shingle_words].tolist()]
    hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED)
              for a, b in zip(starts, (ends[shingle_words - 1:] - 1).tolist())]
    n = len(hashes)
    rows = np.zeros((-(-n // 255) * 255, 8), np.uint8)
    rows[:n] = np.array(hashes, ">u8").view(np.uint8).reshape(n, 8)
    # sums of up to 255 bits fit a byte, which adds them many at a time
    counts = np.unpackbits(rows, axis=1).reshape(-1, 255, BITS).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text_sha256, bits``: the fingerprint of each whole text as a signed 64-bit number."""
    rows = texts(docs, id_col, text_col).select("doc_id", F.sha2("text", 256).alias("text_sha256"), "text")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text_sha256": batch.column("text_sha256"),
                                   "bits": pa.array(bits.view(np.int64))})

    return rows.mapInArrow(hashed, f"doc_id {dict(rows.dtypes)['doc_id']}, text_sha256 string, bits bigint")


def ball_masks(max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of up to half the distance, and the further ones that an odd distance needs on one side."""
    near = [0] + [sum(1 << b for b in c) for k in range(1, max_distance // 2 + 1)
                  for c in combinations(range(BITS), k)]
    far = []
    if max_distance % 2:
        step = max_distance // 2 + 1
        far = [sum(1 << b for b in c) for half in (range(BITS // 2), range(BITS // 2, BITS))
               for c in combinations(half, step)]
    return np.array(near, np.uint64), np.array(far, np.uint64)


def _packed_variants(max_distance: int, bucket_bits: int):
    """Task code: fingerprints in, one row of packed variants for each bucket out."""
    near, far = ball_masks(max_distance)
    masks = np.concatenate([near, far])
    shift = np.uint64(BITS - bucket_bits)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column("bits").to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(every), FINGERPRINTS_PER_BATCH):
                own = every[at:at + FINGERPRINTS_PER_BATCH]
                even = own[np.bitwise_count(own) % 2 == 0]
                variants = np.concatenate([(own[:, None] ^ near).ravel(), (even[:, None] ^ far).ravel()])
                which = np.concatenate([np.tile(np.arange(len(near), dtype=np.uint16), len(own)),
                                        np.tile(np.arange(len(near), len(masks), dtype=np.uint16), len(even))])
                bucket = ((variants * SPREAD) >> shift).astype(np.int32) if bucket_bits else np.zeros(len(variants), np.int32)
                order = np.argsort(bucket, kind="stable")
                bucket, variants, which = bucket[order], variants[order], which[order]
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
                ends = np.append(cuts[1:], len(bucket))
                yield pa.record_batch({
                    "bucket": pa.array(bucket[cuts]),
                    "variants": pa.array([variants[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                    "masks": pa.array([which[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())})

    return emit


def _meetings(max_distance: int):
    """Task code: one bucket of variants in, links between fingerprints that meet on one out."""
    near, far = ball_masks(max_distance)
    masks = np.concatenate([near, far])

    def link(bucket: pa.Table) -> pa.Table:
        variants = np.frombuffer(b"".join(bucket.column("variants").to_pylist()), np.uint64)
        which = np.frombuffer(b"".join(bucket.column("masks").to_pylist()), np.uint16)
        order = np.argsort(variants)
        variants, which = variants[order], which[order]
        same = variants[1:] == variants[:-1]
        met = np.append(same, False) | np.insert(same, 0, False)
        variants, which = variants[met], which[met]
        owners = variants ^ masks[which]
        # within a variant, the fingerprints that came no more than half the distance stand first
        order = np.lexsort((owners, which >= len(near), variants))
        variants, which, owners = variants[order], which[order], owners[order]
        starts = np.flatnonzero(np.diff(variants, prepend=~variants[:1]))
        hub_at = np.repeat(starts, np.diff(np.append(starts, len(variants))))
        hubs = owners[hub_at]
        links = (hubs != owners) & (which[hub_at] < len(near))
        a, b = owners[links], hubs[links]
        close = np.bitwise_count(a ^ b) <= max_distance
        a, b = forest(a[close], b[close])
        return pa.table({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})

    return link


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as ``a``-``b`` do, one for each node but the first of its component."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        before = root.copy()
        low = np.minimum(root[x], root[y])
        np.minimum.at(root, root[x], low)
        np.minimum.at(root, root[y], low)
        while (root[root] != root).any():
            root = root[root]
        if (root == before).all():
            break
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def near_links(bits: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (``bits``) within ``max_distance`` of each other."""
    near, far = ball_masks(max_distance)
    variants = bits.count() * (len(near) + len(far) // 2)
    bucket_bits = min(30, max(0, int(np.ceil(np.log2(max(variants, 1) / VARIANTS_PER_BUCKET)))))
    return (bits.mapInArrow(_packed_variants(max_distance, bucket_bits), "bucket int, variants binary, masks binary")
            .groupBy("bucket").applyInArrow(_meetings(max_distance), "a bigint, b bigint").distinct())


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, text_sha256, fingerprint, component_id, root``.

    ``component_id`` is the smallest id among all documents that can be reached over links of at most
    ``max_distance`` (0 to 4) bits. Where ids are null or given twice, groups can share it; ``root``, one of
    the group's fingerprints as a signed number, is its own. Texts with fewer words than a shingle are one
    shingle; texts without words, null ones included, have fingerprint zero and are linked like any other.
    Repeated rows give repeated rows. An empty table gives no rows.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance is 0 to 4")
    marked = stored(fingerprints(docs, shingle_words, id_col, text_col))
    classes = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    reached = connected_components(near_links(classes.select("bits"), max_distance))
    rooted = classes.join(reached.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    final = rooted.join(named, "root").select("bits", "component_id", "root")
    return marked.join(final, "bits").select(
        "doc_id", "text_sha256", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", "root")
