"""Exact duplicates by content sort.

Sampled splitters deal the texts out by range, every partition is sorted (spilling to disk), so equal
texts lie next to each other, and one pass compares each text in full with the one before it.

The sort key starts with a short head and the digest of the text, which keeps the sampled splitters
small however long the texts are, and ends with the document id. A text that a large share of all
rows holds is therefore cut into several partitions; the pieces are joined again through one summary
row for each partition's first and last group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiermatch.llm.tables import stored, texts

HEAD_CHARS = 16

_MEMBERS = "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string, piece int"


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare neighbours; one row per document. ``piece`` marks a group that may go on in another partition."""
    piece = TaskContext.get().partitionId()
    last_text = last_digest = None
    ids: list = []
    first = True

    def members(open_end: bool) -> pa.RecordBatch:
        n = len(ids)
        return pa.record_batch({
            "doc_id": pa.array(ids, pa.int64()), "keep_id": pa.array([ids[0]] * n, pa.int64()),
            "group_size": pa.array([n] * n, pa.int64()), "kept": pa.array([True] + [False] * (n - 1)),
            "text_sha256": pa.array([last_digest] * n, pa.string()),
            "piece": pa.array([piece if open_end else None] * n, pa.int32())})

    done: list[pa.RecordBatch] = []
    for batch in batches:
        doc_ids, digests = batch.column("doc_id").to_pylist(), batch.column("digest").to_pylist()
        for doc_id, digest, text in zip(doc_ids, digests, batch.column("text")):
            text = text.as_py()
            if ids and text != last_text:
                done.append(members(first))
                first, ids = False, []
            if not ids:
                last_text, last_digest = text, digest
            ids.append(doc_id)
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()
            done = []
    if ids:
        yield members(True)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     normalise=None) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after ``normalise`` (a function from column to column; none
    by default). Of equal texts the row with the ``keep`` (``smallest`` or ``largest``) id stays; of rows
    that share that id too, one stays. Null and empty texts are equal to each other; null ids come last.
    An empty table gives no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    rows = texts(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("bigint"))
    if normalise is not None:
        rows = rows.withColumn("text", normalise(F.col("text")))
    by_id = F.col("doc_id").asc_nulls_last() if keep == "smallest" else F.col("doc_id").desc_nulls_last()
    key = [F.col("head"), F.col("digest")]
    dealt = (rows.withColumns({"head": F.substring("text", 1, HEAD_CHARS), "digest": F.sha2("text", 256)})
             .repartitionByRange(*key, by_id)
             .sortWithinPartitions(*key, F.col("text"), by_id).select("doc_id", "digest", "text"))
    members = stored(dealt.mapInArrow(_groups, _MEMBERS))
    # at most two groups of each partition can go on elsewhere: a table of two rows per partition
    whole = (members.where("piece is not null and kept").groupBy("text_sha256")
             .agg(F.min("piece").alias("first_piece"), F.min_by("keep_id", "piece").alias("all_keep_id"),
                  F.sum("group_size").alias("all_size")))
    joined = members.join(F.broadcast(whole), "text_sha256", "left")
    cut = F.col("piece").isNotNull()
    return joined.select(
        "doc_id", F.when(cut, F.col("all_keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.when(cut, F.col("all_size")).otherwise(F.col("group_size")).alias("group_size"),
        (F.col("kept") & (~cut | (F.col("piece") == F.col("first_piece")))).alias("kept"), "text_sha256")
