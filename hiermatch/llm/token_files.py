"""Token ids as flat binary files that training jobs map into memory.

Documents are dealt out by range of their id and sorted, so shard k holds the ids before those of
shard k + 1. A shard is three files: ``.ids`` (unsigned little-endian integers, 16 bits if the vocabulary
fits, else 32), ``.offsets`` (unsigned 64-bit, one more than documents, relative to the shard) and
``.docs`` (signed 64-bit document ids). The number of tokens before each shard is the prefix sum of the
shard sizes; it stands in the shard table, of which there is one row per partition.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from urllib.parse import urlparse
from urllib.request import url2pathname

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hiermatch.llm.tables import stored, texts

CACHED_WORDS = 800_000
SHARDS = "shard int, path string, n_docs bigint, n_tokens bigint, width int"


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """A tokenizer that drops white space and lowers case, asked once for each distinct word.

    No token of such a tokenizer crosses white space, so a text's ids are those of its words in a row. Words
    reach it as they are: it composes characters before it lowers case, and J with a caron has no composed form.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # names of special tokens inside a text are plain text
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.known: dict[bytes, bytes] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian integers of ``width`` bytes."""
        split = [t.encode().split() for t in texts]  # on bytes: ASCII white space only
        fresh = list(set().union(*split).difference(self.known))
        if len(self.known) + len(fresh) > CACHED_WORDS:
            self.known, fresh = {}, list(set().union(*split))
        kind = f"<u{self.width}"
        for at in range(0, len(fresh), 50_000):
            part = fresh[at:at + 50_000]
            coded = self.tokenizer.encode_batch_fast([w.decode() for w in part], add_special_tokens=False)
            ids = [c.ids for c in coded]
            cuts = (np.cumsum([0, *map(len, ids)]) * self.width).tolist()
            joined = np.fromiter(chain.from_iterable(ids), kind).tobytes()  # one array for all words, not one for each
            self.known.update((w, joined[a:b]) for w, a, b in zip(part, cuts, cuts[1:]))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    if hash(definition) not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark deals the work out
        _ENCODERS.clear()
        _ENCODERS[hash(definition)] = WordEncoder(definition)
    return _ENCODERS[hash(definition)]


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_id`` and write shards to the shared ``folder`` (a path or URI).

    Returns the shard table ``shard, path, n_docs, n_tokens, width, first_token``. Each attempt of a task
    writes files of its own name; only those of the attempt that Spark accepts enter the table. Null texts
    count as empty and hold the end id alone; rows with one id follow each other in order of their texts.
    Null ids come last and are written as -1.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)
    order = [F.col("doc_id").asc_nulls_last(), F.col("text")]
    rows = texts(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("bigint"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = _encoder(shipped.value), TaskContext.get().partitionId()
        store, base = _store(folder)
        store.create_dir(base, recursive=True)
        name = f"shard-{shard:06d}-{uuid.uuid4().hex}"
        kind, total, sizes, ids = f"<u{encoder.width}", 0, [np.zeros(1, np.int64)], []
        end = np.array([end_id], kind).tobytes()
        with store.open_output_stream(f"{base}/{name}.ids") as out:
            for batch in batches:
                for at in range(0, len(batch), 1_000):
                    part = batch.slice(at, 1_000)
                    coded = encoder.ids(part.column("text").to_pylist())
                    out.write(b"".join([x + end for x in coded]))
                    sizes.append(np.array([len(x) // encoder.width + 1 for x in coded], np.int64))
                    ids.append(part.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False))
        offsets = np.cumsum(np.concatenate(sizes))
        with store.open_output_stream(f"{base}/{name}.offsets") as out:
            out.write(offsets.astype("<u8").tobytes())
        with store.open_output_stream(f"{base}/{name}.docs") as out:
            out.write(np.concatenate(ids).astype("<i8").tobytes() if ids else b"")
        yield pa.record_batch({"shard": pa.array([shard], pa.int32()), "path": [f"{folder}/{name}"],
                               "n_docs": pa.array([len(offsets) - 1]), "n_tokens": pa.array([int(offsets[-1])]),
                               "width": pa.array([encoder.width], pa.int32())})

    shards = stored(rows.repartitionByRange(*order[:1], F.xxhash64("text")).sortWithinPartitions(*order)
                    .select("doc_id", "text").mapInArrow(write, SHARDS)).orderBy("shard").collect()
    first, table = 0, []
    for s in shards:
        table.append((*s, first))
        first += s.n_tokens
    return docs.sparkSession.createDataFrame(table, SHARDS + ", first_token bigint")


def open_shard(path: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, offsets and document ids of a shard, mapped into memory where the folder is mounted."""
    def array(suffix: str, kind: str) -> np.ndarray:
        address = urlparse(path + suffix)
        if address.scheme in ("", "file"):
            local = url2pathname(address.path)
            return np.memmap(local, kind, "r") if os.path.getsize(local) else np.zeros(0, kind)
        store, name = _store(path + suffix)
        with store.open_input_file(name) as f:
            return np.frombuffer(f.read(), kind)

    return array(".ids", f"<u{width}"), array(".offsets", "<u8"), array(".docs", "<i8")


def read_token_files(shards: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the shards, one task for each shard.

    ``start`` is the number of tokens of all documents before it, in all shards; the checksum is that of
    the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                ids, offsets, docs = open_shard(shard["path"], shard["width"])
                starts = offsets.astype(np.int64)
                for at in range(0, len(docs), 10_000):
                    own = starts[at:at + 10_001]
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(own, own[1:])]
                    yield pa.record_batch({"doc_id": pa.array(docs[at:at + 10_000]), "start": pa.array(own[:-1] + shard["first_token"]),
                                           "n_tokens": pa.array(np.diff(own)), "ids_crc32": pa.array(sums, pa.int64())})

    dealt = shards.where("n_docs > 0").repartition(F.col("shard"))
    return dealt.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
