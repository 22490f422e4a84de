"""Registered jobs over the corpus tables: functions of a session and a data folder."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiermatch.llm import (byte_bpe, byte_suffixes, chat, decontamination, exact_dedup, secrets, sharding, simhash,
                           token_files, toxicity, whitening, word_paths)
from hiermatch.llm.tables import new_folder, table

BYTE_BPE, WORD_BPE, CHAT_BPE = "byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json", "byte_bpe_50k.json"
END_OF_TEXT = 2


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _joined(spans):
    kinds = F.array(*map(F.lit, secrets.KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per pattern, a digest of the pattern's spans, and all spans."""
    found = secrets.find_secrets(table(spark, data_dir, "documents"))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("bigint")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(_joined(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        _joined("spans").alias("spans"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents; of each group the one with the largest id stays."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"), keep="largest")


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the bytes of 200-byte strings that occur more than once."""
    return byte_suffixes.without_repeats(table(spark, data_dir, "documents"), 200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the words of 20-word passages that have occurred before."""
    return word_paths.without_repeats(table(spark, data_dir, "documents"), 20).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash over three-word shingles differs in at most three bits."""
    return simhash.simhash_groups(table(spark, data_dir, "documents"), shingle_words=3, max_distance=3).select(
        "doc_id", "fingerprint", "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item, the place and the similarity."""
    return decontamination.contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).select(
        "doc_id", "item_id", "word_start", "similarity")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the labels of a held-out fifth."""
    return toxicity.toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")).select(
        "doc_id", "held_out", "score", "predicted")


def training_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report what the files hold."""
    shards = token_files.write_token_files(
        table(spark, data_dir, "documents"), token_files.read_tokenizer(tokenizer_file(WORD_BPE)),
        new_folder(spark, "token-files"), END_OF_TEXT)
    return token_files.read_token_files(shards)


def byte_tokens(docs: DataFrame) -> DataFrame:
    """Encode every text to byte-level BPE, decode it again, and report digests of both."""
    ranks = byte_bpe.read_ranks(tokenizer_file(BYTE_BPE))
    return byte_bpe.encode(docs, ranks, decoded=True).select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE round trip over every document."""
    return byte_tokens(table(spark, data_dir, "documents"))


def chat_digests(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Format all conversations and report what reading the formatted text and its loss mask gives back."""
    formatted = chat.format_chats(conversations, token_files.read_tokenizer(tokenizer_file(CHAT_BPE)))
    digest = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                turns = chat.parse(row["formatted"])
                loss = chat.masked_text(row["formatted"], row["token_starts"], row["token_ends"], row["loss_mask"])
                out.append({"conv_id": row["conv_id"], "n_turns": len(turns), "loss_chars": len(loss),
                            "turns_sha256": digest("".join(f"{role}\n{text}\n" for role, text in turns)),
                            "loss_sha256": digest(loss), "formatted_chars": len(row["formatted"])})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema({
                "conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
                "loss_sha256": pa.string(), "formatted_chars": pa.int64()}))

    return formatted.mapInArrow(read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                      "loss_sha256 string, formatted_chars bigint")


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every usable embedding, one row for each component."""
    found = whitening.whitened_embeddings(table(spark, data_dir, "embeddings"), components=4)
    return found.select("vec_id", "n", F.expr("try_cast(deviation AS bigint)").alias("deviation"), "explained", "identity_error",
                        F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", F.col("at")).alias("explained"), "identity_error")


def rebalanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of equal size in bytes, grown from 12 with the fewest bytes moved."""
    old = sharding.deal_out(table(spark, data_dir, "documents"), new_folder(spark, "shards"), 12)
    found = sharding.reshard(old, new_folder(spark, "moved-shards"), [1] * 16)
    return found.select("document.doc_id", "size", F.crc32(F.coalesce("document.text", F.lit(""))).alias("text_crc32"),
                        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(column.to_pylist() for column in batch.columns))
        runs = [(*node, [r[2] for r in run]) for node, run in groupby(rows, key=lambda r: r[:2])]
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": c, "depth": d, "first": ids[0], "ids": ",".join(map(str, ids))} for c, d, ids in runs],
            schema=pa.schema({"conv_id": pa.int64(), "depth": pa.int64(), "first": pa.int64(), "ids": pa.string()}))


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, state = None, None
    digest = lambda: pa.record_batch({"conv_id": [node[0]], "depth": [node[1]], "ends_sha256": [state.hexdigest()]})
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if node == (row["conv_id"], row["depth"]):
                state.update(b",")
            else:
                done += [digest()] if node else []
                node, state = (row["conv_id"], row["depth"]), hashlib.sha256()
            state.update(row["ids"].encode())
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if node:
        yield digest()


def trie_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """The nodes of a prefix tree, each with a digest of the ids that end there, in ascending order.

    Ids are sorted and joined to texts over all partitions; only those texts, not rows, pass through one task for a
    node, one batch at a time.
    """
    key = ["conv_id", "depth"]
    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = (ends.select(*key, "member").repartitionByRange(parts, *key, "member").sortWithinPartitions(*key, "member")
             .mapInArrow(_id_lists, "conv_id bigint, depth bigint, first bigint, ids string"))
    digests = lists.repartition(*key).sortWithinPartitions(*key, "first").mapInArrow(
        _list_digests, "conv_id bigint, depth bigint, ends_sha256 string")
    return nodes.withColumnRenamed("saved", "saved_tokens").join(digests, key, "left").na.fill(
        {"ends_sha256": hashlib.sha256().hexdigest()})
