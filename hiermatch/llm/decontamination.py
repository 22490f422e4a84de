"""Benchmark passages inside documents, found with DataFrame functions only.

An item of n words is compared with windows of n words. A window can only reach the required
similarity if it shares a shingle with the item, so windows are cut where document and benchmark share
one. Each window and each item gets a SimHash over its word shingles; fingerprints are split into
blocks, and of two fingerprints within the maximum distance at least one block differs by no more than
distance / blocks bits. Items are therefore listed under all such variants of their blocks, and an
equi-join finds every item within the distance. The exact similarity of the shingle multisets decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiermatch.llm.tables import stored, texts

BLOCK_BITS = (13, 13, 13, 13, 12)
LANES = 0x0000000100000001  # two counters of 32 bits in a 64-bit number
BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` (already stored) for a broadcast if it has at most ``most`` short rows; else it is shuffled."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def text_tag(text_col: str = "text") -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def with_shingles(df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` by ``shingles``: a hash of every run of ``shingle_words`` lower-case words."""
    words = F.array_remove(F.split(F.lower("text"), r"[\s\p{Punct}]+"), "")
    hashed = df.withColumn("word_hashes", F.transform(words, lambda w: F.xxhash64(w)))
    last = F.size("word_hashes") - shingle_words
    shingles = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        *[F.get("word_hashes", i + k) for k in range(shingle_words)]))
    return hashed.withColumn("shingles", F.when(last >= 0, shingles).otherwise(F.array().cast("array<bigint>"))).drop(
        "word_hashes", "text")


def simhash(df: DataFrame, key: list[str]) -> DataFrame:
    """``key, bits``: SimHash over the array ``shingles``, repeats included.

    The 64 bit counts are summed two to a number, in 32 sums.
    """
    one = df.select(*key, F.explode_outer("shingles").alias("h"))
    sums = one.groupBy(*key).agg(F.count("*").alias("n_hashes"), *[
        F.sum(F.shiftrightunsigned("h", k).bitwiseAND(F.lit(LANES))).alias(f"s{k}") for k in range(32)])
    bits = F.lit(0).cast("bigint")
    for k in range(32):
        for lane in range(2):
            count = F.shiftrightunsigned(f"s{k}", 32 * lane).bitwiseAND(F.lit(0xFFFFFFFF))
            bits = bits.bitwiseOR(F.when(count * 2 > F.col("n_hashes"), F.lit(_signed(1 << (32 * lane + k)))).otherwise(F.lit(0).cast("bigint")))
    return sums.select(*key, bits.alias("bits"))


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def block_keys(df: DataFrame, max_bits: int = 0) -> DataFrame:
    """One row for each block of ``bits`` and each variant of it within ``max_bits``: columns ``block``, ``value``."""
    def variants(number: int, value: Column) -> Column:
        masks = [m for m in range(1 << BLOCK_BITS[number]) if m.bit_count() <= max_bits]
        return F.transform(F.lit(masks), lambda m: F.struct(
            F.lit(number).alias("block"), value.bitwiseXOR(m).alias("value")))

    blocks, at = [], 0
    for number, width in enumerate(BLOCK_BITS):
        blocks.append(variants(number, F.shiftrightunsigned("bits", at).bitwiseAND(F.lit((1 << width) - 1)).cast("int")))
        at += width
    return df.withColumn("key", F.explode(F.concat(*blocks))).select("*", "key.block", "key.value").drop("key")


def contained_items(docs: DataFrame, items: DataFrame, shingle_words: int = 5, similarity: float = 0.8,
                    max_distance: int = 19, id_col: str = "doc_id", item_id_col: str = "item_id") -> DataFrame:
    """``doc_id, text_tag, item_id, word_start, similarity`` for every item that a document contains.

    Similarity is that of the shingle multisets (common over all, repeats counted) of the item and the
    best window of its length; a shorter document is one window. Case and punctuation don't count.
    Texts or items with fewer words than a shingle, null ones included, match nothing. An item id given
    to several texts stands for each of them. Empty tables give no rows.
    """
    parts = with_shingles(texts(items.withColumnRenamed(item_id_col, "doc_id")).withColumnRenamed("doc_id", "item_id"),
                          shingle_words)
    parts = stored(parts.where(F.size("shingles") > 0).distinct().withColumn("n", F.size("shingles"))
                   .withColumn("item", F.xxhash64("item_id", "shingles")))
    first = stored(parts.select("n", F.posexplode_outer("shingles").alias("at", "h")).groupBy("n", "h").agg(
        F.collect_set("at").alias("places")).select("h", "n", "places"))

    base = texts(docs, id_col).withColumn("text_tag", text_tag())
    found = with_shingles(base, shingle_words)
    # the size is taken before the explode, which would otherwise copy the whole array to each of its rows
    hits = (found.select("doc_id", "text_tag", F.size("shingles").alias("size"), "shingles")
            .select("doc_id", "text_tag", "size", F.posexplode_outer("shingles").alias("at", "h"))
            .join(broadcast_if_small(first), "h"))
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("place"), F.col("size") - F.col("n")))
    places = (hits.withColumn("place", F.explode("places")).select("doc_id", "text_tag", start.alias("start"), "n")
              .distinct().groupBy("doc_id", "text_tag").agg(F.collect_list(F.struct("start", "n")).alias("windows")))
    places = stored(places).withColumnsRenamed({"doc_id": "__id", "text_tag": "__tag"})

    cut = base.join(broadcast_if_small(places), base["doc_id"].eqNullSafe(places["__id"]) & (
        base["text_tag"] == places["__tag"])).select("doc_id", "text_tag", "text", "windows").dropDuplicates(["doc_id", "text_tag"])
    pieces = F.expr("transform(windows, w -> struct(w.start, w.n, slice(shingles, w.start + 1, w.n) as shingles))")
    windows = (with_shingles(cut, shingle_words).select("doc_id", "text_tag", F.explode_outer(pieces).alias("w"))
               .select("doc_id", "text_tag", "w.*")
               .withColumn("content", F.xxhash64("shingles")))
    windows = stored(windows)

    # equal windows are compared once
    distinct = windows.groupBy("content", "n").agg(F.first("shingles").alias("shingles"))
    ours = block_keys(simhash(distinct, ["content", "n"])).withColumnRenamed("bits", "window_bits")
    theirs = block_keys(simhash(parts, ["item", "n"]), max_distance // len(BLOCK_BITS))
    pairs = (ours.join(theirs, ["n", "block", "value"])
             .where(F.bit_count(F.col("bits").bitwiseXOR(F.col("window_bits"))) <= max_distance)
             .select("content", "n", "item").distinct())

    count = lambda df, key: df.select(*key, F.explode_outer("shingles").alias("h")).groupBy(*key, "h").agg(F.count("*").alias("c"))
    common = (pairs.join(count(distinct, ["content", "n"]), ["content", "n"])
              .join(count(parts, ["item"]).withColumnRenamed("c", "d"), ["item", "h"])
              .groupBy("content", "n", "item").agg(F.sum(F.least("c", "d")).alias("common")))
    sizes = distinct.select("content", "n", F.size("shingles").alias("size"))
    share = F.col("common") / (F.col("size") + F.col("n") - F.col("common"))
    close = common.join(sizes, ["content", "n"]).withColumn("similarity", share).where(F.col("similarity") >= similarity)
    return (windows.join(close, ["content", "n"]).join(parts.select("item", "item_id"), "item")
            .groupBy("doc_id", "text_tag", "item_id")
            .agg(F.max_by("start", F.struct("similarity", -F.col("start"))).alias("word_start"),
                 F.max("similarity").alias("similarity")))


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that contain no benchmark item."""
    leaks = contained_items(docs, items).select(F.col("doc_id").alias("__id"), F.col("text_tag").alias("__tag")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["__id"]) & (text_tag() == leaks["__tag"]), "left_anti")
