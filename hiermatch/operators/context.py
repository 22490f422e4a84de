"""Context documents of a run and their embeddings.

Documents are plain texts built with ``format_string``-style concatenation from the canonical
hierarchies, mappings, rules, note sections and prior exceptions; ids come from each row's own
key (or a 64-bit hash of a distinct row), so no global numbering window is needed.

The default embedder is feature hashing computed entirely with Spark higher-order functions:
each lower-case token adds +1 or -1 (sign from a second hash) to one of ``dim`` buckets, and the
vector is scaled to unit length. Each step is computed once for a text. Any other model can be plugged in as a Python callable that maps
a batch of texts to vectors; it then runs batch-wise in ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiermatch.functions.columns import once

EMBEDDING_DIM = 32
# Prompt prefixes that tell an embedding model whether a text is a stored passage or a question.
DOCUMENT_PREFIX = "passage: "
QUERY_PREFIX = "query: "
TOKEN_PATTERN = r"[a-z0-9_]+"

DOCUMENT_COLUMNS = ("document_id", "doc_type", "dimension", "content")


def _or_none(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("none"))


def hierarchy_documents(deduped: DataFrame) -> DataFrame:
    """One summary per (side, dimension) and one text per canonical member row."""
    summary = (deduped.groupBy("side", "dimension").agg(F.count(F.lit(1)).alias("n"))
               .select(F.concat(F.col("side"), F.lit("-summary-"), F.col("dimension")).alias("document_id"),
                       F.lit("hierarchy_summary").alias("doc_type"), "dimension",
                       F.concat(F.lit("The "), F.col("dimension"), F.lit(" hierarchy of the "), F.col("side"),
                                F.lit(" system has "), F.col("n").cast("string"), F.lit(" rows.")).alias("content")))
    members = deduped.select(
        F.concat_ws("-", F.col("side"), F.col("dimension"), F.col("sort_order").cast("string")).alias("document_id"),
        F.lit("hierarchy_member").alias("doc_type"), "dimension",
        F.concat(F.col("member_name"), F.when(F.col("leaf_flag"), F.lit(" is a leaf ")).otherwise(F.lit(" is a group ")),
                 F.coalesce(F.concat(F.lit("under "), F.col("parent_name")), F.lit("at the top")), F.lit(" of the "),
                 F.col("side"), F.lit(" "), F.col("dimension"), F.lit(" hierarchy (level "),
                 F.coalesce(F.col("level").cast("string"), F.lit("unknown")), F.lit(").")).alias("content"))
    return summary.unionByName(members)


def mapping_documents(mapping: DataFrame) -> DataFrame:
    return mapping.select(
        F.concat(F.lit("mapping-"), F.col("mapping_id").cast("string")).alias("document_id"),
        F.lit("mapping").alias("doc_type"), F.coalesce(F.col("dimension"), F.lit("all")).alias("dimension"),
        F.concat(F.col("source_member_name"), F.lit(" becomes "), _or_none("target_member_name"), F.lit(" in the target ("),
                 F.coalesce(F.col("dimension"), F.lit("all")), F.lit(" mapping, "), F.col("mapping_status"), F.lit(", by "),
                 F.col("mapping_rule"), F.lit(")."), F.coalesce(F.concat(F.lit(" "), F.col("notes")), F.lit("")))
        .alias("content"))


def rule_documents(rules: DataFrame) -> DataFrame:
    row_hash = F.xxhash64(*[F.col(c) for c in rules.columns])
    return rules.select(
        F.concat(F.lit("rule-"), F.col("rule_id"), F.lit("-"), F.hex(row_hash)).alias("document_id"),
        F.lit("rule").alias("doc_type"), F.coalesce(F.col("dimension"), F.lit("all")).alias("dimension"),
        F.concat_ws(" ", F.concat(F.lit("The rule "), _or_none("rule_name"), F.lit(" runs "), _or_none("check_type"),
                                  F.lit(" on "), F.coalesce(F.col("dimension"), F.lit("all")), F.lit(" data.")),
                    "description", "business_rationale").alias("content"))


def note_documents(sections: DataFrame) -> DataFrame:
    return sections.select(
        F.concat(F.lit("note-"), F.col("note_id").cast("string"), F.lit("-"), F.col("section_no").cast("string"))
        .alias("document_id"), F.lit("note").alias("doc_type"), F.lit("all").alias("dimension"),
        F.col("section").alias("content"))


def exception_documents(prior: DataFrame) -> DataFrame:
    row_hash = F.xxhash64(*[F.col(c) for c in prior.columns])
    return prior.select(
        F.concat(F.lit("history-"), F.hex(row_hash)).alias("document_id"), F.lit("prior_exception").alias("doc_type"),
        "dimension",
        F.concat(F.col("rule_name"), F.lit(" reported "), F.col("member_name"), F.lit(" ("), F.col("dimension"),
                 F.lit(") on "), _or_none("run_date"), F.lit(": "), F.col("issue"), F.lit(" (cause: "),
                 _or_none("root_cause"), F.lit(")")).alias("content"))


def context_documents(deduped: DataFrame, mapping: DataFrame, rules: DataFrame, sections: DataFrame,
                      prior: DataFrame) -> DataFrame:
    """All context documents of a run, one text per item, in one union."""
    return (hierarchy_documents(deduped).unionByName(mapping_documents(mapping))
            .unionByName(rule_documents(rules)).unionByName(note_documents(sections))
            .unionByName(exception_documents(prior)))


def hashed_embedding(text: Column, dim: int = EMBEDDING_DIM) -> Column:
    """Unit-length feature-hashing vector of the lower-case tokens of ``text`` (all built-in functions)."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    zero = F.array_repeat(F.lit(0.0), dim)

    def place(tok: Column) -> Column:
        """The token's bucket counted from 1, negative when it subtracts."""
        bucket = F.pmod(F.xxhash64(tok), F.lit(dim)) + 1
        return F.when(F.pmod(F.xxhash64(tok, F.lit("sign")), F.lit(2)) == 0, bucket).otherwise(-bucket)

    def sums(places: Column) -> Column:
        without = lambda bucket: F.size(F.array_remove(places, bucket))
        return F.transform(F.sequence(F.lit(1), F.lit(dim)), lambda i: (without(-i) - without(i)).cast("double"))

    # an all-empty text has no direction: give it the first axis so its length is still one
    first_axis = F.transform(zero, lambda x, i: F.when(i == 0, F.lit(1.0)).otherwise(F.lit(0.0)))

    def unit(vec: Column) -> Column:
        norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda a, x: a + x * x))
        return once(norm, lambda n: F.when(n > 0, F.transform(vec, lambda x: x / n)).otherwise(first_axis))

    return once(once(F.transform(tokens, place), sums), unit).cast(T.ArrayType(T.FloatType()))


Embedder = Callable[[list[str]], np.ndarray]


def embed(df: DataFrame, text_col: str, prefix: str, embedder: Embedder | None = None,
          out_col: str = "embedding") -> DataFrame:
    """Add a unit-length embedding of ``prefix + text``; the default is the built-in hashing embedder."""
    if embedder is None:
        return df.withColumn(out_col, hashed_embedding(F.concat(F.lit(prefix), F.col(text_col))))
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.ArrayType(T.FloatType()))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = [prefix + (t or "") for t in pdf[text_col].tolist()]
            vecs = np.asarray(embedder(texts), dtype=np.float64) if texts else np.zeros((0, 1))
            norms = np.linalg.norm(vecs, axis=1, keepdims=True) if len(texts) else vecs
            unit = np.divide(vecs, norms, out=np.zeros_like(vecs), where=norms > 0) if len(texts) else vecs
            pdf = pdf.copy()
            pdf[out_col] = [row.astype(np.float32) for row in unit]
            yield pdf

    return df.mapInPandas(run, schema)
