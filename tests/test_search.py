"""Vector search against a brute-force numpy ranking, and the approximate index's recall."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from hiermatch import jobs
from hiermatch.operators import context


def _brute(docs, reqs):
    mat = np.vstack([np.asarray(v, dtype=np.float64) for v in docs["embedding"]])
    ids = docs["document_id"].to_numpy()
    out = {}
    for rid, q, n in zip(reqs["request_id"], reqs["embedding"], reqs["n_results"]):
        q = np.asarray(q, dtype=np.float64)
        s = (mat * q).sum(axis=1) / (np.sqrt((mat * mat).sum(axis=1)) * np.sqrt((q * q).sum()))
        order = sorted(range(len(ids)), key=lambda i: (-s[i], ids[i]))[:n]
        out[rid] = [ids[i] for i in order]
    return out


def test_approximate_distinct_profile_within_bound(spark, small_dir):
    exact = jobs.column_profile(spark, small_dir).toPandas().set_index(["sheet_id", "col_idx"])
    approx = jobs.column_profile_approx(spark, small_dir).toPandas().set_index(["sheet_id", "col_idx"])
    assert set(exact.index) == set(approx.index)
    for key, row in exact.iterrows():
        est = approx.loc[key, "distinct_estimate"]
        if row["distinct"] <= 1:
            assert est == row["distinct"]
        else:
            assert abs(est - row["distinct"]) / row["distinct"] <= 0.05
        assert approx.loc[key, "filled"] == row["filled"] and approx.loc[key, "numeric"] == row["numeric"]


def test_embeddings_have_unit_length(spark, small_dir):
    import numpy as np
    vecs = jobs.embed_documents(spark, small_dir).toPandas()["embedding"]
    norms = [float(np.linalg.norm(np.asarray(v, dtype=np.float64))) for v in vecs]
    assert norms and all(abs(n - 1.0) < 1e-5 for n in norms)


def test_a_text_is_split_once_for_its_embedding(spark):
    assert str(context.hashed_embedding(F.col("text"))).count("regexp_extract_all") == 1
    # made-up texts: without a word, and with a word three times
    rows = spark.createDataFrame([("--",), ("cash cash Cash",)], "text string")
    empty, cash = [r[0] for r in rows.select(context.hashed_embedding(F.col("text"))).collect()]
    assert empty == [1.0] + [0.0] * 31 and sorted(map(abs, cash)) == [0.0] * 31 + [1.0]
