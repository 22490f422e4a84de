"""Byte-level BPE in DuckDB: recursive queries merge byte pairs, ordered aggregation decodes.

Each Spark task splits its texts into words and gives the distinct ones to a DuckDB database of its own.
There a recursive query joins neighbouring tokens with the merge table and contracts the leftmost pair
of lowest rank in every word, until no pair is left. Texts are then put together from their words.
"""

from __future__ import annotations

import base64
import re
import tempfile
from array import array
from collections.abc import Iterator
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from hiermatch.llm.tables import texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A run of ASCII white space and what follows up to the next: words never cross such a border ...
PIECE = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
#: ... unless other white space touches it.
OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0  -     　]")
CACHED_PIECES = 300_000
LONG_WORD = 100
WORDS_PER_QUERY = 25_000

# one merge a round for each word: the leftmost pair of lowest rank. Every row knows the token that follows, so a
# merge drops the first row of the pair, and the second takes the new token. Positions in short words are below
# 255, so rank, position and next position fit one number, whose minimum is the pair to merge.
MERGE_ONE = """
WITH RECURSIVE step(word, pos, next_pos, token, following, round) AS (
  SELECT word, pos, pos + 1, token, lead(token, 1, -1) OVER (PARTITION BY word ORDER BY pos), 0 FROM start
  UNION ALL
  SELECT step.word, pos, CASE WHEN next_pos = dropped THEN kept ELSE next_pos END,
         CASE WHEN pos = kept THEN merged ELSE token END,
         CASE WHEN next_pos = dropped THEN merged ELSE following END, round + 1
  FROM step JOIN (
    SELECT word, (best >> 16)::INTEGER AS merged, ((best >> 8) & 255)::INTEGER AS dropped, (best & 255)::INTEGER AS kept
    FROM (SELECT word, min((merged::BIGINT << 16) | (pos << 8) | next_pos) AS best
          FROM step JOIN merges ON first = token AND second = following GROUP BY word) AS ranked) AS chosen USING (word)
  WHERE pos <> dropped
)
SELECT word, pos, token FROM step JOIN (SELECT word, max(round) AS round FROM step GROUP BY word) AS last USING (word, round)
"""

# for long words: all pairs of the lowest rank at once, every second one where they overlap. A merge that
# may open a pair of still lower rank ("alone") is done by itself.
MERGE_ALL = """
WITH RECURSIVE step(word, pos, token, round) AS (
  SELECT word, pos, token, 0 FROM start
  UNION ALL
  SELECT word, pos, CASE WHEN taken THEN best ELSE token END, round + 1
  FROM (SELECT *, lag(taken, 1, false) OVER (PARTITION BY word ORDER BY pos) AS swallowed
        FROM (SELECT *, coalesce(merged = best, false)
                        AND CASE WHEN alone THEN pos = leftmost
                            ELSE row_number() OVER (PARTITION BY word, merged = best, run ORDER BY pos) % 2 = 1 END AS taken
              FROM (SELECT *, min(pos) FILTER (WHERE merged = best) OVER (PARTITION BY word) AS leftmost,
                           place - row_number() OVER (PARTITION BY word, merged = best ORDER BY pos) AS run
                    FROM (SELECT *, min(merged) OVER (PARTITION BY word) AS best
                          FROM (SELECT *, lead(token) OVER own AS following, row_number() OVER own AS place
                                FROM step WINDOW own AS (PARTITION BY word ORDER BY pos)) AS pairs
                          LEFT JOIN merges ON first = token AND second = following) AS ranked
                    WHERE best IS NOT NULL) AS runs) AS chosen) AS marked
  WHERE NOT swallowed
)
SELECT word, pos, token FROM step JOIN (SELECT word, max(round) AS round FROM step GROUP BY word) AS last USING (word, round)
"""

DECODE = """
SELECT text, string_agg(letters, '' ORDER BY pos) AS letters
FROM coded JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""


def read_ranks(path: str) -> bytes:
    """The rank file (one base64 token and its rank a line) as bytes, to be shipped to the tasks."""
    with open(path, "rb") as f:
        return f.read()


class BytePairs:
    """A rank file loaded into a DuckDB database of this process."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        pairs, alone = array("i"), set()
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                first, second = self.ranks.get(token[:i], -1), self.ranks.get(token[i:], -1)
                if first >= 0 and second >= 0:
                    pairs.extend((first, second, rank))
                # merged tokens that a token of lower rank begins or ends with
                alone.update(r for r in (first, second) if r > rank)
        first, second, merged = np.frombuffer(pairs, np.int32).reshape(-1, 3).T.copy()
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB", "temp_directory": tempfile.gettempdir()})
        self._table("merges", first=first, second=second, merged=merged, alone=np.isin(merged, list(alone)))
        self._table("vocabulary", token=np.array(list(self.tokens), np.int32),
                    letters=[t.decode("latin-1") for t in self.tokens.values()])
        self.pattern = regex.compile(PATTERN)
        self.single = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        self.cache: dict[str, bytes] = {}

    def _table(self, name: str, **columns) -> None:
        self.db.register("rows", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM rows")
        self.db.unregister("rows")

    def split(self, piece: str) -> list[str]:
        """The words of a piece; plain letters, perhaps with one sign behind them, need no pattern search."""
        letters = piece[1:] if piece[0] == " " else piece
        if letters.isalpha():
            return [piece]
        if letters[-1:] in (".", ",") and letters[:-1].isalpha():
            return [piece[:-1], piece[-1]]
        return self.pattern.findall(piece)

    def words(self, words: set[str]) -> dict[str, bytes]:
        """Token ids of each distinct word, as 32-bit integers in a row."""
        coded = {w: w.encode("utf-8", "surrogatepass") for w in words}
        ids = {w: self.single[b] for w, b in coded.items() if b in self.single}
        rest = sorted((w for w in coded if w not in ids), key=lambda w: len(coded[w]))
        letters = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        for sql, some in ((MERGE_ONE, [w for w in rest if len(coded[w]) <= LONG_WORD]),
                          (MERGE_ALL, [w for w in rest if len(coded[w]) > LONG_WORD])):
            for k in range(0, len(some), WORDS_PER_QUERY):
                part = some[k:k + WORDS_PER_QUERY]
                sizes = np.array([len(coded[w]) for w in part])
                starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
                self._table("start", word=np.repeat(np.arange(len(part), dtype=np.int32), sizes),
                            pos=(np.arange(sizes.sum()) - starts).astype(np.int32),
                            token=letters[np.frombuffer(b"".join(coded[w] for w in part), np.uint8)])
                found = self.db.sql(sql).to_arrow_table()
                word, pos, token = (found.column(c).to_numpy() for c in ("word", "pos", "token"))
                order = np.lexsort((pos, word))
                cuts = (np.searchsorted(word[order], np.arange(len(part) + 1)) * 4).tolist()
                token = token[order].astype(np.int32).tobytes()
                ids.update((w, token[a:b]) for w, a, b in zip(part, cuts, cuts[1:]))
        return ids

    def encode(self, texts: list[str]) -> pa.Array:
        """Lists of token ids, one for each text."""
        split = [[t] if OTHER_SPACE.search(t) else PIECE.findall(t) for t in texts]
        needed = set().union(*split)
        fresh = needed.difference(self.cache)
        if len(self.cache) + len(fresh) > CACHED_PIECES:  # forget what these texts don't use: frequent pieces stay
            self.cache = {p: self.cache[p] for p in needed.difference(fresh)}
        parts = {p: self.split(p) if p else [] for p in fresh}
        ids = self.words({w for words in parts.values() for w in words})
        self.cache.update((p, b"".join([ids[w] for w in words])) for p, words in parts.items())
        coded = [b"".join(map(self.cache.__getitem__, pieces)) for pieces in split]
        ends = np.cumsum([0, *map(len, coded)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(coded), np.int32)))

    def decode(self, ids: pa.Array) -> list[bytes]:
        """Bytes of each list of token ids."""
        ends = ids.offsets.to_numpy()
        tokens = ids.values.to_numpy()[ends[0]:ends[-1]]  # a slice of a batch shares the values of the whole batch
        self._table("coded", text=np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(ends)),
                    pos=np.arange(len(tokens), dtype=np.int32), token=tokens)
        found = self.db.sql(DECODE).to_arrow_table()
        out = [b""] * len(ids)
        for text, letters in zip(found.column("text").to_pylist(), found.column("letters").to_pylist()):
            out[text] = letters.encode("latin-1")
        return out


@contextmanager
def _loaded(rank_file: bytes) -> Iterator[BytePairs]:
    """A database for one task. Worker processes live on, so it is closed when the task ends."""
    pairs = BytePairs(rank_file)
    try:
        yield pairs
    finally:
        pairs.db.close()
        pairs.cache.clear()
        pa.default_memory_pool().release_unused()


def _slices(batch: pa.RecordBatch, column: str, most_bytes: int = 3_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of about ``most_bytes`` (a longer row by itself), so that memory doesn't grow with text length."""
    sizes = batch.column(column).nbytes / max(1, len(batch))
    step = max(1, int(most_bytes / max(1, sizes)))
    for at in range(0, len(batch), step):
        yield batch.slice(at, step)


def encode(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text",
           decoded: bool = False) -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text, without special tokens.

    With ``decoded``, a column of that name holds the bytes that the ids stand for, decoded in the same task.
    Null and empty texts have no tokens; repeated rows are encoded each. An empty table gives no rows.
    """
    rows = texts(docs, id_col, text_col)
    shipped = docs.sparkSession.sparkContext.broadcast(rank_file)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _loaded(shipped.value) as pairs:
            for batch in batches:
                for part in _slices(batch, "text"):
                    out = {"doc_id": part.column("doc_id"), "ids": pairs.encode(part.column("text").to_pylist())}
                    yield pa.record_batch(out | ({"decoded": pa.array(pairs.decode(out["ids"]), pa.binary())} if decoded else {}))

    return rows.mapInArrow(coded, f"doc_id {dict(rows.dtypes)['doc_id']}, ids array<int>" + ", decoded binary" * decoded)


def decode(coded: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id, ids, decoded``: the bytes that the token ids of each row stand for; ids may be empty, not null."""
    shipped = coded.sparkSession.sparkContext.broadcast(rank_file)

    def plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _loaded(shipped.value) as pairs:
            for batch in batches:
                for part in _slices(batch, "ids"):
                    yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": part.column("ids"),
                                           "decoded": pa.array(pairs.decode(part.column("ids")), pa.binary())})

    return coded.select("doc_id", "ids").mapInArrow(plain, f"doc_id {dict(coded.dtypes)['doc_id']}, ids array<int>, decoded binary")
