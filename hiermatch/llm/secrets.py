"""Secrets in texts: fixed patterns, and credential formats inferred from what the patterns find.

The patterns label credentials. From a bounded sample of them a probabilistic automaton is inferred for
every kind: a prefix tree of character classes, whose states are merged while their outgoing frequencies
are statistically compatible. A second automaton is inferred from ordinary words: those that several
different texts share, which credentials don't, however many there are. Every other word with letters and digits
is then scored, and reported where a credential format explains it much better.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiermatch.llm.tables import stored, texts

KINDS = ("assign", "access", "hex", "inferred")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{6,}")
DIGIT, LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")
ASSIGNED = ("passw", "secret", "token", "apikey", "api_key")  # one of them is in every assignment
SAMPLE = 300
ORDINARY_TEXTS = 3  # different texts that share an ordinary word
CONFIDENCE = 0.05
MIN_MARGIN = 0.5  # natural logarithm of the likelihood ratio, per character

_SPAN = "struct<kind:int,start:int,stop:int,value:string>"


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``kind, start, stop, value`` of the fixed patterns; offsets in code points, the stop is exclusive."""
    low = text.lower()
    spans = [(0, m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6] if any(a in low for a in ASSIGNED) else []
    spans += [(1, m.start(), m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(2, m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], s[0], s[2]))


_CLASSES = str.maketrans({c: "0" if c.isdigit() else "a" if c in "abcdef" else "z" if c.islower() else
                          "A" if c in "ABCDEF" else "Z" for c in string.digits + string.ascii_letters})


def mixed_words(text: str) -> set[str]:
    """Words with letters and digits: letters alone are prose, digits alone are numbers as those of phones."""
    return {w for w in CANDIDATE.findall(text) if not w.isalpha() and DIGIT.search(w) and LETTER.search(w)}


def classes(value: str) -> str:
    """Character classes: digits, letters that hex numbers use, other letters (by case), signs as they are."""
    return value.translate(_CLASSES)


class Automaton:
    """A probabilistic automaton inferred by merging compatible states of a prefix tree."""

    def __init__(self, samples: list[str], confidence: float = CONFIDENCE):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [defaultdict(int)]
        self.bound = math.sqrt(0.5 * math.log(2 / confidence))
        for sample in samples:
            state = 0
            for symbol in sample + "\n":
                self.count[state][symbol] += 1
                if symbol != "\n":
                    if symbol not in self.next[state]:
                        self.next[state][symbol] = len(self.next)
                        self.next.append({})
                        self.count.append(defaultdict(int))
                    state = self.next[state][symbol]
        self._merge_states()

    def _alike(self, a: int, b: int) -> bool:
        """Frequencies of all symbols agree within the Hoeffding bound, here and in all common successors."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            na, nb = sum(self.count[a].values()), sum(self.count[b].values())
            if not na or not nb:
                continue
            most = self.bound * (1 / math.sqrt(na) + 1 / math.sqrt(nb))
            if any(abs(self.count[a].get(s, 0) / na - self.count[b].get(s, 0) / nb) > most
                   for s in {*self.count[a], *self.count[b]}):
                return False
            if most < 2:  # below that many samples no difference can show further on either
                pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to state ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            for symbol, n in self.count[b].items():
                self.count[a][symbol] += n
            for symbol, child in self.next[b].items():
                if symbol in self.next[a]:
                    if self.next[a][symbol] != child:
                        pairs.append((self.next[a][symbol], child))
                else:
                    self.next[a][symbol] = child

    def _merge_states(self) -> None:
        kept = [0]
        while True:
            known = set(kept)
            border = [(sum(self.count[c].values()), p, s, c) for p in kept for s, c in self.next[p].items() if c not in known]
            if not border:
                break
            _, parent, symbol, child = max(border, key=lambda x: (x[0], -x[3]))
            match = next((k for k in kept if self._alike(k, child)), None)
            if match is None:
                kept.append(child)
            else:
                self.next[parent][symbol] = match
                self._fold(match, child)
        self.total = [sum(c.values()) for c in self.count]
        # rows of the tables are states, the last one stands for none; columns are symbols
        at = {state: k for k, state in enumerate(kept)}
        self.step = np.full((len(kept) + 1, 128), len(kept), np.int32)
        self.log = np.full((len(kept) + 1, 128), math.log(0.1 / 7.0))
        for state, k in at.items():
            total = self.total[state]
            self.log[k] = math.log(0.1 / (total + 7.0))
            for symbol, n in self.count[state].items():
                self.log[k, ord(symbol)] = math.log((n + 0.1) / (total + 7.0))
            for symbol, following in self.next[state].items():
                self.step[k, ord(symbol)] = at[following]
        del self.next, self.count

    def log_likelihood(self, sample: str) -> float:
        return float(self.log_likelihoods([sample])[0])

    def log_likelihoods(self, samples: list[str]) -> np.ndarray:
        """Natural logarithm of the probability of each sample, smoothed for symbols not seen in a state."""
        data = np.frombuffer("".join(s + "\n" for s in samples).encode("ascii"), np.uint8)
        size = np.array([len(s) + 1 for s in samples], np.int64)
        order = np.argsort(-size, kind="stable")
        start, size = (np.cumsum(size) - size)[order], size[order]
        state, total = np.zeros(len(size), np.int32), np.zeros(len(size))
        n = len(size)
        for k in range(size[0] if n else 0):  # the k-th symbol of all samples that have one
            while size[n - 1] <= k:
                n = int(np.searchsorted(-size, -k, side="left"))
            symbol = data[start[:n] + k]
            total[:n] += self.log[state[:n], symbol]
            state[:n] = self.step[state[:n], symbol]
        out = np.empty(len(total))
        out[order] = total
        return out


def secret_words(words: set[str], formats: list[Automaton], plain: Automaton | None) -> set[str]:
    """The words that a credential format explains much better than ordinary words do."""
    if not formats or not words:
        return set()
    words = list(words)
    forms = [classes(w) for w in words]
    size = np.array([len(f) for f in forms])
    other = plain.log_likelihoods(forms) if plain else -2.0 * size
    best = np.max([f.log_likelihoods(forms) for f in formats], axis=0)
    return {words[k] for k in np.flatnonzero((best - other) / size >= MIN_MARGIN)}


def other_spans(text: str, found: list[tuple], words: set[str]) -> list[tuple[int, int, int, str]]:
    """Where ``words`` stand and no pattern has found anything."""
    return [(3, m.start(), m.end(), m[0]) for m in CANDIDATE.finditer(text)
            if m[0] in words and not any(start < m.end() and m.start() < stop for _, start, stop, _ in found)]


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: what the patterns find and the other mixed words (kind 3), with a bit for each text that holds them.

    Equal texts have the same bit; different ones share one of 63 now and then, so bits count too few texts.
    """
    for batch in batches:
        seen: list[dict[str, int]] = [{} for _ in KINDS]
        for text in (t.as_py() for t in batch.column("text")):
            bit, words = 1 << zlib.crc32(text.encode("utf-8", "surrogatepass")) % 63, seen[3]
            found, mixed = pattern_spans(text), mixed_words(text)
            for _, _, _, word in other_spans(text, found, mixed) if mixed else []:
                words[word] = words.get(word, 0) | bit
            for kind, _, _, value in found:
                seen[kind][value] = 0
        for kind, values in enumerate(seen):
            yield pa.record_batch({"kind": pa.array([kind] * len(values), pa.int32()), "value": pa.array(values, pa.string()),
                                   "texts": pa.array(values.values(), pa.int64())})


def learn(rows: DataFrame, sample: int) -> tuple[list[Automaton], Automaton | None]:
    """Automata of the credential formats and of ordinary words in ``rows`` (doc_id, text)."""
    values = stored(rows.mapInArrow(_values, "kind int, value string, texts bigint").where("length(value) <= 200").groupBy("kind", "value")
                    .agg(F.bit_or("texts").alias("texts")).where((F.col("kind") < 3) | (F.bit_count("texts") >= ORDINARY_TEXTS)))
    learned: list[list[str]] = []
    for kind in range(4):
        some = values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(sample)
        learned.append([classes(r.value) for r in some.collect()])
    return [Automaton(x) for x in learned[:3] if len(x) >= 10], Automaton(learned[3]) if len(learned[3]) >= 10 else None


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> DataFrame:
    """``doc_id, spans`` for every document; a span is ``kind, start, stop, value``, ordered by start, then kind.

    Kinds 0 to 2 (assignments, access keys, long hex numbers) come from the fixed patterns, kind 3 from the
    inferred formats, learned from at most ``sample`` distinct values of each kind and as many ordinary
    words. Null texts count as empty; documents without a secret have no spans. An empty table gives no rows.
    """
    rows = texts(docs, id_col, text_col)
    shipped = docs.sparkSession.sparkContext.broadcast(learn(rows, sample))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"kind": pa.int32(), "start": pa.int32(), "stop": pa.int32(), "value": pa.string()}))
        as_rows = lambda spans: [dict(zip(("kind", "start", "stop", "value"), s)) for s in spans]
        for batch in batches:
            found = [(text, pattern_spans(text), mixed_words(text)) for text in (t.as_py() for t in batch.column("text"))]
            secret = secret_words(set().union(*(words for _, _, words in found)), *shipped.value)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "spans": pa.array(
                [as_rows(s if secret.isdisjoint(w) else sorted(s + other_spans(t, s, secret), key=lambda x: (x[1], x[0])))
                 for t, s, w in found], kind)})

    return rows.mapInArrow(scan, f"doc_id {dict(rows.dtypes)['doc_id']}, spans array<{_SPAN}>")
