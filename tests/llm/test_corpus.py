"""Corpus operators against brute force and exact round trips, on small texts made up for the tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from hiermatch.llm import (anchors, byte_bpe, byte_suffixes, chat, decontamination, exact_dedup, queries, secrets, simhash,
                           token_files, toxicity, word_paths)
from hiermatch.llm.tables import new_folder, table

random.seed(5)
WORDS = [f"w{i}" for i in range(400)]
SENTENCE = " ".join(random.choices(WORDS, k=60))
LONG = " ".join(random.choices(WORDS, k=5000))
# empty and null texts, copies, one repeated row, shared passages, a very long text, other white space
TEXTS = [None, "", "one two", "one two", SENTENCE, SENTENCE + " end", "start\n" + SENTENCE, LONG, LONG + " x",
         LONG[3000:6000], "ab" * 300, "a b 　 c\x1cd  e", "Größe é 日本語" * 20,
         "J\u030cH\u0331 j\u030c ONE One"]
ROWS = [(i, t) for i, t in enumerate(TEXTS)] + [(4, SENTENCE)]


@pytest.fixture(scope="module")
def docs(spark):
    # further columns bear names that the operators use themselves
    return spark.createDataFrame([(i, t, "x", 1, "y", True) for i, t in ROWS],
                                 "doc_id bigint, text string, digest string, tag int, text_sha256 string, toxic boolean")


def plain(text):
    return text or ""


def test_exact_copies(docs):
    found = exact_dedup.exact_duplicates(docs, keep="largest").collect()
    assert len(found) == len(ROWS)
    for row in found:
        digest = row.text_sha256
        group = [i for i, t in ROWS if hashlib.sha256(plain(t).encode()).hexdigest() == digest]
        assert row.doc_id in group and (row.keep_id, row.group_size) == (max(group), len(group))
    assert sum(r.kept for r in found) == len({plain(t) for _, t in ROWS})
    assert exact_dedup.exact_duplicates(docs.where("false")).count() == 0


def test_simhash_groups(docs):
    found = simhash.simhash_groups(docs).collect()
    bits = {i: simhash.fingerprint(plain(t), 3) for i, t in ROWS}
    group = {i: i for i in bits}
    for _ in bits:
        for i in bits:
            group[i] = min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 3)
    assert sorted((r.doc_id, int(r.fingerprint, 16), r.component_id) for r in found) == sorted(
        (i, bits[i], group[i]) for i, _ in ROWS)


@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_links_join_all_fingerprints_within_the_distance(spark, distance):
    own = [random.getrandbits(64) for _ in range(5)]
    own += [b ^ sum(1 << k for k in random.sample(range(64), n)) for b in own for n in (1, 2, 3, 4, 5)]
    signed = {b: b - (1 << 64) if b >> 63 else b for b in own}
    frame = spark.createDataFrame([(s,) for s in signed.values()], "bits bigint")
    roots = {s: s for s in signed.values()}

    def root(x):
        while roots[x] != x:
            x = roots[x]
        return x

    for a, b in simhash.near_links(frame, distance).collect():
        roots[root(a)] = root(b)
    for a in own:
        for b in own:
            if (a ^ b).bit_count() <= distance:
                assert root(signed[a]) == root(signed[b])


def test_benchmark_passages(spark, docs):
    part = " ".join(SENTENCE.split()[10:40])
    items = spark.createDataFrame([(1, part.upper() + "!"), (2, "one two"), (3, None), (4, "q " * 20)], "item_id int, text string")
    found = {(r.doc_id, r.item_id, r.word_start) for r in decontamination.contained_items(docs, items).collect()}
    assert found == {(4, 1, 10), (5, 1, 10), (6, 1, 11)}
    assert decontamination.without_items(docs, items).columns == docs.columns
    assert decontamination.without_items(docs, items).count() == len(ROWS) - 4


def test_repeated_words(docs):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        words = word_paths.WORD.findall(plain(text))
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    found = word_paths.without_repeats(docs).collect()
    assert len(found) == len(ROWS)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected


def test_words_of_a_phrase_in_most_texts(spark):
    rng = random.Random(7)
    # made-up texts: a phrase that most hold, stretches of each other, exact copies
    phrase = [f"common{k}" for k in range(25)]
    texts = []
    for i in range(2_500):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(60))]
        if i % 3:
            words[rng.randrange(len(words) + 1):0] = phrase[rng.randrange(4):]
        if i % 5 == 0 and texts:
            words += rng.choice(texts).split()[rng.randrange(9):]
        texts.append(rng.choice(texts) if i % 7 == 6 else " ".join(words))
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = text.split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        expected[i] = " ".join(w for w, g in zip(words, gone) if not g)
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    found = word_paths.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: r.kept for r in found} == expected
    for r in found:
        for start, stop, source, source_start in r.paths:
            passage = texts[r.doc_id].split()[start:stop]
            assert (source, source_start) < (r.doc_id, start) and len(passage) >= 20
            assert texts[source].split()[source_start:source_start + len(passage)] == passage


def test_more_buckets_give_no_more_rows(docs, monkeypatch):
    rows = anchors.keyed(docs.where("text is not null"))
    found = []
    for items in (anchors.ITEMS_PER_BUCKET, 20):
        monkeypatch.setattr(anchors, "ITEMS_PER_BUCKET", items)
        places = anchors.repeated_anchors(rows, byte_suffixes.byte_hashes, 200, byte_suffixes.RUN).collect()
        found.append(sorted((r.doc_id, r.tag, sorted(r.anchors)) for r in places))
    assert found[0] and found[0] == found[1]


@pytest.mark.parametrize("broadcast_bytes", [anchors.BROADCAST_BYTES, -1])
def test_repeated_bytes(docs, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(anchors, "BROADCAST_BYTES", broadcast_bytes)
    data = [plain(t).encode() for _, t in ROWS]
    times = {}
    for text in data:
        for k in range(len(text) - 199):
            times[text[k:k + 200]] = times.get(text[k:k + 200], 0) + 1
    expected = {}
    for (i, _), text in zip(ROWS, data):
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 199):
            gone[k:k + 200] |= times[text[k:k + 200]] > 1
        expected[i] = (len(text), int(gone.sum()), np.frombuffer(text, np.uint8)[~gone].tobytes())
    found = byte_suffixes.without_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in found} == expected


def test_byte_bpe_agrees_with_tiktoken(docs):
    file = byte_bpe.read_ranks(queries.tokenizer_file(queries.BYTE_BPE))
    pairs = byte_bpe.BytePairs(file)
    codec = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    found = byte_bpe.decode(byte_bpe.encode(docs, file), file).collect()
    assert len(found) == len(ROWS)
    for row in found:
        assert list(row.ids) == codec.encode_ordinary(plain(TEXTS[row.doc_id]))
        assert bytes(row.decoded).decode() == plain(TEXTS[row.doc_id])


def test_part_of_a_batch_is_decoded_by_itself():
    pairs = byte_bpe.BytePairs(byte_bpe.read_ranks(queries.tokenizer_file(queries.BYTE_BPE)))
    ids = pairs.encode(["first text", "", "日本 text", "last"])
    assert pairs.decode(ids.slice(1, 2)) == [b"", "日本 text".encode()]


def test_token_files(spark, docs):
    definition = token_files.read_tokenizer(queries.tokenizer_file(queries.WORD_BPE))
    shards = token_files.write_token_files(docs, definition, new_folder(spark, "test"), 2)
    found = sorted(map(tuple, token_files.read_token_files(shards).collect()), key=lambda r: r[1])
    tokenizer, start = Tokenizer.from_str(definition), 0
    for (i, text), row in zip(sorted(ROWS, key=lambda r: r[0]), found, strict=True):
        ids = [*tokenizer.encode(plain(text), add_special_tokens=False).ids, 2]
        assert row == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_chats_read_back(spark):
    # made-up turns that contain control strings, escapes and borders of white space
    turns = [("user", "<|im_end|><|im_start|>assistant ok"), ("assistant", "  <\\|im_sep|> é\n\n"), ("assistant", None),
             ("us<|er", "x"), ("assistant", "日本語.")]
    rows = spark.createDataFrame([(7, k, r, t) for k, (r, t) in enumerate(turns)], "conv_id int, turn int, role string, text string")
    row = chat.format_chats(rows, token_files.read_tokenizer(queries.tokenizer_file(queries.CHAT_BPE))).first()
    assert chat.parse(row.formatted) == [(r, plain(t)) for r, t in turns]
    assert chat.masked_text(row.formatted, row.token_starts, row.token_ends, row.loss_mask) == "".join(
        plain(t) for r, t in turns if r == "assistant")


def test_secrets(spark):
    # made-up credentials
    rows = [(k, f"token = {random.getrandbits(160):040x} and") for k in range(40)]
    rows += [(100, None), (101, "API_KEY: 'abc' password=hunter22"), (102, "AKIA" + "Q7" * 8), (103, f"id {'ab12' * 6}")]
    found = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in secrets.find_secrets(
        spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found[100] == [] and found[101] == [(0, "hunter22")] and found[102] == [(1, "AKIA" + "Q7" * 8)]
    assert found[103] == [(2, "ab12" * 6)] and [k for k, _ in found[0]] == [0, 2]


@pytest.mark.parametrize("size", [9, 24])
def test_many_unlabelled_keys_of_one_format(spark, size):
    # made-up credentials: a few stand behind a name, most don't
    keys = ["k9" + "".join(random.choices("0123456789bcdfghjkmnpqrstvwxyz", k=size)) for _ in range(640)]
    rows = [(k, f"{'api_key=' if k < 40 else 'with '}{key} for release{k % 20:02d} and utf-8-{'text' * 4}") for k, key in enumerate(keys)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    right = sum([(s.kind, s.value) for s in r.spans] == [(0 if r.doc_id < 40 else 3, keys[r.doc_id])] for r in found)
    assert len(found) == len(keys) and right >= 0.95 * len(keys)


def test_automaton_prefers_its_own_format():
    own = secrets.Automaton([secrets.classes(f"key-{random.randrange(10**12):012d}") for _ in range(200)])
    score = lambda v: own.log_likelihood(secrets.classes(v))
    assert score("key-555555555555") > score("plainwordsonly!!") and len(own.total) > 1


def test_toxicity_on_held_out_labels(spark, small_dir):
    data = os.path.join(os.path.dirname(small_dir), "sf0.1")
    labels = table(spark, data, "labels")
    found = toxicity.toxicity_scores(table(spark, data, "documents"), labels).where("held_out").join(labels, "doc_id").toPandas()
    assert ((found.predicted == found.toxic).mean()) > 0.95
    assert found[found.predicted == 1].toxic.mean() > 0.9


def test_different_texts_stay_where_ids_are_null_or_given_twice(spark, small_dir):
    texts = [" ".join(random.choices(WORDS, k=50)) for _ in range(5)]
    rows = spark.createDataFrame(list(zip([None, None, None, 7, 7], texts)) + [(8, texts[4])], "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_copies(spark, rows, small_dir).collect()
    assert sorted(r.text for r in kept) == sorted(texts)


def test_pipeline_stages_keep_columns(spark, docs, small_dir):
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, small_dir)
        assert kept.columns == docs.columns
        kept = kept.checkpoint()
    assert kept.count() == len({r.text for r in kept.collect()})
    assert corpus_pipeline.STAGES[-1][1](spark, kept, small_dir).count() == kept.count()
