"""Corpus operators against brute force on small made-up rows, with nulls, empty
and long texts, ties, repeated rows, clashing column names and empty tables."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm import bpe, credentials, mixing, ppm, quality, repeats, simhash, token_files, vector_dedup, vector_search
from loglens.llm.bytegrams import byte_codes, per_text
from loglens.llm.words import library_words
from loglens.workspace import new_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part int, cell long"


def made_up_texts(n=60, seed=3):
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 8))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 200))) for _ in range(n)]
    texts[5] = texts[4]
    texts[7] = texts[6] + " one more"
    texts[9] = "lead " + texts[8][:400] + " Ünd tail"
    texts[10], texts[11], texts[12] = None, "", "ab" * 3000 + " x" * 5000
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xy"[i % 2], None if i % 7 == 0 else f"s{i % 3}", 0, 1, 2) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_ids_survive_packing():
    draw = np.random.default_rng(0)
    for n in (0, 1, 59, 61, 5000):
        for high in (1, 2, 50_000, 1 << 63):
            ids = draw.integers(0, high, n, dtype="u8")
            ids[draw.random(n) < 0.5] = 0
            assert (token_files.unpack(token_files.pack(ids), n) == ids).all()


def test_token_files_follow_the_library(spark, docs, no_docs, texts, tokenizer_file):
    tokenizer, at = Tokenizer.from_file(tokenizer_file), 0
    folder = new_folder(spark, "tokens")
    token_files.write_token_files(docs, folder, tokenizer_file, 1)
    for row in token_files.read_token_files(spark, folder).orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    folder = new_folder(spark, "tokens")
    token_files.write_token_files(no_docs, folder, tokenizer_file, 1)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_random_texts_get_the_ids_of_the_library(tokenizer_file):
    """Made-up texts with control characters, capitals, combining marks and special tokens."""
    choice = random.Random(5)
    parts = [*"abcXYZ019 '._-,\t\n\r\x0b\x0c\x00\x1c\x1f\x7f\x85\xa0\u00e9\u00c9\u0130\u017f\u0149\u0300\u0301\u3000\u4e2d\u03a9\u03c3\u03c2\U0001f600<|>", "<|endoftext|>", "don't", "WE'LL", "  "]
    texts = ["".join(choice.choices(parts, k=choice.randint(0, 30))) for _ in range(5000)]
    library = Tokenizer.from_file(tokenizer_file)
    library.no_truncation()
    library.no_padding()
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    for words in library_words(tokenizer_file), bpe.byte_pairs(tokenizer_file).words:
        assert [np.frombuffer(ids, "<u4").tolist() for ids in words.ids(t.encode() for t in texts)] == want


def test_byte_pairs_equal_the_library(spark, docs, texts, tokenizer_file):
    tokenizer, own = Tokenizer.from_file(tokenizer_file), bpe.byte_pairs(tokenizer_file)
    odd = ["ΟΔΟΣ İstanbul ſ", "a<|endoftext|>b", "éa ́b", "\x1c x\x85y", "it's WE'LL 12345", "x" * 3000, "日本語 👍🏽"]
    for text in [*odd, *(t or "" for t in texts.values())]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert next(own.encode([text.encode()])).tolist() == ids
        assert own.decode(np.array(ids, "u4")) == tokenizer.decode(ids, skip_special_tokens=False)
    got = {r.doc_id: r for r in bpe.round_trip_digests(docs, tokenizer_file).collect()}
    assert got[10].n_tokens == 0 and got[10].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert bpe.encode_documents(docs, tokenizer_file).count() == len(texts)


def test_near_duplicate_documents(docs, no_docs, texts):
    got = {r.id: r for r in simhash.near_duplicates(docs.union(docs.where("doc_id = 3"))).collect()}
    prints = {i: simhash.fingerprint((t or "").encode(), 4) for i, t in texts.items()}
    label = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            label[i] = min(label[j] for j in texts if ((prints[i] ^ prints[j]) & (1 << 64) - 1).bit_count() <= 4)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (prints[i], label[i]) for i in texts}
    assert {r.doc_id for r in simhash.keep_first_of_each(docs).collect()} == {i for i in texts if label[i] == i}
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("n", [2, 5000, 10**7, 10**10])
def test_parts_let_no_near_pair_escape(n):
    together = np.full((64, 64), n / 4) + np.eye(64) * n / 4
    parts = simhash.plan_parts(n, together, 4)
    assert sum(t + 1 for _, t in parts) >= 5
    bits = [b for p, _ in parts for b in p]
    assert len(bits) == len(set(bits))


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(1)
    rows = draw.normal(size=(300, 32))
    rows[100:200] = rows[0] + 0.15 * draw.normal(size=(100, 32))
    table = [(i, [float(x) for x in v], 1) for i, v in enumerate(rows)]
    table += [(300, None, 1), (301, [], 1), (302, [0.0] * 32, 1), (303, [None] + [1.0] * 31, 1), (304, [float("nan")] * 32, 1), (305, [1.0, 2.0], 1), (None, [1.0], 1)]
    return spark.createDataFrame(table, "vec_id long, embedding array<double>, label int"), rows


def test_near_duplicate_vectors(vectors, monkeypatch):
    table, rows = vectors
    monkeypatch.setattr(vector_dedup.into_cells, "__defaults__", (16,))  # large buckets are cut into blocks
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    label = np.arange(len(rows))
    for _ in range(20):
        label = np.where(linked, label[None], 10**6).min(1)
    got = {r.id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.near_duplicates(table).collect()}
    assert len(got) == 306 and all(got[i] == (0, i, True) for i in range(300, 306))
    assert all(got[i] == (linked[i].sum() - 1, label[i], label[i] == i) for i in range(300))


def test_top_vectors(vectors):
    table, rows = vectors
    values = np.floor(rows * 64).astype("i8")
    got = {tuple(r) for r in vector_search.top_by_inner_product(table, lambda i: i % 20 == 0, 7).collect()}
    expected = set()
    full = np.vstack([values, np.zeros((3, 32), "i8")])[[*range(300), 302]]
    ids = np.array([*range(300), 302])
    for q in ids[ids % 20 == 0]:
        scores = full @ full[np.flatnonzero(ids == q)[0]]
        best = [k for k in np.lexsort((ids, -scores)) if ids[k] != q][:7]
        expected |= {(q, n + 1, ids[k], scores[k]) for n, k in enumerate(best)}
    assert got == expected


def test_secrets_and_their_other_halves(spark, no_docs):
    # All credentials here are made up for the test.
    key, bare = "AKIA" + "Q7" * 8, "aB3" + "xY9z" * 9 + "q"
    texts = [f"id {key} and {bare}", f"only {bare}", f"é password = 'hunter2hunter2' at https://db.example.com/x", "see https://example.com", "secret: token=\"abcdefghij\"", None, "ab" * 16]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in credentials.span_report(frame).collect()}
    assert got[0].spans == f"access:3:{3 + len(key)},key:{8 + len(key)}:{48 + len(key)}"
    assert got[1].spans == "" and got[3].spans == "" and got[4].n_assign == 0 and got[5].spans == ""
    start = texts[2].index("https")
    assert got[2].spans == f"assign:2:{texts[2].index(chr(39) + ' at')},endpoint:{start}:{len(texts[2])}"
    assert got[6].spans == "hex:0:32" and got[6].base_sha256 == hashlib.sha256(b"hex:0:32").hexdigest()
    masked = {r.doc_id: r.text for r in credentials.mask_secrets(frame).collect()}
    assert masked[0] == "id [secret] and [secret]" and masked[3] == texts[3] and masked[5] is None
    assert credentials.find_secrets(no_docs).count() == 0


def test_key_pairs_in_settings_and_sentences(spark):
    # All credentials here are made up for the test.
    key, bare = "AKIA" + "Q7" * 8, "aB3" + "xY9z" * 9 + "q"
    texts = [f"AWS_ACCESS_KEY_ID={key}\nAWS_SECRET_ACCESS_KEY={bare}\n", f"Use {key} with {bare}. Then go on.", f"{key} {bare}.{bare}"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in credentials.mask_secrets(frame).collect()}
    assert masked[0] == "AWS_ACCESS_KEY_ID=[secret]\nAWS_SECRET_ACCESS_KEY=[secret]\n"
    assert masked[1] == "Use [secret] with [secret]. Then go on."
    assert masked[2] == f"[secret] {bare}.{bare}"


def test_weak_parts_complete_each_other(spark):
    # All credentials here are made up for the test.
    parts = {"user": "user=deploy7", "key": "aB3" + "xY9z" * 9 + "q", "endpoint": "https://db.example.com/x"}
    sets = [("user", "key", "endpoint"), ("user", "key"), ("key", "endpoint"), ("user", "endpoint"), ("user", "user"), ("key", "key"), ("endpoint",)]
    texts = [" ".join(parts[k] for k in kinds) for kinds in sets] + [parts["user"] + " " * 300 + parts["key"]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [x.kind for x in r.secrets] for r in credentials.find_secrets(frame).collect()}
    assert [found[i] for i in range(len(texts))] == [*map(list, sets[:4]), [], [], [], []]


def plain_chance(counts, context, byte):
    """The probability of a byte by prediction by partial matching, step by step."""
    chance, out = 1.0, set()
    for order in range(ppm.ORDER, -1, -1):
        seen = {b: n for (c, b), n in counts[order].items() if c == context[len(context) - order:] and b not in out}
        if seen:
            total = sum(seen.values())
            if byte in seen:
                return chance * (seen[byte] - 0.5) / total
            chance *= len(seen) / 2 / total
        out |= set(seen)
    return chance / max(1, 256 - len(out))


def test_byte_model_equals_a_plain_one(spark, texts):
    corpus = [(t or "").encode()[:500] for t in texts.values()]
    codes, n = np.unique(byte_codes(corpus, ppm.ORDER)[0], return_counts=True)
    short = ppm.short_contexts(spark.createDataFrame(zip(codes.tolist(), n.tolist()), "code long, n long"))
    counts = [{} for _ in range(ppm.ORDER + 1)]
    for code, times in zip(codes.tolist(), n.tolist()):
        whole = code.to_bytes(ppm.ORDER + 1, "big")
        for order, own in enumerate(counts):
            key = (whole[ppm.ORDER - order:-1], whole[-1])
            own[key] = own.get(key, 0) + times
    for context in (b"abcde", b"ccccc", b"zzzab", b"zzzzb", b"zzzzz", b"\xff" * 5):
        shard = codes >> 8 & 0xFFFF == int.from_bytes(context[-2:], "big")
        wanted = (int.from_bytes(context, "big") << 8) + np.arange(256)
        found = 10 ** ppm.log_probabilities(codes[shard], n[shard], wanted, short)
        assert abs(found.sum() - 1) < 1e-9
        assert np.allclose(found, [plain_chance(counts, context, b) for b in range(256)])


def test_text_probabilities(docs, texts):
    got = {r.doc_id: r for r in ppm.score(docs, F.col("doc_id") % 5 == 0).collect()}
    words = {i: (t or "").encode().lower().split() + [None] for i, t in texts.items()}
    train = [w for i in texts if i % 5 for w in words[i]]
    for i, r in got.items():
        base = sum(np.log10((train.count(w) + 1) / (len(train) + len(set(train)) + 1)) for w in words[i][:50])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (i % 5 == 0, len(words[i]), len(train))
        assert len(words[i]) > 50 or abs(r.base_score - base) < 1e-6 * abs(base)
    assert all(r.score < 0 for r in got.values())
    assert per_text(np.arange(5), np.array([2, 5])).tolist() == [1, 9]


def test_junk_reads_worse(spark, no_docs):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcde", k=4)) for _ in range(50)]
    rows = [(i, " ".join(draw.choices(words, k=80)), "en") for i in range(300)] + [(i, "".join(draw.choices("XYZ!#%", k=400)), "en") for i in range(300, 320)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 320, 2)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.keep_good(frame, labels).collect()}
    assert not kept & set(range(300, 320)) and len(kept) > 285
    assert quality.keep_good(frame, labels.limit(0)).count() == 320
    assert quality.keep_good(no_docs, labels).count() == 0


def test_clean_text_stays_in_languages_with_few_labels(spark):
    # Words, languages and junk are made up for the test.
    draw = random.Random(8)
    letters = {"en": "abcde", "fr": "fghij", None: "klmno", "ja": "あいうえお"}
    words = {lang: ["".join(draw.choices(a, k=4)) for _ in range(50)] for lang, a in letters.items()}
    langs = ["en"] * 500 + ["fr"] * 60 + [None] * 60 + ["ja"] * 60
    rows = [(i, " ".join(draw.choices(words[lang], k=draw.randint(20, 120))), lang) for i, lang in enumerate(langs)]
    junk = [(1000 + i, "".join(draw.choices("XYZ!#%", k=400)), lang) for i, lang in enumerate(["en", "fr", None] * 5)]
    labels = spark.createDataFrame([(i, 1) for i in [*range(0, 500, 2), *range(500, 504), *range(560, 563)]], "doc_id int, quality int")
    judged = quality.judge(spark.createDataFrame(rows + junk, "doc_id long, text string, lang string"), labels).collect()
    assert len(judged) == len(rows + junk)
    assert all(r.keep for r in judged if 500 <= r.doc_id < 1000) and not any(r.keep for r in judged if r.doc_id >= 1000)
    assert {r.limit for r in judged if r.lang == "ja"} == {None}


def test_mix_meets_its_targets(spark, docs, no_docs, texts):
    sizes = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.least(F.col("id") % 7, F.lit(3)))).alias("source"), (F.col("id") % 40).alias("size"))
    rows = mixing.mix(sizes, ["doc_id"]).collect()
    assert sorted(rows, key=str) == sorted(mixing.mix(sizes.repartition(5), ["doc_id"]).collect(), key=str)
    taken = {s: sum(r.times * r["size"] for r in rows if r.source == s) for s in {r.source for r in rows}}
    assert all(abs(taken[r.source] - r.target) <= 20 and r.times <= 2 and r.target <= 2 * r.source_size for r in rows)
    total = sum(r["size"] for r in rows)
    assert abs(sum({r.source: r.target for r in rows}.values()) - 1.5 * total) < 1e-6 * total
    no_quality = spark.createDataFrame([], "_labelled long, _quality double")
    assert {r.doc_id for r in mixing.take_mix(docs, no_quality).collect()} <= set(texts)
    assert mixing.take_mix(no_docs, no_quality).count() == 0


def test_repeated_passages(docs, no_docs, texts):
    got, seen = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}, set()
    for i, text in texts.items():
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = len(re.findall("1+", "".join("01"[int(g)] for g in gone)))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == (len(data), gone.sum(), runs, hashlib.sha256(kept).hexdigest())
    assert repeats.remove_repeats(no_docs).count() == 0


def test_vectors_with_large_components_are_found(spark):
    draw = np.random.default_rng(2)
    rows = draw.integers(-9, 9, (40, 4)).astype("f8")
    rows[3, 1], rows[20, 0], rows[21, 0], rows[22, 2] = 2.0**22, -5e9, 3e15, 2.0**40
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.top_by_inner_product(table, lambda i: i % 10 == 0, 6).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = [[int(x) * 64 for x in v] for v in rows]
    for q in range(0, 40, 10):
        scores = [(-sum(a * b for a, b in zip(v, whole[q])), i) for i, v in enumerate(whole) if i != q]
        assert got[q] == [(i, -s if -(1 << 63) <= -s < 1 << 63 else None) for s, i in sorted(scores)[:6]]


def test_documents_that_share_an_id_are_told_apart(spark):
    draw = random.Random(9)
    texts = ["".join(draw.choices("abcdef", k=n)) for n in (500, 700, 300)]
    rows = [(1, texts[0]), (5, texts[1]), (5, texts[2] + texts[0][:200]), (7, texts[2]), (None, "x"), (None, "y" * 99)]
    got = {(r.doc_id, r.n_bytes): r.n_removed for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, 500): 0, (5, 700): 0, (5, 500): 200, (7, 300): 300, (None, 1): 0, (None, 99): 0}


def test_texts_full_of_secrets(spark):
    # All credentials here are made up for the test.
    draw, pieces, masked = random.Random(4), [], []
    for i in range(20_000):
        pieces += [draw.choice(["é", "plain ", "\n"]), f"token=abcdefgh{i}", " "]
        masked += [pieces[-3], "[secret]", " "]
    text = "".join(pieces)
    frame = spark.createDataFrame([(1, text, "a", 3)], "doc_id long, text string, secrets string, row int")
    row = credentials.mask_secrets(frame).first()
    assert row.text == "".join(masked) and (row.secrets, row.row) == ("a", 3)
    base = [f"assign:{m.start()}:{m.end()}" for m in re.finditer(r"token=[a-z0-9]+", text)]
    assert credentials.span_report(frame).first().base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()


def test_base_spans_equal_regular_expressions(spark):
    # Random characters of which made-up credentials consist.
    draw = random.Random(11)
    words = ["password", "API_KEY", "token", "é", "=", ":", " ", "'", '"', "AKIA", "Q7Q7", "abcdef0123456789", "hunter2hunter2", "-", "\n", "secret", "user=", "/"]
    texts = ["".join(draw.choices(words, k=draw.randint(0, 60))) for _ in range(400)]
    patterns = {"assign": (credentials.ASSIGN.replace("(?i)", ""), re.I | re.A), "access": ("AKIA[A-Z0-9]+", 0), "hex": ("[0-9a-f]+", 0)}
    least = {"assign": 8, "access": 16, "hex": 32}
    got = {r.doc_id: r for r in credentials.span_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        found = sorted((m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, (pattern, flags)) in enumerate(patterns.items())
                       for m in re.finditer(pattern, text, flags) if len(m[2] if kind == "assign" else m[0]) >= least[kind])
        assert got[i].base_sha256 == hashlib.sha256(",".join(x for *_, x in found).encode()).hexdigest()
