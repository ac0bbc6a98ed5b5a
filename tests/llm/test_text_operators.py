"""Operators on texts, each against a plain version or cases worked out by hand."""

import base64
import hashlib
import os
import random
import time
from itertools import combinations

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from cohortlens.llm import merkle, quality, secret_scan, sentence_pieces, sharding, simhash, toxicity
from cohortlens.llm.components import connected_components
from cohortlens.llm.piece_encoder import PieceEncoder

# Rows with nulls, blank and long texts, repeats, and columns whose names operators use inside.
ODD = [(1, None, "a", 1), (2, "", None, 2), (3, " \n\t ", "a", 3), (4, "word " * 40_000, "b", 4),
       (5, "Same text here, twice over.", "b", 5), (5, "Same text here, twice over.", "b", 5),
       (6, "Same text here, twice over.", None, 6), (7, "zażółć 漢字 🙂\0", "a", None)]
COLUMNS = "doc_id long, text string, source string, mix int"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, COLUMNS).withColumn("bits", F.lit("x")).withColumn("toxicity", F.lit(1))


@pytest.fixture(scope="module")
def none(odd):
    return odd.where("false")


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    with open(model_path, "rb") as file:
        encoder = PieceEncoder(file.read())
    random.seed(3)
    letters = "aeio tthe  \n\n  12=-_/.,'\"ßéñ漢字🙂▁ABC\t\0"
    texts = ["", " ", "a" * 300, " " * 35, "<s>", "x" + " " * 40 + "y"] + [
        "".join(random.choices(letters, k=random.randrange(60))) for _ in range(3000)] + [
        "".join(library.id_to_piece(random.randrange(259, 32000)) for _ in range(8)) for _ in range(1000)]
    for text in texts:
        ids = library.encode(text, add_bos=True, add_eos=True)
        packed = encoder.encode(text)
        assert [int.from_bytes(packed[i:i + 4], "little") for i in range(0, len(packed), 4)] == ids, text
        assert encoder.decode(packed) == library.decode(ids), text


def test_pieces_of_odd_rows(odd, none, model_path):
    rows = sentence_pieces.encode_texts(odd, model_path).collect()
    assert len(rows) == len(ODD)
    by_id = {r.doc_id: r for r in rows}
    assert len(by_id[1].ids) == len(by_id[2].ids) == 8 and by_id[1].decoded == ""
    assert by_id[4].decoded == "word " * 40_000
    assert sentence_pieces.with_digests(none, model_path).collect() == []


def plain_fingerprint(text: str, size: int) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text)
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_plain_count():
    for text in ["", "One", "one TWO", "a b c d e a b c", "É é x\x1cy z", "w " * 500 + "end"]:
        assert simhash.fingerprint(text, 3) % (1 << 64) == plain_fingerprint(text, 3), text


@pytest.mark.parametrize("crowded", [4096, 8])
def test_close_fingerprints_are_joined(spark, monkeypatch, crowded):
    """Dense and sparse fingerprints against a comparison of all pairs; small places split too."""
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for centre in list(prints)[:5]:
        for _ in range(60):
            centre ^= 1 << rng.randrange(64)
            prints.add(centre ^ 1 << rng.randrange(12))
    prints |= {0, (1 << 64) - 1, 3, 1 << 63}
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in combinations(prints, 2):
        if (a ^ b).bit_count() <= 2:
            root[find(a)] = find(b)
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in signed.values()], "bits long"))
    found = {r.node: r.root for r in connected_components(links).collect()}
    label = {p: found.get(s, s) for p, s in signed.items()}
    assert len({(label[p], find(p)) for p in prints}) == len(set(label.values())) == len({find(p) for p in prints})


def test_groups_of_odd_rows(odd, none):
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(odd).collect()}
    assert groups == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 5), (7, 7)}
    kept = simhash.keep_one_of_each_group(odd)
    assert kept.columns == odd.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 7]
    assert simhash.keep_one_of_each_group(none).collect() == []


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 100), (51, 50), (50, 51)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {50: 50, 51: 50}


# Made-up credentials for the tests below.
KEY = b"\x30\x82\x00\x24" + b"\x02\x01\x00" + b"\x30\x05\x06\x03\x2a\x03\x04" + b"\x04\x18" + bytes(range(24))
ENCRYPTED_KEY = (b"\x30\x3b" + b"\x30\x17" + b"\x06\x09\x2a\x86\x48\x86\xf7\x0d\x01\x05\x0d" + b"\x30\x0a\x04\x08" + bytes(8)
                 + b"\x04\x20" + bytes(range(32)))
TOKEN = ".".join(base64.urlsafe_b64encode(part).decode().rstrip("=") for part in (b'{"alg":"HS256"}', b'{"sub":"made up"}', b"signature"))


def test_secrets_by_pattern_and_structure():
    key = base64.b64encode(KEY).decode()
    cases = {
        "no secrets here: token = short": [],
        "é password: 'hunter2hunter2'": [("assign", 2, 27)],
        "API_KEY=abcdefgh next": [("assign", 0, 16)],
        "token: secret : abcdefghij": [],  # the first match is too short and uses up the second name
        "AKIAABCDEFGHIJKL AKIASHORT": [("access", 0, 16)],
        "f" * 31 + " " + "0123456789abcdef" * 2: [("hex", 32, 64)],
        f"x {key} y": [("private_key", 2, 2 + len(key))],
        f"x {key[:44]}\n{key[44:]} y": [("private_key", 2, 3 + len(key))],
        f"x {key[:-8]}AAAAAAAAAAAAAAAA y": [],  # lengths that don't add up
        KEY.hex(): [("hex", 0, 2 * len(KEY)), ("private_key", 0, 2 * len(KEY))],
        f"see {TOKEN}": [("signed_token", 4, 4 + len(TOKEN))],
        f"keys.{TOKEN}": [("signed_token", 5, 5 + len(TOKEN))],
        "eyJhbGciOi.eyJzdWIi.c2ln": [],  # no whole header
    }
    for text, spans in cases.items():
        assert secret_scan.find_secrets(text) == spans, text
    assert secret_scan.redact("a password=abcdefgh1 b") == "a [removed] b"


@pytest.mark.parametrize("more", range(3))  # with two, one and no padding characters
@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\n    ", "\\n", " "])
def test_keys_end_where_their_lengths_say(more, line_break):
    """Made-up keys of either form, between marks, quotes or plain words."""
    def part(data):
        return len(data).to_bytes(4, "big") + data

    data = bytes(range(100 + more))
    plain = b"\x30\x81" + bytes([12 + len(data)]) + KEY[4:14] + b"\x04" + bytes([len(data)]) + data
    openssh = b"openssh-key-v1\0" + part(b"none") * 2 + part(b"") + (1).to_bytes(4, "big") + part(data) + part(data)
    for whole in (plain, openssh):
        key = base64.b64encode(whole).decode()
        key = line_break.join(key[k:k + 64] for k in range(0, len(key), 64))
        for before, after in (("-----BEGIN PRIVATE KEY-----", "-----END PRIVATE KEY-----"), ("see", "and more"), ("", "")):
            text = before + line_break + key + line_break + after
            start = len(before + line_break)
            assert secret_scan.find_secrets(text) == [("private_key", start, start + len(key))], text


@pytest.mark.parametrize("line_break", ["", "\n", "\r\n", "\n    ", "\\n", " "])
@pytest.mark.parametrize("upper", [False, True])
def test_keys_in_hexadecimal(upper, line_break):
    """Made-up keys in either case; the last line is shorter than a plain run must be."""
    openssh = b"openssh-key-v1\0" + (b"\0\0\0\4none") * 2 + b"\0\0\0\0" + b"\0\0\0\1" + (b"\0\0\0\x08" + bytes(8)) * 2
    for whole in (KEY, ENCRYPTED_KEY, openssh):
        key = whole.hex().upper() if upper else whole.hex()
        key = line_break.join(key[k:k + 60] for k in range(0, len(key), 60))
        text = f"key:\n{key}\nadd more"
        assert ("private_key", 5, 5 + len(key)) in secret_scan.find_secrets(text), text
        assert secret_scan.redact(text) == "key:\n[removed]\nadd more"
    assert secret_scan.find_secrets(KEY.hex().upper() + "AB") == []  # longer than its lengths say


def test_many_key_starts_take_linear_time():
    """Made-up starts of keys without an end, and whole keys, line after line."""
    key = base64.b64encode(KEY).decode()
    openssh = base64.b64encode(b"openssh-key-v1\0" + b"\0\0\0\4none" * 8).decode()
    for line, is_key in ((key[:44], False), (key, True), (openssh, False)):
        times = []
        for copies in (1000, 8000):
            began = time.process_time()
            found = secret_scan.find_secrets(f"{line}\n" * copies)
            times.append(time.process_time() - began)
            assert sum(kind == "private_key" for kind, _, _ in found) == copies * is_key
        assert times[1] < 24 * times[0] + 0.1


def test_encrypted_keys():
    """Made-up keys; a digest with the name of its method has nearly the same form."""
    key = base64.b64encode(ENCRYPTED_KEY).decode()
    assert secret_scan.find_secrets(f"x {key} y") == [("private_key", 2, 2 + len(key))]
    digest = base64.b64encode(b"\x30\x21\x30\x09\x06\x05\x2b\x0e\x03\x02\x1a\x05\x00\x04\x14" + bytes(20)).decode()
    assert secret_scan.find_secrets(f"x {digest} y") == []


def test_secrets_of_odd_rows(odd, none):
    assert all(r.spans == [] for r in secret_scan.secret_spans(odd).collect())
    clean = secret_scan.without_secrets(odd)
    assert clean.columns == odd.columns
    assert sorted(map(str, clean.select("text").collect())) == sorted(map(str, odd.select("text").collect()))
    assert secret_scan.secret_spans(none).collect() == []


def test_maximal_segments_against_all_segments():
    """Each segment found is the best of all that don't touch better ones."""
    rng = random.Random(1)
    for _ in range(200):
        values = [rng.choice([-3, -1, -1, 2, 4]) for _ in range(rng.randrange(1, 12))]

        def best(start, end):
            if start >= end:
                return []
            score, neg, i, j = max(((sum(values[i:j]), i - j, -i, j) for i in range(start, end) for j in range(i + 1, end + 1)))
            i = -i
            return [] if score <= 0 else best(start, i) + [(i, j - 1, score)] + best(j, end)

        found = toxicity.maximal_segments([(k, v) for k, v in enumerate(values)], 0.0)
        assert [s for *_, s in found] == [s for *_, s in best(0, len(values))]


def test_toxicity_of_held_out_and_odd_rows(spark, odd, none):
    """Invented words mark the toxic texts; the classifier must find them in texts it hasn't seen."""
    rng = random.Random(2)
    plain, bad = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(10)], ["grumbel", "snorfle"]
    rows = []
    for i in range(400):
        words = rng.choices(plain, k=60)
        if i % 8 == 0:
            words[20:20] = [rng.choice(bad)]
            words[25:25] = [rng.choice(bad)]
        rows.append((i, " ".join(words), int(i % 8 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.where("doc_id < 300"))
    scored = toxicity.with_toxicity(docs.where("doc_id >= 300"), model).collect()
    assert all((r.toxicity.score >= toxicity.REJECTED_FROM) == bool(r.toxic) for r in scored)
    passage = next(r for r in scored if r.toxic).toxicity.passages[0]
    assert passage.end > passage.start >= 0
    labels = docs.select("doc_id", "toxic").withColumn("text", F.lit("clash"))
    kept = toxicity.without_toxic(odd, labels)
    assert kept.columns == odd.columns and kept.count() == len(ODD)
    assert toxicity.without_toxic(none, labels).count() == 0
    assert toxicity.without_toxic(odd, labels.where("false")).count() == len(ODD)
    enriched = toxicity.fit(docs.where("toxic = 1 OR doc_id % 8 = 1"))  # half of these are toxic
    assert toxicity.with_toxicity(docs.where("toxic = 0"), enriched).where(F.col("toxicity.score") >= toxicity.REJECTED_FROM).isEmpty()


def test_quality_of_held_out_and_odd_rows(spark, odd, none):
    """Half-broken texts of many symbols against plain prose."""
    rng = random.Random(4)
    words = ["alpha", "beta", "gamma", "delta", "river", "stone", "cloud"]
    rows = [(i, " ".join(rng.choice(words) + ("###" if i % 6 == 0 else "") for _ in range(50)), int(i % 6 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_on_labels(docs, docs.select("doc_id", "quality"))
    held_out = quality.with_quality(docs.where(quality.fold("doc_id", 3) == 1).withColumnRenamed("quality", "label"), model).collect()
    assert sum((r.quality >= 0.5) == bool(r.label) for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.quality <= 1 for r in quality.with_quality(odd, model).collect())
    empty = quality.fit_on_labels(none, docs.select("doc_id", "quality").where("false"))
    assert {r.quality for r in quality.with_quality(odd, empty).collect()} == {0.5}


def test_merkle_fingerprints(spark):
    def prints(*texts):
        rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
        return [r.p for r in rows.select("i", merkle.fingerprint(F.col("text")).alias("p")).orderBy("i").collect()]

    base = "First line, with two phrases.\nSecond line.\n\nThird line in a new section."
    a, same, edit, space, none, empty = prints(base, base, base.replace("Second", "Other"), base + " ", None, "")
    assert a == same and none == empty and len({a, edit, space, empty}) == 4
    assert [p.partition(":")[2].count(" ") + 1 for p in prints("One, two, three.", "x" * 64, "x" * 65)] == [3, 2, 3]
    pair = spark.createDataFrame([(a, edit, empty)], "a string, b string, e string").select(
        merkle.likeness(F.col("a"), F.col("b")), merkle.likeness(F.col("a"), F.col("a")), merkle.likeness(F.col("e"), F.col("e")),
        merkle.changed_paragraphs(F.col("a"), F.col("b")), merkle.changed_paragraphs(F.col("a"), F.col("a"))).first()
    assert 0.5 < pair[0] < 1 and pair[1] == pair[2] == 1 and pair[3] == [1] and pair[4] == []


def test_edits_take_the_next_document(spark, odd, none):
    more = odd.select("doc_id", "text").union(spark.range(100, 400).select(F.col("id") * 7, F.concat(F.lit("Text no. "), "id")))
    found = sorted(merkle.compare_with_next(more).collect(), key=lambda r: -r.doc_id)
    texts = [r.text or "" for r in more.orderBy(F.desc("doc_id")).collect()]
    assert len(found) == len(texts)
    edits = []
    for text, after in zip(texts, texts[1:] + texts[:1]):
        cut = len(text) // 3
        edits.append(hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest())
    assert sorted(r.edited_sha256 for r in found) == sorted(edits)
    assert [r.edited_sha256 for r in found[:300]] == edits[:300]
    assert merkle.compare_with_next(none).count() == 0


def test_shards_fit_and_hold_all_rows(spark, odd, none):
    copies = spark.range(300).select(F.lit(9).cast("long").alias("doc_id"), F.lit("x" * 100).alias("text"))
    rows = odd.select("doc_id", "text").union(copies).union(spark.range(500).select("id", F.repeat(F.lit("ab"), F.col("id").cast("int") % 50)))
    shards = {}
    placed = sharding.shard(rows, "doc_id", "text", limit=2000).collect()
    for r in placed:
        shards.setdefault(r.shard, []).append(r)
    assert len(placed) == rows.count()
    for members in shards.values():
        size = sum(r.bytes for r in members)
        assert (size <= 2000 or len(members) == 1) and {(r.shard_bytes, r.shard_rows) for r in members} == {(size, len(members))}
    assert {r.shard for r in sharding.shard(odd, "doc_id", "text").collect()} == {""}
    assert sharding.shard(none, "doc_id", "text").collect() == []




def test_different_texts_that_share_an_id_are_both_kept(spark):
    rows = [(1, "one two three four five six seven"), (1, "quite another text with other words in it"),
            (1, "one two three four five six seven"), (2, "one two three four five six seven")]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted(set(rows[:2]))


def test_toxic_passages_behind_letters_that_change_length():
    model = toxicity.ToxicityModel(words={"idiot": 5.0, "\u0939\u093f\u0928": 5.0}, share=0.1)  # made-up scores
    text = "\u0130stanbul \u0130zmir idiot idiot end"
    score, starts, ends, _ = toxicity.scorer(model)(text)
    assert score > 0.9 and text[starts[0]:ends[0]] == "idiot idiot"
    text = "a \u0939\u093f\u0928 \u0939\u093f\u0928 b"  # words with vowel signs stay whole
    _, starts, ends, _ = toxicity.scorer(model)(text)
    assert text[starts[0]:ends[0]] == text[2:-2]


def test_segments_of_long_texts_take_linear_time():
    import time

    def seconds(n):
        start = time.perf_counter()
        found = toxicity.maximal_segments([(k * 30, 2.0) for k in range(n)], 0.1)
        assert len(found) == n
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(200_000) < 30 * max(seconds(20_000), 0.01)
