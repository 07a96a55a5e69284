"""Text operators against plain Python versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import pickle
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tabmend.llm import decontaminate, language, packing, range_coder, repeats, reputation, secrets, simhash, toxicity
from tabmend.llm.components import connected_components
from tabmend.llm.token_files import read_tokens, write_tokens
from tabmend.llm.tokens import Tokenizer, tokenizer_path

PROSE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
# Made up for the tests: odd texts, copies, one very long text, and an extra column that clashes with results.
TEXTS = [
    None, "", "  \n\t", "A", "a b", PROSE, PROSE, PROSE.upper(), PROSE + " sixteen", "x " * 30_000,
    "Ünïcode ΣΑΣ İ \u0301 текст it's 12²", "intro " + PROSE * 4, "outro " + PROSE * 4 + " end",
]
SCHEMA = "doc_id long, text string, lang string, source string, component_id long, benchmark string, n_chars long"


def rows(texts):
    return [(i, t, None if i % 5 == 4 else "en", None if i % 3 == 2 else "s", 7, "b", len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*rows(TEXTS), (5, PROSE, "en", "s", 7, "b", 1), (None, "no id", None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, empty):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    texts = dict(enumerate(TEXTS))
    prints = {r["doc_id"]: r["fp"] % 2**64 for r in found}
    assert all(prints[i] == plain_simhash(t) for i, t in texts.items())
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            group[a] = min(group[b] for b in texts if bin(prints[a] ^ prints[b]).count("1") <= 2)
    assert {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] is not None} == group
    assert simhash.near_duplicates(empty).count() == 0
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted(set(group.values()))


def test_near_duplicates_with_shared_and_missing_ids(spark):
    rows = [(1, PROSE), (2, PROSE), (2, "another text"), (3, "another text"), (None, "a third"), (None, "a third"), (None, PROSE)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, PROSE), (2, "another text"), (None, "a third")])


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-(2**63), 2**63 - 1, 40)
    flips = [int(b) ^ sum(1 << int(x) for x in rng.choice(63, rng.integers(0, 4), False)) for b in base for _ in range(8)]
    values = sorted({int(b) for b in base} | set(flips) | {0, -1, 1, 3})
    expected = {(a, b) for a in values for b in values if a < b and bin((a ^ b) % 2**64).count("1") <= 2}
    found = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long")).collect()
    assert {(r["a"], r["b"]) for r in found} == expected


def plain_contamination(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, ids = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        n = min(13, len(w))
        windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else ()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                ids.add(str(item))
    return len(own), len(hit), sorted(ids)


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_benchmark_hits(spark, docs, empty, block_bytes):
    items = [(1, PROSE), (2, "a b"), (3, None), (4, ""), (10, "Seven EIGHT, nine"), (None, "a"), (1, PROSE)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.benchmark_hits(docs, benchmark, block_bytes=block_bytes)
    known = [i for i in items if i[0] is not None]
    for r in found.collect():
        hits = r["benchmark"]
        covered = sum(h["end"] - h["start"] for h in hits["ranges"])
        assert (hits["n_words"], covered, hits["items"]) == plain_contamination(r["text"], known)
    assert decontaminate.benchmark_hits(empty, benchmark).count() == 0
    assert decontaminate.benchmark_hits(docs, benchmark.limit(0)).where("size(benchmark.items) > 0").count() == 0


def test_window_set_is_small(spark):
    """The windows of a benchmark take a bounded multiple of its text."""
    rng = np.random.default_rng(4)
    items = [(str(i), " ".join(f"w{k}" for k in rng.zipf(1.3, 400) % 50_000)) for i in range(500)]
    size = sum(len(text) for _, text in items)
    assert len(pickle.dumps(decontaminate.WindowSet(items), 5)) < 12 * size


def test_repeats(docs, empty):
    size = repeats.MIN_BYTES
    data = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    seen = Counter(t[i : i + size] for _, t in data for i in range(len(t) - size + 1))
    expected = []
    for doc, text in data:
        gone = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if seen[text[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        expected.append((str(doc), len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    found = repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted(expected)
    assert repeats.remove_repeats(empty).count() == 0


def test_secrets(spark, empty):
    # All credentials here are invented.
    hexes, access = "0123456789abcdef" * 2, "AKIA" + "Q7" * 8
    texts = [
        f'é password = "{hexes}" and {access}', "secret=token: abcdefghij", "TOKEN='short'", None, "",
        f"{hexes}{hexes} x", "mine: Zx9" + "aB3" * 9, "copied Qq1" + "cD4" * 9, "also copied Qq1" + "cD4" * 9,
    ]
    docs = spark.createDataFrame([(i, t, f"s{i}", 0) for i, t in enumerate(texts)], "doc_id long, text string, source string, row int")
    found = {r["doc_id"]: [(s["start"], s["end"], secrets.KINDS[s["kind"]]) for s in r["spans"]] for r in secrets.find_secrets(docs).collect()}
    assert found[0] == [(2, 2 + 12 + 32, "assign"), (14, 46, "hex"), (52, 72, "access")]
    assert found[1] == found[2] == found[3] == found[4] == found[7] == found[8] == []
    assert found[5] == [(0, 64, "hex")]
    assert [kind for *_, kind in found[6]] == ["random"]
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs).collect()}
    assert clean[0] == 'é [redacted]" and [redacted]' and clean[3] is None and clean[7] == texts[7]
    assert secrets.find_secrets(empty).count() == secrets.redact_secrets(empty).count() == 0


def plain_spans(text):
    """Start, end and kind of the credential patterns, by their places in the text."""
    found = []
    for kind, pattern, group, least in secrets.PATTERNS:
        found += [(*m.span(), kind) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return sorted(found, key=lambda s: (s[0], secrets.KINDS.index(s[2])))


def test_secret_counts_and_digests_match_plain_search(spark, odd):
    """All columns of the report, over whole texts."""
    texts = dict(map(tuple, spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()))
    some = 0
    for r in secrets.secret_spans(spark, odd).collect():
        base = plain_spans(texts[r["doc_id"]])
        some += len(base)
        listed = ",".join(f"{kind}:{start}:{end}" for start, end, kind in base)
        assert [r[f"n_{name}"] for name in secrets.KINDS[:3]] == [sum(s[2] == name for s in base) for name in secrets.KINDS[:3]]
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert set(listed.split(",")) - {""} <= set(r["spans"].split(","))
    assert some > 0


def test_many_secrets_in_one_text(spark):
    """Time grows with the text; mirrors of a document leave its key live. All credentials are invented."""
    text = "é😀 line " * 600 + " ".join(f"token={i:010d} and secret: {i:032x}" for i in range(20_000)) + " end"
    rows = [(1, text, "a"), (2, "key Zx9" + "aB3" * 9, "a"), (3, "key Zx9" + "aB3" * 9, "b"), (4, "x" * 1_000_000, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(docs).collect()}
    expected, at = [], 0
    for start, end, _ in plain_spans(text):
        if start > at:
            expected.append(text[at:start])
        at = max(at, end)
    assert clean[1] == secrets.PLACEHOLDER.join([*expected, text[at:]])
    assert clean[2] == clean[3] == "key " + secrets.PLACEHOLDER and clean[4] == rows[3][1]


def test_components_with_a_hub(spark):
    links = [(0, i) for i in range(1, 500)] + [(i, i + 1) for i in range(1000, 1040)] + [(499, 600), (None, 3), (7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in [*range(1, 500), 600]} | {i: 1000 for i in range(1001, 1041)}


def test_toxicity_features_of_a_long_run_of_letters():
    text = "好" * 1_000_000 + " you id1ot " + "idiot " * 100_000
    found = dict(zip(toxicity.FEATURES, toxicity.text_features(text, frozenset({"idiot"}))))
    assert found["lexicon_count"] == 100_000 and found["hidden_rate"] * 100_004 == pytest.approx(1, rel=1e-3)
    assert found["aimed_rate"] * 100_004 == pytest.approx(4, rel=1e-3)


def test_packing(docs, empty):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    placed = packing.pack_documents(docs).collect()
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in enumerate(TEXTS)}
    for r in (r for r in placed if r["doc_id"] is not None):
        piece = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["start"] == 4096 * r["piece"] and r["ids_crc32"] == zlib.crc32(piece.tobytes())
    assert all(len(r["ids"]) == 4 * r["length"] and zlib.crc32(r["ids"]) == r["ids_crc32"] for r in placed)
    for sequence in {r["sequence_id"] for r in placed}:
        at = 0
        for r in sorted((r for r in placed if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 4096
    assert packing.pack_documents(empty).count() == 0


def test_pieces_without_id_are_packed_in_several_groups(spark):
    pieces = spark.range(400).selectExpr("cast(null as long) doc_id", "0 piece", "4096L length", "id number")
    placed = packing.pack(pieces, group_pieces=100).selectExpr("sequence_id % 4 as group").groupBy("group").count()
    sizes = [r["count"] for r in placed.collect()]
    assert sum(sizes) == 400 and len(sizes) == 4 and max(sizes) < 200


def test_best_two_fit_replaces_the_smallest():
    # 6 + 3 leaves 1 of 10; 3 goes back for 2 + 2.
    bins, offsets, n = packing.best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert n == 2 and sorted(np.bincount(bins, weights=[6, 3, 2, 2])) == [3, 10]
    lengths = np.random.default_rng(0).integers(1, 4097, 3000)
    bins, offsets, n = packing.best_two_fit(lengths)
    first_fit = []
    for size in sorted(lengths.tolist(), reverse=True):
        k = next((k for k, gap in enumerate(first_fit) if gap >= size), len(first_fit))
        first_fit[k:k + 1] = [(first_fit[k] if k < len(first_fit) else 4096) - size]
    assert np.bincount(bins, weights=lengths).max() <= 4096 and n <= len(first_fit)


@pytest.mark.parametrize("ids", [[], [7], [0] * 3000, list(range(0, 65536, 13)), [1, 2, 3] * 900 + [65535]])
def test_range_coder_round_trip(ids):
    coded = range_coder.encode(np.array(ids, np.int64), 512)
    assert range_coder.decode(coded).tolist() == ids


def test_range_coder_learns_across_blocks():
    """Ids that follow from nothing before them take little more than their entropy, also in short blocks."""
    share = 1 / np.arange(1, 5001)
    share /= share.sum()
    ids = np.random.default_rng(7).choice(5000, 400_000, p=share)
    coded = range_coder.encode(ids, 1000)
    assert (range_coder.decode(coded) == ids).all()
    assert 8 * len(coded) < 1.06 * len(ids) * -(share * np.log2(share)).sum()


def test_range_coder_finds_damage():
    coded = bytearray(range_coder.encode(np.arange(3000) % 977))
    coded[len(coded) // 2] ^= 4  # damaged on purpose
    with pytest.raises(range_coder.CorruptBlock):
        range_coder.decode(bytes(coded))
    with pytest.raises(ValueError):
        range_coder.encode(np.array([70_000]))


def test_token_files(spark, docs, empty, scratch):
    write_tokens(docs, f"{scratch}/a", tokenizer_path())
    found = read_tokens(spark, f"{scratch}/a").orderBy("start").collect()
    tokenizer, at = Tokenizer.from_file(tokenizer_path()), 0
    expected = sorted(docs.select("doc_id", "text").collect(), key=lambda r: -1 if r["doc_id"] is None else r["doc_id"])
    for r, doc in zip(found, expected, strict=True):
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [2]
        assert (r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (doc["doc_id"], at, ids)
        at += len(ids)
    write_tokens(empty, f"{scratch}/b", tokenizer_path())
    assert read_tokens(spark, f"{scratch}/b").count() == 0


def test_language(spark, sf001, docs, empty):
    held = language.held_out
    every = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.train(every.where(~held(every["doc_id"])))
    tested = language.identify(every.where(held(every["doc_id"])), model)
    assert tested.where("lang = lang_pred").count() > 0.97 * tested.count()
    odd = language.identify(docs, model)
    assert odd.where("text is null or trim(text) = ''").select("lang_pred", "lang_score").distinct().collect() == [("und", 0.0)]
    assert odd.columns == [*docs.columns, "lang_pred", "lang_score"] and odd.count() == docs.count()
    assert language.train(empty) is None and language.identify(docs, None).where("lang_pred <> 'und'").count() == 0


def test_toxicity(spark, sf001, docs):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    every = spark.read.parquet(f"{sf001}/documents.parquet")
    scored = toxicity.score_toxicity(every, labels).join(labels, "doc_id")
    means = {r["toxic"]: r["m"] for r in scored.groupBy("toxic").agg({"score": "avg"}).toDF("toxic", "m").collect()}
    assert means[1] > 0.4 > 0.1 > means[0]
    assert toxicity.score_toxicity(docs, labels.limit(0)).where("score = 0").count() == docs.count()
    assert len(toxicity.text_features(None, frozenset())) == len(toxicity.FEATURES)


def test_toxicity_scores_keep_the_share_of_a_class(spark):
    """One in ten of texts that look alike is toxic, although the sample holds as many of either class."""
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("all the same").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    scores = toxicity.score_toxicity(docs, labels, per_class=50).agg(F.min("score"), F.max("score")).first()
    assert list(scores) == pytest.approx([0.1, 0.1])


def test_url_rules_and_reputation(spark):
    urls = [
        "http://A.example.COM/en/x?y", "https://www.example.com/en/", "http://a.net/es/1", "http://com", "http://com/", None,
        "no scheme", "x://h?q://b/", "http://bad.org/1", "http://good.org/1", "http://new.org/",
    ]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)] + [(100 + i, f"http://bad.org/{i}", "h") for i in range(400)]
                                  + [(1000 + i, f"http://good{i % 9}.org/{i}", "h") for i in range(900)], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([(100 + i, True) for i in range(400)] + [(1000 + i, i % 50 == 0) for i in range(900)] + [(None, True), (0, None)], "page_id long, bad boolean")
    found = {r["page_id"]: r for r in reputation.judge_urls(pages, outcomes).collect()}
    assert len(found) == pages.count()
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"]) for i in range(len(urls))] == [
        ("a.example.com", "/en/x", "example.com/en/", "block"),
        ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("a.net", "/es/1", "net/es/", "block"),
        ("com", "", None, "allow"),
        ("com", "/", "com/", "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("h", "", None, "allow"),
        ("bad.org", "/1", None, "block"),
        ("good.org", "/1", None, "allow"),
        ("new.org", "/", None, "allow"),
    ]
    assert {r["verdict"] for i, r in found.items() if i >= 1000} == {"allow"}
    assert reputation.judge_urls(pages, outcomes.limit(0)).where("rule is null and verdict = 'block'").count() == 0
