"""Token files, packing, neighbours, sharding, url rules and the classifier on small made-up rows."""

import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from seriesworks.config import fresh_dir
from seriesworks.llm import neighbours, packing, sharding, token_files, url_filter
from seriesworks.llm.encoding import Encoder, tokenizer_file

TEXTS = ["Hello world, hello  WORLD\n\n again", None, "", " lead", "trail ", "tab\t x \n y", "it's 'so' don't", "é é ñ ß",
         "a" * 3000, "word " * 5000, "<|endoftext|> x", "x y  z"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_by_words_equals_the_tokenizer(name):
    plain = Tokenizer.from_file(tokenizer_file(name))
    for kept in (3, 400_000):
        own = Encoder(tokenizer_file(name), kept)
        assert own.by_word
        for _ in range(2):
            assert [np.frombuffer(x, "<u4").tolist() for x in own.encode(TEXTS)] == [
                plain.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_the_tokenizer_gets_few_new_words_at_once():
    own, sizes = Encoder(tokenizer_file("word_bpe_49k.json")), []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return plain.encode_batch_fast(texts, **options)
    plain, own.tokenizer = own.tokenizer, Counted()
    text = " ".join(f"word{i}" for i in range(5000))
    assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert sum(sizes) >= 5000 and max(sizes) <= 1024


def test_the_tokenizer_gets_only_words_it_has_not_met():
    own, asked = Encoder(tokenizer_file("word_bpe_49k.json"), kept=50), []

    class Noted:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return plain.encode_batch_fast(texts, **options)
    plain, own.tokenizer = own.tokenizer, Noted()
    letters = [f"{a}{b}" for a in "bcdfghjklm" for b in "bcdfghjklm"]
    own.encode([" ".join(["start", *letters[:60]])])
    asked.clear()
    # More words than are kept: those known until now are still not asked for again.
    text = " ".join(["start", *letters])
    found = own.encode([text])
    assert sorted(asked) == sorted(f" {w}" for w in letters[60:])
    assert np.frombuffer(found[0], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark):
    docs = spark.createDataFrame([(90 - i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, part int")
    folder = fresh_dir(spark, "tokens")
    path = tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(docs.repartition(4), folder, path, end_id=2)
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}
    at = 0
    for i, ids in sorted((90 - i, ids) for i, ids in enumerate(Encoder(path).encode(TEXTS))):
        ids += np.array([2], "<u4").tobytes()
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (at, len(ids) // 4, zlib.crc32(ids))
        at += len(ids) // 4
    none = fresh_dir(spark, "tokens")
    token_files.write_token_files(docs.where("false"), none, path)
    assert token_files.read_token_files(spark, none).count() == 0


def test_packing_places_every_token_once(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, row int")
    rows = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=64, group_size=20).collect()
    fill, pieces = {}, {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    assert max(fill.values()) <= 64 and len(pieces) == len(docs.columns and TEXTS * 3)
    for own in pieces.values():
        own.sort()
        assert all(length == 64 for _, _, length in own[:-1])
        assert [start for _, start, _ in own] == [64 * i for i in range(len(own))]


def test_exchanges_save_bins():
    rng = np.random.default_rng(3)
    saved = 0
    for _ in range(60):
        lengths = rng.integers(8, 45, 60).tolist()
        first = packing.best_fit(lengths, 100)
        better = packing.improve([list(b) for b in first], lengths, 100)
        assert sorted(i for b in better for i in b) == list(range(60))
        assert all(sum(lengths[i] for i in b) <= 100 for b in better) and len(better) <= len(first)
        saved += len(first) - len(better)
    assert saved > 0


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 16)).astype(np.float32)
    vectors[50:120] = vectors[50]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, [None] * 16, 0), (None, [9.0] * 16, 0),
           (304, [9.0] * 3, 0), (305, [1e-30] * 16, 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, ids int").repartition(3)
    found = {}
    for r in neighbours.nearest(frame, frame.where("vec_id % 20 = 0"), k=5, block_size=64, group=1).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    x = np.vstack([vectors, np.full((1, 16), np.float32(1e-30))]).astype(float)
    ids = [*range(300), 305]
    assert sorted(found) == list(range(0, 300, 20))
    for q, best in found.items():
        scores = (x * x[q]).sum(axis=1)
        want = sorted((-s, i) for s, i in zip(scores, ids) if i != q)[:5]
        assert [best[n + 1][0] for n in range(5)] == [i for _, i in want]
        assert np.allclose([best[n + 1][1] for n in range(5)], [-s for s, _ in want], rtol=1e-14)


def test_no_vectors_or_queries(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 4.0])], "vec_id long, embedding array<double>")
    assert neighbours.nearest(frame.where("false"), frame).count() == 0
    assert neighbours.nearest(frame, frame.where("false")).count() == 0
    assert {(r.query_id, r.rank, r.vec_id) for r in neighbours.nearest(frame, frame).collect()} == {(0, 1, 1), (1, 1, 0)}


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(7)]
    full, less = sharding.lookup_table(names, 997), sharding.lookup_table(names[:-1], 997)
    sizes = np.bincount(full)
    assert sizes.max() - sizes.min() <= 1
    moved = sum(a != b for a, b in zip(full, less) if a != 6)
    assert moved < 0.25 * 997
    rows = spark.createDataFrame([(1, "a", 5), (1, "b", 6), (None, "c", 7)], "id int, shard string, slot int")
    placed = sharding.place_in_shards(rows, names, ["id"], 997).collect()
    assert len(placed) == 3 and len({r.shard for r in placed if r.id == 1}) == 1
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1000)


def test_url_rules(spark):
    urls = ["https://WWW.Example.NET/en/1?x", "http://example.net/de/", "http://a.example.com/de/x", "http://xnet/en/",
            "http://b.org/fr/#top", "http://b.org/FR/", "http://net", "no scheme", None, "http://x.cheap-pills.info/a",
            "http://cheap-pillsx.info/a", "http://cheap-pills.example.net/en/", "://", "http://a.net:80/x"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    rows = url_filter.judge_urls(pages, url_filter.SITE_RULES + url_filter.SPAM_PHRASES).collect()
    found = {r.page_id: (r.rule, r.verdict) for r in rows}
    none = (None, "allow")
    assert [found[i] for i in range(len(urls))] == [
        ("example.net/en/", "allow"), ("net/", "block"), ("example.com/de/", "block"), none, ("org/fr/", "allow"), none,
        none, none, none, (None, "block"), none, ("example.net/en/", "allow"), none, none]
    assert {r.page_id: r.host for r in rows}[0] == "www.example.net"


def test_url_verdicts_equal_plain_expressions(spark):
    # Made-up addresses on hosts of every kind, each twice.
    rng = np.random.default_rng(1)
    parts = ["casino", "news", "a", "net", "org", "example", "com", "fr", "de", "en", "pokers", "XXX", "80"]
    some = lambda sep, n: sep.join(rng.choice(parts, rng.integers(1, n)))
    urls = [f"http://{some('.', 5)}{rng.choice(['', ':80', '-x'])}/{some('/', 4)}{rng.choice(['', '?casino', '#xxx'])}" for _ in range(300)] * 2
    rules = url_filter.SITE_RULES + url_filter.SPAM_PHRASES
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    for row in url_filter.judge_urls(pages, rules).collect():
        address = re.split("[?#]", row.url[7:])[0]
        host, _, path = address.partition("/")
        fits = [r for r in rules if not r.phrase and f".{host.lower()}".endswith("." + r.text.split("/")[0])
                and f"/{path}".startswith("/" + r.text.partition("/")[2])]
        best = max(fits, key=lambda r: len(r.text), default=None)
        spam = set(re.split("[^a-z0-9]", address.lower())) & set(url_filter.UNWANTED_WORDS)
        assert (row.rule, row.verdict) == ((best.text, best.action) if best else (None, "block" if spam else "allow")), row
    assert url_filter.judge_urls(pages.where("false"), rules).count() == 0
