"""Spelling variants, collocations and the language model against brute-force versions on made-up texts."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from seriesworks.llm import hash_arrays, language_model, phrases, quality, spelling

SCHEMA = "doc_id long, text string, lang string, id int, key int, n int, word int"
LOWER = {k: k + 32 for k in range(65, 91)}


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, 1, 1, 1, 1) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few letters, so that many words are near each other, with odd rows."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(3, 8))) for _ in range(120)] + ["×÷×÷×", "Éabab", "éabab"]
    text = lambda: "".join(rng.choice(words[:1 + int(len(words) * rng.random() ** 3)]).title() + rng.choice("   \t.\n")
                           for _ in range(rng.randint(1, 60)))
    rows = [(text(), rng.choice(("en", "de", None, "und"))) for _ in range(150)]
    rows += [("chaina " * 20 + "chainb " * 8 + "chaibb " * 3, "en")]
    return rows + rows[:5] + [(None, "en"), ("", "en"), (" \t\n", None), (".;.", "de"), ("a" * 30_000, "en"), ("a" * 30_000 + " b", "en"),
                              ("a" * 29_999 + "b", "en"), ("a" * 30_000, "en"), ("x a a a a a x", "de")] * 3


@pytest.mark.parametrize("parts", [1, 7])
def test_spelling_forms(spark, texts, parts):
    counts = Counter(w.translate(LOWER) for t, _ in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    gaps, near = defaultdict(set), defaultdict(set)
    for w in words:
        for i in range(len(w)) if len(w) < 100 else ():
            gaps[w[:i], w[i + 1:]].add(w)
            if (shorter := w[:i] + w[i + 1:]) in words:
                near[w].add(shorter)
                near[shorter].add(w)
    for group in gaps.values():
        for w in group:
            near[w] |= group - {w}
    long = ["a" * 30_000, "a" * 29_999 + "b"]
    near[long[0]], near[long[1]] = {long[1]}, {long[0]}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: f for w, f in best.items() if words[f] >= 2 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        rows = spelling.spelling_forms(frame(spark, texts)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert len(rows) == len(words) > 60 and len(form) > 5 and any(root(w) != form[w] for w in form)
    assert {tuple(r) for r in rows} == {(w, form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None)
                                        for w, n in words.items()}


@pytest.mark.parametrize("tile", [2, 1024])
def test_collocations(spark, texts, tile, monkeypatch):
    monkeypatch.setattr(phrases, "TILE", tile)
    monkeypatch.setattr(phrases, "KEPT_PAIRS", 500)
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in texts:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    want = set()
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= 4}
        covered = {p[i:i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   if 100 * a >= 80 * own[p[i:i + k]]}
        rows = []
        for p, a in found.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        want |= {(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:9], 1)}
    got = phrases.collocations(frame(spark, texts), least_count=4, top=9).collect()
    assert len(got) == len(want) > 20 and {tuple(r) for r in got} == want


def test_language_model(spark, texts, monkeypatch):
    monkeypatch.setattr(hash_arrays, "SHARD_ROWS", 300)
    monkeypatch.setattr(hash_arrays.shard_bits, "__defaults__", (300,))
    monkeypatch.setattr(language_model, "KEPT", 200)
    split = lambda t: re.findall("[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) + [None]
    learned = [split(t) for t, _ in texts[:100]]
    words, pairs = Counter(w for t in learned for w in t), Counter(p for t in learned for p in zip([0, *t], t))
    before, follow = Counter(b for _, b in pairs), defaultdict(Counter)
    for (a, b), n in pairs.items():
        follow[a][b] = n
    of_pairs = language_model.discounts(*[list(pairs.values()).count(k) for k in range(1, 5)])
    of_words = language_model.discounts(*[list(before.values()).count(k) for k in range(1, 5)])
    left = sum(of_words[min(n, 3)] for n in before.values()) / len(pairs)

    def probability(a, b):
        alone = max(before[b] - of_words[min(before[b], 3)], 0) / len(pairs) + left / (len(words) + 1)
        if a not in follow:
            return alone
        n, total = follow[a][b], follow[a].total()
        return max(n - of_pairs[min(n, 3)], 0) / total + sum(of_pairs[min(k, 3)] for k in follow[a].values()) / total * alone
    known = list(words)
    assert math.isclose(sum(probability(known[3], w) for w in known) + probability(known[3], "unmet"), 1)

    documents = frame(spark, texts)
    rows = {r.doc_id: r for r in language_model.score(documents, language_model.train(documents.where("doc_id < 100"))).collect()}
    assert len(rows) == len(texts)
    for i, (text, _) in enumerate(texts):
        own = split(text)
        score = sum(math.log10(probability(a, b)) for a, b in zip([0, *own], own))
        alone = sum(math.log10((words[w] + 1) / (words.total() + len(words) + 1)) for w in own)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(own), sum(w in words for w in own))
        assert math.isclose(rows[i].score, score, rel_tol=1e-9) and math.isclose(rows[i].base_score, alone, rel_tol=1e-9)


def test_pairs_are_counted_alike_for_numbers_of_any_size():
    rng = np.random.default_rng(3)
    first, second, n = rng.integers(0, 9, 500), rng.integers(0, 9, 500), rng.integers(1, 5, 500)
    small, large = (hash_arrays.count_pairs(first + add, second, n) for add in (0, 1 << 33))
    assert (small[0] + (1 << 33) == large[0]).all() and (small[1] == large[1]).all() and (small[2] == large[2]).all()
    assert (hash_arrays.count_pairs(first, second)[2] == hash_arrays.count_pairs(first + (1 << 33), second)[2]).all()


def test_no_documents(spark):
    empty = frame(spark, [("x", "en")]).where("false")
    assert spelling.spelling_forms(empty).count() == 0
    assert phrases.collocations(empty).count() == 0
    model = language_model.train(empty)
    assert language_model.score(empty, model).count() == 0
    row = language_model.score(frame(spark, [("never met", "en")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0.0, 0.0)


def test_quality_without_labels_or_documents(spark):
    documents = frame(spark, [("some text", "en"), (None, "en")])
    labels = spark.createDataFrame([(77, 1)], "doc_id long, quality int")
    for docs, known in ((documents, labels), (documents, labels.where("false")), (documents.where("false"), labels)):
        network = quality.train(docs, known)
        assert [r.score for r in quality.score(documents, network).collect()] == [0.5, 0.5]
        assert quality.keep_above(docs, network, 0.3).count() == docs.count()
