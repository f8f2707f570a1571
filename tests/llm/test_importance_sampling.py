import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from lotpulse.llm import importance_sampling
from lotpulse.llm.importance_sampling import GainPlanes, WordBuckets, draw_like_target


def buckets(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [zlib.crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]


def plain_draw(docs, target, percent, min_words):
    """Scores by a plain sum over words, and the ranks of the highest."""
    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(buckets(text))
    for text in target:
        wanted.update(buckets(text))
    s_all, t_all = corpus.total() + 10_000, wanted.total() + 10_000
    rows = []
    for i, text in docs:
        found = buckets(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in found)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((-r[3], r[0]) for r in rows if r[1] >= min_words)
    ranks = {i: k + 1 for k, (_, i) in enumerate(able[: len(able) * percent // 100])}
    return {(*r, ranks.get(r[0])) for r in rows}


def test_draw_equals_a_plain_sum_over_words(spark, documents):
    rng = np.random.default_rng(5)
    vocabulary = ["Straße", "naïve", "x1", "THE", "the", "a", "engine", "wheel", "cup", "tea", "日本", "b-c"]
    docs = [(i, " ".join(rng.choice(vocabulary, rng.integers(0, 60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "?! ..."), (303, "tea " * 5000), (304, "x" * 5000)]
    target = ["tea cup tea", None, "The tea; the CUP"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")
    got = {tuple(r) for r in draw_like_target(documents(docs), frame, percent=20, min_words=10).collect()}
    assert got == plain_draw(docs, target, 20, 10)


def test_bit_slices_give_exact_sums():
    rng = np.random.default_rng(1)
    gains = rng.integers(-9000, 9000, 130)
    counts = rng.integers(0, 4, (50, 130)) * rng.integers(0, 1 << 40, (50, 1))
    assert GainPlanes(gains).weights(counts).tolist() == (counts @ gains).tolist()
    assert GainPlanes(np.zeros(3, np.int64)).weights(np.ones((2, 3), np.int64)).tolist() == [0, 0]


def test_repeated_rows_missing_ids_and_empty_tables(spark, documents):
    words = " ".join(["word"] * 20)
    docs = documents([(1, words), (1, words), (None, words), (2, "few words")])
    nothing = documents([]).select("text")
    rows = draw_like_target(docs, nothing, percent=100).collect()
    assert sorted((r.doc_id or 0, r["rank"]) for r in rows if r["rank"]) == [(1, 1), (1, 2)]
    assert [(r.score, r["rank"]) for r in rows if r.doc_id is None] == [(None, None)]
    assert draw_like_target(documents([]), nothing).count() == 0


def test_long_texts_in_pieces_and_a_bounded_word_cache(monkeypatch):
    monkeypatch.setattr(importance_sampling, "PIECE_BYTES", 4)
    monkeypatch.setattr(WordBuckets, "LIMIT", 3)
    words = WordBuckets(10)
    found = [b for part in words.of(b"a b c d e f a") for b in part]
    assert found == [zlib.crc32(w) % 10 for w in (b"a", b"b", b"c", b"d", b"e", b"f", b"a")]
    assert len(words) <= 3
