import os
from collections import Counter

import numpy as np
import pytest

from lotpulse.llm import language_id
from lotpulse.llm.language_id import LanguageModels, document_languages, identify_languages, train_languages


@pytest.fixture(scope="module")
def models():
    # Made-up languages: words over different letters.
    rng = np.random.default_rng(1)
    texts, names = [], []
    for name, alphabet in (("aa", "abcdefgh"), ("bb", "efghijkl"), ("cc", "дежзиклм")):
        for _ in range(60):
            texts.append(" ".join("".join(rng.choice(list(alphabet), 5)) for _ in range(40)))
            names.append(name)
    return LanguageModels(texts, names)


def test_chances_after_any_beginning_sum_to_one(models):
    characters = [ord(c) for c in "abcdefghijklдежзиклм"] + [language_id._CLOSE]
    for start in ("", "a", "ab", "fgh", "ek", "zz"):
        words = np.array([[language_id._OPEN, *map(ord, start), c] for c in characters])
        place = np.tile(np.arange(words.shape[1]), len(words))
        chances = models.chances(words.ravel(), place).reshape(*words.shape, 3)[:, -1]
        # A small part is kept for characters that no text had.
        assert (0.98 < chances.sum(0)).all() and (chances.sum(0) < 1.0001).all()


def test_odd_texts_have_a_defined_language(documents, models):
    rows = documents([(1, None), (2, ""), (3, "12 !"), (4, "abcde hgfab cadbe"), (5, "ж"), (5, "ж"), (6, "zzzz qqqq xxxx " * 50)])
    found = {r.doc_id: r for r in identify_languages(rows, models).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["und", "und", "und", "aa", "cc"]
    assert found[6].rejected and not found[4].rejected and all(0 <= r.score <= 1 for r in found.values())
    assert identify_languages(documents([]), models).count() == 0


def test_held_out_documents_are_recognised(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in document_languages(spark, root).collect() if r.held_out and r.lang_pred != "und"]
    assert len(rows) > 200
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in rows]) > 0.97


def test_without_labelled_text_no_language_is_known(spark, documents, workdir):
    models = train_languages(documents([(1, None)]))
    assert [(r.lang_pred, r.score, r.rejected) for r in identify_languages(documents([(1, "abc")]), models).collect()] == [("und", 0, True)]
    documents([]).write.parquet(f"{workdir}/documents.parquet")
    assert document_languages(spark, workdir).collect() == []


def test_the_sample_is_bounded_and_takes_repeated_ids_once(documents, monkeypatch):
    monkeypatch.setattr(language_id, "DOCS_PER_LANGUAGE", 20)
    seen = []
    monkeypatch.setattr(language_id, "LanguageModels", lambda texts, languages: seen.extend(texts))
    train_languages(documents([(1, "same text")] * 300 + [(i, f"text {i}") for i in range(2, 400)]))
    assert len(seen) == len(set(seen)) == 20


def plain_chance(words, history, character, order=language_id.ORDER):
    """Interpolated Kneser-Ney by its definition, over words framed by ``<`` and ``>``."""
    grams = {k: Counter(w[i - k + 1 : i + 1] for w in words for i in range(max(1, k - 1), len(w))) for k in range(1, order + 1)}
    chance = language_id.FLOOR
    for k in range(1, order + 1):
        counts = dict(grams[k])
        if k < order:
            for gram in counts:
                if gram[0] != "<":
                    counts[gram] = sum(longer[1:] == gram for longer in grams[k + 1])
        sizes = Counter(counts.values())
        discount = min(0.95, max(0.05, sizes[1] / max(1, sizes[1] + 2 * sizes[2])))
        context = history[len(history) - k + 1 :]
        if len(context) < k - 1:
            break
        after = {gram: n for gram, n in counts.items() if gram[:-1] == context}
        if after:
            total = sum(after.values())
            kept = max(0, after.get(context + character, 0) - discount) / total
            chance = kept + min(1, discount * len(after) / total) * chance
    return chance


def test_chances_equal_the_plain_definition():
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcd"), rng.integers(1, 7))) for _ in range(80)]
    models = LanguageModels([" ".join(words)], ["aa"])
    framed = [f"<{w}>" for w in words]
    marks = {"<": language_id._OPEN, ">": language_id._CLOSE}
    for word in (*framed[:6], "<dxab>", "<bbbbbbb>"):
        characters = np.array([marks.get(c, ord(c)) for c in word])
        found = models.chances(characters, np.arange(len(word)))[1:, 0]
        assert found == pytest.approx([plain_chance(framed, word[:i], word[i]) for i in range(1, len(word))], rel=1e-4)
