import os

import numpy as np
import pytest

from lotpulse.llm.toxicity import LabelModel, ToxicityModel, document_toxicity, drop_toxic, manners, score_toxicity


def test_correlated_voters_share_their_vote():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.3
    votes = np.array([np.where(truth, rng.random(4000) < 0.8, rng.random(4000) < 0.05) for _ in range(5)]).T.astype(float)
    copied = np.column_stack([votes, votes[:, 0], votes[:, 0]])
    model = LabelModel(copied)
    assert np.mean((model.posterior(copied) > 0.5) == truth) > 0.97
    assert model.correlations[0, 5] > 0.9 and model.weights[0] < 0.5 < model.weights[1]


def test_wrong_labels_are_outvoted():
    rng = np.random.default_rng(4)
    truth = rng.random(4000) < 0.3
    votes = np.array([np.where(truth, rng.random(4000) < 0.8, rng.random(4000) < 0.02) for _ in range(6)]).T.astype(float)
    given = truth ^ (rng.random(4000) < 0.1)
    found = LabelModel(votes, given).posterior(votes, given) > 0.5
    assert np.mean(found == truth) > 0.99 > 0.92 > np.mean(given == truth)


def test_how_texts_speak():
    # Made-up words stand for insults.
    signs, said = manners(["you grumbo, GET AWAY vixnok!", "Really?! gr*mbo", "", "NASA is far"])
    assert signs.tolist() == [[1, 0, 0], [0, 1, 1], [0, 0, 0], [0, 0, 0]]
    assert [kind[0] for kind in said] == ["grumbo", "GET AWAY", "vixnok"] and said[1][3] == "NASA"


@pytest.fixture(scope="module")
def model():
    # Made-up words stand for insults.
    rng = np.random.default_rng(2)
    plain, bad = [f"{a}{b}word" for a in "abcdefghij" for b in "klmnopqrst"], ["grumbo", "zlatter", "vixnok"]
    texts, toxic = [], []
    for i in range(600):
        words = list(rng.choice(plain, 60))
        if i % 3 == 0:
            words[5], words[20] = rng.choice(bad), rng.choice(bad) + rng.choice(["s", "est", "ing"])
        texts.append(" ".join(words))
        toxic.append(i % 3 == 0)
    return ToxicityModel(texts, np.array(toxic))


def test_odd_texts_have_a_defined_score(documents, model):
    docs = documents([(1, None), (2, ""), (3, "akword GRUMBO vixnokery"), (4, "akword " * 9000), (4, "akword " * 9000)])
    found = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert [found[i].predicted for i in (1, 2, 3, 4)] == [0, 0, 1, 0]
    assert sorted(r.doc_id for r in drop_toxic(docs, model).collect()) == [1, 2, 4, 4]
    assert score_toxicity(documents([]), model).count() == 0


def test_without_labels_nothing_is_toxic():
    assert ToxicityModel([], np.zeros(0, bool)).score(["some text", ""]).max() < 0.6


def test_few_labels_and_rare_words_are_enough():
    # Made-up words stand for insults.
    rng = np.random.default_rng(3)
    plain = [f"{a}{b}word" for a in "abcdefghij" for b in "klmnopqrst"]
    text = lambda *more: " ".join([*rng.choice(plain, 30), *more])
    few = ToxicityModel([text("grumbo") for _ in range(9)] + [text() for _ in range(55)], np.arange(64) < 9)
    assert (few.score([text("grumbo"), text()]) >= 0.3).tolist() == [True, False]
    toxic = [text("vixnok" if i < 12 else "grumbo") for i in range(2000)]
    many = ToxicityModel(toxic + [text() for _ in range(2000)], np.arange(4000) < 2000)
    assert (many.score([text("vixnok"), text("grumbo"), text()]) >= 0.3).tolist() == [True, True, False]


def test_held_out_labels_are_predicted(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = [(truth[r.doc_id], r.score) for r in document_toxicity(spark, root).collect() if r.held_out and r.doc_id in truth]
    high = np.array([s for t, s in rows if t == 1])
    low = np.array([s for t, s in rows if t == 0])
    ranked = (high[:, None] > low).mean() + 0.5 * (high[:, None] == low).mean()
    print("ranked", ranked, "recall", (high >= 0.3).mean(), "false alarms", (low >= 0.3).mean())
    assert ranked > 0.8 and (low >= 0.3).mean() < 0.02
