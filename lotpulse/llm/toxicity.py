"""Toxicity scores learned by weak supervision.

1. A lexicon of words and word beginnings is drawn from labelled texts: those that are surely more
   frequent in toxic ones, however few or many texts there are.
2. Many voters look at the labelled texts. Each of the most frequent entries votes for itself, and
   one voter stands for all rarer ones. Pattern voters look at how a text speaks: an insult beside
   a word that addresses the reader, one that is shouted or ends in an exclamation mark, words in
   capitals, repeated signs, masked letters, and several different insults.
3. A generative label model explains the votes by a hidden class. It estimates each voter's
   accuracy and, from what the classes leave unexplained, the correlations between voters; voters
   that repeat each other share one vote. The given label is one more voter, whose errors are
   estimated like those of the others.
4. A linear classifier over the lexicon learns from the model's posterior labels. Its weights can
   have either sign, so that an entry can speak against others. It scores any text, including
   those on which few voters fire.

Learning uses a bounded sample, at most ``SAMPLE`` documents of each label.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.llm.language_id import letter_words
from lotpulse.llm.text_blocks import filter_texts, map_texts, mix, range_hashes

SAMPLE = 2000
THRESHOLD = 0.3
# Lengths of word beginnings in the lexicon; 0 stands for whole words.
BEGINNINGS = (0, 4, 5, 6)
MIN_DOCS = 4
# Entries are at least so many times more frequent in toxic texts, with so many standard errors to spare.
MIN_LIFT = 2.0
CERTAINTY = 2.0
# So many of the most frequent entries have a vote of their own.
WORD_VOTERS = 64
# Words that address the reader, by language.
ADDRESSES = {
    "en": ("you", "your", "yours", "yourself"),
    "de": ("du", "dich", "dir", "dein", "deine", "ihr", "euch"),
    "fr": ("tu", "te", "toi", "vous", "votre"),
    "es": ("tú", "ti", "tu", "usted", "ustedes", "vosotros"),
}
_WORD = re.compile(r"[^\W\d_]+")
_EXCLAIMED = re.compile(r"([^\W\d_]+)\s?!")
_REPEATED_SIGNS = re.compile(r"[!?]{2}")
_MASKED = re.compile(r"[^\W\d_][*#$]+[^\W\d_]")


def entries_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word and word beginning of whole texts, repeats included."""
    rows, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first, block, starts, ends, _ in letter_words(texts):
        if not len(starts):
            continue
        row = first + block.row_of(starts)
        cuts = [(kind, starts, ends) if not kind else (kind, *(x[ends - starts > kind] for x in (starts, starts + kind))) for kind in BEGINNINGS]
        every = range_hashes(block.points, np.concatenate([c[1] for c in cuts]), np.concatenate([c[2] for c in cuts]))
        for kind, begin, _ in cuts:
            own, every = every[: len(begin)], every[len(begin) :]
            # A beginning is another entry than a whole word of the same letters.
            hashes.append(mix(own + np.uint64(kind)))
            rows.append(row if not kind else row[ends - starts > kind])
    return np.concatenate(rows), np.concatenate(hashes)


def distinct_entries(texts: list[str], together: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the distinct entries of every text, found for a few texts at a time."""
    rows, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for first in range(0, len(texts), together):
        own, some = entries_of(texts[first : first + together])
        keys, which = np.unique(some, return_inverse=True)
        pairs = np.unique(own * len(keys) + which)
        rows.append(first + pairs // max(1, len(keys)))
        hashes.append(keys[pairs % max(1, len(keys))] if len(keys) else keys)
    return np.concatenate(rows), np.concatenate(hashes)


def least_lift(hits: np.ndarray, toxic: int, others: np.ndarray, clean: int) -> np.ndarray:
    """How many times more frequent entries are in toxic texts than in clean ones, at the least.

    An entry stands in ``hits`` of ``toxic`` and ``others`` of ``clean`` texts. The toxic share of
    its texts is taken at its lower confidence bound (Wilson's), so that few texts prove little.
    """
    n, z2 = np.maximum(hits + others, 1), CERTAINTY**2
    low = (hits + z2 / 2 - CERTAINTY * np.sqrt(hits * others / n + z2 / 4)) / (n + z2)
    return low / (1 - low) * max(1, clean) / max(1, toxic)


def manners(texts: list[str]) -> tuple[np.ndarray, list[list[str]]]:
    """How texts speak: a column for each sign that needs no lexicon, and the words said in certain ways.

    The signs are words in capitals next to each other, repeated marks and masked letters. The
    words are, for every text, those beside an address, those in capitals and those exclaimed.
    """
    address = {word for words in ADDRESSES.values() for word in words}
    signs, said = np.zeros((len(texts), 3)), [[], [], []]
    for i, text in enumerate(texts):
        words = _WORD.findall(text)
        loud = [len(w) > 2 and w.isupper() for w in words]
        called = [w.lower() in address for w in words]
        signs[i] = any(a and b for a, b in zip(loud, loud[1:])), bool(_REPEATED_SIGNS.search(text)), bool(_MASKED.search(text))
        beside = [w for w, before, after in zip(words, [False, *called], [*called[1:], False]) if before or after]
        for kind, some in zip(said, (beside, [w for w, l in zip(words, loud) if l], _EXCLAIMED.findall(text)), strict=True):
            kind.append(" ".join(some))
    return signs, said


class LabelModel:
    """Posterior labels from correlated voters.

    Without ``given`` labels, the hidden class is found from the votes alone. With them, the labels
    are one more voter, and they tell where the search begins.
    """

    def __init__(self, votes: np.ndarray, given: np.ndarray | None = None, rounds: int = 30):
        self.given = None
        posterior = np.clip(votes.mean(1) * 4, 0.02, 0.98) if given is None else np.where(given, 0.98, 0.02)
        for _ in range(rounds):
            self.share = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
            self.fires = self._rates(votes, posterior)
            self.fires[0] = np.minimum(self.fires[0], self.fires[1])
            if given is not None:
                self.given = self._rates(given[:, None].astype(float), posterior)[:, 0]
            # What the hidden class does not explain shows which voters repeat each other.
            rest = votes - (np.outer(1 - posterior, self.fires[0]) + np.outer(posterior, self.fires[1]))
            spread = np.sqrt((rest**2).mean(0)) + 1e-9
            self.correlations = np.clip((rest.T @ rest) / len(votes) / np.outer(spread, spread), 0, 1)
            np.fill_diagonal(self.correlations, 1)
            self.weights = 1 / self.correlations.sum(1)
            posterior = self.posterior(votes, given)

    @staticmethod
    def _rates(votes: np.ndarray, posterior: np.ndarray) -> np.ndarray:
        """How often each voter fires on clean and on toxic texts."""
        return np.array([(p @ votes + 0.5) / (p.sum() + 1) for p in (1 - posterior, posterior)])

    def posterior(self, votes: np.ndarray, given: np.ndarray | None = None) -> np.ndarray:
        """Probability of the toxic class for each row of votes, and of given labels if there are any."""
        fired, silent = np.log(self.fires[1] / self.fires[0]), np.log((1 - self.fires[1]) / (1 - self.fires[0]))
        odds = np.log(self.share / (1 - self.share)) + (votes * fired + (1 - votes) * silent) @ self.weights
        if given is not None:
            clean, toxic = self.given
            odds += np.where(given, np.log(toxic / clean), np.log((1 - toxic) / (1 - clean)))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


class ToxicityModel:
    """Weights of lexicon entries; a text's score depends on the distinct entries it has."""

    def __init__(self, texts: list[str], toxic: np.ndarray):
        rows, hashes = distinct_entries(texts)
        keys, which = np.unique(hashes, return_inverse=True)
        hits = np.bincount(which[toxic[rows]], minlength=len(keys))
        others = np.bincount(which[~toxic[rows]], minlength=len(keys))
        lift = least_lift(hits, toxic.sum(), others, (~toxic).sum())
        chosen = np.flatnonzero((hits >= MIN_DOCS) & (lift >= MIN_LIFT))
        self.keys = keys[chosen]
        self.weights, self.bias = np.zeros(len(chosen)), np.log((toxic.sum() + 0.5) / (len(toxic) + 1))
        if not len(chosen):
            return
        known = np.isin(which, chosen)
        rows, which = rows[known], np.searchsorted(chosen, which[known])
        votes = self._votes(texts, rows, which)
        self.labels = LabelModel(votes, toxic)
        self._fit(rows, which, self.labels.posterior(votes, toxic))

    def _votes(self, texts: list[str], rows: np.ndarray, which: np.ndarray) -> np.ndarray:
        """One column for each voter; ``rows`` of the texts have the entries ``which``."""
        often = np.argsort(-np.bincount(which, minlength=len(self.keys)), kind="stable")
        voter = np.full(len(self.keys), WORD_VOTERS)
        voter[often[:WORD_VOTERS]] = np.arange(min(WORD_VOTERS, len(often)))
        words = np.zeros((len(texts), WORD_VOTERS + 1))
        words[rows, voter[which]] = 1
        signs, said = manners(texts)
        insults = np.zeros((len(texts), len(said)))
        for kind, some in enumerate(said):
            found, hashes = distinct_entries(some)
            insults[found[np.isin(hashes, self.keys)], kind] = 1
        several = np.bincount(rows, minlength=len(texts))[:, None] >= (2, 4)
        votes = np.column_stack([words, insults, signs, several])
        return votes[:, votes.any(0)]

    def _fit(self, rows: np.ndarray, which: np.ndarray, target: np.ndarray, rounds: int = 400) -> None:
        """Logistic regression by gradient steps scaled to each entry's history."""
        speed, bias_speed = np.full(len(self.weights), 1e-6), 1e-6
        for _ in range(rounds):
            error = self._chance(np.bincount(rows, weights=self.weights[which], minlength=len(target))) - target
            slope = np.bincount(which, weights=error[rows], minlength=len(self.weights)) + 0.02 * self.weights
            speed += slope**2
            bias_speed += error.sum() ** 2
            self.weights -= 0.3 * slope / np.sqrt(speed)
            self.bias -= 0.3 * error.sum() / np.sqrt(bias_speed)

    def _chance(self, weight: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.bias + weight, -30, 30)))

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic."""
        if not len(self.keys):
            return self._chance(np.zeros(len(texts)))
        rows, hashes = entries_of(texts)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        known = self.keys[at] == hashes
        pairs = np.unique(rows[known] * len(self.keys) + at[known])
        weights = self.weights[pairs % len(self.keys)]
        return self._chance(np.bincount(pairs // len(self.keys), weights=weights, minlength=len(texts)))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``), of a bounded sample."""
    draw = F.xxhash64("doc_id")
    chosen = [
        labels.where(F.col("toxic") == value).select("doc_id", "toxic").orderBy(draw, "doc_id").limit(SAMPLE) for value in (0, 1)
    ]
    # At most SAMPLE ids of each label.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").toArrow()
    texts = [t or "" for t in sample.column("text").to_pylist()]
    return ToxicityModel(texts, np.array(sample.column("toxic").to_pylist(), int) == 1)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, score, predicted`` of every row of ``docs``; ``predicted`` is 1 from ``threshold`` on.

    A null text is scored as an empty one. Repeated rows stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def measure(texts: list[str]) -> dict[str, np.ndarray]:
        score = shared.value.score(texts)
        return {"score": score, "predicted": (score >= threshold).astype(np.int32)}

    return map_texts(docs, id_column, text_column, measure, "score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return filter_texts(docs, "text", lambda texts: shared.value.score(texts) < threshold)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents below ``root``; a quarter of the labels is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    found = score_toxicity(docs, train_toxicity(docs, labels))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
