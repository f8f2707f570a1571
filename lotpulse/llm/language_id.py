"""Language identification with character models of each language.

Every language has an interpolated Kneser-Ney model of the letters within words. Its discounted
probabilities and back-off weights lie in arrays sorted by n-gram hash, side by side for all
languages. A text gets the language with the lowest cross-entropy per letter, and counts as
rejected if even that one is far above what the language's own texts have.

The models learn from a bounded sample, ``DOCS_PER_LANGUAGE`` documents of each language.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotpulse.llm.bpe import spread
from lotpulse.llm.text_blocks import Block, blocks, letters, map_texts, range_hashes

ORDER = 4
DOCS_PER_LANGUAGE = 600
UNKNOWN_LANGUAGE = "und"
# Chance of a letter that a language never had.
FLOOR = 1e-6
# A text is rejected if its cross-entropy lies so many standard deviations above the usual one.
REJECT_DEVIATIONS = 6.0

_OPEN, _CLOSE = 2, 3


def letter_words(texts: list[str]):
    """Blocks of lower-cased texts with the start and end of their words: runs of letters."""
    for first, block in blocks([t.lower() for t in texts]):
        kind = letters()[block.points]
        starts, ends = block.runs(kind > 0)
        yield first, block, starts, ends, np.flatnonzero(kind == 2)


def framed(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words as one array, each with an opening and a closing mark, and each character's place in its word."""
    sizes = ends - starts + 2
    out = np.full(sizes.sum(), _OPEN, np.int64)
    last = np.cumsum(sizes) - 1
    out[last] = _CLOSE
    inner = spread(last - sizes + 2, sizes - 2)
    out[inner] = points[spread(starts, ends - starts)]
    return out, spread(np.zeros(len(sizes), np.int64), sizes)


class KneserNey:
    """Counts of one language: for each order the n-gram hashes with probabilities, and context hashes with weights."""

    def __init__(self, characters: np.ndarray, place: np.ndarray, weights: np.ndarray):
        self.grams, self.contexts = [], []
        at = {k: np.flatnonzero(place >= k - 1) for k in range(1, ORDER + 1)}
        named = {k: range_hashes(characters, at[k] - k + 1, at[k] + 1) for k in at}
        for k in range(1, ORDER + 1):
            here = at[k]
            grams, first, group = np.unique(named[k], return_index=True, return_inverse=True)
            counts = np.bincount(group, weights=weights[here])
            if k < ORDER:
                # Lower orders count the distinct characters seen before; an opening mark has none.
                longer, some = np.unique(named[k + 1], return_index=True)
                tails = range_hashes(characters, at[k + 1][some] - k + 1, at[k + 1][some] + 1)
                before = np.bincount(np.searchsorted(grams, tails), minlength=len(grams))
                counts = np.where(place[here[first]] == k - 1, counts, before)
            predicted = place[here[first]] > 0
            grams, first, counts = grams[predicted], first[predicted], counts[predicted]
            ends = here[first]
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
            contexts, group = np.unique(range_hashes(characters, ends - k + 1, ends), return_inverse=True)
            total = np.bincount(group, weights=counts)
            kinds = np.bincount(group)
            self.grams.append((grams, np.maximum(counts - discount, 0) / total[group]))
            self.contexts.append((contexts, np.minimum(1.0, discount * kinds / total)))


def side_by_side(tables: list[tuple[np.ndarray, np.ndarray]], missing: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all languages and one column of values for each; the last row is for absent hashes."""
    keys = np.unique(np.concatenate([k for k, _ in tables]))
    values = np.full((len(keys) + 1, len(tables)), missing, np.float32)
    for column, (own, value) in enumerate(tables):
        values[np.searchsorted(keys, own), column] = value
    return keys, values


def look_up(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray) -> np.ndarray:
    keys, values = table
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return values[np.where(keys[at] == hashes, at, len(keys))]


class LanguageModels:
    """Character models of several languages, and the cross-entropy each language's texts may have."""

    SLOTS = 1 << 18
    # One in so many texts of a language is kept from learning, to see what new texts are like.
    HELD_BACK = 6

    def __init__(self, texts: list[str], languages: list[str]):
        self.languages = sorted(set(languages))
        if not self.languages:
            return
        by_language: dict[str, list[str]] = {language: [] for language in self.languages}
        for text, language in zip(texts, languages, strict=True):
            by_language[language].append(text)
        models, new = [], []
        for own in by_language.values():
            enough = len(own) >= self.HELD_BACK
            models.append(KneserNey(*self._counted([t for i, t in enumerate(own) if i % self.HELD_BACK or not enough])))
            new.append(own[:: self.HELD_BACK] if enough else own)
        self.grams = [side_by_side([m.grams[k] for m in models], 0.0) for k in range(ORDER)]
        self.contexts = [side_by_side([m.contexts[k] for m in models], 1.0) for k in range(ORDER)]
        self.memory = None
        owner = np.repeat(np.arange(len(new)), [len(own) for own in new])
        entropy, sizes, _ = self.entropies([text for own in new for text in own])
        # Usual cross-entropy of each language's new texts, and its deviation for a text of one character.
        self.usual, self.deviation = np.zeros(len(self.languages)), np.ones(len(self.languages))
        for language in range(len(self.languages)):
            own = (owner == language) & (sizes > 0)
            if own.any():
                found = entropy[own, language]
                self.usual[language] = np.average(found, weights=sizes[own])
                self.deviation[language] = max(1.0, np.sqrt(np.mean((found - self.usual[language]) ** 2 * sizes[own])))

    def __getstate__(self):
        return self.__dict__ | {"memory": None}

    def _counted(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct words of some texts, framed, with how often each occurs."""
        parts, hashes, counts = [], [], []
        for _, block, starts, ends, _ in letter_words(texts):
            own, first, n = np.unique(range_hashes(block.points, starts, ends), return_index=True, return_counts=True)
            parts.append((block.points, starts[first], ends[first]))
            hashes.append(own)
            counts.append(n)
        framed_parts, weights = [], []
        seen = np.zeros(0, np.uint64)
        every, total = np.unique(np.concatenate(hashes or [seen]), return_inverse=True)
        total = np.bincount(total, weights=np.concatenate(counts)) if len(every) else np.zeros(0)
        for (points, starts, ends), own in zip(parts, hashes, strict=True):
            new = ~np.isin(own, seen)
            seen = np.append(seen, own[new])
            characters, place = framed(points, starts[new], ends[new])
            framed_parts.append((characters, place))
            weights.append(np.repeat(total[np.searchsorted(every, own[new])], ends[new] - starts[new] + 2))
        return tuple(np.concatenate(x) for x in (*zip(*framed_parts, strict=True), weights))

    def chances(self, characters: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Probability of every character of some framed words after the ones before it, in each language."""
        chance = np.full((len(characters), len(self.languages)), FLOOR, np.float32)
        for k in range(1, ORDER + 1):
            at = np.flatnonzero(place >= max(1, k - 1))
            weight = look_up(self.contexts[k - 1], range_hashes(characters, at - k + 1, at))
            chance[at] = look_up(self.grams[k - 1], range_hashes(characters, at - k + 1, at + 1)) + weight * chance[at]
        return chance

    def word_scores(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log-probability of each word in each language."""
        characters, place = framed(points, starts, ends)
        logs = np.log(np.maximum(self.chances(characters, place), FLOOR))
        logs[place == 0] = 0
        return np.add.reduceat(logs, np.flatnonzero(place == 0))

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in each language, its characters, and whether it has letters."""
        if self.memory is None:
            self.memory = np.zeros(self.SLOTS, np.uint64), np.zeros((self.SLOTS, len(self.languages)), np.float32)
        keys, known = self.memory
        entropy = np.zeros((len(texts), len(self.languages)))
        sizes, lettered = np.zeros(len(texts), np.int64), np.zeros(len(texts), bool)
        for first, block, starts, ends, at in letter_words(texts):
            lettered[first + np.unique(block.row_of(at))] = True
            if not len(starts):
                continue
            hashes = range_hashes(block.points, starts, ends)
            slots = (hashes & np.uint64(self.SLOTS - 1)).astype(np.int64)
            scores = known[slots]
            new = np.flatnonzero(keys[slots] != hashes)
            if len(new):
                distinct, some, group = np.unique(hashes[new], return_index=True, return_inverse=True)
                some = new[some]
                found = self.word_scores(block.points, starts[some], ends[some])
                scores[new] = found[group]
                keys[slots[some]], known[slots[some]] = distinct, found
            rows = block.row_of(starts)
            own = slice(first, first + block.rows)
            sizes[own] = np.bincount(rows, weights=ends - starts + 1, minlength=block.rows)
            for language in range(len(self.languages)):
                entropy[own, language] = -np.bincount(rows, weights=scores[:, language], minlength=block.rows)
        return entropy / np.maximum(sizes, 1)[:, None], sizes, lettered

    def identify(self, texts: list[str]) -> dict[str, np.ndarray]:
        """Language, certainty and rejection of each text; equal entropies go to the first language by name."""
        if not self.languages:
            nothing = np.zeros(len(texts))
            return {"lang_pred": np.full(len(texts), UNKNOWN_LANGUAGE, object), "score": nothing, "rejected": nothing == 0}
        entropy, sizes, lettered = self.entropies(texts)
        best = entropy.argmin(1)
        lowest = entropy[np.arange(len(texts)), best]
        # Letters depend on each other, so evidence grows with the root of a text's length.
        odds = np.exp(-(entropy - lowest[:, None]) * np.sqrt(np.maximum(sizes, 1))[:, None])
        limit = self.usual[best] + REJECT_DEVIATIONS * self.deviation[best] / np.sqrt(np.maximum(sizes, 1))
        names = np.append(np.array(self.languages, object), UNKNOWN_LANGUAGE)
        return {
            "lang_pred": names[np.where(lettered, best, len(self.languages))],
            "score": np.where(lettered, 1 / odds.sum(1), 0.0),
            "rejected": ~lettered | (lowest > limit),
        }


def train_languages(labelled: DataFrame, id_column: str = "doc_id") -> LanguageModels:
    """Models of all languages in ``labelled`` (``text, lang`` and an id), from a bounded sample of each.

    Repeated ids count once, with their smallest text. Without any labelled text, the models know
    no language.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", id_column, "text")
    draw = F.xxhash64(id_column)
    # One row for each language. Hashes below the limit leave some four times the wanted documents,
    # however many there are, so that ranking them is small work.
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct(id_column).alias("_size"))
    share = F.pmod(draw, F.lit(1 << 30)) / float(1 << 30)
    some = rows.join(F.broadcast(sizes), "lang").where(share * F.col("_size") < 4 * DOCS_PER_LANGUAGE)
    texts = some.groupBy("lang", id_column).agg(F.min("text").alias("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(draw, id_column))
    # At most DOCS_PER_LANGUAGE texts of each language.
    sample = texts.withColumn("_rank", rank).where(F.col("_rank") <= DOCS_PER_LANGUAGE).select("text", "lang").toArrow()
    return LanguageModels(sample.column("text").to_pylist(), sample.column("lang").to_pylist())


def identify_languages(
    docs: DataFrame, models: LanguageModels, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` of every row of ``docs``.

    A null text, or one without letters, has the language ``und`` and the score 0, and so has every
    text if the models know no language. A rejected text keeps the closest language; of equally
    close ones, the first by name. Repeated rows stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    return map_texts(
        docs, id_column, text_column, lambda texts: shared.value.identify(texts), "lang_pred string, score double, rejected boolean"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents below ``root``; a third of them is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = identify_languages(docs, train_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
