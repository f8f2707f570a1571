"""License scans: find license names and covered parts of license texts in documents.

All templates are one generalised suffix automaton over words. A text streams through it, and
each word's state tells how long a phrase ending there occurs in some template. Long matches are
chained while they move forward in a template; the share of the template that a chain covers
decides whether the text carries that license, whole or in part.

Words outside the templates, and neighbours that no template has, end every match. They are
found with array operations, so only the few stretches between them are streamed.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lotpulse.llm.text_blocks import Block, blocks, map_texts, range_hashes

# License names as they stand in running text, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices that authors put into their files.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions: The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
either express or implied. See the License for the specific language governing permissions and limitations
under the License.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution.""",
}
MIN_MATCH_WORDS = 6
MIN_SHARE = 0.4

WORD_CHARACTERS = np.array([chr(c).isascii() and chr(c).isalnum() for c in range(128)])
OUTPUT = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "spans array<struct<label: string, first: long, last: long, share: double>>"
)


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())


class TemplateAutomaton:
    """A generalised suffix automaton over the words of phrases and notices."""

    def __init__(self, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES):
        self.phrases = [(words_of(p), label) for p, label in phrases.items()]
        self.notices = [(words_of(n), label) for label, n in notices.items()]
        texts = [words for words, _ in self.notices + self.phrases]
        self.vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for t in texts for w in t))}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # template -> one position at which the state's phrases end
        self.follows = np.zeros((len(self.vocabulary) + 1, len(self.vocabulary) + 1), bool)
        for number, text in enumerate(texts):
            ids = [self.vocabulary[w] for w in text]
            self.follows[ids[:-1], ids[1:]] = True
            last = 0
            for position, word in enumerate(ids):
                last = self._extend(last, word)
                self.ends[last][number] = position
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            for number, position in self.ends[state].items():
                self.ends[self.link[state]].setdefault(number, position)
        self.named = [self._names(state) for state in range(len(self.next))]
        block = Block(list(self.vocabulary))
        hashes = range_hashes(block.points, block.starts, block.ends)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def _add(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, source: int, word: int) -> int:
        """The state for ``source`` + ``word`` alone, taken out of a state that also has longer phrases."""
        target = self.next[source][word]
        if self.length[target] == self.length[source] + 1:
            return target
        copy = self._add(self.length[source] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = copy
            source = self.link[source]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _names(self, state: int) -> list[tuple[int, int]]:
        """Phrases that end wherever the state is reached with at least their length: ``(length, phrase)``."""
        found = []
        while state > 0:
            for k, (words, _) in enumerate(self.phrases):
                end = self.ends[state].get(len(self.notices) + k)
                if end == len(words) - 1 and self.length[self.link[state]] < len(words) <= self.length[state]:
                    found.append((len(words), k))
            state = self.link[state]
        return found

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number in the templates' vocabulary; the next free number for all others."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.order[at], len(self.hashes))

    def stream(self, words: list[int]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Phrases ``(start, phrase)`` and longest matches ``(end, length, state)`` in a sequence of words."""
        state, length, phrases, matches = 0, 0, [], []
        for i, word in enumerate(words):
            before = (i - 1, length, state)
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if length <= before[1] and before[1] >= MIN_MATCH_WORDS:
                matches.append(before)
            phrases += [(i - size + 1, k) for size, k in self.named[state] if size <= length]
        if length >= MIN_MATCH_WORDS:
            matches.append((len(words) - 1, length, state))
        return phrases, matches

    def chains(self, matches: list[tuple[int, int, int]]) -> list[dict]:
        """Stretches of a text that cover enough of a notice, from its matches in order."""
        open_chains: dict[int, dict] = {}
        spans = []

        def close(number: int) -> None:
            chain = open_chains.pop(number)
            words, label = self.notices[number]
            if chain["covered"] >= MIN_SHARE * len(words):
                share = chain["covered"] / len(words)
                spans.append({"label": label, "first": chain["first"], "last": chain["last"], "share": share})

        for end, length, state in matches:
            for number, position in self.ends[state].items():
                if number >= len(self.notices):
                    continue
                if number in open_chains and position <= open_chains[number]["position"]:
                    close(number)
                chain = open_chains.setdefault(number, {"first": end - length + 1, "covered": 0, "position": -1})
                chain["covered"] += min(length, position - chain["position"])
                chain |= {"last": end, "position": position}
        for number in list(open_chains):
            close(number)
        return sorted(spans, key=lambda s: (s["first"], s["label"]))

    def scan(self, texts: list[str]) -> dict[str, list]:
        """The columns of ``OUTPUT`` for whole texts."""
        rows = []
        for _, block in blocks(texts):
            points = block.lower_ascii()
            starts, ends = block.runs(block.ascii_mask(WORD_CHARACTERS, True))
            first = np.searchsorted(starts, np.append(block.starts, len(points)))
            ids = self.word_ids(range_hashes(points, starts, ends))
            row = block.row_of(starts)
            joined = np.append(self.follows[ids[:-1], ids[1:]] & (row[:-1] == row[1:]), False) if len(ids) else np.zeros(0, bool)
            edge = np.flatnonzero(np.diff(np.concatenate([[False], joined, [False]])))
            found: dict[int, tuple[list, list]] = {}
            for a, b in zip(edge[::2].tolist(), edge[1::2].tolist(), strict=True):
                phrases, matches = self.stream(ids[a : b + 1].tolist())
                if phrases or matches:
                    own = found.setdefault(int(row[a]), ([], []))
                    shift = a - int(first[row[a]])
                    own[0].extend((start + shift, k) for start, k in phrases)
                    own[1].extend((end + shift, length, state) for end, length, state in matches)
            for i, n in enumerate(np.diff(first).tolist()):
                phrases, matches = found.get(i, ((), ()))
                spans = self.chains(matches)
                places = [start for start, _ in phrases]
                base = {self.phrases[k][1] for _, k in phrases}
                share = max([0.5 * bool(base), *(s["share"] for s in spans)])
                labels = base | {s["label"] for s in spans}
                edges = (min(places), max(places)) if places else (None, None)
                rows.append((n, len(places), *edges, ",".join(sorted(base)), ",".join(sorted(labels)), min(1.0, share), spans))
        names = [c.split()[0] for c in OUTPUT.split(", ")[:8]]
        return dict(zip(names, map(list, zip(*rows, strict=True)), strict=True))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License names, labels and covered notices of every row of ``docs``.

    ``n_base`` counts the places of license names, ``first_word`` and ``last_word`` are the first
    and last of them, counted in words from 0, and ``spans`` are the stretches that cover at least
    40 % of a notice. A null text is empty. Repeated rows stay; other columns are ignored.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(TemplateAutomaton())
    return map_texts(docs, id_column, text_column, lambda texts: automaton.value.scan(texts), OUTPUT)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License scan of every document below ``root``."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
