import random
import re

from lotpulse.llm.license_scan import NOTICES, PHRASES, TemplateAutomaton, scan_licenses, words_of


def plain_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    found = [
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    return len(words), sorted(found)


def test_license_names_equal_a_plain_search(documents):
    rng = random.Random(4)
    vocabulary = ["MIT", "License", "license", "Apache", "general", "public", "the", "gnu", "é", "2.0", "License,\n", "x_y"]
    texts = [None, "", "MIT License", "mit\x00license"] + [
        rng.choice([" ", "-"]).join(rng.choices(vocabulary, k=rng.choice([2, 10, 80]))) for _ in range(300)
    ]
    rows = {r.doc_id: r for r in scan_licenses(documents(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        n, found = plain_places(text or "")
        r = rows[i]
        assert (r.n_words, r.n_base) == (n, len(found))
        assert (r.first_word, r.last_word) == ((found[0][0], found[-1][0]) if found else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_matches_are_the_longest_template_phrases():
    automaton = TemplateAutomaton()
    templates = [words_of(t) for t in (*NOTICES.values(), *PHRASES)]
    rng = random.Random(2)
    text = [w for _ in range(40) for t in [rng.choice(templates)] for a in [rng.randrange(len(t))] for w in t[a : a + 9]]
    phrases = {tuple(t[a:b]) for t in templates for a in range(len(t)) for b in range(a + 1, len(t) + 1)}
    _, matches = automaton.stream([automaton.vocabulary[w] for w in text])
    assert matches
    for end, length, _ in matches:
        assert tuple(text[end - length + 1 : end + 1]) in phrases
        assert end - length < 0 or tuple(text[end - length : end + 1]) not in phrases


def test_notices_are_found_with_changes_and_other_text_is_not(documents):
    notice = words_of(NOTICES["bsd"])
    changed = " ".join("thing" if i % 25 == 24 else w for i, w in enumerate(notice))
    prose = "this program is in the hands of the public and the license is not in the file " * 30
    rows = {r.doc_id: r for r in scan_licenses(documents([(1, f"x y {changed} z"), (2, prose), (3, NOTICES["mit"] * 2)])).collect()}
    assert rows[1].labels == "bsd" and rows[1].base_labels == "" and rows[1].spans[0].first == 2 and rows[1].score > 0.8
    assert rows[2].labels == "" and rows[2].score == 0
    assert len(rows[3].spans) == 2


def test_repeated_rows_and_an_empty_table(documents):
    assert scan_licenses(documents([(1, "a")] * 2)).count() == 2
    assert scan_licenses(documents([])).count() == 0
