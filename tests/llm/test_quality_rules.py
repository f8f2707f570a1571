import base64
import random
import re
from collections import Counter

from lotpulse.llm.quality_rules import keep_good_documents, quality_rules


def plain_measures(text):
    """The counts computed one text at a time, straight from their definitions."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside)


def sample_texts():
    """Made-up texts: repeats, odd white space, no words, non-ASCII letters."""
    rng = random.Random(5)
    vocabulary = ["alpha", "béta", "gam ma", "x", "#1", "日本", "end.", "<b>"]
    texts = [None, "", " \n\t ", "one", "a b c d e f g h a b c d e f g h", "same\nsame\n\nsame\r\nsame"]
    for _ in range(150):
        n = rng.choice([3, 19, 20, 60, 300])
        texts.append("".join(rng.choice(vocabulary) + rng.choice(" \n\x0b  ") for _ in range(n)))
    return texts


def test_counts_equal_a_plain_computation(documents):
    texts = sample_texts()
    rows = {r.doc_id: r for r in quality_rules(documents(list(enumerate(texts)))).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n, chars, symbols, dup, repeats = plain_measures(text or "")
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, dup, repeats)
        assert r.base_failed == (n < 20 or 100 * repeats > 30 * n)
        assert not (r.base_failed and r.kept)


def test_repetition_and_noise_go_and_prose_stays(documents):
    rng = random.Random(1)
    words = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    prose = " ".join(rng.choice(words) for _ in range(2000))
    noise = " ".join("".join(chr(rng.randint(33, 0x2FF)) for _ in range(60)) for _ in range(100))
    # The stamp differs each time, so that no eight words repeat exactly.
    template = " ".join(f"entry {i} was stored without any error today" for i in range(800))
    kept = {r.doc_id for r in keep_good_documents(documents([(1, prose), (2, noise), (3, template), (4, None)])).collect()}
    assert kept == {1}


def test_a_noisy_tail_is_found(documents):
    # Made-up prose, and random bytes in place of an encoded file.
    rng = random.Random(3)
    words = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    prose = " ".join(rng.choice(words) for _ in range(2000))
    noise = base64.b64encode(rng.randbytes(3000)).decode()
    rows = {r.doc_id: r for r in quality_rules(documents([(1, prose[:4096] + noise), (2, prose[:8096])])).collect()}
    assert (rows[1].bad_chunk_share, rows[1].kept) == (0.5, False)
    assert (rows[2].bad_chunk_share, rows[2].kept) == (0, True)


def test_repeated_rows_and_an_empty_table(documents):
    row = (7, "word " * 3)
    assert quality_rules(documents([row, row])).count() == 2
    assert quality_rules(documents([])).count() == 0
    assert keep_good_documents(documents([])).count() == 0
