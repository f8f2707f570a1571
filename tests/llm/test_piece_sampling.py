import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from lotpulse.llm.bpe import PieceVocabulary
from lotpulse.llm.piece_sampling import PieceSampler, decode_ids, encode_texts
from lotpulse.llm.token_counts import MODEL_FILE
from tests.llm.test_token_counts import odd_texts


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def test_every_text_comes_back(documents, model_path):
    texts = odd_texts()
    encoded = encode_texts(documents(list(enumerate(texts))), model_path, dropout=0.3).cache()
    assert encoded.where("lossless").count() == len(texts)
    decoded = {r.doc_id: r.text for r in decode_ids(encoded, model_path).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(texts)}


def test_without_dropout_the_ids_are_the_models_own(model_path):
    texts = [t for t in odd_texts() if t and "▁" not in t]
    ids, sizes = PieceSampler(PieceVocabulary(model_path), dropout=0).encode(texts)
    own = SentencePieceProcessor(model_file=model_path).encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == own


def test_segmentations_vary_with_seed_and_place_but_not_between_runs(model_path):
    vocabulary = PieceVocabulary(model_path)
    text = ["international cooperation " * 200]
    ids, _ = PieceSampler(vocabulary, 0.2, 1).encode(text)
    again, _ = PieceSampler(vocabulary, 0.2, 1).encode(["something else", *text])
    other, _ = PieceSampler(vocabulary, 0.2, 2).encode(text)
    plain, _ = PieceSampler(vocabulary, 0).encode(text)
    assert ids.tolist() == again[-len(ids) :].tolist() and ids.tolist() != other.tolist()
    assert len(ids) > len(plain) and len(set(ids.tolist())) > len(set(plain.tolist())) + 3


def test_dropout_skips_the_stated_share_of_merges(model_path):
    vocabulary = PieceVocabulary(model_path)
    # Each line is a space and one letter, whose only candidate is their merge; a skip leaves the letter alone.
    letters = "abcdefghijklmnopqrstuvwxyz"
    alone = 0
    for seed in range(60):
        ids, _ = PieceSampler(vocabulary, 0.25, seed).encode([" ".join(letters * 8)])
        alone += np.isin(ids, vocabulary.symbol[[ord(c) for c in letters]]).sum()
    assert 0.2 < alone / (60 * len(letters) * 8) < 0.3


def test_every_occurrence_has_its_own_draws(documents, model_path):
    vocabulary = PieceVocabulary(model_path)
    ids, _ = PieceSampler(vocabulary, 0.2).encode(["international " * 3000])
    words = "".join(f"{vocabulary.pieces[i]}|" for i in ids).split("▁")
    assert len(set(words)) > 30
    # Sharing pieces between occurrences changes none of them.
    sampler = PieceSampler(vocabulary, 0.2)
    sampler._draws = lambda keys, lengths: keys
    assert sampler.encode(["international " * 3000])[0].tolist() == ids.tolist()
    rows = encode_texts(documents([(1, "international " * 50), (2, "international " * 50)]), model_path).collect()
    assert rows[0].ids != rows[1].ids


def test_repeated_rows_and_an_empty_table(documents, model_path):
    rows = encode_texts(documents([(1, "a b")] * 2), model_path).collect()
    assert len(rows) == 2 and rows[0].ids == rows[1].ids
    assert encode_texts(documents([]), model_path).count() == 0
