import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from lotpulse.llm.token_counts import MODEL_FILE, count_tokens

# Made-up texts over characters that tokenizers treat specially.
ALPHABET = [*"abcdeinortsh ABC '.,!?\n\t 0123  ▁é日本語の🙂\x00ñ#$-_="]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def odd_texts():
    rng = random.Random(3)
    fixed = [None, "", " ", "  ", "▁", "<s>a</s>", "a" * 3000, " " * 1500, "ab " * 3000]
    return fixed + ["".join(rng.choice(ALPHABET) for _ in range(rng.choice([1, 2, 5, 30, 400]))) for _ in range(400)]


def test_counts_equal_the_models_own_encoder(documents, model_path):
    texts = odd_texts()
    rows = {r.doc_id: r for r in count_tokens(documents(list(enumerate(texts))), model_path, max_tokens=100).collect()}
    encoder = SentencePieceProcessor(model_file=model_path)
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n = len(encoder.encode(text or ""))
        assert (rows[i].n_tokens, rows[i].n_bytes, rows[i].over_limit) == (n, len((text or "").encode()), n > 100)


def test_repeated_rows_and_an_empty_table(documents, model_path):
    assert count_tokens(documents([(1, "a b"), (1, "a b")]), model_path).count() == 2
    assert count_tokens(documents([]), model_path).count() == 0
