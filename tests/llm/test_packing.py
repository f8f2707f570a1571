import random
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lotpulse.llm.packing import match_lengths, pack_documents, packed_sequences, tokenizer_path


def expected_ids(text):
    return [*Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids, 0]


def odd_texts():
    """Made-up texts: null, empty, special strings, endings, long ones."""
    rng = random.Random(8)
    alphabet = [*"abcdeinortsh ABC '.,!?\n\t 0123  é日本🙂\x00'''stmdrevell  \x85½"]
    fixed = [None, "", "<|endoftext|>", "a<|endoftext|> b<|endoftext|>", "it's we'll I'd 'em ''s", "word " * 900]
    return fixed + ["".join(rng.choice(alphabet) for _ in range(rng.choice([1, 9, 60, 400]))) for _ in range(120)]


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(documents):
    texts = odd_texts()
    rows = pack_documents(documents(list(enumerate(texts))), tokenizer_path(), 128).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    total = 0
    for i, text in enumerate(texts):
        ids, pieces = expected_ids(text), sorted(by_doc[i], key=lambda r: r.piece)
        total += len(ids)
        assert [p.piece for p in pieces] == list(range(-(-len(ids) // 128)))
        assert all(p.length == 128 for p in pieces[1:])
        assert pieces[-1].start + pieces[-1].length == len(ids)
        for p in pieces:
            part = np.array(ids[p.start : p.start + p.length], "<u4")
            assert len(part) == p.length and zlib.crc32(part) == p.ids_crc32
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 128
    assert len(by_sequence) <= -(-total // 128) + 2


def test_sequences_hold_their_documents_in_order(documents):
    texts = {1: "one two", 2: "three", 3: None, 4: "four " * 20}
    rows = packed_sequences(documents(list(texts.items())), tokenizer_path(), 32).collect()
    for r in rows:
        assert r.ids == [x for d in r.doc_ids for x in expected_ids(texts[d])]
    assert sorted(d for r in rows for d in r.doc_ids) == [1, 2, 3, 4]


def test_repeated_rows_and_an_empty_table(documents):
    rows = pack_documents(documents([(1, "a b")] * 5), tokenizer_path(), 8).collect()
    assert len(rows) == 5 and len({(r.sequence_id, r.offset) for r in rows}) == 5
    assert pack_documents(documents([]), tokenizer_path(), 8).count() == 0


def one_at_a_time(lengths, capacity):
    """Sequences used when pieces are placed singly, longest first, into the tightest room."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= n]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= n
        else:
            rooms.append(capacity - n)
    return len(rooms)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=80))
def test_matching_whole_lengths_needs_no_more_sequences_than_single_steps(lengths):
    counts = {n: lengths.count(n) for n in lengths}
    runs = sorted(match_lengths(counts, 30))
    used = set()
    for i, (length, rank, sequence, _) in enumerate(runs):
        last = runs[i + 1][1] if i + 1 < len(runs) and runs[i + 1][0] == length else counts[length]
        used |= set(range(sequence, sequence + last - rank))
    assert len(used) == one_at_a_time(lengths, 30)
