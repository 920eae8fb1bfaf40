import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from voltext.llm.packing import balanced_windows, pack_documents

# Made-up texts, with special-token strings, odd white space and a very long one.
ROWS = [
    (1, "Hello world, it's 2024!"), (2, None), (3, ""), (4, "a <|endoftext|> b\x1fc d e"), (5, "É é ΣΑΣ"),
    (6, "wor ld " * 30_000), (7, "same"), (7, "same"), (None, "no id"),
] + [(100 + i, f"text {i} " * (i % 97)) for i in range(400)]


@pytest.fixture(scope="module")
def pieces(documents):
    return pack_documents(documents(ROWS), with_ids=True).collect()


def test_pieces_rebuild_every_document(pieces):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = sorted(tokenizer.encode(text or "", add_special_tokens=False).ids + [2] for _, text in ROWS)
    by_doc = defaultdict(list)
    for p in pieces:
        assert len(p.token_ids) == p.length > 0
        assert p.ids_crc32 == zlib.crc32(np.array(p.token_ids, "<u4").tobytes())
        by_doc[p.doc_id].append(p)
    assert sum(p.length for p in pieces) == sum(map(len, expected))
    for doc_id, text in ROWS:
        if doc_id == 7:
            continue
        ids = []
        for p in sorted(by_doc[doc_id], key=lambda p: p.start):
            assert p.start == len(ids)
            ids += p.token_ids
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert {p.doc_tokens for p in by_doc[doc_id]} == {len(ids)}
    assert len(by_doc[7]) == 2


def test_sequences_are_gapless_and_within_capacity(pieces):
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
    for members in sequences.values():
        end = 0
        for p in sorted(members, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= 4096


def test_differencing_balances_windows():
    sizes = np.random.default_rng(1).integers(1, 1024, 700).tolist()
    loads = np.bincount(balanced_windows(sizes, 4096), sizes)
    assert loads.max() <= 4096 and loads.max() - loads.min() < 200
    assert len(loads) <= -(-sum(sizes) // 4096) + 1


def test_empty_table(documents):
    assert pack_documents(documents(ROWS).where("false")).count() == 0
