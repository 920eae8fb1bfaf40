import gc
import os
import struct

import pyarrow as pa
import tiktoken

from voltext.llm import byte_bpe
from voltext.llm.byte_bpe import SPLIT_PATTERN, encode_and_decode, read_ranks

# Made-up texts with odd white space, scripts, long runs and special-token strings.
TEXTS = [
    None, "", " ", "  ", "a  b", "a \n b", "\n\nb  ", "it's 's  'sx don't I'LL 'LL we'll", "x\x1cy\x1d z", "\x85 a\xa0b　 b c",
    "é é ñ½²Ⅷ 123", "a" * 3000, " " * 3000, "=" * 1001, "漢字かな。" * 50,
    "\U0001f600‍\U0001f469 ​ zero", "<|endoftext|>", "\r\n\t x", "repeated words, repeated words; " * 20_000,
]


def test_ids_equal_the_tokenizer_library_and_decode_to_the_text(documents):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [*enumerate(TEXTS), (0, None), (None, "no id")]
    found = sorted(encode_and_decode(documents(rows)).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    assert [r.doc_id for r in found] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(found, rows):
        ids = library.encode_ordinary(text or "")
        assert row.ids == struct.pack(f"<{len(ids)}I", *ids)
        assert row.decoded == (text or "").encode()


def test_partitions_change_no_result(documents):
    rows = [(i, f"unusual{i % 7}words {i}") for i in range(60)]
    together = sorted(map(tuple, encode_and_decode(documents(rows, partitions=1)).collect()))
    assert sorted(map(tuple, encode_and_decode(documents(rows, partitions=6)).collect())) == together


def test_empty_table(documents):
    assert encode_and_decode(documents([(1, "a")]).where("false")).count() == 0


def test_words_of_a_batch_are_let_go_with_it(monkeypatch):
    monkeypatch.setattr(byte_bpe, "BATCH_CHARS", 1)
    ranks = {bytes([byte]): byte for byte in range(256)}
    texts = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": ["one two", "three", "four"]})
    batches = 0
    for _ in byte_bpe._numbered_words(ranks)(iter([texts])):
        batches += 1
        assert not any(isinstance(held, byte_bpe.Words) for held in gc.get_objects())
    assert batches == 3
