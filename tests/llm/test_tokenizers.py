"""Encoding, counting and packing against the tokenizers library."""

import struct

import pytest
from tokenizers import Tokenizer

from forumlens.llm.corpus import tokenizer_file
from forumlens.llm.packing import END_OF_DOCUMENT, best_fit_decreasing, pack_documents, stored_tokenizer
from forumlens.llm.token_counts import TokenCounter, count_tokens
from forumlens.llm.word_bpe import encode_texts, encoder

# Made-up texts with what trips tokenizers: special strings, control characters,
# composed letters, capital sigmas, long runs.
TEXTS = [
    "", " ", "  a  b", "It's the end, isn't it? I'LL go.", "<|endoftext|>a <|startoftext|> b<|endoftext",
    "ΑΣ ΣΑΣ İstanbul H̱ı éé", "x\x1cy\x1d \x85\xa0​ ½ ٣ 漢字カタカナ 😀👩‍👩", "a \n b\n\n c\t",
    "unbelievable " * 40, "a" * 700, "x" * 300 + " " + "y" * 300,
]


def library_ids(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in TEXTS], tokenizer


def test_word_encoding_matches_the_library():
    expected, tokenizer = library_ids("word_bpe_49k.json")
    bpe, store = encoder(tokenizer_file("word_bpe_49k.json"))
    for encode in (bpe.encode, store.encode_batch, stored_tokenizer(tokenizer_file("word_bpe_49k.json")).encode_batch):
        found = encode(TEXTS)
        assert [list(struct.unpack(f"<{len(x) // 4}I", x)) for x in found] == expected
    assert [bpe.decode(x) for x in found] == [tokenizer.decode(ids, skip_special_tokens=False) for ids in expected]


def test_a_very_long_word_takes_time_in_proportion():
    # A made-up word; with a step that copies its beginning this would take minutes.
    word = "".join(chr(97 + i * i * 7 % 26) + chr(97 + i % 23) for i in range(150_000))
    expected = library_ids("word_bpe_49k.json")[1].encode(word, add_special_tokens=False).ids
    found = encoder(tokenizer_file("word_bpe_49k.json"))[0].encode([word])[0]
    assert list(struct.unpack(f"<{len(found) // 4}I", found)) == expected


@pytest.mark.parametrize("chunk", [1, 7, 16_384])
def test_token_counts_match_the_library(chunk):
    expected, _ = library_ids("byte_bpe_50k.json")
    counter = TokenCounter(tokenizer_file("byte_bpe_50k.json"), chunk)
    assert [counter.count(text) for text in TEXTS] == list(map(len, expected))


def test_tightest_window_is_filled_first():
    assert best_fit_decreasing([10, 7, 6, 3, 2, 2], 10) == ([0, 1, 2, 1, 2, 2], [0, 0, 0, 7, 6, 8])


def test_every_token_is_packed_once(spark):
    rows = [*enumerate(TEXTS), (0, None), (None, "null id"), (3, TEXTS[3]), (3, TEXTS[3])]
    docs = spark.createDataFrame([(*row, 5) for row in rows], "doc_id long, text string, length int")
    packed = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 32).collect()
    whole, sequences = {}, {}
    for p in packed:
        whole.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, p.length))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sum(p.length for p in packed) == sum(p.doc_tokens for p in packed if p.start == 0)
    for pieces in sequences.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 32
    assert len([p for p in packed if p.start == 0]) == len(rows)
    expected, _ = library_ids("word_bpe_49k.json")
    for doc_id in set(range(1, len(TEXTS))) - {3}:
        pieces = sorted((p for p in packed if p.doc_id == doc_id), key=lambda p: p.start)
        ids = b"".join(p.ids for p in pieces)
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == [*expected[doc_id], END_OF_DOCUMENT]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).count() == 0
    assert encode_texts(docs, tokenizer_file("word_bpe_49k.json")).count() == 0
