import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from migralake.llm.bpe import ChunkEncoder, decode_ids, encode_and_decode, encode_texts, read_tokenizer

from .corpus import documents, odd_texts


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def hard_texts():
    rnd = random.Random(4)
    alphabet = ["a", "B", "the", " ", "  ", "\n", "\t ", "é", "漢", " ", " ", "'s", "'", "1", "23", "!?", "<|endoftext|>", "<|endof", "\0", "😀", "ñandú"]
    return ["".join(rnd.choices(alphabet, k=rnd.randrange(1, 3000))) for _ in range(60)]


def test_ids_equal_plain_encoding(spark, plain):
    texts = odd_texts(8) + hard_texts() + ["<|endoftext|>", "é" * 5000, " " * 3000, "ab" * 4000 + " c", None, ""]
    tokenizer = read_tokenizer()
    docs = documents(spark, texts, decoded="x")
    got = {r.doc_id: r for r in encode_and_decode(docs, tokenizer).collect()}
    assert got == {r.doc_id: r for r in decode_ids(encode_texts(docs, tokenizer), tokenizer).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(got[i]["ids"]), "<u4").tolist() == ids
        assert got[i].decoded == plain.decode(ids, skip_special_tokens=False) == (text or "")
    assert encode_texts(documents(spark, []), tokenizer).collect() == []


def test_shared_passages_are_encoded_once():
    encoder, passage = ChunkEncoder(read_tokenizer()), " ".join(f"word{i}" for i in range(3000)).encode()
    encoder.encode([passage])
    known = len(encoder.known)
    encoder.encode([b"another start " + passage])
    assert known > 20 and len(encoder.known) - known <= 2
