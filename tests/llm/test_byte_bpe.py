"""Ids against the tiktoken library, and the exact round trip."""

import os
import random

import tiktoken

from wikiroute.llm.byte_bpe import SPLIT_PATTERN, decode_ids, encode_texts, read_ranks


def test_equals_tiktoken(spark):
    tokens = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rng = random.Random(4)
    words = ["The", " quick", "'ll", "\n\n", "  ", "\t", "é", "ß", "中文", "🙂", "▁", "123", "<unk>", "<|endoftext|>", "\x00", "ing", "tion", "##", "   "]
    texts = {i: "".join(rng.choice(words) if rng.random() < 0.6 else chr(rng.randrange(32, 0x2FFF)) for _ in range(rng.randint(1, 400))) for i in range(300)}
    texts |= {1000: None, 1001: "", 1002: "ab" * 5000, 1003: " " * 5000, 1004: "x", 1005: "x"}
    docs = spark.createDataFrame([(i, t, None) for i, t in texts.items()], "doc_id long, text string, ids string")
    found = decode_ids(encode_texts(docs, tokens), tokens).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r.document.doc_id] or ""
        assert r.ids == library.encode_ordinary(text)
        assert r.decoded == text.encode()
    empty = encode_texts(spark.createDataFrame([], "doc_id long, text string"), tokens)
    assert decode_ids(empty, tokens).collect() == []
