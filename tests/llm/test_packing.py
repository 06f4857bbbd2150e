"""Packed pieces against the tokenizer's own ids."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from wikiroute.llm.packing import pack_documents


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_every_id_once(spark):
    rng = random.Random(2)
    letters = "abcdefgh ABC  éßñ123 \n\t.,!'s 中文    ñ𝔘"
    texts = {i: "".join(rng.choices(letters, k=rng.choice([3, 40, 900]))) for i in range(300)}
    texts |= {1000: None, 1001: "", 1002: "x" * 20_000, 1003: "it's <|endoftext|> we'll é ΑΣ Σ", 1004: "a b " * 9000, 1005: "a b " * 9000}
    docs = spark.createDataFrame([(i, t, "p", None) for i, t in texts.items()], "doc_id long, text string, place string, ids string")
    found = pack_documents(docs.repartition(5), path(), end=2, length=256).collect()
    tokenizer = Tokenizer.from_file(path())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.document.doc_id].append((r.start, ids, r.document_length))
        sequences[r.sequence].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for i, text in texts.items():
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        parts = sorted(pieces[i])
        assert [x for _, ids, _ in parts for x in ids] == expected
        assert [s for s, _, _ in parts] == np.cumsum([0, *[len(ids) for _, ids, _ in parts]])[:-1].tolist()
        assert {n for _, _, n in parts} == {len(expected)}
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total <= 256 and total & (total - 1) == 0


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), path(), end=2).collect() == []
