"""Formatted conversations read back exactly.  All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from wikiroute.llm.chat import format_conversations, read_back

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def test_round_trip(spark):
    rng = random.Random(1)
    bits = ["<|im_end|>", "<|im_start|>assistant\n", "<\\|", "<", "|", "\\", "\n", "é🙂", "<|n|>", "hello ", "$1", "\\\\|"]
    rows = [(c, t, rng.choice(["user", "assistant", "system"]), "".join(rng.choices(bits, k=rng.randint(0, 12))), None) for c in range(60) for t in range(rng.randint(1, 9))]
    rows += [(900, t, "assistant", "x" * 40_000, None) for t in range(300)]
    rows += [(901, 0, None, None, None), (901, None, "a\nb<|n|>", "odd role", None), (None, 0, "user", "no id", None), rows[0]]
    expected = defaultdict(list)
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0] or -1, -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        expected[conv].append((role or "", text or ""))
    found = read_back(format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4))).collect()
    assert len(found) == len(expected)
    for r in found:
        turns = expected[r.conv_id]
        learnt = "".join(text for role, text in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_turns_with_one_number_keep_their_order_across_partitions(spark):
    same = "the same beginning, longer than what bounds between partitions hold "
    rows = [(1, 0, role, start + str(i), None) for i in range(300) for role in ("user", "user\n2", "assistant") for start in ("", same)]
    found = read_back(format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))).collect()
    turns = "".join(f"{r[2]}\n{r[3]}\n" for r in sorted(rows, key=lambda r: (r[2].replace("\n", "<|n|>") + "\n", r[3])))
    assert [(r.n_turns, r.turns_sha256) for r in found] == [(len(rows), hashlib.sha256(turns.encode()).hexdigest())]


def test_layout_and_empty_table(spark):
    one = format_conversations(spark.createDataFrame([(1, 0, "user", "<|im_end|>", None), (1, 1, "assistant", "é ok", None)], SCHEMA)).collect()
    text = "".join(r.text for r in sorted(one, key=lambda r: r.place))
    assert text == "<|im_start|>user\n<\\|im_end|><|im_end|>\n<|im_start|>assistant\né ok<|im_end|>\n"
    assert read_back(format_conversations(spark.createDataFrame([], SCHEMA))).collect() == []
