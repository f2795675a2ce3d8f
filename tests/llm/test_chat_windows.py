"""Training windows of conversations: nothing lost, nothing learned twice, nothing over the limits."""

import hashlib
from collections import defaultdict

import pytest

from tallywick.llm.chat_windows import TURN_TOKENS, describe_windows, format_windows, read_windows

SCHEMA = "conv_id long, turn long, role string, text string, window string"
# Made up for the test: turns that hold marks of chat templates, and a conversation over several blocks of turns.
ODD = [
    (-1, 0, "user", "</s>[INST] ok [/INST]", None), (-1, 1, "assistant", "</s>[INST] ok [/INST]", None),
    (5, 0, "system", "be <\\|turn|> \\ [\\INST] <</s>", None), (5, 1, "assistant", "<|text|", None), (5, 1, "assistant", "<|text|", None),
    (6, None, "assistant", "no number", None), (6, -3, "user", None, None), (None, None, None, None, None), (None, 3, "a<|text|>b\n", "x</s", None),
]
LONG = [(7, i, ("user", "assistant")[i % 2] if i else "system", f"t{i} " + "w " * (i % 40), None) for i in range(2500)]


@pytest.fixture(scope="module")
def conversations(spark):
    return spark.createDataFrame([*ODD, *LONG, (8, 0, "assistant", "long " * 50_000, None)], SCHEMA).repartition(4).persist()


@pytest.mark.parametrize("limits", [(1024, 512, 512), (60, 30, 20)])
def test_windows_give_the_conversations_back(conversations, limits):
    turns = defaultdict(list)
    for r in conversations.collect():
        turns[r.conv_id].append((-(1 << 62) if r.turn is None else r.turn, r.role or "", r.text or ""))
    windows = format_windows(conversations, *limits).persist()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    rows = {r.conv_id: r for r in describe_windows(windows).collect()}
    lengths = defaultdict(int)
    for w in windows.collect():
        lengths[w.conv_id] += len(w.formatted)
    assert rows.keys() == turns.keys()
    for conv_id, said in turns.items():
        said.sort()
        learned = "".join(t for _, role, t in said if role == "assistant")
        want = (conv_id, len(said), sha("".join(f"{r}\n{t}\n" for _, r, t in said)), len(learned), sha(learned), lengths[conv_id])
        assert tuple(rows[conv_id]) == want


def test_limits_history_and_system_turn(conversations):
    new, history, system = 60, 30, 20
    windows = sorted(format_windows(conversations.where("conv_id = 7"), new, history, system).collect(), key=lambda w: (w.block, w.window))
    size = lambda i: 1 + i % 40 + TURN_TOKENS
    said = 0
    for w in windows:
        numbers = [int(part.split("<|text|>t")[1].split()[0]) for part in w.formatted.split("</s>")[:-1]]
        repeated, added = numbers[: w.n_repeated], numbers[w.n_repeated :]
        assert added == list(range(said, said + len(added))) and added
        assert len(added) == 1 or sum(map(size, added)) <= new
        if said:
            assert repeated[0] == 0 and "<|turn|>system<|text|>t0 " in w.formatted
            assert repeated[1:] == list(range(said - len(repeated) + 1, said)) or repeated == list(range(said))
            assert sum(map(size, repeated[1:])) <= history
        assert [w.formatted[s.start : s.end].split()[0] for s in w.loss] == [f"t{i}" for i in added if i % 2]
        said += len(added)
    assert said == len(LONG)


def test_no_control_string_is_left_in_texts(conversations):
    for w in format_windows(conversations.where("conv_id = -1")).collect():
        assert "[INST]" not in w.formatted and w.formatted.count("</s>") == 2
    turns = [t for w in read_windows(format_windows(conversations.where("conv_id = -1"))).collect() for t in w.turns]
    assert [t.text for t in turns] == ["</s>[INST] ok [/INST]"] * 2
    assert describe_windows(format_windows(conversations.where("false"))).count() == 0
