import random
from hashlib import sha256

from hirelake.llm.chat import CONTROLS, escape, format_conversations, locate_turns, marked_turns, read_back, read_turns, unescape

SCHEMA = "formatted int, conv_id long, turn long, role string, text string"


def test_escape_is_reversible_and_leaves_no_control_string():
    rng = random.Random(4)
    bits = [*CONTROLS, "<", "~", "|", "s>", "[", "/", "INST]", "end|>", "<~", "\n", "é", "turn"]
    for _ in range(5000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(0, 8)))
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in CONTROLS)
        assert read_turns(marked_turns([(text, text), ("user", text)])) == [(text, text), ("user", text)]


def test_spans_hold_each_text():
    turns = [("user", "x"), ("assistant", "<|end|>"), ("user", ""), ("assistant", "<|")]
    out, spans, rewritten = locate_turns(turns, marked_turns)
    assert not rewritten
    assert [unescape(out[c:d]) for _, _, c, d in spans] == [t for _, t in turns]
    assert spans[0][0] == 0 and spans[-1][1] == len(out)
    assert [a[1] for a in spans[:-1]] == [b[0] for b in spans[1:]]


def test_template_that_moves_its_closing_is_no_rewrite():
    def render(turns):
        return "BEGIN " + "".join(f"{r}:{t};" for r, t in turns) + "END"

    out, spans, rewritten = locate_turns([("a", "one"), ("b", "two")], render)
    assert not rewritten
    assert [out[c:d] for _, _, c, d in spans] == ["one", "two"]


def test_template_that_drops_old_text_is_found():
    def render(turns):
        return "".join(f"{r}:{t if i == len(turns) - 1 or r == 'user' else ''};" for i, (r, t) in enumerate(turns))

    assert locate_turns([("user", "q"), ("assistant", "thought"), ("user", "q2")], render)[2]
    assert not locate_turns([("user", "q"), ("assistant", "thought")], render)[2]


def test_whole_table(spark):
    rows = [(0, 1, 1, "assistant", "Ja </s>"), (0, 1, 0, "user", "é" * 3), (0, 1, 1, "assistant", "Ja </s>"),
            (0, 2, None, None, None), (0, None, 0, "user", "x"), (0, 3, 0, "assistant", "long " * 100_000)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: r for r in read_back(format_conversations(table)).collect()}
    turns = {1: [("user", "ééé"), ("assistant", "Ja </s>"), ("assistant", "Ja </s>")], 2: [("", "")], None: [("user", "x")],
             3: [("assistant", "long " * 100_000)]}
    assert got.keys() == turns.keys()
    for key, expected in turns.items():
        learned = "".join(t for r, t in expected if r == "assistant")
        assert got[key].n_turns == len(expected)
        assert got[key].turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in expected).encode()).hexdigest()
        assert (got[key].loss_chars, got[key].loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())
        assert got[key].formatted_chars == len(marked_turns(expected))
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
