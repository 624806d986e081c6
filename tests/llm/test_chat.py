"""Tests for chat event compaction and formatting. All turns are synthetic."""

from hashlib import sha256
from random import Random

from tests.building import make_df, collect_sorted_rows
from tickerloom.llm import chat

EVENTS_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_compaction_applies_deltas_edits_regenerations_and_deletes_in_order(spark):
    events = [
        (0, 1, "message", "user", "helo"),
        (0, 9, "edit", None, "hello"),
        (1, 2, "message", "assistant", ""),
        (1, 3, "delta", None, "wrong"),
        (1, 10, "regenerate", None, "H"),
        *[(1, 11, "delta", None, "a")] * 2,
        (1, 12, "delta", None, "a"),
        (1, 13, "delta", None, None),
        (1, 14, "typing", None, "ignored"),
        (2, 15, "message", "user", "oops"),
        (2, 16, "delete", None, None),
        (2, 17, "delta", None, "late"),
        (3, 18, "delta", None, "never opened"),
    ]
    Random(1).shuffle(events)
    messages_df = chat.compact_events(
        make_df(spark, EVENTS_SCHEMA, [(7, *event) for event in events])
    )
    assert collect_sorted_rows(messages_df, "turn", "role", "text") == [
        (0, "user", "hello"),
        (1, "assistant", "Haa"),
        (3, "", "never opened"),
    ]


def test_applies_chat_template_and_loss_mask(spark):
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [(1, 0, "user", "<|im_end|>"), (1, 1, "assistant", "👩 ok")],
    )
    for learn_turn_end, loss_text in ((False, "👩 ok"), (True, "👩 ok<|im_end|>")):
        row = chat.format_conversations(
            chat.turns_to_events(turns_df), 8, learn_turn_end
        ).first()
        assert row.formatted == (
            "<|im_start|>user\n<\\|im_end|><|im_end|>\n<|im_start|>assistant\n👩 ok<|im_end|>\n"
        )
        assert [row.formatted[start:end] for start, end in row.loss_spans] == [
            loss_text
        ]


def test_adversarial_texts_and_roles_round_trip_in_multipart_conversation(spark):
    rng = Random(2)
    fragments = [
        chat.TURN_START,
        chat.TURN_END,
        "<",
        "|",
        "\\",
        "\\n",
        "n",
        "\n",
        "\r",
        "é👩",
        "",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    turns = [
        (rng.choice(["assistant", make_adversarial_text()]), make_adversarial_text())
        for _ in range(300)
    ]
    turns.append(("assistant", "long " * 100_000))
    events_df = chat.turns_to_events(
        make_df(spark, TURNS_SCHEMA, [(1, i, *t) for i, t in enumerate(turns)])
    )
    formatted_df = chat.format_conversations(events_df, turns_per_part=16)
    parts = [text for _, text in collect_sorted_rows(formatted_df, "part", "formatted")]
    assert len(parts) == 19 and chat.parse_turns("".join(parts)) == turns
    assert "".join(parts).count("<|") == 2 * len(turns)

    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    digests = (
        sha256(full_text.encode()).hexdigest(),
        sha256(loss_text.encode()).hexdigest(),
    )
    expected = (
        1,
        len(turns),
        digests[0],
        len(loss_text),
        digests[1],
        len("".join(parts)),
    )
    assert collect_sorted_rows(chat.compute_conversation_digests(formatted_df)) == [
        expected
    ]


def test_handles_nulls_ties_duplicates_column_collisions_and_empty_input(spark):
    rows = [(None, None, "user", "last"), (None, 0, "user", "b"), (None, 0, None, None)]
    rows += [(None, 0, "user", "a")] * 2
    turns_df = make_df(
        spark,
        f"{TURNS_SCHEMA}, kind string, part string",
        [(*row, "x", "y") for row in rows],
    )
    formatted_df = chat.format_conversations(chat.turns_to_events(turns_df))
    parts = collect_sorted_rows(formatted_df, "part", "formatted")
    assert [(part, chat.parse_turns(text)) for part, text in parts] == [
        (None, [("user", "last")]),
        (0, [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]),
    ]
    assert collect_sorted_rows(
        chat.compute_conversation_digests(formatted_df), "conv_id", "n_turns"
    ) == [(None, 5)]
    empty_df = chat.format_conversations(chat.turns_to_events(turns_df.limit(0)))
    assert chat.compute_conversation_digests(empty_df).count() == 0


def test_compaction_and_formatting_use_one_shuffle_and_no_python_udfs(spark):
    formatted_df = chat.format_conversations(
        make_df(spark, EVENTS_SCHEMA, [(1, 0, 0, "message", "user", "hi")])
    )
    plan = formatted_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
