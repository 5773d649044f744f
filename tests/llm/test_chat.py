"""All conversations in these tests are synthetic."""

import random

import pytest
from pyspark.sql.functions import asc_nulls_last, col, transform

from tallylake.llm import chat
from tallylake.sources.tables import literal_table
from tests.llm.support import EDGE_CASE_TEXTS, uses_python_udf, with_conflicting_columns
from tests.support import get_executed_plan

EVENT_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_messages(events, **options) -> list[tuple]:
    messages = chat.replay_events(events, **options)
    ordered = messages.orderBy("conv_id", asc_nulls_last("part"), "place")
    return list(map(tuple, ordered.select("conv_id", "turn", "role", "text").collect()))


def replayed(log: list[tuple]) -> list[tuple]:
    """Apply the events sequentially in plain Python and return the remaining messages."""
    turns = {}
    for conv_id, turn, _, kind, role, text in log:
        turn_messages = turns.setdefault((conv_id, turn), [])
        if kind == "delta" and turn_messages:
            turn_messages[-1]["text"] += text
            continue
        for (other_id, other_turn), messages in turns.items():
            is_replaced = other_turn == turn and kind not in ("message", "delta")
            if other_id == conv_id and (
                is_replaced or other_turn > turn and kind == "regenerate"
            ):
                for message in messages:
                    message["gone"] = True
        turn_messages.append({"role": role, "text": text, "gone": kind == "delete"})
    return [
        (*key, m["role"], m["text"])
        for key in sorted(turns)
        for m in turns[key]
        if not m["gone"]
    ]


def test_replay_applies_delta_edit_and_regenerate_events(spark):
    log = [
        (1, 0, 1, "message", "user", "What is 2+3?"),
        (1, 1, 2, "message", "assistant", "It is "),
        (1, 1, 3, "delta", None, "6."),
        (1, 2, 4, "message", "user", "Are you sure?"),
        (1, 0, 5, "edit", None, "What is 2 + 3?"),
        (1, 1, 6, "regenerate", None, None),
        (1, 1, 7, "delta", None, "Five"),
        (1, 1, 7, "delta", None, "Five"),
        (1, 1, 8, "typing", None, "..."),
        (1, 1, 9, "delta", None, "."),
        (1, 2, 10, None, "user", "Thanks."),
    ]
    assert collect_messages(literal_table(spark, reversed(log), EVENT_SCHEMA)) == [
        (1, 0, "user", "What is 2 + 3?"),
        (1, 1, "assistant", "Five."),
        (1, 2, "user", "Thanks."),
    ]


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_replay_matches_sequential_reference(spark, turns_per_part):
    rng, log = random.Random(4), []
    for seq in range(3000):
        conv_id = 0 if seq % 3 == 0 else rng.randrange(1, 100)
        turn = rng.randrange(8 if conv_id else 300)
        (kind,) = rng.choices(chat.EVENT_KINDS, [10, 20, 3, 1, 1])
        log.append(
            (conv_id, turn, seq, kind, ("user", "assistant")[turn % 2], f"{seq};")
        )
    delivered = rng.sample(log + log[::5], len(log) + len(log[::5]))
    events = literal_table(spark, delivered, EVENT_SCHEMA)
    assert collect_messages(events, turns_per_part=turns_per_part) == replayed(log)


def test_edge_case_turns_are_preserved_in_deterministic_order(spark):
    rows = [(None, 0, "user", "no id"), (1, None, "user", "last"), (1, -1, None, None)]
    rows += [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 2**62, "tool", ""),
    ]
    turns = with_conflicting_columns(literal_table(spark, rows, TURN_SCHEMA))
    assert collect_messages(with_conflicting_columns(chat.turns_to_events(turns))) == [
        (None, 0, "user", "no id"),
        (1, -1, "", ""),
        *[(1, 0, "user", text) for text in "aab"],
        (1, 2**62, "tool", ""),
        (1, None, "user", "last"),
    ]


@pytest.mark.parametrize(
    "template", [chat.ChatTemplate(), chat.ChatTemplate("[INST]", "[/INST]", "</s>\n")]
)
def test_adversarial_texts_round_trip_and_loss_mask_covers_only_assistant_text(
    spark, template
):
    rng = random.Random(5)
    fragments = [
        *template.controls,
        *"<[\\\n$é😀",
        "/s>",
        "<\\/s>",
        "<\\\\|turn|>",
        "INST]",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(500)]
    texts += [*(text or "" for text in EDGE_CASE_TEXTS), "long </s> " * 200_000]
    messages = [(rng.choice(["user", "assistant", "</s>\n"]), text) for text in texts]
    turns = literal_table(
        spark, [(1, turn, *row) for turn, row in enumerate(messages)], TURN_SCHEMA
    )
    rendered = chat.render(
        chat.replay_events(chat.turns_to_events(turns), 100), template
    )
    loss_texts = transform(
        "loss_spans",
        lambda s: template.unescape(
            col("formatted").substr(s.start + 1, s.end - s.start)
        ),
    )
    result = rendered.orderBy("part").select(
        "formatted", template.parse(col("formatted")), loss_texts
    )
    formatted, parsed, answers = zip(*result.collect())
    assert [tuple(turn) for part in parsed for turn in part] == messages
    assert sum(answers, []) == [text for role, text in messages if role == "assistant"]
    for control in template.controls:
        assert "".join(formatted).count(control) == len(messages) * (
            control in template.controls[:3]
        )


def test_plain_text_is_rendered_unchanged(spark):
    rows = [
        (1, 0, "user", r"a[0] < b\n"),
        (1, 1, "assistant", "é"),
        (2, 0, "user", "hi"),
    ]
    messages = chat.replay_events(
        chat.turns_to_events(literal_table(spark, rows, TURN_SCHEMA))
    )
    rendered = chat.render(messages, train_turn_end=True).orderBy("conv_id").collect()
    assert [(row.formatted, list(map(tuple, row.loss_spans))) for row in rendered] == [
        (
            r"<|turn|>user<|text|>a[0] < b\n</s><|turn|>assistant<|text|>é</s>",
            [(59, 64)],
        ),
        ("<|turn|>user<|text|>hi</s>", []),
    ]


def test_plan_shuffles_text_once_and_has_no_python_udf(spark):
    events = literal_table(spark, [(1, 0, 0, "edit", "", "")], EVENT_SCHEMA)
    rendered = chat.render(chat.replay_events(events))
    exchanges = [
        line for line in get_executed_plan(rendered).splitlines() if "Exchange" in line
    ]
    # Only one exchange shuffles text; the other two carry one number per conversation part.
    assert len(exchanges) == 3 and not uses_python_udf(rendered)


def test_empty_log_renders_no_rows(spark):
    assert not chat.render(
        chat.replay_events(literal_table(spark, [], EVENT_SCHEMA))
    ).collect()


@pytest.mark.parametrize("mark", ["", "\n", "<<end>>", "<a\\b>"])
def test_rejects_control_tokens_that_cannot_be_escaped(mark):
    with pytest.raises(ValueError):
        chat.ChatTemplate(turn_end=mark)
