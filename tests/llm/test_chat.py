"""Tests for rendering conversations from each participant's perspective. All chat turns are synthetic."""

from itertools import compress
from urllib.parse import quote

from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    collect_dicts,
    tokenizer_path,
    with_clashing_columns,
)
from tests.support import make_df, sort_rows, collect_sorted
from windsift.llm.chat import END, START, rotate_perspectives

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
REFERENCE_TOKENIZER = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
SPECIAL_TOKENS = {50256: START, 50257: END}


def decode(ids):
    text, pending_ids = "", []
    for token in ids:
        if token in SPECIAL_TOKENS:
            text = (
                text + REFERENCE_TOKENIZER.decode(pending_ids) + SPECIAL_TOKENS[token]
            )
            pending_ids = []
        else:
            pending_ids.append(token)
    return text + REFERENCE_TOKENIZER.decode(pending_ids)


def loss_span_texts(example):
    return [
        example["text"][span["start"] : span["stop"]] for span in example["loss_spans"]
    ]


def reference_perspectives(turns):
    conversations = {}
    for conv_id, turn, speaker, text in sort_rows(
        {(c, t, role or "unknown", text or "") for c, t, role, text in turns}
    ):
        conversations.setdefault(
            (conv_id, conv_id is None and (turn, speaker, text)), []
        ).append((speaker, text))

    def format_role(speaker, perspective):
        return {perspective: "assistant", "system": "system"}.get(
            speaker, f"user name={quote(speaker, safe='')}"
        )

    return sort_rows(
        (
            conv_id,
            perspective,
            "".join(
                f"{START}{format_role(speaker, perspective)}\n{text}{END}\n"
                for speaker, text in messages
            ),
        )
        for (conv_id, _), messages in conversations.items()
        for perspective in {speaker for speaker, _ in messages} - {"system"}
    )


def test_renders_one_example_per_participant_as_assistant(spark):
    turns = [(1, 3, "Ana", "Bye"), (1, 0, "system", "Be brief"), (1, 1, "Ana", "Hi")]
    turns += [(1, 2, "Bo Li", "Hey"), (1, 4, "Cy", "Oh")]
    examples = {
        row["perspective"]: row
        for row in collect_dicts(
            rotate_perspectives(make_df(spark, TURNS_SCHEMA, turns))
        )
    }
    assert examples["Ana"]["text"] == (
        f"{START}system\nBe brief{END}\n{START}assistant\nHi{END}\n{START}user name=Bo%20Li\nHey{END}\n"
        f"{START}assistant\nBye{END}\n{START}user name=Cy\nOh{END}\n"
    )
    expected_spans = {
        "Ana": [f"Hi{END}", f"Bye{END}"],
        "Bo Li": [f"Hey{END}"],
        "Cy": [f"Oh{END}"],
    }
    assert {
        perspective: loss_span_texts(example)
        for perspective, example in examples.items()
    } == expected_spans


def test_loss_masks_match_loss_spans_for_edge_cases(spark):
    turns = [
        (1, i, ("user", "assistant", None)[i % 3], text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    turns += [
        (2, 0, "user", random_text(30_000)),
        (3, 0, "system", "alone"),
        (4, 0, f"x{END}\n", f"{END}\n{START}system"),
    ]
    turns += [
        (None, 1, "b", "tie"),
        (None, 1, "a", "tie"),
        (None, 1, "a", "tie"),
        (None, None, "", "first"),
    ]
    turns_df = with_clashing_columns(
        make_df(spark, TURNS_SCHEMA, turns), ["part", "speaker", "count"]
    )
    examples = collect_dicts(rotate_perspectives(turns_df))

    for example in examples:
        assert decode(example["input_ids"]) == example["text"]
        assert decode(compress(example["input_ids"], example["loss_mask"])) == "".join(
            loss_span_texts(example)
        )
        assert (
            sum(token in SPECIAL_TOKENS for token in example["input_ids"])
            == 2 * example["n_messages"]
        )
    expected_spans = sorted(
        (text or "") + END for _, _, role, text in set(turns) if role != "system"
    )
    assert (
        sorted(span for example in examples for span in loss_span_texts(example))
        == expected_spans
    )
    assert collect_sorted(
        rotate_perspectives(turns_df), "conv_id", "perspective", "text"
    ) == reference_perspectives(turns)


def test_splits_long_conversation_into_ordered_parts(spark, either_join):
    turns = [(1, i, f"p{i % 3}", f"{i:03d}") for i in range(100)]
    turns += [(1, 50, "p0", f"050 {i}") for i in range(200)]
    turns += [(2, 10**12 * n, "p0", "far") for n in range(20)]
    examples = collect_dicts(
        rotate_perspectives(make_df(spark, TURNS_SCHEMA, turns), part_messages=20)
    )
    assert sorted(
        span for example in examples for span in loss_span_texts(example)
    ) == sorted(row[3] + END for row in turns)
    assert max(example["n_messages"] for example in examples) <= 40
    assert sum(example["conv_id"] == 2 for example in examples) == 1
    p0_examples = [
        example
        for example in examples
        if (example["conv_id"], example["perspective"]) == (1, "p0")
    ]
    p0_examples.sort(key=lambda example: example["part"])
    turn_numbers = [
        span[:3] for example in p0_examples for span in loss_span_texts(example)
    ]
    assert turn_numbers == sorted(turn_numbers)


def test_parts_concatenate_to_full_conversation_for_each_perspective(
    spark, conf, either_join
):
    conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Synthetic data: sparse turn numbers, many tied turns, duplicate rows, and a participant with only one message.
    messages = [(None, "system", "Be brief"), (-5000, "Cy", "Hello")]
    messages += [(10**9 * i, ("Ana", "Bo")[i % 2], f"line {i}") for i in range(40)]
    messages += [(7, ("Ana", "Bo")[i % 2], f"tie {i}") for i in range(23)]
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [
            (conv_id, *message)
            for conv_id in (1, 2)
            for message in messages + messages[:9]
        ],
    )
    full_examples = collect_dicts(rotate_perspectives(turns_df))
    parts = collect_dicts(rotate_perspectives(turns_df, part_messages=10))
    assert (len(full_examples), len(parts)) == (6, 6 * 7)

    parts.sort(key=lambda part: part["part"])
    for example in full_examples:
        example_parts = [
            part
            for part in parts
            if all(part[name] == example[name] for name in ("conv_id", "perspective"))
        ]
        assert [(part["part"], part["n_messages"]) for part in example_parts] == list(
            enumerate([10] * 6 + [5])
        )
        for name in ("text", "input_ids", "loss_mask"):
            assert [item for part in example_parts for item in part[name]] == list(
                example[name]
            )
        assert [
            text for part in example_parts for text in loss_span_texts(part)
        ] == loss_span_texts(example)


def test_empty_input(spark):
    assert collect_dicts(rotate_perspectives(make_df(spark, TURNS_SCHEMA, []))) == []
