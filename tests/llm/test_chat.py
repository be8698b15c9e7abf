"""Tests for formatting and parsing conversations. All turns and attachments are synthetic."""

import os
import random
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor

from chainmart.llm.chat import (
    ChatFormat,
    format_chats,
    digest_formatted_chats,
    make_sentencepiece_counter,
)
from chainmart.llm.chat_parts import PART_SCHEMA
from chainmart.llm.chat_template import CONTROL_STRINGS, parse_turns, unescape
from chainmart.session import create_summary_df
from tests.comparing import assert_same_rows
from tests.llm.samples import with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_typed_parts_become_ordered_placeholders(spark):
    question = [
        {"type": "text", "text": "Compare "},
        {"type": "image", "uri": "cat.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
        None,
        {"type": "text", "text": " with [IMA"},
        {"text": "GE] "},
        {"type": "document", "uri": "cats.pdf", "pages": 2},
    ]
    answer = [
        {"type": "text", "text": "Like "},
        {"type": "image", "uri": "same.png"},
        {"type": "text", "text": " é"},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "tool", None)]
    turns_df = spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, content array<{PART_SCHEMA}>"
    )
    [chat] = format_chats(turns_df, parts="content").collect()

    assert chat.text == (
        "<s>[INST]Compare [IMAGE][AUDIO] with [\\IMAGE] [DOCUMENT][/INST]"
        "[ANSWER]Like [IMAGE] é</s>[ROLE]tool[SAYS][/ROLE]"
    )
    assert [tuple(attachment) for attachment in chat.attachments] == [
        ("image", "cat.png", 6, 17),
        ("audio", "purr.wav", 38, 24),
        ("document", "cats.pdf", 1024, 46),
        ("image", "same.png", 1024, 76),
    ]
    assert [chat.text[start:end] for start, end in chat.loss_spans] == ["Like ", " é"]
    text_tokens = 6
    control_tokens = 8
    attachment_tokens = 6 + 38 + 1024 + 1024
    assert (chat.n_turns, chat.n_tokens) == (
        3,
        text_tokens + control_tokens + attachment_tokens,
    )


def test_control_strings_in_text_or_role_cannot_inject_turns():
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        *(token[1:] for token in CONTROL_STRINGS),
        "[",
        "<",
        "\\",
        "[\\",
        "\n",
        "a",
        "[INST",
    ]

    def generate_payload() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    for _ in range(500):
        turns = [
            (
                rng.choice(["user", "assistant", "system", generate_payload()]),
                [generate_payload()],
            )
            for _ in range(4)
        ]
        formatted = [
            ChatFormat().format_turn(role, [{"text": text}]) for role, [text] in turns
        ]
        assert (
            list(parse_turns("<s>" + "".join(turn.text for turn in formatted))) == turns
        )
        loss_texts = [
            unescape(turn.text[span["start"] : span["end"]])
            for turn in formatted
            for span in turn.loss_spans
        ]
        assert loss_texts == [
            text for role, [text] in turns if role == "assistant" and text
        ]


@pytest.mark.parametrize(
    ("chat_format", "segments"),
    [(ChatFormat(), 3), (ChatFormat(block_turns=7, segment_chars=1), 1009)],
)
def test_round_trip_with_edge_case_rows(spark, chat_format, segments):
    ordered_turns = {
        1: [
            (0, "system", "Be brief."),
            (1, "user", None),
            (2, "assistant", ""),
            (3, "assistant", "</s>😀" * 100_000),
        ],
        2: [
            (5, None, "who"),
            (5, "assistant", "a"),
            (5, "assistant", "a"),
            (5, "assistant", "b"),
            (None, "user", "z"),
        ],
        None: [
            (turn, ("user", "assistant")[turn % 2], f"turn {turn}")
            for turn in range(1000)
        ],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in ordered_turns.items() for turn in turns
    ]
    random.Random(2).shuffle(rows)
    formatted_df = format_chats(
        with_conflicting_columns(create_summary_df(spark, rows, TURNS_SCHEMA)),
        chat_format,
    )

    expected = []
    for conv_id, turns in ordered_turns.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text))
        )
    assert_same_rows(
        [row[:5] for row in digest_formatted_chats(formatted_df).collect()], expected
    )
    assert formatted_df.count() == segments


def test_splits_only_long_conversations_regardless_of_turn_numbering(spark):
    rows = [
        (1, -1, "user", "a"),
        (1, 1_700_000_000, "assistant", "b"),
        (1, None, "user", "c"),
    ]
    rows += [(2, turn, "user", "x") for turn in range(7)]
    formatted = format_chats(
        create_summary_df(spark, rows, TURNS_SCHEMA), ChatFormat(block_turns=3)
    ).collect()
    assert [row.text for row in formatted if row.conv_id == 1] == [
        "<s>[INST]a[/INST][ANSWER]b</s>[INST]c[/INST]"
    ]
    assert sorted(
        (row.block, row.n_turns) for row in formatted if row.conv_id == 2
    ) == [(0, 3), (1, 3), (2, 1)]


def test_empty_table(spark):
    assert (
        digest_formatted_chats(
            format_chats(create_summary_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="needs a folder with a SentencePiece model",
)
def test_counts_tokens_with_sentencepiece_model(spark):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text = "Unbelievably long words"
    turns_df = create_summary_df(spark, [(1, 0, "user", text)], TURNS_SCHEMA)
    [chat] = format_chats(
        turns_df, ChatFormat(make_sentencepiece_counter(model_file))
    ).collect()
    assert chat.n_tokens == 3 + len(
        SentencePieceProcessor(model_file=model_file).encode(text)
    )
