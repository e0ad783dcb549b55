"""Tests for preference pair formatting, using synthetic chat turns."""

import re

import pytest

from rotorlens.llm.preferences import ChatTemplate, format_preferences
from tests.llm.building import with_conflicting_columns

SIMPLE_TEMPLATE = ChatTemplate(
    before_role="<",
    after_role=">",
    end_of_turn=".",
    between_turns=" ",
    trained_roles=("bot",),
)


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def make_conversation(conv_id, *texts):
    return [
        (conv_id, turn, "bot" if turn % 2 else "me", text)
        for turn, text in enumerate(texts)
    ]


def collect_formatted_pairs(spark, chosen, rejected, **options):
    """Map each (conv_id, part) to its prompt, chosen and rejected texts, and the substrings covered by each loss mask."""
    result_df = format_preferences(
        make_turns_df(spark, chosen[::-1]),
        make_turns_df(spark, rejected),
        SIMPLE_TEMPLATE,
        **options,
    )
    pairs = {}
    for row in result_df.collect():
        mask_texts = [
            [row[side][start:end] for start, end in row[f"{side}_mask"]]
            for side in ("chosen", "rejected")
        ]
        assert row.trainable == all(mask_texts)
        assert all(
            row[f"{name}_turns"] == row[name].count("<")
            for name in ("prompt", "chosen", "rejected")
        )
        pairs[row.conv_id, row.part] = (
            row.prompt,
            row.chosen,
            row.rejected,
            *mask_texts,
        )
    return pairs


def test_prompt_ends_at_first_difference_even_if_later_turns_match(spark):
    assert collect_formatted_pairs(
        spark,
        make_conversation(1, "a", "b", "c", "🙂 yes", "e", "f"),
        make_conversation(1, "a", "b", "c", "🙂 no", "e"),
    ) == {
        (1, 0): (
            "<me>a. <bot>b. <me>c. ",
            "<bot>🙂 yes. <me>e. <bot>f. ",
            "<bot>🙂 no. <me>e. ",
            ["🙂 yes.", "f."],
            ["🙂 no."],
        )
    }


def test_handles_identical_prefix_unmatched_and_role_mismatch_pairs(spark):
    chosen = [
        *make_conversation(1, "a", "b"),
        *make_conversation(2, "a", "b"),
        *make_conversation(3, "a"),
        *make_conversation(5, "a"),
    ]
    rejected = [
        *make_conversation(1, "a", "b"),
        *make_conversation(2, "a"),
        *make_conversation(4, "a"),
        (5, 0, "bot", "a"),
    ]
    assert collect_formatted_pairs(spark, chosen, rejected) == {
        (1, 0): ("<me>a. <bot>b. ", "", "", [], []),
        (2, 0): ("<me>a. ", "<bot>b. ", "", ["b."], []),
        (3, 0): ("", "<me>a. ", "", [], []),
        (4, 0): ("", "", "<me>a. ", [], []),
        (5, 0): ("", "<me>a. ", "<bot>a. ", [], ["a."]),
    }


def test_handles_nulls_duplicates_ties_and_long_text(spark):
    long_text = "word " * 200_000
    chosen = [
        (1, None, None, None),
        (1, 5, "bot", "z"),
        (1, 5, "bot", "z"),
        (1, 5, "bot", long_text),
        (None, 0, "me", "a"),
    ]
    assert collect_formatted_pairs(
        spark, chosen, [(1, -2, None, ""), (1, 9, "bot", None)]
    ) == {
        (1, 0): (
            "<unknown>. ",
            f"<bot>{long_text}. <bot>z. ",
            "<bot>. ",
            [f"{long_text}.", "z."],
            ["."],
        )
    }


@pytest.mark.parametrize("fork", [0, 5, 8, 19])
def test_concatenated_parts_match_unsplit_pair(spark, fork):
    texts = [f"turn {turn}" for turn in range(20)]
    chosen = make_conversation(1, *texts)
    rejected = make_conversation(1, *texts[:fork], "other", *texts[fork + 1 :])
    parts = [
        part
        for _, part in sorted(
            collect_formatted_pairs(spark, chosen, rejected, turns_per_part=4).items()
        )
    ]
    concatenated = tuple(
        "".join(values) if isinstance(values[0], str) else sum(values, [])
        for values in zip(*parts)
    )
    assert (
        len(parts) == 5
        and concatenated == collect_formatted_pairs(spark, chosen, rejected)[1, 0]
    )


def test_handles_empty_input(spark):
    assert collect_formatted_pairs(spark, [], []) == {}


def test_renders_default_template_without_python_workers(spark, data_dir, capsys):
    conversations_df = spark.read.parquet(f"{data_dir}/conversations.parquet")
    result_df = format_preferences(conversations_df, conversations_df.where("turn = 0"))
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
    first_turns = conversations_df.where("turn = 0").collect()
    expected = {
        row.conv_id: f"<|im_start|>{row.role}\n{row.text}<|im_end|>\n"
        for row in first_turns
    }
    assert dict(result_df.select("conv_id", "prompt").collect()) == expected
