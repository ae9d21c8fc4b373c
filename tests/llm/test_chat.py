"""Test chat layout normalization and the chat template. All conversations are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    repeat,
    sequence,
    struct,
    transform,
    when,
)

from cohortweave.llm import chat_layouts
from cohortweave.llm.chat_layouts import (
    TURNS_TYPE,
    FieldsMapping,
    ChatLayout,
    MessagesMapping,
    normalize_turns,
    build_schema_registry,
)
from cohortweave.llm.chat_template import ChatTemplate, format_chats
from cohortweave.llm.queries import describe_chats
from cohortweave.sources.tables import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

EXCHANGE = [("user", "Q"), ("assistant", "A")]
MESSAGES = [{"role": "user", "content": "Q"}, {"role": "assistant", "content": "A"}]
CASES = [
    ({"messages": MESSAGES}, "messages", EXCHANGE),
    (
        {"prompt": "x", "response": "y", "meta": {"a": [1]}, "messages": MESSAGES},
        "messages",
        EXCHANGE,
    ),
    (
        {
            "system": "S",
            "messages": [
                {"role": "tool", "content": [{"text": "a"}, {"image": 1}, "b"]},
                {"role": None},
            ],
        },
        "messages",
        [("system", "S"), ("tool", "ab"), ("", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"value": "A", "from": "gpt"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    ({"instruction": "Q", "input": "", "output": "A"}, "instruction_output", EXCHANGE),
    (
        {"instruction": "I", "input": "J", "output": None, "history": [["Q", "A"]]},
        "instruction_output",
        [*EXCHANGE, ("user", "I\n\nJ"), ("assistant", "")],
    ),
    ({"instruction": "Q", "response": "A"}, "instruction_response", EXCHANGE),
    ({"prompt": "Q", "completion": "A"}, "prompt_completion", EXCHANGE),
    (
        {"prompt": "Q", "response": "A", "system_prompt": "S"},
        "prompt_response",
        [("system", "S"), *EXCHANGE],
    ),
    (
        {"question": "Q", "answer": 42},
        "question_answer",
        [("user", "Q"), ("assistant", "42")],
    ),
    ({"messages": []}, None, None),
    ({"prompt": "Q"}, None, None),
    ([1, 2], None, None),
]


def make_records_df(spark, texts):
    return create_local_df(
        spark, enumerate(texts), "no long, record string"
    ).repartition(2)


def test_normalizes_all_layouts_without_python_udfs(
    spark, no_broadcasts, staged_plans, capsys
):
    texts = [json.dumps(record) for record, _, _ in CASES] + [
        None,
        "",
        '{"messages": [',
    ]
    normalized_df = normalize_turns(
        with_conflicting_columns(
            make_records_df(spark, texts), "turns", "paths", "layout"
        )
    )
    actual = normalized_df.orderBy("no").collect()
    expected = [case[1:] for case in CASES] + [(None, None)] * 3
    assert [
        (row.layout, row.turns and list(map(tuple, row.turns))) for row in actual
    ] == expected
    assert [row.record for row in actual] == texts
    assert_conflicting_columns_preserved(actual)
    plans = "".join(
        [*staged_plans, get_physical_plan(format_chats(normalized_df), capsys)]
    )
    assert not any(keyword in plans for keyword in ("Python", "Arrow", "Pandas"))


def test_schema_fingerprints_depend_only_on_field_paths(spark):
    texts = [
        '{"a": {"b": [{"c": 1}]}, "d": 2}',
        '{"d": "x", "a": {"b": [{"c": null}, {"c": 3}]}}',
        '{"a": {"c": 1}, "d": 2}',
    ]
    registry = (
        build_schema_registry(make_records_df(spark, texts + texts[:1]))
        .orderBy("n_rows")
        .collect()
    )
    assert [(row.paths, row.n_rows) for row in registry] == [
        (["a", "a.c", "d"], 1),
        (["a", "a.b", "a.b[]", "a.b[].c", "d"], 3),
    ]


def test_supports_custom_nested_layout(spark):
    layout = ChatLayout(
        "tickets",
        [
            FieldsMapping("system", ["head.topic"]),
            MessagesMapping("body.log", "by.kind", "said", {"c": "user"}),
        ],
    )
    text = '{"head": {"topic": "T"}, "body": {"log": [{"by": {"kind": "c"}, "said": "Q"}]}}'
    assert list(
        map(
            tuple,
            normalize_turns(make_records_df(spark, [text]), [layout]).first().turns,
        )
    ) == [("system", "T"), ("user", "Q")]


def test_adversarial_texts_are_escaped_and_round_trip(spark):
    template, rng = ChatTemplate(), random.Random(0)
    fragments = [
        *template.control_strings,
        "\\",
        "<",
        "</",
        "s>",
        "<\\/s>",
        "[",
        "$1",
        "\n",
        "😀",
        "\ufeff",
        "a",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(i % 6)
        ]
        for i in range(200)
    ]
    chats += [
        [("assistant", generate_text(0, 200_000))],
        [("assistant", str(i)) for i in range(3000)],
    ]
    formatted_df = format_chats(
        create_local_df(
            spark, enumerate(chats), f"no long, turns {TURNS_TYPE}"
        ).repartition(2)
    )
    parsed_df = formatted_df.withColumns(
        {
            "turns": template.read_turns(col("formatted")),
            "trained": template.trained_texts(col("formatted"), col("loss_spans")),
        }
    )
    for row in parsed_df.collect():
        turns = chats[row.no]
        assert list(map(tuple, row.turns)) == turns
        assert row.trained == [text for role, text in turns if role == "assistant"]
        assert list(map(row.formatted.count, template.control_strings)) == [
            1,
            *[len(turns)] * 3,
            *[0] * 7,
        ]


def test_formats_conversation_with_many_turns(spark):
    def make_turn(index):
        role = when(index % 2 == 0, "user").otherwise("assistant")
        return struct(
            role.alias("role"), concat(lit("é"), index.cast("string")).alias("text")
        )

    chat_df = spark.range(1).select(
        transform(sequence("id", lit(119_999)), make_turn).alias("turns")
    )
    trained_df = format_chats(chat_df).select(
        ChatTemplate().trained_texts(col("formatted"), col("loss_spans"))
    )
    assert trained_df.collect()[0][0] == [f"é{i}" for i in range(1, 120_000, 2)]


def test_turn_exceeding_json_parser_limit_round_trips(spark, capsys):
    chunk = 'He said "é😀"\\\n</s>' + "x" * 982
    n_repeats = 25_000
    prefix, suffix = json.dumps({"prompt": "Q", "completion": "@"}).split("@")
    answer = repeat(lit(json.dumps(chunk)[1:-1]), col("id").cast("int") + n_repeats)
    record = concat(lit(prefix), answer, lit(suffix)).alias("record")
    summary_df = describe_chats(
        spark.range(1).select(col("id").alias("conv_id"), record)
    )
    answer_text = chunk * n_repeats
    turns_hash, trained_hash = (
        hashlib.sha256(text.encode())
        for text in (f"user\nQ\nassistant\n{answer_text}\n", answer_text)
    )
    assert summary_df.collect()[0][:5] == (
        0,
        2,
        turns_hash.hexdigest(),
        25_000_000,
        trained_hash.hexdigest(),
    )
    assert "Python" not in get_physical_plan(summary_df, capsys)


def test_long_strings_are_not_split_inside_escape_sequences(spark, monkeypatch):
    monkeypatch.setattr(chat_layouts, "MAX_STRING_CHARS", 13)
    rng = random.Random(1)
    chats = [
        ["".join(rng.choices('a"\\\n😀é[,', k=200)) for _ in range(4)]
        for _ in range(20)
    ]
    records = [
        {"history": [chat[:2]], "prompt": chat[2], "response": chat[3]}
        for chat in chats
    ]
    texts = [
        json.dumps(record, ensure_ascii=i % 2 == 0) for i, record in enumerate(records)
    ]
    actual = normalize_turns(make_records_df(spark, texts)).orderBy("no").collect()
    assert [[turn.text for turn in row.turns] for row in actual] == chats
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        normalize_turns(make_records_df(spark, [texts[0][:-9]]))


def test_strict_mode_raises_on_unmatched_record(spark):
    with pytest.raises(Exception, match="no layout fits a record with paths prompt"):
        normalize_turns(
            make_records_df(spark, ['{"prompt": "Q"}']), strict=True
        ).collect()


def test_aggregates_turns_in_order(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 1, "b", None),
        (1, 1, None, "tie"),
        (1, 0, "a", "x"),
        (1, 0, "a", "x"),
    ]
    df = with_conflicting_columns(
        create_local_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        ),
        "turns",
    )
    assert chat_layouts.aggregate_turns(df).collect() == [
        (1, [("a", "x"), ("a", "x"), ("", "tie"), ("b", ""), ("user", "last")])
    ]


def test_formats_edge_case_conversations(spark):
    rows = [
        (0, None),
        (1, []),
        (2, [(None, None), ("assistant", None)]),
        (3, [("user", "é"), ("assistant", "</s>")]),
    ]
    df = with_conflicting_columns(
        create_local_df(spark, rows, f"no long, turns {TURNS_TYPE}"), "formatted"
    )
    actual = format_chats(df).orderBy("no").collect()
    assert [
        (row.formatted, row.loss_spans and list(map(tuple, row.loss_spans)))
        for row in actual
    ] == [
        (None, None),
        ("<s>", []),
        ("<s><|role|><|text|></s><|role|>assistant<|text|></s>", [(48, 48)]),
        ("<s><|role|>user<|text|>é</s><|role|>assistant<|text|><\\/s></s>", [(53, 58)]),
    ]
    assert format_chats(normalize_turns(make_records_df(spark, []))).isEmpty()


@pytest.mark.parametrize(
    "marks",
    [
        {"turn_end": "#"},
        {"begin": "\\s"},
        {"turn_end": "###"},
        {"turn_end": "<|role|>"},
    ],
)
def test_rejects_templates_that_cannot_round_trip(marks):
    with pytest.raises(ValueError):
        ChatTemplate(**marks)
