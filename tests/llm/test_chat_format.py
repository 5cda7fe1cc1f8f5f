"""Formatted conversations are read back to the turns they came from."""

import pytest
from pyspark.sql import functions as F

from orderlens.llm.chat_format import INSTRUCTIONS, ChatTemplate, Turn, format_conversations, joined, learned_text, read_turns

ROWS = "conv_id long, turn int, role string, text string"
# Made-up turns whose texts imitate the template's control strings.
CONVERSATIONS = {
    1: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello.\n"), ("user", "Bye")],
    2: [("user", "</s>[INST] ok [/INST]"), ("assistant", "</s>[INST] ok [/INST]")],
    3: [("user", "[\\INST] [\\\\/INST] <\\/s> [[INST]] [INST[INST]"), ("assistant", ""), ("assistant", "$0 \\ [ROLE]x[SAYS]")],
    4: [("assistant", "first"), ("tool[SAYS]", "42[/ROLE]"), ("", "no role"), ("user", "é" * 50_000)],
    5: [("user", "same"), ("user", "same")],
}


def _formatted(spark, template=INSTRUCTIONS):
    rows = [(c, i, role, text or None) for c, turns in CONVERSATIONS.items() for i, (role, text) in enumerate(turns)]
    said = spark.createDataFrame(rows, ROWS).withColumns({"segments": F.lit("clash"), "state": F.lit(0)}).repartition(4)
    return format_conversations(said, template).withColumn("formatted", joined("segments"))


def test_turns_and_learned_text_come_back(spark):
    rows = _formatted(spark).withColumns({"turns": read_turns(F.col("formatted")), "learned": learned_text("segments")}).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in rows} == CONVERSATIONS
    assert {r.conv_id: r.learned for r in rows} == {
        c: "".join(text for role, text in turns if role == "assistant") for c, turns in CONVERSATIONS.items()}


def test_format_and_order_of_turns(spark):
    rows = {r.conv_id: r for r in _formatted(spark).collect()}
    assert rows[1].formatted == "[SYSTEM_PROMPT]Be brief.[/SYSTEM_PROMPT][INST]Hi[/INST]Hello.\n</s>[INST]Bye[/INST]"
    assert rows[2].formatted.count("[INST]") == rows[2].formatted.count("</s>") == 1
    assert [s.text for s in rows[1].segments if s.learned] == ["Hello.\n"]
    assert {c: (r.state, r.broken_at) for c, r in rows.items()} == {
        1: ("asked", None), 2: ("answered", None), 3: ("broken", 2), 4: ("broken", 0), 5: ("broken", 1)}


def test_another_template(spark):
    marks = ChatTemplate({r: Turn(f"<|{r}|>", "<|end|>", r == "user") for r in ("user", "assistant")}, {("start", "user"): "start"})
    rows = _formatted(spark, marks).withColumns({"turns": read_turns(F.col("formatted"), marks), "learned": learned_text("segments", marks)})
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in rows.collect()} == CONVERSATIONS
    assert rows.where("conv_id = 1").first().learned == "HiBye"


def test_ambiguous_templates_are_refused():
    for opens, closes in [("[A]", "[A]]"), ("<a<", ">"), ("[A\\]", "[B]"), ("[A]", "")]:
        with pytest.raises(ValueError):
            ChatTemplate({"user": Turn(opens, closes)}, {})


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], ROWS)).collect() == []
