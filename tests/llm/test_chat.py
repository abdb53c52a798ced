"""Chat formatting: everything reads back as it was.  All turns are made up for the test."""

import hashlib

from pyspark.sql import functions as F

from tickloom.llm import chat

TURNS = f"conv_id long, turn int, role string, parts array<{chat.PART}>"
TEXTS = ["plain", "", None, r"a\b\\", "<|end|>", r"<\|end|>", "<<||>", "line\nbreak <|turn|>user<|says|>", "🙂é\\", "<"]


def text(value):
    return ("text", value, None, None, None, None, None)


def test_texts_read_back_exactly(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", [text(value)]) for i, value in enumerate(TEXTS)]
    rows += [(2, 0, None, None), (2, 1, "<|end|>", [text("x"), text("y")]), (None, 1, "user", [text("z")])]
    formatted = chat.format_conversations(spark.createDataFrame(rows, TURNS))
    read = {r["conv_id"]: r for r in formatted.select("conv_id", chat.read_turns().alias("turns"),
                                                      chat.loss_text().alias("loss")).collect()}
    assert [tuple(t) for t in read[1]["turns"]] == [
        ("assistant" if i % 2 else "user", value or "") for i, value in enumerate(TEXTS)]
    learned = "".join(value or "" for value in TEXTS[1::2])
    assert read[1]["loss"] == learned
    assert [tuple(t) for t in read[2]["turns"]] == [("", ""), ("<|end|>", "xy")]
    described = {r["conv_id"]: r for r in chat.describe_conversations(formatted).collect()}
    assert described[1]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert described[1]["n_turns"] == len(TEXTS) and described[None]["n_turns"] == 1


def test_parts_become_placeholders_in_order(spark):
    parts = [text("see"), ("image", None, "a.png", 56, 29, None, None), ("audio", None, "b.wav", None, None, 1.5, None),
             text("and"), ("document", None, "c.pdf", None, None, None, 3), ("image", None, "d.png", None, None, None, None)]
    row = chat.format_conversations(spark.createDataFrame([(1, 0, "user", parts)], TURNS)).first()
    assert row["formatted"] == ("<|turn|>user<|says|>see<|image|><|audio|>and<|document|><|image|><|end|>")
    assert [tuple(a) for a in row["attachments"]] == [
        ("image", "a.png", 4), ("audio", "b.wav", 38), ("document", "c.pdf", 3072), ("image", "d.png", 0)]
    assert row["attachment_tokens"] == 3114 and row["loss_spans"] == []


def test_ties_repeated_rows_and_no_rows(spark):
    rows = [(1, 0, "user", [text("b")]), (1, 0, "user", [text("a")]), (1, 0, "user", [text("a")])]
    turns = spark.createDataFrame(rows, TURNS).withColumn("formatted", F.lit("clash"))
    read = chat.format_conversations(turns).select(chat.read_turns().alias("turns")).first()["turns"]
    assert [t["text"] for t in read] == ["a", "a", "b"]
    assert chat.format_conversations(turns.limit(0)).count() == 0
