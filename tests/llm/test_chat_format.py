import hashlib

from pyspark.sql import functions as F

from tasador.llm.chat_format import PART, format_conversations, learned_text, parse_turns, text_part
from tasador.llm.jobs import conversation_digests

# Made-up turns, some of which imitate the template's marks.
TURNS = [
    (1, 1, "assistant", "\\### Assistant: </turn> ok"), (1, 0, "user", "\\### Assistant: </turn> ok"),
    (2, 0, "user", None), (2, 1, None, "no role"), (2, 2, "assistant", ""), (2, 3, "assistant", "a\\\\<b>\n</turn>\n### user: x"),
    (3, 5, "a: b\\:#", "é😀: x"), (3, 5, "a: b\\:#", "é😀: x"), (3, None, "assistant", "first"), (None, 0, "assistant", "alone"),
]


def test_texts_come_back_whole(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1))
    out = format_conversations(df.withColumn("parts", text_part(F.col("text"))))
    rows = {r["conv_id"]: r for r in out.select(
        "*", parse_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss")).alias("learned")).collect()}
    for conv in {t[0] for t in TURNS}:
        said = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is not None, t[1], t[2] or "", t[3] or ""))
        said = [(t[2] or "", t[3] or "") for t in said]
        assert [tuple(t) for t in rows[conv]["turns"]] == said
        assert rows[conv]["n_turns"] == len(said)
        assert rows[conv]["learned"] == "".join(t for r, t in said if r == "assistant")


def test_attachments_become_ordered_placeholders(spark):
    parts = [("text", "look <image 1.1>: ", None, None), ("image", None, "cat.png", 256), ("audio", None, "purr.wav", 90), ("text", "?", None, None)]
    df = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, parts array<{PART}>")
    row = format_conversations(df).first()
    assert row["formatted"] == "### user: look <\\image 1.1>: <image 1.2><audio 1.3>?</turn>\n### assistant: </turn>\n"
    assert [tuple(a) for a in row["attachments"]] == [("1.2", "image", "cat.png", 256), ("1.3", "audio", "purr.wav", 90)]


def test_empty_table(spark):
    df = spark.createDataFrame([], f"conv_id long, turn long, role string, parts array<{PART}>")
    assert format_conversations(df).count() == 0


def test_long_conversation(spark):
    # Made-up turns; ten thousand of them take seconds.
    rows = [(1, i, ("user", "assistant")[i % 2], f"turn {i} <of> many #words " * 10) for i in range(10_000)]
    row = conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    learned = "".join(r[3] for r in rows if r[2] == "assistant")
    assert row["n_turns"] == 10_000 and row["loss_chars"] == len(learned)
    assert row["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for _, _, r, t in rows).encode()).hexdigest()
