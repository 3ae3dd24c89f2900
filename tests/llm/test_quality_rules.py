import random
import re
from collections import Counter

from tasador.llm.jobs import quality_ledger, quality_rule_ablation
from tasador.llm.quality_rules import MEASURES, POLICIES, RULES, evaluate_rules, passes, rule_ablation


def measure(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = Counter(zip(w, w[1:], w[2:]))
    repeated = {i + k for i, g in enumerate(zip(w, w[1:], w[2:])) if grams[g] > 1 for k in range(3)}
    return [len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), text.count("!"), len(lines),
            len(lines) - len(set(lines)), len(repeated)]


def texts():
    random.seed(3)
    out = [None, "", " \n", "a", "a b", "a a a", "a a a a", "é x 😀 $$ <|>\x0b!", "x\n x\nx\n\n\t\nx", "a b c a b c"]
    for _ in range(200):
        words = random.choices(["a", "b", "cé", "d!", "#e", "Fgh"], k=random.randint(0, 120))
        out.append("".join(w + random.choice([" ", " ", "\n", "\r\n", "  "]) for w in words))
    return out + ["long " * 30000, " ".join(map(str, range(20000)))]


def test_measurements_equal_brute_force(spark):
    rows = list(enumerate(texts()))
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as w", "'x' as ledger", "2 as `row`")
    out = evaluate_rules(df)
    assert out.columns == ["doc_id", "text", "w", "row", "ledger"]
    got = {r["doc_id"]: [r["ledger"][m] for m in MEASURES] for r in out.collect()}
    assert got == {i: measure(t) for i, t in rows}


def test_policy_and_ablation_follow_the_bits(spark):
    df = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string")
    ledger = evaluate_rules(df)
    rows = ledger.select(passes("full").alias("kept"), "ledger").collect()
    names = list(RULES)
    for r in rows:
        assert r["kept"] == (r["ledger"]["failures"] == 0)
        assert bool(r["ledger"]["failures"] & 1) == (r["ledger"]["n_words"] < 50)
    for r in rule_ablation(ledger, "length-and-repetition").collect():
        bit = 1 << names.index(r["rule"])
        fails = [x["ledger"]["failures"] & 3 for x in rows]
        assert (r["n_failed"], r["n_failed_alone"]) == (sum(f & bit > 0 for f in fails), fails.count(bit))
    assert set(POLICIES["full"]) == set(RULES)


def test_empty_table(spark):
    assert evaluate_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_reports_of_a_folder(spark, tmp_path):
    rows = list(enumerate(texts()))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    ledger = {r["doc_id"]: r for r in quality_ledger(spark, str(tmp_path)).collect()}
    for i, text in rows:
        m, r = dict(zip(MEASURES, measure(text))), ledger[i]
        assert all(r[c] == m[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert r["base_failed"] == (m["n_words"] < 50 or 100 * m["n_repeat_words"] > 50 * m["n_words"])
        assert r["kept"] == (r["failures"] == 0) and not (r["kept"] and r["base_failed"])
    failures = [r["failures"] for r in ledger.values()]
    assert {tuple(r) for r in quality_rule_ablation(spark, str(tmp_path)).collect()} == {
        (rule, sum(f >> i & 1 for f in failures), failures.count(1 << i)) for i, rule in enumerate(RULES)}
