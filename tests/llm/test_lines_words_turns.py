"""Line dedup, spelling variants and conversation repair against brute-force versions on small invented rows."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from faresight.llm import conversation_repair as repair
from faresight.llm import line_dedup, spelling_variants

BLANKS = " \t\n\x0b\f\r"


def lower_ascii(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


# ------------------------------------------------------------ lines


def without_repeats(rows, min_chars, min_documents):
    key, holders = lambda line: lower_ascii(line.strip(BLANKS)), defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    last = lambda ids: max((i for i in ids if i is not None), default=None)
    stays = lambda line, doc_id: len(key(line)) < min_chars or len(holders[key(line)]) < min_documents or last(holders[key(line)]) == doc_id
    return ["\n".join(x for x in (text or "").split("\n") if stays(x, doc_id)) for doc_id, text in rows]


def test_repeated_lines_stay_in_the_last_document_only(spark):
    """A line in most documents, mixed cases and blanks, texts of over 64 lines, missing and repeated ids."""
    rng = random.Random(5)
    lines = [f"Invented footer number {i} é É" for i in range(30)] + ["short", "", "   "]
    rows = [(i, "\n".join(rng.choice([str.upper, str, lambda x: f"\t{x} "])(rng.choice(lines)) for _ in range(rng.choice([1, 4, 150]))))
            for i in range(60)]
    rows = [(i, t + "\nThe line that everybody has" * (i % 3 > 0)) for i, t in rows]
    rows += [(None, lines[0]), (None, lines[1] + "\nalone"), (7, "another text\n" + lines[2]), rows[3], (70, None), (71, ""), (72, "\n\n")]
    documents = spark.createDataFrame([(i, t, f"{i}", 0) for i, t in rows], "doc_id long, text string, keep string, of_id int")
    found = line_dedup.drop_repeated_lines(documents, min_chars=10, min_documents=3)
    assert found.columns == documents.columns
    expected = Counter((i, t) for (i, _), t in zip(rows, without_repeats(rows, 10, 3)))
    assert Counter((r["doc_id"], r["text"] or "") for r in found.collect()) == expected
    assert line_dedup.keep_bitmaps(documents.limit(0)).count() == 0


def test_bitmaps_hold_only_runs_that_lose_lines(spark):
    shared = "a line that three documents share"
    rows = [(i, "\n".join([str(n) for n in range(100)] + [shared])) for i in range(3)]
    found = {r["doc_id"]: r["keep"] for r in line_dedup.keep_bitmaps(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {0: {1: ~(1 << 36)}, 1: {1: ~(1 << 36)}}


# ------------------------------------------------------------ words


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("parts", [5000, 10**9])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, parts):
    """Words over few letters, so that nearly all grams are frequent, and edits at every place."""
    build = spelling_variants.gram_dictionary
    monkeypatch.setattr(spelling_variants, "gram_dictionary", lambda words: build(words, parts=parts))
    rng = random.Random(parts)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 9))) for _ in range(300)} | {"aaaaa", "aaaaaa", "aaaaaaa"}
    counts = {w: rng.choice([1, 3, 4, 9, 20, 50]) for w in sorted(words)}
    texts = [" ".join([w] * n).replace("a", "A", 1) for w, n in counts.items()] + [None, "", "abab 123", "_", "É" * 5]
    documents = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = {r["word"]: r for r in spelling_variants.spelling_variants(documents).collect()}
    kept = {w: n for w, n in counts.items() if n >= 3}
    assert found.keys() == kept.keys()
    forms = {}
    for word, n in kept.items():
        near = [w for w in kept if one_apart(w, word)]
        best = min(near, key=lambda w: (-kept[w], w), default=None)
        forms[word] = best if best and kept[best] >= 2 * n else None
        assert (found[word]["n"], found[word]["n_near"], found[word]["form"]) == (n, len(near), forms[word])
        assert found[word]["form_n"] == kept.get(forms[word])
    for word in kept:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word]["root"] == root


def test_texts_without_words_have_no_variants(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([(None,), ("1 2",)], "text string")).count() == 0


# ------------------------------------------------------------ turns


def every_repair(codes):
    """Cheapest cost and first audit by trying all edits, with at most two insertions in a row."""
    reached = {("", "", 0): 0}  # (audit, roles so far, insertions in a row) -> cost
    for code in [*codes, None]:
        for _ in range(2):
            for (audit, roles, run), cost in list(reached.items()):
                if run < 2:
                    role = "a" if roles.endswith("u") else "u"
                    reached.setdefault((audit + "I", (roles + role)[-2:], run + 1), cost + 2)
        if code is None:
            break
        ahead = {}
        for (audit, roles, _), cost in reached.items():
            role, fault = code[:-1], code[-1]
            ahead[audit + "D", roles, 0] = cost + 3
            if fault in "bd":
                continue
            due = "a" if roles.endswith("u") else "u"
            if role == due or (role == "s" and not roles):
                ahead[audit + "K", (roles + role)[-2:], 0] = cost + (fault == "t")
            ahead[audit + "R", (roles + due)[-2:], 0] = cost + 2 + (fault == "t")
        least = min(ahead.values())
        reached = {k: c for k, c in ahead.items() if c <= least + 8}
    return min((cost, audit) for (audit, roles, _), cost in reached.items() if not roles or roles.endswith("a"))


def test_repairs_are_the_cheapest_and_first():
    rng = random.Random(1)
    for _ in range(150):
        codes = [rng.choice("uuaas ").strip() + rng.choice("......tbd") for _ in range(rng.randint(0, 5))]
        assert repair.cheapest_repair(codes) == every_repair(codes), codes


def test_long_conversations_are_repaired_as_if_in_one_piece(monkeypatch):
    rng = random.Random(2)
    for _ in range(30):
        codes = [("ua"[i % 2] if rng.random() < 0.8 else rng.choice("usa")) + rng.choice("........tbd") for i in range(20)]
        found = []
        for size in (3, 16, 20):
            monkeypatch.setattr(repair, "STRETCH", size)
            found.append(repair.cheapest_repair(codes))
        assert found[0] == found[1] == found[2]


def test_repaired_turns(spark):
    """Made-up chats: a missing and a repeated turn, missing values, a chat without turns."""
    turns = [
        (1, 0, "user", "Hello."), (1, 3, "user", "Are you there?"), (1, 4, "assistant", "Yes"), (1, 4, "assistant", "Yes"),
        (2, None, None, "Hi!"), (2, None, "assistant", "Hi."), (2, 5, "user", None),
    ]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, audit string")
    ids = spark.createDataFrame([(1,), (2,), (2,), (3,)], "conv_id long")
    found = {r["conv_id"]: r for r in repair.repair_report(frame, ids).collect()}
    facts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert [found[1][c] for c in facts] == [2, 0, 1, 1, 2, 6, "KIKKD"]
    assert [found[2][c] for c in facts] == [0, 1, 0, 0, 1, 5, "RKD"]
    assert [found[3][c] for c in facts] == [0, 0, 0, 0, 0, 0, ""]
    coded = repair.coded_turns(frame)
    kept = repair.repaired_turns(coded, repair.audit_conversations(coded, ids)).where(F.col("conv_id") == 1).orderBy("place").collect()
    assert [(r["role"], r["text"], r["edit"]) for r in kept] == [
        ("user", "Hello.", "K"), ("assistant", "", "I"), ("user", "Are you there?", "K"), ("assistant", "Yes", "K")]
