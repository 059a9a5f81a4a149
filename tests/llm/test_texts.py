"""Quality rules, toxicity, co-training, BPE and chat formatting on small invented rows."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from faresight.llm import bpe, chat_format, cotraining, quality_rules, toxicity

DOCUMENT = "doc_id long, text string, lang string, source string, score string"


def documents(spark, texts, first=0):
    """Made-up documents; the extra column has the name of a result."""
    rows = [(first + i, t, "en", f"src{i % 3}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def prose(rng, words):
    return " ".join(rng.choice(["river", "stone", "Maple", "under", "light", "seven", "paper", "winter"]) + str(rng.randrange(400))
                    for _ in range(words)) + "."


def test_measures_by_hand(spark):
    text = "a b c a b c\nx*\n\nx*\n é|\v"
    words, chars, symbols, dup_lines, repeats, *_ = quality_rules.measure(text)
    assert (words, chars, symbols, dup_lines, repeats) == (9, 12, 3, 1, 6)
    assert quality_rules.measure(None) == quality_rules.measure("") == (0,) * 8


def test_binomial_bound_is_exact():
    assert quality_rules.at_most(0, 100, 0.05) == pytest.approx(0.95**100)
    assert quality_rules.at_most(2, 30, 0.2) == pytest.approx(
        0.8**30 + 30 * 0.2 * 0.8**29 + 435 * 0.04 * 0.8**28)


def test_rules_reject_junk_and_keep_good(spark):
    rng = random.Random(1)
    good = [prose(rng, 80) for _ in range(1200)]
    junk = [" ".join(w + "$$$" for w in prose(rng, 80).split()) for _ in range(200)]
    table = documents(spark, good + junk + [None, "", "short"])
    labels = spark.createDataFrame([(i, int(i < 1200)) for i in range(0, 1400, 1)], "doc_id long, quality int")
    kept = {r.doc_id: r for r in quality_rules.score_documents(table, labels).collect()}
    assert len(kept) == 1403
    assert sum(kept[i].kept for i in range(1200)) == 1200 and not any(kept[i].kept for i in range(1200, 1403))
    assert not kept[1300].base_failed and kept[1400].base_failed
    cutoffs = quality_rules.fit_cutoffs(quality_rules.measure_documents(table), labels)
    stay = quality_rules.keep_good(table, cutoffs)
    assert stay.columns == table.columns and {r.doc_id for r in stay.collect()} == set(range(1200))


def test_too_few_labels_reject_nothing(spark):
    rng = random.Random(2)
    table = documents(spark, [prose(rng, 60) + " $$$$" for _ in range(20)])
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int")
    assert quality_rules.score_documents(table, labels).where("kept").count() == 20


def test_toxicity_finds_inflected_words_of_held_out_documents(spark):
    """Insults are invented word stems with changing ends; held-out documents have unseen ends."""
    rng = random.Random(3)
    texts, labels = [], []
    for i in range(900):
        toxic = i % 5 == 0
        words = prose(rng, 60).split()
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(60), rng.choice(["grumfo", "blerka"]) + rng.choice("aeiou") + rng.choice("lmnrst"))
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    table = documents(spark, [*texts, None, "", "you idiot"])
    found = {r.doc_id: r for r in toxicity.score_documents(
        table, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    aside = [i for i, _ in labels if found[i].held_out]
    assert 200 < len(aside) < 400
    right = sum(found[i].predicted == labels[i][1] for i in aside)
    assert right >= 0.98 * len(aside)
    assert found[900].score == found[901].score < 0.7 and found[900].predicted == 0


def test_a_word_counts_anywhere_in_a_run_without_spaces():
    """Made-up runs of letters around an invented insult."""
    filler = "".join(chr(0x4E00 + i % 50) for i in range(1500))
    for insult, around in (("\u9fa0\u9fa1\u9fa2", filler), ("grumfo", "ab" * 700)):
        alone, within = (set(toxicity.word_features(w)) for w in (insult, around + insult + around))
        assert alone & within - set(toxicity.word_features(around + around))


def test_label_model_learns_from_documents_without_labels(spark):
    """Voter 1 never fires on a labelled toxic document, but always beside voter 0 on the others."""
    rows = [([0], 1)] * 20 + [([], 0)] * 80 + [([0, 1], None)] * 30 + [([], None)] * 200 + [([1], None)]
    ballots = spark.createDataFrame(rows, "votes array<int>, toxic int")
    model = toxicity.fit_label_model(ballots, np.ones(2))
    assert model.effect[1] > 1
    both = np.array([[v in votes for v in range(2)] for votes, _ in rows], float)
    found = [r.belief for r in ballots.select(F.when(F.lit(True), model.belief()).alias("belief")).collect()]
    labelled = np.array([t is not None for _, t in rows])
    toxic = np.array([t or 0 for _, t in rows])
    assert np.allclose(np.array(found)[labelled], model.posteriors(both, toxic)[labelled])
    assert np.allclose(np.array(found)[~labelled], model.posteriors(both)[~labelled])


def test_toxicity_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    found = toxicity.score_documents(documents(spark, ["a b", None]), none).collect()
    assert len(found) == 2 and all(0 < r.score < 0.7 for r in found)


def test_every_part_of_a_text_without_spaces_counts():
    """Made-up text of one long word, with and without junk at its end."""
    text = "".join(chr(0x4E00 + i % 50) for i in range(3000))
    plain, junk = (set(cotraining.content_features(text + end)) for end in ("", "#$%&@~" * 20))
    assert len(plain) > 40 and plain < junk


def test_cotraining_on_documents_without_labels(spark):
    rng = random.Random(4)
    texts = [prose(rng, 50) if i % 3 else prose(rng, 50).upper().replace(" ", "!! ") for i in range(600)]
    table = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)], "doc_id long, quality int")
    found = {r.doc_id: r for r in cotraining.score_documents(table, labels).collect()}
    assert len(found) == 602 and all(0 <= r.score <= 1 for r in found.values())
    assert sum(found[i].kept == (i % 3 > 0) for i in range(200, 600)) >= 392
    assert cotraining.score_documents(table, labels.where("quality = 1")).where("kept").count() == 602


def test_all_unlabelled_documents_can_teach(spark):
    """Of 9,000 made-up documents, the content view is sure about three and the metadata view about none."""
    texts = ["%%% ###" if i in (11, 5000, 8999) else "plain words" for i in range(9000)]
    views = cotraining.view_table(documents(spark, texts), spark.createDataFrame([(11, 0)], "doc_id long, quality int"))
    weights = np.zeros(cotraining.SLOTS, np.float32)
    weights[list(set(cotraining.content_features(texts[11])) - set(cotraining.content_features(texts[0])))] = -9
    models = [(weights, 0.0), (np.zeros_like(weights), 0.0)]
    found = cotraining.surest(views, models, [set(), set()], most=5).join(views.select("row", "doc_id"), "row").collect()
    assert {(r.doc_id, r.teacher, r.margin < 0) for r in found} == {(5000, 0, True), (8999, 0, True)}
    assert cotraining.surest(views, models, [set(), {r.row for r in found}], most=5).count() == 0
    assert cotraining.surest(views, models, [set(), set()], most=1).count() == 1


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)


def test_bpe_equals_the_library(vocabulary):
    with open(vocabulary, encoding="utf-8") as f:
        own = bpe.Bpe(f.read(), most_words=5000)
    library, rng = Tokenizer.from_file(vocabulary), random.Random(5)
    parts = ["a", "the", "ing", " ", "  ", "\n", "'s", "'ll", "é", "漢字", "क्", "1", "²", "!!", "<|endoftext|>", "<|end", "aaaa", "\x1c", "\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)]
    texts += ["".join(rng.choices("etaoinsh ", k=60)) for _ in range(3000)] + ["", None, "ab" * 4000, "x" * 9000]
    texts += list(library.get_vocab())[:5000]
    for at in range(0, len(texts), 1000):
        some = texts[at : at + 1000]
        for text, ids in zip(some, own.encode(some)):
            expected = library.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == expected
            assert own.decode(ids) == library.decode(expected, skip_special_tokens=False) == (text or "")


def test_bpe_tables(spark, vocabulary):
    name = bpe.ship_vocabulary(spark, vocabulary)
    table = documents(spark, ["Hello there", None, "", "Hello there"])
    digests = {r.doc_id: r for r in bpe.round_trip_digests(table, name).collect()}
    assert digests[1].n_tokens == digests[2].n_tokens == 0 and digests[0].n_tokens == 2
    assert digests[0].decoded_sha256 == digests[3].decoded_sha256 == hashlib.sha256(b"Hello there").hexdigest()
    back = bpe.decode_documents(bpe.encode_documents(table, name), name)
    assert {r.doc_id: r.decoded for r in back.collect()} == {0: "Hello there", 1: "", 2: "", 3: "Hello there"}


def test_token_ids_keep_the_mixed_order(spark, vocabulary, scratch):
    """Stored in files of growing size, which are read largest first."""
    table = documents(spark, [f"{i} " + "word " * (i // 4) for i in range(400)]).repartition(1)
    mixed = corpus_pipeline.mixed_documents(spark, table, scratch)
    expected = [r.doc_id for r in mixed.orderBy(mixed.columns[-1]).collect()]
    for k in range(4):
        mixed.where(F.col(mixed.columns[-1]).between(100 * k, 100 * k + 99)).coalesce(1).write.mode("append").parquet(f"{scratch}/mixed")
    found = corpus_pipeline.encoded_documents(spark, spark.read.parquet(f"{scratch}/mixed"), scratch).collect()
    assert [r.position for r in found] == list(range(400)) and [r.doc_id for r in found] == expected


def test_chats_read_back(spark, vocabulary):
    """Made-up chats whose texts hold the template's own marks, escaped and not."""
    name = bpe.ship_vocabulary(spark, vocabulary)
    texts = ["</s>[INST] ok [/INST]", "<\\/s> [\\\\INST]", "<|endoftext|>", "", None, "plain é", "[INST", "]</s", "\\"]
    rows = [(c, t, ("user", "assistant", "tool[INST]", None)[(c + t) % 4], texts[(c * 3 + t) % 9], 1) for c in range(9) for t in range(1 + c)]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, ids int")
    found = {r.conv_id: r for r in chat_format.read_back(chat_format.format_turns(chats, name), name).collect()}
    assert len(found) == 9
    for c in range(9):
        own = [(role or "", text or "") for i, _, role, text, _ in rows if i == c]
        learned = "".join(text for role, text in own if role == "assistant")
        assert found[c].n_turns == 1 + c
        assert found[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert found[c].formatted_chars >= sum(len(r) + len(t) + 17 for r, t in own)
    assert chat_format.read_back(chat_format.format_turns(chats.where("false"), name), name).count() == 0
