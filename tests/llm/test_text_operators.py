"""Tokens, personal data, chat examples, fingerprints, shards and learned scores on small invented rows."""

import collections
import math
import os
import random
import re

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from dockyard.llm import quality, toxicity
from dockyard.llm.chat_examples import chat_examples, read_back
from dockyard.llm.fingerprints import close_fingerprints, count_close, fingerprints, likeness, text_key
from dockyard.llm.personal_data import FEATURE_SIZES, KINDS, find_personal_data, redact, with_candidates
from dockyard.llm.piece_tokens import PieceTokenizer, default_model, encode_and_decode
from dockyard.llm.shards import shard_documents, text_place


def _mixed(parts, count, most, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, most))) for _ in range(count)]


def test_tokens_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    parts = list(" ▁abcdetheion.,!|;:\n\t_2²é漢🙂'<s>\x00") + ["  ", " the", "tion", "international", " " * 17]
    texts = _mixed(parts, 2000, 40) + ["", None, "a" * 5000, " " * 100]
    found = encode_and_decode(spark.createDataFrame([(t,) for t in texts], "text string"),
                              PieceTokenizer.from_file(default_model()), out_col="pieces").collect()
    for r in found:
        ids = library.encode(r.text or "")
        assert list(r.pieces.token_ids) == ids and r.pieces.text == library.decode(ids), repr(r.text)


# Made-up addresses and numbers.
PERSONAL = ["a", "b@c.d", "1", "23", "4539 1488 0343 6467", ".", " ", "-", "+", "@", "(", ")", "é🙂", "+49 (0) 30-1234567",
            "10.0.0.1", "x@y", "256.1.1.1", "0", "_", "4111111111111111", "\n"]


def _certain(text):
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    out = []
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
            valid = [True, kind == 1 and max(map(int, m[0].split("."))) <= 255,
                     14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0, 10 <= len(digits) <= 15][kind]
            if valid:
                out.append((m.start(), kind, m.end()))
    return [(KINDS[k], start, end) for start, k, end in sorted(out)]


def test_certain_personal_data(spark):
    texts = _mixed(PERSONAL, 800, 30) + [None, "", "1" * 5000, "a." * 3000 + "@b.c " + "1 " * 2000 + "+1" * 300]
    for r in find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect():
        found = [tuple(s) for s in r.personal_data.certain]
        assert found == _certain(r.text or ""), repr(r.text)
        assert set(found) <= {tuple(s) for s in r.personal_data.all}


def test_personal_data_that_strict_patterns_miss(spark):
    # Made-up addresses and numbers.
    rng = random.Random(4)
    usual = [f"{rng.choice(['so', 'call', 'the', 'or'])} {v} end {i}" for i in range(200) for v in (
        f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}", f"n{i}@mail.example.com", "4539 1488 0343 6467", "10.0.0.1",
        "4539148803436468", f"{rng.randint(10**7, 10**8)}")]
    planted = {
        "Des +1 (826) 555-4081 190.137.223.20 du": "Des [PHONE] [IP] du",
        "so +49 30 1234567 190.137.223.20 du": "so [PHONE] [IP] du",
        "so 2353820953013749 4539148803436467 or": "so 2353820953013749 [CARD] or",
        "so (826) 555-4081 or 826-555-4082 end": "so [PHONE] or [PHONE] end",
        "so jo.doe [at] example [dot] com end": "so [EMAIL] end",
        "so 10[.]0[.]0[.]7 end": "so [IP] end",
    }
    planted |= {t: t for t in ("on 2024-01-02 10:20:30 it", "for 1.234.567.890 in", "id 1234567890 end", "3 @ 5.99 each", "look [at] home. Then",
                               "at 10:20:30:12 cut", "no 4539148803436468 end")}
    found = redact(spark.createDataFrame([(t,) for t in [*usual, *planted]], "text string").withColumn("old", F.col("text"))).collect()
    assert {r.old: r.text for r in found if r.old in planted} == planted


def test_candidates_have_few_shapes(spark):
    docs = spark.createDataFrame([(t,) for t in _mixed([*PERSONAL, "call ", "[at]", ",", "7/"], 3000, 40)], "text string")
    found = with_candidates(docs, "text", "certain", "possible").select(F.explode("possible.features").alias("f")).distinct().collect()
    assert len(found) > 100 and math.prod(FEATURE_SIZES) < 1000
    assert all(0 <= value < size for r in found for value, size in zip(r.f, FEATURE_SIZES, strict=True))


def test_redaction_keeps_other_text(spark):
    docs = spark.createDataFrame([(1, "é mail a@b.de, or 10.0.0.1."), (2, None), (3, "nothing")], "doc_id int, text string")
    assert {r.doc_id: r.text for r in redact(docs).collect()} == {1: "é mail [EMAIL], or [IP].", 2: None, 3: "nothing"}
    assert redact(docs.limit(0)).collect() == []


def test_chat_examples_read_back(spark):
    # Made-up turns full of control strings.
    parts = ["<", "[", "\\", "|", "turn", "end", "|>", "s>", "/", "INST]", "<|end|>", "<|turn|>", "é🙂", "a", "\n", "$1"]
    rng = random.Random(3)
    rows = [(rng.choice([None, *range(60)]), rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "<|text|>x", None]), t)
            for t in [*_mixed(parts, 700, 12), None, ""]]
    talks = collections.defaultdict(list)
    for conv, turn, role, text in rows:
        talks[conv].append((turn is not None, turn, role or "", text or ""))
    found = read_back(chat_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()
    assert len(found) == len(talks)
    for r in found:
        turns = [t[2:] for t in sorted(talks[r.conv_id], key=lambda t: (t[0], t[1] or 0, *t[2:]))]
        assert [tuple(t) for t in r.turns] == turns
        assert r.trained == "".join(text for role, text in turns if role == "assistant")


def test_examples_have_only_their_reply_trainable(spark):
    talk = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 2, "user", "ok"), (1, 3, "assistant", "bye"), (1, 4, "user", "?")]
    rows = chat_examples(spark.createDataFrame(talk, "conv_id int, turn int, role string, text string")).orderBy("example").collect()
    assert [r.text[r.loss_start : r.loss_start + r.loss_length] for r in rows] == ["yes", "bye", ""]
    assert rows[1].text.startswith(rows[0].text) and [r.last for r in rows] == [False, False, True]


def test_fingerprints(spark):
    words = _mixed(["ab", "cde", "fghij", "k", " "], 600, 12, seed=5)
    long = " ".join(words)
    docs = spark.createDataFrame([(1, long), (2, long), (3, long + " end"), (4, " ".join(words[::-1][:50])), (5, None), (6, "")],
                                 "doc_id int, text string")
    prints = {r.doc_id: r["print"] for r in docs.withColumn("text_key", text_key("text")).join(fingerprints(docs), "text_key").collect()}
    assert prints[1] == prints[2] and prints[5] == prints[6] == 0 and len(prints) == 6
    near = spark.createDataFrame([(prints[1], prints[3], prints[4])], "a long, b long, c long").select(
        likeness("a", "b").alias("b"), likeness("a", "c").alias("c"), likeness("a", "a").alias("a")).first()
    assert near.a == 1 and near.b > 0.9 and near.b > near.c


@pytest.mark.parametrize("tables", [None, 6])
def test_close_fingerprints_match_all_pairs(spark, tables):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(8)]
    values = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 4))) for b in base for _ in range(12)}
    signed = [v - (1 << 64 if v >> 63 else 0) for v in values]
    table = spark.createDataFrame([(v,) for v in signed] + [(None,), (signed[0],)], "print long")
    found = close_fingerprints(table.limit(20), table, 3, tables).collect()
    mask = (1 << 64) - 1
    queries = {r["print"] for r in table.limit(20).collect()}
    expected = {(a, b, ((a ^ b) & mask).bit_count(), 1 + (b == signed[0]))
                for a in queries for b in signed if ((a ^ b) & mask).bit_count() <= 3}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    counts = {q: sum(n for a, _, _, n in expected if a == q) for q in queries}
    assert {r["print"]: r.n_close for r in count_close(table.limit(20), table, 3, tables).collect()} == counts
    nothing = table.limit(0)
    assert count_close(nothing, table).collect() == count_close(table, nothing).collect() == []


def _voted(text):
    """The fingerprint of a text from its words' votes, one word at a time."""
    votes = [0] * 64
    for word in re.split(r"\s+", (text or "").lower()):
        weight, value = min(len(word), 32) ** 2, xxhash.xxh64_intdigest(word.encode(), 42)
        votes = [v + (weight if value >> k & 1 else -weight) for k, v in enumerate(votes)]
    value = sum(1 << k for k, v in enumerate(votes) if v > 0)
    return value - (1 << 64 if value >> 63 else 0)


def test_fingerprints_match_single_votes(spark):
    texts = ["One two  two\nthree", "", None, " ", "w" * 50 + " a a", "\u00c4rger \u6587 \u00e4rger", *[
        " ".join(_mixed(["ab", "cde", "fghij"], 40, 5, seed=k)) for k in range(5)]]
    docs = spark.createDataFrame([(t,) for t in texts * 2], "text string")
    found = docs.select("text", text_key("text").alias("text_key")).distinct().join(fingerprints(docs), "text_key").collect()
    assert {r.text: r["print"] for r in found} == {t: _voted(t) for t in texts}


@pytest.mark.parametrize("shards", [1, 3, 5])
def test_shards_are_near_equal_and_slots_gapless(spark, shards):
    rng = random.Random(1)
    rows = [(i, rng.choice(["en", "de", None]), rng.randint(1, 50)) for i in range(400)] + [(7, "en", 9)] * 30
    docs = spark.createDataFrame(rows, "doc_id int, lang string, size int")
    found = shard_documents(docs, F.col("size"), {"lang": text_place("lang"), "size": F.col("size")}, shards).collect()
    assert collections.Counter((r.doc_id, r.lang, r.size) for r in found) == collections.Counter(rows)
    by = collections.defaultdict(list)
    for r in found:
        by[r.shard].append(r)
    assert sorted(by) == list(range(shards))
    for own in by.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(r[2] for r in rows) / shards) < 600


def test_learned_scores_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    toxic = toxicity.toxicity_report(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in toxic) > 0.98 * len(toxic)
    good = quality.text_quality_report(spark, folder).join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in good) > 0.97 * len(good)
