"""Benchmark passages against a search for every window in every text."""

import random

from dockyard.llm.decontamination import drop_contaminated, find_passages, normal_words, without_passages


def _model(text, items, window, coverage):
    words = normal_words(text)
    hit, found = set(), set()
    for item, passage in items:
        own = normal_words(passage)
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found), len(hit) > 0 and coverage * len(hit) >= len(words)


def test_matches_every_window(spark):
    rng = random.Random(4)

    def text(n):
        return "".join(rng.choice(["a", "B", "c", "é9"]) + rng.choice([" ", ", ", "\n"]) for _ in range(n))

    items = [(i, text(rng.randint(0, 9))) for i in range(25)] + [(90, None), (91, "..."), (92, text(6)), (92, text(7))]
    docs = [(i, text(rng.randint(0, 60))) for i in range(150)] + [(-1, None), (-2, ""), (-3, "c " * 3000)]
    for limit in (10**6, 30):  # one automaton, and several passes
        found = find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                              spark.createDataFrame(items, "item_id long, text string"),
                              window=5, min_coverage=4, words_per_automaton=limit).collect()
        assert len(found) == len(docs)
        for r in found:
            got = (r.passages.n_words, r.passages.n_hit, r.passages.item_ids, r.passages.contaminated)
            assert got == _model(r.text, items, 5, 4), r.text


def test_dropping_and_cutting(spark):
    item = "one two three four five six"
    docs = spark.createDataFrame(
        [(1, "Intro: One, two three (four) five six! End"), (2, "clean text"), (3, None), (4, item + " x" * 500)],
        "doc_id long, text string, _passages string".replace(", _passages string", ""))
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert sorted(r.doc_id for r in drop_contaminated(docs, items, window=6).collect()) == [2, 3, 4]
    found = find_passages(docs, items, window=6)
    cut = {r.doc_id: r[1] for r in found.select("doc_id", without_passages("text", found["passages"]["spans"])).collect()}
    assert cut[1] == "Intro: ! End" and cut[2] == "clean text" and cut[3] is None
    assert drop_contaminated(docs.limit(0), items).count() == 0
    assert drop_contaminated(docs, items.limit(0)).count() == 4
