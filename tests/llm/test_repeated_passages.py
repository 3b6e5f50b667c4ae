"""Removed bytes against a count of every string of the window's length."""

import random
from collections import Counter

import pytest

from dockyard.llm import repeated_passages
from dockyard.llm.repeated_passages import WINDOW, cut_repeated_passages


@pytest.mark.parametrize("seed_bytes", [1 << 20, 3000, 0], ids=["by seed", "both ways", "string by string"])
def test_matches_counted_strings(spark, monkeypatch, seed_bytes):
    monkeypatch.setattr(repeated_passages, "MAX_SEED_BYTES", seed_bytes)
    rng = random.Random(6)

    def text(n):
        return "".join(rng.choice("abcdefgh é") for _ in range(n))

    shared = [text(n) for n in (380, 399, 400, 401, 700, 1500)]
    rows = [text(rng.randint(0, 900)) + rng.choice(shared)[rng.choice([0, 0, 7]):] + text(rng.randint(0, 500)) for _ in range(60)]
    rows += ["a" * 1500, "ab" * 300, "x" * WINDOW, None, "", "x" * (WINDOW - 1), rows[0], rows[0], text(3000)]
    changed = list(rows[5])
    changed[len(changed) // 2] = "#"
    rows += ["".join(changed), shared[-1] + "q" + shared[-1]]
    for _ in range(6):
        periodic = text(280) * 6
        rows += [periodic, periodic[:840] + "#" + periodic[841:]]
    data = [(t or "").encode() for t in rows]
    counts = Counter(d[i : i + WINDOW] for d in data for i in range(len(d) - WINDOW + 1))
    found = {r.doc_id: r.cut for r in cut_repeated_passages(spark.createDataFrame(list(enumerate(rows)), "doc_id int, text string")).collect()}
    assert len(found) == len(rows)
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for at in range(len(d) - WINDOW + 1):
            if counts[d[at : at + WINDOW]] > 1:
                gone[at : at + WINDOW] = b"\1" * WINDOW
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        got = found[i]
        assert (got.n_bytes, got.n_removed, got.n_spans) == (len(d), sum(gone), spans), i
        assert bytes(got.kept) == bytes(b for b, g in zip(d, gone) if not g)


def test_empty_table(spark):
    assert cut_repeated_passages(spark.createDataFrame([], "text string, _spans int")).collect() == []
