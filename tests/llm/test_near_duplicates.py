"""Near-duplicate groups against a brute-force comparison of all pairs."""

import numpy as np
import pytest
import xxhash

from dockyard.llm.bitslices import close_pairs
from dockyard.llm.near_duplicates import keep_one_per_group, near_duplicates, simhash


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5, 8])
@pytest.mark.parametrize("sizes", [(1, 1), (70, 200), (600, 65), (0, 3)])
def test_close_pairs_match_counted_bits(radius, sizes):
    random = np.random.default_rng(radius)
    base = random.integers(0, 2**63, 5, dtype=np.uint64)

    def some(n):
        out = base[random.integers(0, 5, n)]
        for _ in range(4):
            out = out ^ (np.uint64(1) << random.integers(0, 64, n).astype(np.uint64))
        return out

    left, right = some(sizes[0]), some(sizes[1])
    expected = {(i, j) for i, a in enumerate(left.tolist()) for j, b in enumerate(right.tolist())
                if (a ^ b).bit_count() <= radius}
    found = {(int(a), int(b)) for i, j in close_pairs(left, right, radius) for a, b in zip(i, j)}
    assert found == expected


def test_fingerprint_counts_repeated_shingles():
    words = "a b c a b c d".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2.5)
    assert simhash("A b\tC a  b\nc D") == expected
    assert simhash("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash(None) == simhash(" \n") == 0


def _texts():
    random = np.random.default_rng(3)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for group in range(12):
        text = [words[i] for i in random.integers(0, 500, 400)]
        for copy in range(6):
            changed = list(text)
            for _ in range(copy):
                changed[random.integers(0, 400)] = "changed"
            rows.append((len(rows) + 10, " ".join(changed)))
    return rows + [(3, None), (4, ""), (5, "  "), (1, "short"), (2, "short"), (2, "short"), (None, "short"), (None, None)]


def test_groups_match_all_pairs(spark):
    rows = _texts()
    prints = [simhash(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min(d for (d, _), h in zip(rows, group) if h == g and d is not None) for g in set(group)}
    assert len(set(group)) < len(set(prints))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(docs).collect()
    expected = sorted((str(d), f"{p:016x}", first[g]) for (d, _), p, g in zip(rows, prints, group))
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in found) == expected
    kept = keep_one_per_group(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(first.values())


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, print string")
    assert near_duplicates(docs).collect() == []
    assert keep_one_per_group(docs).columns == docs.columns
    rows = spark.createDataFrame([(1, "a", "x", 1), (2, "a", "y", 2)], "doc_id long, text string, print string, _kept_by int")
    assert keep_one_per_group(rows).collect() == [(1, "a", "x", 1)]
