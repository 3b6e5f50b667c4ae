"""Column names that clash with the operators' own, words without end, copies and NULLs."""

from pyspark.sql import functions as F

from dockyard.llm import quality
from dockyard.llm.decontamination import drop_contaminated
from dockyard.llm.near_duplicates import keep_one_per_group
from dockyard.llm.shards import shard_documents


def test_columns_of_the_caller_survive_in_any_case(spark):
    docs = spark.createDataFrame([(1, "a b c", 7, 8)], "doc_id long, text string, _Passages int, _KEPT_BY int")
    items = spark.createDataFrame([("x", "d e")], "item_id string, text string")
    assert drop_contaminated(docs, items).collect() == docs.collect()
    assert keep_one_per_group(docs).collect() == docs.collect()


def test_shard_and_slot_are_replaced(spark):
    docs = spark.createDataFrame([(i, "old", i) for i in range(40)], "doc_id long, Shard string, slot long")
    out = shard_documents(docs, F.lit(1), {"id": F.col("doc_id")}, 4)
    assert out.columns == ["doc_id", "shard", "slot"]
    assert sorted((r.shard, r.slot) for r in out.collect()) == [(s, k) for s in range(4) for k in range(10)]


def test_all_of_a_text_without_spaces_counts():
    start = "漢字" * 40
    assert quality.describe(start + "A1" * 40)[1:] != quality.describe(start + "漢字" * 40)[1:]
    votes, _, _ = quality.describe("x" * 64 * 60)
    assert votes[0] == 0 and -1 not in votes


def test_copies_and_nulls_do_not_crowd_the_training_sample(spark, monkeypatch):
    texts = [None] * 400 + [""] * 50 + ["the same text of a few words here"] * 500 + [
        f"a part was moved to bin {i} and the count is right" for i in range(300)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    seen = []
    permutation = quality.np.random.Generator.permutation

    class Watched:
        def __init__(self, seed):
            self.inner = quality.np.random.Generator(quality.np.random.PCG64(seed))

        def permutation(self, n):
            seen.append(n)
            return permutation(self.inner, n)

    monkeypatch.setattr(quality.np.random, "default_rng", Watched)
    first = quality.train(docs, sample=100)
    assert 0 < max(seen) <= 100
    assert first.weights.tolist() == quality.train(docs.repartition(3), sample=100).weights.tolist()
    assert quality.train(docs.limit(0)).bias == 0
