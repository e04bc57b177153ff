from collections import Counter, defaultdict
from zlib import crc32

from tally.llm import sharding


def fullness(rows, sizes, shards):
    """For each size, and for rows, the fullest and the emptiest shard against the mean."""
    out = {}
    for name in (*sizes, None):
        sums = Counter({i: 0 for i in range(shards)})
        for r in rows:
            sums[r.shard] += (r[name] or 0) if name else 1
        mean = sum(sums.values()) / shards
        out[name] = (min(sums.values()) / mean, max(sums.values()) / mean)
    return out


def check_slots(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_documents(spark, data_root):
    base = f"{data_root}/sf0.1"
    rows = sharding.document_shards_at(spark, base).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {i: (len(t) + 1, crc32(t)) for i, t in texts.items()}
    check_slots(rows)
    full = fullness(rows, ["size"], 16)
    assert full["size"][0] > 0.98 and full["size"][1] < 1.02
    assert full[None][0] > 0.95 and full[None][1] < 1.05
    shards = defaultdict(set)
    for r in rows:
        shards[texts[r.doc_id]].add(r.shard)
    assert all(len(s) == 1 for s in shards.values())


def test_a_large_group_is_split_and_stretches_join(spark, monkeypatch):
    monkeypatch.setattr(sharding, "NUMBERED", 100)
    rows = [(i, "copy", 5, 1, "a") for i in range(3000)]
    rows += [(i, f"text {i // 2}", 1 + i % 90, i % 7, "b") for i in range(3000, 9000)]
    # `slot` and `row` are columns of the caller's; the first is replaced.
    table = spark.createDataFrame(rows, "id long, text string, bytes long, words long, slot string")
    table = table.withColumnRenamed("text", "row")
    got = sharding.packed(table, "row", ["bytes", "words"], 8).collect()
    assert sorted((r.id, r.row) for r in got) == [(r[0], r[1]) for r in rows]
    check_slots(got)
    assert all(low > 0.97 and high < 1.03 for low, high in fullness(got, ["bytes", "words"], 8).values())
    shards = defaultdict(set)
    for r in got:
        shards[r.row].add(r.shard)
    assert len(shards.pop("copy")) > 2 and all(len(s) == 1 for s in shards.values())
    again = sharding.packed(table.repartition(7), "row", ["bytes", "words"], 8).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_odd_rows(spark):
    rows = [(1, None, None), (1, None, None), (2, "a", -5), (None, "", 3), (4, "long " * 100_000, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, size long")
    got = sharding.packed(table, "text", ["size"], 3).collect()
    assert sorted(map(str, (r[:3] for r in got))) == sorted(map(str, rows))
    check_slots(got)
    sizes = sharding.measured(table).collect()
    assert [(r["size"], r.words) for r in sizes] == [(1, 0), (1, 0), (2, 1), (1, 0), (500_001, 100_000)]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.packed(sharding.measured(none), "text_hash", ["size", "words"]).collect() == []
