import re

import corpus_pipeline


def test_every_stage_takes_effect(spark, data_root, scratch_dir):
    base = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        path = f"{scratch_dir}/{name}"
        stage(spark, docs, base).write.parquet(path)
        after = spark.read.parquet(path)
        assert name == "byte_pairs" or after.columns == docs.columns
        docs, left[name] = after, after.collect()
    assert not [r for r in left["quality"] if labels.get(r.doc_id) == 0 and r.text.count("!!") > 50]
    texts = [r.text for r in left["near_copies"] if r.text]
    assert len(texts) == len(set(texts)) < len(left["quality"])
    before = {r.doc_id: r.text for r in left["near_copies"]}
    assert any(len(r.text) < len(before[r.doc_id]) for r in left["repeated_passages"] if r.text)
    words = {n: [(r.source, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in left[n]] for n in ("repeated_passages", "source_mixing")}
    sizes = [sum(size for _, size in found) for found in words.values()]
    # Whole documents miss a source's target by half of one at most.
    longest = {source: size for source, size in sorted(words["repeated_passages"], key=lambda w: w[1])}
    assert abs(sizes[0] - sizes[1]) <= sum(longest.values()) / 2 + len(longest)
    assert {r.text for r in left["source_mixing"]} <= {r.text for r in left["repeated_passages"]}
    assert sorted(r.text or "" for r in left["byte_pairs"]) == sorted(r.text or "" for r in left["source_mixing"])


def test_passages_of_over_50_words_go(spark):
    # Made up for the test: 51 words that two texts share, under 400 bytes long.
    passage = " ".join(f"w{i}" for i in range(51))
    rows = [(1, f"one {passage} two"), (2, f"three {passage} four"), (3, "w1 w2 w3")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
    assert {r.doc_id: r.text.split() for r in left} == {1: ["one", "two"], 2: ["three", "four"], 3: ["w1", "w2", "w3"]}


def test_texts_80_percent_alike_are_near_copies(spark):
    # Made up for the test. Of their runs of five words, the first text shares 86 of 104 with the
    # second (83 %) and 77 of 113 with the third (68 %).
    words = [f"w{i}" for i in range(99)]
    texts = [words, [*words[:90], *"abcdefghi"], [*words[:81], *"jklmnopqrstuvwxyz!"]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {0, 2}


def test_columns_named_like_results_null_texts_and_empty_tables(spark, data_root):
    # Made up for the test: every name that an operator gives to a result of its own.
    base = f"{data_root}/sf0.001"
    texts = [None, "", *(f"A plain sentence about the number {i} and what follows from it." for i in range(20))]
    extra = "size target part parts source_size taken score kept n_removed row rest shard".split()
    schema = "doc_id long, source string, lang string, text string, " + ", ".join(f"{c} string" for c in extra)
    rows = [(10**9 + i, "ab"[i % 2], None, text, *(f"{c}{i}" for c in extra)) for i, text in enumerate(texts)]
    kept = {"near_copies": set(range(22)), "repeated_passages": set(range(22)), "source_mixing": set(range(2, 22))}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, spark.createDataFrame(rows, schema), base)
        got = found.collect()
        assert found.columns[:len(schema.split(","))] == schema.replace(" long", "").replace(" string", "").split(", ") or name == "byte_pairs"
        for r in got:
            i = r.doc_id - 10**9
            assert [r[c] for c in extra] == [f"{c}{i}" for c in extra] and (r.text or "") == (texts[i] or "")
        assert {r.doc_id - 10**9 for r in got} <= kept.get(name, set(range(22)))
        assert name != "near_copies" or len(got) == 22
        assert stage(spark, spark.createDataFrame([], schema), base).collect() == []
