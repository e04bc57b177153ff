import numpy as np

from tally.llm import fingerprints as fp


def shingles(text):
    data = text.encode()
    return {data[i : i + 12] for i in range(max(1, len(data) - 11))}


def test_likeness_estimates_shared_shingles():
    random = np.random.default_rng(5)
    words = ["".join(map(chr, random.integers(97, 123, 6))) for _ in range(3000)]
    errors = []
    for i in range(200):
        left = [words[j] for j in random.integers(0, 3000, random.integers(5, 600))]
        right = left[: random.integers(0, len(left) + 1)]
        right = right + [words[j] for j in random.integers(0, 3000, random.integers(1, 100))]
        a, b = " ".join(left), " ".join(right)
        truth = len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        errors.append(fp.likeness(fp.fingerprint(a), fp.fingerprint(b)) - truth)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "ab", "x"), (4, "ab", "x"), (5, "ab\0", "x"), (6, "é" * 300_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r.fingerprint for r in fp.with_fingerprint(docs).collect()}
    assert got[1] == got[2] == "" and got[3] == got[4] and len(got[6]) == 256
    assert fp.likeness("", "") == 1 and fp.likeness("", got[3]) == 0 and fp.likeness(got[3], got[4]) == 1
    assert fp.with_fingerprint(docs.limit(0)).collect() == []
