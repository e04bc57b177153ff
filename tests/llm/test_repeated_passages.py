import re
from collections import Counter

import numpy as np
import pytest

from tally.llm import repeated_passages as rp

WINDOW = 400


def brute_force(texts):
    """(bytes removed, runs, bytes kept) of each text, by looking up every window."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + WINDOW] for d in data for i in range(len(d) - WINDOW + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - WINDOW + 1):
            if seen[d[i : i + WINDOW]] > 1:
                gone[i : i + WINDOW] = True
        runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        out.append((int(gone.sum()), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.fixture(scope="module")
def texts():
    """Made up for the test: passages around 400 bytes long, quoted whole, cut and edited."""
    random = np.random.default_rng(2)

    def prose(size):
        return "".join(random.choice(list("abcdefgh é\n"), size))

    quotes = [prose(n) for n in (330, 398, 399, 400, 401, 650, 1500)]
    out = [None, "", "short", "a" * 1200, "ab" * 500, "a" * 399 + "é", prose(3000), prose(500) * 2]
    for _ in range(60):
        quote = quotes[random.integers(len(quotes))]
        begin, end = random.integers(0, 30, 2)
        quote = quote[begin : len(quote) - end]
        if random.random() < 0.4:
            place = random.integers(0, len(quote))
            quote = quote[:place] + "#" + quote[place + 1 :]
        out.append(prose(random.integers(0, 300)) + quote + prose(random.integers(0, 300)))
    return out + [out[-1], out[6], out[6]]


@pytest.mark.parametrize("limits", [{}, {"shard_rows": 20, "most_rows": 5}])
def test_equals_looking_up_every_window(spark, texts, limits):
    rows = [(i, t, "clash", b"x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, kept binary")
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in rp.without_repeats(docs, **limits).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)


def repeated_runs(texts, words):
    """For each text, the bytes in a run of `words` words that also starts elsewhere."""
    found = [[m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", (t or "").encode())] for t in texts]
    named = [[(t or "").encode()[a:b] for a, b in spans] for t, spans in zip(texts, found)]
    seen = Counter(tuple(n[i : i + words]) for n in named for i in range(len(n) - words + 1))
    out = []
    for names, spans in zip(named, found):
        starts = [i for i in range(len(names) - words + 1) if seen[tuple(names[i : i + words])] > 1]
        out.append({b for i in starts for b in range(spans[i][0], spans[i + words - 1][1])})
    return out


@pytest.mark.parametrize("limits", [{}, {"shard_rows": 20, "most_rows": 5}])
def test_words_in_a_row_are_a_passage_too(spark, limits):
    # Made up for the test: passages of 49 to 60 short words, all under 400 bytes, between other words.
    random = np.random.default_rng(5)

    def prose(count):
        return [f"{'Éa'[random.integers(2)]}{random.integers(10**3)}" for _ in range(count)]

    quotes = [prose(n) for n in (49, 50, 51, 52, 60)]
    texts = ["la " * 130, None, " ".join(prose(51))]
    for i in range(50):
        joined = [*prose(random.integers(0, 40)), *quotes[i % 5], *prose(random.integers(0, 40))]
        texts.append((" ", "\n ")[i % 2].join(joined))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in rp.without_repeats(docs, words=51, **limits).collect()}
    gone = repeated_runs(texts, 51)
    assert sum(map(bool, gone)) == 31
    assert not any(removed for removed, _, _ in brute_force(texts))
    for i, text in enumerate(texts):
        assert got[i] == bytes(b for at, b in enumerate((text or "").encode()) if at not in gone[i])


def test_repeated_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(300))
    rows = [(1, text), (1, text), (1, "other"), (None, "é" + text), (None, None)]
    got = rp.without_repeats(spark.createDataFrame(rows, schema))
    assert sorted((r.n_removed, bytes(r.kept)) for r in got.collect()) == sorted((r, k) for r, _, k in brute_force([t for _, t in rows]))
    assert "é" in {r.text for r in rp.kept_text(got).collect()}
    assert rp.without_repeats(spark.createDataFrame([], schema)).collect() == []
