import math
import re
from collections import Counter

import numpy as np
import pytest

from tally.llm import near_copies


def brute_force(rows, percent=85):
    """component_id by comparing all pairs of shingle sets, written out as words."""
    sets = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    ids = [r[0] for r in rows]
    component = list(ids)
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                b = sets[j]
                if a and b and component[i] != component[j] and 100 * len(a & b) >= percent * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
                    changed = True
    return sorted((i, len(s), c, i == c) for i, s, c in zip(ids, sets, component))


@pytest.fixture(scope="module")
def texts():
    """Made up for the test: families of copies with a few words changed, and odd texts."""
    random = np.random.default_rng(11)
    words = np.array([f"w{i}" for i in range(4000)])
    out = ["", None, " \n", "One two", "one TWO", "one two three", "É a", "é a", "x " * 3000]
    for length, copies in ((40, 12), (200, 25), (900, 12)):
        base = random.choice(words, length)
        for _ in range(copies):
            copy = base.copy()
            copy[random.integers(0, length, random.integers(0, max(2, length // 40)))] = "changed"
            out.append(" ".join(copy))
        out += [" ".join([*base[:30], *random.choice(words, length)]) for _ in range(5)]
    return out


@pytest.mark.parametrize("family_rows", [1024, 6])
def test_equals_comparing_all_pairs(spark, texts, family_rows):
    rows = [((i * 37) % 1009, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, n string")
    got = sorted(map(tuple, near_copies.near_copies(docs, family_rows=family_rows).collect()))
    assert got == brute_force(rows)
    assert max(Counter(r[2] for r in got).values()) > 5


def test_a_lower_threshold_links_more(spark, texts):
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, near_copies.near_copies(docs, percent=80).collect()))
    assert got == brute_force(rows, 80) != brute_force(rows)


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_few_values_rarely_lose_a_link(percent):
    needed = near_copies.shared_values(percent)
    chances = [math.comb(16, k) * (percent / 100) ** k * (1 - percent / 100) ** (16 - k) for k in range(17)]
    assert sum(chances[:needed]) < 1e-8 <= sum(chances[: needed + 1])


def test_odd_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "a b"), (3, None)]
    got = near_copies.near_copies(spark.createDataFrame(rows, schema)).collect()
    expected = [(1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True), (None, None, True)]
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got) == sorted((str(a), str(b), c) for a, b, c in expected)
    assert near_copies.near_copies(spark.createDataFrame([], schema)).collect() == []
