import random
from collections import Counter, defaultdict

from tally.llm import spelling


def near(a, b):
    """Whether one letter inserted, deleted or replaced turns `a` into `b`."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return b[same + 1 :] == a[same + (len(a) == len(b)) :]


def expected(counts, times=2):
    """Every word compared with every other one."""
    found = defaultdict(list)
    for a in counts:
        for b in counts:
            if near(a, b):
                found[a].append(b)
    form = {}
    for word, others in found.items():
        best = min(others, key=lambda o: (-counts[o], o))
        if counts[best] >= times * counts[word]:
            form[word] = best
    rows = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, n, len(found[word]), counts.get(form.get(word))))
    return sorted(rows)


def check(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    rows = spelling.spelling_variants(words).collect()
    assert sorted(map(tuple, rows)) == expected(counts)
    return rows


def test_random_words(spark):
    draw = random.Random(3)
    words = {"".join(draw.choices("abé", k=draw.choice([5, 5, 6, 7, 8]))) for _ in range(300)}
    words |= {"".join(draw.choices("abcdefghij", k=6)) for _ in range(100)}
    words |= {w[:i] + w[i + 1 :] for w in list(words) for i in [draw.randrange(len(w))] if len(w) > 5}
    rows = check(spark, {w: draw.choice([3, 4, 6, 8, 12, 20, 50, 100, 1000]) for w in words})
    assert any(r.root not in (r.word, r.form) for r in rows)


def test_long_words_and_runs_of_one_letter(spark):
    draw = random.Random(4)
    long = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=50_000))
    words = [long, long[:40_000] + "é" + long[40_000:], long[1:], long[:9] + "é" + long[10:], "y" * 50_000]
    words += ["x" * k for k in range(5, 20)] + ["x" * 7 + "y", "y" + "x" * 7, "ÿÿÿÿÿ", "ÿÿÿÿÿÿ", "alone"]
    check(spark, {w: 3 + 7 * i for i, w in enumerate(words)})


def test_counts_of_words(spark):
    rows = [("Maison, maison! MAISON-École école", "a"), ("École ÉCOLE école's", "b"), (None, "c"), ("", "d"), ("it is 12345", "e")]
    docs = spark.createDataFrame(rows, "text string, word string")
    found = {r.word: r.n for r in spelling.word_counts(docs, rarest=1).collect()}
    # Only A-Z are lower-cased: É stays apart from é.
    assert found == {"maison": 3, "École": 3, "école": 2}
    assert {r.word for r in spelling.word_counts(docs).collect()} == {"maison", "École"}


def test_words_longer_than_a_piece(spark):
    text = "maison " * 10 + "x" * 300 + " été maisons"
    assert "".join(spelling.pieces(text, 16)) == text
    counts = Counter(w for p in spelling.pieces(text, 16) for w in p.split())
    assert counts == Counter(text.split())


def test_no_words(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling.spelling_variants(none).collect() == []
    check(spark, {"alone": 3})
