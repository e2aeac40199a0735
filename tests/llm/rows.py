"""Documents made up for the tests, odd ones included."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, kept string, id string, size string"


def some_words(rng, n, alphabet="abcdefgh"):
    return [rng.choice(alphabet) + rng.choice("aeiou") + rng.choice(alphabet) * rng.randint(0, 2) for _ in range(n)]


def documents(spark, seed=1, n=120):
    """Random texts, copies, near copies, nulls, blanks, a very long text and a repeated row.

    The last three columns only carry names that operators use themselves."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = some_words(rng, rng.choice([1, 2, 3, 5, 8, 13, 40, 150]))
        if rows and rng.random() < 0.3:
            words = (rng.choice(rows)[1] or "x").split()
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                words[rng.randrange(len(words))] = rng.choice(some_words(rng, 1))
        rows.append((i, rng.choice([" ", "\n", "  ", "\t"]).join(w.capitalize() if rng.random() < 0.1 else w for w in words), rng.choice(["en", "xx", None]), rng.choice(["s1", "s1", "s1", "s2", "s3", None])))
    rows += [(1000, None, None, None), (1001, "", "en", "s1"), (1002, " \n\t ", "en", "s9"), (1003, "7 +", "en", "s2"),
             (1004, " ".join(some_words(rng, 9000)), "en", "s1"), (None, "without an id", "en", "s1"), (1005, "a | b # c\na | b # c\n\na", "en", "s1")]
    rows.append(rows[10])
    return [(*r, "x", "y", "z") for r in rows], lambda rs: spark.createDataFrame(rs, COLUMNS)


def split(text):
    """Words between ASCII white space."""
    return (text or "").encode().split()
