"""Small made-up texts for the corpus operators, with odd rows."""

import random

LOW = {i: i + 32 for i in range(65, 91)}
WORDS = ["Alpha", "beta", "gamma", "delta", "épsilon", "zeta", "eta", "theta", "iota", "kappa", "lambda", "mu"]


def texts(seed: int = 1, count: int = 40) -> list[tuple]:
    """(doc_id, text, lang, source): random sentences with copies, edited copies, null, empty, blank and one-word texts."""
    rng = random.Random(seed)

    def sentence():
        return " ".join(rng.choice(WORDS) + str(rng.randint(0, 30)) for _ in range(rng.randint(6, 14))) + "."

    out = ["\n".join(sentence() for _ in range(rng.randint(1, 8))) for _ in range(count)]
    for i in range(0, count, 4):
        words = out[i].split(" ")
        words[len(words) // 2] = "edited"
        out += [out[i], " ".join(words)]
    out += [None, "", "  \n ", "word", "word", "Word", "two words", "\n\n", out[0] * 60]
    return [(i * 3, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 4}") for i, t in enumerate(out)]


def documents(spark, rows):
    """A documents table whose other columns carry names that the operators use inside."""
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    return frame.selectExpr("*", "'x' as words", "1 as size", "2 as component", "text as window", "3 as part", "4 as rep", "5 as copies")
