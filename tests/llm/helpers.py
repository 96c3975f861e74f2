"""Small invented tables for the tests of the text operators."""

import random
import re

SYLLABLES = "an the re on in st er ou ing ha le ti é ß".split()


def words(rng, n):
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(n))


def edited(rng, text, changes):
    w = text.split(" ")
    for _ in range(changes):
        w[rng.randrange(len(w))] = words(rng, 1)
    return " ".join(w)


def odd_texts():
    return [None, "", " \n\t", "a", "A", "a b", "A  b", "…", "x y", "w " * 3000, "no line"]


def corpus(seed, groups=12, copies=6, singles=60):
    """Groups of near and exact copies, single texts, odd texts and repeated odd texts."""
    rng, out = random.Random(seed), []
    for _ in range(groups):
        base = words(rng, rng.choice([8, 40, 200]))
        out += [edited(rng, base, rng.choice([0, 1, 2, 5, 9])) for _ in range(rng.randint(1, copies))]
    out += [words(rng, rng.randint(1, 120)) for _ in range(singles)] + odd_texts() + odd_texts()[:6]
    rng.shuffle(out)
    return list(enumerate(out))


def split(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows):
    """Documents with further columns whose names clash with those used inside the operators."""
    return spark.createDataFrame([(i, t, None, "s", i, 1.5, "x") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n long, doc double, component_id string")
