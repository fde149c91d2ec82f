"""Small synthetic corpora for the tests."""

import random
from collections import Counter

SCHEMA = "doc_id long, text string"

# Null, empty and blank texts, null and duplicate ids, a duplicate row, extreme ids, and 1- to 4-byte UTF-8 characters.
EDGE_CASE_ROWS = [
    (-(2**63), "first of all " * 9),
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f "),
    (903, "one"),
    (
        904,
        "naïve café 日本語 𝔘nicode \x00 nul em  \n\n x́ İ ΟΔΟΣ it's <|endoftext|> " * 3,
    ),
    (
        905,
        "a row that is delivered twice, word for word and under the very same id, by a careless loader",
    ),
    (
        905,
        "a row that is delivered twice, word for word and under the very same id, by a careless loader",
    ),
    (905, "another text under that id"),
    (None, "first of all " * 9 + "and then some words of its own"),
    (None, None),
    (2**63 - 2, "first of all " * 9),
]


def random_text(rng, n_words, vocabulary=3000):
    syllables = [
        "ka",
        "lo",
        "mi",
        "né",
        "ru",
        "sha",
        "tö",
        "ve",
        "wi",
        "zu",
        "po",
        "dal",
        "ben",
        "gor",
        "fi",
    ]

    def make_word(word_id):
        return syllables[word_id % 15] + (
            make_word(word_id // 15) if word_id >= 15 else ""
        )

    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            random_text(rng, 1, 10**6) for _ in range(rng.randrange(3))
        ]
    return " ".join(words)


def make_documents_with_duplicates(seed, n_documents=120):
    """Generate documents with shuffled ids, including exact duplicates, near duplicates and a widely shared passage."""
    rng = random.Random(seed)
    passage = random_text(rng, 40)
    texts = [random_text(rng, 150)]
    while len(texts) < n_documents:
        new_text = random_text(rng, rng.randrange(1, 200))
        existing_text = rng.choice(texts)
        choices = (
            new_text,
            existing_text,
            apply_random_edits(rng, existing_text, 2),
            apply_random_edits(rng, texts[0], 1),
            f"{new_text}\n{passage}  {new_text[:30]}",
        )
        texts.append(rng.choice(choices))
    return list(zip(rng.sample(range(n_documents), n_documents), texts))


def make_documents_df(spark, rows, clashing=()):
    """Create a documents DataFrame, adding a column for each name in ``clashing`` with that name as its value."""
    schema = SCHEMA + "".join(f", `{name}` string" for name in clashing)
    return spark.createDataFrame([(*row, *clashing) for row in rows], schema)


def to_multiset(rows):
    return Counter(map(tuple, rows))
