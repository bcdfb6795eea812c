"""Small test corpora. All texts, including any credentials in them, are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Names that operators use for intermediate or output columns.
CLASHING_COLUMNS = (
    "carried row_key block shard ids spans kept n_words words lines dropped fingerprint tree found stream wave file "
    "verdict common_words weight doc batch"
).split()

_SYLLABLES = "ka lo mi ne su ra te vo pa di gu be zé".split()
_COMMON = "the of and to in is it on".split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate sentences and lines of synthetic words mixed with a few stop words."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = (
            rng.choice(_COMMON)
            if rng.random() < 0.4
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 7, 3])[0])
    return "".join(words).rstrip()


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and long texts, duplicate texts, rows and IDs, shared passages and unusual characters."""
    passage = generate_text(70, seed=1)
    article = generate_text(400, seed=2)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        (5, "Two WORDS"),
        (6, article),
        (7, article),
        (8, article.replace(" the ", " THE  ", 1)),
        (9, article[:900] + " changed " + article[900:]),
        (10, generate_text(80, seed=3)),
        (10, generate_text(80, seed=3)),
        (11, f"{generate_text(60, seed=4)}\n{passage}"),
        (11, f"{passage}\n{generate_text(60, seed=5)}"),
        (None, f"{generate_text(55, seed=6)}\n{passage}\n"),
        (None, generate_text(90, seed=7)),
        (None, None),
        (-5, f"{passage} {generate_text(10, seed=8)} {passage}"),
        (2**62, f"{generate_text(30_000, seed=9)}\n{passage}"),
        (12, "ha " * 500),
        (13, "x" * 5_000),
        (14, "x" * 70),
        (
            15,
            "Ünï\xa0 çödé   漢字。🙂 İstanbul ΟΔΟΣ é \x85 it's\x00nul, 3.14\r\n\n\n <|endoftext|> "
            * 8,
        ),
    ]


def table(spark, rows, clashing=True):
    """Build a multi-partition documents DataFrame from (doc_id, text) rows, with nulls and conflicting extra columns."""
    ids, texts = ([row[i] for row in rows] for i in range(2))
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(
            [None if doc_id is None else "xx" for doc_id in ids], pa.string()
        ),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CLASHING_COLUMNS
        if clashing
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def to_multiset(rows) -> Counter:
    return Counter(map(tuple, rows))


def runs(flags) -> tuple[tuple[int, int], ...]:
    return tuple(match.span() for match in re.finditer(b"\1+", bytes(flags)))
