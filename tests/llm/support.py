"""Helpers for building small test corpora. All text is synthetic."""

import random
from itertools import combinations

from pyspark.sql.functions import lit

from crawlframe.llm.queries import SCHEMAS
from tests.support import make_df

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = """id row key digest copies tile unit bucket records found size length offset score kept
    removed kept_bytes component_id n_links fingerprint draw host words others _rank a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "one two",
    "É é É   ß",
    "1234 ... !!!",
    "nul\x00 nul nul\x00\x00",
    "漢字 😀😀 😀😀 漢字",
    "x" * 30_000,
    "so " * 4_000,
]


def generate_text(
    rng, num_words, syllables=("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "é")
):
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(rng, text, num_edits):
    """Return the text with words randomly replaced, inserted or deleted."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def generate_adversarial_texts(seed):
    """Generate a shuffled corpus of adversarial texts.

    It includes edge cases, exact and near duplicates, a chain of incremental edits, and a passage
    shared by a third of all texts.
    """
    rng = random.Random(seed)
    passage = generate_text(rng, 60)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(rng, 20_000)]
    texts.append(mutate_text(rng, texts[-1], 100))
    for _ in range(40):
        original = generate_text(rng, rng.choice([3, 6, 12, 30, 60, 200]))
        texts += [mutate_text(rng, original, rng.randint(0, 4)) for _ in range(4)]
    for _ in range(25):
        texts.append(
            mutate_text(
                rng, texts[-1] if len(texts[-1]) > 600 else generate_text(rng, 150), 2
            )
        )
    texts += [mutate_text(rng, passage, rng.randint(0, 2)) for _ in range(120)]
    for _ in range(200):
        texts.append(
            f"{generate_text(rng, rng.randint(0, 12))} {passage} {generate_text(rng, 4)}"
        )
    rng.shuffle(texts)
    return texts


def documents(spark, texts, **columns):
    """Build a documents DataFrame in three partitions. IDs start at 0 unless set in `columns`."""
    columns = {"doc_id": range(len(texts)), "text": texts} | columns
    rows = [
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    ]
    return make_df(spark, SCHEMAS["documents"], rows).repartition(3)


def with_clashing_columns(rows):
    return rows.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def brute_force_components(ids, has_edge):
    """Compute connected components by checking every pair. Map IDs to (component_id, n_links)."""
    components, degrees = {node: {node} for node in ids}, dict.fromkeys(ids, 0)
    for left, right in combinations(ids, 2):
        if has_edge(left, right):
            degrees[left] += 1
            degrees[right] += 1
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                components |= dict.fromkeys(merged, merged)
    return {node: (min(components[node]), degrees[node]) for node in ids}
