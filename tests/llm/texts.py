"""Synthetic test text: sentences of random words built from a small set of syllables."""

import random

SYLLABLES = ["ka", "lo", "mi", "ren", "tas", "vu", "po", "ne", "shi", "dar", "el", "ob"]
SHORT_WORDS = ["a", "of", "the", "in", "to", "and"]


def words(
    rng: random.Random, count: int, syllables=SYLLABLES, short_words=SHORT_WORDS
) -> list[str]:
    def make_word() -> str:
        return (
            rng.choice(short_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )

    return [make_word() for _ in range(count)]


def prose(rng: random.Random, count: int, **vocabulary) -> str:
    tokens = words(rng, count, **vocabulary)
    return " ".join(
        " ".join(tokens[start : start + 11]).capitalize() + "."
        for start in range(0, count, 11)
    )


def documents(spark, texts, num_partitions: int = 3):
    """Return the texts as a DataFrame of ``doc_id`` and ``text``, with IDs starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).repartition(num_partitions)


def expected_clusters(ids: list[int], is_linked) -> list[tuple]:
    """Return (ID, degree, minimum reachable ID, whether ID is that minimum) by testing all pairs of row indices."""
    adjacency = [
        [other for other in range(len(ids)) if other != row and is_linked(row, other)]
        for row in range(len(ids))
    ]
    min_ids = list(ids)
    while (
        next_min_ids := [
            min([min_ids[row], *(min_ids[other] for other in neighbors)])
            for row, neighbors in enumerate(adjacency)
        ]
    ) != min_ids:
        min_ids = next_min_ids
    return sorted(
        (doc_id, len(neighbors), min_id, doc_id == min_id)
        for doc_id, neighbors, min_id in zip(ids, adjacency, min_ids)
    )
