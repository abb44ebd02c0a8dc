import random

import pyarrow as pa

from stakewatch.llm import ragged


def test_cache_returns_correct_values_when_full_and_on_hash_collisions(monkeypatch):
    for name, size in {"MEMO_BYTES": 400, "MEMO_ENTRIES": 30, "_SLOT_BITS": 4}.items():
        monkeypatch.setattr(ragged, name, size)
    rng, computed_keys = random.Random(25), []
    cache = ragged.MemoCache(
        lambda keys: computed_keys.extend(keys) or [key[::-1] * 2 for key in keys]
    )
    keys = [
        b"",
        *(
            b"12345678" * rng.randint(0, 2)
            + b"%d" % i
            + b"12345678" * rng.randint(0, 1)
            for i in range(60)
        ),
    ]
    for _ in range(200):
        lookup_keys = rng.sample(keys, rng.randint(0, 10))
        assert cache(pa.array(lookup_keys, pa.binary())).to_pylist() == [
            key[::-1] * 2 for key in lookup_keys
        ]
    cache, computed_keys[:] = (
        ragged.MemoCache(lambda keys: computed_keys.extend(keys) or keys),
        [],
    )
    for _ in range(3):
        cache(pa.array([b"once"]))
    assert computed_keys == [b"once"]


def test_splits_punctuation_after_a_letter_into_separate_token():
    tokens, offsets = ragged.split_clauses(
        pa.array(["a, é!! 1. ×. b....", None, "c#$%"])
    )
    assert [token.decode() for token in tokens.to_pylist()] == [
        "a",
        ",",
        "é",
        "!!",
        "1.",
        "×.",
        "b....",
        "",
        "c",
        "#$%",
    ]
    assert offsets.tolist() == [0, 7, 8, 10]
