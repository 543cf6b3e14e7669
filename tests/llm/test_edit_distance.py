import random

import pytest

from ratingsnap.llm import edit_distance
from tests.llm.corpus import generate_text


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("block", [1, 7, 512])
def test_distance_limit_is_exact_for_each_block_size(monkeypatch, block):
    monkeypatch.setattr(edit_distance, "_BLOCK", block)
    rng = random.Random(block)
    for _ in range(300):
        fragments = [
            "".join(rng.choices("abé😀", k=rng.randint(0, 12)))
            for _ in range(rng.randint(1, 8))
        ]
        left, right = (
            "".join(
                rng.choice([fragment, fragment, fragment, "", "a"])
                for fragment in fragments
            )
            for _ in range(2)
        )
        distance = reference_edit_distance(left, right)
        for limit in (0, distance // 2, distance - 1, distance, distance + 1, 200):
            assert edit_distance.is_within_edit_distance(left, right, limit) == (
                distance <= limit
            )
            assert edit_distance.bounded_edit_distance(left, right, limit) == (
                distance if distance <= limit else None
            )


def test_bounded_distance_matches_reference_on_word_level_edits():
    rng = random.Random(2)
    for _ in range(40):
        words = generate_text(rng, 50).split()
        left, right = (
            " ".join(
                rng.choice([word] * 12 + ["", generate_text(rng, 3)]) for word in words
            )
            for _ in range(2)
        )
        distance = reference_edit_distance(left, right)
        assert edit_distance.bounded_edit_distance(left, right, len(left)) == distance
        assert [
            edit_distance.is_within_edit_distance(left, right, distance + delta)
            for delta in (-1, 0)
        ] == [False, True]


def test_long_near_duplicate_skips_dynamic_programming_table(monkeypatch):
    rng = random.Random(3)
    words = generate_text(rng, 300_000).split()
    edited_words = [word if i % 50 else "changed" for i, word in enumerate(words)]
    edited_words[9000:9000] = generate_text(rng, 2000).split()
    monkeypatch.delattr(edit_distance, "_table_edits")
    assert edit_distance.is_within_edit_distance(
        " ".join(words), " ".join(edited_words), 80_000
    )
