"""Repeated strings by suffix sorting against a count of all strings."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.suffixes import END, repeated


def brute_force(text, length):
    strings = [text[i:i + length] for i in range(len(text))]
    often = Counter(strings)
    return [len(s) == length and END not in s and often[s] > 1 for s in strings]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text("ab\x00z", max_size=40), min_size=1, max_size=8), st.integers(1, 20), st.sampled_from([0, 1 << 16]))
def test_found_places_equal_a_count(texts, length, memory):
    text = b"".join(t.encode() + bytes([END]) for t in texts if t) or bytes([97, END])
    got = repeated(np.frombuffer(text, np.uint8), length, memory)
    assert got.tolist() == brute_force(text, length)


@pytest.mark.parametrize("length", [5, 30, 400])
def test_words_with_long_copies(length):
    draw = np.random.default_rng(length)
    words = [bytes(draw.integers(97, 123, draw.integers(2, 9))) for _ in range(60)]
    text = b" ".join(words[i] for i in draw.integers(0, 60, 3000))
    text = text + b"\xff" + text[2000:3500] + b"-" * 900 + text[100:700] + b"\xff"
    assert repeated(np.frombuffer(text, np.uint8), length).tolist() == brute_force(text, length)
