"""Token ids against the tokenizer's own."""

import os
import random

import numpy as np
import pytest

from starloom.llm.tokens import TextEncoder

ODD = ["", " ", "\n", "a", " a", "  a", "a  b", "a\n\nb \n c", "It's we'll I'D x'sy", "tab\t\tx \t y ", "Ünï cödé É é ́x",
       "a\x1cb \x1f c", "1234 12,5 a1b2", "!!!??? ...'s", "say <|endoftext|> now", " x y 　", "ſ İ ß ΣΑΣ", "日本語 テスト 🙂👍🏽",
       "x" * 500, "\r\n\r\n", "a \u0085 b", "don''t ' s"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_equals_the_library(name):
    coder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice(ODD)[:9] + rng.choice(["", " ", "  ", "\n", "'"]) for _ in range(12)) for _ in range(400)]
    for t in texts:
        want = coder._tokenizer.encode(t, add_special_tokens=False).ids
        assert np.frombuffer(coder.encode(t), coder.dtype).tolist() == want, repr(t)
