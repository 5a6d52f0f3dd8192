from __future__ import annotations

import random

import numpy as np
import pytest
from marketlake.llm.induction import sort_suffixes


@pytest.mark.parametrize("signs", [b"a", b"ab", b"\x00\x01", b"abc\x00\xff", bytes(range(256))])
@pytest.mark.parametrize("n", [1, 2, 49, 700])
def test_suffixes_are_in_order(signs, n):
    text = bytes(random.Random(n).choices(signs, k=n))
    order = sort_suffixes(np.frombuffer(text, np.uint8), 50)
    assert sorted(order.tolist()) == list(range(n))
    begins = [text[i:i + 50] for i in order.tolist() if i + 50 <= n]
    assert begins == sorted(begins)
