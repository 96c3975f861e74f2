import numpy as np
import pytest

from evlink.llm.suffixes import sorted_suffixes


def shared(a, b):
    k = 0
    while k < min(len(a), len(b)) and a[k] == b[k]:
        k += 1
    return k


@pytest.mark.parametrize("memory", [1 << 20, 3])
@pytest.mark.parametrize("letters", [1, 2, 4, 200])
def test_order_and_prefixes_equal_plain_sorting(letters, memory):
    rng = np.random.default_rng(letters)
    for n in [0, 1, 2, 3, 10, 60, 300]:
        for _ in range(4):
            text = rng.integers(1, letters + 1, n)
            if n == 300:
                text[100:160] = text[200:260]
            text = np.append(text, 0).astype(np.uint16)
            suffixes = sorted((text[i:].tolist() for i in range(n + 1)), reverse=True)
            got = list(sorted_suffixes(text, 250, memory))
            assert [text[i:].tolist() for at, _ in got for i in at] == suffixes
            common = [int(c) for _, c in got for c in c]
            assert common[1:] == [min(250, shared(a, b)) for a, b in zip(suffixes, suffixes[1:])]
