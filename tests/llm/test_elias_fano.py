import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadpulse.llm.elias_fano import EliasFano, encode


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**40), max_size=1500))
def test_round_trip_and_select(values):
    values = sorted(values)
    coded = EliasFano(encode(np.array(values, np.int64)))
    assert coded.values().tolist() == values
    assert [coded.select(i) for i in range(0, len(values), 97)] == values[::97]


def test_space_and_bounds():
    values = np.cumsum(np.random.default_rng(1).integers(1, 2000, 50_000))
    data = encode(values)
    assert len(data) < 50_000 * 13 / 8
    with pytest.raises(IndexError):
        EliasFano(data).select(50_000)
    assert EliasFano(encode(np.zeros(5000, np.int64))).select(4999) == 0
