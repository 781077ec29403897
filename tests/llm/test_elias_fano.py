import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.llm.elias_fano import EliasFano

numbers = st.one_of(st.integers(0, 40), st.integers(0, 2**50))


@settings(max_examples=300, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=200), st.lists(numbers, min_size=1, max_size=50))
def test_gives_back_and_finds_its_numbers(values, asked):
    values = np.array(sorted(values), np.uint64)
    sequence = EliasFano(values)
    assert (sequence.get(np.arange(len(values))) == values).all()
    asked = np.array(asked + values.tolist(), np.uint64)
    at, found = sequence.successor(asked)
    assert (found == np.isin(asked, values)).all()
    assert (at[found] == np.searchsorted(values, asked)[found]).all()


def test_empty_sequence():
    at, found = EliasFano(np.zeros(0, np.uint64)).successor(np.array([0, 5]))
    assert not found.any()
