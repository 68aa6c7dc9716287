"""The array helpers that tasks use."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rimewatch.llm.arrays.bit_packing import required_bit_width, pack, unpack
from rimewatch.llm.arrays.chunks import ChunkCache
from rimewatch.llm.arrays.ragged import Ragged, split_by_size
from rimewatch.llm.arrays.words import shingle_sets
from tests.llm import brute_force
from tests.llm.support import property_test


def test_ragged_rows_can_be_picked_filtered_and_summed():
    rows = Ragged.of_rows([[1, 2], [], [3, 4, 5]], np.int32)
    assert rows.take(np.array([2, 1, 2])).to_lists().to_pylist() == [
        [3, 4, 5],
        [],
        [3, 4, 5],
    ]
    assert rows.keep(rows.values % 2 == 1).to_lists().to_pylist() == [[1], [], [3, 5]]
    assert rows.sums(rows.values).tolist() == [3, 0, 12]


def test_bytes_of_a_slice_start_at_the_slice():
    texts = pa.array(["skip", "é", "", "ok"])[1:]
    assert Ragged.of_bytes(texts).to_binary().to_pylist() == ["é".encode(), b"", b"ok"]


def test_spans_cover_all_items_and_leave_a_long_one_whole():
    assert split_by_size(np.array([4, 4, 25, 1, 1]), 10) == [slice(0, 3), slice(3, 5)]
    assert split_by_size(np.array([], int), 10) == []


@property_test
@given(
    st.lists(st.text("abAÄä \n", max_size=30), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_shingle_sets_overlap_as_the_plain_ones_do(texts, width):
    hashed = shingle_sets(pa.array(texts), width)
    plain = [brute_force.shingles(text, width) for text in texts]
    assert hashed.sizes.tolist() == list(map(len, plain))
    for row, shingles in enumerate(plain):
        assert len(np.intersect1d(hashed[0], hashed[row])) == len(plain[0] & shingles)


@pytest.mark.parametrize("width", range(1, 32))
def test_packing_is_the_numbers_side_by_side_in_one_long_number(width):
    numbers = np.append(
        np.random.default_rng(width).integers(0, 2**width, 18), 2**width - 1
    )
    joined = sum(int(number) << (place * width) for place, number in enumerate(numbers))
    assert pack(numbers, width) == joined.to_bytes(3 * width, "little")
    assert unpack(pack(numbers, width), width).tolist() == [*numbers, 0, 0, 0, 0, 0]


def test_a_number_that_does_not_fit_is_refused():
    assert [required_bit_width(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    for number in (8, -1):
        with pytest.raises(ValueError):
            pack(np.array([number]), 3)


@pytest.mark.parametrize(("memory_bytes", "computed"), [(1000, 3), (0, 5)])
def test_a_full_memo_computes_again_and_answers_the_same(memory_bytes, computed):
    asked = []

    def lengths(chunks: list[str]) -> Ragged:
        asked.extend(chunks)
        return Ragged.of_rows([[len(chunk)] for chunk in chunks], np.int32)

    memo = ChunkCache(lambda data: data == ord(" "), lengths, memory_bytes)
    assert memo(pa.array(["a bb bb", ""])).to_lists().to_pylist() == [[1, 3, 3], []]
    assert memo(pa.array(["a ccc bb"])).to_lists().to_pylist() == [[1, 4, 3]]
    assert len(asked) == computed
