import os
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapmart.llm.external_memory import DiskQueue, MemoryBudget, SpillableArray
from snapmart.llm.induced_sorting import sort_suffixes

RECORD_DTYPE = np.dtype([("key", np.int64), ("arrival", np.int64)])

byte_fragments = st.lists(st.sampled_from([0, 1, 2, 255]), max_size=12).map(bytes)
texts = st.lists(st.tuples(byte_fragments, st.integers(1, 8)), max_size=8).map(
    lambda parts: b"".join(fragment * repeats for fragment, repeats in parts)
)
memory_configs = st.builds(
    MemoryBudget, st.integers(64, 4000), st.integers(1, 80), st.integers(0, 10)
)


def sorted_suffixes(text, max_lcp, memory):
    blocks = list(sort_suffixes(np.frombuffer(text, np.uint8), max_lcp, memory))
    return [(int(pos), int(lcp)) for block in blocks for pos, lcp in zip(*block)]


@settings(max_examples=150)
@given(texts, st.integers(1, 60), memory_configs)
def test_suffix_order_and_lcp_match_naive_sort(text, max_lcp, memory):
    suffixes = sorted((text[pos:] for pos in range(len(text))), reverse=True)
    expected = [
        (
            len(text) - len(suffix),
            min(max_lcp, len(os.path.commonprefix([previous, suffix]))),
        )
        for previous, suffix in zip([b"", *suffixes], suffixes)
    ]
    assert sorted_suffixes(text, max_lcp, memory) == expected


def test_peak_memory_stays_below_suffix_array_size():
    text = np.random.default_rng(0).integers(0, 20, 400_000).astype(np.uint8)
    memory = MemoryBudget(buffer_bytes=1 << 17, block=2048, small_text=2048)
    tracemalloc.start()
    try:
        total = sum(
            int(positions.sum()) for positions, _ in sort_suffixes(text, 20, memory)
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert total == len(text) * (len(text) - 1) // 2
    assert peak < 4 * len(text)


@settings(max_examples=100)
@given(
    st.lists(st.tuples(st.lists(st.integers(-5, 40)), st.integers(0, 30))),
    memory_configs,
)
def test_disk_queue_returns_smallest_key_first_with_fifo_ties(operations, memory):
    queue, expected, num_pushed = DiskQueue(RECORD_DTYPE, memory), [], 0
    for keys, num_to_drop in operations:
        records = [(key, num_pushed + i) for i, key in enumerate(keys)]
        queue.push(np.array(records, RECORD_DTYPE))
        expected, num_pushed = sorted(expected + records), num_pushed + len(keys)
        head = queue.peek().tolist()
        assert head == expected[: len(head)] and bool(head) == bool(expected)
        queue.drop(min(num_to_drop, len(head)))
        del expected[: min(num_to_drop, len(head))]


@pytest.mark.parametrize("length", [0, 3, 1000])
def test_spillable_array_returns_appended_values(length):
    array = SpillableArray(np.int32, MemoryBudget(buffer_bytes=100))
    for chunk in np.array_split(np.arange(length), 4):
        array.append(chunk)
    assert len(array) == length
    assert array.finish().tolist() == list(range(length))
