"""Keys that meet in one task."""

import numpy as np

from strata.llm import blocks


def test_keys_that_differ_in_a_high_bit_are_not_repeats(spark):
    """Made-up keys: the second differs from the first in bit 45 only, the third equals it."""
    texts = spark.createDataFrame([(i, i, "x") for i in range(3)], "id long, row long, text string")
    keys = np.array([7, 7 | 1 << 45, 7], np.uint64)

    def keys_of(part, batch):
        return blocks.Keys(part.ids, part.rows, keys[part.ids], np.zeros(len(part.ids), np.int32))

    found = blocks.not_first(texts, keys_of).collect()
    assert [(r.row, r.places) for r in found] == [(2, [0])]
