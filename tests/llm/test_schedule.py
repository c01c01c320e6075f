"""Schedules of many equal groups against placing groups one by one."""

import heapq
import random
from collections import Counter

from lakemetrics.llm.sharding import longest_first


def one_by_one(counts, shards):
    heap = [0] * shards
    for load in sorted(Counter(counts).elements(), reverse=True):
        heapq.heapreplace(heap, heap[0] + load)
    return sorted(heap)


def test_loads_equal_those_of_one_group_at_a_time():
    rng = random.Random(7)
    cases = [{rng.randrange(8, 4000): rng.choice([1, 2, 30, 900]) for _ in range(60)} for _ in range(20)]
    # One group larger than all others together, and over 30,000 small ones.
    cases += [{10_000_000: 1, 9: 31_000, 500: 40}, {8: 1}, {}]
    for counts in cases:
        plan, loads, numbers = longest_first(counts, 24), Counter(), {load: [] for load in counts}
        for load, first, groups, shard in plan:
            loads[shard] += load * groups
            numbers[load] += range(first, first + groups)
        assert sorted(loads[shard] for shard in range(24)) == one_by_one(counts, 24)
        assert all(sorted(found) == list(range(counts[load])) for load, found in numbers.items())
