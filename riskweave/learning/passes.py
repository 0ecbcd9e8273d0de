"""Passes over cached training data, shared by all folds and hyperparameter candidates of a learner.

A *solver* is a generator that fits one model. It yields requests for aggregates over its training rows,
receives the results, and returns the fitted model. A single Spark job serves the requests of all solvers.

Rows are cached as NumPy arrays. This requires the RDD API, since a DataFrame would repeat the
conversion on every pass.
"""

import gc
import math
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from itertools import islice
from operator import add, iadd
from typing import Any

import numpy as np
from pyspark import RDD
from pyspark.sql import Row

from riskweave.learning.training_set import TrainingSet
from riskweave.session import BATCH_SETTING, get_size_setting

# Cap the rows per chunk: each pass allocates several arrays with one value per row, regardless of row width.
CHUNK_ROWS = 10_000

# Maximum number of partial sums merged by one reducer (the fan-in).
PARTS_PER_SUM = 64
# Up to this size, collecting partial sums to the driver is faster than merging them with a shuffle.
MAX_COLLECT_BYTES = 2**26

# Above this many GC-tracked objects, a worker has not yet frozen the objects of its imported modules.
LONG_LIVED_OBJECTS = 20_000

# (training set index, model index)
FitKey = tuple[int, int]


def run_solvers_in_lockstep(
    solvers: Mapping[FitKey, Generator], run_pass: Callable[[dict], Mapping]
) -> dict[FitKey, Any]:
    """Run all solvers to completion, with one ``run_pass`` call per iteration, and return their results."""
    results, responses = {}, dict.fromkeys(solvers)
    while True:
        requests = {}
        for fit_key, response in responses.items():
            try:
                requests[fit_key] = solvers[fit_key].send(response)
            except StopIteration as stop:
                results[fit_key] = stop.value
        if not requests:
            return results
        responses = run_pass(requests)


def build_row_chunks(sets: Mapping[int, TrainingSet]) -> RDD:
    """Build an RDD of row chunks, each with its ``set`` index and row-major ``tag, copies, values`` arrays.

    Rows are packed by the Python workers that later aggregate them. Using Arrow would start a second worker per core.
    """

    def build_set_chunks(set_index: int, training_set: TrainingSet) -> RDD:
        record_dtype = np.dtype(
            [("tag", "i8"), ("copies", "f8"), ("values", "f8", (training_set.width,))]
        )
        batch_bytes = get_size_setting(
            training_set.matrix_rows.sparkSession, BATCH_SETTING
        )
        chunk_size = max(1, min(CHUNK_ROWS, batch_bytes // record_dtype.itemsize))

        def pack_partition(partition: Iterable[Row]) -> Iterator[dict]:
            rows = map(tuple, partition)
            while len(records := np.fromiter(islice(rows, chunk_size), record_dtype)):
                yield {"set": set_index} | {
                    name: records[name].copy() for name in record_dtype.names
                }

        return training_set.rows.select("tag", "copies", "features").rdd.mapPartitions(
            pack_partition
        )

    chunk_rdds = [build_set_chunks(*item) for item in sets.items()]
    return chunk_rdds[0].context.union(chunk_rdds)


def partition_sizes(rows: RDD) -> list[int]:
    """Return the number of elements in each partition."""
    return rows.mapPartitions(lambda partition: [sum(1 for _ in partition)]).collect()


def sum_partitions_low_latency(
    rows: RDD, sizes: Sequence[int], aggregate: Callable[[Iterable], Iterable[tuple]]
) -> RDD:
    """Compute partial sums per partition, for short, frequent passes where latency outweighs compute time.

    A task emits its sums once it has read the element count in ``sizes``, since end of input is signalled
    about 40 ms later. The sizes affect only performance: any extra elements produce their own partial sums.
    """

    def sum_partition(partition_id: int, partition: Iterable) -> Iterator[tuple]:
        if len(gc.get_objects()) > LONG_LIVED_OBJECTS:
            # Freeze long-lived objects so that garbage collection after each task skips the imported modules.
            gc.collect()
            gc.freeze()
        elements = iter(partition)
        yield from aggregate(islice(elements, sizes[partition_id]))
        for element in elements:
            yield from aggregate([element])

    return rows.mapPartitionsWithIndex(sum_partition)


def add_up(partial_sums: RDD, n_keys: int, parts_per_key: int, n_bytes: int) -> dict:
    """Sum arrays by key with a tree reduction and collect the totals to the driver.

    Each key has up to ``parts_per_key`` partial sums, and ``n_bytes`` is the combined size of one array per key.
    Shuffle rounds with a bounded fan-in merge the partial sums until they are small enough to collect.
    """
    while parts_per_key > max(1, min(PARTS_PER_SUM, MAX_COLLECT_BYTES // n_bytes)):
        parts_per_key = math.ceil(parts_per_key / PARTS_PER_SUM)

        def salt_keys(
            partition_id: int, pairs: Iterable[tuple], n_salts: int = parts_per_key
        ) -> Iterator[tuple]:
            return (((key, partition_id % n_salts), sums) for key, sums in pairs)

        n_reducers = min(partial_sums.getNumPartitions(), n_keys * parts_per_key)
        merged = partial_sums.mapPartitionsWithIndex(salt_keys).reduceByKey(
            add, n_reducers
        )
        partial_sums = merged.map(lambda pair: (pair[0][0], pair[1]))
    totals = {}
    for key, sums in partial_sums.collect():
        totals[key] = iadd(totals[key], sums) if key in totals else sums
    return totals
