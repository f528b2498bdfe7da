"""Exchange clustering (Kneser and Ney, 1993) on a table of bigram counts.

Unit IDs start at 0. Unit 0 is the end-of-text marker and the only member of class 0. Units are
assigned to blocks round-robin, and each block's adjacency lists form one row of a stored table.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.frames import stored
from barwright.llm.packing import packed, unpacked
from barwright.llm.words import sizes_to_offsets, concat_ranges

log = logging.getLogger(__name__)

# Minimum log-likelihood gain for a move; anything smaller could be rounding error.
MIN_GAIN = 1e-6
# Converged once the total gain of all candidate moves is at most this fraction of the gain so far.
TOLERANCE = 1e-3
# Maximum units per block, and maximum average tokens per block.
BLOCK_UNITS, BLOCK_TOKENS = 4096, 1 << 20
# Number of counts a task buffers before aggregating them by key.
COUNT_BUFFER_SIZE = 1 << 20
# Target number of blocks per task in a sweep, unless that would leave cores idle.
TASK_BLOCKS = 32

Counts = tuple[np.ndarray, np.ndarray]
BigramReader = Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence[np.ndarray]]]


def run_exchange_clustering(
    bigrams: DataFrame,
    n_units: int,
    n_classes: int,
    sweeps: int | None = None,
    n_tokens: int = 0,
    read: BigramReader | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's class and the class-pair counts, given ``left``, ``right``, ``n`` rows.

    Each sweep finds, for every unit, the class that most improves the likelihood of the class
    bigram model with all other units held fixed. Simultaneous moves can conflict, so a sweep is
    accepted only if the likelihood increases. Otherwise it is retried with a smaller fraction of
    the moves, and the fraction grows again after a success. Sweeps run until convergence. If the
    ``sweeps`` limit is reached first, a warning reports the number of remaining moves.

    Counts for duplicate pairs are summed. ``n_tokens``, the sum of ``n``, is only used to size the
    blocks. The bigram counts stay in a table; the driver collects and distributes one class ID per
    unit, usually a single byte. A row may also hold many pairs as three ``packed`` arrays. For any
    other schema, ``read`` converts a task's batches to ``(left, right, n)`` arrays. Converting in
    a separate Python step would start a second worker per task and double their off-heap memory.
    """
    n_blocks = min(n_units, 1 + max(n_units // BLOCK_UNITS, n_tokens // BLOCK_TOKENS))
    partial_counts = bigrams.mapInArrow(
        partial(_partition_bigrams, read or _bigram_arrays, n_units, n_blocks),
        "block long, keys binary, n binary",
    )
    n_tasks = max(
        bigrams.sparkSession.sparkContext.defaultParallelism, n_blocks // TASK_BLOCKS
    )
    neighbours = stored(
        _build_adjacency_blocks(partial_counts, n_units, n_blocks), "neighbours"
    ).coalesce(n_tasks)
    classes = np.resize(
        np.arange(1, n_classes, dtype=np.min_scalar_type(n_classes)), n_units - 1
    )
    classes = np.insert(classes, 0, 0)
    pair_counts = _count_class_pairs(neighbours, classes, n_classes)
    initial_log_likelihood = log_likelihood(pair_counts)
    sweep = 0
    stride = 1
    while True:
        best_classes, estimated_gain = _find_best_classes(
            neighbours, n_blocks, classes, pair_counts
        )
        candidates = np.flatnonzero(best_classes != classes)
        converged = estimated_gain <= TOLERANCE * (
            log_likelihood(pair_counts) - initial_log_likelihood
        )
        if converged or sweep == sweeps:
            break
        stride = min(max(stride // 2, 1), len(candidates))
        while stride < 2 * len(candidates):
            selected = candidates[sweep % min(stride, len(candidates)) :: stride]
            trial_classes = classes.copy()
            trial_classes[selected] = best_classes[selected]
            trial_counts = pair_counts + _pair_count_deltas(
                neighbours, classes, trial_classes, n_classes
            )
            if log_likelihood(trial_counts) > log_likelihood(pair_counts):
                classes = trial_classes
                pair_counts = trial_counts
                sweep = sweep + 1
                break
            stride *= 2
        else:
            break
    level = logging.INFO if converged else logging.WARNING
    log.log(
        level,
        "%d of %d units would still move after %d sweeps",
        len(candidates),
        n_units,
        sweep,
    )
    return classes, pair_counts


def log_likelihood(pair_counts: np.ndarray) -> float:
    """Return the training log likelihood, up to a constant independent of the clustering."""
    return float(
        _n_log_n(pair_counts).sum() - 2 * _n_log_n(pair_counts.sum(axis=0)).sum()
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    terms = np.maximum(counts, 1.0)
    return np.multiply(counts, np.log(terms, out=terms), out=terms)


def _sum_by_key(parts: Iterable[Counts]) -> Counts:
    """Return the sorted distinct keys and the total count for each."""
    keys, counts = map(np.concatenate, zip(*parts))
    count_bits = int(counts.max()).bit_length()
    if int(keys.max()).bit_length() + count_bits < 64:
        # Packing counts into the keys' low bits allows an in-place sort that is several times faster.
        keys <<= count_bits
        keys |= counts
        keys.sort()
        np.bitwise_and(keys, (1 << count_bits) - 1, out=counts)
        keys >>= count_bits
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    run_ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
    return keys[run_ends], np.diff(counts.cumsum(out=counts)[run_ends], prepend=0)


def _buffer_counts(parts: Iterable[Counts]) -> Iterator[list[Counts]]:
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part[0])
        if size >= COUNT_BUFFER_SIZE:
            yield buffer
            buffer, size = [], 0
    if size:
        yield buffer


def _bigram_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    columns = "left", "right", "n"
    for batch in batches:
        if pa.types.is_binary(
            count_type := batch["n"].type
        ) or pa.types.is_large_binary(count_type):
            yield from (
                [unpacked(row[name]) for name in columns] for row in batch.to_pylist()
            )
        else:
            yield [batch[name].to_numpy().astype(np.int64) for name in columns]


def _partition_bigrams(
    read: BigramReader, n_units: int, n_blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each bigram to both units' blocks, keyed by (index in block, side, neighbour ID)."""
    keys_per_block = 2 * BLOCK_UNITS * n_units

    def iter_keyed_counts() -> Iterator[Counts]:
        for left, right, n in read(batches):
            for side, (unit, neighbour) in enumerate([(left, right), (right, left)]):
                local_index, block = np.divmod(unit, n_blocks)
                yield block * keys_per_block + (
                    2 * local_index + side
                ) * n_units + neighbour, n

    for keys, counts in map(_sum_by_key, _buffer_counts(iter_keyed_counts())):
        offsets = np.searchsorted(keys, keys_per_block * np.arange(n_blocks + 1))
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "block": block,
                    "keys": packed(
                        np.diff(keys[start:end], prepend=block * keys_per_block)
                    ),
                    "n": packed(counts[start:end]),
                }
                for block, (start, end) in enumerate(pairwise(offsets))
                if end > start
            ]
        )


def _build_adjacency_blocks(
    partial_counts: DataFrame, n_units: int, n_blocks: int
) -> DataFrame:
    """Build one row per block: its units, self-loop counts and flattened adjacency lists by side."""

    def merge_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        block = first_batch["block"][0].as_py()
        rows = _rows(chain([first_batch], batches))
        parts = ((unpacked(row["keys"]).cumsum(), unpacked(row["n"])) for row in rows)
        keys = counts = np.zeros(0, np.int64)
        for buffer in _buffer_counts(parts):
            keys, counts = _sum_by_key([(keys, counts), *buffer])
        units = np.arange(block, n_units, n_blocks)
        list_indices, neighbour_ids = np.divmod(keys, n_units)
        is_self_loop = neighbour_ids == units[list_indices // 2]
        loops = np.zeros_like(units)
        loops[list_indices[is_self_loop] // 2] = counts[is_self_loop]
        arrays = {
            "units": units,
            "loops": loops,
            "sizes": np.bincount(list_indices[~is_self_loop], minlength=2 * len(units)),
            "others": neighbour_ids[~is_self_loop],
            "n": counts[~is_self_loop],
        }
        row = {"block": block} | {
            name: packed(values) for name, values in arrays.items()
        }
        yield pa.RecordBatch.from_pylist([row])

    return partial_counts.groupBy("block").applyInArrow(
        merge_block,
        "block long, units binary, loops binary, sizes binary, others binary, n binary",
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _count_contexts(block: dict, classes: np.ndarray, n_classes: int) -> tuple:
    """Return each unit's class, (successor, predecessor) counts by class, and self-loop count."""
    units, loops, sizes, neighbour_ids, n = (
        unpacked(block[name]) for name in ("units", "loops", "sizes", "others", "n")
    )
    cells = np.repeat(np.arange(len(sizes)) * n_classes, sizes)
    cells += classes.take(neighbour_ids)
    context_counts = np.bincount(cells, n, len(sizes) * n_classes)
    return classes[units], context_counts.reshape(len(units), 2, n_classes), loops


def _count_class_pairs(
    neighbours: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Count class pairs as the delta from moving every unit out of an extra dummy class."""
    dummy_classes = np.full_like(classes, n_classes)
    return _pair_count_deltas(neighbours, dummy_classes, classes, n_classes + 1)[
        :-1, :-1
    ].copy()


def _pair_count_deltas(
    neighbours: DataFrame,
    old_classes: np.ndarray,
    new_classes: np.ndarray,
    n_classes: int,
) -> np.ndarray:
    """Compute the change in class-pair counts using only the adjacency lists of moved units."""

    def compute_partial_deltas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        deltas = np.zeros((n_classes, n_classes))
        has_moved = old_classes != new_classes
        for block in _rows(batches):
            units, loops, sizes = (
                unpacked(block[name]) for name in ("units", "loops", "sizes")
            )
            moved = np.flatnonzero(has_moved[units])
            offsets = sizes_to_offsets(sizes)
            list_indices = np.concatenate((2 * moved, 2 * moved + 1))
            positions = concat_ranges(offsets[list_indices], sizes[list_indices])
            neighbour_ids, n = (
                unpacked(block[name], positions) for name in ("others", "n")
            )
            # If both units of a bigram move, count it only for the left one to avoid double counting.
            n_successors = sizes[2 * moved].sum()
            n[n_successors:] *= ~has_moved[neighbour_ids[n_successors:]]
            for sign, classes in ((-1, old_classes), (1, new_classes)):
                unit_classes = classes[units[moved]].astype(np.int64)
                row_offsets = (
                    np.concatenate((unit_classes, unit_classes + n_classes)) * n_classes
                )
                cells = (
                    np.repeat(row_offsets, sizes[list_indices]) + classes[neighbour_ids]
                )
                outgoing, incoming = np.bincount(cells, n, 2 * deltas.size).reshape(
                    2, *deltas.shape
                )
                self_loops = np.diag(np.bincount(unit_classes, loops[moved], n_classes))
                deltas += sign * (outgoing + incoming.T + self_loops)
        cells = np.flatnonzero(deltas)
        yield pa.record_batch({"cell": cells, "n": deltas.ravel()[cells]})

    partial_deltas = neighbours.mapInArrow(
        compute_partial_deltas, "cell long, n double"
    )
    totals = (
        partial_deltas.groupBy("cell").agg(F.sum("n").alias("n")).coalesce(1).toArrow()
    )
    pair_deltas = np.zeros(n_classes * n_classes)
    pair_deltas[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return pair_deltas.reshape(n_classes, n_classes)


def _find_best_classes(
    neighbours: DataFrame, n_blocks: int, classes: np.ndarray, pair_counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return each unit's best class with all other units held fixed, and the sum of the gains."""

    def propose_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            unit_classes, context_counts, loops = _count_contexts(
                block, classes, len(pair_counts)
            )
            upper_bounds = gain_upper_bounds(
                pair_counts, unit_classes, context_counts, loops
            )[:, 1:]
            candidates = np.flatnonzero(
                (unit_classes > 0) & (upper_bounds > 0).any(axis=1)
            )
            gains = move_gains(
                pair_counts,
                unit_classes[candidates],
                context_counts[candidates],
                loops[candidates],
            )[:, 1:]
            best_gains = gains.max(axis=1)
            should_move = best_gains > MIN_GAIN
            targets = unit_classes.copy()
            targets[candidates[should_move]] = 1 + gains.argmax(axis=1)[should_move]
            row = {
                "block": block["block"],
                "targets": packed(targets),
                "gain": best_gains[should_move].sum(),
            }
            yield pa.RecordBatch.from_pylist([row])

    proposals = neighbours.mapInArrow(
        propose_moves, "block long, targets binary, gain double"
    ).collect()
    best_classes = classes.copy()
    for row in proposals:
        best_classes[row.block :: n_blocks] = unpacked(row.targets)
    return best_classes, math.fsum(row.gain for row in proposals)


def gain_upper_bounds(
    pair_counts: np.ndarray,
    unit_classes: np.ndarray,
    context_counts: np.ndarray,
    loops: np.ndarray,
) -> np.ndarray:
    """Compute an upper bound on ``move_gains`` with two matrix products, to prune most units.

    When a count n changes by d, n log n changes by at least d (log n + 1) and at most that plus
    d * d / n. Three counts contribute to each diagonal cell, so their squares are weighted by 3.
    """
    clipped_counts = np.maximum(pair_counts, 1)
    class_totals = pair_counts.sum(axis=0)
    slopes = np.log(clipped_counts) + 1
    curvatures = (1 + 2 * np.eye(len(pair_counts))) / clipped_counts
    net_slopes = slopes.T - 2 * (
        np.log(np.maximum(class_totals, 1)) + (class_totals > 0)
    )
    counts = np.column_stack((context_counts.reshape(len(unit_classes), -1), loops))
    linear_terms = counts @ np.vstack((net_slopes, slopes, net_slopes.diagonal()))
    upper_bounds = np.square(counts, out=counts) @ np.vstack(
        (curvatures.T, curvatures, curvatures.diagonal())
    )
    current_cells = np.arange(len(unit_classes)), unit_classes
    upper_bounds += (upper_bounds[current_cells] - linear_terms[current_cells])[:, None]
    upper_bounds += linear_terms
    upper_bounds[current_cells] = 0
    return upper_bounds


def move_gains(
    pair_counts: np.ndarray,
    unit_classes: np.ndarray,
    context_counts: np.ndarray,
    loops: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood gain from moving a single unit (row) to each class (column)."""
    rows = np.arange(len(unit_classes))
    outgoing = context_counts[:, 0]
    incoming = context_counts[:, 1]
    current_cells = (rows, unit_classes)
    gains = np.zeros(outgoing.shape)
    removal_gains = np.zeros(len(unit_classes))
    for table, in_counts, out_counts in (
        (pair_counts, incoming, outgoing),
        (pair_counts.T, outgoing, incoming),
    ):
        _add_other_class_gains(gains, table, unit_classes, in_counts)
        # Subtract the unit's counts from (source, other) class pairs and add to (source, target).
        active = np.flatnonzero(in_counts[current_cells])
        gains[active] += _n_log_n_delta(
            table[unit_classes[active]] - out_counts[active],
            in_counts[active, unit_classes[active], None],
        )
        units, other_classes = np.divmod(
            np.flatnonzero(out_counts > 0), len(pair_counts)
        )
        terms = np.zeros(out_counts.shape)
        terms[units, other_classes] = _n_log_n_delta(
            table[unit_classes[units], other_classes], -out_counts[units, other_classes]
        )
        removal_gains += terms.sum(axis=1) - terms[current_cells]
    diagonal_deltas = outgoing + incoming + loops[:, None]
    unit_totals = outgoing.sum(axis=1) + loops
    diagonal = pair_counts.diagonal()
    class_totals = pair_counts.sum(axis=0)
    unique_totals, inverse = np.unique(unit_totals, return_inverse=True)
    gains += (
        _n_log_n_delta(diagonal, diagonal_deltas)
        - 2 * _n_log_n_delta(class_totals, unique_totals[:, None])[inverse]
    )
    removal_gains += _n_log_n_delta(
        diagonal[unit_classes], -diagonal_deltas[current_cells]
    ) - 2 * _n_log_n_delta(class_totals[unit_classes], -unit_totals)
    gains += removal_gains[:, None]
    gains[current_cells] = 0
    return gains


def _add_other_class_gains(
    gains: np.ndarray,
    table: np.ndarray,
    unit_classes: np.ndarray,
    in_counts: np.ndarray,
) -> None:
    """Add, in place, the gains from pairing the target with classes other than source and target.

    Most units share a few small counts, so each distinct (count, class) term is computed once.
    """
    mask = in_counts > 0
    mask[np.arange(len(unit_classes)), unit_classes] = False
    units, other_classes = np.divmod(np.flatnonzero(mask), len(table))
    keys = in_counts[units, other_classes].astype(np.int64) * len(table) + other_classes
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    counts, other_classes = np.divmod(unique_keys, len(table))
    terms = (
        _n_log_n(table[other_classes] + counts[:, None])
        - _n_log_n(table)[other_classes]
    )
    terms[np.arange(len(other_classes)), other_classes] = 0
    # Sort units by descending term count so that each step updates a contiguous slice of rows.
    term_counts = np.bincount(units, minlength=len(unit_classes))
    order = np.argsort(-term_counts)
    offsets = sizes_to_offsets(term_counts)[order]
    sums = gains[order]
    for step, end in enumerate(
        len(unit_classes) - np.bincount(term_counts).cumsum()[:-1]
    ):
        sums[:end] += terms.take(inverse[offsets[:end] + step], axis=0)
    gains[order] = sums


def _n_log_n_delta(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + delta) - _n_log_n(counts)
