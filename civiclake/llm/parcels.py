"""Shuffle (document id, token) pairs in packed rows, called parcels, instead of one row per pair.

A map task emits one parcel per destination slot (a logical partition). With very many slots, a parcel
would hold only a token or two and save nothing. The shuffle then runs in two stages: first to an
intermediate slot that merges the parcels of many tasks for a range of slots, then to the destination.
Each stage has a fan-out of about the square root of the slot count, and an intermediate slot holds no
more data than a destination slot.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from civiclake.llm.tasks import binary_array
from civiclake.llm.words import lengths_to_offsets, find_run_offsets

PARCEL_SCHEMA = "slot long, doc_steps binary, tokens binary"
# A task handles about a million tokens at a time, so up to this slot count a parcel holds ten or more.
MAX_DIRECT_SLOTS = 2**16

# Maps document ids and tokens to uniformly distributed unsigned keys. Equal keys go to the same slot.
PartitionFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Route:
    """Shuffles tokens of ``width`` bytes to the slots chosen by the ``address`` partition function."""

    slots: int
    width: int
    address: PartitionFunction
    # Number of destination slots per intermediate slot; 1 for a single-stage shuffle.
    span: int

    @classmethod
    def over(
        cls, num_slots: int, width: int, partition_fn: PartitionFunction
    ) -> "Route":
        return cls(
            num_slots,
            width,
            partition_fn,
            math.isqrt(num_slots) if num_slots > MAX_DIRECT_SLOTS else 1,
        )

    def _pack(
        self, slots: np.ndarray, doc_ids: np.ndarray, tokens: np.ndarray
    ) -> pa.RecordBatch:
        """Build one parcel per slot. Document ids are delta-encoded so that they compress well."""
        order = np.argsort(
            slots.astype(np.min_scalar_type(slots.max(initial=0))), kind="stable"
        )
        slots = slots[order].astype(np.int64)
        doc_ids = doc_ids[order]
        offsets = find_run_offsets(slots)
        deltas = np.diff(doc_ids, prepend=0)
        deltas[offsets[:-1]] = doc_ids[offsets[:-1]]
        low_bytes = (
            tokens[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.width]
        )
        columns = [
            slots[offsets[:-1]],
            binary_array(deltas, offsets),
            binary_array(low_bytes, offsets),
        ]
        return pa.record_batch(columns, ["slot", "doc_steps", "tokens"])

    def _unpack(self, parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        packed_deltas = parcels["doc_steps"].to_pylist()
        counts = [len(deltas) // 8 for deltas in packed_deltas]
        prefix_sums = lengths_to_offsets(
            np.frombuffer(b"".join(packed_deltas), np.int64)
        )
        doc_ids = prefix_sums[1:] - np.repeat(
            prefix_sums[lengths_to_offsets(counts)[:-1]], counts
        )
        packed_tokens = b"".join([*parcels["tokens"].to_pylist(), bytes(8)])
        strided_view = np.ndarray(
            len(doc_ids), "<u8", packed_tokens, strides=(self.width,)
        )
        return doc_ids, strided_view & np.uint64(256**self.width - 1)

    def send(self, doc_ids: np.ndarray, tokens: np.ndarray) -> pa.RecordBatch:
        """Pack tokens into ``PARCEL_SCHEMA`` rows for the first shuffle stage. Call from within a task."""
        slots = self.address(doc_ids, tokens) % self.slots
        if self.span > 1:
            # A retried task must choose the same intermediate slots, regardless of row order.
            slots = (
                slots - slots % self.span + TaskContext.get().partitionId() % self.span
            )
        return self._pack(slots, doc_ids, tokens)

    def receive(
        self,
        parcels: DataFrame,
        process_slot: Callable[[np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle the parcels and apply ``process_slot`` to the document ids and tokens of each slot."""

        def repack(group: pa.Table) -> pa.Table:
            doc_ids, tokens = self._unpack(group)
            return pa.table(
                self._pack(self.address(doc_ids, tokens) % self.slots, doc_ids, tokens)
            )

        if self.span > 1:
            parcels = parcels.groupBy("slot").applyInArrow(repack, PARCEL_SCHEMA)
        return parcels.groupBy("slot").applyInArrow(
            lambda group: process_slot(*self._unpack(group)), schema
        )
