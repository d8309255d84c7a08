"""Numbers that travel between tasks packed, thousands to a row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pesoflow.llm.wordcodes import U64, mixed

#: Packed numbers: seeds with document, position and surroundings, or matches with both documents and both positions.
PACKS = {"a": np.int64, "b": np.int64, "c": np.int32, "d": np.int64}


def repeated(code: np.ndarray, times: int) -> np.ndarray:
    """Whether each code occurs `times` times or more."""
    order = np.argsort(code)
    ends = np.append(np.flatnonzero(code[order][1:] != code[order][:-1]) + 1, len(code))
    sizes = np.diff(ends, prepend=0)
    often = np.empty(len(code), bool)
    often[order] = np.repeat(sizes >= times, sizes) if len(code) else False
    return often


def packed(key: np.ndarray, buckets: int, matched: bool, *numbers: np.ndarray) -> pa.RecordBatch:
    """The numbers dealt over `buckets` rows by their key, each row holding its share as plain bytes."""
    bucket = (mixed(key) % U64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    held, first = np.unique(bucket[order], return_index=True)
    columns = [[part.tobytes() for part in np.split(n[order].astype(kind), first[1:])] if len(held) else []
               for n, kind in zip(numbers, PACKS.values())]
    return pa.RecordBatch.from_arrays([pa.array(held), pa.array([matched] * len(held), pa.bool_()), *(pa.array(c, pa.binary()) for c in columns)],
                                      ["bucket", "matched", *PACKS])


def unpacked(table: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in PACKS.items()]
