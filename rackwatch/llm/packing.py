"""Packing token sequences into fixed training windows.

Each partition keeps a fixed number of open windows.  A document's last piece
goes to the open window it fits best; if it fits none, the fullest window is
closed and a new one opened.  Windows still open at the end of the partitions
are merged with each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackwatch.llm.bpe import BytePairs, text_slices
from rackwatch.session import written

OPEN = 64  # windows a partition keeps open
MERGED = 64  # partitions whose open windows are merged by one task


def pack(
    docs: DataFrame,
    vocabulary: str,
    window: int = 2048,
    end_id: int = 1,
    text_col: str = "text",
    id_col: str = "doc_id",
    with_ids: bool = False,
) -> DataFrame:
    """The documents' tokens, cut into pieces with a place in a window.

    Every document is its token ids and then ``end_id``; a NULL or empty text
    is ``end_id`` alone.  Documents longer than a window fill whole windows
    first.  Returns the id, ``start`` and ``length`` of the piece in its
    document, ``ids_crc32`` (little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the place in the window), and ``ids`` too
    if ``with_ids``.  Only the id and text columns are read, so other columns
    cannot clash; NULL and repeated ids keep their rows.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "part", "sequence", "offset", "used", *["ids"] * with_ids]
    schema = (
        f"`{id_col}` {id_type}, start long, length long, ids_crc32 long, doc_tokens long, part long, sequence long, "
        "offset long, used long" + ", ids array<int>" * with_ids
    )

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, part = BytePairs(vocabulary), TaskContext.get().partitionId()
        end = np.int32(end_id).astype("<i4").tobytes()
        windows: dict[int, int] = {}  # open window: tokens in it
        opened, id_arrow = 0, None

        def columns(ids: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
            values = list(zip(*rows, strict=True)) or [[]] * (len(names) - 1)
            arrays = [pa.array(v, pa.int64()) for v in values[:8]]
            if with_ids:
                arrays.append(pa.array(values[8], pa.list_(pa.int32())))
            return pa.RecordBatch.from_arrays([ids, *arrays], names)

        for batch in parts:
            id_arrow = batch[id_col].type
            for some in text_slices(batch, text_col):
                rows, owners = [], []
                for owner, ids in enumerate(pairs.encode(some[text_col].to_pylist())):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        length = min(window, total - start)
                        fitting = [(used, w) for w, used in windows.items() if used + length <= window]
                        if length < window and fitting:
                            place = max(fitting)[1]
                        else:
                            if length < window and len(windows) == OPEN:
                                del windows[max(windows, key=windows.get)]
                            place, opened = opened, opened + 1
                        offset = windows.get(place, 0)
                        windows[place] = offset + length
                        if windows[place] == window:
                            del windows[place]
                        piece = ids[4 * start : 4 * (start + length)]
                        row = (start, length, zlib.crc32(piece), total, part, place, offset, None)
                        rows.append((*row, np.frombuffer(piece, "<i4")) if with_ids else row)
                        owners.append(owner)
                yield columns(some[id_col].take(pa.array(owners, pa.int64())), rows)
        if windows:
            rows = [(None, None, None, None, part, w, None, used, *[None] * with_ids) for w, used in windows.items()]
            yield columns(pa.nulls(len(rows), id_arrow), rows)

    def merge(left: pd.DataFrame) -> pd.DataFrame:
        """Largest first, each into the merged window it fits best."""
        left = left.sort_values(["used", "part", "sequence"], ascending=[False, True, True])
        room: dict[int, list[tuple[int, int]]] = {}  # free tokens: windows with that much room
        found = []
        for part, sequence, used in left[["part", "sequence", "used"]].itertuples(index=False):
            free = min((f for f in room if f >= used), default=None)
            if free is None:
                free, target = window, (part, sequence)
            else:
                target = room[free].pop()
                if not room[free]:
                    del room[free]
            found.append((part, sequence, *target, window - free))
            room.setdefault(free - used, []).append(target)
        return pd.DataFrame(found, columns=["part", "sequence", "to_part", "to_sequence", "shift"])

    pieces = written(docs.select(id_col, text_col).mapInArrow(run, schema), "packed-pieces")
    moved = (
        pieces.where("used IS NOT NULL")
        .select("part", "sequence", "used")
        .groupBy(F.floor(F.col("part") / MERGED).alias("group"))
        .applyInPandas(merge, "part long, sequence long, to_part long, to_sequence long, shift long")
    )
    placed = pieces.where("used IS NULL").join(moved, ["part", "sequence"], "left")
    part, sequence = F.coalesce("to_part", "part"), F.coalesce("to_sequence", "sequence")
    return placed.select(
        id_col,
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        F.shiftleft(part, 32).bitwiseOR(sequence).alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
        *["ids"] * with_ids,
    )
