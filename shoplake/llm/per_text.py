"""Running a Python function over every whole text, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

PART_BYTES = 4 << 20  # text whose results are held at a time


def per_text(docs: DataFrame, schema: str, start: Callable[[], Callable[[bytes | None], tuple]],
             keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the ``keep`` columns, then the values of its text.

    ``start`` runs once per task and returns the function that is called with
    the UTF-8 bytes of each text (None for a null text) and returns one value
    for each field of ``schema``. Rows need no shuffle; a lost task is redone
    from its input. Results are held for a few MB of text at a time.
    """
    added = T.StructType.fromDDL(schema)
    kept = [docs.schema[name] for name in keep]
    out_schema = T.StructType([*kept, *added.fields])
    arrow = to_arrow_schema(out_schema)
    n_kept = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for whole in batches:
            for batch in _parts(whole, n_kept):
                values = [compute(text.as_py()) for text in batch.column(n_kept)]
                columns = list(zip(*values)) or [[] for _ in added.fields]
                fields = list(arrow)[n_kept:]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).cast(arrow.field(i).type) for i in range(n_kept)]
                    + [pa.array(c, type=f.type) for c, f in zip(columns, fields)], schema=arrow)

    texts = docs.select(*keep, F.col("text").cast("binary").alias("_text"))
    return texts.mapInArrow(run, out_schema)


def _parts(batch: pa.RecordBatch, texts: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``PART_BYTES`` of text each; a longer text has one of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(texts)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // PART_BYTES
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for start, end in zip(starts, starts[1:]):
        yield batch.slice(start, end - start)


class Remembered(dict):
    """What ``compute`` gives for a text; the last ``most`` texts at least stay known."""

    def __init__(self, compute: Callable[[str], bytes], most: int):
        super().__init__()
        self.compute, self.most = compute, most
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        value = self.older.get(text)
        if value is None:
            value = self.compute(text)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[text] = value
        return value
