"""Run array kernels over text columns in Spark tasks with bounded memory."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from patronlens.functions.columns import ColumnOrName, as_column
from patronlens.llm.support.ragged import slice_by_total_length

SLICE_BYTES = 2 * 2**20
MAX_BROADCAST_BYTES = 512 * 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitise_text(column: ColumnOrName = "text") -> Column:
    """Prepare text for kernels by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(column).cast("string"), F.lit("")))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most ``max_bytes``. A longer text gets its own slice."""
    return slice_by_total_length(pc.binary_length(texts).to_numpy(), max_bytes)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit below ``SLICE_BYTES``, unless the session already configures one.

    With Spark's 64 MB default, each task holds twice that amount off-heap and the kernels run no faster.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES * 3 // 4)


def map_texts(
    kernel: Callable[..., pa.Array],
    return_type: str,
    text_col: ColumnOrName,
    *extra_cols: Column,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to the sanitised ``text_col`` and any ``extra_cols``.

    The kernel receives a few megabytes at a time, so its working memory depends only on the longest text.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [
            kernel(*(column[chunk] for column in columns))
            for chunk in text_slices(columns[0])
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    set_default_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply_in_slices, return_type)(
        sanitise_text(text_col), *extra_cols
    )


class BroadcastModel:
    """A size-checked model that is broadcast once and lazily deserialised once per Python worker."""

    def __init__(self, spark: SparkSession, model: object):
        pickled = cloudpickle.dumps(model)
        if len(pickled) > MAX_BROADCAST_BYTES:
            raise ValueError(
                f"a {type(model).__name__} of {len(pickled)} bytes is too large to broadcast"
            )
        self._slot = spark.sparkContext.broadcast({"packed": pickled})

    @property
    def value(self):
        cache = self._slot.value
        if "model" not in cache:
            cache["model"] = pickle.loads(cache.pop("packed"))
        return cache["model"]
