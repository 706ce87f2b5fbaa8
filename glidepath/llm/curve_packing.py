"""Pack documents into training sequences so that related documents share a sequence.

Each document's tokens are hashed into a feature vector, which is projected to a few dimensions. The documents are
sorted along a Hilbert curve through that space, concatenated and split into sequences. This takes one sort and no
nearest-neighbour search, and only the final sequence needs padding.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glidepath.llm.batches import MAX_SLICE_VALUES, Ragged, map_column
from glidepath.llm.columns import quoted_col, utf8_text_col
from glidepath.llm.tokens import DocumentTokenizer
from glidepath.storage.scratch import materialise

SEQUENCE_LENGTH = 1024

# The sort key is a Hilbert key followed by tiebreak bits. It must be exactly representable as a double.
_KEY_BITS = 36
_TIEBREAK_BITS = 16

_TOKENS_PER_WEIGHT = 1024


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the distance along the Hilbert curve for each row of grid coordinates below `2 ** bits`.

    This is a vectorised version of the transform in Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
    keys, parity = np.zeros((2, len(cells)), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            keys = keys << 1 | parity
    return keys


@dataclass(frozen=True)
class CurveConfig:
    """Feature hashing and projection grid settings. A document's key depends only on its own text."""

    features: int = 1024
    dimensions: int = 6
    bits: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.features, self.dimensions, self.bits) < 1
            or self.dimensions * self.bits > _KEY_BITS
        ):
            raise ValueError(
                f"{self} must be positive and have at most {_KEY_BITS} bits in all"
            )

    def keys(self, documents: Ragged) -> np.ndarray:
        """Compute the Hilbert key for each row of token ids."""
        hashed = (
            documents.values * np.uint32(0x9E3779B1) >> np.uint32(12)
        ) % np.uint32(self.features)
        counts = np.bincount(
            documents.owners() * self.features + hashed,
            minlength=len(documents) * self.features,
        )
        # Square roots of the relative frequencies give unit vectors and keep frequent tokens from dominating.
        vectors = np.sqrt(
            counts.reshape(-1, self.features) / documents.lengths()[:, None]
        )
        directions = np.random.RandomState(self.seed).standard_normal(
            (self.features, self.dimensions)
        )
        points = vectors @ (directions - directions.mean(axis=0))
        # The coordinates are approximately normal, so this logistic function fills the grid roughly uniformly.
        cdf_values = 1 / (1 + np.exp(-1.7 * points))
        return hilbert_keys(
            np.minimum(cdf_values * 2**self.bits, 2**self.bits - 1), self.bits
        )


def _sort_along_curve(encoded: DataFrame) -> DataFrame:
    """Range-partition and sort the documents, adding `position`: the number of tokens preceding each one.

    Range boundaries are precomputed from the narrow columns, so each range's start offset is known and the token ids
    are shuffled only once. Equal keys are spread across ranges by a hash of the document id.
    """
    num_partitions = int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_key = F.shiftleft("hilbert_key", _TIEBREAK_BITS) + F.pmod(
        F.xxhash64("doc_id"), F.lit(2**_TIEBREAK_BITS)
    )
    keyed = encoded.withColumn("place", sort_key.cast("double"))
    # Long documents cluster on the curve, so balance the ranges by token count rather than document count.
    weighted = keyed.select(
        F.explode(
            F.expr(f"array_repeat(place, int(doc_tokens div {_TOKENS_PER_WEIGHT}) + 1)")
        )
    )
    boundaries = set(
        weighted.approxQuantile(
            "col",
            [(i + 1) / num_partitions for i in range(num_partitions)],
            0.1 / num_partitions,
        )[:-1]
    )
    splits = [-math.inf, *sorted(boundaries or {0.0}), math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(
        keyed
    )
    bucketed = bucketed.withColumn("range", F.col("range").cast("int"))

    # One row per shuffle partition, so small enough for an unpartitioned window and a broadcast.
    totals = bucketed.groupBy("range").agg(F.sum("doc_tokens").alias("tokens"))
    offsets = totals.select(
        "range",
        (F.sum("tokens").over(Window.orderBy("range")) - F.col("tokens")).alias(
            "before"
        ),
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy("place", "doc_id", "ids")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.repartitionById(len(splits) - 1, "range")
        .withColumn("end", F.sum("doc_tokens").over(running_window))
        .join(F.broadcast(offsets), "range")
        .withColumn("position", F.col("before") + F.col("end") - F.col("doc_tokens"))
    )


def pack_along_curve(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    sequence_length: int = SEQUENCE_LENGTH,
    curve: CurveConfig = CurveConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack all documents and return their segments in sequence order.

    Each segment has `doc_id`, `start` and `length` within its document's `doc_tokens`, a zero-based `sequence_id`,
    `offset` in that sequence, `hilbert_key`, and `ids` as bytes of `tokenizer.dtype`. The result is independent of
    partitioning. Null or empty text produces only the end token; long texts span as many sequences as needed.
    Every row is packed, including duplicates and rows with a null id. Ties between keys are broken by a hash of the
    document id. Other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("a sequence holds at least one token")

    def encode_batch(texts: pa.Array) -> list:
        ids = tokenizer.encode(texts)
        return [curve.keys(ids), ids.lengths(), ids.to_binary()]

    input_df = documents.select(
        quoted_col(doc_id).alias("doc_id"), utf8_text_col(text).alias("text")
    )
    schema = "hilbert_key bigint, doc_tokens bigint, ids binary"
    encoded = map_column(
        input_df, F.col("text"), encode_batch, schema, ["doc_id"], MAX_SLICE_VALUES
    )
    # Token ids contain few repeated sequences, so only an entropy coder compresses them.
    ordered = _sort_along_curve(materialise(encoded, compression="zstd"))

    first_seq_id, last_seq_id = (
        F.expr(f"({bound}) div {sequence_length}")
        for bound in ("position", "position + doc_tokens - 1")
    )
    bytes_per_token = tokenizer.dtype.itemsize

    def build_segment(sequence_id: Column) -> Column:
        relative_start = sequence_id * sequence_length - F.col("position")
        start = F.greatest(relative_start, F.lit(0))
        length = F.least(relative_start + sequence_length, F.col("doc_tokens")) - start
        ids = F.col("ids").substr(
            (start * bytes_per_token + 1).cast("int"),
            (length * bytes_per_token).cast("int"),
        )
        fields = {
            "start": start,
            "length": length,
            "sequence_id": sequence_id,
            "offset": start - relative_start,
            "ids": ids,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    segments = F.inline(
        F.transform(F.sequence(first_seq_id, last_seq_id), build_segment)
    )
    return ordered.select("doc_id", "doc_tokens", "hilbert_key", segments)


def assemble_sequences(
    segments: DataFrame,
    tokenizer: DocumentTokenizer,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Return one row per sequence: `ids` padded with the end token, and the `doc_ids` and `lengths` of its segments."""
    padding = np.array([tokenizer.end_id], tokenizer.dtype).tobytes()
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, segment_ids: F.concat(acc, segment_ids)
    )
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(ids, sequence_length * len(padding), F.lit(padding)).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
