"""SentencePiece encoding with reproducible subword sampling, and lossless decoding. Neither requires a shuffle."""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.llm.arrays import sizes_to_offsets
from roadmart.llm.batches import apply_arrow_udf, to_list_array, to_struct_array
from roadmart.llm.documents import null_to_empty
from roadmart.llm.piece_lattice import PieceLattice

ALPHA = 0.5


def sample_pieces(
    docs: DataFrame, model_file: str, alpha: float = ALPHA, seed: int = 0
) -> DataFrame:
    """Add `piece_ids`, a sampled segmentation of the full text, and `lossless`, true if the ids decode back to it.

    With `alpha` 0 all segmentations are equally likely; higher values favor the most likely one. Sampling depends only
    on the text, `doc_id` and `seed`, so it is deterministic across partitionings and retries. Use a new `seed` for
    each epoch. Duplicate rows get identical ids, a null `doc_id` is treated as a regular key, and null or empty
    text yields no pieces. `model_file` is read on the driver.
    """
    lattice = PieceLattice(Path(model_file).read_bytes(), alpha)

    def sample_batch(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        ids, offsets = lattice.sample(texts, seeds.to_numpy())
        return to_struct_array(
            piece_ids=to_list_array(ids, offsets),
            lossless=pc.equal(lattice.decode(ids, offsets), texts),
        )

    row_seed = F.xxhash64(F.col("doc_id").cast("bigint"), F.lit(seed).cast("bigint"))
    result = apply_arrow_udf(
        docs,
        sample_batch,
        "piece_ids array<int>, lossless boolean",
        null_to_empty().cast("binary"),
        row_seed,
    )
    return docs.withColumns(
        {"piece_ids": result["piece_ids"], "lossless": result["lossless"]}
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Add `decoded`, the text decoded from `piece_ids`.

    Null arrays, null ids and control ids produce no output. Byte pieces that form invalid UTF-8, which `sample_pieces`
    never emits, are replaced with U+FFFD. An out-of-vocabulary id fails the job.
    """
    lattice = PieceLattice(Path(model_file).read_bytes())

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())
        return lattice.decode(id_lists.flatten().to_numpy(), offsets).cast(pa.binary())

    ids = F.array_compact(F.coalesce(F.col("piece_ids"), F.array()).cast("array<int>"))
    return df.withColumn(
        "decoded",
        F.make_valid_utf8(
            apply_arrow_udf(df, decode_batch, "binary", ids).cast("string")
        ),
    )
