"""SentencePiece encoding and decoding that matches the reference library, in a single pass with no shuffle.

Token ids are computed by the encoder in ``prefix_table``. ``model`` is the path to a BPE model with byte fallback;
other models are rejected. BOS and EOS tokens are not added.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from orderlens.llm.texts import map_texts
from orderlens.llm.vocabularies import ENCODER_SLICE_BYTES, Vocabulary


def encode(docs: DataFrame, model: str) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row. Null and empty texts produce an empty array."""
    vocabulary = Vocabulary(docs.sparkSession, model)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [vocabulary.encoder.encode(texts)]

    return map_texts(
        docs, encode_batch, "ids ARRAY<INT>", slice_bytes=ENCODER_SLICE_BYTES
    )


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Return ``doc_id`` and decoded ``text``, which is null if ``ids`` is null or contains a null or unknown id."""
    vocabulary = Vocabulary(encoded.sparkSession, model)

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_decode(vocabulary, ids) for ids in batches)

    return encoded.select(
        "doc_id", decode_batches(col("ids").cast("array<bigint>")).alias("text")
    )


def round_trip(docs: DataFrame, model: str) -> DataFrame:
    """Return the output of ``encode`` plus the ``decoded`` text, which reveals what the model cannot represent."""
    vocabulary = Vocabulary(docs.sparkSession, model)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encoder.encode(texts)
        return [ids, _decode(vocabulary, ids)]

    return map_texts(
        docs,
        encode_and_decode,
        "ids ARRAY<INT>, decoded STRING",
        slice_bytes=ENCODER_SLICE_BYTES,
    )


def _decode(vocabulary: Vocabulary, rows: pa.ListArray) -> pa.Array:
    processor = vocabulary.encoder.processor

    def decode_row(row: pa.ListScalar) -> str | None:
        if not row.is_valid:
            return None
        ids = row.values.fill_null(-1).to_numpy()
        return (
            processor.decode(ids.tolist())
            if ((0 <= ids) & (ids < len(processor))).all()
            else None
        )

    return pa.array(map(decode_row, rows), pa.string())
