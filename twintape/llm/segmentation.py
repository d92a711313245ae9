"""Sample multiple distinct SentencePiece encodings per text for subword regularisation, and decode them.

The model must use byte fallback and must not normalise its input, so that every encoding round-trips losslessly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from twintape.functions.columns import quoted_col
from twintape.llm.arrays import from_binary, sizes_to_offsets, to_binary
from twintape.llm.lattice import Lattice, Vocabulary
from twintape.llm.text import SPACE, slice_bounds, slice_text_batches, sanitise_text

PIECE_BPE = "piece_bpe_32k.model"

_SAMPLES_SCHEMA = "sample_no int, ids array<int>, log_probability double, log_inclusion double, round_trip boolean"
_SPACE_MARK = "▁"
# A lattice uses roughly 100x the memory of its input text.
_SLICE_BYTES = 1 << 20


class PieceModel:
    """A SentencePiece model stored as broadcast arrays. The file is read on the driver; executors don't need it.

    A segmentation's probability is proportional to the product of its piece probabilities raised to the power
    `alpha`, so a lower `alpha` gives more diverse samples. Unigram models provide piece probabilities directly.
    BPE models only rank their pieces, so the probabilities are derived from Zipf's law.
    """

    def __init__(self, spark: SparkSession, path: str, alpha: float = 0.5) -> None:
        if not 0 < alpha <= 1:
            raise ValueError(f"alpha must be above 0 and at most 1, not {alpha}")
        processor = SentencePieceProcessor(model_file=path)
        byte_piece_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        probe = "  WideＡ \tﬁ "
        if (
            processor.unk_id() in byte_piece_ids
            or processor.decode(processor.encode(probe)) != probe
        ):
            raise ValueError(f"{path} has no byte fallback, or normalises its input")
        pieces = [
            _piece_to_bytes(processor, piece_id)
            for piece_id in range(processor.vocab_size())
        ]
        if any(b" " in piece.lstrip(b" ") for piece in pieces):
            raise ValueError(f"{path} has pieces that span words")
        self._has_prefix = processor.encode("a", out_type=str)[0].startswith(
            _SPACE_MARK
        )
        vocabulary = (
            *_build_trie(pieces),
            byte_piece_ids,
            alpha * _log_probabilities(processor, pieces),
        )
        starts_word = np.array([piece.startswith(b" ") for piece in pieces])
        for byte, piece_id in enumerate(byte_piece_ids):
            pieces[piece_id] = bytes([byte])
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)
        self._spellings = spark.sparkContext.broadcast(
            (pa.array([*pieces, b""], pa.large_binary()), starts_word)
        )

    def lattice(self, texts: pa.Array) -> Lattice:
        """Build the lattice of all segmentations for a batch of texts."""
        data, offsets = from_binary(texts, np.uint8)
        needs_prefix = (np.diff(offsets) > 0) & self._has_prefix
        data = np.insert(data, offsets[:-1][needs_prefix], SPACE)
        offsets = offsets + sizes_to_offsets(needs_prefix)
        return Lattice(data, offsets, Vocabulary(*self._vocabulary.value))

    def decode(self, ids: Column | str = "ids") -> Column:
        """Decode each array of token ids to text. A null array decodes to an empty string.

        Null, control and out-of-range ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """

        @F.arrow_udf("binary")
        def decode_udf(id_arrays: pa.Array) -> pa.Array:
            bounds = slice_bounds(id_arrays.value_lengths().fill_null(0).to_numpy())
            return pa.concat_arrays(
                [self.spell(id_arrays[start:end]) for start, end in bounds]
            )

        return F.make_valid_utf8(decode_udf(ids).cast("string"))

    def spell(self, id_arrays: pa.Array) -> pa.Array:
        """Decode each array of token ids to bytes, stripping the prefix space added during encoding."""
        pieces, starts_word = self._spellings.value
        empty_id = len(pieces) - 1
        ids = np.minimum(
            id_arrays.flatten()
            .cast(pa.int32())
            .fill_null(empty_id)
            .to_numpy()
            .view(np.uint32),
            empty_id,
        )
        data, bounds = from_binary(pieces.take(ids), np.uint8)
        offsets = bounds[
            sizes_to_offsets(id_arrays.value_lengths().fill_null(0).to_numpy())
        ]
        has_prefix = (np.diff(offsets) > 0) & self._has_prefix
        has_prefix[has_prefix] = starts_word[
            ids[np.searchsorted(bounds, offsets[:-1][has_prefix], "right") - 1]
        ]
        return to_binary(
            np.delete(data, offsets[:-1][has_prefix]),
            offsets - sizes_to_offsets(has_prefix),
        )


def sample_segmentations(
    docs: DataFrame,
    model: PieceModel,
    *,
    samples: int = 3,
    key: str = "doc_id",
    seed: int = 42,
) -> DataFrame:
    """Sample up to `samples` segmentations of each `text` without replacement, one per output row. No shuffle.

    Sampling depends only on the text, the `key` column and `seed`, so task retries are deterministic; use a
    different seed for each epoch. A text with fewer segmentations yields all of them. A null or empty text yields
    one row with no ids.

    Returns:
        The input columns except `text`, plus `sample_no`, zero-based in sampling order; `ids`; `log_probability`,
        normalised over the text's segmentations; `log_inclusion`, the log inclusion probability; and `round_trip`,
        whether the ids decode back to the text. Weighting each sample by exp(log_probability - log_inclusion)
        gives an unbiased estimate of a mean over all segmentations.
    """
    if samples < 1:
        raise ValueError(f"samples must be positive, not {samples}")

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            sampled = list(
                model.lattice(batch["text"]).draw(
                    batch["seed"].to_numpy().view(np.uint64), samples
                )
            )
            ids, log_probabilities, log_inclusions = zip(
                *(sample for group in sampled for sample in group), strict=True
            )
            row_indices = np.repeat(
                np.arange(len(sampled)), [len(group) for group in sampled]
            )
            id_arrays = pa.ListArray.from_arrays(
                sizes_to_offsets([len(seq) for seq in ids]), np.concatenate(ids)
            )
            columns = {
                "row": batch["row"].take(row_indices),
                "sample_no": pa.array(
                    [sample_no for group in sampled for sample_no in range(len(group))],
                    pa.int32(),
                ),
                "ids": id_arrays,
                "log_probability": pa.array(log_probabilities, pa.float64()),
                "log_inclusion": pa.array(log_inclusions, pa.float64()),
                "round_trip": pc.equal(
                    model.spell(id_arrays),
                    batch["text"].take(row_indices).cast(pa.binary()),
                ),
            }
            yield pa.record_batch(columns)

    schema = StructType.fromDDL(_SAMPLES_SCHEMA)
    passthrough_cols = [
        quoted_col(name)
        for name in docs.columns
        if name.lower() not in ("text", *schema.names)
    ]
    row_seed = F.xxhash64(F.col(key).cast("string"), F.lit(seed))
    df = docs.select(
        F.struct(*passthrough_cols).alias("row"),
        row_seed.alias("seed"),
        sanitise_text().alias("text"),
    )
    return df.mapInArrow(
        sample_partition, StructType([df.schema["row"], *schema])
    ).select("row.*", *schema.names)


def _piece_to_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    """Return a piece's UTF-8 bytes, or empty bytes for control, unknown, unused and byte-fallback pieces."""
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    if any(check(piece_id) for check in special_checks):
        return b""
    return processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()


def _build_trie(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the trie's (state, byte) transition table (0 if no transition) and each state's piece id (-1 if none)."""
    prefixes = sorted(
        {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
    )
    states = {prefix: state for state, prefix in enumerate(prefixes)}
    trie = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
    for prefix in prefixes[1:]:
        trie[states[prefix[:-1]], prefix[-1]] = states[prefix]
    piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces) if piece}
    return trie, np.array(
        [piece_to_id.get(prefix, -1) for prefix in prefixes], np.int32
    )


def _log_probabilities(
    processor: SentencePieceProcessor, pieces: list[bytes]
) -> np.ndarray:
    scores = np.array(
        [processor.get_score(piece_id) for piece_id in range(len(pieces))]
    )
    is_normal = np.array([bool(piece) for piece in pieces])
    if np.array_equal(scores, np.round(scores)):
        ranks = np.maximum(np.cumsum(is_normal), 1)
        scores = -np.log(ranks * np.sum(1 / ranks[is_normal]))
    return np.where(is_normal, scores, scores[is_normal].min())
