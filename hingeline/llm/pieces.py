"""Document-level SentencePiece n-best encoding and decoding.

Texts are split into *words* at boundaries that no piece can span, so each word has an independent
lattice and is segmented only once per chunk of texts. Across the n-best segmentations, only the
n - 1 words with the smallest score margins can differ from the best path, so the search cost is
independent of document length. No shuffle is required.
"""

import os
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, col, concat, get, reverse, size
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hingeline.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    iter_chunk_ranges,
    make_text_batch_udf,
)
from hingeline.llm.documents import add_fields, text_bytes
from hingeline.llm.piece_lattice import Lattice, Vocabulary

N_BEST = 4
DEFAULT_MODEL = "piece_bpe_32k.model"
# Larger chunks deduplicate more words, but the lattice needs about 100x the chunk size in memory.
PORTION_BYTES = 2**20

_ALTERNATIVES = (
    "array<struct<score: double,"
    " changes: array<struct<position: int, replaces: int, ids: array<int>>>>>"
)
_ENCODING = (
    f"ids array<int>, score double, alternatives {_ALTERNATIVES}, round_trips boolean"
)


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a model on the driver, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
    return Vocabulary(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def encode(docs: DataFrame, vocabulary: Vocabulary, n_best: int = N_BEST) -> DataFrame:
    """Add the best segmentation's ``ids`` and log probability ``score``, plus its alternatives.

    ``alternatives`` holds up to ``n_best - 1`` segmentations, best first, each stored as a score and
    ``changes`` relative to ``ids``; use ``segmentation`` to reconstruct one. ``round_trips`` is true
    if the ids decode to the original text. Ties go to the path whose last differing piece is
    longer. Control pieces are never emitted, regardless of the input.

    Null or empty texts get no ids, a score of 0 and no alternatives. Texts are never truncated.
    Duplicate rows get identical encodings, empty input returns an empty DataFrame, and existing
    output columns are overwritten.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    alternatives_type = to_arrow_type(DataType.fromDDL(_ALTERNATIVES))
    encode_batch = partial(_encode_texts, vocabulary, n_best, alternatives_type)
    return add_fields(
        docs, make_text_batch_udf(encode_batch, _ENCODING, PORTION_BYTES)(text_bytes())
    )


def segmentation(rank: int) -> Column:
    """Return an encoded row's segmentation ids at zero-based ``rank``, or null if out of range."""

    def apply_change(ids: Column, change: Column) -> Column:
        suffix = F.slice(ids, change.position + change.replaces + 1, size(ids))
        return concat(F.slice(ids, 1, change.position), change.ids, suffix)

    if rank == 0:
        return col("ids")
    return aggregate(
        reverse(get("alternatives", rank - 1).changes), "ids", apply_change
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode arrays of piece ids to text, returning null for a null array.

    Control, unknown, null and out-of-range ids are skipped. Invalid UTF-8 bytes are decoded as
    replacement characters.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start, stop in iter_chunk_ranges(
                id_lists.offsets.to_numpy(), PORTION_BYTES
            ):
                raw_texts = _decode_ids(vocabulary, id_lists[start:stop]).to_pylist()
                is_null = id_lists[start:stop].is_null().to_numpy(zero_copy_only=False)
                yield pa.array(
                    [data.decode(errors="replace") for data in raw_texts], mask=is_null
                )

    return arrow_udf(decode_batches, "string")(ids)


def _encode_texts(
    vocabulary: Vocabulary, n_best: int, alternatives_type: pa.DataType, texts: pa.Array
) -> pa.Array:
    words, text_offsets = _split_words(vocabulary, texts)
    dict_array = words.dictionary_encode()
    lattice = Lattice(vocabulary, dict_array.dictionary)
    word_ids = dict_array.indices.to_numpy()
    paths = lattice.best_paths.take(word_ids)
    path_offsets = paths.offsets.to_numpy()
    piece_ids = paths.values.to_numpy()

    scores, alternatives = [], []
    for start, stop in zip(text_offsets, text_offsets[1:]):
        text_word_ids = word_ids[start:stop]
        offsets = path_offsets[start : stop + 1]
        scores.append(lattice.best_scores[text_word_ids].sum())
        next_best = _iter_next_best_segmentations(
            lattice,
            text_word_ids,
            piece_ids[offsets[0] :],
            offsets - offsets[0],
            n_best - 1,
        )
        alternatives.append(
            [(scores[-1] - loss, changes) for loss, changes in next_best]
        )

    ids = pa.ListArray.from_arrays(path_offsets[text_offsets], paths.values)
    fields = {
        "ids": ids,
        "score": pa.array(scores),
        "alternatives": pa.array(alternatives, alternatives_type),
        "round_trips": pc.equal(
            _decode_ids(vocabulary, ids), texts.cast(pa.large_binary())
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _split_words(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and return it with each text's offset into it."""
    data, offsets = flatten_binary_array(texts)
    if vocabulary.adds_space:
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = lengths_to_offsets(np.diff(offsets) + non_empty)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joined.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)


def _iter_next_best_segmentations(
    lattice: Lattice,
    words: np.ndarray,
    best: np.ndarray,
    offsets: np.ndarray,
    limit: int,
) -> Iterator[tuple[float, list[tuple]]]:
    """Yield ``(loss, changes)`` for up to ``limit`` alternatives to a text's ``best`` path."""
    if not limit or not len(words):
        return
    margins = lattice.margins[words]
    candidates = np.flatnonzero(margins <= np.sort(margins)[:limit][-1])
    selected = np.sort(
        candidates[np.argsort(margins[candidates], kind="stable")[:limit]]
    )
    spans = list(zip(offsets[selected].tolist(), offsets[selected + 1].tolist()))
    for loss, ids_per_word in islice(
        lattice.ranked_paths(words[selected]), 1, limit + 1
    ):
        yield loss, [
            (start, stop - start, ids)
            for (start, stop), ids in zip(spans, ids_per_word)
            if ids != best[start:stop].tolist()
        ]


def _decode_ids(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    """Decode each list of piece ids to bytes."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    is_invalid = (ids < 0) | (ids >= len(vocabulary.spellings))
    data, offsets = flatten_binary_array(
        vocabulary.spellings.take(pa.array(ids, mask=is_invalid))
    )
    offsets = offsets[lengths_to_offsets(id_lists.value_lengths().fill_null(0))]
    if vocabulary.adds_space:
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        prefix_idx = text_starts[data[text_starts] == ord(" ")]
        data = np.delete(data, prefix_idx)
        offsets = offsets - np.searchsorted(prefix_idx, offsets)
    return to_binary_array(data, offsets)
