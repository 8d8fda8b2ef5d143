"""Token ids and loss masks for rendered dialogues."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import DataFrame

from hingeline.llm.batches import make_row_udf
from hingeline.llm.chat import MESSAGE_END, MESSAGE_START
from hingeline.llm.documents import add_fields

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that splits text before byte-level BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def load_chat_encoding(ranks_file: str | None = None) -> tiktoken.Encoding:
    """Load a BPE vocabulary and append the two ChatML delimiters as special tokens.

    The file is read on the driver, by default from the directory set in ``TOKENIZER_DIR``.
    """
    path = Path(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    special_tokens = {MESSAGE_START: len(ranks), MESSAGE_END: len(ranks) + 1}
    return tiktoken.Encoding(
        path.stem,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def tokenize_examples(examples_df: DataFrame, encoding: tiktoken.Encoding) -> DataFrame:
    """Add ``ids`` and a per-token boolean ``loss_mask`` to the output of ``rotate_perspectives``.

    Spans inside and outside the mask are encoded separately, so no token crosses a mask boundary.
    Examples are never truncated. Empty input produces empty output.
    """

    def tokenize(text: str, mask: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        offsets = [
            0,
            *(span[key] for span in mask for key in ("start", "stop")),
            len(text),
        ]
        encoded_spans = [
            encoding.encode_to_numpy(text[start:stop], allowed_special="all")
            for start, stop in zip(offsets, offsets[1:])
        ]
        is_loss_span = np.arange(len(encoded_spans)) % 2 == 1
        ids = np.concatenate(encoded_spans).astype(np.int32)
        return ids, np.repeat(is_loss_span, [len(tokens) for tokens in encoded_spans])

    tokenize_udf = make_row_udf(tokenize, "ids array<int>, loss_mask array<boolean>")
    return add_fields(examples_df, tokenize_udf("text", "mask"))
