"""Encode texts as token ids with a pretrained tokenizer."""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The pre-tokenization regex that byte-level BPE applies before merging.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine overflows its stack on whitespace runs much longer than this.
_BLANK_RUN = 10_000


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@lru_cache(maxsize=2)
def encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Build a text-to-token-ids function from a ``tokenizers`` JSON ``definition``. It adds no special tokens.

    Plain byte-level BPE runs on tiktoken, which produces the same ids about six times faster.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(definition)
    tiktoken_encoding = _to_tiktoken_encoding(config)
    added_tokens = [token["content"] for token in config["added_tokens"]]

    def encode(text: str) -> np.ndarray:
        blank_runs = (
            text[start : start + _BLANK_RUN].isspace()
            for start in range(0, len(text), _BLANK_RUN)
        )
        if (
            tiktoken_encoding is None
            or any(token in text for token in added_tokens)
            or any(blank_runs)
        ):
            return np.array(
                tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
        return tiktoken_encoding.encode_to_numpy(text, disallowed_special=())

    return encode


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a tokenizer to tiktoken. Return None unless it is plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        return None

    # Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unprintable = [byte for byte in range(256) if byte not in printable]
    byte_by_char = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }

    merged_tokens = [
        "".join(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]
    vocabulary = model["vocab"]
    ids = [vocabulary[token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not byte_by_char.keys() <= vocabulary.keys():
        return None
    ranks = {
        bytes(map(byte_by_char.__getitem__, token)): vocabulary[token]
        for token in [*byte_by_char, *merged_tokens]
    }
    return tiktoken.Encoding(
        "byte_level",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
