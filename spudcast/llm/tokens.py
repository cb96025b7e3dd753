"""Encode text as token ids using a ``tokenizers`` file."""

import json
import os
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The byte-level pre-tokenization regex, and the bytes that map to themselves in the vocabulary.
# The remaining bytes map, in order, to code points starting at U+0100.
_WORD_PATTERN = (
    r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_LONG_RUN_THRESHOLD = 2048


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level tokenizer under ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Pass the path of a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    Plain byte-level vocabularies use tiktoken, which produces the same ids about four times as
    fast. The file is read once and serialised with the tasks, so executors need no local copy.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._general = None
        self._fast = _as_tiktoken(self._definition)

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids for the full text."""
        if self._fast and not _has_long_run(text):
            return self._fast.encode_to_numpy(text, allowed_special="all")
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _has_long_run(text: str) -> bool:
    """Check for a long word or whitespace run that could slow tiktoken or overflow its stack."""
    blocks = (
        text[end - _LONG_RUN_THRESHOLD : end]
        for end in range(_LONG_RUN_THRESHOLD, len(text), _LONG_RUN_THRESHOLD)
    )
    return any(" " not in block or block.isspace() for block in blocks)


def _as_tiktoken(definition: str) -> tiktoken.Encoding | None:
    """Convert a tokenizer definition to a tiktoken encoding, or return None if ids could differ.

    tiktoken merges the adjacent pair whose concatenation has the lowest id. This is equivalent to
    applying the BPE merge list if ids increase along the list and every token is reachable.
    """
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or not pre_tokenizer.get("use_regex")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        return None
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    vocabulary = {
        token: rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    merge_ranks = [
        vocabulary["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    bpe = Tokenizer.from_str(definition).model
    if merge_ranks != sorted(merge_ranks) or any(
        len(bpe.tokenize(token)) != 1 for token in vocabulary
    ):
        return None
    unprintable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = {256 + index: byte for index, byte in enumerate(unprintable_bytes)}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }
    return tiktoken.Encoding(
        "byte_level",
        pat_str=_WORD_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
