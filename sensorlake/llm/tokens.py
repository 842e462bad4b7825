"""Token ids of whole texts by the byte-pair vocabulary of a tokenizer file.

The ``tokenizers`` library defines the ids.  For the usual kind of file ``tiktoken`` gives
the same ids in a third of the time, so it does the bulk of the work.
"""

from __future__ import annotations

import json
import os
from functools import cache, cached_property

import numpy as np

# How byte-level vocabularies cut a text into words: contractions, letters, digits, marks, white space.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: itself if visible, else one from 256 on."""
    visible = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def ranked_encoding(tokenizer: dict):
    """The file's vocabulary for ``tiktoken``, or None unless the ids are certain to be the same.

    They are for plain byte-level files whose ids follow the order of the merges.
    """
    model, split = tokenizer["model"], tokenizer.get("pre_tokenizer") or {}
    plain = (
        model["type"] == "BPE"
        and not any(model.get(x) for x in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        and not tokenizer.get("normalizer")
        and all(token["special"] for token in tokenizer.get("added_tokens") or [])
    )
    if not plain:
        return None
    vocabulary, characters = model["vocab"], byte_characters()
    merged = [vocabulary["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
    if merged != list(range(256, 256 + len(merged))) or {vocabulary.get(c, 256) for c in characters} != set(range(256)):
        return None
    import tiktoken

    ranks = {bytes(map(characters.__getitem__, token)): i for token, i in vocabulary.items() if i < 256 + len(merged)}
    return tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


class TextEncoder:
    """Encodes texts with a tokenizer given as the JSON text of its file."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer_json = tokenizer_json
        self.ranked = ranked_encoding(json.loads(tokenizer_json))

    @cached_property
    def tokenizer(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.tokenizer_json)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit integers; special tokens in it are plain text."""
        if self.ranked:
            try:
                return self.ranked.encode_to_numpy(text, disallowed_special=())
            except ValueError:
                pass  # About a million blanks in a row exceed what its pattern can match.
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")


@cache
def worker_tokenizer(tokenizer_json: str) -> TextEncoder:
    """This worker's encoder, which is built once and outlives a task."""
    return TextEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON text, read once where the job is planned."""
    with open(path, encoding="utf-8") as file:
        return file.read()
