"""Serializable wrapper for shipping tokenizer files to executors."""

import hashlib
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache
from importlib.metadata import version
from itertools import pairwise
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

MAX_FILE_BYTES = 64 * 1024 * 1024

LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# The byte-level pre-tokenizer regex, without the lookahead that leaves the last character of a
# whitespace run for the next match. Splitting the text at those positions first is much faster.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"

# Characters with the Unicode White_Space property.
_SPACE_CLASS = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_MULTI_SPACE_RE = re.compile(f"{_SPACE_CLASS}{_SPACE_CLASS}+")

Encoder = Callable[[str], np.ndarray]


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a `tokenizers` JSON file or a `sentencepiece` model."""

    library: str
    content: bytes = field(repr=False)
    byte_ranks: dict[bytes, int] | None = field(default=None, repr=False)

    @classmethod
    def read(cls, path: str) -> "Tokenizer":
        """Read a local tokenizer file, resolving relative paths against TOKENIZER_DIR if set."""
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        if file.suffix not in LIBRARIES or file.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{file} is no .json or .model file of up to {MAX_FILE_BYTES} bytes"
            )
        content = file.read_bytes()
        ranks = _byte_ranks(content) if file.suffix == ".json" else None
        return cls(LIBRARIES[file.suffix], content, ranks)

    def version(self) -> str:
        """Return a digest of the file contents and the library's name and installed version."""
        library_version = f"{self.library} {version(self.library)}\n".encode()
        return hashlib.sha256(library_version + self.content).hexdigest()

    def encoder(self) -> Encoder:
        """Return a function that encodes a full text to the library's token ids.

        It adds no special tokens and does not truncate or pad. Plain byte-level BPE runs on
        tiktoken, which produces the same ids about eight times faster.
        """
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda text: np.array(processor.encode(text), np.uint32)

        @cache
        def load_tokenizer() -> tokenizers.Tokenizer:
            tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return tokenizer

        def encode(text: str) -> np.ndarray:
            return np.array(
                load_tokenizer().encode(text, add_special_tokens=False).ids, np.uint32
            )

        if self.byte_ranks is None:
            return encode
        added_tokens = [
            token["content"] for token in json.loads(self.content)["added_tokens"]
        ]
        # tiktoken runs at half speed with no special tokens, so register an unused placeholder.
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=self.byte_ranks,
            special_tokens={"<|unused|>": max(self.byte_ranks.values()) + 1},
        )

        def encode_with_tiktoken(text: str) -> np.ndarray:
            if any(token in text for token in added_tokens):
                return encode(text)
            whitespace_runs = _MULTI_SPACE_RE.finditer(text)
            split_points = [
                run.end() - 1 for run in whitespace_runs if run.end() < len(text)
            ]
            parts = (
                text[start:end]
                for start, end in pairwise([0, *split_points, len(text)])
            )
            return np.concatenate(
                [encoding.encode_to_numpy(p, disallowed_special=()) for p in parts]
            )

        return encode_with_tiktoken


def _byte_ranks(content: bytes) -> dict[bytes, int] | None:
    """Map each token's bytes to its id, or return None if the tokenizer cannot run on tiktoken.

    The tokenizer must be a plain byte-level BPE that merges by lowest id. This holds if ids
    increase in merge order and every token is segmented as itself.
    """
    spec = json.loads(content)
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported)
    ):
        return None

    # Byte-level vocabularies keep printable bytes as they are and remap the rest to U+0100 and up.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = dict(enumerate(sorted(set(range(256)) - set(printable)), start=256))
    merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    tokens = [*map(chr, [*printable, *remapped]), *merged]
    vocab = model["vocab"]
    tokenize = tokenizers.Tokenizer.from_buffer(content).model.tokenize
    if not (
        all(token in vocab and len(tokenize(token)) == 1 for token in tokens)
        and all(vocab[prev] < vocab[curr] for prev, curr in pairwise(merged))
    ):
        return None
    return {
        token.translate(remapped).encode("latin-1"): vocab[token] for token in tokens
    }
