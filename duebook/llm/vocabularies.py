"""Public tokenizer files, read on the driver and shipped to the executors."""

import base64
import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Self

import regex

# Pre-tokenization regex applied before byte-pair merging. Rank files do not include it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# The regex engine fails on a very long whitespace run before a word, but not on trailing whitespace.
_LONG_WHITESPACE = regex.compile(r"\p{White_Space}{1000,}")


@dataclass(frozen=True)
class TokenizerFile:
    """A ``.tiktoken`` rank file, a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model``."""

    name: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> Self:
        """Read a tokenizer file, resolving relative paths against ``TOKENIZER_DIR`` if it is set."""
        file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        return cls(file.name, file.read_bytes())

    @property
    def version(self) -> str:
        """The file name plus a content hash, so that counts from different files are never aggregated together."""
        return f"{self.name}@{hashlib.sha256(self.content).hexdigest()[:8]}"

    def ranks(self) -> dict[bytes, int]:
        """Parse a rank file into a mapping from piece to merge rank."""
        return {
            base64.b64decode(piece): int(rank)
            for piece, rank in map(bytes.split, self.content.splitlines())
        }

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts tokens, excluding special tokens. Only the required library is imported."""
        match Path(self.name).suffix:
            case ".tiktoken":
                from tiktoken import Encoding

                encoding = Encoding(
                    self.name,
                    pat_str=SPLIT_PATTERN,
                    mergeable_ranks=self.ranks(),
                    special_tokens={},
                )
                return lambda text: sum(
                    len(encoding.encode_ordinary(part))
                    for part in _split_on_long_whitespace(text)
                )
            case ".json":
                from tokenizers import Tokenizer

                tokenizer = Tokenizer.from_buffer(self.content)
                tokenizer.encode_special_tokens = True
                return lambda text: len(
                    tokenizer.encode(text, add_special_tokens=False)
                )
            case ".model":
                from sentencepiece import SentencePieceProcessor

                processor = SentencePieceProcessor(model_proto=self.content)
                return lambda text: len(processor.encode(text))
        raise ValueError(f"{self.name} is not a known kind of tokenizer file")


def _split_on_long_whitespace(text: str) -> list[str]:
    """Split before the last character of each long, non-trailing whitespace run, as ``SPLIT_PATTERN`` would."""
    offsets = [
        match.end() - 1
        for match in _LONG_WHITESPACE.finditer(text)
        if match.end() < len(text)
    ]
    return [text[start:end] for start, end in pairwise([0, *offsets, len(text)])]
