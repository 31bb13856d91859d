"""Locate and load the vocabulary files of published tokenizers."""

import base64
import os
from pathlib import Path

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def get_tokenizer_path(file_name: str) -> str:
    """Return the path to a file under the directory in the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def read_ranks(path: str | None) -> dict[bytes, int]:
    """Read a BPE rank file in which each line holds a base64-encoded token and its rank.

    Defaults to the multilingual rank file in ``TOKENIZER_DIR``.
    """
    ranks_file = Path(path or get_tokenizer_path(MULTILINGUAL_RANKS_FILE))
    entries = (
        line.split() for line in ranks_file.read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{ranks_file} lacks a token for some single byte.")
    return ranks
