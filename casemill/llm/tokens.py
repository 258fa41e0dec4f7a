"""Encode text and count tokens using a tokenizer file from the `tokenizers` library."""

import os
from pathlib import Path

from pyspark.sql import Column

from casemill.llm.kernels import tokens
from casemill.llm.tasks import apply_arrow_kernel

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def load_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer definition, defaulting to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.

    The definition is serialized with the tasks, so only the driver needs the file.
    """
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return tokenizer_path.read_text(encoding="utf-8")


def encode_text(text: Column | str, tokenizer: str) -> Column:
    """Encode the full text as token ids, without special tokens. Null is treated as empty."""
    return apply_arrow_kernel(
        tokens.token_ids, text, "array<int>", definition=tokenizer
    )


def count_tokens(text: Column | str, tokenizer: str) -> Column:
    """Count the tokens that `encode_text` would produce."""
    return apply_arrow_kernel(tokens.token_counts, text, "long", definition=tokenizer)
