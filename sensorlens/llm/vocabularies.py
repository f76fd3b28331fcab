"""Resolve the paths of public tokenizer vocabulary files."""

import os

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of ``filename`` in ``directory`` (default: ``TOKENIZER_DIR``). Only the driver needs the file."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise FileNotFoundError(
            f"name the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, filename)
