import os

import pytest


@pytest.fixture(scope="session")
def ranks():
    """Content of the public byte-level BPE rank file."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()
